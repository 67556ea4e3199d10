"""Deduplicate byte substrings with longest-previous-factor arrays, keeping the first occurrence.

In suffix order, a suffix's longest match in an earlier document is with the nearest preceding or
following suffix that comes from an earlier document (Crochemore and Ilie, 2008).

There is no global sort. A suffix's window is its fixed-length prefix, and equal windows have the
same minimizer, the minimum hash of their shorter substrings. Suffixes are therefore sharded by
minimizer and sorted within each shard. Adjacent suffixes usually share a minimizer and are shuffled
as one text fragment. Those with a unique minimizer cannot match and are not shuffled. Hashes are
used only for partitioning; matching compares the actual bytes.

Shards skewed by a common passage are split. Suffixes left unmatched in those parts are resharded by
their full window, by which point each part has retained only the first of its copies.
"""

from collections.abc import Iterable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, lit, pmod, xxhash64

from linegauge.llm.arrays import (
    sizes_to_offsets,
    remove_spans,
    from_binary,
    merge_spans,
    mix64,
    concat_ranges,
    find_row_indices,
    to_struct_lists,
    to_binary,
)
from linegauge.llm.corpus import Corpus, compute_group_count, store
from linegauge.llm.repeats import (
    MARKS_SCHEMA,
    MarkedBlocks,
    Occurrences,
    compute_block_count,
    group_by_target,
    mark_repeats,
    pack_marks,
    map_marked_blocks,
)
from linegauge.runtime import broadcast_if_few_rows, union_all

# Each output row of a step holds either marks for spans to remove or fragments that still need sorting.
_STEP_SCHEMA = f"{MARKS_SCHEMA}, suffixes long, lanes binary, starts binary, lengths binary, data binary"
_EMPTY_STEP_OUTPUT = pa.schema(
    (name, pa.int64() if sql_type == "long" else pa.binary())
    for name, sql_type in map(str.split, _STEP_SCHEMA.split(","))
).empty_table()

_MIN_MATCH_BYTES = 16
_MAX_SUFFIXES_PER_FRAGMENT = 2**10
_LANES = 32
# Each round divides a window's copy count by the shard size, so three rounds suffice for any corpus.
_SPLITTING_ROUNDS = 3


class _Fragments(NamedTuple):
    """Text fragments, each representing the suffixes whose full window it contains. Equal windows have equal keys."""

    keys: np.ndarray
    doc_ids: np.ndarray
    starts: np.ndarray
    texts: pa.Array

    def take(self, rows: np.ndarray) -> "_Fragments":
        return _Fragments(*(column.take(rows) for column in self))

    def kinds(self) -> np.ndarray:
        """Dictionary-encode the texts and return their codes, assigned in order of first appearance."""
        return self.texts.dictionary_encode().indices.to_numpy()

    def lengths(self) -> np.ndarray:
        return np.diff(from_binary(self.texts)[1])


def _concat_fragments(parts: Iterable[_Fragments]) -> _Fragments:
    *numeric_columns, texts = zip(*parts)
    return _Fragments(*map(np.concatenate, numeric_columns), pa.concat_arrays(texts))


def previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest strictly smaller predecessor, or -1. Values must be small integers."""
    sparse_table = [np.concatenate([[-1], values - values.min()]).astype(np.int32)]
    for level in range(len(values).bit_length() - 1):
        next_level = np.full_like(sparse_table[0], -1)
        next_level[2**level :] = np.minimum(
            sparse_table[-1][2**level :], sparse_table[-1][: -(2**level)]
        )
        sparse_table.append(next_level)
    nearest = np.arange(len(values))
    for level in reversed(range(len(sparse_table))):
        nearest -= (sparse_table[level].take(nearest) >= sparse_table[0][1:]) * 2**level
    return nearest - 1


def longest_previous_factors(windows: np.ndarray, doc_ranks: np.ndarray) -> np.ndarray:
    """Return the length of each byte window's longest common prefix with any window from a lower-ranked document."""
    n_windows, width = windows.shape
    order = np.argsort(windows.view(f"S{width}").ravel())
    windows = windows.take(order, axis=0)
    doc_ranks = doc_ranks[order]
    prev_indices = previous_smaller(doc_ranks)
    next_indices = n_windows - 1 - previous_smaller(doc_ranks[::-1])[::-1]
    mismatches = np.ones((n_windows, width + 1), bool)
    factors = np.zeros(n_windows, np.int64)
    for neighbour in (prev_indices, next_indices):
        np.not_equal(
            windows,
            windows.take(neighbour, axis=0, mode="clip"),
            out=mismatches[:, :width],
        )
        factors[order] = np.maximum(
            factors[order],
            mismatches.argmax(axis=1) * ((neighbour >= 0) & (neighbour < n_windows)),
        )
    return factors


def _minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window: int
) -> tuple[np.ndarray, ...]:
    """Return the minimizer, row index, start offset and size of each run of suffixes that share a minimizer."""
    if len(data) < window:
        return np.empty(0, np.uint64), *np.empty((3, 0), np.int64)
    substring_bytes = window // 16 * 8
    chunk_hashes = mix64(np.ndarray(len(data) - 7, "<u8", data, strides=1))
    minimizers = chunk_hashes
    for offset in range(8, substring_bytes, 8):
        minimizers = mix64(minimizers[:-8]) + chunk_hashes[offset:]
    n_covered = 1
    n_substrings = window - substring_bytes + 1
    while n_covered < n_substrings:
        step = min(n_covered, n_substrings - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1 : len(minimizers)] = minimizers[1:] != minimizers[:-1]
    start_limits = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    for start, end in zip(offsets.tolist(), start_limits.tolist()):
        is_boundary[start:end:_MAX_SUFFIXES_PER_FRAGMENT] = is_boundary[end] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = find_row_indices(offsets, boundaries[:-1])
    valid_runs = np.flatnonzero(boundaries[:-1] < start_limits[rows])
    return (
        minimizers[boundaries[valid_runs]],
        rows[valid_runs],
        boundaries[valid_runs],
        np.diff(boundaries)[valid_runs],
    )


class _SuffixDedupTasks(NamedTuple):
    """The executor-side steps of suffix deduplication, in execution order."""

    window: int
    n_blocks: int
    n_shards: int = 1

    def minimizers(self, block: pa.RecordBatch) -> Occurrences:
        keys, rows, _, _ = _minimizer_runs(*from_binary(block["text"]), self.window)
        run_indices = (
            np.arange(len(rows)) - np.searchsorted(rows, np.arange(len(block)))[rows]
        )
        return Occurrences(keys[:, None], block["doc_id"].to_numpy()[rows], run_indices)

    def send_fragments(self, marked_blocks: MarkedBlocks) -> pa.Table:
        earliest, duplicates = self._first_and_later(
            _concat_fragments(self._fragments(*block) for block in marked_blocks)
        )
        return pa.concat_tables(
            [_EMPTY_STEP_OUTPUT, self._removals(duplicates), self._packed(earliest)],
            promote_options="default",
        )

    def sort_shard(self, shard: pa.Table) -> pa.Table:
        earliest, duplicates = self._first_and_later(self._unpacked(shard))
        sizes = earliest.lengths() - self.window + 1
        has_match = self._have_earlier_match(earliest)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        starts = concat_ranges(earliest.starts, sizes)
        matched, begins, ends = merge_spans(
            rows[has_match], starts[has_match], starts[has_match] + 1
        )
        results = [
            _EMPTY_STEP_OUTPUT,
            self._removals(duplicates),
            self._marks(earliest.doc_ids[matched], begins, ends - begins),
        ]
        if shard["parts"][0].as_py() > 1:
            windows = self._windows(earliest)[~has_match]
            keys = reduce(
                lambda acc, byte: mix64(acc) + byte,
                windows.T,
                np.zeros(len(windows), np.uint64),
            )
            unmatched = _Fragments(
                keys,
                earliest.doc_ids[rows[~has_match]],
                starts[~has_match],
                to_binary(windows),
            )
            results.append(self._packed(unmatched))
        return pa.concat_tables(results, promote_options="default")

    def cut(self, marked_blocks: MarkedBlocks) -> pa.Table:
        results = []
        for block, rows, marks in marked_blocks:
            data, offsets = from_binary(block["text"])
            starts, extra_bytes = np.divmod(marks, _MAX_SUFFIXES_PER_FRAGMENT)
            rows, starts, ends = merge_spans(
                rows, starts, starts + extra_bytes + self.window
            )
            removed = to_struct_lists(rows, len(block), start=starts, end=ends)
            cleaned = remove_spans(
                data, offsets, offsets[rows] + starts, offsets[rows] + ends
            )
            results.append(
                pa.table(
                    dict(
                        doc_id=block["doc_id"],
                        n_bytes=np.diff(offsets),
                        removed=removed,
                        kept=cleaned,
                    )
                )
            )
        return pa.concat_tables(results)

    def _fragments(
        self, block: pa.RecordBatch, marked_rows: np.ndarray, run_indices: np.ndarray
    ) -> _Fragments:
        data, offsets = from_binary(block["text"])
        keys, rows, starts, sizes = _minimizer_runs(data, offsets, self.window)
        marked_runs = np.sort(np.searchsorted(rows, marked_rows) + run_indices)
        rows = rows[marked_runs]
        starts = starts[marked_runs]
        lengths = sizes[marked_runs] + self.window - 1
        texts = to_binary(
            data[concat_ranges(starts, lengths)], sizes_to_offsets(lengths)
        )
        return _Fragments(
            keys[marked_runs],
            block["doc_id"].to_numpy()[rows],
            starts - offsets[rows],
            texts,
        )

    def _windows(self, fragments: _Fragments) -> np.ndarray:
        data, offsets = from_binary(fragments.texts)
        return sliding_window_view(data, self.window)[
            concat_ranges(offsets[:-1], np.diff(offsets) - self.window + 1)
        ]

    def _have_earlier_match(self, fragments: _Fragments) -> np.ndarray:
        """Flag suffixes whose full window occurs in an earlier document. Fragments repeated in a document are sorted once."""
        _, first_indices, codes = np.unique(
            fragments.kinds(), return_index=True, return_inverse=True
        )
        distinct = fragments.take(first_indices)
        sizes = distinct.lengths() - self.window + 1
        doc_ranks = np.unique(distinct.doc_ids, return_inverse=True)[1]
        offsets = sizes_to_offsets(sizes)
        factors = np.zeros(sizes.sum(), np.int16)
        _, order, lane_offsets = group_by_target(distinct.keys)
        for lane in np.split(order, lane_offsets[1:-1]):
            lane_factors = longest_previous_factors(
                self._windows(distinct.take(lane)),
                np.repeat(doc_ranks[lane], sizes[lane]),
            )
            factors[concat_ranges(offsets[lane], sizes[lane])] = lane_factors
        return factors[concat_ranges(offsets[codes], sizes[codes])] == self.window

    @staticmethod
    def _first_and_later(fragments: _Fragments) -> tuple[_Fragments, _Fragments]:
        """Split fragments into copies in the earliest document and later duplicates. Only the former need sorting."""
        codes = fragments.kinds()
        min_doc_ids = np.full(len(codes), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, fragments.doc_ids)
        is_duplicate = fragments.doc_ids > min_doc_ids[codes]
        return fragments.take(np.flatnonzero(~is_duplicate)), fragments.take(
            np.flatnonzero(is_duplicate)
        )

    def _marks(
        self, doc_ids: np.ndarray, starts: np.ndarray, suffixes: np.ndarray
    ) -> pa.Table:
        return pack_marks(
            doc_ids, starts * _MAX_SUFFIXES_PER_FRAGMENT + suffixes - 1, self.n_blocks
        )

    def _removals(self, duplicates: _Fragments) -> pa.Table:
        return self._marks(
            duplicates.doc_ids,
            duplicates.starts,
            duplicates.lengths() - self.window + 1,
        )

    def _packed(self, fragments: _Fragments) -> pa.Table:
        """Pack fragments into one row per shard. Keys are reduced to lanes, small sub-buckets that are sorted separately."""
        shards, lanes = np.divmod(
            (mix64(fragments.keys) >> 16) % (self.n_shards * _LANES), _LANES
        )
        shards, order, offsets = group_by_target(shards)
        fragments = fragments.take(order)
        data, text_offsets = from_binary(fragments.texts)
        is_distinct = np.diff(np.maximum.accumulate(fragments.kinds()), prepend=-1)
        columns = {
            "target": shards,
            "doc_ids": to_binary(fragments.doc_ids, offsets),
            "suffixes": np.diff(
                sizes_to_offsets(
                    is_distinct * (np.diff(text_offsets) - self.window + 1)
                )[offsets]
            ),
            "lanes": to_binary(lanes[order].astype(np.uint8), offsets),
            "starts": to_binary(fragments.starts.astype(np.int32), offsets),
            "lengths": to_binary(np.diff(text_offsets).astype(np.uint16), offsets),
            "data": to_binary(data, text_offsets[offsets]),
        }
        return pa.table(columns)

    @staticmethod
    def _unpacked(shard: pa.Table) -> _Fragments:
        dtypes = {
            "lanes": np.uint8,
            "doc_ids": np.int64,
            "starts": np.int32,
            "lengths": np.uint16,
            "data": np.uint8,
        }
        lanes, doc_ids, starts, lengths, data = (
            from_binary(shard[name], dtype)[0] for name, dtype in dtypes.items()
        )
        return _Fragments(
            lanes,
            doc_ids,
            starts.astype(np.int64),
            to_binary(data, sizes_to_offsets(lengths)),
        )


def remove_duplicate_substrings(
    documents: DataFrame, min_bytes: int = 50, shard_suffixes: int = 2**20
) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller id.

    Matches are computed on the original input, and repeats confined to one document are kept.
    `shard_suffixes` only limits how much data a task holds in memory.

    Returns `doc_id`, `n_bytes`, `removed` (maximal spans of UTF-8 bytes, end exclusive) and
    `kept`, which is binary because a span may end inside a character. Null text is treated as
    empty, and texts shorter than `min_bytes` are unchanged. Long texts are never truncated. Rows
    with a null id are dropped, and rows are deduplicated by id, keeping the maximum text. Other
    columns are ignored, and empty input gives empty output.
    """
    if not _MIN_MATCH_BYTES <= min_bytes <= _MAX_SUFFIXES_PER_FRAGMENT:
        raise ValueError(
            f"min_bytes must lie between {_MIN_MATCH_BYTES} and {_MAX_SUFFIXES_PER_FRAGMENT}"
        )
    corpus = Corpus.of(documents)
    tasks = _SuffixDedupTasks(min_bytes, compute_block_count(corpus))
    suffixes_per_run = min_bytes / 4 + 2
    with mark_repeats(
        corpus, tasks.minimizers, corpus.n_bytes / suffixes_per_run
    ) as candidates:
        estimated_suffixes = candidates.metrics["marks"] * suffixes_per_run
        tasks = tasks._replace(
            n_shards=compute_group_count(documents, estimated_suffixes, shard_suffixes)
        )
        outputs = [
            store(
                map_marked_blocks(
                    corpus, candidates.frame, tasks.send_fragments, _STEP_SCHEMA
                ),
                suffixes="sum(suffixes)",
            )
        ]
    while outputs[-1].metrics["suffixes"]:
        fragments = outputs[-1].frame.filter("suffixes IS NOT NULL").drop("marks")
        n_parts = (
            ceil(F.sum("suffixes") / (1.5 * shard_suffixes))
            if len(outputs) <= _SPLITTING_ROUNDS
            else lit(1)
        )
        shards = fragments.groupBy("target").agg(n_parts.alias("parts"))
        salted = fragments.join(
            broadcast_if_few_rows(shards, tasks.n_shards), "target"
        ).withColumn("part", pmod(xxhash64("doc_ids", "starts"), "parts"))
        round_result = salted.groupBy("target", "part").applyInArrow(
            lambda shard: tasks.sort_shard(shard), _STEP_SCHEMA
        )
        outputs.append(store(round_result, suffixes="sum(suffixes)"))
    removals = store(
        union_all(
            output.frame.select("target", "doc_ids", "marks").dropna()
            for output in outputs
        )
    )
    for output in outputs:
        output.folder.remove()
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return map_marked_blocks(corpus, removals.frame, tasks.cut, schema)
