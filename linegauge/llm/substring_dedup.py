"""Remove passages that repeat anywhere in a corpus, using difference-cover anchors.

A difference cover of a period contains, for every shift, two residues that differ by that shift.
Any two copies of a passage therefore reach a cover position at the same word within one period,
regardless of alignment. Only the anchors, the word n-grams at cover positions, are hashed and
compared. Each duplicate anchor is then extended in both directions to the full windows containing
it, which are compared by 128-bit hashes. This finds every duplicate without generating pairs.
"""

from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from linegauge.llm.arrays import (
    remove_spans,
    from_binary,
    merge_spans,
    mix64,
    concat_ranges,
    split_words,
    to_struct_lists,
    window_hashes,
)
from linegauge.llm.corpus import Corpus
from linegauge.llm.repeats import (
    MarkedBlocks,
    Occurrences,
    mark_repeats,
    map_marked_blocks,
)

_MAX_PERIOD = 37


def difference_cover(period: int) -> tuple[int, ...]:
    """Return a smallest set of residues whose differences cover every residue modulo `period`."""
    candidates = (
        (0, *residues)
        for size in count()
        for residues in combinations(range(1, period), size)
    )
    return next(
        cover
        for cover in candidates
        if len({(a - b) % period for a in cover for b in cover}) == period
    )


def _hash_windows_at(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Hash the window of `length` words at each start position."""
    keys = word_hashes.take(starts, axis=0)
    for offset in range(1, length):
        keys = mix64(keys) + word_hashes[offset:].take(starts, axis=0)
    return keys


def remove_repeated_passages(
    documents: DataFrame, window: int = 35, period: int = 21
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    All copies are removed, including those within a single document. Words are split on ASCII
    whitespace and compared without normalisation. `period` only trades off the number of anchors
    against their length, which is `window - period + 1` words.

    Returns `doc_id`, `n_words`, `removed` (maximal spans of word positions, end exclusive) and
    `text` (the remaining text, with its spacing preserved). Null text is treated as empty, and
    texts shorter than a window are unchanged. Long texts are never truncated. Rows with a null id
    are dropped, and rows are deduplicated by id, keeping the maximum text. Other columns are
    ignored, and empty input gives empty output.
    """
    if not 1 <= period <= min(window, _MAX_PERIOD):
        raise ValueError(
            f"The period must lie between 1 and the window, and be at most {_MAX_PERIOD}"
        )
    anchor_words = window - period + 1
    is_covered = np.isin(np.arange(period), difference_cover(period))

    def extract_anchors(block: pa.RecordBatch) -> Occurrences:
        words = split_words(block["text"])
        sizes = np.diff(words.bounds)
        sizes = np.where(sizes < window, 0, sizes - anchor_words + 1)
        rows = np.repeat(np.arange(len(sizes)), sizes)
        positions = concat_ranges(np.zeros_like(sizes), sizes)
        anchor_indices = np.flatnonzero(is_covered[positions % period])
        rows = rows[anchor_indices]
        positions = positions[anchor_indices]
        keys = _hash_windows_at(
            words.hashes(), words.bounds[rows] + positions, anchor_words
        )
        return Occurrences(keys, block["doc_id"].to_numpy()[rows], positions)

    def extend_anchors(
        block: pa.RecordBatch, rows: np.ndarray, anchors: np.ndarray
    ) -> Occurrences:
        marked_rows, rows = np.unique(rows, return_inverse=True)
        block = block.take(marked_rows)
        words = split_words(block["text"])
        max_start = np.diff(words.bounds)[rows] - window
        rows, starts, ends = merge_spans(
            rows,
            np.maximum(anchors - period + 1, 0),
            np.minimum(anchors, max_start) + 1,
        )
        rows = np.repeat(rows, ends - starts)
        positions = concat_ranges(starts, ends - starts)
        keys = window_hashes(words.hashes(lanes=2), window).take(
            words.bounds[rows] + positions, axis=0
        )
        return Occurrences(keys, block["doc_id"].to_numpy()[rows], positions)

    def deduplicate_block(
        block: pa.RecordBatch, rows: np.ndarray, duplicate_starts: np.ndarray
    ) -> pa.RecordBatch:
        words, (data, offsets) = split_words(block["text"]), from_binary(block["text"])
        rows, starts, ends = merge_spans(
            rows, duplicate_starts, duplicate_starts + window
        )
        word_offsets = np.append(words.first_bytes, len(data))
        byte_ends = np.minimum(
            word_offsets[words.bounds[rows] + ends], offsets[rows + 1]
        )
        cleaned = remove_spans(
            data, offsets, word_offsets[words.bounds[rows] + starts], byte_ends
        ).view(pa.string())
        removed = to_struct_lists(rows, len(block), start=starts, end=ends)
        return pa.record_batch(
            dict(
                doc_id=block["doc_id"],
                n_words=np.diff(words.bounds),
                removed=removed,
                text=cleaned,
            )
        )

    def deduplicate_blocks(marked_blocks: MarkedBlocks) -> pa.Table:
        return pa.Table.from_batches(
            deduplicate_block(*block) for block in marked_blocks
        )

    corpus = Corpus.of(documents)
    with mark_repeats(
        corpus, extract_anchors, corpus.n_bytes / 4 * is_covered.mean()
    ) as duplicate_anchors:
        estimated_windows = duplicate_anchors.metrics["marks"] * 2 / is_covered.mean()
        duplicate_windows = mark_repeats(
            corpus, extend_anchors, estimated_windows, duplicate_anchors.frame
        )
    schema = "doc_id long, n_words long, removed array<struct<start: long, end: long>>, text string"
    return map_marked_blocks(
        corpus, duplicate_windows.frame, deduplicate_blocks, schema
    )
