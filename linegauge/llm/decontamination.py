"""Detect benchmark text in training documents using suffix arrays, and drop contaminated documents.

A word-level suffix array is built for each corpus shard of a few megabytes. Every suffix of every
benchmark item is then binary-searched in it, extending the match one word at a time until it
fails. The corpus is never shuffled, and words are compared exactly, without hashing.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    expr,
    flatten,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from linegauge.llm.arrays import (
    sizes_to_offsets,
    concat_ranges,
    find_row_indices,
    find_run_offsets,
    split_words,
    to_struct_lists,
)
from linegauge.llm.corpus import Corpus, broadcast_value, map_blocks, store
from linegauge.runtime import union_all

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_SHARD_BYTES = 2**22
_MATCHES_SCHEMA = "doc_id long, n_words long, matches array<struct<start: long, end: long, item_id: string>>"

# Sentinels: in a shard, 0 marks the end of a text or a word outside the benchmark vocabulary. Items end in -1.
_STOP, _END_OF_ITEM = 0, -1

_COVERED_WORDS_SQL = """aggregate(matches, struct(0L AS words, 0L AS reach), (so_far, found) -> struct(
    so_far.words + greatest(found.end - greatest(found.start, so_far.reach), 0) AS words,
    greatest(so_far.reach, found.end) AS reach)).words"""


class _BenchmarkSuffixes(NamedTuple):
    """Suffixes of benchmark items, each with its item index and minimum match length in words."""

    item_ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    needed: np.ndarray


def _build_benchmark_suffixes(benchmark: pa.Table, window: int) -> _BenchmarkSuffixes:
    words = split_words(benchmark["text"], _SEPARATORS, lower=True)
    word_counts = np.diff(words.bounds)
    min_lengths = np.minimum(word_counts, window)
    suffix_counts = np.where(word_counts > 0, word_counts - min_lengths + 1, 0)
    items = np.repeat(np.arange(len(word_counts)), suffix_counts)
    symbols = np.insert(words.ids + 1, words.bounds[1:], _END_OF_ITEM)
    starts = concat_ranges(words.bounds[:-1], suffix_counts) + items
    return _BenchmarkSuffixes(
        benchmark["item_id"].combine_chunks(),
        words.vocabulary,
        symbols,
        starts,
        items,
        min_lengths[items],
    )


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Zero terminates a suffix, and `symbols` must end with a zero."""
    n_symbols = len(symbols)
    stop_positions = np.flatnonzero(symbols == _STOP)
    word_positions = np.flatnonzero(symbols)
    suffix_array = np.concatenate([stop_positions, word_positions])
    rank = np.empty(n_symbols, np.int64)
    rank[stop_positions] = np.arange(len(stop_positions))
    tied = np.arange(len(stop_positions), n_symbols)
    keys = symbols[word_positions]
    depth = 1
    while len(tied):
        sort_order = np.argsort(keys)
        suffix_array[tied] = suffix_array[tied[sort_order]]
        run_offsets = find_run_offsets(keys[sort_order])
        run_lengths = np.diff(run_offsets)
        rank[suffix_array[tied]] = np.repeat(tied[run_offsets[:-1]], run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        keys = rank[suffix_array[tied]] * n_symbols + rank[suffix_array[tied] + depth]
        depth = 2 * depth
    return suffix_array


def _lower_bounds(
    text: np.ndarray,
    suffix_array: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
):
    """Binary-search each suffix array range for the first rank whose symbol is at least its target."""
    low, high = low.copy(), high.copy()
    while len(active := np.flatnonzero(low < high)):
        mid = (low[active] + high[active]) // 2
        is_below = text[suffix_array[mid]] < targets[active]
        low[active[is_below]], high[active[~is_below]] = (
            mid[is_below] + 1,
            mid[~is_below],
        )
    return low


def _find_longest_matches(
    text: np.ndarray, suffixes: _BenchmarkSuffixes
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item index, start and length of the longest match at every position where an item matches."""
    suffix_array = build_suffix_array(text)
    match_items, match_ranks, lengths = np.empty((3, 0), np.int64)
    active = np.arange(len(suffixes.starts))
    low = np.zeros_like(active)
    high = np.full_like(active, len(text))
    # A suffix's search range only narrows, so its matches stay at index `offset + rank` in the match arrays.
    offset, depth = np.zeros_like(active), 0
    while len(active):
        targets = suffixes.symbols[suffixes.starts[active] + depth]
        low = _lower_bounds(text[depth:], suffix_array, targets, low, high)
        high = _lower_bounds(text[depth:], suffix_array, targets + 1, low, high)
        active, offset, low, high = np.stack([active, offset, low, high])[:, low < high]
        items = suffixes.items[active]
        min_lengths = suffixes.needed[active]
        depth = depth + 1
        if len(new_matches := np.flatnonzero(min_lengths == depth)):
            _, first_idx, inverse = np.unique(
                items[new_matches] * len(text) + low[new_matches],
                return_index=True,
                return_inverse=True,
            )
            first_idx = new_matches[first_idx]
            range_sizes = high[first_idx] - low[first_idx]
            offset[new_matches] = (
                len(lengths) + sizes_to_offsets(range_sizes)[:-1] - low[first_idx]
            )[inverse]
            match_items = np.append(
                match_items, np.repeat(items[first_idx], range_sizes)
            )
            match_ranks = np.append(
                match_ranks, concat_ranges(low[first_idx], range_sizes)
            )
            lengths = np.pad(lengths, (0, range_sizes.sum()))
        range_starts, first_idx = np.unique(
            (offset + low)[min_lengths <= depth], return_index=True
        )
        lengths[
            concat_ranges(range_starts, (high - low)[min_lengths <= depth][first_idx])
        ] = depth
    return match_items, suffix_array[match_ranks], lengths


def _search_shard(
    shard: pa.RecordBatch, suffixes: _BenchmarkSuffixes
) -> pa.RecordBatch:
    words = split_words(shard["text"], _SEPARATORS, lower=True)
    symbols = (
        pc.index_in(words.vocabulary, suffixes.vocabulary).fill_null(-1).to_numpy() + 1
    )
    text = np.insert(symbols[words.ids], words.bounds[1:], _STOP)
    doc_offsets = words.bounds + np.arange(len(shard) + 1)
    items, starts, lengths = _find_longest_matches(text, suffixes)
    sort_order = np.lexsort((starts, items))
    running_max_end = np.maximum.accumulate(
        (items * len(text) + starts + lengths)[sort_order]
    )
    maximal_idx = sort_order[find_run_offsets(running_max_end)[:-1]]
    maximal_idx = maximal_idx[np.argsort(starts[maximal_idx])]
    row_idx = find_row_indices(doc_offsets, starts[maximal_idx])
    starts = starts[maximal_idx] - doc_offsets[row_idx]
    item_ids = suffixes.item_ids.take(items[maximal_idx])
    matches = to_struct_lists(
        row_idx,
        len(shard),
        start=starts,
        end=starts + lengths[maximal_idx],
        item_id=item_ids,
    )
    return pa.record_batch(
        dict(doc_id=shard["doc_id"], n_words=np.diff(words.bounds), matches=matches)
    )


def _find_matches(
    corpus: Corpus, benchmark: DataFrame, window: int, block_bytes: int
) -> DataFrame:
    if window < 1:
        raise ValueError("A window has at least one word")
    items_df = (
        benchmark.selectExpr("CAST(item_id AS STRING) AS item_id", "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    size_bytes = items_df.selectExpr("sum(octet_length(text) + 64)").first()[0] or 1
    n_blocks = math.ceil(size_bytes / block_bytes)
    match_dfs = []
    for block_id in range(n_blocks):
        block_items = items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_id
        ).toArrow()
        suffixes_bc = broadcast_value(
            benchmark.sparkSession, _build_benchmark_suffixes(block_items, window)
        )
        block_matches_df = map_blocks(
            corpus.texts,
            lambda shard: _search_shard(shard, suffixes_bc.value),
            _MATCHES_SCHEMA,
            _SHARD_BYTES,
        )
        match_dfs.append(store(block_matches_df).frame)
        suffixes_bc.unpersist()
    matches_df = union_all(match_dfs)
    if n_blocks > 1:
        matches_df = matches_df.groupBy("doc_id", "n_words").agg(
            flatten(collect_list("matches")).alias("matches")
        )
    return matches_df.withColumn("matches", sort_array("matches")).withColumn(
        "n_hit", expr(_COVERED_WORDS_SQL)
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Find maximal exact matches of at least `window` words between each document and each benchmark item.

    Items shorter than `window` must match in full. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. `benchmark` must have `item_id` and `text` columns.
    It is broadcast in blocks of about `block_bytes`, and each block requires one corpus scan.

    Returns `doc_id`, `n_words`, `matches` and `n_hit` (the number of words covered by matches).
    Each match has `start` and exclusive `end` word offsets and a string `item_id`. No match is
    contained in another match of the same item.

    Null or empty texts and items never match. Items with a null ID are reported with a null
    `item_id`, and duplicate items are counted once. Texts are never truncated. Rows with a null
    `doc_id` are dropped, and the rest are deduplicated by `doc_id`, keeping the text that sorts
    last. Other columns are ignored. An empty corpus yields no rows, and an empty benchmark yields
    no matches.
    """
    return _find_matches(Corpus.of(documents), benchmark, window, block_bytes)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    block_bytes: int = 2**22,
) -> DataFrame:
    """Return the documents for which `find_benchmark_matches` finds no match, keeping all columns."""
    corpus = Corpus.of(documents)
    return corpus.without(
        _find_matches(corpus, benchmark, window, block_bytes).filter(
            "size(matches) > 0"
        )
    )
