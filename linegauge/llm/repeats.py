"""Find the positions of duplicate keys in a corpus and join them back to their documents.

A corpus has one key for every few words, and one Spark row per key would cost several times the
key's size. Each task therefore packs its records for the same target into one row of binary columns.

A mark is an integer that a step attaches to a document, such as a position in its text. `target`
is the grouping key: marks are grouped by document block, and keys by evenly sized hash buckets.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from linegauge.llm.arrays import from_binary, mix64, find_run_offsets, to_binary
from linegauge.llm.corpus import Corpus, iter_blocks, compute_group_count, store
from linegauge.runtime import Written

MARKS_SCHEMA = "target long, doc_ids binary, marks binary"
MarkedBlocks = Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]

_KEYS_PER_BUCKET = 2**19
_KEYS_PER_BATCH = 2**19
_BYTES_PER_TARGET = 2**22
_BYTES_PER_STEP = 2**18

# The modulus and a multiplier of Lehmer's generator. Their product fits a signed 64-bit integer.
_MODULUS, _MULTIPLIER = 2**31 - 1, 950_706_376


class Occurrences(NamedTuple):
    """Keys of one or more 64-bit columns, each with its document id and position in that document."""

    keys: np.ndarray
    doc_ids: np.ndarray
    places: np.ndarray


def compute_block_count(corpus: Corpus) -> int:
    """Derive the block count from corpus size alone, so all steps agree even if the executor count changes."""
    return 32 + (corpus.n_bytes + 64 * corpus.n_documents) // _BYTES_PER_TARGET


def _assign_blocks(doc_ids: np.ndarray | Column, n_blocks: int) -> np.ndarray | Column:
    """Hash document ids to blocks. NumPy and Spark give the same result, including for negative ids."""
    return (doc_ids % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS % n_blocks


def group_by_target(targets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct targets, the indices that sort records by target, and the group offsets."""
    order = np.argsort(
        targets.astype(np.min_scalar_type(targets.max(initial=0))), kind="stable"
    )
    offsets = find_run_offsets(targets[order])
    return targets[order[offsets[:-1]]].astype(np.int64), order, offsets


def _pack(targets: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    targets, order, offsets = group_by_target(targets)
    packed = {
        name: to_binary(values.take(order, axis=0), offsets)
        for name, values in columns.items()
    }
    return pa.record_batch({"target": targets, **packed})


def pack_marks(doc_ids: np.ndarray, marks: np.ndarray, n_blocks: int) -> pa.Table:
    return pa.table(
        _pack(
            _assign_blocks(doc_ids, n_blocks),
            doc_ids=doc_ids,
            marks=marks.astype(np.int64),
        )
    )


def _find_duplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all occurrences of duplicate keys, and the redundant ones (all but one per key)."""
    order = np.argsort(keys[:, 0])
    adjacent_equal = np.diff(keys.take(order, axis=0), axis=0) == 0
    if not adjacent_equal[adjacent_equal[:, 0]].all():
        order = np.lexsort(keys.T)
        adjacent_equal = (np.diff(keys[order], axis=0) == 0).all(axis=1, keepdims=True)
    redundant_indices = np.flatnonzero(adjacent_equal[:, 0]) + 1
    is_redundant = np.zeros(len(keys), bool)
    is_redundant[order[redundant_indices]] = True
    is_duplicate = is_redundant.copy()
    is_duplicate[order[redundant_indices - 1]] = True
    return is_duplicate, is_redundant


def _partition_keys(occurrences: list[Occurrences], n_buckets: int) -> pa.RecordBatch:
    """Hash-partition a batch, sending each distinct key to its bucket once to avoid skew from hot keys.

    Known duplicates are flagged by a negative (bit-inverted) position, so they can go to any bucket.
    """
    keys, doc_ids, positions = map(np.concatenate, zip(*occurrences))
    is_duplicate, is_redundant = _find_duplicate_keys(keys)
    targets = (
        mix64(np.where(is_redundant, doc_ids.view(np.uint64), keys[:, 0])) >> 24
    ) % n_buckets
    keys[is_redundant] = 0
    return _pack(
        targets,
        keys=keys,
        doc_ids=doc_ids,
        places=np.where(is_duplicate, ~positions, positions).astype(np.int32),
    )


def _iter_partitioned_keys(
    occurrences: Iterator[Occurrences], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_keys = [], 0
    for batch in occurrences:
        buffer.append(batch)
        n_keys += len(batch.keys)
        if n_keys >= _KEYS_PER_BATCH:
            yield _partition_keys(buffer, n_buckets)
            buffer, n_keys = [], 0
    if buffer:
        yield _partition_keys(buffer, n_buckets)


def map_marked_blocks(
    corpus: Corpus,
    marks: DataFrame,
    func: Callable[[MarkedBlocks], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup all documents with their marks and apply `func` to each group.

    `func` receives small blocks of documents, each with the row indices and values of its marks.
    """

    def iter_marked_blocks(documents: pa.Table, packed: pa.Table) -> MarkedBlocks:
        doc_ids, values = (
            from_binary(packed[name], np.int64)[0] for name in ("doc_ids", "marks")
        )
        order = np.argsort(doc_ids)
        doc_ids, values = doc_ids[order], values[order]
        for block in iter_blocks(
            documents.sort_by("doc_id").to_batches(), _BYTES_PER_STEP
        ):
            ids = block["doc_id"].to_numpy()
            mark_slice = slice(
                np.searchsorted(doc_ids, ids[0]),
                np.searchsorted(doc_ids, ids[-1], side="right"),
            )
            yield block, np.searchsorted(ids, doc_ids[mark_slice]), values[mark_slice]

    documents = corpus.texts.withColumn(
        "target", _assign_blocks(col("doc_id"), compute_block_count(corpus))
    )
    cogrouped = documents.groupBy("target").cogroup(
        marks.select("target", "doc_ids", "marks").groupBy("target")
    )
    return cogrouped.applyInArrow(
        lambda texts, packed: func(iter_marked_blocks(texts, packed)), schema
    )


def mark_repeats(
    corpus: Corpus,
    extract_keys: Callable[..., Occurrences],
    estimated_keys: float,
    marks: DataFrame | None = None,
) -> Written:
    """Mark every place whose key also occurs at another place. The metric `marks` counts them.

    `occurrences` gets a block of documents and, if earlier `marks` are given, their rows and
    values. `expected` is about how many keys it returns in all, and only sizes the buckets.
    """
    n_buckets = compute_group_count(corpus.rows, estimated_keys, _KEYS_PER_BUCKET)
    n_blocks = compute_block_count(corpus)
    schema = "target long, keys binary, doc_ids binary, places binary"

    def partition_text_keys(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _iter_partitioned_keys(
            map(extract_keys, iter_blocks(batches, _BYTES_PER_STEP)), n_buckets
        )

    def partition_marked_keys(marked_blocks: MarkedBlocks) -> pa.Table:
        return pa.Table.from_batches(
            _iter_partitioned_keys(
                (extract_keys(*block) for block in marked_blocks), n_buckets
            )
        )

    def mark_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        doc_ids = from_binary(bucket["doc_ids"], np.int64)[0]
        positions = from_binary(bucket["places"], np.int32)[0]
        keys = from_binary(bucket["keys"], np.uint64)[0].reshape(len(positions), -1)
        is_duplicate = _find_duplicate_keys(keys)[0] | (positions < 0)
        return pack_marks(
            doc_ids[is_duplicate],
            np.maximum(positions, ~positions)[is_duplicate],
            n_blocks,
        )

    if marks is None:
        # Row order determines which copies of a key are redundant, so sort to keep task retries deterministic.
        bucketed_keys = corpus.texts.sortWithinPartitions("doc_id").mapInArrow(
            partition_text_keys, schema
        )
    else:
        bucketed_keys = map_marked_blocks(corpus, marks, partition_marked_keys, schema)
    duplicates = bucketed_keys.groupBy("target").applyInArrow(
        mark_bucket_duplicates, MARKS_SCHEMA
    )
    return store(duplicates, marks="coalesce(sum(length(marks) DIV 8), 0)")
