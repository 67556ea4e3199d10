"""Group near-duplicate documents using MinHash LSH, odd sketches and exact Jaccard verification.

An odd sketch (Mitzenmacher, Pagh and Pham, 2014) compresses a document's MinHash signature into a
parity bitmap. Values that two signatures share cancel in the XOR of their sketches, so its popcount
estimates high similarities as accurately as the signatures would, in an eighth of the space.

1. Deduplicate documents with identical shingle sets.
2. Compare the sketches of documents in the same LSH bucket. The connected components of the
   candidate pairs are called neighbourhoods. An oversized bucket is added to a neighbourhood as a
   whole, and its comparisons are deferred to the next step.
3. Within each neighbourhood, verify pairs that pass the sketch filter against the full shingle sets.
   Pairs that are already connected are skipped, so only edges that merge components are emitted.
4. Process large neighbourhoods in overlapping chunks, which connects a large duplicate cluster in
   linear time. Documents left outside the largest component are pruned if they share too few
   shingles with other components to gain an edge. The few that remain are compared with the whole
   neighbourhood, one pair of chunks at a time.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    first,
    lit,
    pmod,
    xxhash64,
)

from linegauge.llm.arrays import (
    sizes_to_offsets,
    from_binary,
    mix64,
    concat_ranges,
    find_run_offsets,
    split_words,
    to_binary,
    window_hashes,
)
from linegauge.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    merge_component_labels,
)
from linegauge.llm.corpus import Corpus, compute_group_count, map_blocks, store
from linegauge.runtime import Written, broadcast_if_few_rows

NUM_PERMUTATIONS = 256
SKETCH_BITS = 1024

# Maximum LSH false negative rate for pairs exactly at the similarity threshold.
_MISS_RATE = 1e-5
# A pair passes the sketch filter unless its estimate is this many standard errors below the threshold.
_STANDARD_ERRORS = 5.5

_BLOCK_BYTES = 2**20
_MEMBERS_PER_SHARD = 2**14
_SHINGLES_PER_CHUNK = 2**19
# Total size of the rows in shingles, with a fixed overhead per row for the other columns.
_SHINGLE_VOLUME_SQL = "sum(n_shingles + 32)"
_PERMUTATIONS = (
    mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64)) >> 32
).astype(np.uint32) | 1


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text."""
    words = split_words(texts, lower=True)
    word_counts = np.diff(words.bounds)
    padding = shingle_words - 1
    # Zero-pad between texts so that a text shorter than a shingle still produces one.
    shingles = window_hashes(
        np.insert(words.hashes()[:, 0], np.repeat(words.bounds[1:], padding), 0),
        shingle_words,
    )
    starts = words.bounds[:-1] + padding * np.arange(len(word_counts))
    ends = starts + np.maximum(word_counts - padding, word_counts > 0)
    sorted_hashes = (
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    )
    return [hashes[find_run_offsets(hashes)[:-1]] for hashes in sorted_hashes]


def compute_minhash_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature row per set. Each value is hashed together with its position."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    values = (mix64(np.concatenate(shingle_sets)) >> 32).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((len(shingle_sets), NUM_PERMUTATIONS), np.uint64)
    signatures[sizes > 0] = np.transpose(
        [np.minimum.reduceat(values * factor, starts) for factor in _PERMUTATIONS]
    )
    return mix64(
        signatures * NUM_PERMUTATIONS + np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
    )


def build_odd_sketches(signatures: np.ndarray) -> np.ndarray:
    """Build an odd sketch for each signature by flipping one bit per MinHash value."""
    bits = (signatures >> 32).astype(np.int64) % SKETCH_BITS + SKETCH_BITS * np.arange(
        len(signatures)
    )[:, None]
    parities = (
        np.bincount(bits.ravel(), minlength=SKETCH_BITS * len(signatures)).astype(
            np.uint8
        )
        & 1
    )
    return np.packbits(parities).view(np.uint64).reshape(len(signatures), -1)


def estimate_jaccard_similarity(
    sketches: np.ndarray, other_sketches: np.ndarray
) -> np.ndarray:
    """Estimate Jaccard similarity from the Hamming distance between sketches."""
    hamming_distance = np.bitwise_count(sketches ^ other_sketches).sum(axis=-1)
    return 1 + SKETCH_BITS / (4 * NUM_PERMUTATIONS) * np.log(
        np.maximum(1 - 2 * hamming_distance / SKETCH_BITS, 1 / SKETCH_BITS)
    )


def _decode_sketches(rows: pa.Table) -> np.ndarray:
    return from_binary(rows["sketch"], np.uint64)[0].reshape(-1, SKETCH_BITS // 64)


class _NearDedupTasks(NamedTuple):
    """Executor-side processing steps, in execution order."""

    shingle_words: int
    percent: int

    def sketch(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = build_shingle_sets(batch["text"], self.shingle_words)
        signatures = compute_minhash_signatures(shingle_sets)
        threshold = self.percent / 100
        band_size = max(
            rows
            for rows in range(1, 17)
            if (1 - threshold**rows) ** (NUM_PERMUTATIONS // rows) <= _MISS_RATE
        )
        bands = (
            signatures[:, : NUM_PERMUTATIONS - NUM_PERMUTATIONS % band_size]
            .reshape(len(shingle_sets), -1, band_size)
            .sum(axis=2)
            .view(np.int64)
        )
        columns = {
            "doc_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "digest": pa.array(
                [xxhash.xxh3_128_digest(s) if len(s) else None for s in shingle_sets],
                pa.binary(),
            ),
            "bands": pa.array(list(bands), pa.list_(pa.int64())),
            "sketch": to_binary(build_odd_sketches(signatures)),
        }
        return pa.record_batch(columns)

    def compare_sketches(self, shard: pa.Table) -> pa.Table:
        """Compare sketches within each bucket, vectorized over the shard: rows one apart, then two apart, and so on."""
        shard = shard.sort_by("bucket")
        buckets = shard["bucket"].to_numpy()
        sketches = _decode_sketches(shard)
        doc_ids, nodes = np.unique(shard["doc_id"].to_numpy(), return_inverse=True)
        labels = np.arange(len(doc_ids))
        rows = np.arange(len(shard))
        bucket_ends = np.searchsorted(buckets, buckets, side="right")
        for offset in count(1):
            rows = rows[rows + offset < bucket_ends[rows]]
            if not len(rows):
                break
            unconnected = rows[labels[nodes[rows]] != labels[nodes[rows + offset]]]
            candidates = unconnected[
                self._may_be_linked(
                    sketches[unconnected], sketches[unconnected + offset]
                )
            ]
            labels = merge_component_labels(
                labels, nodes[candidates], nodes[candidates + offset]
            )
        is_relabelled = labels != np.arange(len(labels))
        return pa.table(
            {"a": doc_ids[labels[is_relabelled]], "b": doc_ids[is_relabelled]}
        )

    def with_shingles(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = [
            shingles.view(np.int64)
            for shingles in build_shingle_sets(batch["text"], self.shingle_words)
        ]
        return batch.drop_columns("text").append_column(
            "shingles", pa.array(shingle_sets, pa.list_(pa.int64()))
        )

    def confirm(self, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("cell")
        doc_ids = shard["doc_id"].to_numpy()
        component_ids = shard["component_id"].to_numpy()
        sketches = _decode_sketches(shard)
        shingle_sets = shard["shingles"].combine_chunks()
        edges = []
        shingles = shingle_sets.values.to_numpy()
        offsets = shingle_sets.offsets.to_numpy().astype(np.int64)
        for start, end in pairwise(find_run_offsets(shard["cell"].to_numpy())):
            cell_sets = (
                shingles[offsets[start] : offsets[end]],
                offsets[start : end + 1] - offsets[start],
            )
            edges += [
                (start + a, start + b)
                for a, b in self._new_links(
                    *cell_sets, sketches[start:end], component_ids[start:end]
                )
            ]
        a, b = doc_ids[np.array(edges, np.int64).reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    def _may_be_linked(
        self, sketches: np.ndarray, other_sketches: np.ndarray
    ) -> np.ndarray:
        threshold = self.percent / 100
        margin = (
            _STANDARD_ERRORS * math.sqrt(threshold * (1 - threshold) / NUM_PERMUTATIONS)
            + 2 / NUM_PERMUTATIONS
        )
        return (
            estimate_jaccard_similarity(sketches, other_sketches) >= threshold - margin
        )

    def _new_links(
        self,
        shingles: np.ndarray,
        offsets: np.ndarray,
        sketches: np.ndarray,
        component_ids: np.ndarray,
    ):
        """Yield the row pairs that merge separate components, verified by exact Jaccard similarity."""
        unique_shingles, shingles = np.unique(shingles, return_inverse=True)
        last_seen_row = np.full(len(unique_shingles), -1, np.int32)
        sizes = np.diff(offsets)
        labels = component_ids.copy()
        for row in range(len(sizes) - 1):
            candidates = row + 1 + np.flatnonzero(labels[row + 1 :] != labels[row])
            candidates = candidates[
                self._may_be_linked(sketches[row], sketches[candidates])
            ]
            if not len(candidates):
                continue
            last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            intersection_sizes = np.add.reduceat(
                is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            matches = candidates[
                100 * intersection_sizes
                >= self.percent * (sizes[row] + sizes[candidates] - intersection_sizes)
            ]
            matched_labels, first_indices = np.unique(
                labels[matches], return_index=True
            )
            labels[np.isin(labels, matched_labels)] = labels[row]
            yield from (
                (row, other_row) for other_row in matches[first_indices].tolist()
            )


def _prepare_join_side(materialized: Written) -> DataFrame:
    """Broadcast a materialized join input if it is small; otherwise let Spark split its skewed keys."""
    return broadcast_if_few_rows(materialized.frame, materialized.rows)


class _NearDedupJobs(NamedTuple):
    """Spark jobs, in execution order. Their intermediate results are deleted when `scratch` closes."""

    corpus: Corpus
    steps: _NearDedupTasks
    chunk_documents: int
    scratch: ExitStack

    def groups(self) -> DataFrame:
        schema = "doc_id long, n_shingles long, digest binary, bands array<long>, sketch binary"
        sketches = self._store(
            map_blocks(self.corpus.texts, self.steps.sketch, schema, _BLOCK_BYTES)
        ).frame
        shared_columns = (
            first(name).alias(name) for name in ("n_shingles", "bands", "sketch")
        )
        by_digest = sketches.filter("digest IS NOT NULL").groupBy("digest")
        unique_sets = self._store(
            by_digest.agg(F.min("doc_id").alias("doc_id"), *shared_columns)
        ).frame
        components = self._confirmed_components(
            self._members(unique_sets, self._neighbourhoods(unique_sets))
        )
        groups = unique_sets.join(_prepare_join_side(components), "doc_id", "left")
        groups = groups.selectExpr(
            "digest", "coalesce(component_id, doc_id) AS component_id"
        )
        return sketches.join(groups, "digest", "left").selectExpr(
            "doc_id", "n_shingles", "coalesce(component_id, doc_id) AS component_id"
        )

    def _neighbourhoods(self, unique_sets: DataFrame) -> Written:
        bucket_entries = unique_sets.select("doc_id", explode("bands").alias("bucket"))
        bucket_sizes = bucket_entries.groupBy("bucket").agg(
            F.count("*").alias("size"), F.min("doc_id").alias("first")
        )
        collisions = self._store(
            bucket_entries.join(
                self._store(bucket_sizes.filter("size > 1")).frame, "bucket"
            )
        )
        is_oversized = col("size") > self.chunk_documents
        n_shards = compute_group_count(
            bucket_entries, collisions.rows, _MEMBERS_PER_SHARD
        )
        candidate_edges = (
            collisions.frame.filter(~is_oversized)
            .join(unique_sets, "doc_id")
            .select(
                "bucket",
                "doc_id",
                "sketch",
                pmod(xxhash64("bucket"), lit(n_shards)).alias("shard"),
            )
            .transform(_find_edges_by_shard, self.steps.compare_sketches)
        )
        return self._connect(
            candidate_edges.union(
                collisions.frame.filter(is_oversized).select("first", "doc_id")
            ).distinct()
        )

    def _members(self, unique_sets: DataFrame, neighbourhoods: Written) -> Written:
        texts = self.corpus.texts.join(
            _prepare_join_side(neighbourhoods), "doc_id"
        ).toDF("doc_id", "text", "neighbourhood")
        schema = "doc_id long, neighbourhood long, shingles array<long>"
        shingled = map_blocks(texts, self.steps.with_shingles, schema, _BLOCK_BYTES)
        members = shingled.join(
            unique_sets.select("doc_id", "n_shingles", "sketch"), "doc_id"
        )
        return self._store(members, volume=f"coalesce({_SHINGLE_VOLUME_SQL}, 0)")

    def _confirmed_components(self, members: Written) -> Written:
        chunk_counts = members.frame.groupBy("neighbourhood").agg(
            self._chunk_count().alias("chunks")
        )
        large_neighbourhoods = self._store(chunk_counts.filter("chunks > 1"))
        # Assign each member of a large neighbourhood to two chunks so that the overlap connects them.
        chunk_ids_sql = "transform(array(1, 2), draw -> pmod(xxhash64(doc_id, draw), coalesce(2 * chunks, 1)))"
        cells = (
            members.frame.join(
                _prepare_join_side(large_neighbourhoods), "neighbourhood", "left"
            )
            .selectExpr("*", f"explode(array_distinct({chunk_ids_sql})) AS chunk")
            .selectExpr(
                "*", "xxhash64(neighbourhood, chunk) AS cell", "doc_id AS component_id"
            )
        )
        initial_components = self._connect(
            self._links_within(cells, members.metrics["volume"])
        )
        if not large_neighbourhoods.rows:
            return initial_components
        labelled_members = (
            members.frame.join(
                _prepare_join_side(large_neighbourhoods), "neighbourhood", "left_semi"
            )
            .join(_prepare_join_side(initial_components), "doc_id", "left")
            .withColumn("component_id", coalesce("component_id", "doc_id"))
        )
        return self._connect(
            self._links_across_chunks(labelled_members).union(initial_components.frame)
        )

    def _links_across_chunks(self, members: DataFrame) -> DataFrame:
        """Compare members outside their neighbourhood's largest component (flagged `loose`) with all others."""
        component_sizes = members.groupBy("neighbourhood", "component_id").count()
        largest_components = component_sizes.groupBy("neighbourhood").agg(
            expr("max(struct(count, component_id)).component_id AS largest")
        )
        members = members.join(
            _prepare_join_side(self._store(largest_components)), "neighbourhood"
        )
        members = members.selectExpr("*", "component_id != largest AS loose")
        members = members.filter("NOT loose").unionByName(self._still_linkable(members))
        chunk_counts = members.groupBy("neighbourhood").agg(
            self._chunk_count("loose").alias("n_loose"),
            self._chunk_count("NOT loose").alias("n_settled"),
            expr(f"{_SHINGLE_VOLUME_SQL} AS volume"),
        )
        chunk_counts = self._store(
            chunk_counts.filter("n_loose > 0"),
            volume="coalesce(sum(2 * n_loose * volume), 0)",
        )
        cells = (
            members.join(_prepare_join_side(chunk_counts), "neighbourhood")
            .selectExpr(
                "*",
                "IF(loose, 0, n_loose) + pmod(xxhash64(doc_id), IF(loose, n_loose, n_settled)) AS own",
            )
            .selectExpr(
                "*",
                "explode(sequence(0, n_loose - 1 + IF(loose, n_settled, 0))) AS other",
            )
            .selectExpr(
                "*",
                "xxhash64(neighbourhood, least(own, other), greatest(own, other)) AS cell",
            )
        )
        # Every `loose` chunk is paired with at least one other chunk, which also covers its internal pairs.
        return self._links_within(
            cells.filter("own != other"), chunk_counts.metrics["volume"]
        )

    def _still_linkable(self, members: DataFrame) -> DataFrame:
        """Keep `loose` members that share enough shingles with other components to match. Most only share boilerplate."""
        doc_shingles = members.select(
            "doc_id",
            "n_shingles",
            "component_id",
            "loose",
            explode("shingles").alias("shingle"),
        )
        is_shared = expr(
            "bool_or(loose) AND min(component_id) != max(component_id) AS wanted"
        )
        shared_shingles = self._store(
            doc_shingles.groupBy("shingle").agg(is_shared).filter("wanted")
        )
        shared_counts = (
            doc_shingles.filter("loose")
            .join(_prepare_join_side(shared_shingles), "shingle")
            .groupBy("doc_id", "n_shingles")
            .count()
        )
        candidates = self._store(
            shared_counts.filter(f"100 * count >= {self.steps.percent} * n_shingles")
        )
        return members.join(_prepare_join_side(candidates), "doc_id", "left_semi")

    def _links_within(self, cells: DataFrame, volume: int) -> DataFrame:
        shard = pmod(
            "cell", lit(compute_group_count(cells, volume, _SHINGLES_PER_CHUNK))
        ).alias("shard")
        sharded_cells = cells.select(
            shard, "cell", "doc_id", "component_id", "sketch", "shingles"
        )
        return _find_edges_by_shard(sharded_cells, self.steps.confirm)

    def _chunk_count(self, condition: str = "true") -> Column:
        """Return the number of chunks needed to bound both the documents and the shingles per chunk."""
        return expr(
            f"""ceil(greatest(count_if({condition}) / {self.chunk_documents},
            least(count_if({condition}), sum(IF({condition}, n_shingles, 0)) / {_SHINGLES_PER_CHUNK})))"""
        )

    def _store(self, df: DataFrame, **metrics: str) -> Written:
        return self.scratch.enter_context(store(df, **metrics))

    def _connect(self, edges: DataFrame) -> Written:
        return self.scratch.enter_context(connected_components(edges))


def _find_edges_by_shard(
    rows: DataFrame, step: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    return rows.groupBy("shard").applyInArrow(lambda shard: step(shard), EDGE_SCHEMA)


@contextmanager
def _find_duplicate_groups(
    corpus: Corpus, shingle_words: int, percent: int, chunk_documents: int
) -> Iterator[DataFrame]:
    if shingle_words < 1 or not 50 <= percent <= 100:
        raise ValueError(
            "A shingle has at least one word, and odd sketches need a similarity of 50 to 100 percent"
        )
    with ExitStack() as scratch:
        yield _NearDedupJobs(
            corpus, _NearDedupTasks(shingle_words, percent), chunk_documents, scratch
        ).groups()


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    chunk_documents: int = 1024,
) -> DataFrame:
    """Group documents whose word shingle sets have a Jaccard similarity of at least `percent`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text shorter than `shingle_words`
    produces one shingle. Matched pairs have no false positives, and the false negative rate at the
    threshold is below 1 in 100,000. `chunk_documents` only limits how much a task compares at once.

    Returns `doc_id`, `n_shingles` and `component_id`, the smallest id in the connected component.
    Null or empty texts have no shingles and no matches. Texts are never truncated. Rows with a
    null id are dropped, and duplicate ids are deduplicated by keeping the maximum text. Other
    columns are ignored, and empty input returns an empty DataFrame.
    """
    with _find_duplicate_groups(
        Corpus.of(documents), shingle_words, percent, chunk_documents
    ) as groups:
        return store(groups).frame


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    chunk_documents: int = 1024,
) -> DataFrame:
    """Keep the document with the smallest id in each `group_near_duplicates` group, preserving all columns."""
    corpus = Corpus.of(documents)
    with _find_duplicate_groups(
        corpus, shingle_words, percent, chunk_documents
    ) as groups:
        return corpus.without(groups.filter("doc_id != component_id"))
