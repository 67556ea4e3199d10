"""Connected components of a document graph, computed by randomised contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from linegauge.llm.corpus import store
from linegauge.runtime import Written

EDGE_SCHEMA = "a long, b long"


def merge_component_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return each node's component label (smallest reachable index) after adding edges from `src` to `dst`."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := labels[labels], labels):
            labels = grandparents
    return labels


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if endpoints := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        doc_ids, edges = np.unique(np.hstack(endpoints), return_inverse=True)
        labels = merge_component_labels(np.arange(len(doc_ids)), *edges.reshape(2, -1))
        yield pa.record_batch({"doc_id": doc_ids, "component_id": doc_ids[labels]})


def connected_components(
    edges: DataFrame, max_local_edges: int = 2**20, seed: int = 0
) -> Written:
    """Return `doc_id` and `component_id` (the smallest reachable id) for every node in `edges`.

    Each round merges every node into its neighbour with the smallest hash, which shrinks any graph by a
    constant fraction. Once at most `max_local_edges` edges remain, a single task processes them.
    """
    with store(edges) as stored_edges:
        if stored_edges.rows <= max_local_edges:
            return store(
                stored_edges.frame.coalesce(1).mapInArrow(
                    _compute_local_components, "doc_id long, component_id long"
                )
            )
        neighbours = stored_edges.frame.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (doc_id, neighbour)"
        )
        min_hash_neighbour = F.min(
            struct(xxhash64(lit(seed), "neighbour"), "neighbour")
        )["neighbour"]
        with store(
            neighbours.groupBy("doc_id").agg(min_hash_neighbour.alias("parent"))
        ) as parents:
            contracted = stored_edges.frame
            for endpoint in "ab":
                parent_map = parents.frame.toDF(endpoint, "parent")
                contracted = (
                    contracted.join(parent_map, endpoint)
                    .withColumn(endpoint, col("parent"))
                    .drop("parent")
                )
            contracted = (
                contracted.filter("a != b")
                .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
                .distinct()
            )
            with connected_components(contracted, max_local_edges, seed + 1) as roots:
                doc_roots = parents.frame.join(
                    roots.frame.toDF("parent", "root"), "parent", "left"
                )
                doc_roots = doc_roots.selectExpr(
                    "doc_id", "coalesce(root, parent) AS root"
                )
                min_doc_ids = doc_roots.groupBy("root").agg(
                    F.min("doc_id").alias("component_id")
                )
                with store(min_doc_ids) as component_ids:
                    return store(
                        doc_roots.join(component_ids.frame, "root").drop("root")
                    )
