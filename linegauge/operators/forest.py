"""Distributed isolation forest training and scoring.

Fitting takes one scan to sample a few hundred rows per tree, then a small shuffle to build the
trees in parallel. Scoring sends only the feature columns through Arrow to tasks that hold the
broadcast forest. Model size is bounded by the settings, regardless of data volume.

Several forests can be fitted and applied in the same scans. A `slot` column then holds the index
of the forest each row belongs to.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    floor,
    get,
    lit,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from linegauge.functions.numbers import deterministic_uniform
from linegauge.kernels.isolation_trees import LEAF, LeafIndex, grow_tree
from linegauge.operators.moments import Scaling, fit_scaling
from linegauge.schemas import DOUBLE, INT, MEASURES, STRING, extend_schema, struct_of

NODE_SCHEMA = struct_of(
    tree_id=INT, node_id=INT, depth=INT, feature=STRING, cut=DOUBLE, n_rows=INT
)

# Together these limits cap each collect and broadcast at about two million nodes.
MAX_TREES = 1000
MAX_SAMPLED_ROWS = 2**17
MOST_FORESTS_AT_ONCE = 8


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters. Each tree is fitted on its own sample of `sample_size` rows."""

    trees: int = 200
    sample_size: int = 256
    seed: int = 42
    features: tuple[str, ...] = MEASURES

    def __post_init__(self):
        if not (
            1 <= self.trees <= MAX_TREES
            and 1 <= self.trees * self.sample_size <= MAX_SAMPLED_ROWS
        ):
            raise ValueError(
                f"trees must be from 1 to {MAX_TREES}, and times sample_size at most {MAX_SAMPLED_ROWS}"
            )


@dataclass(frozen=True)
class Forest:
    """A fitted forest. `nodes` follows `NODE_SCHEMA`, with split thresholds standardised by `scaling`."""

    scaling: Scaling
    nodes: pa.Table

    def arrays(self) -> dict:
        """Return the forest as NumPy arrays indexed by tree and node."""
        nodes = self.nodes
        features = self.scaling.features
        indices = nodes["tree_id"].to_numpy(), nodes["node_id"].to_numpy()
        shape = indices[0].max() + 1, indices[1].max() + 1
        split_features = np.full(shape, LEAF, np.int16)
        thresholds = np.zeros(shape)
        row_counts = np.zeros(shape, np.int32)
        split_features[indices] = (
            pc.index_in(nodes["feature"], pa.array(features)).fill_null(LEAF).to_numpy()
        )
        thresholds[indices] = nodes["cut"].to_numpy()
        row_counts[indices] = nodes["n_rows"].to_numpy()
        return {
            "trees": (split_features, thresholds, row_counts, len(features)),
            **_scaling_arrays(self.scaling),
        }


def _scaling_arrays(scaling: Scaling) -> dict[str, np.ndarray]:
    """Return the feature means and standard deviations as NumPy arrays.

    A zero standard deviation is replaced with 1, which is safe because trees never split on a
    constant feature.
    """
    return {
        "means": np.array([scaling.means[name] for name in scaling.features]),
        "deviations": np.array(
            [scaling.deviations[name] or 1.0 for name in scaling.features]
        ),
    }


def _sample_rows_per_tree(
    df: DataFrame,
    slot: Column,
    row_counts: Sequence[int],
    key_cols: Sequence[str],
    settings: ForestSettings,
) -> DataFrame:
    """Assign each tree a random bucket of rows, with a per-tree random sort key in `draw`.

    Rows are hashed into buckets of two to four times the sample size, and trees are assigned to
    buckets round-robin; a smaller table forms a single bucket. The rows with the lowest `draw` in
    a bucket are a uniform sample of the whole table. Both the bucket and `draw` hash the row's
    key, so the sample is independent of row order.
    """
    target_bucket_size = 2 * max(settings.sample_size, 256)
    num_buckets = get(
        array(
            *(
                lit(max(1, count // target_bucket_size)).cast("long")
                for count in row_counts
            )
        ),
        slot,
    )
    bucket_id = floor(deterministic_uniform(settings.seed, *key_cols) * num_buckets)
    tree_ids = when(
        bucket_id < settings.trees,
        sequence(bucket_id, lit(settings.trees - 1), num_buckets),
    )
    return df.withColumn("tree_id", explode(tree_ids)).select(
        slot.alias("slot"),
        "tree_id",
        xxhash64(lit(settings.seed), "tree_id", *key_cols).alias("draw"),
        *(col(name).cast("double") for name in settings.features),
    )


def fit_forests(
    df: DataFrame,
    slot: Column,
    scalings: Sequence[Scaling],
    settings: ForestSettings,
    key_cols: Sequence[str],
) -> list[Forest]:
    """Fit one forest per scaling, using the rows whose `slot` equals its index in `scalings`."""
    if len(scalings) > MOST_FORESTS_AT_ONCE:
        raise ValueError(
            f"At most {MOST_FORESTS_AT_ONCE} forests can be fitted in one pass"
        )
    features = list(settings.features)
    sample_size = settings.sample_size
    seed = settings.seed % 2**64
    scaling_params = [_scaling_arrays(scaling) for scaling in scalings]
    feature_names = np.array([*features, None])
    output_schema = extend_schema(NODE_SCHEMA, slot=INT)
    arrow_schema = to_arrow_schema(output_schema)

    def fit_tree(bucket: pa.Table) -> pa.Table:
        slot_id = bucket["slot"][0].as_py()
        tree_id = bucket["tree_id"][0].as_py()
        sample_indices = np.argsort(bucket["draw"].to_numpy())[:sample_size]
        points = np.column_stack(
            [bucket[name].to_numpy()[sample_indices] for name in features]
        )
        points = (points - scaling_params[slot_id]["means"]) / scaling_params[slot_id][
            "deviations"
        ]
        node_ids, depths, split_features, thresholds, row_counts = zip(
            *grow_tree(points, np.random.default_rng([seed, tree_id]))
        )
        columns = [
            [tree_id] * len(node_ids),
            node_ids,
            depths,
            feature_names[list(split_features)],
            thresholds,
            row_counts,
            [slot_id] * len(node_ids),
        ]
        return pa.table(columns, schema=arrow_schema)

    sampled_df = _sample_rows_per_tree(
        df, slot, [scaling.rows for scaling in scalings], key_cols, settings
    )
    # The samples are small but CPU-intensive to fit, so Spark must not coalesce their partitions.
    num_partitions = min(
        settings.trees, df.sparkSession.sparkContext.defaultParallelism
    )
    nodes = (
        sampled_df.repartition(num_partitions, "slot", "tree_id")
        .groupBy("slot", "tree_id")
        .applyInArrow(fit_tree, output_schema)
        .toArrow()
    )
    return [
        Forest(
            scaling,
            nodes.filter(pc.equal(nodes["slot"], slot_id))
            .drop_columns("slot")
            .combine_chunks(),
        )
        for slot_id, scaling in enumerate(scalings)
    ]


def fit_forest(
    facts: DataFrame,
    settings: ForestSettings = ForestSettings(),
    key_cols: Sequence[str] = ("production_id",),
) -> Forest | None:
    """Fit a forest on standardised measures, or return None for empty input. `key_cols` must be a unique key."""
    scaling = fit_scaling(facts, settings.features)
    return (
        fit_forests(facts, lit(0), [scaling], settings, key_cols)[0]
        if scaling.rows
        else None
    )


class ForestScorer:
    """Broadcasts forests once and exposes scoring as column expressions for batch and streaming queries."""

    def __init__(self, spark: SparkSession, forests: Sequence[Forest]):
        if len(forests) > MOST_FORESTS_AT_ONCE:
            raise ValueError(
                f"At most {MOST_FORESTS_AT_ONCE} forests can be broadcast together"
            )
        self._features = forests[0].scaling.features
        self._forests = spark.sparkContext.broadcast(
            [forest.arrays() for forest in forests]
        )

    def raw_score(self, slot: Column | int = 0) -> Column:
        """Return the anomaly score from 0 to 1, where higher is more anomalous."""
        return self._evaluate(LeafIndex.scores, ["score"], slot)["score"]

    def contributions(self, slot: Column | int = 0) -> Column:
        """Return a struct of per-feature contributions that sum to log2(2 * raw score)."""
        return self._evaluate(LeafIndex.contributions, self._features, slot)

    def _evaluate(
        self, method: Callable, output_fields: list[str], slot: Column | int
    ) -> Column:
        broadcast_forests = self._forests

        @arrow_udf(struct_of(**dict.fromkeys(output_fields, DOUBLE)))
        def isolation_forest(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            leaf_index_cache = {}
            for batch in batches:
                slots = np.asarray(batch[0])
                points = np.column_stack(batch[1:])
                result = np.empty((len(slots), len(output_fields)))
                for slot_id in np.unique(slots):
                    forest = broadcast_forests.value[slot_id]
                    mask = slots == slot_id
                    if slot_id not in leaf_index_cache:
                        leaf_index_cache[slot_id] = LeafIndex(*forest["trees"])
                    scaled = (points[mask] - forest["means"]) / forest["deviations"]
                    result[mask] = method(leaf_index_cache[slot_id], scaled).reshape(
                        len(scaled), -1
                    )
                yield pa.StructArray.from_arrays(list(result.T), output_fields)

        return isolation_forest(
            lit(slot), *(col(name).cast("double") for name in self._features)
        )
