"""Cluster facts into operating regimes with k-means on the standardised measures.

Centres are initialised with k-means||. Each round samples candidate centres from the facts,
weighted by squared distance to the nearest existing candidate, so even small outlying clusters
are found. The facts are then aggregated by candidate, and the weighted means are clustered.
From there, a few iterations over all facts are enough to converge. Sampling is hash-based and
sums are exact, so the result does not depend on how the facts are partitioned.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, log1p, struct

from linegauge.functions.columns import alias_expressions
from linegauge.functions.numbers import to_hundredths_sql, deterministic_uniform
from linegauge.kernels.seeding import find_nearest_centres, seed_centres
from linegauge.operators.moments import Scaling, fit_scaling
from linegauge.runtime import create_local_df
from linegauge.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    MEASURES,
    TableSpec,
    extend_schema,
    struct_of,
)

REGIME_CENTRES = TableSpec(
    "regime_centres",
    struct_of(regime=INT, units=BIGINT, **dict.fromkeys(MEASURES, DOUBLE)),
)

INIT_ROUNDS = 3
CANDIDATES_PER_REGIME = 24
INIT_TRIALS = 64
_SCALED_COLUMNS = [f"_z_{measure}" for measure in MEASURES]
_SUM_AGGREGATES = {
    "units": "count(*)",
    **{measure: f"sum({to_hundredths_sql(measure)})" for measure in MEASURES},
}

Point = tuple[float, ...]


def _with_scaled_measures(facts: DataFrame, scaling: Scaling) -> DataFrame:
    return facts.withColumns(
        {
            name: scaling.standardized(measure)
            for name, measure in zip(_SCALED_COLUMNS, MEASURES)
        }
    )


def _squared_distance_sql(centre: Point) -> str:
    """Return a SQL expression for the squared Euclidean distance to a centre."""
    return " + ".join(
        f"({name} - {value!r}D) * ({name} - {value!r}D)"
        for name, value in zip(_SCALED_COLUMNS, centre)
    )


def _with_nearest_centre(
    scaled_df: DataFrame, output_col: str, centres: list[Point]
) -> DataFrame:
    """Add the index of the nearest centre as `output_col` and the squared distance to it as `_gap`."""
    distance_cols = {
        f"_gap_{index}": expr(_squared_distance_sql(centre))
        for index, centre in enumerate(centres)
    }
    when_clauses = " ".join(
        f"WHEN {name} THEN {index}" for index, name in enumerate(distance_cols)
    )
    distances_df = scaled_df.withColumns(distance_cols).withColumn(
        "_gap", least(*distance_cols, lit(np.inf))
    )
    return distances_df.withColumn(
        output_col, expr(f"CASE _gap {when_clauses} END")
    ).drop(*distance_cols)


@dataclass(frozen=True)
class RegimeModel:
    """Fitted k-means model. Facts are assigned to the nearest of `anchors`; `centres` are the resulting cluster means."""

    scaling: Scaling
    anchors: list[Point]
    centres: list[Point]
    sizes: list[int]

    def assign(self, facts: DataFrame) -> DataFrame:
        """Add `regime` and the standardised `distance` to its centre."""
        if not self.anchors:
            return facts.withColumns(
                {"regime": lit(None).cast("int"), "distance": lit(None).cast("double")}
            )
        when_clauses = " ".join(
            f"WHEN {index} THEN {_squared_distance_sql(centre)}"
            for index, centre in enumerate(self.centres)
        )
        assigned_df = _with_nearest_centre(
            _with_scaled_measures(facts, self.scaling), "regime", self.anchors
        )
        return assigned_df.select(
            *facts.columns,
            "regime",
            expr(f"sqrt(CASE regime {when_clauses} END) AS distance"),
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return each regime's size and its centre in the measures' original units."""
        means = self.scaling.means
        stddevs = self.scaling.deviations
        rows = [
            (
                index,
                size,
                *(means[m] + value * stddevs[m] for m, value in zip(MEASURES, centre)),
            )
            for index, (size, centre) in enumerate(zip(self.sizes, self.centres))
        ]
        return create_local_df(spark, rows, REGIME_CENTRES.schema)


def _with_nearest_candidate(scaled_df: DataFrame, candidates: list[Point]) -> DataFrame:
    """Add the nearest `candidate` and the squared distance to it as `_gap`.

    Uses `mapInArrow` because there are too many candidates for a single SQL expression.
    """
    columns = list(_SCALED_COLUMNS)
    centres = np.array(candidates)

    def assign_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indices, squared_distances = find_nearest_centres(
                np.column_stack([batch[name] for name in columns]), centres
            )
            yield batch.append_column("candidate", pa.array(indices)).append_column(
                "_gap", pa.array(squared_distances)
            )

    return scaled_df.mapInArrow(
        assign_candidates,
        extend_schema(scaled_df.schema, candidate=BIGINT, _gap=DOUBLE),
    )


def _init_centres(
    scaled_df: DataFrame, scaling: Scaling, num_regimes: int, seed: int
) -> list[Point]:
    candidates = [(0.0,) * len(MEASURES)]
    for round_index in range(INIT_ROUNDS):
        # Taking the smallest exponential keys samples in proportion to squared distance, without needing the total weight.
        sampling_key = -log1p(
            -deterministic_uniform(seed, lit(round_index), "production_id")
        ) / col("_gap")
        eligible_df = _with_nearest_candidate(
            scaled_df.select("production_id", *_SCALED_COLUMNS), candidates
        ).filter("_gap > 0")
        sampled_df = (
            eligible_df.orderBy(sampling_key, *_SCALED_COLUMNS)
            .limit(CANDIDATES_PER_REGIME * num_regimes)
            .select(*_SCALED_COLUMNS)
        )
        candidates += map(tuple, sampled_df.collect())
    assigned_df = _with_nearest_candidate(
        scaled_df.select(*MEASURES, *_SCALED_COLUMNS), candidates
    )
    clusters = sorted(
        assigned_df.groupBy("candidate")
        .agg(*alias_expressions(**_SUM_AGGREGATES))
        .collect()
    )
    points = np.array([_mean_point(cluster, scaling) for cluster in clusters])
    weights = np.array([cluster.units for cluster in clusters])
    rng = np.random.default_rng(seed % 2**64)
    return min(
        seed_centres(points, weights, num_regimes, rng) for _ in range(INIT_TRIALS)
    )[1]


def _aggregate_regimes(
    scaled_df: DataFrame, anchors: list[Point], previous_anchors: list[Point]
) -> list[Row]:
    """Return each non-empty cluster's sums, maximum squared distance and count of facts reassigned since `previous_anchors`."""
    assigned_df = _with_nearest_centre(
        _with_nearest_centre(scaled_df, "_earlier", previous_anchors), "regime", anchors
    )
    aggregates = alias_expressions(
        **_SUM_AGGREGATES, moved="count_if(regime != _earlier)", widest="max(_gap)"
    )
    return sorted(assigned_df.groupBy("regime").agg(*aggregates).collect())


def _farthest_point(scaled_df: DataFrame, anchors: list[Point]) -> Point:
    """Return the point farthest from its nearest anchor, used to seed a missing cluster."""
    return (
        _with_nearest_centre(scaled_df, "regime", anchors)
        .agg(F.max(struct("_gap", *_SCALED_COLUMNS)))
        .first()[0][1:]
    )


def _mean_point(sums: Row, scaling: Scaling) -> Point:
    means = {measure: sums[measure] / (100 * sums.units) for measure in MEASURES}
    stddevs = scaling.deviations
    return tuple(
        (means[m] - scaling.means[m]) / stddevs[m] if stddevs[m] else 0.0
        for m in MEASURES
    )


def fit_regimes(
    facts: DataFrame, num_regimes: int = 5, seed: int = 42, tolerance: float = 0.005
) -> RegimeModel:
    """Fit `num_regimes` non-empty regimes, or one per distinct point if there are fewer.

    Iterates until the fraction of facts closer to another centre is at most `tolerance`.
    """
    scaling = fit_scaling(facts)
    if not scaling.rows:
        return RegimeModel(scaling, [], [], [])
    scaled_df = _with_scaled_measures(facts, scaling)
    anchors, model = _init_centres(scaled_df, scaling, num_regimes, seed), None
    while True:
        clusters = _aggregate_regimes(
            scaled_df, anchors, model.anchors if model else anchors[:1]
        )
        if (
            model
            and sum(cluster.moved for cluster in clusters) <= tolerance * scaling.rows
        ):
            return model
        used_anchors = [anchors[cluster.regime] for cluster in clusters]
        if len(clusters) < num_regimes and any(cluster.widest for cluster in clusters):
            anchors, model = [
                *used_anchors,
                _farthest_point(scaled_df, used_anchors),
            ], None
        else:
            anchors = [_mean_point(cluster, scaling) for cluster in clusters]
            model = RegimeModel(
                scaling, used_anchors, anchors, [cluster.units for cluster in clusters]
            )
