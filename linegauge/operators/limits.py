"""Outlier-robust torque limits per machine, computed by sigma clipping.

Facts are scanned once to count rows per machine and torque value. Loads accept only 100,001
distinct torque values, so a machine's counts fit in one task regardless of its row count.
Machines with much higher cardinality in attached historical data are clipped together, using one
distributed aggregation per iteration.
"""

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from linegauge.functions.numbers import DEFAULT_Z_THRESHOLD, to_hundredths
from linegauge.kernels.clipping import SigmaClipResult, sigma_clip, build_range_sums
from linegauge.runtime import (
    Written,
    broadcast_if_few_rows,
    conform_to_schema,
    materialize,
)
from linegauge.schemas import BIGINT, DOUBLE, INT, struct_of

MAX_VALUES_PER_TASK = 1_000_000

_CLIPPED_SCHEMA = struct_of(
    machine_id=BIGINT,
    low=BIGINT,
    high=BIGINT,
    rounds=INT,
    kept=BIGINT,
    removed=BIGINT,
    mean=DOUBLE,
    deviation=DOUBLE,
)


def _clip_in_tasks(counts_df: DataFrame, threshold: Fraction) -> DataFrame:
    arrow_schema = to_arrow_schema(_CLIPPED_SCHEMA)

    def clip_machine(machine_counts: pa.Table) -> pa.Table:
        sorted_counts = machine_counts.sort_by("steps")
        clip_result = sigma_clip(
            build_range_sums(
                sorted_counts["steps"].to_pylist(), sorted_counts["count"].to_pylist()
            ),
            threshold,
        )
        return pa.table(
            [
                [value]
                for value in (machine_counts["machine_id"][0].as_py(), *clip_result)
            ],
            schema=arrow_schema,
        )

    return counts_df.groupBy("machine_id").applyInArrow(clip_machine, _CLIPPED_SCHEMA)


def _clip_by_aggregates(
    counts_df: DataFrame, machines: DataFrame, threshold: Fraction
) -> Written:
    hundredths = col("steps").cast("decimal(11,0)")
    count = col("count").cast("decimal(14,0)")
    moment_sums = array(
        F.sum(count), F.sum(count * hundredths), F.sum(count * hundredths * hundredths)
    ).alias("sums")
    arrow_schema = to_arrow_schema(_CLIPPED_SCHEMA)

    def update_bounds(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = batch.to_pylist()
        for row in rows:
            row |= (
                SigmaClipResult(*map(row.get, SigmaClipResult._fields))
                .narrowed(row["sums"], threshold)
                ._asdict()
            )
        return pa.RecordBatch.from_pylist(rows, arrow_schema)

    initial_df = machines.withColumns(
        {name: lit(value) for name, value in SigmaClipResult()._asdict().items()}
    )
    state = materialize(
        conform_to_schema(initial_df, _CLIPPED_SCHEMA), kept="sum(kept)"
    )
    prev_kept_count = None
    while state.metrics["kept"] != prev_kept_count:
        with state as prev_state:
            joined_df = counts_df.join(
                broadcast_if_few_rows(prev_state.frame, prev_state.rows), "machine_id"
            )
            sums_df = (
                joined_df.where("steps BETWEEN low AND high")
                .groupBy(*_CLIPPED_SCHEMA.names)
                .agg(moment_sums)
            )
            state = materialize(
                sums_df.mapInArrow(
                    lambda batches: map(update_bounds, batches), _CLIPPED_SCHEMA
                ),
                kept="sum(kept)",
            )
        prev_kept_count = prev_state.metrics["kept"]
    return state


def compute_clipped_limits(
    facts: DataFrame,
    threshold: float = DEFAULT_Z_THRESHOLD,
    most_values: int = MAX_VALUES_PER_TASK,
) -> DataFrame:
    """Sigma-clip each machine's torque at `threshold` standard deviations until convergence.

    Returns the number of iterations, the kept and removed row counts, and the mean, standard
    deviation and limits of the remaining values.
    """
    if threshold < 1:
        raise ValueError("A threshold below 1 could remove every fact")
    exact_threshold = Fraction(str(threshold))
    aggregated_df = facts.groupBy(
        "machine_id", to_hundredths("torque_value").alias("steps")
    ).count()
    materialized = materialize(aggregated_df, span="max(steps) - min(steps) + 1")
    counts_df = materialized.frame
    if min(materialized.rows, materialized.metrics["span"] or 0) > most_values:
        high_cardinality_df = (
            counts_df.groupBy("machine_id").count().where(col("count") > most_values)
        )
        distributed_result = _clip_by_aggregates(
            counts_df, high_cardinality_df, exact_threshold
        )
        remaining_counts_df = counts_df.join(
            broadcast_if_few_rows(distributed_result.frame, distributed_result.rows),
            "machine_id",
            "left_anti",
        )
        clipped_df = _clip_in_tasks(remaining_counts_df, exact_threshold).unionByName(
            distributed_result.frame
        )
    else:
        clipped_df = _clip_in_tasks(counts_df, exact_threshold)
    mean = col("mean") / 100
    stddev = col("deviation") / 100
    limits = {
        "lower_limit": mean - threshold * stddev,
        "upper_limit": mean + threshold * stddev,
    }
    limits_df = clipped_df.withColumns(
        {"mean_torque": mean, "stddev_torque": stddev, **limits}
    )
    return limits_df.drop("low", "high", "mean", "deviation")
