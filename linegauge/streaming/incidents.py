"""Sessionize each line's torque outliers into incidents, so that a persistent fault is reported once."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linegauge.functions.columns import alias_expressions
from linegauge.functions.numbers import DEFAULT_Z_THRESHOLD, exceeds_threshold
from linegauge.operators.cleaning import filter_valid_torque
from linegauge.operators.moments import Scaling, fit_scaling
from linegauge.runtime import create_local_df
from linegauge.schemas import (
    BIGINT,
    DOUBLE,
    FACT_PRODUCTION,
    INT,
    TIMESTAMP,
    TableSpec,
    struct_of,
)
from linegauge.sources.table import IdempotencyKey
from linegauge.sources.warehouse import Warehouse
from linegauge.streaming.runner import start_job

TORQUE_INCIDENTS = TableSpec(
    "torque_incidents",
    struct_of(
        assembly_line=INT,
        started_at=TIMESTAMP,
        ended_at=TIMESTAMP,
        outliers=BIGINT,
        peak_zscore=DOUBLE,
    ),
)
INCIDENT_BASELINE = TableSpec(
    "incident_baseline", struct_of(units=BIGINT, mean=DOUBLE, deviation=DOUBLE)
)

_TORQUE = "torque_value"
_MERGE_AGGREGATES = {
    "started_at": "min(started_at)",
    "ended_at": "max(ended_at)",
    "outliers": "sum(outliers)",
    "peak_zscore": "max(peak_zscore)",
}


def _get_or_create_baseline(warehouse: Warehouse) -> Scaling:
    """Return the baseline torque statistics, computed and saved on the first run that finds stored facts."""
    table = warehouse.table(INCIDENT_BASELINE)
    if table.exists:
        units, mean, stddev = table.read().first()
        return Scaling(units, {_TORQUE: mean}, {_TORQUE: stddev})
    scaling = fit_scaling(warehouse.require(FACT_PRODUCTION)[0].read(), [_TORQUE])
    if scaling.rows:
        row = scaling.rows, scaling.means[_TORQUE], scaling.deviations[_TORQUE]
        table.replace(create_local_df(warehouse.spark, [row], INCIDENT_BASELINE.schema))
    return scaling


def _merge_intervals(
    stored: DataFrame, spells: DataFrame, pause_micros: int
) -> DataFrame:
    """Merge each line's intervals that are at most `pause_micros` apart. Their count is bounded by elapsed time."""
    window_spec = "PARTITION BY assembly_line ORDER BY started_at, ended_at"
    max_prior_end = f"max(unix_micros(ended_at)) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        stored.unionByName(spells)
        .selectExpr(
            "*",
            f"unix_micros(started_at) - {max_prior_end} > {pause_micros} AS follows_pause",
        )
        .selectExpr("*", f"count_if(follows_pause) OVER ({window_spec}) AS incident")
        .groupBy("assembly_line", "incident")
        .agg(*alias_expressions(**_MERGE_AGGREGATES))
    )


def start_torque_incidents(
    feed: DataFrame,
    warehouse: Warehouse,
    threshold: float = DEFAULT_Z_THRESHOLD,
    longest_pause: timedelta = timedelta(minutes=30),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `torque_incidents` with one row per sequence of outliers at most `longest_pause` apart.

    Readings are scored against the fact table baseline. Late outliers always count and may merge two
    incidents. Each batch is pre-aggregated into time buckets of length `longest_pause`, which cannot
    span separate incidents, so even a multi-day fault produces only a few rows.
    """
    pause_micros = longest_pause // timedelta(microseconds=1)
    zscore = _get_or_create_baseline(warehouse).zscore(_TORQUE)
    readings_df = filter_valid_torque(feed).dropna(
        subset=["assembly_line", "timestamp"]
    )
    outliers_df = readings_df.filter(exceeds_threshold(zscore, threshold))
    interval_columns = alias_expressions(
        started_at="timestamp", ended_at="timestamp", outliers="1"
    )

    def merge_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        by_bucket = batch_df.groupBy(
            "assembly_line",
            *alias_expressions(
                spell=f"floor(unix_micros(started_at) / {pause_micros}BD)"
            ),
        )
        intervals_df = by_bucket.agg(*alias_expressions(**_MERGE_AGGREGATES)).drop(
            "spell"
        )
        warehouse.table(TORQUE_INCIDENTS).merge(
            intervals_df,
            partial(_merge_intervals, pause_micros=pause_micros),
            idempotency_key,
        )

    scored_df = outliers_df.select(
        "assembly_line", *interval_columns, F.abs(zscore).alias("peak_zscore")
    )
    return start_job(scored_df, warehouse, "incidents", merge_batch, every)
