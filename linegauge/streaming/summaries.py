"""Streaming aggregations of the feed.

Spark keeps one small state row per group and day or window. The rows updated by each batch
are upserted into a table, rewriting only the affected month partitions.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, window
from pyspark.sql.streaming import StreamingQuery

from linegauge.functions.columns import alias_expressions
from linegauge.functions.numbers import DEFAULT_Z_THRESHOLD
from linegauge.functions.times import timestamp_to_date_id, utc_date
from linegauge.operators.cleaning import clean_feed, filter_valid_torque
from linegauge.operators.drift import with_drift
from linegauge.operators.feed_kpis import MEAN_READING_TORQUE, RECORD_KPIS
from linegauge.operators.merging import upsert_rows
from linegauge.runtime import conform_to_schema, session_setting
from linegauge.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DOUBLE,
    INT,
    TIMESTAMP,
    TableSpec,
    extend_schema,
    struct_of,
)
from linegauge.sources.table import IdempotencyKey
from linegauge.sources.warehouse import Warehouse
from linegauge.streaming.runner import start_job

LIVE_DAILY_KPIS = TableSpec(
    "live_daily_kpis",
    struct_of(
        date_id=BIGINT,
        full_date=DATE,
        assembly_line=INT,
        units=BIGINT,
        defect_rate_pct=DOUBLE,
        avg_torque=DOUBLE,
        avg_cycle_time=DOUBLE,
        total_downtime=DOUBLE,
    ),
    dated=True,
)
LIVE_TORQUE_WINDOWS = TableSpec(
    "live_torque_windows",
    struct_of(
        date_id=BIGINT,
        window_start=TIMESTAMP,
        assembly_line=INT,
        units=BIGINT,
        avg_torque=DOUBLE,
        min_torque=DOUBLE,
        max_torque=DOUBLE,
    ),
    dated=True,
)
_OPERATOR_MEANS_SCHEMA = struct_of(
    date_id=BIGINT, full_date=DATE, operator_id=BIGINT, units=BIGINT, avg_torque=DOUBLE
)
LIVE_OPERATOR_DRIFT = TableSpec(
    "live_operator_drift",
    extend_schema(_OPERATOR_MEANS_SCHEMA, zscore=DOUBLE, is_drift=BOOLEAN),
    dated=True,
)

# Windows are aligned to the epoch, so this is a UTC day in any session time zone.
_DAILY_WINDOW = ("1 day",)
_MEAN_TORQUE = {"units": "count(*)", "avg_torque": MEAN_READING_TORQUE}


@dataclass(frozen=True)
class StateSettings:
    """Watermark and state store settings. By default, late records are never dropped.

    `give_up_after` sets a watermark delay, such as "30 days", after which windows close and their state is evicted.
    Records are pre-aggregated before reaching the state store, so a few `partitions` suffice at any volume,
    and each extra partition adds a commit to every batch. The partition count is fixed on a job's first run.
    """

    give_up_after: str | None = None
    partitions: int = 4


def _aggregate_by_window(
    df: DataFrame,
    group_key: str,
    window_args: tuple[str, ...],
    state: StateSettings,
    aggregates: dict[str, str],
) -> DataFrame:
    watermarked_df = (
        df.withWatermark("timestamp", state.give_up_after)
        if state.give_up_after
        else df
    )
    return (
        watermarked_df.dropna(subset=group_key)
        .groupBy(window("timestamp", *window_args), group_key)
        .agg(*alias_expressions(**aggregates))
        .withColumn("window_start", col("window.start"))
        .withColumns(
            {
                "full_date": utc_date("window_start"),
                "date_id": timestamp_to_date_id("window_start"),
            }
        )
    )


def _start_upsert(
    summary_df: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    state: StateSettings,
    every: str | None,
) -> StreamingQuery:
    """Upsert each batch into the table. Batches hold the full values of updated rows, so writes are idempotent."""

    def upsert_batch(updates_df: DataFrame, _: IdempotencyKey) -> None:
        warehouse.table(spec).merge(updates_df, merge_fn)

    with session_setting(
        summary_df.sparkSession, "spark.sql.shuffle.partitions", state.partitions
    ):
        return start_job(
            summary_df, warehouse, spec.name, upsert_batch, every, output_mode="update"
        )


def start_daily_kpis(
    feed: DataFrame,
    warehouse: Warehouse,
    state: StateSettings = StateSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `live_daily_kpis` with one row per UTC day and line. Late records update the row for their event date."""
    daily_kpis_df = conform_to_schema(
        _aggregate_by_window(
            clean_feed(feed), "assembly_line", _DAILY_WINDOW, state, RECORD_KPIS
        ),
        LIVE_DAILY_KPIS.schema,
    )
    merge_fn = partial(upsert_rows, keys=["date_id", "assembly_line"])
    return _start_upsert(
        daily_kpis_df, warehouse, LIVE_DAILY_KPIS, merge_fn, state, every
    )


def start_sliding_torque(
    feed: DataFrame,
    warehouse: Warehouse,
    length: str = "1 hour",
    slide: str = "15 minutes",
    state: StateSettings = StateSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `live_torque_windows` with the mean, minimum and maximum torque per line over sliding windows."""
    aggregates = {
        **_MEAN_TORQUE,
        "min_torque": "min(torque_value)",
        "max_torque": "max(torque_value)",
    }
    windows_df = _aggregate_by_window(
        filter_valid_torque(feed), "assembly_line", (length, slide), state, aggregates
    )
    summary_df = conform_to_schema(windows_df, LIVE_TORQUE_WINDOWS.schema)
    merge_fn = partial(upsert_rows, keys=["window_start", "assembly_line"])
    return _start_upsert(
        summary_df, warehouse, LIVE_TORQUE_WINDOWS, merge_fn, state, every
    )


def start_operator_drift(
    feed: DataFrame,
    warehouse: Warehouse,
    threshold: float = DEFAULT_Z_THRESHOLD,
    state: StateSettings = StateSettings(),
    every: str | None = None,
) -> StreamingQuery:
    """Maintain `live_operator_drift`, scoring each operator's mean torque against peers on the same UTC day.

    Updating one mean affects every score for that day, so scores are recomputed from the table.
    """
    means_df = conform_to_schema(
        _aggregate_by_window(
            filter_valid_torque(feed), "operator_id", _DAILY_WINDOW, state, _MEAN_TORQUE
        ),
        _OPERATOR_MEANS_SCHEMA,
    )

    def upsert_and_rescore(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        merged_df = upsert_rows(
            existing_df.select(*updates_df.columns),
            updates_df,
            ["date_id", "operator_id"],
        )
        return with_drift(merged_df, ["date_id"], threshold)

    return _start_upsert(
        means_df, warehouse, LIVE_OPERATOR_DRIFT, upsert_and_rescore, state, every
    )
