"""Queries that replay recorded data through the streaming jobs and return their output tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linegauge.operators.anomalies import LABEL_COLUMNS
from linegauge.plans.dimensions import TRACKED_OPERATORS
from linegauge.queries.trial import read_facts_with_lines, create_scratch_warehouse
from linegauge.schemas import DIM_OPERATOR, FACT_PRODUCTION, STAR_TABLES, TableSpec
from linegauge.sources.exports import stream_exports, write_exports
from linegauge.sources.inputs import read_feed, read_raw, read_table
from linegauge.streaming import alerts, feed, incidents, loading, scoring, summaries
from linegauge.streaming.replay import (
    deliver_batches,
    batch_by_range,
    replay,
    batch_by_hash,
)


def _replay_feed(
    spark: SparkSession,
    folder: str,
    start_query: Callable[..., StreamingQuery],
    output_spec: TableSpec,
    *input_specs: TableSpec
) -> DataFrame:
    records = read_feed(spark, folder)
    warehouse = create_scratch_warehouse(spark, folder, *input_specs)
    replay(
        records,
        batch_by_range(records, "arrival_seq"),
        partial(start_query, warehouse=warehouse),
    )
    return warehouse.read(output_spec).drop("date_id")


def stream_etl_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived exports as a stream of their original CSV files and return the new facts with their lines."""
    raw = read_raw(spark, folder)
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    exports = raw.withColumn("delivery", batch_by_range(raw, "file_id"))
    first_id = warehouse.table(FACT_PRODUCTION).next_key()
    deliver_batches(
        spark,
        lambda staging_dir: write_exports(exports, staging_dir, "delivery"),
        lambda landing_dir: loading.start_load(
            stream_exports(spark, landing_dir, files_per_batch=None), warehouse
        ),
    )
    return read_facts_with_lines(warehouse, first_id)


def stream_operator_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert out-of-order operator changes and return the resulting dimension."""
    changes = read_table(spark, folder, "staged_operators")
    warehouse = create_scratch_warehouse(spark, folder, DIM_OPERATOR)
    replay(
        changes,
        batch_by_hash("change_seq"),
        partial(loading.start_operator_updates, warehouse=warehouse),
    )
    return warehouse.read(TRACKED_OPERATORS)


def stream_cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned feed to a table and return per-line counts of the records dropped by each rule."""
    return _replay_feed(spark, folder, feed.start_cleaning, feed.FEED_AUDIT)


def stream_drop_resent(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deduplicated feed records."""
    return _replay_feed(
        spark, folder, feed.start_deduplication, feed.DISTINCT_FEED
    ).drop("slot", "fingerprint")


def stream_daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily KPIs per line, updated for late-arriving records."""
    return _replay_feed(
        spark, folder, summaries.start_daily_kpis, summaries.LIVE_DAILY_KPIS
    )


def stream_sliding_torque(spark: SparkSession, folder: str) -> DataFrame:
    """Return torque statistics per line over one-hour windows that slide every 15 minutes."""
    return _replay_feed(
        spark, folder, summaries.start_sliding_torque, summaries.LIVE_TORQUE_WINDOWS
    )


def stream_torque_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each operator's mean torque with that of the other operators on the same day."""
    return _replay_feed(
        spark, folder, summaries.start_operator_drift, summaries.LIVE_OPERATOR_DRIFT
    )


def stream_torque_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return torque readings more than three standard deviations from the mean of their line's prior readings."""
    return _replay_feed(spark, folder, alerts.start_torque_alerts, alerts.TORQUE_ALERTS)


def stream_torque_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Group each line's torque outliers into incidents, starting a new one after a gap of more than 30 minutes."""
    return _replay_feed(
        spark,
        folder,
        incidents.start_torque_incidents,
        incidents.TORQUE_INCIDENTS,
        FACT_PRODUCTION,
    )


def stream_forest_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Label each valid feed record using anomaly detectors fitted on the stored facts."""
    labelled = _replay_feed(
        spark, folder, scoring.start_labelling, scoring.LABELLED_FEED, FACT_PRODUCTION
    )
    return labelled.select("arrival_seq", *LABEL_COLUMNS)


def stream_forest_refit(
    spark: SparkSession, folder: str, refit_growth: float = 0.2
) -> DataFrame:
    """Label each valid feed record using the latest model, refitting as the feed grows."""
    start_query = partial(scoring.start_labelling, refit_growth=refit_growth)
    labelled = _replay_feed(
        spark, folder, start_query, scoring.LABELLED_FEED, FACT_PRODUCTION
    )
    return labelled.select(
        "arrival_seq", "model_version", "fitted_rows", *LABEL_COLUMNS
    )
