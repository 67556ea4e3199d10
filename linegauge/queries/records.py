"""Queries over raw exports, uploads and feed records before they are loaded into the warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linegauge.functions import times
from linegauge.operators import cleaning, feed_kpis, quality
from linegauge.operators.ordering import with_rank
from linegauge.plans.quality import RAW_QUARANTINE, quarantine_records
from linegauge.queries.trial import create_scratch_warehouse
from linegauge.sources import uploads
from linegauge.sources.inputs import read_feed, read_raw, read_table


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the nine raw fields from each uploaded CSV record, matching columns by header name."""
    return uploads.parse_upload_records(read_table(spark, folder, "csv_files"))


def required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the required columns missing from each uploaded file's header."""
    return uploads.check_headers(read_table(spark, folder, "csv_files"))


def parse_raw_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Parse raw records into typed columns. Unparseable values become null."""
    return cleaning.parse_records(read_raw(spark, folder).drop("file_id"))


def clean_production(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw records, keeping those with an in-range torque and all critical fields."""
    return cleaning.clean_records(read_raw(spark, folder).drop("file_id"))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the records dropped by each cleaning rule and the records retained, per export."""
    return cleaning.audit_files(read_raw(spark, folder))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid raw records and return the first validation failure for each."""
    warehouse = create_scratch_warehouse(spark, folder)
    quarantine_records(read_raw(spark, folder), warehouse)
    return warehouse.read(RAW_QUARANTINE).selectExpr(
        "bigint(source_row) AS source_row",
        "bigint(file_id) AS file_id",
        "reason",
        "column_name",
        "raw_value",
    )


def raw_missing_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentages of missing and unparseable values per raw field, before cleaning masks them."""
    return quality.raw_missing_percentages(read_raw(spark, folder))


def feed_missing_percentages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of null or NaN values per feed field, to help detect failing sensors."""
    return quality.missing_percentages(read_feed(spark, folder).drop("arrival_seq"))


def defect_rate_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Rank assembly lines by the defect rate of their uncleaned feed records."""
    ranked = with_rank(
        feed_kpis.defect_rates(read_feed(spark, folder)),
        "defect_rate_pct",
        "assembly_line",
    )
    return ranked.withColumn("position", expr("int(position)"))


def align_to_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Return each feed timestamp, moved to the next shift start if it falls outside working hours."""
    aligned = read_feed(spark, folder).withColumn(
        "aligned_at", times.align_to_shift("timestamp")
    )
    return aligned.selectExpr(
        "arrival_seq", "aligned_at", "aligned_at != timestamp AS was_moved"
    )


def unit_completion_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the completion time of each unit in the feed and whether it overruns the working day."""
    return feed_kpis.with_completion(read_feed(spark, folder)).select(
        "arrival_seq", "completed_at", "overruns"
    )


def shift_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline KPIs of the cleaned feed per line and shift."""
    return feed_kpis.shift_kpis(cleaning.clean_feed(read_feed(spark, folder))).drop(
        "avg_torque"
    )
