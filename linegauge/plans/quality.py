"""Data quality job and quarantine for rejected raw records."""

from pyspark.sql import DataFrame, SparkSession

from linegauge.functions.numbers import DEFAULT_Z_THRESHOLD
from linegauge.operators import quality
from linegauge.operators.cleaning import get_rejected_records
from linegauge.operators.constraints import LINE_RANGE
from linegauge.schemas import (
    DIM_MACHINE,
    FACT_PRODUCTION,
    RAW_PRODUCTION,
    STRING,
    TableSpec,
    struct_of,
)
from linegauge.sources.csv_output import read_csv, write_csv_file
from linegauge.sources.table import IdempotencyKey
from linegauge.sources.warehouse import Warehouse

# The lineage columns are strings because, for CSV input, they hold a file path and a position in that file.
RAW_QUARANTINE = TableSpec(
    "raw_quarantine",
    struct_of(
        **dict.fromkeys(
            [*RAW_PRODUCTION.fieldNames(), "reason", "column_name", "raw_value"], STRING
        )
    ),
)

_REPORT_TEXT_SCHEMA = struct_of(**dict.fromkeys(quality.REPORT_COLUMNS, STRING))


def run_quality(
    spark: SparkSession,
    warehouse_location: str,
    report_location: str,
    threshold: float = DEFAULT_Z_THRESHOLD,
) -> DataFrame:
    """Write the quality report to a single CSV file, overwriting any existing one, and read it back."""
    fact_table, machine_table = Warehouse(spark, warehouse_location).require(
        FACT_PRODUCTION, DIM_MACHINE
    )
    report = quality.build_quality_report(
        fact_table.read(), machine_table.read(), threshold
    )
    write_csv_file(
        quality.report_as_text(report), report_location, quality.REPORT_ORDER
    )
    return read_report(spark, report_location)


def read_report(spark: SparkSession, location: str) -> DataFrame:
    return quality.report_from_text(read_csv(spark, location, _REPORT_TEXT_SCHEMA))


def quarantine_records(
    raw_df: DataFrame,
    warehouse: Warehouse,
    line_range: tuple[int, int] = LINE_RANGE,
    idempotency_key: IdempotencyKey | None = None,
) -> int:
    """Quarantine invalid raw records unchanged, with their rejection reason, and return their count."""
    return warehouse.table(RAW_QUARANTINE).append(
        get_rejected_records(raw_df, line_range), idempotency_key
    )
