"""Read input tables stored as `NAME.parquet` in a single folder, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from linegauge import schemas
from linegauge.operators.cleaning import require_columns
from linegauge.operators.star import Star
from linegauge.runtime import conform_to_schema
from linegauge.sources.files import require_input

INPUT_SCHEMAS = {
    **{spec.name: spec.schema for spec in schemas.STAR_TABLES},
    "raw_production": schemas.RAW_PRODUCTION,
    "csv_files": schemas.CSV_FILES,
    "unit_feed": schemas.UNIT_FEED,
    "staged_facts": schemas.STAGED_FACTS,
    "staged_dates": schemas.DIM_DATE.schema,
    "staged_machines": schemas.DIM_MACHINE.schema,
    "staged_operators": schemas.OPERATOR_CHANGES,
}

# Staging tables for a batch, in `Star` field order.
STAGED_TABLES = ("staged_facts", "staged_dates", "staged_machines", "staged_operators")


def table_location(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table. Timestamps stored without a time zone are interpreted as UTC."""
    location = table_location(folder, name)
    require_input(spark, location)
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(location)


def read_raw_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read exports archived as Parquet, with raw string fields plus `file_id` and `source_row`.

    Required columns are validated first, since an explicit read schema would fill missing ones with nulls.
    """
    require_input(spark, location)
    archive_df = spark.read.parquet(location)
    require_columns(archive_df, schemas.RAW_PRODUCTION.fieldNames())
    return conform_to_schema(archive_df, schemas.RAW_PRODUCTION)


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_raw_archive(spark, table_location(folder, "raw_production"))


def read_facts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, schemas.FACT_PRODUCTION.name)


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "unit_feed")


def read_star(spark: SparkSession, folder: str) -> Star:
    """Read the fact table and the date and machine dimensions used by the analyses."""
    return Star(
        *(read_table(spark, folder, spec.name) for spec in schemas.ANALYSED_TABLES)
    )


def read_staged(spark: SparkSession, folder: str) -> Star:
    return Star(*(read_table(spark, folder, name) for name in STAGED_TABLES))
