"""Pre-load batch validation and post-load warehouse checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from linegauge.operators import constraints
from linegauge.operators.cleaning import clean_records
from linegauge.operators.distributions import compute_distribution_shift
from linegauge.operators.engines import find_engine_overlap
from linegauge.operators.screening import loadable_records
from linegauge.operators.star import rounded_measures, with_machine
from linegauge.plans.detection import run_detection
from linegauge.plans.maintenance import audit
from linegauge.plans.quality import run_quality
from linegauge.queries.trial import create_scratch_warehouse
from linegauge.runtime import union_all
from linegauge.schemas import DIM_MACHINE, DIMENSIONS, FACT_PRODUCTION, STAR_TABLES
from linegauge.sources.inputs import (
    STAGED_TABLES,
    read_facts,
    read_raw,
    read_staged,
    read_table,
)


def _union_with_table_name(check_results: list[DataFrame]) -> DataFrame:
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in zip(STAGED_TABLES, check_results)
    )


def fact_load_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Check the staged facts for missing values and out-of-range torque."""
    return constraints.check_facts(read_table(spark, folder, "staged_facts"))


def domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Count the staged rows that violate each of the warehouse's column constraints."""
    rule_sets = constraints.fact_rules(), *constraints.dimension_rules()
    return _union_with_table_name(
        [
            constraints.count_violations(*args)
            for args in zip(read_staged(spark, folder), rule_sets)
        ]
    )


def foreign_key_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys in the staged facts that are missing from both the stored and staged dimensions."""
    staged = read_staged(spark, folder)
    dimensions_by_key = {
        spec.key: read_table(spark, folder, spec.name).unionByName(
            df.select(*spec.columns)
        )
        for spec, df in zip(DIMENSIONS, staged.dimensions)
    }
    return constraints.find_orphan_keys(staged.facts, dimensions_by_key)


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate primary keys in each staged table and count their distinct row versions."""
    tables = zip(read_staged(spark, folder), (FACT_PRODUCTION, *DIMENSIONS))
    return _union_with_table_name(
        [
            constraints.find_duplicate_keys(df.select(*spec.columns), spec.key)
            for df, spec in tables
        ]
    )


def incoming_engine_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Find engines in the exports that already exist in the warehouse or appear more than once."""
    return find_engine_overlap(
        clean_records(read_raw(spark, folder)), read_facts(spark, folder)
    )


def measure_distribution_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distribution shift between the stored facts and loadable export records, per line and measure."""
    stored_df = with_machine(
        read_facts(spark, folder), read_table(spark, folder, DIM_MACHINE.name)
    )
    with loadable_records(read_raw(spark, folder)) as incoming_df:
        return compute_distribution_shift(
            stored_df, incoming_df.withColumns(rounded_measures())
        )


def warehouse_integrity(spark: SparkSession, folder: str) -> DataFrame:
    """Run the anomaly job, then count violations of each constraint on the star tables and anomaly log.

    Useful for historical data that was attached directly and so bypassed load validation.
    """
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    run_detection(spark, warehouse.location)
    return audit(warehouse)


def quality_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the quality report for the stored warehouse and return its rows."""
    location = create_scratch_warehouse(
        spark, folder, FACT_PRODUCTION, DIM_MACHINE
    ).location
    return run_quality(spark, location, f"{location}/quality_report.csv")
