"""Summary tables and exports that let consumers avoid scanning the fact table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from linegauge.functions.times import timestamp_to_date_id
from linegauge.operators import screening
from linegauge.operators.kpis import kpi_cube
from linegauge.operators.merging import merge_sums
from linegauge.operators.ordering import with_row_number
from linegauge.operators.star import Star, rounded_measures, with_machine
from linegauge.operators.totals import (
    TOTAL_AGGREGATES,
    aggregate_by_machine_day,
    roll_up,
    aggregate_totals,
)
from linegauge.schemas import (
    BIGINT,
    DIM_MACHINE,
    DOUBLE,
    FACT_PRODUCTION,
    MEASURE_TOTAL,
    SMALLINT,
    STAR_EXPORT,
    STRING,
    TableSpec,
    struct_of,
)
from linegauge.sources.csv_output import (
    current_csv_folder,
    publish_csv_folder,
    read_csv,
)
from linegauge.sources.table import IdempotencyKey
from linegauge.sources.warehouse import Warehouse

KPI_CUBE = TableSpec(
    "kpi_cube",
    struct_of(
        period=STRING,
        line_label=STRING,
        units=BIGINT,
        defects=BIGINT,
        defect_rate_pct=DOUBLE,
        avg_torque=DOUBLE,
        avg_cycle_time=DOUBLE,
        total_downtime=MEASURE_TOTAL,
    ),
)

# Stores sums rather than averages so new loads can be merged incrementally. `totals.figures` derives the KPIs.
DAILY_SUMMARY = TableSpec(
    "daily_summary",
    struct_of(
        date_id=BIGINT,
        assembly_line=SMALLINT,
        **dict.fromkeys(TOTAL_AGGREGATES, BIGINT)
    ),
    dated=True,
)
_DAILY_SUMMARY_KEYS = ["date_id", "assembly_line"]


def rebuild_kpi_cube(warehouse: Warehouse) -> None:
    """Rebuild `kpi_cube`, which serves dashboard queries without scanning the fact table."""
    warehouse.table(KPI_CUBE).replace(
        kpi_cube(aggregate_by_machine_day(warehouse.star()))
    )


def rebuild_daily_summary(warehouse: Warehouse) -> None:
    """Rebuild `daily_summary` from all stored facts."""
    fact_table, machine_table = warehouse.require(FACT_PRODUCTION, DIM_MACHINE)
    totals = with_machine(
        aggregate_totals(fact_table.read(), "machine_id", "date_id"),
        machine_table.read(),
    )
    warehouse.table(DAILY_SUMMARY).replace(roll_up(totals, *_DAILY_SUMMARY_KEYS))


def merge_into_daily_summary(
    raw_df: DataFrame,
    warehouse: Warehouse,
    idempotency_key: IdempotencyKey | None = None,
) -> None:
    """Merge the totals of the loadable records in `raw_df` into `daily_summary`, rewriting only affected months."""
    with screening.loadable_records(raw_df) as records:
        new_totals = aggregate_totals(
            records.select("*", timestamp_to_date_id()).withColumns(rounded_measures()),
            *_DAILY_SUMMARY_KEYS
        )
        warehouse.table(DAILY_SUMMARY).merge(
            new_totals, partial(merge_sums, keys=_DAILY_SUMMARY_KEYS), idempotency_key
        )


def export_star(star: Star, location: str) -> str:
    """Export the facts, joined to the machine and date dimensions, as CSV part files in chronological order.

    Replaces any previous export at `location` and returns the new export's folder.
    """
    numbered_df = with_row_number(
        star.joined(),
        "position",
        ["full_date", "production_id"],
        rows=star.facts.count(),
    )
    return publish_csv_folder(numbered_df.select(*STAR_EXPORT.fieldNames()), location)


def read_star_export(spark: SparkSession, location: str) -> DataFrame:
    return read_csv(spark, current_csv_folder(spark, location), STAR_EXPORT)
