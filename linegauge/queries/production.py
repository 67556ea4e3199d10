"""Production KPI queries over the warehouse tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linegauge.operators import engines, estimates, kpis
from linegauge.operators.histogram import compute_histograms, measure_ranges
from linegauge.operators.totals import figures, aggregate_by_machine_day
from linegauge.plans.dashboard import build_dashboard
from linegauge.plans.summaries import KPI_CUBE, rebuild_kpi_cube
from linegauge.queries.trial import create_scratch_warehouse
from linegauge.schemas import ANALYSED_TABLES, MEASURES
from linegauge.sources.inputs import read_facts, read_star, read_table


def _read_machine_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate_by_machine_day(read_star(spark, folder))


def dashboard_metrics(
    spark: SparkSession,
    folder: str,
    start: date | None = date(2026, 3, 1),
    end: date | None = date(2026, 8, 31),
    line: int | None = 2,
) -> DataFrame:
    """Return all dashboard metrics for the given date range and assembly line."""
    return build_dashboard(
        spark,
        create_scratch_warehouse(spark, folder, *ANALYSED_TABLES).location,
        start,
        end,
        line,
    ).figures()


def production_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four all-time headline KPIs as numeric values and formatted strings."""
    return kpis.headline(_read_machine_day_totals(spark, folder))


def daily_torque_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean torque for each production day."""
    return kpis.torque_trend(_read_machine_day_totals(spark, folder))


def cycle_time_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Return a histogram of cycle times with 20 equal-width bins."""
    facts = read_star(spark, folder).joined()
    return compute_histograms(
        facts, measure_ranges(facts, ["cycle_time_seconds"])
    ).drop("measure", "defects")


def machine_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the unit count, defect rate, mean torque, mean cycle time and downtime per machine."""
    return kpis.machine_kpis(_read_machine_day_totals(spark, folder))


def top_downtime_machines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five machines by total downtime."""
    return kpis.top_downtime(_read_machine_day_totals(spark, folder))


def monthly_downtime_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return each month's top five machines by downtime, with their share of the monthly total."""
    return kpis.monthly_top_downtime(_read_machine_day_totals(spark, folder))


def filter_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the assembly lines and date range available in the dashboard filters."""
    return kpis.filter_options(_read_machine_day_totals(spark, folder))


def kpi_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the KPI cube: daily, monthly and all-time aggregates, per line and across all lines."""
    warehouse = create_scratch_warehouse(spark, folder, *ANALYSED_TABLES)
    rebuild_kpi_cube(warehouse)
    return warehouse.read(KPI_CUBE)


def operator_group_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Return the headline KPIs grouped by operator shift and experience level."""
    return kpis.operator_group_kpis(
        read_facts(spark, folder), read_table(spark, folder, "dim_operator")
    )


def defect_rate_by_measure_bin(spark: SparkSession, folder: str) -> DataFrame:
    """Return the defect rate per histogram bin of each measure, to identify safe process windows."""
    facts = read_facts(spark, folder)
    bins = compute_histograms(facts, measure_ranges(facts, MEASURES)).drop("upper_edge")
    return bins.select("*", *figures("defect_rate_pct"))


def engine_history(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each engine's passes to distinguish first-pass successes from reworked or still-defective engines."""
    return engines.engine_history(
        read_facts(spark, folder), read_table(spark, folder, "dim_date")
    )


def approx_measure_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail quantiles of each measure per machine, within a rank error of 0.001."""
    return estimates.estimate_measure_quantiles(read_facts(spark, folder))


def approx_distinct_engines(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct engine count per month and line."""
    return estimates.estimate_distinct_engines(read_star(spark, folder).joined())


def approx_frequent_engines(spark: SparkSession, folder: str) -> DataFrame:
    """Find unusually frequent engine IDs, which may indicate test engines or a stuck scanner."""
    return estimates.estimate_frequent_engines(read_facts(spark, folder))
