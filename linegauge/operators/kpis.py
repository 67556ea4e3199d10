"""Production metrics: headline KPIs, trends, rankings and summaries.

`totals` holds the per-machine daily aggregates from `totals.aggregate_by_machine_day`.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat,
    count,
    desc,
    expr,
    first,
    lit,
    row_number,
    trunc,
)

from linegauge.functions.columns import alias_expressions
from linegauge.functions.labels import (
    ALL_TIME,
    format_count,
    line_label,
    month_label,
    format_ratio,
)
from linegauge.functions.numbers import percent_sql
from linegauge.operators.totals import (
    KPI_EXPRESSIONS,
    figures,
    roll_up,
    rollup_aggregates,
    aggregate_totals,
)

DEFAULT_TOP = 5


def headline(totals: DataFrame) -> DataFrame:
    """Return units, defect rate, mean cycle time and total downtime as numbers and display text."""
    text_cols = {
        "units_text": format_count("units"),
        "defect_rate_text": concat(format_ratio("defects * 100", "units", 2), lit("%")),
        "cycle_time_text": format_ratio("cycle_time_sum", "units * 100", 1),
        "downtime_text": format_ratio("downtime_sum", "100", 1),
    }
    numeric_cols = alias_expressions(total_units="units") + figures(
        "defect_rate_pct", "avg_cycle_time", "total_downtime"
    )
    return roll_up(totals).withColumns(text_cols).select(*numeric_cols, *text_cols)


def torque_trend(totals: DataFrame) -> DataFrame:
    """Return the mean torque for each day that has facts."""
    # The unpartitioned window is safe because there is only one row per calendar day.
    position = row_number().over(Window.orderBy("full_date")).alias("position")
    return roll_up(totals, "full_date").select(
        "full_date", *figures("avg_torque"), "units", position
    )


def defects_by_line(totals: DataFrame) -> DataFrame:
    return roll_up(totals, "assembly_line").select(
        "assembly_line", "units", *figures("defect_rate_pct")
    )


def machine_kpis(totals: DataFrame) -> DataFrame:
    """Return all KPIs for each machine that has facts."""
    machine_cols = "machine_id", "assembly_line", "machine_description"
    return roll_up(totals, *machine_cols).select(
        *machine_cols, "units", *figures(*KPI_EXPRESSIONS)
    )


def downtime_by_machine(totals: DataFrame, *group_cols: Column) -> DataFrame:
    """Sum downtime by `group_cols` and machine, excluding machines without a description."""
    filtered_df = totals.dropna(subset="machine_description")
    machine_totals = roll_up(
        filtered_df, *group_cols, "machine_id", "machine_description"
    )
    return machine_totals.withColumn(
        "downtime_minutes", expr(KPI_EXPRESSIONS["total_downtime"])
    )


def _downtime_desc_order() -> list[Column]:
    return [desc("downtime_minutes"), asc("machine_id")]


def top_downtime(totals: DataFrame, top_n: int = DEFAULT_TOP) -> DataFrame:
    """Return the `top_n` machines by downtime, breaking ties by ascending `machine_id`."""
    top_machines_df = (
        downtime_by_machine(totals).orderBy(*_downtime_desc_order()).limit(top_n)
    )
    position = (
        row_number().over(Window.orderBy(*_downtime_desc_order())).alias("position")
    )
    return top_machines_df.select(
        position, "machine_id", "machine_description", "downtime_minutes"
    )


def monthly_top_downtime(totals: DataFrame, top_n: int = DEFAULT_TOP) -> DataFrame:
    """Return each month's `top_n` machines by downtime, with their share of the monthly total."""
    # Each window partition has only one row per machine.
    month_window = Window.partitionBy("month_start")
    ranked_df = downtime_by_machine(
        totals, trunc("full_date", "month").alias("month_start")
    ).select(
        "month_start",
        row_number()
        .over(month_window.orderBy(*_downtime_desc_order()))
        .alias("position"),
        "machine_id",
        "downtime_minutes",
        *alias_expressions(
            share_pct=percent_sql(
                "downtime_sum", "sum(downtime_sum) OVER (PARTITION BY month_start)"
            )
        ),
    )
    return ranked_df.filter(col("position") <= top_n)


def filter_options(totals: DataFrame) -> DataFrame:
    """Return `All lines` followed by each line that has facts, all with the overall production date range."""
    date_ranges_df = totals.rollup("assembly_line").agg(
        F.min("full_date").alias("first"), F.max("full_date").alias("last")
    )
    # The unpartitioned window holds only distinct smallint values. The grand total's null key sorts first.
    line_window = Window.orderBy("assembly_line")
    return date_ranges_df.dropna(subset="first").select(
        (row_number().over(line_window) - 1).alias("position"),
        "assembly_line",
        line_label().alias("line_label"),
        first("first").over(line_window).alias("min_date"),
        first("last").over(line_window).alias("max_date"),
    )


def kpi_cube(totals: DataFrame) -> DataFrame:
    """Compute daily, monthly and all-time KPIs, per line and across all lines."""
    periods_df = totals.withColumns(
        {"day": col("full_date").cast("string"), "month": month_label("full_date")}
    )
    grouping_sets = [
        [*period, *line]
        for period in (["day"], ["month"], [])
        for line in (["assembly_line"], [])
    ]
    cube_df = periods_df.groupingSets(
        grouping_sets, "day", "month", "assembly_line"
    ).agg(*rollup_aggregates())
    return cube_df.filter("units > 0").select(
        coalesce("day", "month", lit(ALL_TIME)).alias("period"),
        line_label().alias("line_label"),
        "units",
        "defects",
        *figures(*KPI_EXPRESSIONS),
    )


def operator_group_kpis(facts: DataFrame, operators: DataFrame) -> DataFrame:
    """Compute KPIs by operator shift and experience level."""
    group_totals = (
        aggregate_totals(facts, "operator_id")
        .join(operators, "operator_id")
        .groupBy("shift", "experience_level")
        .agg(count("*").alias("operators"), *rollup_aggregates())
    )
    kpis = figures("defect_rate_pct", "avg_cycle_time", "total_downtime")
    return group_totals.select("shift", "experience_level", "operators", "units", *kpis)
