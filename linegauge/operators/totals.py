"""Additive fact aggregates from which all KPIs are derived.

Facts are pre-aggregated by key before any dimension is joined, so individual facts are never
shuffled and a skewed machine or day reduces to a single row. Spark prunes unused aggregates,
along with the columns they would read.
"""

from pyspark.sql import Column, DataFrame

from linegauge.functions.columns import alias_expressions
from linegauge.functions.numbers import to_hundredths_sql, percent_sql
from linegauge.operators.star import Star, with_date, with_machine
from linegauge.schemas import MEASURE_TOTAL

# Aggregates over facts. The sums are in integer hundredths.
TOTAL_AGGREGATES = {
    "units": "count(*)",
    "defects": "count_if(defect_flag)",
    "torque_sum": f"sum({to_hundredths_sql('torque_value')})",
    "cycle_time_sum": f"sum({to_hundredths_sql('cycle_time_seconds')})",
    "downtime_sum": f"coalesce(sum({to_hundredths_sql('downtime_minutes')}), 0)",
}

# KPIs derived from a row of totals. Each mean is a single division of two integers, so equal means give identical doubles.
KPI_EXPRESSIONS = {
    "defect_rate_pct": percent_sql("defects", "units"),
    "avg_torque": "try_divide(torque_sum, units * 100)",
    "avg_cycle_time": "try_divide(cycle_time_sum, units * 100)",
    "total_downtime": f"CAST(downtime_sum * 0.01 AS {MEASURE_TOTAL.simpleString()})",
}


def rollup_aggregates() -> list[Column]:
    return alias_expressions(**{name: f"sum({name})" for name in TOTAL_AGGREGATES})


def figures(*names: str) -> list[Column]:
    """Return columns that compute the named KPIs from each row of totals."""
    return alias_expressions(**{name: KPI_EXPRESSIONS[name] for name in names})


def aggregate_totals(
    facts: DataFrame, *keys: Column | str, **extra_aggregates: str
) -> DataFrame:
    """Aggregate facts to totals by `keys`. `extra_aggregates` are additional SQL aggregate expressions."""
    return facts.groupBy(*keys).agg(
        *alias_expressions(**TOTAL_AGGREGATES, **extra_aggregates)
    )


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll totals up to a coarser grain. Empty input returns no rows, even without grouping keys."""
    rollup_df = totals.groupBy(*keys).agg(*rollup_aggregates())
    return rollup_df if keys else rollup_df.filter("units > 0")


def aggregate_by_machine_day(star: Star, **extra_aggregates: str) -> DataFrame:
    """Return totals per machine and day, with the line, description and full date."""
    return with_date(
        with_machine(
            aggregate_totals(star.facts, "machine_id", "date_id", **extra_aggregates),
            star.machines,
        ),
        star.dates,
    )
