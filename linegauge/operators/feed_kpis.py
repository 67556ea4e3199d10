"""KPIs for feed records, which unlike facts have a time of day and unrounded measures."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from linegauge.functions import times
from linegauge.functions.columns import alias_expressions
from linegauge.functions.numbers import exact_sum_sql, percent_sql

# Mean of valid torque readings, summed exactly at 12 decimal places so it is independent of row order.
MEAN_READING_TORQUE = f"double({exact_sum_sql('bigint(rint(torque_value * 1e12))', bits=50)} / count(*)) / 1e12"

# SQL aggregate expressions for the KPIs over cleaned records.
RECORD_KPIS = {
    "units": "count(*)",
    "defect_rate_pct": percent_sql("count_if(defect_flag)", "count(*)"),
    "avg_torque": MEAN_READING_TORQUE,
    "avg_cycle_time": "avg(cycle_time_seconds)",
    "total_downtime": "sum(downtime_minutes)",
}


def defect_rates(records: DataFrame, group_col: str = "assembly_line") -> DataFrame:
    """Compute defect rates per group for records whose `defect_flag` may be null.

    `defect_rate_pct` treats null flags as non-defective, while `known_defect_rate_pct` excludes them.
    """
    counts = alias_expressions(
        units="count(*)",
        defects="count_if(defect_flag)",
        unknown_flags="count_if(defect_flag IS NULL)",
    )
    rates = alias_expressions(
        defect_rate_pct=percent_sql("defects", "units"),
        known_defect_rate_pct=percent_sql("defects", "units - unknown_flags"),
    )
    return (
        records.dropna(subset=group_col)
        .groupBy(group_col)
        .agg(*counts)
        .select("*", *rates)
    )


def shift_kpis(cleaned_df: DataFrame) -> DataFrame:
    """Compute KPIs per line and shift. Records outside working hours are assigned to the next shift."""
    return (
        cleaned_df.withColumn("aligned_at", times.align_to_shift("timestamp"))
        .withColumns(
            {
                "shift_date": times.utc_date("aligned_at"),
                "shift": times.shift_name("aligned_at"),
            }
        )
        .groupBy("shift_date", "shift", "assembly_line")
        .agg(*alias_expressions(**RECORD_KPIS))
    )


def with_completion(records: DataFrame) -> DataFrame:
    """Add `completed_at` and an `overruns` flag for completion after closing time on the start date."""
    return (
        records.withColumn("_start", times.align_to_shift("timestamp"))
        .withColumn(
            "completed_at",
            times.completion_time("_start", "cycle_time_seconds", "downtime_minutes"),
        )
        .withColumn("overruns", col("completed_at") > times.closing_time("_start"))
        .drop("_start")
    )
