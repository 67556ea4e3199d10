"""Torque outlier and drift queries by unit, machine, operator and day."""

from pyspark.sql import DataFrame, SparkSession

from linegauge.operators import drift, outliers
from linegauge.operators.limits import compute_clipped_limits
from linegauge.operators.totals import aggregate_by_machine_day
from linegauge.sources.inputs import read_facts, read_star, read_table


def torque_zscore(spark: SparkSession, folder: str) -> DataFrame:
    """Return facts whose torque is more than three standard deviations from the plant-wide mean."""
    outlier_facts = outliers.find_torque_outliers(read_star(spark, folder).joined())
    return outlier_facts.select(
        "production_id",
        "engine_id",
        "assembly_line",
        "full_date",
        "torque_value",
        "torque_zscore",
    )


def machine_torque_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-machine torque outliers, flagging those that are also plant-wide outliers."""
    return outliers.find_group_torque_outliers(
        read_facts(spark, folder), "machine_id"
    ).selectExpr(
        "production_id",
        "machine_id",
        "torque_value",
        "group_zscore AS machine_zscore",
        "is_plant_outlier",
    )


def machine_torque_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Rank machines by how far their mean torque deviates from that of the other machines."""
    machine_means = drift.mean_torque(read_facts(spark, folder), "machine_id")
    matched_means = machine_means.join(
        read_table(spark, folder, "dim_machine"), "machine_id", "left_semi"
    )
    return drift.rank_by_drift(matched_means, "machine_id")


def operator_torque_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Rank operators by how far their mean torque deviates from that of the other operators."""
    return drift.torque_drift(read_facts(spark, folder), "operator_id")


def weekly_torque_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute machine torque drift per week to show when each machine deviated from its peers."""
    return drift.weekly_drift(
        read_facts(spark, folder), read_table(spark, folder, "dim_date")
    )


def rolling_torque_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each line's daily mean torque with its rolling baseline from the previous four weeks."""
    return drift.rolling_drift(aggregate_by_machine_day(read_star(spark, folder)))


def torque_wear_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear torque trend per machine to reveal gradual changes that overall means hide."""
    return drift.wear_trend(
        read_facts(spark, folder), read_table(spark, folder, "dim_date")
    )


def clipped_torque_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Compute three-sigma torque limits per machine after removing its outliers."""
    return compute_clipped_limits(read_facts(spark, folder))
