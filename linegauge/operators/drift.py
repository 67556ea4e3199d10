"""Torque drift detection: compare each group's mean with its peers or its own historical baseline."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from linegauge.functions.columns import alias_expressions
from linegauge.functions.numbers import (
    DEFAULT_Z_THRESHOLD,
    SCORE_DECIMALS,
    exceeds_threshold,
)
from linegauge.functions.times import week_start
from linegauge.operators.ordering import with_rank
from linegauge.operators.star import with_date
from linegauge.operators.totals import (
    KPI_EXPRESSIONS,
    figures,
    roll_up,
    aggregate_totals,
)
from linegauge.runtime import checkpointed

# Absolute `zscore`, rounded so that equal and opposite scores tie.
DRIFT_MAGNITUDE = f"round(abs(zscore), {SCORE_DECIMALS})"

_PEER_ZSCORE = "try_divide(avg_torque - _peers.mean, _peers.deviation)"


def _peer_stats(over_clause: str = "") -> Column:
    """Return the count, mean and population stddev of `avg_torque`. The stddev is null if all values are equal."""
    count, minimum, maximum, mean, stddev = (
        f"{aggregate}(avg_torque) {over_clause}"
        for aggregate in ("count", "min", "max", "avg", "stddev_pop")
    )
    stddev_or_null = f"if({minimum} < {maximum}, {stddev}, NULL)"
    return expr(
        f"struct({count} AS count, {mean} AS mean, {stddev_or_null} AS deviation) AS _peers"
    )


def with_drift(
    means: DataFrame,
    partition_cols: Sequence[str] = (),
    threshold: float = DEFAULT_Z_THRESHOLD,
) -> DataFrame:
    """Add `zscore` and `is_drift`, comparing each row's `avg_torque` with its peer group.

    Peers share the same `partition_cols` values and are weighted equally, regardless of unit count.
    With n peers the z-score is bounded by sqrt(n - 1), so a threshold of 3 needs at least 11 peers.
    `means` is scanned twice.
    """
    peer_stats = means.groupBy(*partition_cols).agg(_peer_stats())
    joined = (
        means.join(peer_stats, list(partition_cols))
        if partition_cols
        else means.withColumn("_peers", peer_stats.scalar())
    )
    scored = joined.selectExpr(*means.columns, f"coalesce({_PEER_ZSCORE}, 0) AS zscore")
    return scored.withColumn("is_drift", exceeds_threshold("zscore", threshold))


def mean_torque(facts: DataFrame, group_col: str) -> DataFrame:
    """Return `units` and `avg_torque` per `group_col`."""
    return aggregate_totals(facts, group_col).select(
        group_col, "units", *figures("avg_torque")
    )


def rank_by_drift(
    means: DataFrame, group_col: str, threshold: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Add each group's drift columns and `position`, its rank by descending absolute z-score."""
    return with_rank(
        with_drift(checkpointed(means), threshold=threshold), DRIFT_MAGNITUDE, group_col
    )


def torque_drift(
    facts: DataFrame,
    group_col: str = "machine_id",
    threshold: float = DEFAULT_Z_THRESHOLD,
) -> DataFrame:
    """Rank machines, operators or any other grouping of facts by torque drift."""
    return rank_by_drift(mean_torque(facts, group_col), group_col, threshold)


def weekly_drift(
    facts: DataFrame, dates: DataFrame, threshold: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Compute machine drift within each week (Monday to Sunday)."""
    daily_totals = with_date(aggregate_totals(facts, "machine_id", "date_id"), dates)
    weekly_totals = roll_up(
        daily_totals, week_start("full_date").alias("week_start"), "machine_id"
    )
    means = weekly_totals.select(
        "week_start", "machine_id", "units", *figures("avg_torque")
    )
    return with_drift(checkpointed(means), ["week_start"], threshold)


def rolling_drift(
    totals: DataFrame,
    window_days: int = 28,
    min_days: int = 7,
    threshold: float = DEFAULT_Z_THRESHOLD,
) -> DataFrame:
    """Compare each line's daily mean with its daily means over the preceding `window_days` calendar days."""
    # A line has at most one row per calendar day.
    window_sql = "PARTITION BY assembly_line ORDER BY unix_date(full_date)"
    baseline = _peer_stats(
        f"OVER ({window_sql} RANGE BETWEEN {window_days:d} PRECEDING AND 1 PRECEDING)"
    )
    zscore_sql = f"if(_peers.count >= {min_days:d}, {_PEER_ZSCORE}, NULL)"
    means = roll_up(totals, "assembly_line", "full_date").select(
        "assembly_line", "full_date", *figures("avg_torque")
    )
    scored = means.select("*", baseline).select(
        *means.columns,
        *alias_expressions(baseline_days="int(_peers.count)", zscore=zscore_sql),
    )
    return scored.withColumn("is_drift", exceeds_threshold("zscore", threshold))


def wear_trend(facts: DataFrame, dates: DataFrame) -> DataFrame:
    """Regress torque on calendar day per machine, returning the slope and the fitted value on the last date.

    The least-squares normal equations use exact sums of daily totals, so constant torque has zero slope.
    """
    sums = alias_expressions(
        units="sum(units)",
        last_date="max(full_date)",
        torque_sum="sum(torque_sum)",
        days="sum(units * day)",
        day_squares="sum(units * day * day)",
        products="sum(torque_sum * day)",
    )
    slope = "try_divide(double(units * products - days * torque_sum), double(units * day_squares - days * days) * 100)"
    days_from_mean = "double(units * decimal(unix_date(last_date)) - days) / units"
    return (
        with_date(aggregate_totals(facts, "machine_id", "date_id"), dates)
        .selectExpr("*", "decimal(unix_date(full_date)) AS day")
        .groupBy("machine_id")
        .agg(*sums)
        .select(
            "machine_id",
            "units",
            "last_date",
            *alias_expressions(
                slope_per_day=slope,
                fitted_torque=f"{KPI_EXPRESSIONS['avg_torque']} + {slope} * {days_from_mean}",
            ),
        )
    )
