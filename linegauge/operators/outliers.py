"""Z-score-based outlier detection, for cases that do not need an isolation forest."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from linegauge.functions.columns import alias_expressions
from linegauge.functions.numbers import (
    DEFAULT_CONTAMINATION,
    DEFAULT_Z_THRESHOLD,
    exceeds_threshold,
)
from linegauge.operators.moments import fit_scaling
from linegauge.operators.quantiles import exact_percentile, unflagged_share
from linegauge.runtime import broadcast_if_small, materialize


def find_torque_outliers(
    facts: DataFrame, threshold: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Return facts whose plant-wide torque z-score is beyond `threshold`, adding `torque_zscore`."""
    zscore = fit_scaling(facts, ["torque_value"]).zscore("torque_value")
    return facts.withColumn("torque_zscore", zscore).filter(
        exceeds_threshold(zscore, threshold)
    )


def find_group_torque_outliers(
    facts: DataFrame, group_col: str, threshold: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Return facts whose within-group torque z-score is beyond `threshold`.

    Adds `group_zscore` and an `is_plant_outlier` flag for rows that are also plant-wide outliers.
    """
    stddev_sql = (
        "if(min(torque_value) < max(torque_value), stddev_pop(torque_value), NULL)"
    )
    moments_sql = (
        f"struct(avg(double(torque_value)) AS mean, {stddev_sql} AS deviation)"
    )
    # Materialize the statistics so their size is known when choosing the join strategy.
    stats_df = materialize(
        facts.rollup(group_col).agg(
            *alias_expressions(_own=moments_sql, is_plant="grouping_id() = 1")
        )
    ).frame
    zscores = {
        stats_col: expr(f"(torque_value - {stats_col}.mean) / {stats_col}.deviation")
        for stats_col in ("_own", "_plant")
    }
    return (
        facts.join(
            broadcast_if_small(
                stats_df.filter("NOT is_plant").select(group_col, "_own")
            ),
            group_col,
        )
        .withColumn("_plant", stats_df.filter("is_plant").select("_own").scalar())
        .withColumns(
            {
                "group_zscore": zscores["_own"],
                "is_plant_outlier": exceeds_threshold(zscores["_plant"], threshold),
            }
        )
        .filter(exceeds_threshold("group_zscore", threshold))
        .drop("_own", "_plant")
    )


def flag_by_distance(
    facts: DataFrame, contamination: float = DEFAULT_CONTAMINATION
) -> DataFrame:
    """Add `score` (standardised distance from the mean), its exact percentile `cutoff`, and `is_flagged`."""
    score = fit_scaling(facts).distance()
    cutoff = lit(exact_percentile(facts, score, unflagged_share(contamination))).cast(
        "double"
    )
    return facts.withColumns(
        {"score": score, "cutoff": cutoff, "is_flagged": score > cutoff}
    )
