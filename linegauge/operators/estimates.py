"""Approximate aggregations using fixed-size, mergeable sketches to avoid shuffling the facts."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnull,
    least,
    lit,
    percentile_approx,
    posexplode,
    struct,
    trunc,
    when,
    xxhash64,
)

from linegauge.functions.labels import ALL_TIME, line_label, month_label
from linegauge.operators.moments import fit_scaling
from linegauge.runtime import create_local_df
from linegauge.schemas import MEASURES

DEFAULT_RANK_ERROR = 0.001

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14


def _accuracy(rank_error: float) -> int:
    """Return the `percentile_approx` accuracy for half of `rank_error`, leaving a safety margin."""
    return math.ceil(2 / rank_error)


def estimate_measure_quantiles(
    facts: DataFrame,
    group_col: str = "machine_id",
    percentiles: Sequence[int] = (1, 5, 50, 95, 99),
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Return approximate percentiles as (group_col, measure, percent, units, value), without interpolation."""
    quantiles = [percentile / 100 for percentile in percentiles]
    sketches = (
        percentile_approx(
            col(m).cast("double"), quantiles, _accuracy(rank_error)
        ).alias(m)
        for m in MEASURES
    )
    return (
        facts.groupBy(group_col)
        .agg(count("*").alias("units"), *sketches)
        .unpivot([group_col, "units"], list(MEASURES), "measure", "values")
        .select("*", posexplode("values").alias("place", "value"))
        .select(
            group_col,
            "measure",
            get(lit(list(percentiles)), "place").alias("percent"),
            "units",
            "value",
        )
    )


def estimate_distinct_engines(joined: DataFrame) -> DataFrame:
    """Count units and approximate distinct engines by month and line, with subtotals and a grand total.

    Each fact updates one HyperLogLog sketch. The totals are unions of those sketches.
    """
    sketches = joined.groupBy(
        trunc("full_date", "month").alias("month"), "assembly_line"
    ).agg(
        count("*").alias("units"),
        # Hash the id first: sketches ignore empty strings, which count as an id here.
        hll_sketch_agg(xxhash64("engine_id"), _REGISTER_BITS).alias("sketch"),
    )
    totals = sketches.cube("month", "assembly_line").agg(
        F.sum("units").alias("units"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("engines"),
    )
    return totals.select(
        when(isnull("month"), ALL_TIME).otherwise(month_label("month")).alias("period"),
        line_label().alias("line_label"),
        "units",
        least("engines", "units").alias("engines"),
    )


def estimate_contamination_cutoffs(
    facts: DataFrame,
    contamination_pcts: Sequence[int] = (1, 2, 5, 10),
    rank_error: float = DEFAULT_RANK_ERROR,
) -> DataFrame:
    """Estimate a distance score cutoff for each contamination level, with exact counts of the flagged facts."""
    scored = facts.select(fit_scaling(facts).distance().alias("score"), "defect_flag")
    quantiles = [1 - percent / 100 for percent in contamination_pcts]
    cutoffs = scored.agg(
        percentile_approx("score", quantiles, _accuracy(rank_error))
    ).first()[0]
    cutoff_stats = []
    for percent, cutoff in zip(
        contamination_pcts, cutoffs or [0.0] * len(contamination_pcts)
    ):
        is_flagged = col("score") > cutoff
        cutoff_stats.append(
            struct(
                lit(percent).alias("contamination_pct"),
                count("*").alias("facts"),
                lit(cutoff).alias("cutoff"),
                count_if(is_flagged).alias("flagged"),
                count_if(is_flagged & col("defect_flag")).alias("flagged_defects"),
            )
        )
    return (
        scored.agg(array(*cutoff_stats).alias("trials"))
        .select(inline("trials"))
        .filter("facts > 0")
    )


def estimate_frequent_engines(
    facts: DataFrame, min_support: float = 0.002
) -> DataFrame:
    """Return (engine_id, estimated_facts) for engines whose fraction of the facts is at least `min_support`.

    The first scan finds at most 2 / min_support candidates, with no false negatives.
    A second scan counts only those candidates, so the returned counts are exact.
    """
    engines = facts.select("engine_id")
    [(candidates,)] = engines.stat.freqItems(["engine_id"], min_support / 2).collect()
    min_count = math.ceil(facts.count() * Fraction(str(min_support)))
    candidates_df = create_local_df(facts.sparkSession, zip(candidates), engines.schema)
    counts = (
        facts.join(broadcast(candidates_df), "engine_id", "left_semi")
        .groupBy("engine_id")
        .count()
    )
    return counts.filter(col("count") >= min_count).withColumnRenamed(
        "count", "estimated_facts"
    )
