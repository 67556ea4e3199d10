"""Exact percentiles for columns of any size.

Spark's `percentile` collects every distinct value in one task. This module instead counts values
in a few thousand buckets and repeatedly subdivides the bucket containing the target rank. Only
bucket counts are shuffled, and skew is harmless: a value repeated in a third of the rows is just
one bucket whose min equals its max. Two passes usually suffice for a million rows, and four for
a trillion.
"""

import math
from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from linegauge.functions.columns import alias_expressions

NUM_BUCKETS = 4096


class _ValueRange(NamedTuple):
    """A bucket of `rows` values in [`least`, `greatest`], preceded by `below` smaller values."""

    rows: int
    least: float
    greatest: float
    below: int

    def value_at(self, rank: int) -> float | None:
        """Return the value at a zero-based overall rank in this bucket, or None if the bounds do not determine it."""
        if rank == self.below or self.least == self.greatest:
            return self.least
        return self.greatest if rank == self.below + self.rows - 1 else None


def _count_buckets(
    values_df: DataFrame, bucket_sql: str, rank_offsets: Mapping[int, int]
) -> dict[int, list[_ValueRange]]:
    """Return each slot's non-empty buckets in order. `bucket_sql` must be non-decreasing in `value`."""
    bucket_aggs = alias_expressions(
        rows="count(*)", least="min(value)", greatest="max(value)"
    )
    buckets_by_slot: dict[int, list[_ValueRange]] = {}
    for slot_id, _, *stats in sorted(
        values_df.groupBy("slot", *alias_expressions(bucket=bucket_sql))
        .agg(*bucket_aggs)
        .collect()
    ):
        buckets = buckets_by_slot.setdefault(slot_id, [])
        buckets.append(
            _ValueRange(
                *stats,
                (
                    buckets[-1].below + buckets[-1].rows
                    if buckets
                    else rank_offsets.get(slot_id, 0)
                ),
            )
        )
    return buckets_by_slot


def _split_ranges(
    values_df: DataFrame, target_buckets: Mapping[int, _ValueRange]
) -> dict[int, list[_ValueRange]]:
    """Split each slot's target bucket into equal-width sub-buckets."""
    predicates = (
        f"slot = {n} AND value BETWEEN {bucket.least!r}D AND {bucket.greatest!r}D"
        for n, bucket in target_buckets.items()
    )
    when_clauses = (
        f"WHEN {n} THEN (value - {bucket.least!r}D) / {bucket.greatest - bucket.least!r}D"
        for n, bucket in target_buckets.items()
    )
    bucket_sql = f"floor({NUM_BUCKETS} * CASE slot {' '.join(when_clauses)} END)"
    return _count_buckets(
        values_df.filter(" OR ".join(predicates)),
        bucket_sql,
        {n: bucket.below for n, bucket in target_buckets.items()},
    )


def exact_percentiles(
    df: DataFrame, value: Column, quantile: Fraction, slot: Column
) -> dict[int, float]:
    """Return the exact percentile of finite values for each of a few groups, keyed by `slot`.

    Uses linear interpolation at the zero-based rank `quantile * (rows - 1)`.
    """
    values_df = df.select(slot, value).toDF("slot", "value").filter("value IS NOT NULL")
    # `atan` maps all values into a fixed range, which avoids an extra pass to find the min and max.
    buckets_by_slot = _count_buckets(
        values_df, f"floor({NUM_BUCKETS} * atan(value))", {}
    )
    target_ranks = {
        slot_id: quantile * (sum(bucket.rows for bucket in buckets) - 1)
        for slot_id, buckets in buckets_by_slot.items()
    }
    percentiles = {}
    while buckets_by_slot:
        unresolved_buckets = {}
        for slot_id, buckets in buckets_by_slot.items():
            adjacent_values = []
            for rank in (
                math.floor(target_ranks[slot_id]),
                math.ceil(target_ranks[slot_id]),
            ):
                bucket = next(
                    bucket for bucket in buckets if rank < bucket.below + bucket.rows
                )
                adjacent_values.append(bucket.value_at(rank))
                if adjacent_values[-1] is None:
                    # Adjacent ranks in different buckets fall on the bounds, so an unresolved bucket contains both.
                    unresolved_buckets[slot_id] = bucket
            if slot_id not in unresolved_buckets:
                lower, upper = adjacent_values
                percentiles[slot_id] = lower + (upper - lower) * float(
                    target_ranks[slot_id] % 1
                )
        buckets_by_slot = (
            _split_ranges(values_df, unresolved_buckets) if unresolved_buckets else {}
        )
    return percentiles


def exact_percentile(df: DataFrame, value: Column, quantile: Fraction) -> float | None:
    """Return the exact percentile of finite values, or None if there are none."""
    return exact_percentiles(df, value, quantile, lit(0)).get(0)


def unflagged_share(contamination: float) -> Fraction:
    """Return `1 - contamination` as an exact fraction, so floating-point error cannot shift integer ranks."""
    return 1 - Fraction(str(contamination))
