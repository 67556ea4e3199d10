"""Means and population standard deviations from exact sums.

Sums and sums of squares are computed on integer hundredths, so they and any models fitted on
them are independent of how the facts are partitioned. A constant measure has a standard deviation
of exactly zero, with no floating-point error.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import expr

from linegauge.functions.columns import alias_expressions
from linegauge.functions.numbers import exact_sum_sql, to_hundredths_sql
from linegauge.schemas import MEASURES

# Half the bit width of a stored measure expressed in hundredths.
_HALF_BITS = 17


@dataclass(frozen=True)
class Scaling:
    """Per-measure means and standard deviations, computed over `rows` rows."""

    rows: int
    means: dict[str, float]
    deviations: dict[str, float]

    @property
    def features(self) -> list[str]:
        return list(self.means)

    def standardized_sql(self, measure: str, zero_variance_sql: str = "0D") -> str:
        mean = self.means[measure]
        stddev = self.deviations[measure]
        return (
            f"((double({measure}) - {mean!r}D) / {stddev!r}D)"
            if stddev
            else zero_variance_sql
        )

    def standardized(self, measure: str) -> Column:
        """Return the standardised measure, or zero if its fitted variance is zero."""
        return expr(self.standardized_sql(measure))

    def zscore(self, measure: str) -> Column:
        """Return the measure's z-score, or null if its fitted variance is zero."""
        return expr(self.standardized_sql(measure, "double(NULL)"))

    def distance(self) -> Column:
        """Return each row's Euclidean distance from the mean, in standardised units."""
        squares = (
            f"{scaled} * {scaled}"
            for scaled in map(self.standardized_sql, self.features)
        )
        return expr(f"sqrt({' + '.join(squares)})")


def _collect_moment_sums(
    facts: DataFrame, group_cols: Sequence[str], measures: Sequence[str]
) -> list[Row]:
    """Collect the row count and each measure's exact sum and sum-of-squares terms per group.

    A square can overflow 64 bits, so each value is split into high and low bits and the three
    partial products are summed separately.
    """
    sum_exprs = {}
    for measure in measures:
        high = f"shiftright({measure}, {_HALF_BITS})"
        low = f"({measure} & {2**_HALF_BITS - 1})"
        terms = measure, f"{high} * {high}", f"{high} * {low}", f"{low} * {low}"
        sum_exprs[measure] = (
            f"array({', '.join(exact_sum_sql(term, 2 * _HALF_BITS) for term in terms)})"
        )
    hundredths_df = facts.select(
        *group_cols,
        *alias_expressions(
            **{measure: to_hundredths_sql(measure) for measure in measures}
        ),
    )
    return (
        hundredths_df.groupBy(*group_cols)
        .agg(*alias_expressions(rows="count(*)", **sum_exprs))
        .collect()
    )


def _scaling_from_sums(sums: Row, measures: Sequence[str]) -> Scaling:
    means = dict.fromkeys(measures, 0.0)
    stddevs = dict.fromkeys(measures, 0.0)
    for measure in measures if sums.rows else ():
        total, high_squares, cross_products, low_squares = map(int, sums[measure])
        sum_of_squares = (
            (high_squares << 2 * _HALF_BITS)
            + (2 * cross_products << _HALF_BITS)
            + low_squares
        )
        means[measure] = total / (100 * sums.rows)
        stddevs[measure] = math.sqrt(sums.rows * sum_of_squares - total**2) / (
            100 * sums.rows
        )
    return Scaling(sums.rows, means, stddevs)


def fit_scaling(facts: DataFrame, measures: Sequence[str] = MEASURES) -> Scaling:
    """Compute means and standard deviations of stored (two-decimal, non-null) measures in a single scan."""
    return _scaling_from_sums(_collect_moment_sums(facts, [], measures)[0], measures)


def fit_line_scalings(
    facts: DataFrame, measures: Sequence[str] = MEASURES
) -> dict[int, Scaling]:
    """Fit one scaling per assembly line. Line IDs are smallints, which bounds the number of rows collected."""
    return {
        sums.assembly_line: _scaling_from_sums(sums, measures)
        for sums in _collect_moment_sums(facts, ["assembly_line"], measures)
    }
