"""Arithmetic on measures.

Stored measures have two decimal places. They are summed as integer hundredths, which is exact,
order-independent, and about twice as fast as a high-precision decimal sum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, shiftrightunsigned, xxhash64

from linegauge.schemas import MEASURE

# Anomaly detection defaults: the z-score threshold, and the fraction of top-scoring rows to flag.
DEFAULT_Z_THRESHOLD = 3.0
DEFAULT_CONTAMINATION = 0.05

# Scores that match to this many decimal places differ only by floating-point error.
SCORE_DECIMALS = 10


def is_finite_sql(value: str) -> str:
    """Build a SQL predicate that is false for infinity and for NaN, which Spark sorts above infinity."""
    return f"abs({value}) < double('inf')"


def to_hundredths_sql(measure: str) -> str:
    """Build SQL that scales a stored measure to integer hundredths. Lossless, as a double holds all ten digits."""
    return f"bigint(rint(double({measure}) * 100))"


def exact_sum_sql(expression: str, bits: int) -> str:
    """Build SQL that sums integers of up to `bits` bits into a decimal without overflow.

    The high and low halves are summed as longs and cast to decimal only once per group.
    """
    half_bits = bits // 2
    high_sum = f"sum(shiftright({expression}, {half_bits}))"
    low_sum = f"sum(({expression}) & {2**half_bits - 1})"
    return f"(CAST({high_sum} AS DECIMAL(19,0)) * {2**half_bits} + {low_sum})"


def percent_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a percentage, which is null if the denominator is zero."""
    return f"try_divide(double({numerator}) * 100, {denominator})"


def to_hundredths(measure: str) -> Column:
    return expr(to_hundredths_sql(measure))


def round_measure(value: str) -> Column:
    """Round to two decimal places, half away from zero (1.005 becomes 1.01). Return null on overflow."""
    return expr(f"try_cast({value} AS {MEASURE.simpleString()})")


def exceeds_threshold(score: Column | str, threshold: float) -> Column:
    """Check whether the absolute score strictly exceeds the threshold. False for a null score."""
    return coalesce(F.abs(score) > threshold + 10.0**-SCORE_DECIMALS, lit(False))


def deterministic_uniform(seed: int, *key_cols: Column | str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and the key columns."""
    return shiftrightunsigned(xxhash64(lit(seed), *key_cols), 11) / float(2**53)
