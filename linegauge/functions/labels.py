"""Column expressions for labels and display formatting."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    format_number,
    format_string,
    lit,
    month,
    when,
    year,
)

ALL_LINES = "All lines"
ALL_TIME = "all"

# Minimum operator ids (badge numbers) for the senior and mid experience levels.
SENIOR_MIN_OPERATOR_ID = 140
MID_MIN_OPERATOR_ID = 120


def numbered_label(prefix: str, number_col: str) -> Column:
    """Build a label such as `Line 3`, or null if the number is null."""
    return concat(lit(prefix), col(number_col).cast("string"))


def line_label(line_col: str = "assembly_line") -> Column:
    """Return `Line N`, or `All lines` for the null that marks a total row."""
    return coalesce(numbered_label("Line ", line_col), lit(ALL_LINES))


def month_label(date_col: str) -> Column:
    """Format a date as yyyy-MM."""
    return format_string("%04d-%02d", year(date_col), month(date_col))


def operator_shift(operator_id: Column) -> Column:
    """Derive a default shift for an operator when only the id is known."""
    return (
        when(operator_id % 3 == 0, "Night")
        .when(operator_id % 2 == 0, "Evening")
        .otherwise("Day")
    )


def operator_experience(operator_id: Column) -> Column:
    """Derive a default experience level for an operator when only the id is known."""
    return (
        when(operator_id >= SENIOR_MIN_OPERATOR_ID, "Senior")
        .when(operator_id >= MID_MIN_OPERATOR_ID, "Mid")
        .otherwise("Junior")
    )


def anomaly_type(zscore_flag: Column, forest_flag: Column) -> Column:
    """Label a unit by which of the two detectors flagged it."""
    return (
        when(zscore_flag & forest_flag, "both")
        .when(zscore_flag, "zscore")
        .when(forest_flag, "isolation_forest")
        .otherwise("none")
    )


def format_count(count_col: str) -> Column:
    """Format a count with thousands separators, e.g. 12,000."""
    return format_number(count_col, 0)


def format_ratio(numerator: str, denominator: str, decimals: int) -> Column:
    """Format the exact ratio of two integer SQL expressions to `decimals` places, rounding half to even."""
    ratio = f"CAST({numerator} AS DECIMAL(19,0)) / CAST({denominator} AS DECIMAL(18,0))"
    return expr(f"string(bround({ratio}, {decimals}))")
