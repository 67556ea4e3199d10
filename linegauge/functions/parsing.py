"""Parse raw strings into typed values. Malformed values become null and never fail a job.

Spark's casts are more lenient than the export format (`37f` as a number, `yes` as a boolean, a
bare time as today), so each cast is guarded by a regex of allowed values. Each function takes
the name of a string column.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, try_to_timestamp

# Missing-value markers written by spreadsheets and DataFrame libraries.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# ASCII characters from space to `9`, with an optional exponent or infinity. The cast validates
# the syntax, which takes half the time of a regex for the full number grammar.
_NUMBER_CHARACTERS = r"\A[ -9]*+(?:\z|(?i:e[ -9]*+|inf(?:inity)? *+)\z)"
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"[ T]\d\d:\d\d:\d\d(?:\.\d++)?"
_OFFSET = r"[+-](?:[01]\d|2[0-3]):[0-5]\d"


def _matches_sql(col_name: str, pattern: str) -> str:
    return rf"{col_name} RLIKE r'\A *+{pattern} *+\z'"


def _is_missing_token_sql(col_name: str) -> str:
    return f"{col_name} IN ({', '.join(map(repr, MISSING_TOKENS))})"


def _parse_number_sql(col_name: str) -> str:
    return f"if({col_name} RLIKE r'{_NUMBER_CHARACTERS}', try_cast({col_name} AS DOUBLE), NULL)"


def _cast_timestamp_sql(zoned_expr: str) -> str:
    return f"try_cast({zoned_expr} AS TIMESTAMP_LTZ)"


def is_missing_text(col_name: str) -> Column:
    return expr(f"{col_name} IS NULL OR {_is_missing_token_sql(col_name)}")


def parse_text(col_name: str) -> Column:
    """Replace missing-value tokens with null, leaving other strings unchanged."""
    return expr(f"if({_is_missing_token_sql(col_name)}, NULL, {col_name})")


def parse_number(col_name: str) -> Column:
    """Parse a number in decimal or scientific notation (ASCII digits only), or infinity."""
    return expr(_parse_number_sql(col_name))


def parse_id(col_name: str) -> Column:
    """Parse a number as a 32-bit integer, truncating toward zero (`3.7` becomes 3)."""
    return expr(f"try_cast({_parse_number_sql(col_name)} AS INT)")


def parse_flag(col_name: str) -> Column:
    """Parse a boolean from case-insensitive `true` or `false`, or from a number, where nonzero is true."""
    when_clauses = (
        f"WHEN {col_name} = '{literal}' OR {_matches_sql(col_name, f'(?i:{literal})')} THEN {literal}"
        for literal in (False, True)
    )
    return expr(
        f"CASE {' '.join(when_clauses)} ELSE {_parse_number_sql(col_name)} != 0 END"
    )


def parse_timestamp(col_name: str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO 8601 date or timestamp, defaulting to UTC and truncating to microseconds.

    Other values are tried against `fallback_formats` in order: Spark patterns such as `dd/MM/yyyy HH:mm`, in UTC.
    """
    trimmed = f"trim({col_name})"
    offset = f"try_cast(right({trimmed}, 6) AS INTERVAL HOUR TO MINUTE)"
    casts_by_pattern = {
        _DATE + _TIME: _cast_timestamp_sql(f"{trimmed} || 'Z'"),
        _DATE + _TIME + "Z": _cast_timestamp_sql(trimmed),
        _DATE
        + _TIME
        + _OFFSET: _cast_timestamp_sql(f"left({trimmed}, length({trimmed}) - 6) || 'Z'")
        + f" - {offset}",
        _DATE: _cast_timestamp_sql(f"{trimmed} || 'T00:00:00Z'"),
    }
    when_clauses = (
        f"WHEN {_matches_sql(col_name, pattern)} THEN {cast_sql}"
        for pattern, cast_sql in casts_by_pattern.items()
    )
    fallbacks = (
        try_to_timestamp(expr(f"{trimmed} || 'Z'"), lit(f"{pattern}X"))
        for pattern in fallback_formats
    )
    return coalesce(expr(f"CASE {' '.join(when_clauses)} END"), *fallbacks)


def lower_ascii(col_name: str) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translate_sql = (
        f"translate({col_name}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
    )
    return expr(
        f"if(length({col_name}) = octet_length({col_name}), lower({col_name}), {translate_sql})"
    )
