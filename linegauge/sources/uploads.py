"""Parse CSV text using each file's own header.

Spark's CSV source applies one schema and line separator to all files in a read, and an unclosed
quote can consume the rest of a file. Files are therefore parsed with built-in string functions.

Lines end in LF or CRLF. A record with a line break inside a quoted field continues to the line that
properly closes the field. If none does, the opening line is its own record and later lines are unaffected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    concat,
    expr,
    lit,
    nullif,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
    when,
)

from linegauge.functions.parsing import parse_text
from linegauge.schemas import RAW_FIELDS

_QUOTED = r'(?:"[^"\n]*+")'
_VALID_FIELD = rf'(?:{_QUOTED}++|[^",\n]*+)'
_END_OF_FIELD = rf'[^"\n]*+"{_QUOTED}*+'
# Patterns for the first, middle and last lines of a multiline record.
OPENING_LINE = rf'(?=[^"\n]*+")(?:{_VALID_FIELD},)*+{_QUOTED}*+"[^"\n]*+'
INNER_LINE = rf'(?:{_END_OF_FIELD},{OPENING_LINE}|(?:[^"\n]++|"")*+)'
CLOSING_LINE = rf"{_END_OF_FIELD}(?:,{_VALID_FIELD})*+\r?+"

_RECORD = (
    r"\G(?:\A\x{FEFF})?+(?:\r?\n)*+(?!\r?\z)"
    rf"({OPENING_LINE}\n(?:{INNER_LINE}\n)*+{CLOSING_LINE}(?=\n|\z)|[^\n]++)"
)
# A quote only opens a quoted value at the start of a field.
_FIELD = r'\G((?:"[^"]*+")*+[^,]*+),'


def _fields(record_col: str) -> Column:
    stripped = expr(
        rf"if(endswith({record_col}, '\r'), left({record_col}, length({record_col}) - 1), {record_col})"
    )
    quote_aware_fields = regexp_extract_all(concat(stripped, lit(",")), lit(_FIELD), 1)
    return when(col(record_col).contains('"'), quote_aware_fields).otherwise(
        split(stripped, ",")
    )


def _unquote(field: str) -> str:
    return f"""if({field} LIKE '"%"', replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def with_header_layout(
    files_df: DataFrame, header: Column, fields: Sequence[str] = RAW_FIELDS
) -> DataFrame:
    """Add the `header_fields` count, comma-separated `missing_columns`, and each field's index as `_NAME`."""
    names_expr = f"coalesce(transform(_names, name -> {_unquote('name')}), array())"
    layout_columns = {
        "header_fields": array_size("_names"),
        "missing_columns": array_join(
            array_except(lit(sorted(RAW_FIELDS)), "_names"), ","
        ),
        **{
            f"_{field}": expr(f"int(array_position(_names, '{field}')) - 1")
            for field in fields
        },
    }
    headers_df = files_df.withColumn("_names", header).withColumn(
        "_names", _fields("_names")
    )
    return (
        headers_df.withColumn("_names", expr(names_expr))
        .withColumns(layout_columns)
        .drop("_names")
    )


def extract_fields(records_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Split each `record` into columns using its file's header layout."""
    return (
        records_df.withColumn("_fields", _fields("record"))
        .withColumns(
            {field: expr(_unquote(f"get(_fields, _{field})")) for field in fields}
        )
        .withColumns({field: parse_text(field) for field in fields})
        .selectExpr(
            "upload_id",
            "header_fields",
            "missing_columns",
            "bigint(record_no) AS record_no",
            *fields,
        )
    )


def _first_record() -> Column:
    return nullif(regexp_extract("content", _RECORD, 1), lit(""))


def check_headers(uploads_df: DataFrame) -> DataFrame:
    """Return each upload's header field count, missing required columns, and whether the header is complete."""
    headers_df = with_header_layout(uploads_df, _first_record()).select(
        "upload_id", "header_fields", "missing_columns"
    )
    return headers_df.withColumn("is_accepted", col("missing_columns") == "")


def parse_upload_lines(
    uploads_df: DataFrame,
    fields: Sequence[str] = RAW_FIELDS,
    spread_above: int | None = None,
) -> DataFrame:
    """Parse (upload_id, content) rows into a header (`record_no` 0) and, if no column is missing, data records.

    Fields are matched by header name, using the first occurrence of a duplicate name. Values remain
    untrimmed strings, and are null if absent or a missing-value token. If `spread_above` is set, records
    from uploads larger than that many bytes are repartitioned across tasks, at the cost of a shuffle.
    """
    records = when(
        col("missing_columns") == "", regexp_extract_all("content", lit(_RECORD), 1)
    )
    numbered_records = posexplode(coalesce(records, lit([""]))).alias(
        "record_no", "record"
    )
    files_df = with_header_layout(
        uploads_df.select("upload_id", "content"), _first_record(), fields
    )
    lines_df = files_df.withColumn("size", octet_length("content")).select(
        "*", numbered_records
    )
    if spread_above is not None:
        lines_df = lines_df.repartition(
            "upload_id", when(col("size") > spread_above, col("record_no"))
        )
    return extract_fields(lines_df, fields)


def parse_upload_records(
    uploads_df: DataFrame, spread_above: int | None = None
) -> DataFrame:
    """Return data records from uploads whose header has all nine raw fields, numbered from 1 per upload."""
    lines_df = parse_upload_lines(uploads_df, spread_above=spread_above)
    return lines_df.filter("record_no > 0").drop("header_fields", "missing_columns")
