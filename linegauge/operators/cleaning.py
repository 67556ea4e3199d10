"""Parse and clean raw text and live feed records for analysis.

Cleaning is a projection and a filter, so it needs no shuffle and also works on streaming
DataFrames. Columns other than the nine raw fields are passed through.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, inline, struct

from linegauge.errors import MissingColumnsError
from linegauge.functions import parsing
from linegauge.functions.columns import alias_expressions
from linegauge.functions.numbers import is_finite_sql
from linegauge.functions.times import utc_date
from linegauge.operators.constraints import (
    LINE_RANGE,
    TORQUE_RANGE,
    Rule,
    first_violation_expr,
    is_not_uuid_sql,
    out_of_range_sql,
    overflow_rules,
)
from linegauge.schemas import MEASURES, RAW_FIELDS

INVALID_TORQUE = "impossible_torque"
MISSING_FIELD = "missing_field"

# Required fields. Downtime is optional and defaults to zero.
CRITICAL_FIELDS = tuple(field for field in RAW_FIELDS if field != "downtime_minutes")

# Aggregates that reconcile record counts, based on the `reason` assigned by the drop rules.
AUDIT_COUNTS = {
    "rows_read": "count(*)",
    "dropped_torque": f"count_if(reason = '{INVALID_TORQUE}')",
    "dropped_missing": f"count_if(reason = '{MISSING_FIELD}')",
    "kept": "count_if(reason IS NULL)",
    "downtime_filled": "count_if(reason IS NULL AND downtime_minutes IS NULL)",
}


def require_columns(df: DataFrame, required: Sequence[str] = RAW_FIELDS) -> None:
    """Raise `MissingColumnsError` for any missing columns. Names are case-sensitive; extra columns are allowed."""
    if missing := set(required).difference(df.columns):
        raise MissingColumnsError(missing)


def parsed_fields(time_formats: Sequence[str] = ()) -> dict[str, Column]:
    """Return the parsing expression for each raw field, in `RAW_FIELDS` order."""
    exprs = {
        "engine_id": parsing.parse_text("engine_id"),
        "assembly_line": parsing.parse_id("assembly_line"),
        "operator_id": parsing.parse_id("operator_id").cast("long"),
        "defect_flag": parsing.parse_flag("defect_flag"),
        "timestamp": parsing.parse_timestamp("timestamp", time_formats),
        **{measure: parsing.parse_number(measure) for measure in MEASURES},
    }
    return {field: exprs[field] for field in RAW_FIELDS}


def parse_records(raw: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse the nine raw string fields into typed columns. Accepts `time_formats` in addition to ISO 8601."""
    require_columns(raw)
    passthrough_cols = [
        f"`{column}`" for column in raw.columns if column not in RAW_FIELDS
    ]
    parsed_struct = struct(*parsed_fields(time_formats).values())
    # The generator blocks predicate pushdown, so each field is parsed once instead of being
    # re-parsed for every filter that references it.
    return raw.select(
        *passthrough_cols, inline(array(parsed_struct)).alias(*RAW_FIELDS)
    )


def normalize_feed(feed: DataFrame) -> DataFrame:
    """Replace NaN and infinite measures in typed feed records with null."""
    require_columns(feed)
    return feed.withColumns(
        {m: expr(f"if({is_finite_sql(m)}, {m}, NULL)") for m in MEASURES}
    )


def filter_valid_torque(records: DataFrame) -> DataFrame:
    """Drop records with null or out-of-range torque. The check precedes rounding, so 1000.004 is invalid."""
    return records.filter("torque_value BETWEEN {} AND {}".format(*TORQUE_RANGE))


def drop_missing_critical_fields(records: DataFrame) -> DataFrame:
    return records.dropna(subset=CRITICAL_FIELDS)


def filter_finite_measures(cleaned: DataFrame) -> DataFrame:
    """Keep records with finite measures, as scoring requires. Cleaning only rejects infinite torque."""
    return cleaned.filter(" AND ".join(map(is_finite_sql, MEASURES)))


def fill_downtime(records: DataFrame) -> DataFrame:
    return records.fillna(0.0, "downtime_minutes")


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Keep typed records with valid torque and all critical fields. Does not deduplicate."""
    return fill_downtime(drop_missing_critical_fields(filter_valid_torque(records)))


def clean_records(raw: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Parse raw text records and drop the invalid ones."""
    return filter_valid_records(parse_records(raw, time_formats))


def clean_feed(feed: DataFrame) -> DataFrame:
    """Return the valid feed records, treating NaN and infinity as missing."""
    return filter_valid_records(normalize_feed(feed))


def drop_rules() -> list[Rule]:
    """Return the rules for dropping typed records in cleaning. Null torque counts as invalid, not missing."""
    invalid_torque_sql = (
        f"torque_value IS NULL OR {out_of_range_sql('torque_value', TORQUE_RANGE)}"
    )
    null_rules = [
        Rule(field, MISSING_FIELD, f"{field} IS NULL") for field in CRITICAL_FIELDS
    ]
    return [Rule("torque_value", INVALID_TORQUE, invalid_torque_sql), *null_rules]


def rejection_rules(line_range: tuple[int, int] = LINE_RANGE) -> list[Rule]:
    """Return the rules for records that pass cleaning but violate warehouse constraints."""
    return [
        Rule(
            "assembly_line", "bad_line", out_of_range_sql("assembly_line", line_range)
        ),
        Rule("engine_id", "bad_engine_id", is_not_uuid_sql("engine_id")),
        *overflow_rules(),
    ]


def with_rejection_reason(records: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add `reason`: the name of the first rule that a typed record violates, or null."""
    return records.withColumn("reason", first_violation_expr(rules, "'{name}'"))


def audit_files(raw: DataFrame) -> DataFrame:
    """Return cleaning audit counts and the dimension cardinalities of valid records per `file_id`."""
    dimension_keys = {
        "date_count": "full_date",
        "line_count": "assembly_line",
        "operator_count": "operator_id",
    }
    # Pre-aggregate, because Spark replicates the input rows for each distinct count.
    partial_counts = (
        with_rejection_reason(parse_records(raw), drop_rules())
        .withColumn("full_date", utc_date("timestamp"))
        .groupBy(
            "file_id",
            *alias_expressions(
                **{
                    name: f"if(reason IS NULL, {key}, NULL)"
                    for name, key in dimension_keys.items()
                }
            ),
        )
        .agg(*alias_expressions(**AUDIT_COUNTS))
    )
    sums = {name: f"sum({name})" for name in AUDIT_COUNTS}
    distinct_counts = {name: f"count(DISTINCT {name})" for name in dimension_keys}
    return partial_counts.groupBy("file_id").agg(
        *alias_expressions(**sums, **distinct_counts)
    )


def get_rejected_records(
    raw: DataFrame, line_range: tuple[int, int] = LINE_RANGE
) -> DataFrame:
    """Return rejected records with their original text, plus `reason`, `column_name` and `raw_value`."""
    require_columns(raw)
    violation_template = "array(struct('{name}' AS reason, '{column}' AS column_name, _original.{column} AS raw_value))"
    parsed = parse_records(raw.selectExpr("struct(*) AS _original", *RAW_FIELDS))
    return parsed.select(
        "_original.*",
        inline(
            first_violation_expr(
                drop_rules() + rejection_rules(line_range), violation_template
            )
        ),
    )
