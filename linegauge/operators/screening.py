"""Validate input files before loading. Each file is accepted or rejected as a whole."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from linegauge.functions.columns import alias_expressions
from linegauge.functions.times import utc_date
from linegauge.operators.cleaning import (
    INVALID_TORQUE,
    MISSING_FIELD,
    drop_rules,
    fill_downtime,
    parse_records,
    rejection_rules,
    with_rejection_reason,
)
from linegauge.operators.constraints import LINE_RANGE, fact_check_aggregates
from linegauge.runtime import broadcast_if_few_rows, materialize
from linegauge.schemas import RAW_FIELDS, UNIT_RECORD

LOADED = "loaded"
REFUSED = "refused"
MISSING_COLUMNS = "missing_columns"

_NO_RECORD = "no_record"


def validate_records(
    raw: DataFrame,
    lines: tuple[int, int] = LINE_RANGE,
    time_formats: Sequence[str] = (),
) -> DataFrame:
    """Parse raw records and add the `reason` each one is dropped or violates a rule, or null if it is valid."""
    return fill_downtime(
        with_rejection_reason(
            parse_records(raw, time_formats), drop_rules() + rejection_rules(lines)
        )
    )


def assign_lines_to_files(validated_lines: DataFrame) -> DataFrame:
    """Add a `file_id` and a `source_row` sort key to validated CSV lines.

    Header rows are kept so that a file without records still gets an outcome. Part files in a
    `file_id=N` directory count as one file. Existing `file_id` and `source_row` columns take
    precedence.
    """
    partition_file_id = expr(
        "nullif(regexp_extract(string(upload_id), '/file_id=([^/]+)/[^/]+$', 1), '')"
    )
    is_record = col("record_no") > 0
    file_id_candidates = [partition_file_id, col("upload_id").cast("string")]
    sort_keys = ["upload_id", "record_no"]
    if "file_id" in validated_lines.columns:
        file_id_candidates.insert(0, when(is_record, col("file_id")))
    if "source_row" in validated_lines.columns:
        sort_keys.insert(0, expr("try_cast(source_row AS BIGINT) AS given"))
    reason = when(is_record, col("reason")).otherwise(_NO_RECORD)
    assigned_df = validated_lines.withColumns(
        dict(
            file_id=coalesce(*file_id_candidates),
            source_row=struct(*sort_keys),
            reason=reason,
        )
    )
    return assigned_df.drop("upload_id", "record_no")


def aggregate_record_counts(validated_df: DataFrame) -> DataFrame:
    """Aggregate records to one row per file, reason, day, line and operator.

    File outcomes, new dimension rows and the final fact checks are all derived from these rows.
    `timestamp` is the earliest timestamp in each group.
    """
    keys = (
        "file_id",
        "missing_columns",
        "reason",
        "assembly_line",
        "operator_id",
        utc_date("timestamp").alias("day"),
    )
    aggregates = alias_expressions(
        records="count(*)",
        timestamp="min(timestamp)",
        **fact_check_aggregates(UNIT_RECORD),
    )
    return validated_df.groupBy(*keys).agg(*aggregates)


def summarize_file_outcomes(record_counts: DataFrame) -> DataFrame:
    """Return the `status`, record counts, number of facts loaded and missing columns for each `file_id`."""

    def count_records_sql(condition: str) -> str:
        return f"sum(if({condition}, records, 0))"

    count_exprs = {
        "records_read": count_records_sql(f"reason IS DISTINCT FROM '{_NO_RECORD}'"),
        "dropped_torque": count_records_sql(f"reason = '{INVALID_TORQUE}'"),
        "dropped_missing": count_records_sql(f"reason = '{MISSING_FIELD}'"),
        "rule_breaks": count_records_sql(
            f"reason NOT IN ('{_NO_RECORD}', '{INVALID_TORQUE}', '{MISSING_FIELD}')"
        ),
    }
    # A listed file that produced no lines has no header, so all its columns are missing.
    missing_columns_sql = (
        f"coalesce(max(missing_columns), '{','.join(sorted(RAW_FIELDS))}')"
    )
    file_totals = record_counts.groupBy("file_id").agg(
        *alias_expressions(
            **count_exprs,
            lacks=missing_columns_sql,
            sound=count_records_sql("reason IS NULL"),
        )
    )
    return file_totals.selectExpr(
        "file_id",
        f"if(lacks = '', if(rule_breaks = 0, '{LOADED}', '{REFUSED}'), '{MISSING_COLUMNS}') AS status",
        *(f"if(lacks = '', {name}, NULL) AS {name}" for name in count_exprs),
        "if(lacks = '' AND rule_breaks = 0, sound, 0) AS facts_loaded",
        "lacks AS missing_columns",
    )


def filter_accepted(
    validated_df: DataFrame, outcomes: DataFrame, files_refused: int
) -> DataFrame:
    """Return the valid records from accepted files. Also works on aggregated record counts."""
    valid_df = validated_df.filter("reason IS NULL")
    if files_refused:
        file_id = col("file_id").cast(valid_df.schema["file_id"].dataType)
        rejected_files = outcomes.filter(f"status != '{LOADED}'").select(
            file_id.alias("refused_id")
        )
        valid_df = valid_df.join(
            broadcast_if_few_rows(rejected_files, files_refused),
            expr("file_id <=> refused_id"),
            "left_anti",
        )
    return valid_df


@contextmanager
def loadable_records(raw: DataFrame) -> Iterator[DataFrame]:
    """Yield the cleaned records that a load of `raw` would accept. Only usable inside the `with` block."""
    with (
        materialize(
            validate_records(
                raw.select("file_id", lit("").alias("missing_columns"), *RAW_FIELDS)
            )
        ) as validated,
        materialize(
            summarize_file_outcomes(aggregate_record_counts(validated.frame)).filter(
                f"status != '{LOADED}'"
            )
        ) as rejected_files,
    ):
        yield filter_accepted(
            validated.frame, rejected_files.frame, rejected_files.rows
        )
