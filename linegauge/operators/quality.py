"""Data quality metrics and the long-format report that combines them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, expr, inline, lit

from linegauge.functions.columns import alias_expressions
from linegauge.functions.numbers import DEFAULT_Z_THRESHOLD, percent_sql
from linegauge.functions.parsing import is_missing_text
from linegauge.operators.cleaning import parsed_fields, require_columns
from linegauge.operators.constraints import is_missing_sql
from linegauge.operators.drift import DRIFT_MAGNITUDE, with_drift
from linegauge.operators.kpis import defects_by_line
from linegauge.operators.star import with_machine
from linegauge.operators.totals import figures, aggregate_totals
from linegauge.runtime import checkpointed, union_all
from linegauge.schemas import RAW_FIELDS

REPORT_COLUMNS = ("scope", "entity", "metric", "value")
REPORT_ORDER = "report_order"


def _percent_per_column(
    df: DataFrame, row_count_sql: str, **count_exprs: dict[str, str]
) -> DataFrame:
    """Return one row per column, with each count as a percentage of the `row_count_sql` aggregate.

    `count_exprs` maps each output metric to a {column name: SQL aggregate} dict.
    """
    columns = list(next(iter(count_exprs.values())))
    pct_exprs = {
        metric: f"array({', '.join(percent_sql(column_exprs[column], row_count_sql) for column in columns)})"
        for metric, column_exprs in count_exprs.items()
    }
    totals = (
        df.agg(*alias_expressions(_rows=row_count_sql, **pct_exprs))
        .filter("_rows > 0")
        .withColumn("column_name", lit(columns))
    )
    return totals.select(inline(arrays_zip("column_name", *count_exprs)))


def _rank_by_missing_pct(percentages_df: DataFrame) -> DataFrame:
    # The unpartitioned window is safe because there is only one row per column.
    return percentages_df.selectExpr(
        "*", "row_number() OVER (ORDER BY missing_pct DESC, column_name) AS position"
    )


def missing_percentages(df: DataFrame) -> DataFrame:
    """Return each column's percentage of null or NaN values as (column_name, missing_pct, position)."""
    missing_counts = {
        field.name: f"count_if({is_missing_sql(field)})" for field in df.schema
    }
    return _rank_by_missing_pct(
        _percent_per_column(df, "count(*)", missing_pct=missing_counts)
    )


def raw_missing_percentages(raw_df: DataFrame) -> DataFrame:
    """Return `missing_pct` and `unusable_pct` (missing or unparseable) for each raw field."""
    require_columns(raw_df)
    flagged_df = raw_df.withColumns(
        {f"_lacks_{field}": is_missing_text(field) for field in RAW_FIELDS}
    )
    flagged_df = flagged_df.withColumns(parsed_fields())
    missing_counts = {field: f"count_if(_lacks_{field})" for field in RAW_FIELDS}
    unusable_counts = {field: f"count(*) - count({field})" for field in RAW_FIELDS}
    return _rank_by_missing_pct(
        _percent_per_column(
            flagged_df,
            "count(*)",
            missing_pct=missing_counts,
            unusable_pct=unusable_counts,
        )
    )


def _build_report_section(
    df: DataFrame,
    entity_sql: str,
    rank_by: str,
    tiebreak_sql: str,
    *metric_specs: tuple[str, str, str],
) -> DataFrame:
    """Unpivot each row of `df` into one report row per (scope, metric, value column) spec."""
    metric_structs = (
        f"struct('{scope}' AS scope, '{metric}' AS metric, double({column}) AS value, {index} AS line)"
        for index, (scope, metric, column) in enumerate(metric_specs)
    )
    entity_exprs = (
        f"{entity_sql} AS entity",
        f"-{rank_by} AS rank",
        f"bigint({tiebreak_sql}) AS key",
    )
    return df.selectExpr(*entity_exprs, f"inline(array({', '.join(metric_structs)}))")


def build_quality_report(
    facts: DataFrame, machines: DataFrame, threshold: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Report missing values, defects by line, and torque and drift by machine as (scope, entity, metric, value).

    Every section is derived from per-machine totals, so facts are scanned only once.
    Sorting by `report_order` lists the sections in order, each with its worst entity first.
    """
    missing_aggs = {
        f"missing_{field.name}": f"count_if({is_missing_sql(field)})"
        for field in facts.schema
    }
    totals = checkpointed(
        with_machine(aggregate_totals(facts, "machine_id", **missing_aggs), machines)
    )
    missing_counts = {
        field.name: f"sum(if({is_missing_sql(field)}, units, 0))"
        for field in machines.schema
    }
    missing_counts |= {name: f"sum(missing_{name})" for name in facts.columns}
    avg_torque_df = totals.select("machine_id", "units", *figures("avg_torque"))
    machine_label_sql = "'machine_' || machine_id"
    sections = [
        _build_report_section(
            _percent_per_column(totals, "sum(units)", missing_pct=missing_counts),
            "column_name",
            "missing_pct",
            "0",
            ("column_missingness", "missing_pct", "missing_pct"),
        ),
        _build_report_section(
            defects_by_line(totals),
            "'line_' || assembly_line",
            "defect_rate_pct",
            "assembly_line",
            ("assembly_line_defect_rate", "defect_rate_pct", "defect_rate_pct"),
            ("assembly_line_volume", "record_count", "units"),
        ),
        _build_report_section(
            avg_torque_df,
            machine_label_sql,
            "avg_torque",
            "machine_id",
            ("machine_avg_torque", "avg_torque", "avg_torque"),
            ("machine_volume", "record_count", "units"),
        ),
        _build_report_section(
            with_drift(avg_torque_df, threshold=threshold),
            machine_label_sql,
            DRIFT_MAGNITUDE,
            "machine_id",
            ("machine_torque_drift", "zscore", "zscore"),
            ("machine_torque_drift", "is_drift", "is_drift"),
        ),
    ]
    return union_all(
        section.selectExpr(
            *REPORT_COLUMNS,
            f"struct({index} AS section, rank, key, entity, line) AS {REPORT_ORDER}",
        )
        for index, section in enumerate(sections)
    )


def report_as_text(report: DataFrame) -> DataFrame:
    """Format `value` as display text, with counts as integers and drift flags as True or False."""
    text_sql = """CASE metric
        WHEN 'record_count' THEN string(bigint(value))
        WHEN 'is_drift' THEN if(value = 1, 'True', 'False')
        ELSE string(value) END"""
    return report.withColumn("value", expr(text_sql))


def report_from_text(report: DataFrame) -> DataFrame:
    """Parse `value` back to a double. This is the inverse of `report_as_text`."""
    numeric_sql = (
        "CASE value WHEN 'True' THEN 1 WHEN 'False' THEN 0 ELSE double(value) END"
    )
    return report.withColumn("value", expr(numeric_sql))
