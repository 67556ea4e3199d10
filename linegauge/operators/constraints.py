"""Warehouse constraints, implemented as table-level data quality checks.

Parquet does not enforce constraints, so column domains, primary keys and foreign keys are
validated here before a load writes.
"""

from collections.abc import Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, isnull
from pyspark.sql.types import DoubleType, FloatType, StructField, StructType

from linegauge.errors import ConstraintError
from linegauge.functions.columns import alias_expressions
from linegauge.operators.star import Star
from linegauge.runtime import checkpointed, union_all
from linegauge.schemas import (
    DIM_DATE,
    DIM_MACHINE,
    DIM_OPERATOR,
    DIMENSIONS,
    FACT_PRODUCTION,
    MEASURES,
    PRODUCTION_ANOMALIES,
    STAGED_FACTS,
)

# Inclusive bounds on the values the warehouse accepts.
TORQUE_RANGE = (0, 1000)
LINE_RANGE = (1, 5)
CALENDAR_RANGES = {"day": (1, 31), "month": (1, 12), "week_number": (1, 53)}
MAX_OPERATOR_TEXT_LENGTH = 20
MAX_ANOMALY_TYPE_LENGTH = 32

UUID_PATTERN = (
    r"\A\p{XDigit}{8}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{4}-\p{XDigit}{12}\z"
)
# Smallest absolute value that overflows each column's storage type after rounding.
_SCORE_OVERFLOW = {"torque_zscore": 99_999_999.99995, "iforest_score": 999_999.9999995}
_MEASURE_OVERFLOW = dict.fromkeys(MEASURES, 99_999_999.995)


class Rule(NamedTuple):
    """A validation rule. `broken` is a SQL predicate: true for violating rows, false or null otherwise."""

    column: str
    name: str
    broken: str


def is_missing_sql(field: StructField) -> str:
    """Return a SQL predicate that matches null, and also NaN for floating-point columns."""
    is_float = isinstance(field.dataType, (DoubleType, FloatType))
    return (
        f"(`{field.name}` IS NULL OR isnan(`{field.name}`))"
        if is_float
        else f"`{field.name}` IS NULL"
    )


def out_of_range_sql(column: str, limits: tuple[int, int]) -> str:
    return "{} NOT BETWEEN {:d} AND {:d}".format(column, *limits)


def is_not_uuid_sql(column: str) -> str:
    return f"{column} NOT RLIKE r'{UUID_PATTERN}'"


def overflow_rules(limits: Mapping[str, float] = _MEASURE_OVERFLOW) -> list[Rule]:
    return [
        Rule(name, "overflow", f"abs({name}) >= {limit}D AND NOT isnan({name})")
        for name, limit in limits.items()
    ]


def _not_null_rules(schema: StructType, *nullable_cols: str) -> list[Rule]:
    return [
        Rule(field.name, "not_null", is_missing_sql(field))
        for field in schema
        if field.name not in nullable_cols
    ]


def date_rules() -> list[Rule]:
    range_rules = [
        Rule(column, "range", out_of_range_sql(column, limits))
        for column, limits in CALENDAR_RANGES.items()
    ]
    return _not_null_rules(DIM_DATE.schema) + range_rules


def machine_rules(line_range: tuple[int, int] = LINE_RANGE) -> list[Rule]:
    line_rule = Rule(
        "assembly_line", "range", out_of_range_sql("assembly_line", line_range)
    )
    return [*_not_null_rules(DIM_MACHINE.schema, "machine_description"), line_rule]


def operator_rules() -> list[Rule]:
    text_cols = ("shift", "experience_level")
    length_rules = [
        Rule(column, "length", f"length({column}) > {MAX_OPERATOR_TEXT_LENGTH}")
        for column in text_cols
    ]
    return _not_null_rules(DIM_OPERATOR.schema) + length_rules


def dimension_rules(line_range: tuple[int, int] = LINE_RANGE) -> tuple[list[Rule], ...]:
    """Return the rules for the date, machine and operator dimensions."""
    return date_rules(), machine_rules(line_range), operator_rules()


def fact_rules(*, numbered: bool = True) -> list[Rule]:
    """Return the rules for facts with unrounded measures. `production_id` is only required if `numbered`."""
    null_rules = (
        _not_null_rules(STAGED_FACTS)
        if numbered
        else _not_null_rules(STAGED_FACTS, "production_id")
    )
    return [
        *null_rules,
        Rule("engine_id", "uuid", is_not_uuid_sql("engine_id")),
        *overflow_rules(),
    ]


def torque_rule() -> Rule:
    """Return the torque range rule, which is a load requirement rather than a data type limit."""
    return Rule(
        "torque_value",
        "range",
        f"{out_of_range_sql('torque_value', TORQUE_RANGE)} AND NOT isnan(torque_value)",
    )


def first_violation_expr(rules: Sequence[Rule], sql_template: str) -> Column:
    """Evaluate `sql_template` for the first rule a row violates, filling in the rule's `{column}` and `{name}`."""
    when_clauses = (
        f"WHEN {rule.broken} THEN {sql_template.format(**rule._asdict())}"
        for rule in rules
    )
    return expr(f"CASE {' '.join(when_clauses)} END")


def violation_reason(rules: Sequence[Rule]) -> Column:
    """Return the first violated rule as `column:rule`, or null for a valid row."""
    return first_violation_expr(rules, "'{column}:{name}'")


def filter_valid_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    return df.filter(isnull(violation_reason(rules)))


def count_violations(
    df: DataFrame, rules: Sequence[Rule], weight: str = "1"
) -> DataFrame:
    """Return (column_name, rule, violations) for every rule in a single scan, including zero counts.

    Each violating row adds `weight` to the count.
    """
    count_exprs = (
        f"('{rule.column}', '{rule.name}', coalesce(sum(if({rule.broken}, {weight}, 0)), 0))"
        for rule in rules
    )
    counts = df.selectExpr(f"array({', '.join(count_exprs)}) AS counts")
    return counts.selectExpr("inline(counts) AS (column_name, rule, violations)")


def fact_check_aggregates(schema: StructType) -> dict[str, str]:
    """Return SQL aggregates that check facts for missing values and out-of-range torque."""
    null_rules = _not_null_rules(schema, "production_id")
    null_column_exprs = (
        f"if(bool_or({rule.broken}), '{rule.column}', NULL)" for rule in null_rules
    )
    return {
        "null_columns": f"concat_ws(',', {', '.join(null_column_exprs)})",
        "rows_with_null": f"count_if({' OR '.join(rule.broken for rule in null_rules)})",
        "torque_out_of_range": f"count_if({torque_rule().broken})",
    }


def require_checks_passed(metrics: Mapping[str, Any]) -> None:
    """Raise `ConstraintError` describing any violations in the results of `fact_check_aggregates`."""
    errors = (
        [f"nulls in {metrics['null_columns']}"] if metrics["rows_with_null"] else []
    )
    if metrics["torque_out_of_range"]:
        errors.append(
            f"torque outside {list(TORQUE_RANGE)} in {metrics['torque_out_of_range']} rows"
        )
    if errors:
        raise ConstraintError(f"The facts hold {' and '.join(errors)}")


def check_facts(facts: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return a one-row summary of the completeness and torque range checks.

    With `strict`, a failing batch raises `ConstraintError`.
    """
    metrics = facts.agg(
        *alias_expressions(
            rows_checked="count(*)", **fact_check_aggregates(facts.schema)
        )
    )
    summary = metrics.selectExpr(
        "*", "rows_with_null = 0 AND torque_out_of_range = 0 AS passed"
    )
    if strict:
        summary = checkpointed(summary)
        require_checks_passed(summary.first().asDict())
    return summary


def find_orphan_keys(child: DataFrame, parents: Mapping[str, DataFrame]) -> DataFrame:
    """Return (column_name, key_value, facts) for each non-null foreign key missing from its parent table.

    `parents` maps each key column to its parent DataFrame. Keys are aggregated before the join,
    so the child is scanned once and hot keys do not skew the join.
    """
    join_keys = ["column_name", "key_value"]
    key_counts = (
        child.unpivot([], list(parents), *join_keys)
        .dropna()
        .groupBy(*join_keys)
        .agg(*alias_expressions(facts="count(*)"))
    )
    parent_keys = union_all(
        parent.selectExpr(f"'{name}'", name).toDF(*join_keys)
        for name, parent in parents.items()
    )
    return key_counts.join(parent_keys.distinct(), join_keys, "left_anti")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return (key_value, occurrences, versions) for each duplicate key. Identical rows count as one version."""
    versions = (
        df.dropna(subset=key)
        .groupBy(*df.columns)
        .agg(*alias_expressions(_copies="count(*)"))
    )
    key_counts = versions.groupBy(key).agg(
        *alias_expressions(occurrences="sum(_copies)", versions="count(*)")
    )
    return key_counts.filter("occurrences > 1").withColumnRenamed(key, "key_value")


def audit_star(star: Star, line_range: tuple[int, int] = LINE_RANGE) -> DataFrame:
    """Return (table_name, column_name, rule, violations) for every rule and key of the four star schema tables.

    A duplicate primary key counts once per extra row, and an orphan foreign key once per fact.
    """
    rules = [*fact_rules(), torque_rule()], *dimension_rules(line_range)
    violations = {}
    for spec, table_df, table_rules in zip((FACT_PRODUCTION, *DIMENSIONS), star, rules):
        pk_violations = table_df.selectExpr(
            f"'{spec.key}'",
            "'primary_key'",
            f"count({spec.key}) - count(DISTINCT {spec.key})",
        )
        violations[spec.name] = count_violations(table_df, table_rules).union(
            pk_violations
        )
    parents = {
        spec.key: table_df for spec, table_df in zip(DIMENSIONS, star.dimensions)
    }
    fk_rules = [Rule(key, "foreign_key", f"column_name = '{key}'") for key in parents]
    fk_violations = count_violations(
        find_orphan_keys(star.facts, parents), fk_rules, weight="facts"
    )
    violations[FACT_PRODUCTION.name] = violations[FACT_PRODUCTION.name].union(
        fk_violations
    )
    return union_all(
        counts.selectExpr(f"'{name}' AS table_name", "*")
        for name, counts in violations.items()
    )


def audit_anomaly_log(entries: DataFrame, facts: DataFrame) -> DataFrame:
    """Return (column_name, rule, violations) for every rule and key of the anomaly log.

    Accepts stored or unrounded entries. Only the two scores are nullable. Every entry with a
    duplicated id counts as a primary key violation.
    """
    rules = [
        *_not_null_rules(
            entries.select(*PRODUCTION_ANOMALIES.columns).schema, *_SCORE_OVERFLOW
        ),
        Rule("engine_id", "uuid", is_not_uuid_sql("engine_id")),
        *overflow_rules(_MEASURE_OVERFLOW | _SCORE_OVERFLOW),
        Rule(
            "anomaly_type",
            "length",
            f"length(anomaly_type) > {MAX_ANOMALY_TYPE_LENGTH}",
        ),
    ]
    id_counts = entries.dropna(subset="anomaly_id").groupBy("anomaly_id").count()
    pk_violations = count_violations(
        id_counts, [Rule("anomaly_id", "primary_key", "count > 1")], weight="count"
    )
    orphans = find_orphan_keys(entries, {"production_id": facts})
    fk_violations = count_violations(
        orphans, [Rule("production_id", "foreign_key", "true")], weight="facts"
    )
    return union_all([count_violations(entries, rules), pk_violations, fk_violations])
