"""Validate and load a staged batch that is already in star schema form."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id, struct, to_json

from linegauge.operators.constraints import (
    LINE_RANGE,
    Rule,
    dimension_rules,
    fact_rules,
    torque_rule,
    violation_reason,
)
from linegauge.operators.merging import first_per_key, filter_new_rows
from linegauge.operators.ordering import with_row_number
from linegauge.operators.star import Star, storage_format_columns
from linegauge.runtime import (
    Written,
    broadcast_if_small,
    conform_to_schema,
    materialize,
    run_concurrently,
    union_all,
)
from linegauge.schemas import STAGED_FACTS, STAR_TABLES, STRING, TableSpec, struct_of
from linegauge.sources.table import IdempotencyKey, Table
from linegauge.sources.warehouse import Warehouse

# `record` is the full row as JSON, and `reason` is the first violated rule as `column:rule`.
STAGED_QUARANTINE = TableSpec(
    "staged_quarantine", struct_of(table_name=STRING, reason=STRING, record=STRING)
)


@dataclass(frozen=True)
class StagedLoadResult:
    facts_loaded: int
    rows_set_aside: int


def _stage_dimension(table: Table, judged: DataFrame) -> Written:
    deduplicated_df = first_per_key(judged.filter("reason IS NULL"), [table.spec.key])
    return table.stage(filter_new_rows(deduplicated_df, table.read(), table.spec.key))


def _validate_facts(
    facts: DataFrame, dimensions_by_key: dict[str, DataFrame]
) -> DataFrame:
    """Add a violation `reason` and a unique `_row` id. Each foreign key must be unique in the dimension it maps to."""
    rules = [*fact_rules(numbered=False), torque_rule()]
    joined_df = facts
    for key, dimension in dimensions_by_key.items():
        dimension_keys = dimension.selectExpr(key, f"true AS _has_{key}")
        joined_df = joined_df.join(broadcast_if_small(dimension_keys), key, "left")
        rules.append(Rule(key, "foreign_key", f"_has_{key} IS NULL"))
    validated_df = joined_df.select(
        *facts.columns, violation_reason(rules).alias("reason")
    )
    return validated_df.withColumn("_row", monotonically_increasing_id())


def _stage_facts(table: Table, judged: Written) -> Written:
    """Assign ids to valid facts and stage them. Any id order is correct, but date order produces the fewest files."""
    valid_df = judged.frame.filter("reason IS NULL")
    numbered_df = with_row_number(
        valid_df, "production_id", ["date_id", "_row"], table.next_key(), judged.rows
    )
    return table.stage(numbered_df.withColumns(storage_format_columns()))


def _build_quarantine_rows(table: Table, judged: DataFrame) -> DataFrame:
    record_json = to_json(struct(*judged.drop("reason", "_row").columns))
    invalid_df = judged.filter("reason IS NOT NULL")
    return invalid_df.select(
        lit(table.spec.name).alias("table_name"), "reason", record_json.alias("record")
    )


def load_staged(
    batch: Star,
    warehouse: Warehouse,
    line_range: tuple[int, int] = LINE_RANGE,
    mark: IdempotencyKey | None = None,
) -> StagedLoadResult:
    """Load the batch's valid rows into the warehouse and quarantine the rest.

    Dimensions are insert-only. Facts get new surrogate keys regardless of their source ids.
    Nothing is committed until every row is validated, and dimensions are committed before facts.
    """
    tables = warehouse.require(*STAR_TABLES)
    *dim_tables, fact_table = tables
    quarantine_table = warehouse.table(STAGED_QUARANTINE)
    spark = warehouse.spark

    rule_sets = dimension_rules(line_range)
    validated_dims = [
        df.withColumn("reason", violation_reason(rules))
        for df, rules in zip(batch.dimensions, rule_sets)
    ]
    staged_dims = run_concurrently(
        spark,
        *(partial(_stage_dimension, *args) for args in zip(dim_tables, validated_dims)),
    )
    dimensions_by_key = {
        table.spec.key: table.read().unionByName(staged.frame)
        for table, staged in zip(dim_tables, staged_dims)
    }
    with materialize(
        _validate_facts(conform_to_schema(batch.facts, STAGED_FACTS), dimensions_by_key)
    ) as validated_facts:
        invalid_df = union_all(
            map(
                _build_quarantine_rows, tables, [*validated_dims, validated_facts.frame]
            )
        )
        staged_facts, staged_quarantine = run_concurrently(
            spark,
            lambda: _stage_facts(fact_table, validated_facts),
            lambda: quarantine_table.stage(invalid_df),
        )

    for table, staged in zip(dim_tables, staged_dims):
        table.commit(staged)
    return StagedLoadResult(
        fact_table.commit(staged_facts, mark),
        quarantine_table.commit(staged_quarantine, mark),
    )
