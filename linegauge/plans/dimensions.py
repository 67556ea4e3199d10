"""Update dimension tables outside of a load. All operations are idempotent."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from linegauge.operators import star
from linegauge.operators.constraints import (
    LINE_RANGE,
    operator_rules,
    filter_valid_rows,
)
from linegauge.operators.merging import (
    first_per_key,
    last_per_key,
    upsert_rows,
    filter_new_rows,
)
from linegauge.runtime import checkpointed, conform_to_schema
from linegauge.schemas import (
    BIGINT,
    DIM_DATE,
    DIM_MACHINE,
    DIM_OPERATOR,
    TableSpec,
    extend_schema,
)
from linegauge.sources.table import Table
from linegauge.sources.warehouse import Warehouse

KEEP, UPDATE = "keep", "update"

# The operator dimension plus a change-tracking column that other readers of the table do not see.
# Rewrite or compact the table through this spec, or the column is lost.
TRACKED_OPERATORS = TableSpec(
    DIM_OPERATOR.name,
    extend_schema(DIM_OPERATOR.schema, last_change_seq=BIGINT),
    "operator_id",
)


def upsert(
    table: Table,
    source_df: DataFrame,
    on_conflict: str = KEEP,
    order_by: Sequence[str] = (),
) -> None:
    """Insert rows with new keys, and `keep` or `update` existing rows according to `on_conflict`.

    Keys must be unique in `source_df`. If it is empty, nothing is written. An update skips
    existing rows with a higher `order_by` value.
    """
    source_df = conform_to_schema(source_df, table.spec.schema)
    key = table.spec.key
    if on_conflict == KEEP:
        table.append(filter_new_rows(source_df, table.read(), key))
    elif on_conflict == UPDATE:
        table.merge(source_df, partial(upsert_rows, keys=[key], order_by=order_by))
    else:
        raise ValueError(f"on_conflict must be {KEEP!r} or {UPDATE!r}")


def refresh_dates(cleaned_df: DataFrame, warehouse: Warehouse) -> None:
    upsert(*warehouse.require(DIM_DATE), star.build_date_dimension(cleaned_df))


def refresh_operators(cleaned_df: DataFrame, warehouse: Warehouse) -> None:
    upsert(*warehouse.require(DIM_OPERATOR), star.build_operator_dimension(cleaned_df))


def refresh_machines(
    cleaned_df: DataFrame, warehouse: Warehouse, lines: tuple[int, int] = LINE_RANGE
) -> DataFrame:
    """Insert a machine for each new line in the allowed range. Returns (machine_id, incoming_records) counts."""
    [table] = warehouse.require(DIM_MACHINE)
    in_range_df = cleaned_df.filter(col("assembly_line").between(*lines))
    record_counts = checkpointed(
        in_range_df.groupBy("assembly_line").agg(count("*").alias("incoming_records"))
    )
    table.append(star.build_new_machines(record_counts, table.read()))
    return record_counts.join(
        star.build_line_machine_lookup(table.read()), "assembly_line"
    ).drop("assembly_line")


def insert_new_operators(changes: DataFrame, warehouse: Warehouse) -> None:
    """Insert each new operator from its earliest valid change. Existing rows are never updated."""
    earliest_changes = first_per_key(
        filter_valid_rows(changes, operator_rules()), ["operator_id"], ["change_seq"]
    )
    upsert(*warehouse.require(DIM_OPERATOR), earliest_changes)


def apply_operator_changes(changes: DataFrame, warehouse: Warehouse) -> None:
    """Upsert the latest valid change for each operator (SCD Type 1).

    The applied `change_seq` is stored too, so an older change arriving in a later call is ignored.
    """
    [table] = warehouse.require(TRACKED_OPERATORS)
    latest_changes = last_per_key(
        filter_valid_rows(changes, operator_rules()), ["operator_id"], ["change_seq"]
    )
    upsert(
        table,
        latest_changes.withColumnRenamed("change_seq", "last_change_seq"),
        UPDATE,
        ["last_change_seq"],
    )
