"""Dry runs of dimension refreshes and upserts. Each returns the resulting dimension with its changes flagged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from linegauge.operators.cleaning import clean_records
from linegauge.operators.constraints import operator_rules, filter_valid_rows
from linegauge.plans import dimensions
from linegauge.queries.trial import create_scratch_warehouse
from linegauge.schemas import DIM_DATE, DIM_MACHINE, DIM_OPERATOR, TableSpec
from linegauge.sources.inputs import read_raw, read_table
from linegauge.sources.warehouse import Warehouse


def _read_with_change_flags(
    warehouse: Warehouse, folder: str, spec: TableSpec
) -> DataFrame:
    """Read the current dimension with `is_new` and `is_changed` flags relative to the original in `folder`."""
    row_struct = struct(*spec.columns)
    before_df = read_table(warehouse.spark, folder, spec.name).select(
        spec.key, row_struct.alias("before")
    )
    change_flags = isnull("before").alias("is_new"), (
        row_struct != col("before")
    ).alias("is_changed")
    return (
        warehouse.read(spec)
        .join(before_df, spec.key, "left")
        .select(*spec.columns, *change_flags)
    )


def refresh_dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new dates from the cleaned exports."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_DATE)
    dimensions.refresh_dates(clean_records(read_raw(spark, folder)), warehouse)
    return _read_with_change_flags(warehouse, folder, DIM_DATE).drop("is_changed")


def refresh_dim_machine(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a machine for each new assembly line in the cleaned exports and count incoming records per machine."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_MACHINE)
    incoming_counts = dimensions.refresh_machines(
        clean_records(read_raw(spark, folder)), warehouse
    )
    machines = _read_with_change_flags(warehouse, folder, DIM_MACHINE).drop(
        "is_changed"
    )
    return machines.join(incoming_counts, "machine_id", "left").fillna(
        0, "incoming_records"
    )


def refresh_dim_operator(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new operators from the cleaned exports."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_OPERATOR)
    dimensions.refresh_operators(clean_records(read_raw(spark, folder)), warehouse)
    return _read_with_change_flags(warehouse, folder, DIM_OPERATOR).drop("is_changed")


def dimension_upsert_keep(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new staged operators, leaving existing rows unchanged."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_OPERATOR)
    changes = read_table(spark, folder, "staged_operators")
    dimensions.insert_new_operators(changes, warehouse)
    staged_keys = (
        filter_valid_rows(changes, operator_rules())
        .selectExpr("operator_id", "true AS was_offered")
        .distinct()
    )
    action_expr = "CASE WHEN is_new THEN 'inserted' WHEN was_offered THEN 'kept' ELSE 'untouched' END AS action"
    operators = _read_with_change_flags(warehouse, folder, DIM_OPERATOR).join(
        staged_keys, "operator_id", "left"
    )
    return operators.selectExpr(*DIM_OPERATOR.columns, action_expr)


def dimension_upsert_update(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the staged operators, applying the latest change for each operator."""
    warehouse = create_scratch_warehouse(spark, folder, DIM_OPERATOR)
    dimensions.apply_operator_changes(
        read_table(spark, folder, "staged_operators"), warehouse
    )
    action_expr = "CASE WHEN is_new THEN 'inserted' WHEN is_changed THEN 'updated' ELSE 'unchanged' END AS action"
    return _read_with_change_flags(warehouse, folder, DIM_OPERATOR).selectExpr(
        *DIM_OPERATOR.columns, action_expr
    )
