"""Scratch warehouses for running jobs without modifying the source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linegauge.operators.star import with_machine
from linegauge.runtime import create_scratch_folder
from linegauge.schemas import DIM_MACHINE, FACT_PRODUCTION, READINGS, TableSpec
from linegauge.sources.warehouse import Warehouse


def create_scratch_warehouse(
    spark: SparkSession, folder: str, *specs: TableSpec
) -> Warehouse:
    """Create a scratch warehouse containing only the specified tables from `folder`."""
    return Warehouse(spark, create_scratch_folder(spark, "warehouse").path).attach(
        folder, specs
    )


def read_latest_facts(warehouse: Warehouse, count: int) -> DataFrame:
    """Return the last `count` appended facts. Relies on loads assigning contiguous IDs."""
    fact_table = warehouse.table(FACT_PRODUCTION)
    return fact_table.read().filter(
        col("production_id") >= fact_table.next_key() - count
    )


def read_facts_with_lines(warehouse: Warehouse, first_id: int) -> DataFrame:
    """Return facts from `first_id` onwards, with `assembly_line` in place of `machine_id`."""
    facts = warehouse.read(FACT_PRODUCTION).filter(col("production_id") >= first_id)
    joined_facts = with_machine(facts, warehouse.read(DIM_MACHINE))
    return joined_facts.select(
        "production_id",
        "engine_id",
        "assembly_line",
        "operator_id",
        "date_id",
        *READINGS
    )
