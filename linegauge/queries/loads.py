"""Dry runs of the warehouse load and maintenance jobs. Each reports the resulting state."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, lit

from linegauge.functions.columns import alias_expressions
from linegauge.operators.totals import figures
from linegauge.plans import maintenance, summaries
from linegauge.plans.archiving import archive_facts
from linegauge.plans.detection import run_detection
from linegauge.plans.full_run import run_pipeline
from linegauge.plans.loading import (
    DIMENSIONS_WRITTEN,
    LoadOptions,
    LoadResult,
    load_uploads,
    run_load,
)
from linegauge.plans.staged_load import load_staged
from linegauge.queries.trial import read_latest_facts, create_scratch_warehouse
from linegauge.runtime import (
    broadcast_if_small,
    create_local_df,
    create_scratch_folder,
    union_all,
)
from linegauge.schemas import (
    ANALYSED_TABLES,
    DIM_DATE,
    DIM_MACHINE,
    DIM_OPERATOR,
    FACT_PRODUCTION,
    INT,
    PRODUCTION_ANOMALIES,
    READINGS,
    STAR_TABLES,
    STRING,
    TableSpec,
    struct_of,
)
from linegauge.sources.exports import write_exports
from linegauge.sources.inputs import (
    read_raw,
    read_staged,
    read_star,
    read_table,
    table_location,
)
from linegauge.sources.table import IdempotencyKey
from linegauge.sources.warehouse import Warehouse

_CONTROL_TOTALS = {
    "max_production_id": "max(production_id)",
    "torque_sum": "sum(torque_value)",
    "downtime_sum": "sum(downtime_minutes)",
}


class _SimulatedFailure(Exception):
    """Raised to abort a load at its worst-case failure point, between the dimension and fact writes."""


def _load_archive(
    folder: str, warehouse: Warehouse, options: LoadOptions = LoadOptions()
) -> LoadResult:
    return run_load(
        warehouse.spark,
        table_location(folder, "raw_production"),
        warehouse.location,
        "parquet",
        options,
    )


def _table_sizes(
    spark: SparkSession, snapshots: list[dict[str, DataFrame]]
) -> DataFrame:
    """Return the row count, distinct key count and max key per snapshot and table. The first column is the key."""
    keys_df = union_all(
        df.selectExpr(
            f"{index} AS state",
            f"'{name}' AS table_name",
            f"{df.columns[0]} AS key",
            "1 AS row",
        )
        for index, tables in enumerate(snapshots)
        for name, df in tables.items()
    )
    placeholder_rows = [
        (index, name) for index, tables in enumerate(snapshots) for name in tables
    ]
    # Placeholder rows ensure that empty tables also appear in the result.
    placeholder_df = create_local_df(
        spark, placeholder_rows, struct_of(state=INT, table_name=STRING)
    )
    aggregates = alias_expressions(
        row_count="count(row)", distinct_keys="count(DISTINCT key)", max_key="max(key)"
    )
    return (
        keys_df.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("state", "table_name")
        .agg(*aggregates)
    )


def _read_star_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {spec.name: warehouse.read(spec) for spec in STAR_TABLES}


def warehouse_init(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a populated warehouse and return each table's columns and its row counts before and after."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    before = _read_star_tables(warehouse)
    tables = warehouse.initialize().require(*STAR_TABLES, PRODUCTION_ANOMALIES)
    after = {table.spec.name: table.read() for table in tables}
    columns_by_table = create_map(
        *(
            lit(text)
            for name, df in after.items()
            for text in (name, ",".join(df.columns))
        )
    )
    aggregates = alias_expressions(
        rows_before="max(if(state = 0, row_count, NULL))",
        rows_after="max(if(state = 1, row_count, NULL))",
    )
    table_stats = _table_sizes(spark, [before, after]).withColumn(
        "column_names", columns_by_table[col("table_name")]
    )
    return table_stats.groupBy("table_name", "column_names").agg(*aggregates)


def etl_job(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the archived exports as their original CSV files into the stored warehouse and return the new facts."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    export_folder = create_scratch_folder(spark, "exports")
    try:
        write_exports(read_raw(spark, folder), export_folder.path)
        return read_latest_facts(
            warehouse,
            run_load(spark, export_folder.path, warehouse.location).facts_loaded,
        )
    finally:
        export_folder.remove()


def etl_first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the exports into an empty warehouse and return the facts joined to all three dimensions."""
    warehouse = create_scratch_warehouse(spark, folder).initialize()
    _load_archive(folder, warehouse)
    joined_df = warehouse.read(FACT_PRODUCTION)
    columns = ["production_id", "engine_id"]
    for spec in (DIM_MACHINE, DIM_OPERATOR, DIM_DATE):
        joined_df = joined_df.join(broadcast_if_small(warehouse.read(spec)), spec.key)
        columns += spec.columns
    return joined_df.select(*columns, *READINGS)


def etl_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the uploaded files into an empty warehouse and return each file's load status."""
    load_result = load_uploads(
        read_table(spark, folder, "csv_files"),
        create_scratch_warehouse(spark, folder).initialize(),
    )
    return load_result.files.selectExpr(
        "bigint(file_id) AS upload_id", "* EXCEPT (file_id, missing_columns)"
    )


def etl_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Simulate a failure between the dimension and fact writes, retry the load and return control totals per date."""

    def fail_before_facts(step: str) -> None:
        if step == DIMENSIONS_WRITTEN:
            raise _SimulatedFailure

    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    idempotency_key = IdempotencyKey("drill")
    with suppress(_SimulatedFailure):
        _load_archive(
            folder,
            warehouse,
            LoadOptions(mark=idempotency_key, on_progress=fail_before_facts),
        )
    _load_archive(folder, warehouse, LoadOptions(mark=idempotency_key))
    aggregates = alias_expressions(
        facts="count(*)",
        distinct_ids="count(DISTINCT production_id)",
        **_CONTROL_TOTALS,
    )
    daily_totals = warehouse.read(FACT_PRODUCTION).groupBy("date_id").agg(*aggregates)
    dim_date_counts = (
        warehouse.read(DIM_DATE)
        .groupBy("date_id")
        .agg(*alias_expressions(date_rows="count(*)"))
    )
    return daily_totals.join(dim_date_counts, "date_id", "left").fillna(0, "date_rows")


def etl_repeat_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same exports twice and return each table's row count and key statistics initially and after each load."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    snapshots = [_read_star_tables(warehouse)]
    for _ in range(2):
        _load_archive(folder, warehouse)
        snapshots.append(_read_star_tables(warehouse))
    return _table_sizes(spark, snapshots).withColumnRenamed("state", "loads_done")


def end_to_end_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the load, anomaly detection, quality report and dashboard steps and return a one-row summary."""
    location = create_scratch_warehouse(spark, folder, *STAR_TABLES).location
    raw_location = table_location(folder, "raw_production")
    return run_pipeline(
        spark, raw_location, location, f"{location}/quality_report.csv", "parquet"
    ).summary()


def load_staged_star(spark: SparkSession, folder: str) -> DataFrame:
    """Load the staged batch, quarantining invalid rows, and return the new facts."""
    warehouse = create_scratch_warehouse(spark, folder, *STAR_TABLES)
    return read_latest_facts(
        warehouse, load_staged(read_staged(spark, folder), warehouse).facts_loaded
    )


def remove_reloaded_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate reloaded facts and return each removed fact with the id of the retained one."""
    warehouse = create_scratch_warehouse(spark, folder, FACT_PRODUCTION)
    maintenance.remove_reloaded_facts(warehouse)
    return warehouse.read(maintenance.REMOVED_FACTS).select(
        "production_id", "engine_id", "kept_production_id"
    )


def archive_old_facts(
    spark: SparkSession, folder: str, cutoff: date = date(2026, 5, 1)
) -> DataFrame:
    """Run the anomaly job, archive facts dated before `cutoff` and return daily totals for the live and archive stores."""
    live = create_scratch_warehouse(spark, folder, *ANALYSED_TABLES)
    archive = create_scratch_warehouse(spark, folder)
    run_detection(spark, live.location)
    archive_facts(spark, live.location, archive.location, cutoff)

    def aggregate_by_store_day(spec: TableSpec, **aggregates: str) -> DataFrame:
        stores = {"live": live, "archive": archive}
        combined_df = union_all(
            store.read(spec).withColumn("store", lit(name))
            for name, store in stores.items()
        )
        return combined_df.groupBy("store", "date_id").agg(
            *alias_expressions(**aggregates)
        )

    anomaly_counts = aggregate_by_store_day(
        PRODUCTION_ANOMALIES, zscore_entries="count_if(zscore_anomaly)"
    )
    daily_totals = aggregate_by_store_day(
        FACT_PRODUCTION, facts="count(*)", **_CONTROL_TOTALS
    )
    return daily_totals.join(anomaly_counts, ["store", "date_id"], "left").fillna(
        0, "zscore_entries"
    )


def star_csv_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the facts, joined to the machine and date dimensions, as CSV and read the export back."""
    location = create_scratch_folder(spark, "star-export").path
    summaries.export_star(read_star(spark, folder), location)
    return summaries.read_star_export(spark, location)


def daily_summary_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stored facts by day and line, merge in the exports and label each row with its merge action."""
    warehouse = create_scratch_warehouse(spark, folder, FACT_PRODUCTION, DIM_MACHINE)
    join_keys = ["date_id", "assembly_line"]
    summaries.rebuild_daily_summary(warehouse)
    before_df = warehouse.read(summaries.DAILY_SUMMARY).select(
        *join_keys, col("units").alias("units_before")
    )
    summaries.merge_into_daily_summary(read_raw(spark, folder), warehouse)
    action_expr = "if(units_before IS NULL, 'inserted', if(units > units_before, 'updated', 'unchanged'))"
    merged_df = warehouse.read(summaries.DAILY_SUMMARY).join(
        before_df, join_keys, "left"
    )
    return merged_df.select(
        *join_keys,
        "units",
        "defects",
        *figures("avg_torque", "total_downtime"),
        *alias_expressions(action=action_expr),
    )
