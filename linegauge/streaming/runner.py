"""Checkpoint and trigger handling shared by all streaming jobs."""

import json
from collections.abc import Callable
from functools import cache
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linegauge.sources import files
from linegauge.sources.table import IdempotencyKey
from linegauge.sources.warehouse import Warehouse


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: StructType, **options: str | int
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders. `options` can limit the batch size."""
    return (
        files.create_file_stream_reader(spark, folder)
        .schema(schema)
        .options(recursiveFileLookup=True, **options)
        .parquet(folder)
    )


def _checkpoint_path(warehouse: Warehouse, job_name: str) -> str:
    return f"{warehouse.location}/_streams/{job_name}"


def has_started(warehouse: Warehouse, job_name: str) -> bool:
    return bool(
        files.glob_paths(
            warehouse.spark, files.escape_glob(_checkpoint_path(warehouse, job_name))
        )
    )


def get_batch_files(warehouse: Warehouse, job_name: str, batch_id: int) -> list[str]:
    """Return a batch's input file paths, for a job with a single file source.

    Paths are read from the checkpoint because empty files contribute no rows to the batch.
    """
    spark = warehouse.spark
    checkpoint = _checkpoint_path(warehouse, job_name)

    def read_log_offset(batch: int) -> int:
        return json.loads(
            files.read_text(spark, f"{checkpoint}/offsets/{batch}").splitlines()[-1]
        )["logOffset"]

    start_offset = read_log_offset(batch_id - 1) + 1 if batch_id else 0
    end_offset = read_log_offset(batch_id)
    log_paths = [
        f"{files.escape_glob(checkpoint)}/sources/0/{{{offset},{offset}.compact}}"
        for offset in range(start_offset, end_offset + 1)
    ]
    entries_df = (
        spark.read.schema("path string, batchId long")
        .json(log_paths)
        .filter(f"batchId >= {start_offset}")
    )
    return sorted({unquote(path) for path, _ in entries_df.collect()})


def start_job(
    stream_df: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, IdempotencyKey], None],
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each batch and an idempotency key that is stable across replays.

    The job runs every `trigger_interval`, such as "1 minute". Without an interval it processes the
    available data and stops. Its checkpoint is stored in the warehouse, alongside its tables.
    """
    checkpoint = _checkpoint_path(warehouse, job_name)

    @cache
    def get_writer_id() -> str:
        """Include the query id so that a new checkpoint, whose batch ids restart at 0, is not treated as a replay."""
        return f"{job_name}-{json.loads(files.read_text(warehouse.spark, f'{checkpoint}/metadata'))['id']}"

    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df, IdempotencyKey(get_writer_id(), batch_id)
            )
        )
        .start()
    )
