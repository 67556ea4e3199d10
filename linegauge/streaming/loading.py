"""Incrementally update the star schema as exports and operator changes arrive."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linegauge.plans.dimensions import apply_operator_changes
from linegauge.plans.loading import LoadOptions, load_files
from linegauge.schemas import DIM_OPERATOR, STAR_TABLES
from linegauge.sources import files
from linegauge.sources.exports import stream_exports
from linegauge.sources.table import IdempotencyKey
from linegauge.sources.warehouse import Warehouse
from linegauge.streaming.runner import get_batch_files, has_started, start_job

_LOAD_JOB_NAME = "load"
# Each load runs the same Spark jobs regardless of size, so batches are limited by bytes rather than file count.
_BYTES_PER_BATCH = 2**30


def start_load(
    exports: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions = LoadOptions(),
    every: str | None = None,
) -> StreamingQuery:
    """Load each file from `stream_exports` once, using the same reader and rules as the batch load.

    Every file's outcome is recorded in the load report. Files that are empty, lack columns or are
    rejected do not block the others. All parts of an export must arrive in the same batch.
    """
    warehouse.require(*STAR_TABLES)

    def load_batch(_: DataFrame, idempotency_key: IdempotencyKey) -> None:
        batch_paths = get_batch_files(
            warehouse, _LOAD_JOB_NAME, idempotency_key.sequence
        )
        load_files(
            [files.escape_glob(path) for path in batch_paths],
            warehouse,
            replace(options, mark=idempotency_key),
        )

    return start_job(exports, warehouse, _LOAD_JOB_NAME, load_batch, every)


def watch_folder(
    spark: SparkSession,
    folder: str,
    warehouse_location: str,
    options: LoadOptions = LoadOptions(),
    every: str | None = None,
) -> StreamingQuery:
    """Load a landing folder's backlog as one batch, then start loading files as they arrive.

    Both phases share a checkpoint, so no file is loaded twice between phases or after a restart.
    """
    warehouse = Warehouse(spark, warehouse_location)
    if not has_started(warehouse, _LOAD_JOB_NAME):
        start_load(stream_exports(spark, folder), warehouse, options).awaitTermination()
    return start_load(
        stream_exports(spark, folder, bytes_per_batch=_BYTES_PER_BATCH),
        warehouse,
        options,
        every,
    )


def start_operator_updates(
    changes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Upsert the latest valid change for each operator, regardless of arrival order."""
    warehouse.require(DIM_OPERATOR)
    return start_job(
        changes,
        warehouse,
        "operators",
        lambda batch_df, _: apply_operator_changes(batch_df, warehouse),
        every,
    )
