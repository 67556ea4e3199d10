"""Replay recorded rows through a streaming job to backfill its tables or test it before deployment."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from linegauge.runtime import PARQUET_OPTIONS, create_scratch_folder
from linegauge.sources import files
from linegauge.streaming.runner import read_parquet_stream

DEFAULT_NUM_BATCHES = 3


def batch_by_range(
    df: DataFrame, column: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> Column:
    """Assign batch ids by splitting a numeric column into ascending, equal-width ranges."""
    min_value, max_value = (
        bound or 0 for bound in df.agg(F.min(column), F.max(column)).first()
    )
    boundaries = [
        min_value + (max_value - min_value) * i // num_batches
        for i in range(1, num_batches)
    ]
    return sum(
        ((col(column) > boundary).cast("int") for boundary in boundaries), lit(0)
    )


def batch_by_hash(column: str, num_batches: int = DEFAULT_NUM_BATCHES) -> Column:
    """Assign batch ids by hash, keeping equal values together without preserving order."""
    return pmod(xxhash64(column), lit(num_batches))


def deliver_batches(
    spark: SparkSession,
    write_batches: Callable[[str], None],
    start_query: Callable[[str], StreamingQuery],
) -> None:
    """Stage `delivery=N` partitions with `write_batches`, then move them to a landing folder in ascending order.

    The query is started on the landing folder for each batch and runs to completion, like a scheduled run.
    """
    scratch_folder = create_scratch_folder(spark, "replay")
    staging_path = f"{scratch_folder.path}/waiting"
    landing_path = f"{scratch_folder.path}/arrived"
    try:
        write_batches(staging_path)
        batch_paths = {
            int(path.rsplit("=", 1)[1]): path
            for path in files.glob_paths(spark, f"{staging_path}/delivery=*")
        }
        for batch_id in sorted(batch_paths):
            if not files.move(
                spark, batch_paths[batch_id], f"{landing_path}/{batch_id}"
            ):
                raise OSError(f"Could not deliver {batch_paths[batch_id]}")
            start_query(landing_path).awaitTermination()
    finally:
        scratch_folder.remove()


def replay(
    df: DataFrame, batch_id: Column, start_query: Callable[[DataFrame], StreamingQuery]
) -> None:
    """Replay the rows unchanged as a Parquet stream, in ascending `batch_id` order."""
    spark = df.sparkSession
    writer = df.withColumn("delivery", batch_id).write.options(**PARQUET_OPTIONS)
    deliver_batches(
        spark,
        writer.partitionBy("delivery").parquet,
        lambda path: start_query(read_parquet_stream(spark, path, df.schema)),
    )
