"""Fault-tolerant intermediate results and other job execution helpers.

Results read by multiple steps are written once to the shared directory set by
`spark.checkpoint.dir`, so losing an executor never triggers upstream recomputation.
"""

import atexit
import shutil
import tempfile
import threading
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linegauge.errors import ConfigurationError
from linegauge.functions.columns import alias_expressions
from linegauge.sources.files import OwnFolder

MOST_BROADCAST_KEYS = 1_000_000
MOST_BROADCAST_BYTES = 32 * 2**20

# Keep row groups small so downstream steps can split even a few files across many tasks.
# Skip the _SUCCESS marker, since no reader of these folders depends on it.
PARQUET_OPTIONS = {
    "parquet.block.size": 8 * 2**20,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_scratch_roots: dict[str, OwnFolder] = {}
_setting_locks = defaultdict(threading.RLock)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not sc.master.startswith("local"):
            raise ConfigurationError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="linegauge-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, purpose: str) -> OwnFolder:
    """Return a new scratch folder under the shared directory. It is deleted when the application exits."""
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _scratch_roots:
        _scratch_roots[shared_dir] = OwnFolder(
            spark, shared_dir, "linegauge-"
        ).remove_at_exit()
    return OwnFolder(spark, _scratch_roots[shared_dir].path, f"{purpose}-")


def checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame so it can be reused without recomputation."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpointed(
        df.observe(observation, *alias_expressions(rows="count(*)"))
    )
    return checkpointed_df, observation.get["rows"]


@dataclass(frozen=True)
class Written:
    """The result of a write: its output folder, schema and observed metrics.

    When used as a context manager, it deletes the folder on exit.
    """

    spark: SparkSession
    folder: OwnFolder
    schema: StructType
    metrics: dict[str, Any]

    @property
    def rows(self) -> int:
        return self.metrics["rows"]

    @cached_property
    def frame(self) -> DataFrame:
        if not self.rows:
            return create_local_df(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def __enter__(self) -> "Written":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.folder.remove()


def write_with_metrics(
    df: DataFrame,
    folder: OwnFolder,
    metrics: dict[str, str],
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    compression: str | None = None,
) -> Written:
    """Write Parquet and evaluate the SQL aggregates in `metrics` in the same pass.

    Metrics are observed in the final stage, where Spark counts each task once regardless of retries.
    The output folder is deleted if the write fails.
    """
    observation = Observation()
    observed_df = df.observe(
        observation, *alias_expressions(rows="count(*)", **metrics)
    )
    if sort_by:
        observed_df = observed_df.sortWithinPartitions(*partition_by, *sort_by)
    try:
        observed_df.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(
            folder.path, compression=compression
        )
    except Exception:
        folder.remove()
        raise
    schema = StructType(
        [field for field in df.schema if field.name not in partition_by]
    )
    return Written(df.sparkSession, folder, schema.toNullable(), observation.get)


def materialize(df: DataFrame, **metrics: str) -> Written:
    """Write a DataFrame to the shared directory as Parquet.

    Unlike a checkpoint, this allows column pruning on later reads and gives the planner
    accurate size statistics for choosing between a broadcast join and a shuffle join.
    """
    return write_with_metrics(
        df, create_scratch_folder(df.sparkSession, "step"), metrics
    )


def broadcast_if_few_rows(keys: DataFrame, rows: int) -> DataFrame:
    """Add a broadcast hint to `keys` if its row count, `rows`, is at most `MOST_BROADCAST_KEYS`."""
    return keys.hint("broadcast") if rows <= MOST_BROADCAST_KEYS else keys


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which for a file-backed table is its total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def broadcast_if_small(stored: DataFrame) -> DataFrame:
    """Add a broadcast hint to a file-backed table if its size is at most `MOST_BROADCAST_BYTES`.

    The threshold exceeds Spark's default because the fallback shuffles all facts on a highly skewed key.
    In that case, adaptive query execution splits the skewed partitions.
    """
    return (
        stored.hint("broadcast")
        if estimate_size_bytes(stored) <= MOST_BROADCAST_BYTES
        else stored
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.fieldNames(), row)) for row in rows]
    if not records:
        null_exprs = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
        )
        return spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session config. Streams started in the meantime retain the override."""
    with _setting_locks[name]:
        previous_value = spark.conf.get(name)
        spark.conf.set(name, value)
        try:
            yield
        finally:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently, since each would underutilize the cluster on its own."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
