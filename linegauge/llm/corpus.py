"""Document validation, deduplication and partitioning utilities for text corpora."""

import math
import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, octet_length, struct

from linegauge.llm.arrays import block_slices
from linegauge.runtime import (
    Written,
    broadcast_if_few_rows,
    estimate_size_bytes,
    create_scratch_folder,
    session_setting,
    write_with_metrics,
)

_MIN_PARTITION_BYTES = 2**18
_MIN_SPLIT_BYTES = 2**22
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def store(df: DataFrame, **metrics: str) -> Written:
    """Materialize a DataFrame to shared storage so it survives executor loss, and clean up its shuffle files."""
    spark = df.sparkSession
    with session_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    ):
        return write_with_metrics(
            df, create_scratch_folder(spark, "corpus"), metrics, compression="zstd"
        )


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value. Spark broadcasts would pickle its class by reference only."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def broadcast_value(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a model of bounded size together with its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


def get_parallelism(df: DataFrame) -> int:
    return df.sparkSession.sparkContext.defaultParallelism


def compute_group_count(
    df: DataFrame, total_size: float, target_group_size: int
) -> int:
    """Return a group count that limits groups to about `target_group_size` and gives each core several groups."""
    return max(4 * get_parallelism(df), math.ceil(total_size / target_group_size))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Spark's default suits narrow rows. With text columns it uses hundreds of megabytes of off-heap
    memory per executor. The setting must remain in effect because results are evaluated lazily.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "3m")


def repartition_if_small(documents: DataFrame) -> DataFrame:
    """Prepare a DataFrame for expensive text processing, repartitioning it if too small for Spark to split."""
    configure_arrow_batch_size(documents.sparkSession)
    size_bytes = estimate_size_bytes(documents)
    if (
        not 2 * _MIN_PARTITION_BYTES
        <= size_bytes
        < get_parallelism(documents) * _MIN_SPLIT_BYTES
    ):
        return documents
    return documents.repartition(
        min(get_parallelism(documents), size_bytes // _MIN_PARTITION_BYTES)
    )


def iter_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]


def map_blocks(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Apply `func` to record batches that each hold about `block_bytes` in their `text` column."""
    return texts.mapInArrow(
        lambda batches: map(func, iter_blocks(batches, block_bytes)), schema
    )


@dataclass(frozen=True)
class Corpus:
    """Documents with a unique `doc_id`, along with their count and total text size in bytes."""

    rows: DataFrame
    n_documents: int
    n_bytes: int

    @classmethod
    def of(cls, documents: DataFrame) -> "Corpus":
        """Drop rows with a null `doc_id` and deduplicate by `doc_id`, keeping the row whose text sorts last.

        Only IDs and text sizes are shuffled, unless duplicates are found.
        """
        valid_df = documents.filter("doc_id IS NOT NULL")
        id_stats_df = valid_df.groupBy("doc_id").agg(
            count("*").alias("copies"), F.max(octet_length("text")).alias("size")
        )
        n_documents, n_bytes, max_rows_per_id = id_stats_df.agg(
            count("*"), F.sum("size"), F.max("copies")
        ).first()
        if n_documents and max_rows_per_id > 1:
            max_row = max_by(struct("*"), struct("text", struct("*").cast("string")))
            valid_df = (
                valid_df.groupBy("doc_id")
                .agg(max_row.alias("greatest"))
                .select("greatest.*")
            )
        return cls(valid_df, n_documents, n_bytes or 0)

    @property
    def texts(self) -> DataFrame:
        """The `doc_id` and `text` columns, with null text replaced by an empty string."""
        return repartition_if_small(self.rows).selectExpr(
            "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
        )

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Anti-join the corpus against `excluded_df` on `doc_id`, keeping all columns."""
        materialized = store(excluded_df.select("doc_id"))
        ids_df = broadcast_if_few_rows(materialized.frame, materialized.rows)
        return self.rows.join(
            ids_df, self.rows["doc_id"] == ids_df["doc_id"], "left_anti"
        )
