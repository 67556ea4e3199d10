"""Store a tokenised corpus as ORC files.

`tokens/` holds one row per document, sorted by ascending `doc_id` across all files. ORC run-length
encodes the ids and counts. Stripes are small so that many tasks can read a file in parallel, and
the row indexes and Bloom filters on `doc_id` let a lookup skip all but a few hundred documents.
`shards/` holds each file's global token offset. It is written last and marks the store complete.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, make_valid_utf8

from linegauge.llm.corpus import (
    Corpus,
    iter_blocks,
    get_parallelism,
    configure_arrow_batch_size,
)
from linegauge.llm.tokens import BLOCK_BYTES, broadcast_encoder
from linegauge.runtime import broadcast_if_small

_TOKENS_SCHEMA = "doc_id long, shard long, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard long, shard_start long"

_ORC_OPTIONS = {
    "compression": "zstd",
    # This format version supports RLE v2, the more compact integer run-length encoding.
    "orc.write.format": "0.12",
    "orc.create.index": True,
    "orc.row.index.stride": 1000,
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": 0.01,
    # Rows are large, so check the stripe size more often than the default.
    "orc.rows.between.memory.checks": 100,
}


def write_tokens(
    documents: DataFrame,
    location: str,
    end_id: int = 0,
    tokenizer_file: str | None = None,
    shard_bytes: int = 2**25,
    stripe_bytes: int = 2**23,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a location that must not already hold a store.

    Each file covers about `shard_bytes` of text. Null or empty text encodes to just `end_id`, and
    each text produces one row regardless of length. Rows with a null id are dropped, and rows are
    deduplicated by id, keeping the maximum text. Other columns are ignored, and empty input gives
    an empty store.
    """
    spark = documents.sparkSession
    corpus = Corpus.of(documents)
    encoder = broadcast_encoder(spark, tokenizer_file)
    configure_arrow_batch_size(spark)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for block in iter_blocks(batches, BLOCK_BYTES):
            ids, offsets = encoder.value.encode(block["text"], end_id)
            columns = {
                "doc_id": block["doc_id"],
                "shard": np.full(len(block), TaskContext.get().partitionId()),
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), ids.view(np.int32)
                ),
            }
            tokens_written += len(ids)
            yield pa.record_batch(columns)

    n_shards = max(
        math.ceil(corpus.n_bytes / shard_bytes),
        min(get_parallelism(documents), 1 + corpus.n_bytes // 2**20),
    )
    texts = corpus.rows.selectExpr("CAST(doc_id AS BIGINT) AS doc_id", "text")
    sorted_texts = texts.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id"
    )
    tokens = sorted_texts.withColumn("text", make_valid_utf8("text")).mapInArrow(
        encode_partition, _TOKENS_SCHEMA
    )
    tokens.write.options(**_ORC_OPTIONS).option("orc.stripe.size", stripe_bytes).orc(
        f"{location}/tokens"
    )

    # There is only one row per file, so a single task can compute the running total.
    shard_sizes = (
        _read_token_files(spark, location)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("size"))
    )
    shard_start = F.sum("size").over(Window.orderBy("shard")) - col("size")
    shard_sizes.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{location}/shards"
    )


def _read_token_files(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{location}/tokens")


def read_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Read a token store as `doc_id`, `start` (the document's global token offset), `n_tokens` and `ids`.

    Filters on `doc_id` are pushed down to the ORC reader, which prunes stripes and row groups.
    """
    shards = broadcast_if_small(
        spark.read.schema(_SHARDS_SCHEMA).orc(f"{location}/shards")
    )
    tokens = _read_token_files(spark, location).join(shards, "shard")
    return tokens.selectExpr(
        "doc_id", "shard_start + offset AS start", "n_tokens", "ids"
    )
