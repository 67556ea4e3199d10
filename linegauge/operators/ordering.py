"""Global row numbering without shuffling all rows into a single partition.

Rows are range-partitioned into roughly equal blocks using sampled boundaries. The boundaries are
literals in the query plan, so a row is assigned to the same block on every pass and retry.
`repartitionByRange` cannot guarantee this because it resamples each time. The boundaries affect
only load balancing, never the result.
"""

import json
import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from linegauge.runtime import checkpoint_and_count

BLOCK_COLUMN = "_block"

MIN_BLOCK_ROWS = 20_000
LARGEST_BLOCK_ROWS = 4_000_000
MAX_BLOCKS = 2**14
_SAMPLES_PER_BLOCK = 32

# `monotonically_increasing_id` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def _block_count(df: DataFrame, rows: int) -> int:
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    target_parallelism = min(shuffle_partitions, math.ceil(rows / MIN_BLOCK_ROWS))
    return min(
        MAX_BLOCKS, max(1, target_parallelism, math.ceil(rows / LARGEST_BLOCK_ROWS))
    )


def _array_literal(values: list, kind: DataType) -> Column:
    """Build an array literal, sending all values to the JVM in a single call."""
    return from_json(lit(json.dumps(values)), ArrayType(kind))


def _sample_block_boundaries(keys: DataFrame, rows: int, num_blocks: int) -> list[dict]:
    """Return up to `num_blocks - 1` ascending boundaries, chosen from a few dozen sampled keys per block."""
    sampled_df = keys.sample(min(1.0, num_blocks * _SAMPLES_PER_BLOCK / rows), seed=0)
    sorted_keys = json.loads(
        sampled_df.selectExpr("to_json(sort_array(collect_list(key)))").first()[0]
    )
    return [
        sorted_keys[len(sorted_keys) * block // num_blocks]
        for block in range(1, num_blocks)
        if sorted_keys
    ]


def with_blocks(
    df: DataFrame, order_by: Sequence[str], rows: int
) -> tuple[DataFrame, int]:
    """Add a block ID that is non-decreasing in `order_by`, and return the DataFrame and block count."""
    num_blocks = _block_count(df, rows)
    blocks_df = df.withColumn(BLOCK_COLUMN, lit(0))
    if num_blocks > 1:
        sort_key = struct(*order_by)
        keys = df.select(sort_key.alias("key"))
        boundaries = _sample_block_boundaries(keys, rows, num_blocks)
        # Binary search over the boundaries. Each projection determines one more bit of the block ID.
        for bit in reversed(range((num_blocks - 1).bit_length())):
            midpoints = _array_literal(
                boundaries[2**bit - 1 :: 2 ** (bit + 1)], keys.schema["key"].dataType
            )
            is_in_upper_half = when(
                sort_key >= get(midpoints, BLOCK_COLUMN), 1
            ).otherwise(0)
            blocks_df = blocks_df.withColumn(
                BLOCK_COLUMN, 2 * col(BLOCK_COLUMN) + is_in_upper_half
            )
    return blocks_df, num_blocks


def with_row_number(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    start: int = 1,
    rows: int | None = None,
) -> DataFrame:
    """Add consecutive row numbers from `start` by ascending `order_by`, which must form a unique key.

    The output partitions follow the same order. `df` should be materialized, since it is scanned
    three or four times (all but one scan read only the sort columns). Pass `rows` to skip the
    count; an overestimate is fine.
    """
    blocks_df, num_blocks = with_blocks(
        df, order_by, df.count() if rows is None else rows
    )
    block_sizes = (
        dict(blocks_df.groupBy(BLOCK_COLUMN).count().collect())
        if num_blocks > 1
        else {}
    )
    offsets = list(
        accumulate(
            (block_sizes.get(block, 0) for block in range(num_blocks - 1)),
            initial=start,
        )
    )
    block_offset = get(_array_literal(offsets, LongType()), BLOCK_COLUMN)
    return (
        blocks_df.repartitionById(num_blocks, BLOCK_COLUMN)
        .sortWithinPartitions(*order_by)
        .withColumn(
            name,
            block_offset + monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
        )
        .drop(BLOCK_COLUMN)
    )


def with_rank(
    df: DataFrame, metric_sql: str, tiebreak_col: str, name: str = "position"
) -> DataFrame:
    """Rank rows from 1 by descending `metric_sql`, breaking ties by ascending `tiebreak_col`."""
    checkpointed_df, row_count = checkpoint_and_count(
        df.selectExpr("*", f"-({metric_sql}) AS _rank_by")
    )
    return with_row_number(
        checkpointed_df, name, ["_rank_by", tiebreak_col], rows=row_count
    ).drop("_rank_by")
