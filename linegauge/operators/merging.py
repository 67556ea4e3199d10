"""Key-based deduplication, upserts and merges of stored and incoming rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func
) -> DataFrame:
    """Keep one row per key. Uses an aggregate instead of a window so hot keys are reduced before the shuffle."""
    value_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    deduplicated_df = df.groupBy(*keys).agg(
        agg_func(struct(*order_by, *value_cols)).alias("_row")
    )
    return deduplicated_df.select(*keys, "_row.*").select(*df.columns)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the row with the lowest `order_by` for each key. The remaining columns break ties."""
    return _deduplicate_by_key(df, keys, order_by, F.min)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest `order_by` for each key. Nulls sort lowest."""
    return _deduplicate_by_key(df, keys, order_by, F.max)


def filter_new_rows(incoming: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the incoming rows whose key is not in `stored`."""
    return incoming.join(stored, key, "left_anti")


def upsert_rows(
    stored: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Upsert `changes` into `stored`. On a key match, the stored row is kept only if its `order_by` is higher."""
    combined_df = stored.withColumn("_is_new", lit(False)).unionByName(
        changes.withColumn("_is_new", lit(True))
    )
    return last_per_key(combined_df, keys, [*order_by, "_is_new"]).drop("_is_new")


def merge_sums(stored: DataFrame, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Union both DataFrames and sum every non-key column by key."""
    sums = [
        F.sum(column).alias(column) for column in stored.columns if column not in keys
    ]
    return stored.unionByName(changes).groupBy(*keys).agg(*sums)
