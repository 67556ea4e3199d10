"""Write the live feed to cleaned or deduplicated tables."""

import heapq
from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit, xxhash64
from pyspark.sql.streaming import StreamingQuery

from linegauge.functions.columns import alias_expressions
from linegauge.functions.labels import numbered_label
from linegauge.functions.times import timestamp_to_date_id
from linegauge.operators import cleaning
from linegauge.operators.merging import merge_sums
from linegauge.runtime import (
    Written,
    broadcast_if_few_rows,
    materialize,
    run_concurrently,
)
from linegauge.schemas import (
    BIGINT,
    RAW_FIELDS,
    STRING,
    UNIT_FEED,
    UNIT_RECORD,
    TableSpec,
    extend_schema,
    struct_of,
)
from linegauge.sources.table import MONTHS_TOUCHED, IdempotencyKey, Table
from linegauge.sources.warehouse import Warehouse
from linegauge.streaming.runner import start_job

CLEANED_FEED = TableSpec(
    "cleaned_feed", extend_schema(UNIT_FEED, date_id=BIGINT), dated=True
)
FEED_AUDIT = TableSpec(
    "feed_audit",
    struct_of(line_label=STRING, **dict.fromkeys(cleaning.AUDIT_COUNTS, BIGINT)),
)
# Records with a null timestamp are bucketed by fingerprint into date_ids 0 to 99.
DISTINCT_FEED = TableSpec(
    "distinct_feed",
    extend_schema(UNIT_RECORD, date_id=BIGINT, slot=BIGINT, fingerprint=BIGINT),
    dated=True,
    order=("slot",),
)

# The table's sort key: the epoch minute, or a fingerprint bucket if the timestamp is null.
_SLOT = "coalesce(unix_seconds(timestamp) div 60, pmod(fingerprint, 10000))"
_MAX_RANGES = 64


def start_cleaning(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append valid records to `cleaned_feed`, and track rejection counts per line and rule in `feed_audit`."""
    audit_counts = alias_expressions(**cleaning.AUDIT_COUNTS)
    line_label = coalesce(
        numbered_label("line_", "assembly_line"), lit("unknown")
    ).alias("line_label")
    validated_df = cleaning.with_rejection_reason(
        cleaning.normalize_feed(feed), cleaning.drop_rules()
    ).select("*", line_label, timestamp_to_date_id())

    def clean_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        valid_df = cleaning.fill_downtime(batch_df.filter("reason IS NULL"))
        audit_table = warehouse.table(FEED_AUDIT)
        totals_df = merge_sums(
            audit_table.read(),
            batch_df.groupBy("line_label").agg(*audit_counts),
            ["line_label"],
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.table(CLEANED_FEED).append(valid_df, idempotency_key),
            lambda: audit_table.replace(totals_df, idempotency_key),
        )

    return start_job(validated_df, warehouse, "cleaning", clean_batch, every)


def _near(table: Table, rows: Written) -> DataFrame:
    """Read the slot ranges covering `rows`, with a filter that prunes partitions, row groups and pages."""
    slots = sorted(rows.metrics["slots"])
    gaps = (gap for gap in pairwise(slots) if gap[1] - gap[0] > 1)
    widest_gaps = sorted(
        heapq.nlargest(_MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    )
    bounds = [*slots[:1], *chain.from_iterable(widest_gaps), *slots[-1:]]
    range_predicates = [
        f"slot BETWEEN {lower} AND {upper}" for lower, upper in batched(bounds, 2)
    ]
    # Rows written before the slot column was added have a null slot.
    return table.read(rows.metrics["months"]).filter(
        " OR ".join([*range_predicates, "slot IS NULL"])
    )


def _filter_by_fingerprints(stored: DataFrame, lookup: Written) -> DataFrame:
    return stored.join(
        broadcast_if_few_rows(lookup.frame.select("fingerprint"), lookup.rows),
        "fingerprint",
        "left_semi",
    )


def start_deduplication(
    feed: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append each distinct record to `distinct_feed` once, regardless of how late its duplicates arrive.

    No watermark can bound the delay, so batches are deduplicated against the table, avoiding an unbounded
    state store. Duplicates share a timestamp, so a batch only probes stored fingerprints near its own
    event times. Full rows are read only around fingerprint matches, then compared field by field.
    """
    pruning_metrics = {"months": MONTHS_TOUCHED, "slots": "collect_set(slot)"}
    is_duplicate = expr(
        " AND ".join(
            f"new.{column} <=> old.{column}" for column in ("fingerprint", *RAW_FIELDS)
        )
    )

    def deduplicate_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        table = warehouse.table(DISTINCT_FEED)
        records_df = (
            batch_df.distinct()
            .withColumn("fingerprint", xxhash64(*RAW_FIELDS))
            .withColumn("slot", expr(_SLOT))
        )
        records_df = records_df.withColumn(
            "date_id", coalesce(timestamp_to_date_id(), expr("slot div 100"))
        )
        with materialize(records_df, **pruning_metrics) as incoming:
            matches_df = _filter_by_fingerprints(
                _near(table, incoming).select("date_id", "slot", "fingerprint"),
                incoming,
            )
            with materialize(matches_df, **pruning_metrics) as matches:
                candidates_df = _filter_by_fingerprints(_near(table, matches), matches)
                table.append(
                    incoming.frame.alias("new").join(
                        candidates_df.alias("old"), is_duplicate, "left_anti"
                    ),
                    idempotency_key,
                )

    return start_job(
        feed.select(*RAW_FIELDS), warehouse, "distinct", deduplicate_batch, every
    )
