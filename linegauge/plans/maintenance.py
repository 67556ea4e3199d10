"""Warehouse maintenance: deduplication, integrity audits and compaction."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, lit, xxhash64

from linegauge.operators.constraints import audit_anomaly_log, audit_star
from linegauge.operators.engines import find_duplicate_passes, find_reloaded_facts
from linegauge.operators.star import Star
from linegauge.runtime import (
    MOST_BROADCAST_KEYS,
    Written,
    broadcast_if_few_rows,
    materialize,
)
from linegauge.schemas import (
    BIGINT,
    DIMENSIONS,
    FACT_PRODUCTION,
    PRODUCTION_ANOMALIES,
    TableSpec,
    extend_schema,
)
from linegauge.sources.table import MONTHS_TOUCHED, Table
from linegauge.sources.warehouse import Warehouse

REMOVED_FACTS = TableSpec(
    "removed_facts", extend_schema(FACT_PRODUCTION.schema, kept_production_id=BIGINT)
)


def _repartition_by_date_range(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Range-partition by date, or rebalance an undated table. The hash key splits a skewed date across partitions."""
    return (
        rows.repartitionByRange("date_id", xxhash64(*spec.columns))
        if spec.dated
        else rows.hint("rebalance")
    )


def _exclude_removed_facts(facts: DataFrame, removed: Written) -> DataFrame:
    """Anti-join the removed ids, broadcasting them when there are few enough to avoid shuffling the facts."""
    removed_ids = removed.frame.select("production_id")
    if removed.rows <= MOST_BROADCAST_KEYS:
        return facts.join(broadcast(removed_ids), "production_id", "left_anti")
    return _repartition_by_date_range(
        facts.join(removed_ids, "production_id", "left_anti"), FACT_PRODUCTION
    )


def _remap_log_entries(log_table: Table, months: list[int], removed: Written) -> None:
    id_mapping = broadcast_if_few_rows(
        removed.frame.select("production_id", "kept_production_id"), removed.rows
    )
    [affected_months] = (
        log_table.read(months)
        .join(id_mapping, "production_id")
        .selectExpr(MONTHS_TOUCHED)
        .first()
    )
    new_id = coalesce("kept_production_id", "production_id")
    if affected_months:
        log_table.rewrite(
            affected_months,
            lambda df: df.join(id_mapping, "production_id", "left").withColumn(
                "production_id", new_id
            ),
        )


def remove_reloaded_facts(warehouse: Warehouse) -> int:
    """Remove facts that duplicate earlier ones, record them in `removed_facts` and return their count.

    `removed_facts` is written first, so an interrupted run loses no data and is safe to retry.
    Only months containing duplicates are rewritten. Anomaly log entries for a removed fact are
    remapped to the retained fact, and removed ids are never reused.
    """
    [fact_table] = warehouse.require(FACT_PRODUCTION)
    removed_table = warehouse.table(REMOVED_FACTS)
    with materialize(
        find_duplicate_passes(fact_table.read()), months=MONTHS_TOUCHED
    ) as duplicates:
        if not duplicates.rows:
            return 0
        with materialize(
            find_reloaded_facts(
                fact_table.read(duplicates.metrics["months"]), duplicates.frame
            )
        ) as removed:
            removed_table.append(
                removed.frame.join(
                    removed_table.read(), REMOVED_FACTS.columns, "left_anti"
                )
            )
            _remap_log_entries(
                warehouse.table(PRODUCTION_ANOMALIES),
                duplicates.metrics["months"],
                removed,
            )
            fact_table.rewrite(
                duplicates.metrics["months"],
                lambda df: _exclude_removed_facts(df, removed),
            )
            return removed.rows


def audit(warehouse: Warehouse) -> DataFrame:
    """Return (table_name, column_name, rule, violations) for every constraint on the star tables and anomaly log."""
    log_entries = warehouse.read(PRODUCTION_ANOMALIES)
    star = Star(
        *(table.read() for table in warehouse.require(FACT_PRODUCTION, *DIMENSIONS))
    )
    return audit_star(star).union(
        audit_anomaly_log(log_entries, star.facts).select(
            lit(PRODUCTION_ANOMALIES.name), "*"
        )
    )


def compact(table: Table, months: list[int] | None = None) -> None:
    """Compact the small files left by repeated appends, for the whole table or the given months."""
    table.rewrite(months, lambda df: _repartition_by_date_range(df, table.spec))
