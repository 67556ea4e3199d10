"""Tests for physical plan properties that affect scalability."""

import contextlib
import io
import re
from datetime import date

import pytest

from linegauge import runtime
from linegauge.plans.dashboard import build_dashboard
from linegauge.queries import anomalies, checks, production, records, torque
from linegauge.schemas import FACT_PRODUCTION
from linegauge.sources.inputs import read_facts


def get_query_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@pytest.mark.parametrize(
    "query",
    [
        records.csv_scan,
        records.clean_production,
        records.unit_completion_time,
        anomalies.standardize_features,
    ],
)
def test_row_level_queries_scan_once_without_shuffle_or_python_udfs(
    spark, awkward_folder, query
):
    plan = get_query_plan(query(spark, awkward_folder))
    assert len(re.findall(r"\) Scan parquet", plan)) == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )


def test_cleaning_parses_each_field_once(spark, awkward_folder):
    assert (
        get_query_plan(records.clean_production(spark, awkward_folder)).count(
            "try_cast(torque_value"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query, measure",
    [
        (production.top_downtime_machines, "downtime_minutes"),
        (torque.rolling_torque_baseline, "torque_value"),
    ],
)
def test_metric_queries_prune_columns_and_aggregate_before_join(
    spark, awkward_folder, query, measure
):
    plan = get_query_plan(query(spark, awkward_folder))
    assert (
        f"ReadSchema: struct<machine_id:bigint,date_id:bigint,{measure}:decimal(10,2)>"
        in plan
    )
    plan_nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (
        plan_nodes.index("HashAggregate")
        < plan_nodes.index("Exchange")
        < plan_nodes.index("BroadcastHashJoin")
    )


@pytest.mark.parametrize(
    "query",
    [
        production.engine_history,
        checks.duplicate_keys,
        checks.incoming_engine_overlap,
        torque.machine_torque_outliers,
    ],
)
def test_queries_avoid_per_key_buffering_and_unguarded_broadcasts(
    spark, setting, monkeypatch, awkward_folder, query
):
    monkeypatch.setattr(runtime, "MOST_BROADCAST_BYTES", 0)
    monkeypatch.setattr(runtime, "MOST_BROADCAST_KEYS", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert not re.search(
        "Window|collect_list|Cartesian|Broadcast",
        get_query_plan(query(spark, awkward_folder)),
    )


@pytest.mark.parametrize(
    "query", [torque.torque_zscore, torque.machine_torque_outliers]
)
def test_join_with_small_table_does_not_shuffle_facts(
    spark, setting, awkward_folder, query
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "hashpartitioning" not in get_query_plan(query(spark, awkward_folder))


def test_date_range_prunes_month_partitions_and_row_groups(
    spark, warehouse, awkward_folder
):
    warehouse.attach(awkward_folder).table(FACT_PRODUCTION).replace(
        read_facts(spark, awkward_folder)
    )
    plan = get_query_plan(warehouse.star(date(2026, 3, 2), date(2026, 3, 5)).facts)
    assert re.search(r"PartitionFilters: .*month_id#\d+L = 202603", plan)
    assert (
        "GreaterThanOrEqual(date_id,20260302), LessThanOrEqual(date_id,20260305)"
        in plan
    )


def test_engine_overlap_semi_joins_facts_before_aggregating(spark, awkward_folder):
    plan = get_query_plan(checks.incoming_engine_overlap(spark, awkward_folder))
    assert re.search(
        r"HashAggregate \(\d+\)\n(.*Project.*\n)*.*BroadcastHashJoin LeftSemi", plan
    )


def test_dashboard_line_filter_is_pushed_down_to_fact_scan(
    spark, warehouse, awkward_folder, monkeypatch
):
    monkeypatch.setattr("linegauge.plans.dashboard.checkpointed", lambda df: df)
    dashboard = build_dashboard(
        spark, warehouse.attach(awkward_folder).location, line=1
    )
    assert re.search(
        r"PushedFilters: .*In\(machine_id.*\nReadSchema: .*torque_value",
        get_query_plan(dashboard.torque_trend),
    )
