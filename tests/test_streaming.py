"""Tests for streaming jobs across restarts. `test_queries_match_sql` compares their final results with SQL."""

import os
import random
from datetime import date, datetime, timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, expr

from linegauge.operators import ordering
from linegauge.plans.dimensions import TRACKED_OPERATORS
from linegauge.plans.loading import LOAD_REPORT
from linegauge.queries import streams, streams_sql
from linegauge.queries.shared_sql import FEED_CLEANING_CTES
from linegauge.schemas import FACT_PRODUCTION, RAW_FIELDS, UNIT_FEED
from linegauge.sources.exports import stream_exports
from linegauge.sources.inputs import read_table
from linegauge.sources.table import Table
from linegauge.sources.warehouse import Warehouse
from linegauge.streaming import alerts, feed, incidents, loading, scoring, summaries
from linegauge.streaming.replay import batch_by_range, replay
from tests.support import (
    assert_same_rows,
    csv_text,
    make_engine_id,
    make_fact,
    make_facts_df,
    make_df,
    make_raw_record,
    collect_sorted_rows,
    run_sql,
    make_feed_record,
    collect_sorted_values,
    write_tables,
)

VALID_RECORDS_SQL = (
    f"WITH {FEED_CLEANING_CTES} SELECT * EXCLUDE (has_downtime, fate) FROM valid_feed"
)


@pytest.fixture
def failing_once(monkeypatch):
    """Wrap a job so that it fails right after its first commit to the given table, then restarts."""
    original_publish = Table._publish

    def wrap(start, spec):
        def publish_and_fail(table, content):
            original_publish(table, content)
            if table.spec.name == spec.name:
                raise InterruptedError

        def fail_and_restart(stream):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="InterruptedError"
            ):
                patch.setattr(Table, "_publish", publish_and_fail)
                start(stream).awaitTermination()
            return start(stream)

        return fail_and_restart

    return wrap


@pytest.fixture
def replay_with_failures(spark, tmp_path, awkward_folder, failing_once):
    def run(start, spec, source_table="unit_feed"):
        source_df = read_table(spark, awkward_folder, source_table)
        warehouse = Warehouse(spark, str(tmp_path)).attach(awkward_folder)
        replay(
            source_df,
            batch_by_range(source_df, source_df.columns[0], 2),
            failing_once(partial(start, warehouse=warehouse), spec),
        )
        return warehouse

    return run


@pytest.mark.parametrize(
    "start, spec, statement",
    [
        (feed.start_cleaning, feed.FEED_AUDIT, streams_sql.AUDIT_PER_LINE),
        (feed.start_cleaning, feed.CLEANED_FEED, VALID_RECORDS_SQL),
        (feed.start_deduplication, feed.DISTINCT_FEED, streams_sql.DISTINCT_RECORDS),
        (
            summaries.start_daily_kpis,
            summaries.LIVE_DAILY_KPIS,
            streams_sql.KPIS_PER_DAY_AND_LINE,
        ),
        (
            summaries.start_sliding_torque,
            summaries.LIVE_TORQUE_WINDOWS,
            streams_sql.TORQUE_PER_WINDOW,
        ),
        (
            summaries.start_operator_drift,
            summaries.LIVE_OPERATOR_DRIFT,
            streams_sql.OPERATOR_DRIFT_PER_DAY,
        ),
        (
            alerts.start_torque_alerts,
            alerts.TORQUE_ALERTS,
            streams_sql.RUNNING_OUTLIERS,
        ),
        (
            incidents.start_torque_incidents,
            incidents.TORQUE_INCIDENTS,
            streams_sql.INCIDENTS_PER_LINE,
        ),
    ],
    ids=[
        "audit",
        "cleaned",
        "distinct",
        "daily",
        "sliding",
        "drift",
        "alerts",
        "incidents",
    ],
)
def test_batch_replay_is_idempotent(
    replay_with_failures, awkward_folder, start, spec, statement
):
    expected = run_sql(awkward_folder, statement)
    assert_same_rows(
        replay_with_failures(start, spec).read(spec).select(*expected.column_names),
        expected,
    )


def test_operator_update_replay_is_idempotent(replay_with_failures, awkward_folder):
    warehouse = replay_with_failures(
        loading.start_operator_updates, TRACKED_OPERATORS, "staged_operators"
    )
    assert_same_rows(
        warehouse.read(TRACKED_OPERATORS),
        run_sql(awkward_folder, streams_sql.CURRENT_OPERATORS),
    )


def test_labelling_reuses_model_after_restart_and_logs_each_anomaly_once(
    replay_with_failures, awkward_folder
):
    warehouse = replay_with_failures(scoring.start_labelling, scoring.FEED_ANOMALIES)
    labelled_df = warehouse.read(scoring.LABELLED_FEED)
    assert_same_rows(
        labelled_df.select(*UNIT_FEED.fieldNames()),
        run_sql(awkward_folder, VALID_RECORDS_SQL),
    )
    assert collect_sorted_rows(
        warehouse.read(scoring.FEED_ANOMALIES)
    ) == collect_sorted_rows(labelled_df.filter("anomaly_type != 'none'"))
    assert warehouse.table(scoring.FEED_DETECTOR).version == 1


@pytest.mark.parametrize("files_per_batch", [1, 1000])
def test_each_csv_file_is_loaded_once_across_restarts(
    spark, warehouse, tmp_path, failing_once, files_per_batch
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    start = partial(loading.start_load, warehouse=warehouse)
    read_stream = partial(stream_exports, files_per_batch=files_per_batch)
    (input_dir / "monday.csv").write_text(
        csv_text(make_raw_record(1), make_raw_record(1))
    )
    failing_once(start, FACT_PRODUCTION)(
        read_stream(spark, str(input_dir))
    ).awaitTermination()
    (input_dir / "tuesday.csv").write_text(
        csv_text(make_raw_record(2), make_raw_record(3, engine_id="abc"))
    )
    (input_dir / "wednesday.csv").write_text(csv_text(make_raw_record(4)))
    # Simulate a file restored from a backup, which keeps its old modification time.
    os.utime(input_dir / "wednesday.csv", (0, 1_000_000_000))
    start(read_stream(spark, str(input_dir))).awaitTermination()
    facts_df = warehouse.read(FACT_PRODUCTION).select("production_id", "engine_id")
    assert collect_sorted_rows(facts_df) == [
        (1, make_engine_id(1)),
        (2, make_engine_id(1)),
        (3, make_engine_id(4)),
    ]
    report_rows = collect_sorted_rows(
        warehouse.read(LOAD_REPORT).select("file_id", "status")
    )
    assert [status for _, status in report_rows] == ["loaded", "refused", "loaded"]


def test_stream_continues_after_invalid_headers_and_reports_missing_columns(
    spark, warehouse, tmp_path, setting
):
    setting("spark.sql.streaming.fileSource.log.compactInterval", 2)
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    file_contents = [
        csv_text(make_raw_record(1), columns=RAW_FIELDS[:-1]),
        "",
        csv_text(make_raw_record(2, note="x"), columns=(*RAW_FIELDS, "note")),
    ]
    for i, content in enumerate(file_contents):
        (input_dir / f"{i}.csv").write_text(content)
        loading.watch_folder(
            spark, str(input_dir), warehouse.location
        ).awaitTermination()
    assert collect_sorted_values(warehouse.read(FACT_PRODUCTION), "engine_id") == [
        make_engine_id(2)
    ]
    report_rows = collect_sorted_rows(
        warehouse.read(LOAD_REPORT).select("file_id", "missing_columns")
    )
    assert [missing_columns for _, missing_columns in report_rows] == [
        "timestamp",
        ",".join(sorted(RAW_FIELDS)),
        "",
    ]


def test_many_small_files_load_in_one_batch_with_fewer_tasks_than_files(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    file_count = 1100
    original_conf = spark.conf.getAll
    input_dir.mkdir()
    loading.watch_folder(spark, str(input_dir), warehouse.location).awaitTermination()
    for i in range(file_count):
        (input_dir / str(i)).mkdir()
        (input_dir / str(i) / "export.csv").write_text(csv_text(make_raw_record(i)))
    query = loading.watch_folder(spark, str(input_dir), warehouse.location)
    assert query.id in [active_query.id for active_query in spark.streams.active]
    query.awaitTermination()
    assert collect_sorted_values(warehouse.read(FACT_PRODUCTION), "engine_id") == [
        make_engine_id(i) for i in range(file_count)
    ]
    assert collect_sorted_values(
        warehouse.read(LOAD_REPORT).groupBy("load_id").count(), "count"
    ) == [file_count]
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(query.runId)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        0
        < sum(
            info.numCompletedTasks
            for info in map(tracker.getStageInfo, stage_ids)
            if info
        )
        < file_count / 4
    )
    assert spark.conf.getAll == original_conf


def test_files_beyond_batch_byte_limit_are_deferred_to_next_batch(
    spark, warehouse, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    file_sizes = [
        (input_dir / f"{i}.csv").write_text(csv_text(make_raw_record(i)))
        for i in range(3)
    ]
    loading.start_load(
        stream_exports(spark, str(input_dir), bytes_per_batch=sum(file_sizes) - 1),
        warehouse,
    ).awaitTermination()
    assert collect_sorted_values(warehouse.read(FACT_PRODUCTION), "engine_id") == [
        make_engine_id(i) for i in range(3)
    ]
    assert collect_sorted_values(
        warehouse.read(LOAD_REPORT).groupBy("load_id").count(), "count"
    ) == [1, 2]


def test_deduplication_checks_only_stored_records_near_batch_timestamps(
    spark, warehouse, monkeypatch
):
    candidate_counts, original_near = [], feed._near
    monkeypatch.setattr(
        feed,
        "_near",
        lambda *args: candidate_counts.append(original_near(*args).count())
        or original_near(*args),
    )
    first_batch = [
        make_feed_record(i, timestamp=datetime(2026, 12, 21) + timedelta(minutes=i))
        for i in range(1000)
    ]
    second_batch = [
        {**first_batch[5], "arrival_seq": 1000},
        {**first_batch[900], "arrival_seq": 1001, "operator_id": 7},
    ]
    start = partial(feed.start_deduplication, warehouse=warehouse)
    replay(
        make_df(spark, first_batch + second_batch, UNIT_FEED),
        expr("arrival_seq div 1000"),
        start,
    )
    assert (
        candidate_counts == [0, 0, 2, 1]
        and warehouse.read(feed.DISTINCT_FEED).count() == 1001
    )


def test_alerts_are_unchanged_when_skewed_line_is_split_into_many_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ordering, "LARGEST_BLOCK_ROWS", 100)
    rng = random.Random(11)
    records = [
        make_feed_record(
            n * n, assembly_line=min(n % 10, 2), torque_value=500 + rng.gauss(0, 3) ** 3
        )
        for n in range(1500)
    ]
    input_dir = write_tables(tmp_path, unit_feed=rng.sample(records, len(records)))
    expected = run_sql(input_dir, streams_sql.RUNNING_OUTLIERS)
    assert expected.num_rows > 20
    assert_same_rows(streams.stream_torque_alerts(spark, input_dir), expected)


def test_late_outlier_merges_two_incidents_and_new_facts_do_not_change_baseline(
    spark, warehouse
):
    def add_facts_and_start(stream):
        fact_table = warehouse.table(FACT_PRODUCTION)
        spread = 400 if fact_table.has_files else 10
        fact_table.append(
            make_facts_df(
                spark,
                [make_fact(1, torque_value=500 + sign * spread) for sign in (1, -1)],
            )
        )
        return incidents.start_torque_incidents(stream, warehouse)

    timestamps = [
        datetime(2026, 12, 21) + timedelta(seconds=offset)
        for offset in (0, 3600, 5400.000001, 1800)
    ]
    records = [
        make_feed_record(i, timestamp=ts, torque_value=540 + 10 * i)
        for i, ts in enumerate(timestamps)
    ]
    replay(
        make_df(spark, records, UNIT_FEED),
        expr("arrival_seq div 3"),
        add_facts_and_start,
    )
    expected = [
        (1, timestamps[0], timestamps[1], 3, 7.0),
        (1, timestamps[2], timestamps[2], 1, 6.0),
    ]
    assert collect_sorted_rows(warehouse.read(incidents.TORQUE_INCIDENTS)) == expected


def test_daily_kpis_ignore_records_older_than_watermark(spark, warehouse):
    monday = datetime(2026, 12, 21, 8)
    timestamps = [
        monday,
        monday + timedelta(days=9),
        monday + timedelta(days=9),
        monday,
    ]
    feed_df = make_df(
        spark,
        [make_feed_record(i, timestamp=ts) for i, ts in enumerate(timestamps)],
        UNIT_FEED,
    )
    start = partial(
        summaries.start_daily_kpis,
        warehouse=warehouse,
        state=summaries.StateSettings("2 days"),
    )
    replay(feed_df, col("arrival_seq"), start)
    daily_kpis_df = warehouse.read(summaries.LIVE_DAILY_KPIS).select(
        "full_date", "units"
    )
    assert collect_sorted_rows(daily_kpis_df) == [
        (date(2026, 12, 21), 1),
        (date(2026, 12, 30), 2),
    ]


def test_refitted_isolation_forest_adapts_to_distribution_shift(
    spark, tmp_path, awkward_folder
):
    rng = random.Random(2)
    facts = run_sql(awkward_folder, "FROM fact_production").to_pylist()
    shifted_means = {
        "torque_value": 580,
        "temperature_celsius": 115,
        "cycle_time_seconds": 350,
    }
    records = [
        make_feed_record(
            n,
            **{feature: rng.gauss(mean, 3) for feature, mean in shifted_means.items()},
        )
        for n in range(1500)
    ]
    labelled_df = streams.stream_forest_refit(
        spark, write_tables(tmp_path, fact_production=facts, unit_feed=records)
    )
    assert collect_sorted_values(labelled_df, "arrival_seq") == list(range(1500))
    model_stats = collect_sorted_rows(
        labelled_df.groupBy("model_version", "fitted_rows").agg(
            expr("avg(int(iforest_anomaly))")
        )
    )
    assert [row[:2] for row in model_stats] == [
        (i + 1, len(facts) + 500 * i) for i in range(3)
    ]
    assert model_stats[0][2] > 0.9 and model_stats[2][2] < 0.1
