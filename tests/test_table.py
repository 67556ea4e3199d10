"""Tests for atomic table writes and the storage location of intermediate results."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr

from linegauge.errors import (
    ConcurrentWriteError,
    ConfigurationError,
    ConstraintError,
    MissingTablesError,
)
from linegauge.operators.merging import merge_sums
from linegauge.plans.maintenance import compact
from linegauge.runtime import materialize, get_shared_folder
from linegauge.schemas import (
    BIGINT,
    DIM_DATE,
    FACT_PRODUCTION,
    STAR_TABLES,
    TableSpec,
    struct_of,
)
from linegauge.sources.table import IdempotencyKey, Table
from linegauge.sources.warehouse import Warehouse
from tests.support import make_fact, make_facts_df, make_df, collect_sorted_rows

UNITS = TableSpec(
    "units", struct_of(date_id=BIGINT, units=BIGINT), key="date_id", dated=True
)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: Table(spark, str(tmp_path / "a table"), UNITS)


@pytest.fixture
def units(spark):
    return lambda *rows: make_df(spark, list(rows), UNITS.schema)


def test_staged_rows_are_invisible_until_committed(open_table, units):
    table = open_table()
    batch = table.stage(units((20260101, 1)))
    assert not open_table().exists and open_table().read().isEmpty()
    assert len(table.unused_folders()) == 1
    table.commit(batch)
    assert collect_sorted_rows(open_table().read()) == [(20260101, 1)]
    assert table.unused_folders() == []


def test_partial_write_failure_leaves_table_unchanged(open_table, units):
    open_table().append(units((20260101, 1)))
    df = units(*((20260102, i) for i in range(50)))
    failing_df = df.withColumn(
        "units", expr("if(units < 49, 1, raise_error('the last row'))")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        open_table().replace(failing_df)
    assert collect_sorted_rows(open_table().read()) == [(20260101, 1)]


def test_table_opens_at_latest_version(open_table):
    for version in range(18):
        assert open_table().version == version
        open_table().reset()


def test_idempotency_key_prevents_duplicate_writes(open_table, units):
    appended_counts = [
        open_table().append(units((20260101, 1)), IdempotencyKey("job", sequence))
        for sequence in (0, 0, 1, 0)
    ]
    assert appended_counts == [1, 0, 1, 0]
    assert open_table().append(units((20260101, 1)), IdempotencyKey("another job")) == 1


def test_stale_writer_raises_concurrent_write_error(open_table, units):
    first_writer = open_table()
    stale_writer = open_table()
    first_writer.append(units((20260101, 1)))
    with pytest.raises(ConcurrentWriteError):
        stale_writer.append(units((20260102, 1)))
    assert collect_sorted_rows(open_table().read()) == [(20260101, 1)]


def test_read_returns_snapshot_unaffected_by_later_writes(open_table, units):
    table = open_table()
    table.append(units((20260101, 1)))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("units", col("units") + 1))
    assert (collect_sorted_rows(snapshot_df), collect_sorted_rows(table.read())) == (
        [(20260101, 1)],
        [(20260101, 2)],
    )


def test_merge_rewrites_only_affected_month_partitions(open_table, units):
    table = open_table()
    merge_fn = partial(merge_sums, keys=["date_id"])
    table.append(units((20260101, 1), (20260201, 1), (20260202, 1)))
    january_file = table.read([202601]).selectExpr("input_file_name()").first()
    table.merge(units((20260201, 5), (20260301, 7)), merge_fn)
    assert collect_sorted_rows(table.read()) == [
        (20260101, 1),
        (20260201, 6),
        (20260202, 1),
        (20260301, 7),
    ]
    assert table.read([202601]).selectExpr("input_file_name()").first() == january_file
    assert table.max_key() == 20260301


def test_empty_writes_do_not_create_a_version(open_table, units):
    table = open_table()
    table.append(units())
    table.merge(units(), partial(merge_sums, keys=["date_id"]))
    assert not open_table().exists


def test_compaction_preserves_rows_in_fewer_sorted_files(open_table, units):
    table = open_table()
    rows = [(20260101 + i * 7 % 30, i) for i in range(12)]
    for start in range(3):
        table.append(units(*rows[start::3]))
    compact(table)
    [file_uri] = table.read().inputFiles()
    assert collect_sorted_rows(table.read()) == sorted(rows)
    [local_path] = Path(table.location).rglob(Path(file_uri).name)
    assert pq.ParquetFile(local_path).read()["date_id"].to_pylist() == sorted(
        date_id for date_id, _ in rows
    )


def test_small_appends_are_auto_compacted(open_table, units, monkeypatch):
    monkeypatch.setattr("linegauge.sources.table.MERGED_AT_ONCE", 3)
    table = open_table()
    rows = [(20260130 - i, i) for i in range(20)]
    for sequence, row in enumerate(rows):
        table.append(units(row), IdempotencyKey("stream", sequence))
        assert (
            len({Path(file_uri).parent for file_uri in table.read().inputFiles()}) <= 6
        )
    assert collect_sorted_rows(open_table().read()) == sorted(
        rows
    ) and open_table().has_seen(IdempotencyKey("stream", 19))


def test_read_by_month_prunes_other_partitions(open_table, units):
    table = open_table()
    table.append(units((20260101, 1), (20260201, 1)))
    assert [
        Path(file_uri).parent.name for file_uri in table.read([202602]).inputFiles()
    ] == ["month_id=202602"]


def test_max_key_is_retained_after_deletes_until_reset(open_table, units):
    open_table().append(units((20260101, 1), (20260201, 1)))
    open_table().rewrite([202602], lambda df: df.limit(0))
    open_table().replace(units())
    assert open_table().max_key() == 20260201
    open_table().reset()
    assert open_table().max_key() is None


def test_require_reports_missing_tables(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table(DIM_DATE).create()
    with pytest.raises(
        MissingTablesError, match="dim_machine, dim_operator, fact_production$"
    ):
        warehouse.require(*STAR_TABLES)


def test_initialize_empties_tables_and_preserves_schemas_and_attached_files(
    spark, tmp_path, awkward_folder
):
    warehouse = (
        Warehouse(spark, str(tmp_path)).attach(awkward_folder).initialize().initialize()
    )
    for table in warehouse.require(*STAR_TABLES):
        assert table.read().schema == table.spec.schema and table.read().isEmpty()
    assert warehouse.table(FACT_PRODUCTION).next_key() == 1
    assert Path(awkward_folder, "fact_production.parquet").exists()


def test_attach_does_not_overwrite_existing_rows(spark, warehouse, awkward_folder):
    warehouse.table(FACT_PRODUCTION).append(make_facts_df(spark, [make_fact(1)]))
    with pytest.raises(ConstraintError, match="fact_production$"):
        warehouse.attach(awkward_folder)
    assert [warehouse.read(spec).count() for spec in STAR_TABLES] == [0, 0, 0, 1]


def test_materialize_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialize(spark.range(5), highest="max(id)") as materialized:
        assert materialized.folder.path.startswith(get_shared_folder(spark))
        assert (
            materialized.rows,
            materialized.metrics["highest"],
            materialized.frame.count(),
        ) == (5, 4, 5)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        spark.read.parquet(materialized.folder.path)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_spark = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        get_shared_folder(fake_spark)
