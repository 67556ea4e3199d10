"""Tests for warehouse state after loads, upserts and repairs, including partial failures."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from linegauge.errors import ConstraintError, MissingColumnsError, MissingTablesError
from linegauge.operators import screening
from linegauge.operators.cleaning import clean_records
from linegauge.operators.constraints import check_facts, find_orphan_keys
from linegauge.operators.star import build_fact_rows, build_required_dimensions
from linegauge.plans import dimensions, loading, maintenance
from linegauge.plans.archiving import archive_facts
from linegauge.plans.loading import LOAD_REPORT, LoadOptions, load_records, run_load
from linegauge.plans.quality import RAW_QUARANTINE, quarantine_records
from linegauge.plans.staged_load import STAGED_QUARANTINE, load_staged
from linegauge.schemas import (
    DIM_DATE,
    DIM_MACHINE,
    DIM_OPERATOR,
    DIMENSIONS,
    FACT_PRODUCTION,
    PRODUCTION_ANOMALIES,
    RAW_PRODUCTION,
    STAGED_FACTS,
    STAR_TABLES,
)
from linegauge.sources.inputs import read_staged
from linegauge.sources.table import IdempotencyKey, Table
from linegauge.sources.warehouse import Warehouse
from tests.support import (
    csv_text,
    day,
    make_engine_id,
    make_fact,
    make_facts_df,
    make_df,
    make_raw_record,
    collect_sorted_rows,
    make_staged_fact,
    collect_sorted_values,
    write_tables,
)


@pytest.fixture
def records(spark):
    return lambda *rows: make_df(spark, list(rows), RAW_PRODUCTION)


def get_table_versions(warehouse) -> list[int]:
    return [table.version for table in warehouse.require(*STAR_TABLES)]


def has_orphans(warehouse) -> bool:
    dimensions_by_key = {spec.key: warehouse.read(spec) for spec in DIMENSIONS}
    return not find_orphan_keys(
        warehouse.read(FACT_PRODUCTION), dimensions_by_key
    ).isEmpty()


@pytest.mark.parametrize("input_format", ["csv", "uploads"])
def test_loads_files_in_order_and_rejects_entire_invalid_file(
    spark, warehouse, tmp_path, input_format
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "c.csv").write_text(
        csv_text(
            make_raw_record(5),
            make_raw_record(6, torque_value="NA"),
            make_raw_record(7, timestamp="soon"),
        )
    )
    (input_dir / "b.csv").write_text(
        csv_text(
            make_raw_record(3, operator_id="7"), make_raw_record(4, assembly_line="6")
        )
    )
    (input_dir / "a.csv").write_text(
        csv_text(
            make_raw_record(
                2, engine_id=make_engine_id(2).upper(), torque_value="1.005"
            ),
            make_raw_record(1),
        )
    )
    result = run_load(spark, str(input_dir), warehouse.location, input_format)
    assert collect_sorted_rows(
        warehouse.read(FACT_PRODUCTION).select(
            "production_id", "engine_id", "torque_value"
        )
    ) == [
        (1, make_engine_id(2), Decimal("1.01")),
        (2, make_engine_id(1), 500),
        (3, make_engine_id(5), 500),
    ]
    assert collect_sorted_values(warehouse.read(DIM_OPERATOR), "operator_id") == [100]
    counts = (
        result.records_read,
        result.dropped_torque,
        result.dropped_missing,
        result.rule_breaks,
        result.facts_loaded,
    )
    assert (result.files_refused, counts) == (1, (7, 1, 1, 1, 3))
    assert result.files.filter("status = 'refused'").first().file_id.endswith("b.csv")


def test_loading_subset_of_lines_preserves_machine_ids(warehouse, records):
    load_records(
        records(
            *(make_raw_record(line, assembly_line=str(line)) for line in (3, 2, 1))
        ),
        warehouse,
    )
    load_records(
        records(
            make_raw_record(1, assembly_line="5"), make_raw_record(2, assembly_line="2")
        ),
        warehouse,
    )
    assert collect_sorted_rows(warehouse.read(DIM_MACHINE))[-1] == (
        4,
        5,
        "Assembly Line 5",
    )
    assert collect_sorted_rows(
        warehouse.read(FACT_PRODUCTION).select("production_id", "machine_id")
    )[-2:] == [(4, 4), (5, 2)]


def test_allowed_line_range_is_configurable(warehouse, records):
    assert (
        load_records(
            records(make_raw_record(1, assembly_line="6")),
            warehouse,
            LoadOptions(lines=(1, 9)),
        ).facts_loaded
        == 1
    )


def test_load_leaves_star_tables_unchanged_without_valid_records(warehouse, records):
    versions_before = get_table_versions(warehouse)
    result = load_records(
        records(
            make_raw_record(1, torque_value="-1"),
            make_raw_record(2, 2, engine_id="abc"),
        ),
        warehouse,
    )
    assert (result.facts_loaded, get_table_versions(warehouse)) == (0, versions_before)


@pytest.mark.parametrize(
    "last_step",
    [loading.FILES_CHECKED, loading.DIMENSIONS_WRITTEN, loading.FACTS_WRITTEN],
)
def test_load_can_be_retried_after_failure_at_any_step(warehouse, records, last_step):
    def inject_failure(step: str) -> None:
        if step == last_step:
            raise InterruptedError

    raw_df = records(make_raw_record(1), {**make_raw_record(1), "source_row": 2})
    idempotency_key = IdempotencyKey("monday")
    with pytest.raises(InterruptedError):
        load_records(
            raw_df,
            warehouse,
            LoadOptions(mark=idempotency_key, on_progress=inject_failure),
        )
    assert warehouse.read(FACT_PRODUCTION).count() == (
        2 if last_step == loading.FACTS_WRITTEN else 0
    )
    assert not has_orphans(warehouse)
    load_records(raw_df, warehouse, LoadOptions(mark=idempotency_key))
    assert collect_sorted_values(warehouse.read(FACT_PRODUCTION), "production_id") == [
        1,
        2,
    ]
    assert [warehouse.read(spec).count() for spec in (*DIMENSIONS, LOAD_REPORT)] == [
        1,
        1,
        1,
        1,
    ]


def test_rerunning_completed_load_returns_original_report_without_reloading(
    warehouse, records
):
    options = LoadOptions(mark=IdempotencyKey("monday"))
    load_records(records(make_raw_record(1)), warehouse, options)
    versions_before = get_table_versions(warehouse)
    rerun_result = load_records(
        records(make_raw_record(1), make_raw_record(2)), warehouse, options
    )
    assert (
        rerun_result.facts_loaded,
        rerun_result.files.count(),
        get_table_versions(warehouse),
    ) == (1, 1, versions_before)


def test_corrected_file_with_same_name_is_reported_as_loaded(warehouse, records):
    options = LoadOptions(mark=IdempotencyKey("monday"))
    assert (
        load_records(
            records(make_raw_record(1, assembly_line="6")), warehouse, options
        ).files_refused
        == 1
    )
    for _ in range(2):
        result = load_records(records(make_raw_record(1)), warehouse, options)
        assert (result.facts_loaded, collect_sorted_values(result.files, "status")) == (
            1,
            ["loaded"],
        )
    assert collect_sorted_rows(
        warehouse.read(LOAD_REPORT).select("status", "facts_loaded")
    ) == [("loaded", 1)]
    assert warehouse.read(FACT_PRODUCTION).count() == 1


def test_failed_final_validation_leaves_no_data_in_warehouse(
    warehouse, records, monkeypatch
):
    monkeypatch.setattr(screening, "drop_rules", list)
    with pytest.raises(ConstraintError, match="torque outside"):
        load_records(records(make_raw_record(1, torque_value="1001")), warehouse)
    assert not list(Path(warehouse.location).rglob("batch=*"))


def test_load_errors_list_missing_tables_and_columns(
    spark, warehouse, records, tmp_path
):
    with pytest.raises(MissingTablesError, match="fact_production"):
        load_records(
            records(make_raw_record(1)), Warehouse(spark, str(tmp_path / "elsewhere"))
        )
    records(make_raw_record(1)).drop("timestamp", "engine_id").write.parquet(
        str(tmp_path / "archive")
    )
    with pytest.raises(MissingColumnsError, match="engine_id, timestamp$"):
        run_load(spark, str(tmp_path / "archive"), warehouse.location, "parquet")


def test_builds_star_schema_without_warehouse(spark, records):
    cleaned_df = clean_records(
        records(
            make_raw_record(1, assembly_line="4"),
            make_raw_record(2, operator_id="7", torque_value=""),
        )
    )
    dates_df, machines_df, operators_df = build_required_dimensions(
        cleaned_df, make_df(spark, [(8, 1, None)], DIM_MACHINE.schema)
    )
    assert collect_sorted_rows(
        build_fact_rows(cleaned_df, machines_df).select(
            "machine_id", "operator_id", "date_id"
        )
    ) == [(9, 100, 20261102)]
    assert collect_sorted_rows(dates_df) == [tuple(day(date(2026, 11, 2)).values())]
    assert collect_sorted_rows(operators_df) == [(100, "Evening", "Junior")]


def test_strict_validation_reports_null_and_range_violations(spark):
    def validate(*rows):
        return check_facts(make_df(spark, list(rows), STAGED_FACTS), strict=True)

    assert validate(make_staged_fact(None)).first().passed
    with pytest.raises(ConstraintError, match="nulls in machine_id,downtime_minutes$"):
        validate(
            make_staged_fact(1, downtime_minutes=float("nan")),
            make_staged_fact(2, machine_id=None),
        )
    with pytest.raises(ConstraintError, match=r"torque outside \[0, 1000\] in 1 rows"):
        validate(make_staged_fact(1, torque_value=1000.004))


def test_raw_quarantine_preserves_original_text(warehouse, records):
    invalid_record = make_raw_record(2, torque_value=" 5e2", assembly_line="6.0 ")
    assert (
        quarantine_records(records(make_raw_record(1), invalid_record), warehouse) == 1
    )
    [quarantined_row] = collect_sorted_rows(warehouse.read(RAW_QUARANTINE))
    assert quarantined_row == (
        *map(str, invalid_record.values()),
        "bad_line",
        "assembly_line",
        "6.0 ",
    )


def test_staged_rows_are_loaded_or_quarantined_with_reason(spark, warehouse, tmp_path):
    staging_dir = write_tables(
        tmp_path / "annex",
        staged_facts=[
            make_staged_fact(None),
            make_staged_fact(7, machine_id=2),
            make_staged_fact(7, torque_value=1000.004),
        ],
        staged_dates=[
            day(date(2026, 3, 1)),
            day(date(2026, 3, 1)),
            day(date(2026, 3, 2), month=13),
        ],
        staged_machines=[(1, 1, None), (2, 6, "Annex")],
        staged_operators=[
            (1, 100, "Day", "Mid"),
            (2, 100, "Night", "Mid"),
            (3, 101, None, "Mid"),
        ],
    )
    result = load_staged(read_staged(spark, staging_dir), warehouse)
    assert (result.facts_loaded, result.rows_set_aside) == (1, 5)
    assert [warehouse.read(spec).count() for spec in STAR_TABLES] == [1, 1, 1, 1]
    quarantined_rows = collect_sorted_rows(warehouse.read(STAGED_QUARANTINE))
    assert [row[:2] for row in quarantined_rows] == [
        ("dim_date", "month:range"),
        ("dim_machine", "assembly_line:range"),
        ("dim_operator", "shift:not_null"),
        ("fact_production", "machine_id:foreign_key"),
        ("fact_production", "torque_value:range"),
    ]
    assert json.loads(quarantined_rows[-1][2]) == make_staged_fact(
        7, torque_value=1000.004
    )


@pytest.mark.parametrize("on_conflict, shift", [("keep", "Day"), ("update", "Night")])
def test_upsert_is_idempotent(spark, warehouse, on_conflict, shift):
    table = warehouse.table(DIM_OPERATOR)
    table.append(make_df(spark, [(100, "Day", "Mid")], DIM_OPERATOR.schema))
    incoming_df = make_df(
        spark, [(100, "Night", "Mid"), (101, "Day", "Mid")], DIM_OPERATOR.schema
    )
    for _ in range(2):
        dimensions.upsert(table, incoming_df, on_conflict)
        assert collect_sorted_rows(table.read()) == [
            (100, shift, "Mid"),
            (101, "Day", "Mid"),
        ]
    versions_before = get_table_versions(warehouse)
    dimensions.upsert(table, incoming_df.limit(0), on_conflict)
    assert get_table_versions(warehouse) == versions_before


@pytest.mark.parametrize("most_broadcast", [0, 100], ids=["shuffled", "broadcast"])
def test_deduplication_keeps_lowest_production_id(
    spark, warehouse, monkeypatch, most_broadcast
):
    monkeypatch.setattr(maintenance, "MOST_BROADCAST_KEYS", most_broadcast)
    duplicate_facts = [
        make_fact(production_id, engine_id=make_engine_id(1))
        for production_id in (5, 3, 9)
    ]
    unique_facts = [
        make_fact(4, engine_id=make_engine_id(1), torque_value=500.01),
        make_fact(6, engine_id=make_engine_id(1), date_id=20260401),
    ]
    warehouse.table(FACT_PRODUCTION).append(
        make_facts_df(spark, duplicate_facts + unique_facts)
    )
    assert [maintenance.remove_reloaded_facts(warehouse) for _ in range(2)] == [2, 0]
    assert collect_sorted_values(warehouse.read(FACT_PRODUCTION), "production_id") == [
        3,
        4,
        6,
    ]
    removed_df = warehouse.read(maintenance.REMOVED_FACTS)
    assert collect_sorted_rows(
        removed_df.select("production_id", "kept_production_id")
    ) == [(5, 3), (9, 3)]


def test_archiving_interrupted_after_each_write_avoids_data_loss_and_id_reuse(
    spark, warehouse, tmp_path, monkeypatch
):
    def publish_and_fail(table, content, publish=Table._publish):
        publish(table, content)
        raise InterruptedError

    fact_rows = [make_fact(1, date_id=20260302), make_fact(2), make_fact(3)]
    archive = Warehouse(spark, str(tmp_path / "archive"))
    anomaly_rows = [{"anomaly_id": row["production_id"], **row} for row in fact_rows]
    date_rows = [day(date(2026, 3, 1)), day(date(2026, 3, 2))]
    for spec, rows in {
        FACT_PRODUCTION: fact_rows,
        PRODUCTION_ANOMALIES: anomaly_rows,
        DIM_DATE: date_rows,
    }.items():
        warehouse.table(spec).append(make_df(spark, rows, spec.schema))
    monkeypatch.setattr(Table, "_publish", publish_and_fail)
    for _ in range(4):
        with pytest.raises(InterruptedError):
            archive_facts(spark, warehouse.location, archive.location, date(2026, 3, 2))
        ids_per_store = [
            [
                collect_sorted_values(store.read(spec), "production_id")
                for spec in (FACT_PRODUCTION, PRODUCTION_ANOMALIES)
            ]
            for store in (warehouse, archive)
        ]
        assert all(
            set(referenced_ids) <= set(fact_ids)
            for fact_ids, referenced_ids in ids_per_store
        )
    assert ids_per_store == [[[1], [1]], [[2, 3], [2, 3]]]
    assert (
        archive_facts(spark, warehouse.location, archive.location, date(2026, 3, 2))
        == 0
    )
    assert [
        warehouse.table(spec).next_key()
        for spec in (FACT_PRODUCTION, PRODUCTION_ANOMALIES)
    ] == [4, 4]
    with pytest.raises(ConstraintError, match="another place"):
        archive_facts(
            spark, warehouse.location, f"{warehouse.location}/", date(2027, 1, 1)
        )
