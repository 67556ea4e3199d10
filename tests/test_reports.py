"""Tests for the quality report, dashboard and CLI."""

import csv
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest

from linegauge.cli import main
from linegauge.plans.dashboard import DASHBOARD_METRICS, build_dashboard
from linegauge.plans.quality import run_quality
from linegauge.plans.summaries import KPI_CUBE
from linegauge.schemas import FACT_PRODUCTION, PRODUCTION_ANOMALIES
from linegauge.sources.warehouse import Warehouse
from tests.support import (
    csv_text,
    day,
    make_fact,
    make_df,
    make_raw_record,
    collect_sorted_rows,
    collect_sorted_values,
    write_tables,
)


@pytest.fixture
def plant(spark, tmp_path):
    """Return a warehouse with three machines on two assembly lines and facts in March, April and May."""
    fact_rows = [
        make_fact(1, machine_id=1, torque_value=490, downtime_minutes=10),
        make_fact(
            2,
            machine_id=2,
            torque_value=540,
            downtime_minutes=10,
            defect_flag=True,
            date_id=20260401,
        ),
        make_fact(
            3, machine_id=10, torque_value=470, downtime_minutes=10, date_id=20260501
        ),
        make_fact(4, machine_id=10, torque_value=470, date_id=20260501),
    ]
    tables_dir = write_tables(
        tmp_path / "tables",
        fact_production=fact_rows,
        dim_date=[day(date(2026, month, 1)) for month in (3, 4, 5, 6)],
        dim_machine=[(1, 1, "A"), (2, 2, None), (10, 1, "A")],
        dim_operator=[(100, "Day", "Mid")],
    )
    return Warehouse(spark, str(tmp_path / "plant")).attach(tables_dir)


def test_report_overwrites_previous_output_with_single_ordered_file(
    spark, plant, tmp_path
):
    report_path = tmp_path / "report.csv"
    report_path.write_text("an earlier and much longer report\n" * 500)
    run_quality(spark, plant.location, str(report_path), threshold=1.2)
    header, *rows = csv.reader(report_path.read_text().splitlines())
    assert header == ["scope", "entity", "metric", "value"]
    assert rows[0] == [
        "column_missingness",
        "machine_description",
        "missing_pct",
        "25.0",
    ]
    assert rows[12:14] == [
        ["assembly_line_defect_rate", "line_2", "defect_rate_pct", "100.0"],
        ["assembly_line_volume", "line_2", "record_count", "1"],
    ]
    by_torque = ["machine_2", "machine_1", "machine_10"]
    by_drift = ["machine_2", "machine_10", "machine_1"]
    assert (
        [row[1] for row in rows[16::2]]
        == [row[1] for row in rows[17::2]]
        == by_torque + by_drift
    )
    assert [row[3] for row in rows if row[2] == "is_drift"] == [
        "True",
        "False",
        "False",
    ]


def test_report_rejects_directory_as_output_path(spark, plant, tmp_path):
    with pytest.raises(IsADirectoryError):
        run_quality(spark, plant.location, str(tmp_path))


@pytest.mark.parametrize(
    "filters, units",
    [
        ({}, [4]),
        ({"line": -1, "start": date(2026, 4, 1)}, [3]),
        ({"end": date(2026, 4, 1)}, [2]),
        ({"line": 2}, [1]),
        ({"line": 3}, []),
        ({"start": date(2026, 5, 1), "end": date(2026, 4, 1)}, []),
    ],
)
def test_dashboard_filters_apply_to_panels_but_not_filter_options(
    spark, plant, filters, units
):
    dashboard = build_dashboard(spark, plant.location, **filters)
    assert collect_sorted_values(dashboard.headline, "total_units") == units
    assert sum(collect_sorted_values(dashboard.cycle_histogram, "units")) == sum(units)
    assert collect_sorted_rows(
        dashboard.options.select("line_label", "min_date", "max_date")
    ) == [
        (label, date(2026, 3, 1), date(2026, 5, 1))
        for label in ("All lines", "Line 1", "Line 2")
    ]


def test_top_downtime_breaks_ties_by_lowest_machine_id(spark, plant):
    assert collect_sorted_values(
        build_dashboard(spark, plant.location, top=1).top_downtime, "machine_id"
    ) == [1]


def test_cli_end_to_end(spark, tmp_path, capsys):
    location, input_path, report_path = (
        str(tmp_path / name) for name in ("warehouse", "export.csv", "report.csv")
    )
    records = [make_raw_record(i, torque_value=str(500 + i % 7)) for i in range(40)]
    Path(input_path).write_text(
        csv_text(
            *records,
            records[0],
            make_raw_record(99, torque_value="900", timestamp="2026-10-01"),
        )
    )
    warehouse = Warehouse(spark, location)

    assert (
        main(["init", location])
        == main(["run", location, input_path, report_path, "--run-id", "monday"])
        == 0
    )
    assert main(["load", location, input_path, "--run-id", "monday"]) == 0
    assert warehouse.read(FACT_PRODUCTION).count() == 42
    assert (42, "both") in collect_sorted_rows(
        warehouse.read(PRODUCTION_ANOMALIES).select("production_id", "anomaly_type")
    )
    assert "machine_volume,machine_1,record_count,42\n" in Path(report_path).read_text()
    assert (
        len(set(collect_sorted_values(warehouse.read(DASHBOARD_METRICS), "panel"))) == 5
    )

    assert (
        main(["repair", location])
        == main(["compact", location, "--month", "202611"])
        == 0
    )
    assert main(["summarize", location]) == main(["summarize", location]) == 0
    assert collect_sorted_values(
        warehouse.read(KPI_CUBE).filter("period = 'all'"), "units"
    ) == [41, 41]
    assert main(["dashboard", location, "--start", "2026-11-01"]) == 0
    assert "Assembly Line 1" in capsys.readouterr().out
    assert main(["export", location, str(tmp_path / "star")]) == 0
    [part_file] = Path(capsys.readouterr().out.strip()).glob("part-*.csv")
    assert [
        row["production_id"]
        for row in csv.DictReader(part_file.read_text().splitlines())
    ][:3] == ["42", "1", "2"]


def test_audit_reports_each_constraint_violation_in_anomaly_table(spark, plant, caplog):
    def make_anomaly(anomaly_id: int, production_id: int, **overrides) -> dict:
        labels = {
            "zscore_anomaly": True,
            "iforest_anomaly": False,
            "anomaly_type": "zscore",
        }
        context = {
            "assembly_line": 1,
            "full_date": date(2026, 3, 1),
            "detected_at": datetime(2026, 3, 2),
        }
        return {
            "anomaly_id": anomaly_id,
            **make_fact(production_id),
            **labels,
            **context,
            **overrides,
        }

    plant.table(PRODUCTION_ANOMALIES).append(
        make_df(spark, [make_anomaly(1, 1)], PRODUCTION_ANOMALIES.schema)
    )
    assert main(["audit", plant.location]) == 0
    invalid_rows = [
        make_anomaly(1, 2),
        make_anomaly(2, 77),
        make_anomaly(3, 1, engine_id="abc"),
        make_anomaly(4, 1, detected_at=None),
    ]
    invalid_rows.append(make_anomaly(5, 1, anomaly_type="x" * 33))
    plant.table(PRODUCTION_ANOMALIES).append(
        make_df(spark, invalid_rows, PRODUCTION_ANOMALIES.schema)
    )
    assert main(["audit", plant.location]) == 1
    assert caplog.messages[-1].split("; ") == [
        "production_anomalies.detected_at breaks not_null in 1 rows",
        "production_anomalies.engine_id breaks uuid in 1 rows",
        "production_anomalies.anomaly_type breaks length in 1 rows",
        "production_anomalies.anomaly_id breaks primary_key in 2 rows",
        "production_anomalies.production_id breaks foreign_key in 1 rows",
    ]


def test_cli_prints_all_dates_and_rejected_files_without_truncation(
    warehouse, tmp_path, capsys
):
    dates = [str(date(2025, 1, 1) + timedelta(offset)) for offset in range(411)]
    (tmp_path / "days.csv").write_text(
        csv_text(*(make_raw_record(1, timestamp=date_str) for date_str in dates))
    )
    for i in range(405):
        (tmp_path / f"{i}.csv").write_text(
            csv_text(make_raw_record(1, assembly_line="6"))
        )
    assert main(["load", warehouse.location, str(tmp_path / "*.csv")]) == 0
    assert capsys.readouterr().out.count("\trefused\t") == 405
    assert main(["dashboard", warehouse.location]) == 0
    trend_output = capsys.readouterr().out.split("torque_trend\n")[1].split("\n\n")[0]
    assert [line.split("\t")[0] for line in trend_output.splitlines()] == [
        "full_date",
        *dates,
    ]


def test_failed_stage_skips_downstream_stages(plant, tmp_path):
    assert (
        main(
            [
                "run",
                plant.location,
                str(tmp_path / "absent.csv"),
                str(tmp_path / "report.csv"),
            ]
        )
        == 1
    )
    assert (
        not (tmp_path / "report.csv").exists()
        and not plant.table(DASHBOARD_METRICS).exists
    )
