"""Tests for reading and writing CSV. All files, including the malformed ones, are synthetic."""

import csv
import io
import random
from pathlib import Path

import pytest
from pyspark.sql.functions import spark_partition_id

from linegauge.errors import MissingColumnsError, MissingInputError
from linegauge.functions.parsing import MISSING_TOKENS
from linegauge.plans.loading import LOAD_REPORT, LoadOptions, run_load
from linegauge.queries import loads, records
from linegauge.queries.shared_sql import CLEANING_CTES, IS_UUID, overflow_check_sql
from linegauge.schemas import (
    CSV_FILES,
    FACT_PRODUCTION,
    MEASURES,
    RAW_FIELDS,
    STRING,
    struct_of,
)
from linegauge.sources.csv_output import (
    current_csv_folder,
    publish_csv_folder,
    read_csv,
)
from linegauge.sources.exports import read_export_lines
from linegauge.sources.uploads import parse_upload_records
from linegauge.streaming.loading import watch_folder
from tests.support import (
    HEADER,
    assert_same_rows,
    csv_text,
    make_engine_id,
    make_df,
    make_raw_record,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
    write_tables,
)


def read_exports(spark, folder: Path, split_above: int = 10**6) -> list:
    """Return records in file and line order, each with the partition ID of the task that parsed it."""
    with read_export_lines(spark, [str(folder)], split_above=split_above) as lines_df:
        rows = (
            lines_df.filter("record_no > 0")
            .selectExpr("*", "spark_partition_id() AS task")
            .collect()
        )
    return sorted(rows, key=lambda row: (row.upload_id, row.record_no))


def extract_raw_fields(*rows) -> list[tuple]:
    return [tuple(row[field] for field in RAW_FIELDS) for row in rows]


def read_uploads_in_python(folder: str) -> dict[int, tuple[list[str], list[dict]]]:
    """Map each upload ID to its header and records. Uploads missing a required column have no records."""
    uploads = {}
    for upload_id, content in collect_sorted_rows(
        run_sql(folder, "SELECT upload_id, content FROM csv_files")
    ):
        buffer = io.StringIO(content.removeprefix("\N{BYTE ORDER MARK}"), newline="")
        header, *rows = [row for row in csv.reader(buffer) if row] or [[]]
        row_dicts = [
            dict(reversed(list(zip(header, row))))
            for row in rows
            if set(RAW_FIELDS) <= set(header)
        ]
        parsed_rows = [
            {
                f: None if row.get(f, "") in MISSING_TOKENS else row[f]
                for f in RAW_FIELDS
            }
            for row in row_dicts
        ]
        uploads[upload_id] = header, parsed_rows
    return uploads


def test_upload_records_match_python_csv_reader(spark, any_folder):
    expected = [
        (upload_id, record_no, *fields.values())
        for upload_id, (_, rows) in read_uploads_in_python(any_folder).items()
        for record_no, fields in enumerate(rows, 1)
    ]
    assert_same_rows(records.csv_scan(spark, any_folder), expected)


def test_header_validation_matches_python_csv_reader(spark, any_folder):
    expected = [
        (
            upload_id,
            len(header),
            ",".join(sorted(set(RAW_FIELDS) - set(header))),
            set(RAW_FIELDS) <= set(header),
        )
        for upload_id, (header, _) in read_uploads_in_python(any_folder).items()
    ]
    assert_same_rows(records.required_columns(spark, any_folder), expected)


def test_reports_load_status_and_counts_for_every_upload(spark, any_folder, tmp_path):
    uploads = read_uploads_in_python(any_folder)
    raw_records = [
        make_raw_record(0, upload_id, **fields)
        for upload_id, (_, rows) in uploads.items()
        for fields in rows
    ]
    violation_sql = f"assembly_line NOT BETWEEN 1 AND 5 OR NOT {IS_UUID} OR {' OR '.join(map(overflow_check_sql, MEASURES))}"
    outcome_sql = f"if(fate = 'kept' AND ({violation_sql}), 'rule', fate)"
    file_outcomes_sql = f"WITH {CLEANING_CTES} SELECT file_id, list({outcome_sql}) FROM judged GROUP BY file_id"
    outcomes_by_file = dict(
        collect_sorted_rows(
            run_sql(
                write_tables(tmp_path, raw_production=raw_records), file_outcomes_sql
            )
        )
    )
    expected = []
    for upload_id, (header, rows) in uploads.items():
        bad_torque_count, missing_count, violation_count, valid_count = map(
            outcomes_by_file.get(upload_id, []).count,
            ("torque", "missing", "rule", "kept"),
        )
        if set(RAW_FIELDS) <= set(header):
            status, loaded_count = (
                ("refused", 0) if violation_count else ("loaded", valid_count)
            )
            expected.append(
                (
                    upload_id,
                    status,
                    len(rows),
                    bad_torque_count,
                    missing_count,
                    violation_count,
                    loaded_count,
                )
            )
        else:
            expected.append((upload_id, "missing_columns", None, None, None, None, 0))
    assert_same_rows(loads.etl_csv_files(spark, any_folder), expected)


def test_long_field_with_escaped_quotes_is_not_truncated(spark, tmp_path):
    long_value = 'a"b,\n' * 50_000
    content = csv_text(
        make_raw_record(
            1, temperature_celsius='"' + long_value.replace('"', '""') + '"'
        ),
        make_raw_record(2),
    )
    parsed_df = records.csv_scan(
        spark, write_tables(tmp_path, csv_files=[(1, "dump.csv", content)])
    )
    assert collect_sorted_values(parsed_df, "temperature_celsius") == ["90", long_value]


def test_large_upload_is_distributed_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    upload_rows = [
        (1, "large.csv", csv_text(*map(make_raw_record, range(400)))),
        (2, "small.csv", csv_text(make_raw_record(1))),
    ]
    uploads_df = make_df(spark, upload_rows, CSV_FILES)
    repartitioned_df = parse_upload_records(uploads_df, spread_above=1000)
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(
        parse_upload_records(uploads_df)
    )
    assert (
        max(
            collect_sorted_values(
                repartitioned_df.groupBy(spark_partition_id()).count(), "count"
            )
        )
        < 150
    )


def test_export_columns_are_resolved_by_name(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        csv_text(make_raw_record(1, note='"x\ny"'), columns=("note", *RAW_FIELDS[::-1]))
    )
    assert extract_raw_fields(*read_exports(spark, tmp_path)) == extract_raw_fields(
        make_raw_record(1)
    )


@pytest.mark.parametrize("split_above", [0, 10**6], ids=["split", "whole"])
@pytest.mark.parametrize(
    "text",
    [
        "\N{BYTE ORDER MARK}" + csv_text(make_raw_record(1)).replace("\n", "\r\n"),
        "\n" + csv_text(make_raw_record(1)).replace("\n", "\n\n"),
        csv_text(
            make_raw_record(1, note="x"), columns=("", *RAW_FIELDS, "note", "note")
        ),
    ],
    ids=["spreadsheet", "blank lines", "odd extra columns"],
)
def test_reads_exports_from_other_tools(spark, tmp_path, text, split_above):
    (tmp_path / "[a] b.csv").write_bytes(text.encode())
    assert extract_raw_fields(
        *read_exports(spark, tmp_path, split_above)
    ) == extract_raw_fields(make_raw_record(1))


def test_load_errors_identify_missing_paths_and_columns(spark, warehouse, tmp_path):
    with pytest.raises(MissingInputError, match="nowhere"):
        run_load(spark, str(tmp_path / "nowhere"), warehouse.location)
    (tmp_path / "a.csv").write_text(csv_text(make_raw_record(1)))
    (tmp_path / "b.csv").write_text(
        HEADER.replace("timestamp", "time").replace("engine_id", "Engine_ID")
    )
    with pytest.raises(
        MissingColumnsError, match="b.csv lacks required columns: engine_id, timestamp$"
    ):
        run_load(spark, str(tmp_path / "*.csv"), warehouse.location)
    assert not list(Path(warehouse.location).rglob("*.parquet"))


@pytest.mark.parametrize("split_above", [0, 10**6], ids=["split", "whole"])
@pytest.mark.parametrize("extra", [(), ("",)])
def test_column_order_is_resolved_per_export(spark, tmp_path, extra, split_above):
    (tmp_path / "a.csv").write_text(csv_text(make_raw_record(1)))
    (tmp_path / "b.csv").write_text(
        csv_text(make_raw_record(2), columns=extra + RAW_FIELDS[::-1])
    )
    assert extract_raw_fields(
        *read_exports(spark, tmp_path, split_above)
    ) == extract_raw_fields(make_raw_record(1), make_raw_record(2))


@pytest.mark.parametrize(
    "note", ['"a,""b"', '"a\nb"', '"\n"', '5" bolt', '"never closed']
)
def test_large_export_is_split_regardless_of_quoting(spark, setting, tmp_path, note):
    setting("spark.sql.files.maxPartitionBytes", 4096)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    raw_records = [
        make_raw_record(i, operator_id=str(i), note=note) for i in range(500)
    ]
    (tmp_path / "large.csv").write_text(
        csv_text(*raw_records, columns=(*RAW_FIELDS, "note"))
    )
    (tmp_path / "small.csv").write_text(
        csv_text(
            make_raw_record(1, operator_id="500", note='"\n"'),
            columns=(*RAW_FIELDS, "note"),
        )
    )
    actual = read_exports(spark, tmp_path, split_above=1000)
    assert [int(row.operator_id) for row in actual] == list(range(501))
    assert len({row.task for row in actual[:500]}) > 1


def test_small_exports_are_packed_into_few_partitions(spark, tmp_path):
    for i in range(400):
        (tmp_path / f"{i:03}.csv").write_text(csv_text(make_raw_record(i)))
    actual = read_exports(spark, tmp_path)
    assert [row.engine_id for row in actual] == [make_engine_id(i) for i in range(400)]
    assert (
        1
        < len({row.task for row in actual})
        <= spark.sparkContext.defaultParallelism + 1
    )


def test_split_and_whole_file_reads_match_on_malformed_csv(spark, setting, tmp_path):
    setting("spark.sql.files.maxPartitionBytes", 700)
    rng = random.Random(6)
    tokens = ['"', '""', ",", "\n", "\r\n", "\r", "x", ',"', '",']
    for i in range(6):
        random_tokens = rng.choices(tokens, [i, 1, 2, 5, 1, 1, 3, 2, 2], k=2000)
        (tmp_path / f"{i}.csv").write_bytes(
            ("\n" * 200 * i + HEADER + "\n" + "".join(random_tokens)).encode()
        )
    split_rows, whole_file_rows = (
        extract_raw_fields(*read_exports(spark, tmp_path, split_above))
        for split_above in (0, 10**6)
    )
    assert split_rows == whole_file_rows and any(
        "\n" in (row[0] or "") for row in whole_file_rows
    )


@pytest.mark.parametrize("split_above", [0, 10**6], ids=["split", "whole"])
@pytest.mark.parametrize("way", ["csv", "uploads", "stream"])
def test_every_load_mode_accounts_for_all_records_and_files(
    spark, warehouse, tmp_path, way, split_above
):
    input_dir = tmp_path / "in box"
    options = LoadOptions(split_above=split_above)
    input_dir.mkdir()
    mixed_newlines_csv = (
        csv_text(*map(make_raw_record, range(10)))
        .replace("\n", "\r\n")
        .replace("\r\n", "\n", 4)
    )
    unclosed_quote_csv = csv_text(
        make_raw_record(10),
        make_raw_record(11, torque_value='"500'),
        *(make_raw_record(i, defect_flag='"True"') for i in range(12, 110)),
    )
    reordered_csv = csv_text(
        make_raw_record(110, note="x"), columns=("note", *RAW_FIELDS[::-1])
    )
    for name, text in {
        "a": mixed_newlines_csv,
        "b": unclosed_quote_csv,
        "c [1] 100%": reordered_csv,
        "d +": "",
    }.items():
        (input_dir / f"{name}.csv").write_bytes(text.encode())
    if way == "stream":
        watch_folder(
            spark, str(input_dir), warehouse.location, options
        ).awaitTermination()
    else:
        run_load(spark, str(input_dir), warehouse.location, way, options)
    assert collect_sorted_values(warehouse.read(FACT_PRODUCTION), "engine_id") == [
        make_engine_id(i) for i in range(111) if i != 11
    ]
    report_df = warehouse.read(LOAD_REPORT).select(
        "file_id", "status", "records_read", "facts_loaded"
    )
    expected = [
        ("loaded", 10, 10),
        ("loaded", 100, 99),
        ("loaded", 1, 1),
        ("missing_columns", None, 0),
    ]
    assert [row[1:] for row in collect_sorted_rows(report_df)] == expected


def test_publish_replaces_previous_csv_folder(spark, tmp_path):
    schema = struct_of(number=STRING, text=STRING)
    location = str(tmp_path)
    unrelated_file = Path(location, "notes.txt")
    unrelated_file.write_text("not ours")
    texts = [' a,"b" ', "line\nbreak\r\nand\rmore", "back\\slash\\", "#", "点検", None]
    publish_csv_folder(make_df(spark, [("0", "old")], schema), location)
    folder = publish_csv_folder(
        make_df(spark, [(str(i), text) for i, text in enumerate(texts)], schema),
        location,
    )
    assert current_csv_folder(spark, location) == folder
    assert [
        text for _, text in collect_sorted_rows(read_csv(spark, folder, schema))
    ] == texts
    assert unrelated_file.exists()
