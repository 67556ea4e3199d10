"""Test data builders and result comparison helpers."""

import math
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from linegauge import schemas
from linegauge.sources.inputs import INPUT_SCHEMAS

HEADER = ",".join(schemas.RAW_FIELDS)


def make_engine_id(number: int) -> str:
    return f"{abs(number) % 2**32:08x}-abcd-4ef0-8000-0123456789ab"


def make_raw_record(source_row: int, file_id: int = 1, **fields) -> dict:
    defaults = (
        make_engine_id(source_row),
        "1",
        "100",
        "500",
        "90",
        "300",
        "False",
        "0",
        "2026-11-02 08:00:00",
    )
    return {
        "source_row": source_row,
        "file_id": file_id,
        **dict(zip(schemas.RAW_FIELDS, defaults)),
        **fields,
    }


def csv_text(*records: dict, columns=schemas.RAW_FIELDS) -> str:
    lines = [
        columns,
        *([record.get(column) or "" for column in columns] for record in records),
    ]
    return "".join(",".join(line) + "\n" for line in lines)


def _make_readings(**fields) -> dict:
    return {**dict(zip(schemas.READINGS, (500.0, 90.0, 300.0, False, 0.0))), **fields}


def make_feed_record(arrival_seq: int, **fields) -> dict:
    keys = {
        "engine_id": make_engine_id(arrival_seq),
        "assembly_line": 1,
        "operator_id": 100,
    }
    return {
        "arrival_seq": arrival_seq,
        **keys,
        "timestamp": datetime(2026, 12, 21, 8),
        **_make_readings(**fields),
    }


def make_staged_fact(production_id: int | None, **fields) -> dict:
    dimension_keys = {"machine_id": 1, "operator_id": 100, "date_id": 20260301}
    return {
        "production_id": production_id,
        "engine_id": make_engine_id(production_id or 0),
        **dimension_keys,
        **_make_readings(**fields),
    }


def make_fact(production_id: int, **fields) -> dict:
    row = make_staged_fact(production_id, **fields)
    return {
        **row,
        **{measure: Decimal(f"{row[measure]:.2f}") for measure in schemas.MEASURES},
    }


def day(full_date: date, **fields) -> dict:
    values = (
        int(f"{full_date:%Y%m%d}"),
        full_date,
        full_date.day,
        full_date.month,
        full_date.year,
        full_date.isocalendar().week,
    )
    return {**dict(zip(schemas.DIM_DATE.columns, values)), **fields}


def _to_arrow_table(rows: list, schema) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, rows: list, schema) -> DataFrame:
    """Create a DataFrame from dicts or tuples, treating naive timestamps as UTC."""
    return spark.createDataFrame(_to_arrow_table(rows, schema) if rows else [], schema)


def make_facts_df(spark, rows: list) -> DataFrame:
    return make_df(spark, rows, schemas.FACT_PRODUCTION.schema)


def _strip_timezones(table: pa.Table) -> pa.Table:
    naive_fields = [
        f.with_type(pa.timestamp("us")) if pa.types.is_timestamp(f.type) else f
        for f in table.schema
    ]
    return table.cast(pa.schema(naive_fields))


def write_tables(folder: Path, **tables: list) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            _strip_timezones(_to_arrow_table(tables.get(name, []), schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def run_sql(folder: str, query: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(query))


def _sort_key(row: tuple) -> tuple:
    """Return a key that sorts by non-float values first, so floating-point error cannot change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _collect_as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return _strip_timezones(
        result.toArrow() if isinstance(result, DataFrame) else result
    )


def _collect_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in _collect_as_arrow(result).columns))
    )


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first, with timestamps in UTC."""
    return sorted(
        _collect_tuples(result),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_sorted_values(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df.select(column))]


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: pa.Table | list[tuple]
) -> None:
    """Assert that rows match in any order. If `expected` is an Arrow table, also compare column names and types."""
    actual_table = _collect_as_arrow(actual)
    if isinstance(expected, pa.Table):
        assert [(f.name, f.type) for f in actual_table.schema] == [
            (f.name, f.type) for f in expected.schema
        ]
        expected = _collect_tuples(expected)
    assert actual_table.num_rows == len(expected)
    for actual_row, expected_row in zip(
        sorted(_collect_tuples(actual_table), key=_sort_key),
        sorted(expected, key=_sort_key),
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
