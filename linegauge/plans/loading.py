"""Load raw records into the star schema.

Text is parsed once, materialised in the shared directory and aggregated in a single scan. File
validation, fact checks and dimension rows are all derived from those aggregates before anything
is written. Dimensions are committed first and the facts last, atomically, so an interrupted load
can safely be rerun.
"""

import logging
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from linegauge.errors import MissingColumnsError
from linegauge.functions.columns import alias_expressions
from linegauge.operators import screening, star
from linegauge.operators.constraints import LINE_RANGE, require_checks_passed
from linegauge.operators.merging import filter_new_rows
from linegauge.operators.ordering import with_row_number
from linegauge.runtime import Written, materialize, run_concurrently
from linegauge.schemas import (
    BIGINT,
    RAW_FIELDS,
    STAR_TABLES,
    STRING,
    TableSpec,
    struct_of,
)
from linegauge.sources.exports import (
    MAX_UNSPLIT_BYTES,
    ORIGIN_FIELDS,
    read_export_lines,
)
from linegauge.sources.files import require_input
from linegauge.sources.inputs import read_raw_archive
from linegauge.sources.table import IdempotencyKey, Table
from linegauge.sources.uploads import parse_upload_lines
from linegauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_COUNT_COLUMNS = (
    "records_read",
    "dropped_torque",
    "dropped_missing",
    "rule_breaks",
    "facts_loaded",
)
LOAD_REPORT = TableSpec(
    "load_report",
    struct_of(
        load_id=STRING,
        file_id=STRING,
        status=STRING,
        **dict.fromkeys(_COUNT_COLUMNS, BIGINT),
        missing_columns=STRING,
    ),
)
_REPORT_AGGREGATES = {
    "files_refused": f"count_if(status != '{screening.LOADED}')",
    **{name: f"coalesce(sum({name}), 0)" for name in _COUNT_COLUMNS},
}
_CHECK_AGGREGATES = {
    name: f"{agg_func}(if(reason IS NULL, {name}, NULL))"
    for name, agg_func in {
        "null_columns": "max",
        "rows_with_null": "sum",
        "torque_out_of_range": "sum",
    }.items()
}
_FIRST_INCOMPLETE_FILE = "min(if(header_fields > 0 AND missing_columns != '', array(file_id, missing_columns), NULL))"

# Progress events passed to `on_progress`, in order.
FILES_CHECKED = "files checked"
DIMENSIONS_WRITTEN = "dimensions written"
FACTS_WRITTEN = "facts written"


@dataclass(frozen=True)
class LoadOptions:
    """Configuration for a load.

    `lines` is the inclusive range of accepted lines, and `time_formats` are accepted in addition to ISO 8601.
    Reloading the same records appends duplicates unless both loads use the same idempotency key (`mark`).
    CSV files larger than `split_above` bytes are split across tasks.
    """

    lines: tuple[int, int] = LINE_RANGE
    mark: IdempotencyKey | None = None
    time_formats: tuple[str, ...] = ()
    on_progress: Callable[[str], None] = log.info
    split_above: int = MAX_UNSPLIT_BYTES


@dataclass(frozen=True)
class LoadResult:
    """The result of a load. `files` holds its rows of the load report, and the counts are their totals."""

    files: DataFrame
    files_refused: int
    records_read: int
    dropped_torque: int
    dropped_missing: int
    rule_breaks: int
    facts_loaded: int


def run_load(
    spark: SparkSession,
    input_location: str,
    warehouse_location: str,
    input_format: str = "csv",
    options: LoadOptions = LoadOptions(),
) -> LoadResult:
    """Load `csv` exports, `uploads`, or a `parquet` archive of exports.

    Each CSV file is parsed using its own header. An export with missing columns fails the load
    with an error listing them, while an upload with missing columns is reported and the remaining
    files are still processed. Empty files are reported.
    """
    warehouse = Warehouse(spark, warehouse_location)
    require_input(spark, input_location)
    if input_format == "parquet":
        return load_records(read_raw_archive(spark, input_location), warehouse, options)
    if input_format == "uploads":
        return load_files([input_location], warehouse, options)
    if input_format != "csv":
        raise ValueError(f"Unknown input format: {input_format}")
    with read_export_lines(
        spark, [input_location], RAW_FIELDS + ORIGIN_FIELDS, options.split_above
    ) as csv_lines:
        return _load(
            screening.assign_lines_to_files(_validate_raw_records(csv_lines, options)),
            warehouse,
            options,
            strict=True,
        )


def load_records(
    raw: DataFrame, warehouse: Warehouse, options: LoadOptions = LoadOptions()
) -> LoadResult:
    """Load records with the nine raw string fields and a `file_id`. Fact ids are assigned in `source_row` order."""
    return _load(
        _validate_raw_records(raw, options).withColumn("missing_columns", lit("")),
        warehouse,
        options,
    )


def load_uploads(
    uploads: DataFrame, warehouse: Warehouse, options: LoadOptions = LoadOptions()
) -> LoadResult:
    """Load rows of (upload_id, content), each of which is a CSV file with its own header."""
    return _load(
        screening.assign_lines_to_files(
            _validate_raw_records(parse_upload_lines(uploads), options)
        ),
        warehouse,
        options,
    )


def load_files(
    locations: Sequence[str], warehouse: Warehouse, options: LoadOptions = LoadOptions()
) -> LoadResult:
    """Load the files at or under `locations`, with the same behaviour as `load_uploads`."""
    with read_export_lines(
        warehouse.spark, locations, split_above=options.split_above
    ) as csv_lines:
        return _load(
            screening.assign_lines_to_files(_validate_raw_records(csv_lines, options)),
            warehouse,
            options,
        )


def _validate_raw_records(raw: DataFrame, options: LoadOptions) -> DataFrame:
    return screening.validate_records(raw, options.lines, options.time_formats)


def _load(
    validated_df: DataFrame,
    warehouse: Warehouse,
    options: LoadOptions,
    strict: bool = False,
) -> LoadResult:
    *dimensions, facts = warehouse.require(*STAR_TABLES)
    report = warehouse.table(LOAD_REPORT)
    idempotency_key = options.mark
    load_id = (
        f"{idempotency_key.writer}/{idempotency_key.sequence}"
        if idempotency_key
        else uuid.uuid4().hex
    )
    if report.has_seen(idempotency_key) and facts.has_seen(idempotency_key):
        files = report.read().filter(col("load_id") == load_id).drop("load_id")
        previous_result = LoadResult(
            files,
            **files.agg(*alias_expressions(**_REPORT_AGGREGATES)).first().asDict(),
        )
        if previous_result.facts_loaded:
            log.warning("Load %s was finished earlier, and is not repeated", load_id)
            return previous_result

    metrics = {"incomplete": _FIRST_INCOMPLETE_FILE} if strict else {}
    records, _ = run_concurrently(
        warehouse.spark, lambda: materialize(validated_df, **metrics), facts.max_key
    )
    with records, materialize(
        screening.aggregate_record_counts(records.frame), **_CHECK_AGGREGATES
    ) as record_counts:
        if incomplete_file := records.metrics.get("incomplete"):
            raise MissingColumnsError(incomplete_file[1].split(","), incomplete_file[0])
        require_checks_passed(record_counts.metrics)
        outcomes = report.stage(
            screening.summarize_file_outcomes(record_counts.frame).withColumn(
                "load_id", lit(load_id)
            ),
            **_REPORT_AGGREGATES,
        )
        load_totals = {name: outcomes.metrics[name] for name in _REPORT_AGGREGATES}
        try:
            options.on_progress(FILES_CHECKED)
            if load_totals["facts_loaded"] and not facts.has_seen(idempotency_key):
                _write_star(
                    records, record_counts, outcomes, dimensions, facts, options
                )
        except BaseException:
            outcomes.folder.remove()
            raise
    if report.has_seen(idempotency_key):
        # A previous attempt with this load id loaded nothing, so replace its report rows.
        report.replace(
            report.read().filter(col("load_id") != load_id).unionByName(outcomes.frame)
        )
    else:
        report.commit(outcomes, idempotency_key)
    log.info("Load %s: %s", load_id, load_totals)
    return LoadResult(outcomes.frame.drop("load_id"), **load_totals)


def _write_star(
    records: Written,
    record_counts: Written,
    outcomes: Written,
    dimensions: list[Table],
    facts: Table,
    options: LoadOptions,
) -> None:
    files_refused = outcomes.metrics["files_refused"]
    fact_count = outcomes.metrics["facts_loaded"]
    cleaned_df, accepted_counts = (
        screening.filter_accepted(dataset.frame, outcomes.frame, files_refused)
        for dataset in (records, record_counts)
    )
    _, machines, _ = dimensions
    required_dim_rows = star.build_required_dimensions(accepted_counts, machines.read())
    new_dim_rows = [
        filter_new_rows(df, table.read(), table.spec.key)
        for table, df in zip(dimensions, required_dim_rows)
    ]
    numbered_df, *staged_writes = run_concurrently(
        facts.spark,
        lambda: with_row_number(
            cleaned_df, "production_id", ["source_row"], facts.next_key(), fact_count
        ),
        *(partial(table.stage, df) for table, df in zip(dimensions, new_dim_rows)),
    )
    for table, staged_write in zip(dimensions, staged_writes):
        table.commit(staged_write)
    options.on_progress(DIMENSIONS_WRITTEN)
    facts.append(
        star.build_fact_rows(numbered_df, machines.read()).withColumns(
            star.storage_format_columns()
        ),
        options.mark,
    )
    options.on_progress(FACTS_WRITTEN)
