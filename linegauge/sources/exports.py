"""Read and write CSV export files of any number and size, each with its own header.

Small files are read whole, like uploads. Large files are read line by line across many tasks, and
multiline records are reassembled afterwards. Both paths use the regex patterns in `uploads`, so
file size affects the query plan but never the parsed records.
"""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linegauge.functions.columns import alias_expressions
from linegauge.runtime import (
    broadcast_if_small,
    estimate_size_bytes,
    create_local_df,
    materialize,
)
from linegauge.schemas import RAW_FIELDS, STRING, struct_of
from linegauge.sources import files
from linegauge.sources.csv_output import CSV_DIALECT
from linegauge.sources.uploads import (
    CLOSING_LINE,
    INNER_LINE,
    OPENING_LINE,
    extract_fields,
    parse_upload_lines,
    with_header_layout,
)

MAX_UNSPLIT_BYTES = 8 * 2**20
_RECORDS_PER_PART = 1_000_000
_LISTING_TASKS_PER_CORE = 2
# Opening a file costs about as much as parsing this many bytes of CSV.
_OPEN_COST_BYTES = 16 * 2**10

# Optional lineage columns in an export that identify a record's source file and row position.
ORIGIN_FIELDS = ("file_id", "source_row")

_PATH = "_metadata.file_path AS upload_id"
_HAS_TEXT = r"record NOT IN ('', '\r')"
# Null for lines that leave the quote state unchanged, whether inside or outside a quoted field.
_QUOTING = rf"""if(contains(record, '"') AND record NOT RLIKE r'\A{INNER_LINE}\z',
    struct(record RLIKE r'\A{OPENING_LINE}\z' AS opens, record RLIKE r'\A{CLOSING_LINE}\z' AS closes), NULL)"""


def _find_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Return the `first` and `last` line numbers of each multiline record.

    Most records are resolved within their block. The per-file window only processes lines at block
    boundaries, ambiguous lines (which could either open or close a quoted field) and lines adjacent to those.
    """
    block_window = "OVER (PARTITION BY upload_id, block ORDER BY line)"
    file_window = "OVER (PARTITION BY upload_id ORDER BY line)"
    quote_lines_df = lines_df.filter("quoting IS NOT NULL").selectExpr(
        "upload_id", "block", "line", "quoting.*"
    )
    quote_lines_df = quote_lines_df.selectExpr(
        "*",
        f"lag(struct(line, opens, closes)) {block_window} AS before",
        f"lag(opens AND closes, 1, true) {block_window} AS follows_doubt",
        f"lead(opens AND closes, 1, true) {block_window} AS precedes_doubt",
    )
    resolved_df = quote_lines_df.filter(
        "closes AND before.opens AND NOT follows_doubt"
    ).select("upload_id", "before.line", "line")
    # An ambiguous line toggles the quote state. Any other line determines it outright.
    ambiguous_df = (
        quote_lines_df.filter("follows_doubt OR precedes_doubt OR opens AND closes")
        .selectExpr("*", f"count_if(opens AND closes) {file_window} AS turns")
        .selectExpr(
            "*",
            f"last(if(opens AND closes, NULL, int(opens) + turns), true) {file_window} AS certain",
        )
        .selectExpr(
            "*",
            f"lag(if((coalesce(certain, 0) + turns) % 2 = 1, line, NULL)) {file_window} AS open_since",
        )
        .filter("closes AND follows_doubt AND open_since IS NOT NULL")
    )
    return resolved_df.union(
        ambiguous_df.select("upload_id", "open_since", "line")
    ).toDF("upload_id", "first", "last")


def _read_large_file_lines(
    text_df: DataFrame, fields: Sequence[str], exit_stack: ExitStack
) -> DataFrame:
    """Parse large files, materializing their lines once so line numbers stay stable if an executor is lost."""
    raw_lines_df = text_df.selectExpr(
        _PATH, "_metadata.file_block_start AS block", "value AS record"
    )
    raw_lines_df = raw_lines_df.selectExpr(
        "*", "monotonically_increasing_id() AS row", f"{_HAS_TEXT} AS has_text"
    )
    materialized = materialize(
        raw_lines_df.selectExpr("*", f"{_QUOTING} AS quoting"),
        opened="bool_or(quoting.opens)",
    )
    lines_df = exit_stack.enter_context(materialized).frame

    def materialize_lookup(df: DataFrame) -> DataFrame:
        return broadcast_if_small(exit_stack.enter_context(materialize(df)).frame)

    block_aggs = alias_expressions(
        size="count(*)", first_row="min(row)", first_text="min(if(has_text, row, NULL))"
    )
    block_offsets_df = (
        lines_df.groupBy("upload_id", "block")
        .agg(*block_aggs)
        .selectExpr(
            "*",
            "sum(size) OVER (PARTITION BY upload_id ORDER BY block) - size - first_row AS shift",
        )
        .selectExpr(
            "upload_id",
            "block",
            "shift - min(first_text + shift) OVER (PARTITION BY upload_id) AS shift",
        )
    )
    records_df = lines_df.join(
        materialize_lookup(block_offsets_df), ["upload_id", "block"]
    ).selectExpr("*", "row + shift AS line")
    if materialized.metrics["opened"]:
        multiline_index_df = materialize_lookup(
            _find_multiline_records(records_df).selectExpr(
                "*", "explode(sequence(first, last)) AS line"
            )
        )
        concat_aggs = alias_expressions(
            record=r"array_join(sort_array(collect_list(struct(line, record))).record, '\n')"
        )
        multiline_df = (
            records_df.join(multiline_index_df, ["upload_id", "line"])
            .groupBy("upload_id", "first")
            .agg(*concat_aggs)
        )
        single_line_df = records_df.join(
            multiline_index_df, ["upload_id", "line"], "left_anti"
        )
        records_df = single_line_df.select("upload_id", "line", "record").union(
            multiline_df
        )
    records_df = records_df.filter(_HAS_TEXT).selectExpr(
        "upload_id", "line AS record_no", "record"
    )
    layouts_df = with_header_layout(
        records_df.filter("record_no = 0"), col("record"), fields
    ).drop("record_no", "record")
    parsable_df = records_df.join(materialize_lookup(layouts_df), "upload_id").filter(
        "record_no = 0 OR missing_columns = ''"
    )
    return extract_fields(parsable_df, fields)


def _create_small_files_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session tuned for reading many small files, leaving the caller's config unchanged.

    By default, Spark launches one listing task per path and assumes a 4 MB open cost per file when packing
    read partitions. It also caches each file listing on the driver, although a load only needs it once.
    """
    session = spark.newSession()
    conf_overrides = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": (
            _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
        "spark.sql.hive.filesourcePartitionFileCacheSize": 0,
    }
    for name, value in (
        spark.conf.getAll | conf_overrides
    ).items() - session.conf.getAll.items():
        session.conf.set(name, value)
    return session


@contextmanager
def read_export_lines(
    spark: SparkSession,
    locations: Sequence[str],
    fields: Sequence[str] = RAW_FIELDS,
    split_above: int = MAX_UNSPLIT_BYTES,
) -> Iterator[DataFrame]:
    """Read `locations` recursively and yield `parse_upload_lines` output, valid only inside the `with` block.

    `upload_id` is the file path, and `record_no` is increasing but may have gaps. Because Spark skips
    empty files, every file also gets a placeholder row containing only its path.
    """
    session = _create_small_files_session(spark)

    def read_text_files(**options) -> DataFrame:
        return session.read.text(
            files.to_jvm_path_list(spark, locations),
            recursiveFileLookup=True,
            **options,
        )

    whole_files_df = read_text_files(wholetext=True)
    is_large = col("_metadata.file_size") > split_above
    lines_df = parse_upload_lines(
        whole_files_df.filter(~is_large).selectExpr(_PATH, "value AS content"), fields
    )
    path_rows = [(path,) for path in files.get_input_files(whole_files_df)]
    with ExitStack() as exit_stack:
        # Files are pruned by size during scan planning, so this check does not list or read any files.
        if (
            estimate_size_bytes(whole_files_df) > split_above
            and whole_files_df.filter(is_large).rdd.getNumPartitions()
        ):
            lines_df = lines_df.unionByName(
                _read_large_file_lines(
                    read_text_files(lineSep="\n").filter(is_large), fields, exit_stack
                )
            )
        paths_df = create_local_df(
            spark, path_rows, struct_of(upload_id=STRING)
        ).coalesce(1)
        yield paths_df.unionByName(lines_df, allowMissingColumns=True)


def stream_exports(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Return a stream of the files arriving in `folder` or its subfolders, for use with `start_load`.

    Each micro-batch processes all pending files unless capped by `files_per_batch` or `bytes_per_batch`.
    """
    rate_limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    reader = files.create_file_stream_reader(
        _create_small_files_session(spark), folder
    ).option("recursiveFileLookup", True)
    stream_df = reader.options(
        **{name: limit for name, limit in rate_limits.items() if limit}
    ).text(folder)
    # Cross join with one zero-column row to bind the stream to the caller's session, so it appears in `spark.streams`.
    return spark.range(1, numPartitions=1).drop("id").crossJoin(stream_df)


def write_exports(raw_df: DataFrame, folder: str, *partition_by: str) -> None:
    """Re-export archived raw records as CSV to a new folder, partitioned by `partition_by` and `file_id`.

    Each export is a `file_id=N` folder of part files, so large exports can be written and read in
    parallel. The `source_row` column preserves record order.
    """
    raw_df.write.options(
        **CSV_DIALECT, maxRecordsPerFile=_RECORDS_PER_PART
    ).partitionBy(*partition_by, "file_id").csv(folder)
