"""CSV output for users and downstream systems: single files for small reports, part files for large tables."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from linegauge.errors import ConcurrentWriteError, MissingInputError
from linegauge.runtime import create_scratch_folder
from linegauge.sources import files

# RFC 4180 with a header: quotes are escaped by doubling, and backslashes and spaces are literal.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {**CSV_DIALECT, "lineSep": "\n", "emptyValue": ""}


def read_csv(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read CSV written by this module, failing on any header or value that does not match `schema`."""
    options = {
        **_WRITE_OPTIONS,
        "multiLine": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(location)


def write_csv_file(report_df: DataFrame, location: str, order_by: str) -> None:
    """Write a report as a single CSV file, overwriting any existing one. Sorts by `order_by`, then drops it."""
    spark = report_df.sparkSession
    temp_folder = create_scratch_folder(spark, "report")
    sorted_df = report_df.repartition(1).sortWithinPartitions(order_by).drop(order_by)
    try:
        sorted_df.write.options(**_WRITE_OPTIONS).csv(temp_folder.path)
        [part_file] = files.glob_paths(spark, f"{temp_folder.path}/part-*")
        files.copy_file(spark, part_file, location)
    finally:
        temp_folder.remove()


def publish_csv_folder(df: DataFrame, location: str) -> str:
    """Write part files to a new folder under `location`, commit it as the current version, and return its path.

    Part files follow the DataFrame's partition order. The commit happens only after the write completes,
    and the previous version stays on disk for in-flight readers.
    """
    spark = df.sparkSession
    log_dir = f"{location}/_editions"
    version, _ = files.read_latest_log_entry(spark, log_dir)
    output_folder = files.OwnFolder(spark, location, f"{version + 1:06d}-")
    df.write.options(**_WRITE_OPTIONS).csv(output_folder.path)
    if not files.commit_log_entry(
        spark, log_dir, version + 1, json.dumps({"folder": output_folder.name})
    ):
        output_folder.remove()
        raise ConcurrentWriteError(f"{location} was changed by another job")
    return output_folder.path


def current_csv_folder(spark: SparkSession, location: str) -> str:
    """Return the path of the latest folder published under `location`."""
    _, log_entry = files.read_latest_log_entry(spark, f"{location}/_editions")
    if log_entry is None:
        raise MissingInputError(location)
    return f"{location.rstrip('/')}/{json.loads(log_entry)['folder']}"
