"""File utilities for any Hadoop-compatible file system (local, HDFS, object stores)."""

import bisect
import itertools
import re
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from linegauge.errors import MissingInputError


def _get_hadoop_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve(spark: SparkSession, location: str):
    path = _get_hadoop_class(spark, "Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _glob(spark: SparkSession, pattern: str):
    fs, path = _resolve(spark, pattern)
    return fs.globStatus(path) or []


def qualify_path(spark: SparkSession, location: str) -> str:
    fs, path = _resolve(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    return sorted(status.getPath().toString() for status in _glob(spark, pattern))


def require_input(spark: SparkSession, location: str) -> None:
    if not _glob(spark, location):
        raise MissingInputError(location)


def create_file_stream_reader(spark: SparkSession, folder: str) -> DataStreamReader:
    """Create a stream reader for files arriving in `folder`, including old files that Spark skips by default."""
    require_input(spark, folder)
    return spark.readStream.option("maxFileAge", "36500d")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"[][*?{}\\]", r"\\\g<0>", path)


def to_jvm_path_list(spark: SparkSession, paths: Sequence[str]) -> Sequence[str]:
    """Transfer reader paths to the JVM in bulk. Passing a Python list would cost one Py4J call per path."""
    java = spark._jvm.java
    return java.util.Collections.list(java.util.StringTokenizer("\0".join(paths), "\0"))


def get_input_files(df: DataFrame) -> list[str]:
    """Fetch `inputFiles` from the JVM in bulk and normalize the paths to match `_metadata.file_path`."""
    joined_paths = df.sparkSession._jvm.scala.collection.mutable.ArraySeq.make(
        df._jdf.inputFiles()
    ).mkString("\0")
    return [path.replace(":///", ":/", 1) for path in joined_paths.split("\0") if path]


def read_text(spark: SparkSession, location: str) -> str:
    fs, path = _resolve(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def move(spark: SparkSession, source: str, target: str) -> bool:
    """Rename a file or folder. Return False without making changes if `target` already exists."""
    fs, path = _resolve(spark, target)
    if fs.exists(path):
        return False
    fs.mkdirs(path.getParent())
    return fs.rename(_get_hadoop_class(spark, "Path")(source), path)


def copy_file(spark: SparkSession, source: str, target: str) -> None:
    """Copy `source` to the file `target`, overwriting it if it exists."""
    source_fs, source_path = _resolve(spark, source)
    fs, path = _resolve(spark, target)
    if fs.isDirectory(path):
        raise IsADirectoryError(f"{target} is a folder, not a file")
    _get_hadoop_class(spark, "FileUtil").copy(
        source_fs, source_path, fs, path, False, True, fs.getConf()
    )


def _log_entry_path(log_dir: str, version: int) -> str:
    return f"{log_dir}/{version:010d}.json"


def read_latest_log_entry(spark: SparkSession, log_dir: str) -> tuple[int, str | None]:
    """Return the version and text of the latest entry written by `commit_log_entry`, or `(0, None)` if none.

    Versions are contiguous from 1, so a binary search finds the latest without listing the entire log.
    """
    (fs, _), path_cls = _resolve(spark, log_dir), _get_hadoop_class(spark, "Path")

    def is_missing(version: int) -> bool:
        return not fs.exists(path_cls(_log_entry_path(log_dir, version)))

    upper_bound = next(2**power for power in itertools.count() if is_missing(2**power))
    version = (
        bisect.bisect_left(
            range(upper_bound), True, upper_bound // 2 + 1, key=is_missing
        )
        - 1
    )
    return version, (
        read_text(spark, _log_entry_path(log_dir, version)) if version else None
    )


def commit_log_entry(
    spark: SparkSession, log_dir: str, version: int, text: str
) -> bool:
    """Commit a log entry by writing a temporary file and renaming it. Return False if `version` already exists."""
    temp_location = f"{log_dir}/{uuid.uuid4().hex}.draft"
    fs, path = _resolve(spark, temp_location)
    stream = fs.create(path, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if move(spark, temp_location, _log_entry_path(log_dir, version)):
        return True
    fs.delete(path, False)
    return False


class OwnFolder:
    """A library-managed folder with a unique random name. The library never deletes any other folders."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent.rstrip('/')}/{self.name}"

    def remove(self) -> None:
        fs, path = _resolve(self._spark, self.path)
        fs.delete(path, True)

    def remove_at_exit(self) -> "OwnFolder":
        fs, path = _resolve(self._spark, self.path)
        fs.mkdirs(path)
        fs.deleteOnExit(path)
        return self
