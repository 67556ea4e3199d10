"""Versioned Parquet tables with atomic writes.

Spark writes each batch to a new folder under `data/`. The batch becomes visible once the next
manifest under `versions/` references it. As a result, readers never see partial writes, previously
read DataFrames stay valid, and a table can be overwritten with a result derived from itself.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from linegauge.errors import ConcurrentWriteError
from linegauge.runtime import (
    Written,
    conform_to_schema,
    create_local_df,
    materialize,
    union_all,
    write_with_metrics,
)
from linegauge.schemas import BIGINT, STRING, TableSpec, extend_schema
from linegauge.sources import files

# Partition key (yyyyMM) for dated tables.
MONTH_ID = "coalesce(date_id div 100, 0)"
# Aggregate that collects the distinct month partitions. With one value per calendar month, it stays small.
MONTHS_TOUCHED = f"collect_set({MONTH_ID})"

# Tiered compaction: this many small batches in the same month and level are merged into one at the next level.
MERGED_AT_ONCE = 12
SMALL_BATCH_ROWS = 1_000_000


class IdempotencyKey(NamedTuple):
    """Identifies a write by writer and sequence number, making retries after a failure idempotent."""

    writer: str
    sequence: int = 0


@dataclass(frozen=True)
class _Content:
    """The manifest stored in a version file.

    `marks` maps each writer to its last committed sequence number. `small` maps each small
    folder to its compaction level, the number of times its rows have been compacted.
    """

    folders: list[str] = field(default_factory=list)
    attached: str | None = None
    max_key: int | None = None
    marks: dict[str, int] = field(default_factory=dict)
    small: dict[str, int] = field(default_factory=dict)

    @property
    def has_files(self) -> bool:
        return bool(self.folders or self.attached)

    def folders_of(self, months: Collection[int] | None) -> list[str]:
        suffixes = (
            "" if months is None else tuple(f"/month_id={month}" for month in months)
        )
        return [folder for folder in self.folders if folder.endswith(suffixes)]

    def without(self, folders: Collection[str]) -> "_Content":
        removed = set(folders)
        small_folders = {
            folder: level
            for folder, level in self.small.items()
            if folder not in removed
        }
        return replace(
            self,
            folders=[folder for folder in self.folders if folder not in removed],
            small=small_folders,
        )

    def including(
        self, folders: list[str], row_count: int, level: int = 0
    ) -> "_Content":
        small_folders = (
            dict.fromkeys(folders, level) if row_count < SMALL_BATCH_ROWS else {}
        )
        return replace(
            self, folders=self.folders + folders, small=self.small | small_folders
        )


class Table:
    """A table snapshot whose version advances only through its own writes.

    A write raises `ConcurrentWriteError` if another writer has committed since the snapshot, because
    keys and IDs derived from the stale version may already be in use.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.location = location.rstrip("/")
        self.spec = spec
        self.version, manifest_json = files.read_latest_log_entry(
            spark, f"{self.location}/versions"
        )
        self._content = _Content(**json.loads(manifest_json or "{}"))

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def has_files(self) -> bool:
        return self._content.has_files

    def has_seen(self, mark: IdempotencyKey | None) -> bool:
        return (
            mark is not None
            and self._content.marks.get(mark.writer, -1) >= mark.sequence
        )

    def read(self, months: Collection[int] | None = None) -> DataFrame:
        """Read all rows, or only the given month partitions of a dated table."""
        manifest, dfs = self._content, []
        if manifest.attached:
            df = self.spark.read.schema(self.spec.schema).parquet(manifest.attached)
            dfs.append(
                df if months is None else df.filter(expr(MONTH_ID).isin(*months))
            )
        if folders := manifest.folders_of(months):
            data_dir = f"{self.location}/data"
            schema = extend_schema(self.spec.schema, batch=STRING, month_id=BIGINT)
            reader = self.spark.read.schema(schema).option("basePath", data_dir)
            df = reader.parquet(*(f"{data_dir}/{folder}" for folder in folders))
            df = df if months is None else df.filter(col("month_id").isin(*months))
            dfs.append(df.drop("batch", "month_id"))
        return (
            union_all(dfs) if dfs else create_local_df(self.spark, [], self.spec.schema)
        )

    def max_key(self) -> int | None:
        """Return the key's high-water mark since the last reset, including deleted rows.

        Once computed, it is carried forward in the manifest to avoid further scans.
        """
        if self._content.max_key is None and self.has_files and self.spec.key:
            self._content = replace(
                self._content, max_key=self.read().agg(F.max(self.spec.key)).first()[0]
            )
        return self._content.max_key

    def next_key(self) -> int:
        return (self.max_key() or 0) + 1

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists:
            self.reset()

    def reset(self) -> None:
        """Truncate the table and clear its idempotency keys and key high-water mark."""
        self._publish(_Content())

    def attach(self, parquet_location: str) -> None:
        """Register existing Parquet files as the table's content without copying or modifying them."""
        files.require_input(self.spark, parquet_location)
        self._publish(
            _Content(attached=files.qualify_path(self.spark, parquet_location))
        )

    def stage(self, df: DataFrame, **metrics: str) -> Written:
        """Write a batch that is not visible to readers until it is committed."""
        batch_df = conform_to_schema(df, self.spec.schema)
        folder = files.OwnFolder(self.spark, f"{self.location}/data", "batch=")
        if self.spec.key:
            metrics["max_key"] = f"max({self.spec.key})"
        if not self.spec.dated:
            return write_with_metrics(batch_df, folder, metrics)
        batch_df = batch_df.withColumn("month_id", expr(MONTH_ID))
        sort_by = ["date_id", *self.spec.order]
        return write_with_metrics(
            batch_df,
            folder,
            {**metrics, "months": MONTHS_TOUCHED},
            ["month_id"],
            sort_by,
        )

    def commit(self, batch: Written, mark: IdempotencyKey | None = None) -> int:
        """Commit a staged batch as an append and return the number of rows added."""
        if self.has_seen(mark) or not batch.rows:
            batch.folder.remove()
            return 0
        self._add(self._content, batch, mark)
        self._merge_small_batches()
        return batch.rows

    def append(self, df: DataFrame, mark: IdempotencyKey | None = None) -> int:
        return 0 if self.has_seen(mark) else self.commit(self.stage(df), mark)

    def replace(self, df: DataFrame, mark: IdempotencyKey | None = None) -> int:
        return (
            0
            if self.has_seen(mark)
            else self._add(_Content(max_key=self.max_key()), self.stage(df), mark)
        )

    def rewrite(
        self,
        months: Collection[int] | None,
        transform: Callable[[DataFrame], DataFrame],
        mark: IdempotencyKey | None = None,
    ) -> int:
        """Overwrite the given month partitions with `transform(df)`, leaving other partitions untouched.

        Attached files are not partitioned by month, so if there are any, `transform` receives the whole table.
        """
        if months is None or self._content.attached or self.has_seen(mark):
            return self.replace(transform(self.read()), mark)
        base_manifest = replace(
            self._content.without(self._content.folders_of(months)),
            max_key=self.max_key(),
        )
        return self._add(base_manifest, self.stage(transform(self.read(months))), mark)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        mark: IdempotencyKey | None = None,
    ) -> None:
        """Rewrite the affected partitions with `merge_fn(existing_df, changes_df)`. No-op if there are no changes."""
        if self.has_seen(mark):
            return
        metrics = {"months": MONTHS_TOUCHED} if self.spec.dated else {}
        with materialize(changes_df, **metrics) as incoming:
            if incoming.rows:
                self.rewrite(
                    incoming.metrics.get("months"),
                    lambda existing_df: merge_fn(existing_df, incoming.frame),
                    mark,
                )

    def unused_folders(self) -> list[str]:
        """List data folders not referenced by this version: superseded, orphaned or still being written."""
        pattern = "batch=*/month_id=*" if self.spec.dated else "batch=*"
        folders = files.glob_paths(self.spark, f"{self.location}/data/{pattern}")
        referenced = set(self._content.folders)
        return [
            folder
            for folder in folders
            if folder[folder.rindex("batch=") :] not in referenced
        ]

    def _add(
        self, base_manifest: _Content, batch: Written, mark: IdempotencyKey | None
    ) -> int:
        name = batch.folder.name
        new_folders = (
            [f"{name}/month_id={month}" for month in batch.metrics["months"]]
            if self.spec.dated
            else [name]
        )
        keys = {base_manifest.max_key, batch.metrics.get("max_key")} - {None}
        max_key = (
            None
            if base_manifest.has_files and base_manifest.max_key is None
            else max(keys, default=None)
        )
        marks = {
            **self._content.marks,
            **({mark.writer: mark.sequence} if mark else {}),
        }
        self._publish(
            replace(
                base_manifest.including(new_folders, batch.rows),
                max_key=max_key,
                marks=marks,
            )
        )
        return batch.rows

    def _merge_small_batches(self) -> None:
        """Compact small batches, such as streaming appends, so the folder count grows only logarithmically."""
        compaction_groups: dict[tuple[str, int], list[str]] = {}
        for folder, level in self._content.small.items():
            compaction_groups.setdefault((folder.partition("/")[2], level), []).append(
                folder
            )
        for (partition, level), folders in compaction_groups.items():
            if len(folders) >= MERGED_AT_ONCE:
                data_dir = f"{self.location}/data"
                # Merge the file schemas to preserve any columns that this spec does not declare.
                df = self.spark.read.parquet(
                    *(f"{data_dir}/{folder}" for folder in folders), mergeSchema=True
                )
                compacted_folder = files.OwnFolder(self.spark, data_dir, "batch=")
                layout_args = ()
                if self.spec.dated:
                    df = df.withColumn("month_id", expr(MONTH_ID))
                    layout_args = ["month_id"], ["date_id", *self.spec.order]
                write_result = write_with_metrics(
                    df.coalesce(1), compacted_folder, {}, *layout_args
                )
                name = f"{compacted_folder.name}/{partition}".rstrip("/")
                self._publish(
                    self._content.without(folders).including(
                        [name], write_result.rows, level + 1
                    )
                )

    def _publish(self, manifest: _Content) -> None:
        manifest_json = json.dumps(asdict(manifest))
        if not files.commit_log_entry(
            self.spark, f"{self.location}/versions", self.version + 1, manifest_json
        ):
            raise ConcurrentWriteError(f"{self.location} was changed by another job")
        self.version, self._content = self.version + 1, manifest
