"""Access to a warehouse directory: the star schema, the anomaly log, and job-specific tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from linegauge.errors import ConstraintError, MissingTablesError
from linegauge.operators.star import Star, filter_date_range
from linegauge.schemas import (
    ANALYSED_TABLES,
    PRODUCTION_ANOMALIES,
    STAR_TABLES,
    TableSpec,
)
from linegauge.sources.inputs import table_location
from linegauge.sources.table import MONTHS_TOUCHED, Table


class Warehouse:
    """Stateless access to the tables under one location. Each call sees the latest writes."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def table(self, spec: TableSpec) -> Table:
        """Return the latest version of a table. A table that was never written reads as empty."""
        return Table(self.spark, f"{self.location}/{spec.name}", spec)

    def require(self, *specs: TableSpec) -> list[Table]:
        """Return the latest version of each table, or raise `MissingTablesError` listing all missing tables."""
        tables = [self.table(spec) for spec in specs]
        missing = [table.spec.name for table in tables if not table.exists]
        if missing:
            raise MissingTablesError(missing, f"The warehouse at {self.location}")
        return tables

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def initialize(self, *, clear_log: bool = False) -> "Warehouse":
        """Create or truncate the four star schema tables, and create the anomaly log if it is missing.

        An existing log is kept unless `clear_log` is set. Retained entries reference deleted
        facts, whose ids will be reused by later loads.
        """
        for spec in reversed(STAR_TABLES):
            self.table(spec).reset()
        anomaly_log = self.table(PRODUCTION_ANOMALIES)
        if clear_log or not anomaly_log.exists:
            anomaly_log.reset()
        return self

    def attach(
        self, folder: str, specs: tuple[TableSpec, ...] = STAR_TABLES
    ) -> "Warehouse":
        """Register historical data stored as `NAME.parquet` in `folder`, without copying it."""
        tables = [self.table(spec) for spec in specs]
        if non_empty := [table.spec.name for table in tables if table.has_files]:
            raise ConstraintError(
                f"History can only be attached to empty tables, and not to {', '.join(non_empty)}"
            )
        for table in tables:
            table.attach(table_location(folder, table.spec.name))
        return self

    def star(self, start: date | None = None, end: date | None = None) -> Star:
        """Return facts with the date and machine dimensions, optionally filtered to an inclusive date range.

        The range is converted to months and `date_id` bounds for partition and row group pruning.
        Facts are opened first and loads write them last, so they are never newer than the dimensions.
        """
        fact_table, date_table, machine_table = self.require(*ANALYSED_TABLES)
        dates_df = filter_date_range(date_table.read(), start, end)
        if start is None and end is None:
            facts_df = fact_table.read()
        else:
            months, min_date_id, max_date_id = dates_df.selectExpr(
                MONTHS_TOUCHED, "min(date_id)", "max(date_id)"
            ).first()
            facts_df = fact_table.read(months).filter(
                col("date_id").between(min_date_id, max_date_id)
            )
        return Star(facts_df, dates_df, machine_table.read())
