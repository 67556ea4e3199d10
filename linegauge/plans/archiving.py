"""Move old facts and their anomaly log entries from the warehouse to an archive."""

from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, expr

from linegauge.errors import ConstraintError
from linegauge.runtime import broadcast_if_small
from linegauge.schemas import DIM_DATE, FACT_PRODUCTION, PRODUCTION_ANOMALIES
from linegauge.sources.files import qualify_path
from linegauge.sources.table import MONTHS_TOUCHED
from linegauge.sources.warehouse import Warehouse


def archive_facts(
    spark: SparkSession, warehouse_location: str, archive_location: str, cutoff: date
) -> int:
    """Archive facts whose date in `dim_date` is before the cutoff, and return the number moved.

    Facts are copied before their log entries and deleted after them, so neither store ever has
    orphaned entries. An interrupted run can be completed by rerunning it. Only the affected month
    partitions are read and rewritten, and the warehouse never reuses an archived id.
    """
    warehouse = Warehouse(spark, warehouse_location)
    archive = Warehouse(spark, archive_location)
    if qualify_path(spark, warehouse.location) == qualify_path(spark, archive.location):
        raise ConstraintError("The archive must be another place than the warehouse")
    facts, dates = warehouse.require(FACT_PRODUCTION, DIM_DATE)
    expired_dates = broadcast_if_small(
        dates.read().filter(col("full_date") < cutoff).select("date_id")
    )
    [candidate_months] = expired_dates.selectExpr(MONTHS_TOUCHED).first()

    stats_by_table = {}
    for table in (facts, warehouse.table(PRODUCTION_ANOMALIES)):
        expired_df = table.read(candidate_months).join(
            expired_dates, "date_id", "left_semi"
        )
        months, row_count = stats_by_table[table] = expired_df.selectExpr(
            MONTHS_TOUCHED, "count(*)"
        ).first()
        if row_count:
            archive_table = archive.table(table.spec)
            join_condition = expr(
                " AND ".join(
                    f"old.{column} <=> kept.{column}" for column in table.spec.columns
                )
            )
            archive_table.append(
                expired_df.alias("old").join(
                    archive_table.read(months).alias("kept"),
                    join_condition,
                    "left_anti",
                )
            )
    for table, (months, row_count) in reversed(stats_by_table.items()):
        if row_count:
            table.rewrite(
                months, lambda df: df.join(expired_dates, "date_id", "left_anti")
            )
    return stats_by_table[facts][1]
