"""Run the daily pipeline on one warehouse: load, anomaly detection, quality report and dashboard."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, struct

from linegauge.operators.anomalies import DetectionSettings
from linegauge.plans.dashboard import DASHBOARD_METRICS, Dashboard, build_dashboard
from linegauge.plans.detection import DetectionResult, run_detection
from linegauge.plans.loading import LoadOptions, LoadResult, run_load
from linegauge.plans.quality import run_quality
from linegauge.schemas import (
    DIM_DATE,
    DIM_MACHINE,
    DIM_OPERATOR,
    FACT_PRODUCTION,
    PRODUCTION_ANOMALIES,
)
from linegauge.sources.warehouse import Warehouse

_ROW_COUNT_TABLES = {
    "fact_rows": FACT_PRODUCTION,
    "date_rows": DIM_DATE,
    "machine_rows": DIM_MACHINE,
    "operator_rows": DIM_OPERATOR,
}


@dataclass(frozen=True)
class PipelineResult:
    """The results of each pipeline stage."""

    warehouse: Warehouse
    load: LoadResult
    detection: DetectionResult
    report: DataFrame
    dashboard: Dashboard

    def summary(self) -> DataFrame:
        """Return a one-row summary of the load and the current state of the warehouse, anomaly log and report."""
        row_count = count("*")
        subqueries = {
            **{
                name: self.warehouse.read(spec).agg(row_count)
                for name, spec in _ROW_COUNT_TABLES.items()
            },
            "zscore_anomalies": self.warehouse.read(PRODUCTION_ANOMALIES).agg(
                count_if("zscore_anomaly")
            ),
            "report_rows": self.report.agg(row_count),
            "drifting_machines": self.report.filter(
                "metric = 'is_drift' AND value = 1"
            ).agg(row_count),
            "kpis": self.dashboard.headline.select(
                struct("defect_rate_pct", "avg_cycle_time", "total_downtime")
            ),
        }
        load_totals = self.load.files.selectExpr(
            "count_if(status != 'loaded') AS files_refused",
            "coalesce(sum(facts_loaded), 0) AS facts_added",
        )
        summary_df = load_totals.withColumns(
            {name: subquery.scalar() for name, subquery in subqueries.items()}
        )
        return summary_df.select("*", "kpis.*").drop("kpis")


def run_pipeline(
    spark: SparkSession,
    input_location: str,
    warehouse_location: str,
    report_location: str,
    input_format: str = "csv",
    options: LoadOptions = LoadOptions(),
    settings: DetectionSettings = DetectionSettings(),
) -> PipelineResult:
    """Run the stages in order, stopping at the first failure. Downstream stages read the load's output.

    With an idempotency key in `options.mark`, a failed run can be retried without duplicating facts or log entries.
    """
    warehouse = Warehouse(spark, warehouse_location)
    load = run_load(spark, input_location, warehouse_location, input_format, options)
    detection = run_detection(spark, warehouse_location, settings, mark=options.mark)
    report = run_quality(spark, warehouse_location, report_location, settings.threshold)
    dashboard = build_dashboard(spark, warehouse_location)
    warehouse.table(DASHBOARD_METRICS).replace(dashboard.figures())
    return PipelineResult(warehouse, load, detection, report, dashboard)
