"""Compute the metrics for the production dashboard. Rendering is left to a charting tool."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linegauge.operators import kpis
from linegauge.operators.histogram import DEFAULT_BINS, compute_histograms
from linegauge.operators.totals import aggregate_by_machine_day
from linegauge.runtime import checkpointed, union_all
from linegauge.schemas import DOUBLE, STRING, TableSpec, struct_of
from linegauge.sources.warehouse import Warehouse

DASHBOARD_METRICS = TableSpec(
    "dashboard_figures", struct_of(panel=STRING, item=STRING, value=DOUBLE)
)

_HEADLINE_KPIS = ["total_units", "defect_rate_pct", "avg_cycle_time", "total_downtime"]


@dataclass(frozen=True)
class Dashboard:
    """One DataFrame per panel. `options` holds the available filter values, from the unfiltered facts."""

    options: DataFrame
    headline: DataFrame
    torque_trend: DataFrame
    defects_by_line: DataFrame
    cycle_histogram: DataFrame
    top_downtime: DataFrame

    def figures(self) -> DataFrame:
        """Union all panels into one long-format DataFrame of (panel, item, value)."""
        panels = {
            "kpi": (
                self.headline.unpivot([], _HEADLINE_KPIS, "figure", "amount"),
                "figure",
                "amount",
            ),
            "torque_trend": (self.torque_trend, "full_date", "avg_torque"),
            "defects_by_line": (
                self.defects_by_line,
                "assembly_line",
                "defect_rate_pct",
            ),
            "cycle_histogram": (self.cycle_histogram, "bin", "units"),
            "top_downtime": (self.top_downtime, "machine_id", "downtime_minutes"),
        }
        return union_all(
            df.selectExpr(
                f"'{panel}' AS panel",
                f"string({item_col}) AS item",
                f"double({value_col}) AS value",
            )
            for panel, (df, item_col, value_col) in panels.items()
        )


def build_dashboard(
    spark: SparkSession,
    warehouse_location: str,
    start: date | None = None,
    end: date | None = None,
    line: int | None = None,
    bins: int = DEFAULT_BINS,
    top: int = kpis.DEFAULT_TOP,
) -> Dashboard:
    """Build the dashboard for an inclusive date range and one line. A `line` of None or -1 selects all lines.

    The filtered facts are scanned twice: once for the totals per machine and day, which feed four
    panels, and once for the histogram.
    """
    warehouse = Warehouse(spark, warehouse_location)
    filtered_star = warehouse.star(start, end).on_line(line)
    totals = checkpointed(
        aggregate_by_machine_day(
            filtered_star,
            fastest="min(cycle_time_seconds)",
            slowest="max(cycle_time_seconds)",
        )
    )
    min_cycle_time, max_cycle_time = totals.agg(
        F.min("fastest"), F.max("slowest")
    ).first()
    return Dashboard(
        options=kpis.filter_options(aggregate_by_machine_day(warehouse.star())),
        headline=kpis.headline(totals),
        torque_trend=kpis.torque_trend(totals),
        defects_by_line=kpis.defects_by_line(totals),
        cycle_histogram=compute_histograms(
            filtered_star.joined(),
            {"cycle_time_seconds": (min_cycle_time, max_cycle_time)},
            bins,
        ),
        top_downtime=kpis.top_downtime(totals, top),
    )
