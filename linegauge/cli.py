"""Run a job on a warehouse of production records."""

import argparse
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from linegauge.errors import ConstraintError, LineGaugeError
from linegauge.operators.anomalies import DetectionSettings
from linegauge.operators.forest import ForestSettings
from linegauge.operators.screening import LOADED
from linegauge.plans.archiving import archive_facts
from linegauge.plans.dashboard import build_dashboard
from linegauge.plans.detection import run_detection
from linegauge.plans.full_run import run_pipeline
from linegauge.plans.loading import LoadOptions, run_load
from linegauge.plans.maintenance import audit, compact, remove_reloaded_facts
from linegauge.plans.quality import run_quality
from linegauge.plans.staged_load import load_staged
from linegauge.plans.summaries import (
    export_star,
    rebuild_daily_summary,
    rebuild_kpi_cube,
)
from linegauge.schemas import FACT_PRODUCTION
from linegauge.sources.inputs import read_staged
from linegauge.sources.table import IdempotencyKey
from linegauge.sources.warehouse import Warehouse
from linegauge.streaming.loading import watch_folder

log = logging.getLogger("linegauge")

_ARGUMENTS = {
    "input": {"help": "where the input lies"},
    "report": {"help": "the CSV file of the quality report"},
    "output": {"help": "the folder to publish the export in"},
    "archive": {"help": "the folder of the archive"},
    "cutoff": {
        "type": date.fromisoformat,
        "help": "the first date that stays in the warehouse",
    },
    "--format": {
        "choices": ["csv", "parquet", "uploads"],
        "default": "csv",
        "help": "the kind of input",
    },
    "--time-format": {
        "action": "append",
        "default": [],
        "help": "a pattern besides ISO 8601, like 'dd/MM/yyyy HH:mm'",
    },
    "--run-id": {
        "type": IdempotencyKey,
        "help": "a name for this run; repeating it under that name adds nothing twice",
    },
    "--clear-log": {"action": "store_true", "help": "empty the anomaly log too"},
    "--threshold": {
        "type": float,
        "default": DetectionSettings.threshold,
        "help": "the z-score beyond which to flag",
    },
    "--contamination": {
        "type": float,
        "default": DetectionSettings.contamination,
        "help": "the share to flag",
    },
    "--seed": {
        "type": int,
        "default": ForestSettings.seed,
        "help": "the seed of the forest",
    },
    "--start": {"type": date.fromisoformat, "help": "the first date to include"},
    "--end": {"type": date.fromisoformat, "help": "the last date to include"},
    "--line": {"type": int, "help": "one assembly line; -1 means all"},
    "--month": {
        "type": int,
        "action": "append",
        "help": "a month as yyyyMM; without any, all months",
    },
    "--every": {
        "help": "an interval such as '1 minute'; without it, load what is there and stop"
    },
}
_DETECTION_ARGUMENTS = ("--threshold", "--contamination", "--seed")


def _build_load_options(given: argparse.Namespace) -> LoadOptions:
    return LoadOptions(mark=given.run_id, time_formats=tuple(given.time_format))


def _build_detection_settings(given: argparse.Namespace) -> DetectionSettings:
    return DetectionSettings(
        given.threshold, given.contamination, ForestSettings(seed=given.seed)
    )


def _print_sorted_rows(df: DataFrame) -> None:
    """Print all rows in ascending order, tab-separated. The driver holds one partition at a time."""
    print(*df.columns, sep="\t")
    for row in df.orderBy(*df.columns).toLocalIterator():
        print(*row, sep="\t")


def _init(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Create the star tables, or empty them."""
    warehouse.initialize(clear_log=given.clear_log)


def _attach(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Take over star tables kept as NAME.parquet, without copying them."""
    warehouse.attach(given.input)


def _load(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Clean raw exports and load them."""
    result = run_load(
        warehouse.spark,
        given.input,
        warehouse.location,
        given.format,
        _build_load_options(given),
    )
    if result.files_refused:
        _print_sorted_rows(result.files.filter(result.files.status != LOADED))


def _load_staged(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Check a staged batch and load its valid rows."""
    log.info(
        load_staged(
            read_staged(warehouse.spark, given.input), warehouse, mark=given.run_id
        )
    )


def _watch(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Load each CSV file that lands in a folder, once."""
    options = LoadOptions(time_formats=tuple(given.time_format))
    watch_folder(
        warehouse.spark, given.input, warehouse.location, options, given.every
    ).awaitTermination()


def _detect(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Score all facts and log the anomalies."""
    run_detection(
        warehouse.spark,
        warehouse.location,
        _build_detection_settings(given),
        mark=given.run_id,
    )


def _quality(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Write the quality report."""
    run_quality(warehouse.spark, warehouse.location, given.report, given.threshold)


def _dashboard(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Print the panels of the dashboard."""
    dashboard = build_dashboard(
        warehouse.spark, warehouse.location, given.start, given.end, given.line
    )
    for name, panel in vars(dashboard).items():
        print(f"\n{name}")
        _print_sorted_rows(panel)


def _run(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Load, detect anomalies, report on quality and build the dashboard."""
    paths = given.input, warehouse.location, given.report
    result = run_pipeline(
        warehouse.spark,
        *paths,
        given.format,
        _build_load_options(given),
        _build_detection_settings(given),
    )
    result.summary().show(vertical=True, truncate=False)


def _summarize(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Rebuild the KPI cube and the daily summary."""
    rebuild_kpi_cube(warehouse)
    rebuild_daily_summary(warehouse)


def _export(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Export the facts with their machine and date as CSV, and print the folder."""
    print(export_star(warehouse.star(), given.output))


def _audit(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Check every rule and key of the stored tables, and fail if one is broken."""
    if violations := audit(warehouse).filter("violations > 0").collect():
        raise ConstraintError(
            "; ".join(
                "{}.{} breaks {} in {} rows".format(*violation)
                for violation in violations
            )
        )


def _repair(warehouse: Warehouse, _: argparse.Namespace) -> None:
    """Remove facts that were loaded more than once."""
    log.info("Removed %d facts", remove_reloaded_facts(warehouse))


def _archive(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Move the facts before a date, with their log entries, to an archive."""
    log.info(
        "Archived %d facts",
        archive_facts(warehouse.spark, warehouse.location, given.archive, given.cutoff),
    )


def _compact(warehouse: Warehouse, given: argparse.Namespace) -> None:
    """Rewrite the facts into few large files, and print the folders that are then unused."""
    [fact_table] = warehouse.require(FACT_PRODUCTION)
    compact(fact_table, given.month)
    print(*fact_table.unused_folders(), sep="\n")


_COMMANDS = {
    "init": (_init, "--clear-log"),
    "attach": (_attach, "input"),
    "load": (_load, "input", "--format", "--time-format", "--run-id"),
    "load-staged": (_load_staged, "input", "--run-id"),
    "watch": (_watch, "input", "--time-format", "--every"),
    "detect": (_detect, "--run-id", *_DETECTION_ARGUMENTS),
    "quality": (_quality, "report", "--threshold"),
    "dashboard": (_dashboard, "--start", "--end", "--line"),
    "run": (
        _run,
        "input",
        "report",
        "--format",
        "--time-format",
        "--run-id",
        *_DETECTION_ARGUMENTS,
    ),
    "summarize": (_summarize,),
    "export": (_export, "output"),
    "audit": (_audit,),
    "repair": (_repair,),
    "archive": (_archive, "archive", "cutoff"),
    "compact": (_compact, "--month"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("linegauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    for name, (action, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        subparser.add_argument("warehouse", help="the folder of the warehouse")
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(
            Warehouse(
                SparkSession.builder.appName("linegauge").getOrCreate(), args.warehouse
            ),
            args,
        )
    except LineGaugeError as error:
        log.error(error)
        return 1
    return 0
