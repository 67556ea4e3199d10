"""Label incoming feed records with the z-score and isolation forest detectors."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from linegauge.functions.columns import alias_expressions
from linegauge.functions.times import timestamp_to_date_id
from linegauge.operators.anomalies import (
    DetectionSettings,
    Detector,
    filter_anomalies,
    fit_detector,
)
from linegauge.operators.cleaning import clean_feed
from linegauge.operators.star import rounded_measures
from linegauge.schemas import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    FACT_PRODUCTION,
    INT,
    MEASURES,
    STRING,
    UNIT_FEED,
    TableSpec,
    extend_schema,
)
from linegauge.sources.models import load_detector, model_table_spec, save_detector
from linegauge.sources.table import IdempotencyKey
from linegauge.sources.warehouse import Warehouse
from linegauge.streaming.runner import start_job

log = logging.getLogger(__name__)

_LABELLED_SCHEMA = extend_schema(
    UNIT_FEED,
    date_id=BIGINT,
    model_version=INT,
    fitted_rows=BIGINT,
    torque_zscore=DOUBLE,
    zscore_anomaly=BOOLEAN,
    iforest_score=DOUBLE,
    iforest_anomaly=BOOLEAN,
    anomaly_type=STRING,
)
LABELLED_FEED = TableSpec("labelled_feed", _LABELLED_SCHEMA, dated=True)
FEED_ANOMALIES = TableSpec("feed_anomalies", _LABELLED_SCHEMA, dated=True)
# The feed uses a separate model, so batch training does not affect it.
FEED_DETECTOR = model_table_spec("feed_detector")


class _Labeller:
    """Batch handler that caches the feed's latest saved model to avoid reloading and rebroadcasting it per batch."""

    def __init__(
        self,
        warehouse: Warehouse,
        settings: DetectionSettings,
        refit_growth: float | None,
    ):
        self.warehouse = warehouse
        self.settings = settings
        self.refit_growth = refit_growth
        self.models = warehouse.table(FEED_DETECTOR)
        self.detector = load_detector(self.models)
        self.since_fit = 0
        if self.detector is None:
            self._adopt(
                fit_detector(warehouse.require(FACT_PRODUCTION)[0].read(), settings)
            )
        elif refit_growth is not None:
            self.since_fit = (
                warehouse.read(LABELLED_FEED)
                .filter(f"model_version = {self.models.version}")
                .count()
            )

    def __call__(self, records: DataFrame, mark: IdempotencyKey) -> None:
        labelled_table = self.warehouse.table(LABELLED_FEED)
        if self.detector is None:
            log.warning(
                "Batch %d is passed over unlabelled: there were no facts to fit a model on",
                mark.sequence,
            )
            return
        if labelled_table.has_seen(mark):
            return
        if (
            self.refit_growth is not None
            and self.since_fit > self.refit_growth * self.detector.fitted_rows
        ):
            self._refit(labelled_table.read())
        model_columns = alias_expressions(
            model_version=str(self.models.version),
            fitted_rows=str(self.detector.fitted_rows),
        )
        staged_batch = labelled_table.stage(
            self.detector.label(records).select("*", *model_columns)
        )
        self.warehouse.table(FEED_ANOMALIES).append(
            filter_anomalies(staged_batch.frame), mark
        )
        self.since_fit += labelled_table.commit(staged_batch, mark)

    def _refit(self, feed: DataFrame) -> None:
        """Refit on facts and feed records, rounding feed measures to warehouse precision and dropping unstorable rows."""
        facts_df = self.warehouse.read(FACT_PRODUCTION).selectExpr(
            "true AS is_fact", "production_id AS id", *MEASURES
        )
        rounded_feed_df = feed.withColumns(rounded_measures()).selectExpr(
            "false AS is_fact", "arrival_seq AS id", *MEASURES
        )
        self._adopt(
            fit_detector(
                facts_df.unionByName(rounded_feed_df.dropna()),
                self.settings,
                ["is_fact", "id"],
            )
        )

    def _adopt(self, detector: Detector | None) -> None:
        if detector:
            save_detector(self.models, detector)
            self.detector, self.since_fit = detector, 0


def start_labelling(
    feed: DataFrame,
    warehouse: Warehouse,
    settings: DetectionSettings = DetectionSettings(),
    refit_growth: float | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append every valid record with its labels to `labelled_feed`, and the anomalies to `feed_anomalies`.

    The first run fits the detectors on the stored facts and saves the model for later runs. With
    `refit_growth`, such as 0.1, they are refitted whenever the combined facts and feed grow by that
    fraction. Refits become less frequent as history grows, so their total cost is a constant
    multiple of the latest fit. Nothing is labelled if there are no stored facts to fit on.
    """
    cleaned_df = clean_feed(feed).select("*", timestamp_to_date_id())
    return start_job(
        cleaned_df,
        warehouse,
        "labelling",
        _Labeller(warehouse, settings, refit_growth),
        every,
    )
