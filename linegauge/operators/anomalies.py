"""Anomaly detection for production units using torque z-scores and an isolation forest."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
    try_divide,
)

from linegauge.functions.columns import alias_expressions
from linegauge.functions.labels import anomaly_type
from linegauge.functions.numbers import (
    DEFAULT_CONTAMINATION,
    DEFAULT_Z_THRESHOLD,
    exceeds_threshold,
)
from linegauge.operators.drift import mean_torque, with_drift
from linegauge.operators.forest import (
    MOST_FORESTS_AT_ONCE,
    Forest,
    ForestScorer,
    ForestSettings,
    fit_forest,
    fit_forests,
)
from linegauge.operators.moments import fit_line_scalings
from linegauge.operators.quantiles import exact_percentiles, unflagged_share
from linegauge.runtime import Written, materialize, union_all

# Columns added by labelling, excluding the forest's `raw_score`.
LABEL_COLUMNS = (
    "torque_zscore",
    "zscore_anomaly",
    "iforest_score",
    "iforest_anomaly",
    "anomaly_type",
)


@dataclass(frozen=True)
class DetectionSettings:
    """Detector settings. `contamination` is the fraction of training rows the forest should flag."""

    threshold: float = DEFAULT_Z_THRESHOLD
    contamination: float = DEFAULT_CONTAMINATION
    forest: ForestSettings = ForestSettings()

    def __post_init__(self):
        if not 0 < self.contamination <= 0.5:
            raise ValueError("contamination must be above 0 and at most 0.5")


def _with_forest_flag(scored: DataFrame, cutoff: Column | float) -> DataFrame:
    """Flag rows that score above the cutoff. Ties at the cutoff are not flagged."""
    margin = col("raw_score") - cutoff
    return scored.withColumns({"iforest_score": margin, "iforest_anomaly": margin > 0})


def _with_labels(
    scored: DataFrame, torque_zscore: Column, threshold: float
) -> DataFrame:
    return (
        scored.withColumn("torque_zscore", torque_zscore)
        .withColumn("zscore_anomaly", exceeds_threshold("torque_zscore", threshold))
        .withColumn(
            "anomaly_type", anomaly_type(col("zscore_anomaly"), col("iforest_anomaly"))
        )
    )


def _empty_scored_frame(df: DataFrame) -> DataFrame:
    return _with_forest_flag(
        df.limit(0).withColumn("raw_score", expr("double(NULL)")), 0.0
    )


def empty_labelled_frame(df: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the labelled schema, for use when there is no training data."""
    return _with_labels(_empty_scored_frame(df), expr("double(NULL)"), 0.0)


@dataclass(frozen=True)
class Detector:
    """Both fitted detectors: the isolation forest with its scaling and cutoff, and the z-score threshold."""

    forest: Forest
    cutoff: float
    threshold: float = DEFAULT_Z_THRESHOLD

    @property
    def fitted_rows(self) -> int:
        return self.forest.scaling.rows

    @cached_property
    def _raw_score(self) -> Column:
        return ForestScorer(SparkSession.active(), [self.forest]).raw_score()

    def label_scored(self, scored: DataFrame) -> DataFrame:
        return _with_labels(
            scored, self.forest.scaling.zscore("torque_value"), self.threshold
        )

    def label(self, records: DataFrame) -> DataFrame:
        """Add both scores, both flags and `anomaly_type`. Each row is scored independently."""
        return self.label_scored(
            _with_forest_flag(
                records.withColumn("raw_score", self._raw_score), self.cutoff
            )
        )


def _compute_scores_and_cutoffs(
    df: DataFrame,
    keep: Sequence[str],
    slot: Column,
    forests: Sequence[Forest],
    contamination: float,
) -> tuple[Written, dict[int, float]]:
    """Score each row once, materialize the scores, and compute each forest's exact cutoff from them."""
    score = ForestScorer(df.sparkSession, forests).raw_score(slot)
    materialized = materialize(df.select(*keep, score.alias("raw_score")))
    return materialized, exact_percentiles(
        materialized.frame, col("raw_score"), unflagged_share(contamination), slot
    )


@contextmanager
def fit_with_temporary_scores(
    facts: DataFrame,
    keep: Sequence[str],
    settings: DetectionSettings = DetectionSettings(),
    key: Sequence[str] = ("production_id",),
) -> Iterator[tuple[Detector | None, DataFrame]]:
    """Yield the fitted detector (None for empty input) and the `keep` columns with forest scores.

    The scored DataFrame is only valid inside the `with` block.
    """
    forest = fit_forest(facts, settings.forest, key)
    if forest is None:
        yield None, _empty_scored_frame(facts.select(*keep))
        return
    scores, cutoffs = _compute_scores_and_cutoffs(
        facts, keep, lit(0), [forest], settings.contamination
    )
    with scores:
        yield Detector(forest, cutoffs[0], settings.threshold), _with_forest_flag(
            scores.frame, cutoffs[0]
        )


def fit_detector(
    facts: DataFrame,
    settings: DetectionSettings = DetectionSettings(),
    key: Sequence[str] = ("production_id",),
) -> Detector | None:
    """Fit both detectors for scoring new records. Return None if `facts` is empty."""
    with fit_with_temporary_scores(facts, [], settings, key) as (detector, _):
        return detector


def _fit_and_score(
    facts: DataFrame, keep: Sequence[str], settings: DetectionSettings
) -> tuple[Detector | None, DataFrame]:
    forest = fit_forest(facts, settings.forest)
    if forest is None:
        return None, _empty_scored_frame(facts.select(*keep))
    scored, cutoffs = _compute_scores_and_cutoffs(
        facts, keep, lit(0), [forest], settings.contamination
    )
    return Detector(forest, cutoffs[0], settings.threshold), _with_forest_flag(
        scored.frame, cutoffs[0]
    )


def score_facts(
    facts: DataFrame, settings: DetectionSettings = DetectionSettings()
) -> DataFrame:
    """Fit the forest and return (production_id, raw_score, iforest_score, iforest_anomaly) for each fact."""
    return _fit_and_score(facts, ["production_id"], settings)[1]


def label_facts(
    facts: DataFrame, settings: DetectionSettings = DetectionSettings()
) -> DataFrame:
    """Fit both detectors on the facts and label those same facts.

    Every column of `facts` is materialized with the scores, so pass only the columns you need.
    """
    detector, scored = _fit_and_score(facts, facts.columns, settings)
    return detector.label_scored(scored) if detector else empty_labelled_frame(facts)


def filter_anomalies(labelled: DataFrame) -> DataFrame:
    return labelled.filter("zscore_anomaly OR iforest_anomaly")


def score_per_line(
    facts: DataFrame, settings: DetectionSettings = DetectionSettings()
) -> DataFrame:
    """Score facts like `score_facts`, with a separate scaling, forest and cutoff per `assembly_line`.

    Rows are not repartitioned by line: each task scores the rows it reads.
    Lines are processed in batches to limit the size of the broadcast forests.
    """
    scalings = sorted(fit_line_scalings(facts, settings.forest.features).items())
    keep = ["production_id", "assembly_line"]
    scored_batches = []
    for start in range(0, len(scalings), MOST_FORESTS_AT_ONCE):
        lines, batch_scalings = zip(*scalings[start : start + MOST_FORESTS_AT_ONCE])
        forest_index = (
            array_position(lit(list(lines)), col("assembly_line")) - 1
        ).cast("int")
        batch_facts = facts.filter(col("assembly_line").isin(*lines))
        forests = fit_forests(
            batch_facts,
            forest_index,
            batch_scalings,
            settings.forest,
            ["production_id"],
        )
        scored, cutoffs = _compute_scores_and_cutoffs(
            batch_facts, keep, forest_index, forests, settings.contamination
        )
        scored_batches.append(
            _with_forest_flag(
                scored.frame,
                get(lit([cutoffs[i] for i in range(len(lines))]), forest_index),
            )
        )
    return union_all(scored_batches or [_empty_scored_frame(facts.select(*keep))])


def explain_anomalies(
    facts: DataFrame, settings: DetectionSettings = DetectionSettings()
) -> DataFrame:
    """Return feature contributions for each fact the forest flags, one row per measure.

    A split that sends a fact to a small node shortens its path length. `contribution` sums that
    reduction over the splits on one measure; a fact's contributions sum to log2(2 * raw score).
    `share_pct` is the percentage of the total positive contribution, and `position` 1 is the top
    contributor.
    """
    features = settings.forest.features
    detector, scored = _fit_and_score(facts, ["production_id", *features], settings)
    if detector is None:
        contributions = struct(*(lit(0.0).alias(name) for name in features))
    else:
        contributions = ForestScorer(
            facts.sparkSession, [detector.forest]
        ).contributions()
    feature_structs = [
        struct(
            col(f"parts.{name}").alias("contribution"),
            lit(name).alias("measure"),
            col(name).cast("double").alias("value"),
        )
        for name in features
    ]
    zero = lit(0.0)
    positive_total = sum(greatest(f"parts.{name}", zero) for name in features)
    return (
        scored.filter("iforest_anomaly")
        .withColumn("parts", contributions)
        .select(
            "*",
            posexplode(sort_array(array(*feature_structs), asc=False)).alias(
                "place", "cause"
            ),
        )
        .select(
            "production_id",
            "iforest_score",
            "cause.measure",
            "cause.value",
            "cause.contribution",
            try_divide(
                100 * greatest("cause.contribution", zero), positive_total
            ).alias("share_pct"),
            (col("place") + 1).alias("position"),
        )
    )


def count_daily_anomalies(labelled: DataFrame) -> DataFrame:
    """Count anomalies per production date, omitting dates with none."""
    counts = alias_expressions(
        anomaly_count="count_if(zscore_anomaly OR iforest_anomaly)",
        zscore_count="count_if(zscore_anomaly)",
        iforest_count="count_if(iforest_anomaly)",
        units="count(*)",
    )
    return labelled.groupBy("full_date").agg(*counts).filter("anomaly_count > 0")


def compare_detectors(
    labelled: DataFrame, threshold: float = DEFAULT_Z_THRESHOLD
) -> DataFrame:
    """Return one row of counts: flagged facts and defects per detector, their overlap, and drifting machines."""
    conditions = {
        "defects": "defect_flag",
        "zscore_flagged": "zscore_anomaly",
        "iforest_flagged": "iforest_anomaly",
        "both_flagged": "zscore_anomaly AND iforest_anomaly",
        "either_flagged": "zscore_anomaly OR iforest_anomaly",
        "zscore_defects": "zscore_anomaly AND defect_flag",
        "iforest_defects": "iforest_anomaly AND defect_flag",
    }
    counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    )
    drift_count = with_drift(
        mean_torque(labelled, "machine_id"), threshold=threshold
    ).agg(count_if("is_drift"))
    return labelled.agg(count("*").alias("facts"), *counts).withColumn(
        "drifting_machines", drift_count.scalar()
    )
