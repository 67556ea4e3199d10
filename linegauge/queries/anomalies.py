"""Multivariate anomaly detection queries over all four measures."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from linegauge.operators import anomalies, estimates, outliers
from linegauge.operators.anomalies import LABEL_COLUMNS
from linegauge.operators.cleaning import clean_records
from linegauge.operators.forest import NODE_SCHEMA, fit_forest
from linegauge.operators.moments import fit_scaling
from linegauge.operators.regimes import REGIME_CENTRES, fit_regimes
from linegauge.operators.risk import fit_risk_model, with_risk
from linegauge.operators.star import with_date, with_machine
from linegauge.plans.detection import (
    label_with_saved_detector,
    run_detection,
    train_detector,
)
from linegauge.queries.trial import create_scratch_warehouse
from linegauge.schemas import (
    ANALYSED_TABLES,
    FACT_PRODUCTION,
    MEASURES,
    PRODUCTION_ANOMALIES,
)
from linegauge.sources.inputs import read_facts, read_raw, read_star, read_table
from linegauge.sources.models import ISOLATION_FOREST, save_forest

_RUN_TIMESTAMPS = (
    datetime(2027, 1, 5, 6, tzinfo=UTC),
    datetime(2027, 1, 6, 6, tzinfo=UTC),
)


def _read_labelled_facts(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return anomalies.label_facts(
        read_star(spark, folder).joined().select("production_id", *MEASURES, *columns)
    )


def anomaly_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the anomaly job and return every fact with its labels and, if flagged, its `anomaly_id`."""
    warehouse = create_scratch_warehouse(spark, folder, *ANALYSED_TABLES)
    labelled_df = run_detection(spark, warehouse.location).labelled
    label_columns = [
        col(label).cast(PRODUCTION_ANOMALIES.schema[label].dataType)
        for label in LABEL_COLUMNS
    ]
    columns = (
        "production_id",
        "machine_id",
        "assembly_line",
        "full_date",
        *label_columns,
    )
    log_entries = warehouse.read(PRODUCTION_ANOMALIES).select(*columns, "anomaly_id")
    return log_entries.unionByName(
        labelled_df.filter("anomaly_type = 'none'").select(*columns),
        allowMissingColumns=True,
    )


def anomaly_log(
    spark: SparkSession, folder: str, detected_at: datetime = _RUN_TIMESTAMPS[0]
) -> DataFrame:
    """Run the anomaly job and return the log entries, each a full fact row with its scores."""
    warehouse = create_scratch_warehouse(spark, folder, *ANALYSED_TABLES)
    run_detection(spark, warehouse.location, detected_at=detected_at)
    return warehouse.read(PRODUCTION_ANOMALIES)


def anomaly_job_rerun(
    spark: SparkSession, folder: str, runs: tuple[datetime, ...] = _RUN_TIMESTAMPS
) -> DataFrame:
    """Run the anomaly job repeatedly on one warehouse and summarise the log entries added by each run."""
    warehouse = create_scratch_warehouse(spark, folder, *ANALYSED_TABLES)
    for detected_at in runs:
        run_detection(spark, warehouse.location, detected_at=detected_at)
    log_entries = warehouse.read(PRODUCTION_ANOMALIES)
    return log_entries.groupBy("detected_at").agg(
        count("*").alias("logged"),
        count_if("zscore_anomaly").alias("zscore_rows"),
        count_if("iforest_anomaly").alias("iforest_rows"),
        F.min("anomaly_id").alias("first_anomaly_id"),
        F.max("anomaly_id").alias("last_anomaly_id"),
    )


def daily_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count anomalies per production date for a single detection run."""
    return anomalies.count_daily_anomalies(
        _read_labelled_facts(spark, folder, "full_date")
    )


def detector_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the detectors by rows flagged, agreement and defective units detected."""
    return anomalies.compare_detectors(
        _read_labelled_facts(spark, folder, "machine_id", "defect_flag")
    )


def standardize_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the z-scores of each fact's four measures."""
    facts = read_facts(spark, folder)
    scaler = fit_scaling(facts)
    output_columns = ("torque_z", "temperature_z", "cycle_time_z", "downtime_z")
    return facts.select(
        "production_id",
        *(
            scaler.standardized(m).alias(name)
            for m, name in zip(MEASURES, output_columns)
        ),
    )


def isolation_forest_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit an isolation forest on all facts, save it and return its nodes."""
    model_table = create_scratch_warehouse(spark, folder).table(ISOLATION_FOREST)
    if forest := fit_forest(read_facts(spark, folder)):
        save_forest(model_table, forest)
    return model_table.read().select(*NODE_SCHEMA.fieldNames())


def isolation_forest_score(spark: SparkSession, folder: str) -> DataFrame:
    """Score every fact with an isolation forest and flag the most anomalous 5%."""
    return anomalies.score_facts(read_facts(spark, folder))


def isolation_forest_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Score every fact using a separate isolation forest for each assembly line."""
    return anomalies.score_per_line(
        with_machine(
            read_facts(spark, folder), read_table(spark, folder, "dim_machine")
        )
    )


def anomaly_explanations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each measure's contribution for every fact flagged by the isolation forest."""
    return anomalies.explain_anomalies(read_facts(spark, folder))


def score_new_records(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save both detectors on the stored facts, and label the exports with the saved model."""
    warehouse = create_scratch_warehouse(spark, folder, FACT_PRODUCTION)
    train_detector(warehouse)
    return label_with_saved_detector(
        clean_records(read_raw(spark, folder)), warehouse
    ).select("source_row", *LABEL_COLUMNS)


def contamination_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the top 5% of facts by standardized distance from the mean, using an exact percentile cutoff."""
    flagged_df = outliers.flag_by_distance(read_facts(spark, folder))
    return flagged_df.select("production_id", "score", "cutoff", "is_flagged")


def approx_contamination_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distance cutoffs, and what they would flag, at contamination rates of 1, 2, 5 and 10%."""
    return estimates.estimate_contamination_cutoffs(read_facts(spark, folder))


def operating_regimes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the facts into five regimes, save the centroids and return each fact's regime and centroid distance."""
    facts = read_facts(spark, folder)
    regime_model = fit_regimes(facts)
    create_scratch_warehouse(spark, folder).table(REGIME_CENTRES).replace(
        regime_model.describe(spark)
    )
    return regime_model.assign(facts).select("production_id", "regime", "distance")


def defect_risk_model(
    spark: SparkSession, folder: str, first_scored: date = date(2026, 8, 1)
) -> DataFrame:
    """Train on facts dated before `first_scored` and predict defect risk for those on or after it."""
    facts = with_date(read_facts(spark, folder), read_table(spark, folder, "dim_date"))
    in_scoring_period = col("full_date") >= first_scored
    scored_df = with_risk(
        facts.filter(in_scoring_period),
        fit_risk_model(facts.filter(~in_scoring_period)),
    )
    return scored_df.select("production_id", "defect_flag", "risk")
