"""Tests for the anomaly detection job and the queries that must be consistent with it."""

from datetime import datetime
from pathlib import Path

import numpy as np
import pytest
from linegauge.operators.anomalies import LABEL_COLUMNS
from linegauge.queries import anomalies, streams
from linegauge.queries.shared_sql import (
    CLEANING_CTES,
    FEED_CLEANING_CTES,
    JOINED_FACTS,
    peer_zscore_sql,
)
from linegauge.schemas import FACT_PRODUCTION, MEASURES
from tests import awkward
from tests.support import (
    assert_same_rows,
    make_raw_record,
    collect_sorted_rows,
    run_sql,
    make_feed_record,
    write_tables,
)

ANOMALY_TYPES = {
    (True, True): "both",
    (True, False): "zscore",
    (False, True): "isolation_forest",
    (False, False): "none",
}


@pytest.fixture(scope="module")
def labelled(spark, awkward_folder):
    """Return the anomaly job's output joined to the stored facts, sorted in anomaly log order."""
    facts = run_sql(
        awkward_folder,
        f"SELECT production_id, torque_value::DOUBLE AS torque, defect_flag FROM {JOINED_FACTS}",
    )
    labels_pdf = anomalies.anomaly_job(spark, awkward_folder).toArrow().to_pandas()
    return labels_pdf.merge(facts.to_pandas(), "outer", validate="1:1").sort_values(
        ["full_date", "production_id"]
    )


def test_labels_all_joined_facts_and_assigns_sequential_anomaly_ids(labelled):
    zscores = (labelled.torque - labelled.torque.mean()) / labelled.torque.std(ddof=0)
    np.testing.assert_allclose(
        labelled.torque_zscore.astype(float), zscores, atol=0.00005, equal_nan=False
    )
    assert (
        labelled.zscore_anomaly == (zscores.abs() > 3)
    ).all() and labelled.zscore_anomaly.any()
    flag_pairs = zip(labelled.zscore_anomaly, labelled.iforest_anomaly)
    assert list(labelled.anomaly_type) == [ANOMALY_TYPES[pair] for pair in flag_pairs]
    is_flagged = labelled.anomaly_type != "none"
    assert list(labelled.anomaly_id[is_flagged]) == list(range(1, is_flagged.sum() + 1))
    assert labelled.anomaly_id[~is_flagged].isna().all()


def test_anomaly_log_contains_flagged_facts_and_labels(spark, awkward_folder, labelled):
    columns = [
        "anomaly_id",
        "production_id",
        "assembly_line",
        "full_date",
        *LABEL_COLUMNS,
    ]
    flagged_pdf = labelled.loc[labelled.anomaly_type != "none", columns]
    log_df = anomalies.anomaly_log(spark, awkward_folder)
    assert collect_sorted_rows(log_df.select(columns)) == list(
        flagged_pdf.itertuples(index=False)
    )


def test_daily_counts_match_labels(spark, awkward_folder, labelled):
    expected = [
        (
            full_date,
            day_pdf.anomaly_id.count(),
            day_pdf.zscore_anomaly.sum(),
            day_pdf.iforest_anomaly.sum(),
            len(day_pdf),
        )
        for full_date, day_pdf in labelled.groupby("full_date")
        if day_pdf.anomaly_id.count()
    ]
    assert (
        collect_sorted_rows(anomalies.daily_anomaly_counts(spark, awkward_folder))
        == expected
    )


def test_detector_counts_match_labels(spark, awkward_folder, labelled):
    zscore_mask = labelled.zscore_anomaly
    forest_mask = labelled.iforest_anomaly
    defect_mask = labelled.defect_flag
    masks = (
        defect_mask,
        zscore_mask,
        forest_mask,
        zscore_mask & forest_mask,
        zscore_mask | forest_mask,
        zscore_mask & defect_mask,
        forest_mask & defect_mask,
    )
    counts = [mask.sum() for mask in masks]
    machine_means_sql = f"SELECT avg(torque_value) AS avg_torque FROM {JOINED_FACTS} GROUP BY machine_id"
    drifting_count = run_sql(
        awkward_folder,
        f"FROM ({machine_means_sql}) QUALIFY abs({peer_zscore_sql('()')}) > 3",
    ).num_rows
    assert drifting_count == 1
    assert collect_sorted_rows(anomalies.detector_counts(spark, awkward_folder)) == [
        (len(labelled), *counts, drifting_count)
    ]


def test_rerun_logs_same_anomalies_with_new_ids(spark, awkward_folder, labelled):
    anomaly_count = labelled.anomaly_id.count()
    detector_counts = (labelled.zscore_anomaly.sum(), labelled.iforest_anomaly.sum())
    assert collect_sorted_rows(anomalies.anomaly_job_rerun(spark, awkward_folder)) == [
        (datetime(2027, 1, 5, 6), anomaly_count, *detector_counts, 1, anomaly_count),
        (
            datetime(2027, 1, 6, 6),
            anomaly_count,
            *detector_counts,
            anomaly_count + 1,
            2 * anomaly_count,
        ),
    ]


@pytest.mark.parametrize(
    "query, usable",
    [
        (
            anomalies.score_new_records,
            f"WITH {CLEANING_CTES} SELECT source_row AS id, * FROM cleaned",
        ),
        (
            streams.stream_forest_scoring,
            f"WITH {FEED_CLEANING_CTES} SELECT arrival_seq AS id, * FROM valid_feed",
        ),
    ],
    ids=["exports", "feed"],
)
def test_new_records_are_scored_against_historical_facts(
    spark, tmp_path, query, usable
):
    # Replay each stored fact with non-negative torque as a new record, adding `id_offset` to its ID.
    tables, id_offset = awkward.TABLES, 10**6
    replayed_facts = {
        row["production_id"] + id_offset: row
        for row in tables["fact_production"]
        if row["torque_value"] >= 0
    }
    export_records = [
        make_raw_record(key, **{m: str(row[m]) for m in MEASURES})
        for key, row in replayed_facts.items()
    ]
    feed_records = [
        make_feed_record(key, **{m: float(row[m]) for m in MEASURES})
        for key, row in replayed_facts.items()
    ]
    table_overrides = {
        "raw_production": tables["raw_production"] + export_records,
        "unit_feed": tables["unit_feed"] + feed_records,
    }
    folder = write_tables(tmp_path, **{**tables, **table_overrides})

    scored_df = query(spark, folder).toDF("id", *LABEL_COLUMNS)
    zscore_sql = f"""
        SELECT id, (torque_value - mean) / deviation AS torque_zscore, abs(torque_zscore) > 3 AS zscore_anomaly
        FROM ({usable}), (SELECT avg(torque_value) AS mean, stddev_pop(torque_value) AS deviation FROM fact_production)
        WHERE {" AND ".join(f"isfinite({measure})" for measure in MEASURES)}"""
    assert_same_rows(
        scored_df.select("id", "torque_zscore", "zscore_anomaly"),
        run_sql(folder, zscore_sql),
    )
    replayed_scores = [
        row
        for row in collect_sorted_rows(
            scored_df.select("id", "iforest_score", "iforest_anomaly")
        )
        if row[0] in replayed_facts
    ]
    historical_scores = collect_sorted_rows(
        anomalies.isolation_forest_score(spark, folder).drop("raw_score")
    )
    assert replayed_scores == [
        (key + id_offset, *labels)
        for key, *labels in historical_scores
        if key + id_offset in replayed_facts
    ]


@pytest.mark.parametrize(
    "query",
    [
        anomalies.anomaly_job,
        anomalies.anomaly_log,
        anomalies.anomaly_job_rerun,
        anomalies.daily_anomaly_counts,
        anomalies.isolation_forest_fit,
        anomalies.isolation_forest_score,
        anomalies.isolation_forest_per_line,
        anomalies.anomaly_explanations,
        anomalies.score_new_records,
        anomalies.approx_contamination_cutoffs,
        anomalies.operating_regimes,
        anomalies.defect_risk_model,
        streams.stream_forest_scoring,
        streams.stream_forest_refit,
    ],
)
def test_empty_fact_table_returns_no_rows(spark, tmp_path, query):
    assert query(
        spark, write_tables(tmp_path, **{**awkward.TABLES, "fact_production": []})
    ).isEmpty()


def test_empty_fact_table_returns_zero_counts(spark, empty_folder):
    assert collect_sorted_rows(anomalies.detector_counts(spark, empty_folder)) == [
        (0,) * 9
    ]
