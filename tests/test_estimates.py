"""Tests for sketch error bounds and model quality, including evaluation on held-out facts."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from linegauge.operators import regimes
from linegauge.operators.risk import fit_risk_model, with_risk
from linegauge.queries import anomalies, production
from linegauge.queries.anomalies_sql import CONTAMINATION_FLAGS, STANDARDIZED_MEASURES
from linegauge.queries.shared_sql import JOINED_FACTS
from linegauge.schemas import MEASURES
from linegauge.sources.inputs import read_facts
from tests.support import (
    make_fact,
    make_facts_df,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


def test_approx_quantiles_are_observed_values_within_rank_error(spark, any_folder):
    facts_pdf = run_sql(any_folder, "FROM fact_production").to_pandas()
    actual = collect_sorted_rows(production.approx_measure_quantiles(spark, any_folder))
    assert len(actual) == facts_pdf.machine_id.nunique() * 4 * 5
    for machine_id, measure, percentile, unit_count, value in actual:
        values = facts_pdf[measure][facts_pdf.machine_id == machine_id].astype(float)
        assert unit_count == len(values) and (values == value).any()
        assert (values < value).sum() <= (percentile / 100 + 0.001) * unit_count + 1
        assert (values <= value).sum() >= (percentile / 100 - 0.001) * unit_count - 1


def test_approx_distinct_engine_counts_are_within_five_percent(spark, any_folder):
    exact_counts_sql = f"""
        SELECT coalesce(period, 'all'), coalesce('Line ' || assembly_line, 'All lines'),
            count(*), count(DISTINCT engine_id)
        FROM (SELECT *, strftime(full_date, '%Y-%m') AS period FROM {JOINED_FACTS})
        GROUP BY CUBE (period, assembly_line) HAVING count(*) > 0"""
    expected = [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=3))
        for row in collect_sorted_rows(run_sql(any_folder, exact_counts_sql))
    ]
    assert (
        collect_sorted_rows(production.approx_distinct_engines(spark, any_folder))
        == expected
    )


def test_approx_frequent_engines_match_exact_heavy_hitters(spark, any_folder):
    counts_by_engine = dict(
        collect_sorted_rows(
            run_sql(
                any_folder, "SELECT engine_id, count(*) FROM fact_production GROUP BY 1"
            )
        )
    )
    fact_count = sum(counts_by_engine.values())
    expected = {
        engine_id: count
        for engine_id, count in counts_by_engine.items()
        if count * 500 >= fact_count
    }
    assert (
        dict(collect_sorted_rows(production.approx_frequent_engines(spark, any_folder)))
        == expected
    )


def test_contamination_cutoffs_are_within_rank_error_with_exact_counts(spark, folder):
    facts_pdf = run_sql(
        folder,
        f"FROM ({CONTAMINATION_FLAGS}) JOIN fact_production USING (production_id)",
    ).to_pandas()
    actual = collect_sorted_rows(anomalies.approx_contamination_cutoffs(spark, folder))
    assert [row[:2] for row in actual] == [
        (percent, len(facts_pdf)) for percent in (1, 2, 5, 10)
    ]
    for percent, unit_count, cutoff, flagged_count, defect_count in actual:
        above_cutoff = facts_pdf.score > cutoff + 1e-12
        assert (flagged_count, defect_count) == (
            above_cutoff.sum(),
            (above_cutoff & facts_pdf.defect_flag).sum(),
        )
        assert flagged_count <= (percent / 100 + 0.001) * unit_count + 1
        assert (facts_pdf.score >= cutoff - 1e-12).sum() >= (
            percent / 100 - 0.001
        ) * unit_count - 1


def test_regimes_converge_and_report_distance_to_centroid(spark, folder):
    points = np.array(
        [row[1:] for row in collect_sorted_rows(run_sql(folder, STANDARDIZED_MEASURES))]
    )
    _, regime_ids, distances = map(
        np.array, zip(*collect_sorted_rows(anomalies.operating_regimes(spark, folder)))
    )
    assert set(regime_ids) == set(range(5))
    centroids = np.array(
        [points[regime_ids == regime_id].mean(axis=0) for regime_id in range(5)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(points)), regime_ids], atol=1e-9
    )
    assert np.mean(centroid_distances.argmin(axis=1) == regime_ids) >= 0.99
    assert (distances**2).sum() < 0.6 * (points**2).sum()


def test_regimes_are_independent_of_row_order(spark, awkward_folder):
    facts_df = read_facts(spark, awkward_folder)
    assert regimes.fit_regimes(facts_df) == regimes.fit_regimes(
        facts_df.repartition(5, "torque_value")
    )


@pytest.mark.parametrize(
    "rare, sizes",
    [
        ([], [2000]),
        ([510, 900], [1, 1, 2000]),
        ([1, 2, 510, 700, 900], [1, 1, 1, 2, 2000]),
    ],
)
def test_outliers_form_separate_regimes(spark, rare, sizes):
    facts = [
        make_fact(i, torque_value=value)
        for i, value in enumerate([500.1] * 2000 + rare)
    ]
    centroids_df = regimes.fit_regimes(make_facts_df(spark, facts)).describe(spark)
    assert collect_sorted_values(centroids_df, "units") == sizes
    assert centroids_df.where("units = 2000").first().torque_value == pytest.approx(
        500.1
    )


@pytest.mark.parametrize("overheated", [(0, 1, 2), (77_777, 150_001, 299_999)])
def test_three_outliers_in_large_dataset_form_separate_regime(spark, overheated):
    value_exprs = {
        name: f"100 + pmod(xxhash64(id, '{name}'), 1000) / 100" for name in MEASURES
    }
    value_exprs["temperature_celsius"] += f" + if(id IN {overheated}, 5000, 0)"
    measure_exprs = (
        f"CAST({expr} AS DECIMAL(10,2)) AS {name}" for name, expr in value_exprs.items()
    )
    assert (
        min(
            regimes.fit_regimes(
                spark.range(300_000).selectExpr("id AS production_id", *measure_exprs)
            ).sizes
        )
        == 3
    )


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def test_risk_model_is_calibrated_and_beats_torque_baseline_on_holdout(
    spark, sample_folder
):
    facts_sql = "SELECT *, torque_value::DOUBLE AS torque FROM fact_production JOIN dim_date USING (date_id)"
    facts_pdf = run_sql(sample_folder, facts_sql).to_pandas()
    train_pdf = facts_pdf[facts_pdf.full_date < date(2026, 8, 1)]
    scored_pdf = (
        anomalies.defect_risk_model(spark, sample_folder)
        .toArrow()
        .to_pandas()
        .merge(facts_pdf)
    )
    assert (
        len(scored_pdf) + len(train_pdf) == len(facts_pdf)
        and scored_pdf.risk.between(0, 1).all()
    )
    assert scored_pdf.risk.mean() == pytest.approx(
        train_pdf.defect_flag.mean(), abs=0.02
    )
    baseline_auc = area_under_curve(
        (scored_pdf.torque - train_pdf.torque.mean()).abs(), scored_pdf.defect_flag
    )
    assert area_under_curve(scored_pdf.risk, scored_pdf.defect_flag) > baseline_auc


def test_risk_model_is_robust_to_training_outliers(spark, sample_folder):
    facts_df = read_facts(spark, sample_folder)
    outliers_df = make_facts_df(
        spark,
        [make_fact(0, **dict.fromkeys(MEASURES, sign * 10**6)) for sign in (1, -1)],
    )
    train_df = facts_df.where("date_id < 20260801").union(outliers_df)
    scored_pdf = (
        with_risk(facts_df.where("date_id >= 20260801"), fit_risk_model(train_df))
        .toArrow()
        .to_pandas()
    )
    defect_rate, mean_torque = train_df.selectExpr(
        "avg(int(defect_flag))", "double(avg(torque_value))"
    ).first()
    assert scored_pdf.risk.mean() == pytest.approx(defect_rate, abs=0.02)
    baseline_auc = area_under_curve(
        (scored_pdf.torque_value.astype(float) - mean_torque).abs(),
        scored_pdf.defect_flag,
    )
    assert area_under_curve(scored_pdf.risk, scored_pdf.defect_flag) > baseline_auc


def test_risk_model_is_independent_of_row_order(spark, awkward_folder):
    facts_df = read_facts(spark, awkward_folder)
    assert fit_risk_model(facts_df) == fit_risk_model(
        facts_df.repartition(5, "torque_value")
    )


@pytest.mark.parametrize("label", [False, True])
def test_risk_is_null_for_single_class_training_data(spark, awkward_folder, label):
    facts_df = read_facts(spark, awkward_folder).withColumn("defect_flag", lit(label))
    assert set(
        collect_sorted_values(with_risk(facts_df, fit_risk_model(facts_df)), "risk")
    ) == {None}
