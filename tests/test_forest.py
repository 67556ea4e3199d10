"""Tests for the isolation forest, using a reference implementation and injected anomalies."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from linegauge.operators import anomalies
from linegauge.operators.anomalies import DetectionSettings
from linegauge.operators.forest import ForestSettings, fit_forest
from linegauge.queries import anomalies as queries
from linegauge.queries.anomalies_sql import STANDARDIZED_MEASURES
from linegauge.schemas import MEASURES
from linegauge.sources import models
from linegauge.sources.inputs import read_facts
from tests.support import make_fact, make_facts_df, collect_sorted_rows, run_sql

FEW_TREES = DetectionSettings(forest=ForestSettings(trees=20))


def to_pandas_by_id(result) -> pd.DataFrame:
    table = result.toArrow() if hasattr(result, "toArrow") else result
    return table.to_pandas().set_index("production_id").sort_index()


def expected_depth(n_rows: int) -> float:
    return (
        n_rows - 1
        if n_rows <= 2
        else 2 * (math.log(n_rows - 1) + 0.5772156649) - 2 * (n_rows - 1) / n_rows
    )


def path_lengths(
    nodes: dict, tree_id: int, node_id: int, points: np.ndarray
) -> np.ndarray:
    depth, feature, threshold, n_rows = nodes[tree_id, node_id]
    lengths = np.full(len(points), depth + expected_depth(n_rows), float)
    if feature is not None:
        left_mask = points[:, MEASURES.index(feature)] <= threshold
        lengths[left_mask] = path_lengths(
            nodes, tree_id, 2 * node_id, points[left_mask]
        )
        lengths[~left_mask] = path_lengths(
            nodes, tree_id, 2 * node_id + 1, points[~left_mask]
        )
    return lengths


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(f"{request.param}_folder")


@pytest.fixture(scope="module")
def nodes(spark, folder):
    return {
        row[:2]: row[2:]
        for row in collect_sorted_rows(queries.isolation_forest_fit(spark, folder))
    }


@pytest.fixture(scope="module")
def scores(spark, folder):
    return to_pandas_by_id(queries.isolation_forest_score(spark, folder))


def test_trees_are_well_formed(nodes):
    assert [nodes[tree_id, 1][3] for tree_id in range(200)] == [256] * 200
    assert {nodes[tree_id, 1][1] for tree_id in range(200)} == set(MEASURES)
    for (tree_id, node_id), (depth, feature, threshold, n_rows) in nodes.items():
        child_sizes = [
            nodes[tree_id, child_id][3]
            for child_id in (2 * node_id, 2 * node_id + 1)
            if (tree_id, child_id) in nodes
        ]
        assert depth == node_id.bit_length() - 1 <= 8 and n_rows >= 1
        if feature is None:
            assert threshold is None and not child_sizes
        else:
            assert len(child_sizes) == 2 and sum(child_sizes) == n_rows


def test_scores_match_reference_tree_traversal(folder, nodes, scores):
    points = to_pandas_by_id(run_sql(folder, STANDARDIZED_MEASURES)).to_numpy()
    mean_path_length = np.mean(
        [path_lengths(nodes, tree_id, 1, points) for tree_id in range(200)], axis=0
    )
    np.testing.assert_allclose(
        scores.raw_score, 2 ** (-mean_path_length / expected_depth(256)), rtol=1e-12
    )


def test_flags_top_five_percent_of_scores(scores):
    cutoff = np.percentile(scores.raw_score, 95)
    np.testing.assert_allclose(
        scores.iforest_score, scores.raw_score - cutoff, atol=1e-13
    )
    assert (scores.iforest_anomaly == (scores.iforest_score > 0)).all()
    max_flagged = math.ceil((len(scores) - 1) / 20)
    assert (
        max_flagged - (scores.iforest_score == 0).sum()
        <= scores.iforest_anomaly.sum()
        <= max_flagged
    )


def test_scores_are_independent_of_row_order(spark, folder, scores):
    shuffled_df = (
        read_facts(spark, folder)
        .repartition(7, "torque_value")
        .sortWithinPartitions(desc("engine_id"))
    )
    assert to_pandas_by_id(anomalies.score_facts(shuffled_df)).equals(scores)


def test_scores_are_rank_correlated_across_seeds(spark, folder, scores):
    reseeded_pdf = to_pandas_by_id(
        anomalies.score_facts(
            read_facts(spark, folder), DetectionSettings(forest=ForestSettings(seed=-1))
        )
    )
    assert 0.9 <= reseeded_pdf.raw_score.rank().corr(scores.raw_score.rank()) < 1


def test_contributions_sum_to_log_score_for_each_anomaly(spark, folder, scores):
    explanations_by_id = to_pandas_by_id(
        queries.anomaly_explanations(spark, folder)
    ).groupby("production_id")
    flagged_pdf = scores[scores.iforest_anomaly]
    assert list(explanations_by_id.groups) == list(flagged_pdf.index)
    np.testing.assert_allclose(
        explanations_by_id.contribution.sum(),
        np.log2(2 * flagged_pdf.raw_score),
        atol=1e-12,
    )
    np.testing.assert_allclose(explanations_by_id.share_pct.sum(), 100)


def test_injected_anomaly_is_flagged_and_attributed_to_correct_measure(spark):
    points = np.random.default_rng(1).normal(100, 5, (1500, 4))
    points[range(4), range(4)] = 160
    facts_df = make_facts_df(
        spark,
        [make_fact(i, **dict(zip(MEASURES, point))) for i, point in enumerate(points)],
    )
    top_contributors_df = anomalies.explain_anomalies(facts_df).where(
        "position = 1 AND production_id < 4"
    )
    assert collect_sorted_rows(
        top_contributors_df.select("production_id", "measure")
    ) == list(enumerate(MEASURES))


@pytest.mark.parametrize("count", [1, 2, 30])
def test_identical_facts_score_one_half_and_are_not_flagged(spark, count):
    labelled_df = anomalies.label_facts(
        make_facts_df(spark, [make_fact(i) for i in range(count)]), FEW_TREES
    )
    assert (
        collect_sorted_rows(labelled_df.select("raw_score", *anomalies.LABEL_COLUMNS))
        == [(0.5, None, False, 0.0, False, "none")] * count
    )


def test_small_dataset_produces_shallow_trees_without_subsampling(spark):
    facts_df = make_facts_df(spark, [make_fact(i, torque_value=2**i) for i in range(5)])
    nodes_pdf = fit_forest(facts_df, FEW_TREES.forest).nodes.to_pandas()
    assert (
        set(nodes_pdf.n_rows[nodes_pdf.node_id == 1]) == {5}
        and nodes_pdf.depth.max() == 3
    )
    assert (
        nodes_pdf.feature.isna() == ((nodes_pdf.depth == 3) | (nodes_pdf.n_rows == 1))
    ).all()
    assert set(nodes_pdf.feature.dropna()) == {"torque_value"}


def test_assembly_lines_are_scored_independently(spark, awkward_folder, monkeypatch):
    monkeypatch.setattr(anomalies, "MOST_FORESTS_AT_ONCE", 2)
    all_lines_pdf = to_pandas_by_id(
        queries.isolation_forest_per_line(spark, awkward_folder)
    )
    assert set(all_lines_pdf.assembly_line) == {1, 2, 4}
    for _, line_pdf in all_lines_pdf.groupby("assembly_line"):
        facts_df = read_facts(spark, awkward_folder).where(
            col("production_id").isin(line_pdf.index.tolist())
        )
        assert to_pandas_by_id(anomalies.score_facts(facts_df)).equals(
            line_pdf.drop(columns="assembly_line")
        )


def test_forest_save_and_load_round_trip(spark, warehouse, awkward_folder):
    forest = fit_forest(read_facts(spark, awkward_folder), FEW_TREES.forest)
    models.save_forest(warehouse.table(models.ISOLATION_FOREST), forest)
    loaded_forest = models.load_forest(warehouse.table(models.ISOLATION_FOREST))
    assert (loaded_forest.scaling, collect_sorted_rows(loaded_forest.nodes)) == (
        forest.scaling,
        collect_sorted_rows(forest.nodes),
    )


def test_rejects_forest_too_large_to_broadcast():
    with pytest.raises(ValueError, match="sample_size"):
        ForestSettings(trees=10_000)
