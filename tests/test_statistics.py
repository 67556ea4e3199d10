"""Compare distributed row numbering, percentiles, moments and control limits with brute-force results."""

import math
import random
from fractions import Fraction
from statistics import mean, pstdev, pvariance

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from linegauge.operators import ordering
from linegauge.operators.drift import torque_drift
from linegauge.operators.histogram import compute_histograms, measure_ranges
from linegauge.operators.limits import compute_clipped_limits
from linegauge.operators.moments import fit_scaling
from linegauge.operators.outliers import find_torque_outliers
from linegauge.operators.quantiles import exact_percentile
from linegauge.queries import torque
from linegauge.schemas import DOUBLE, struct_of
from tests.support import (
    assert_same_rows,
    make_fact,
    make_facts_df,
    make_df,
    collect_sorted_rows,
    run_sql,
    collect_sorted_values,
)


def make_torque_facts(spark, values):
    return make_facts_df(
        spark,
        [
            make_fact(production_id, torque_value=value)
            for production_id, value in enumerate(values)
        ],
    )


def test_row_numbers_are_contiguous_and_partitions_balanced_with_skewed_dates(spark):
    skewed_df = spark.range(100_000).selectExpr(
        "date_from_unix_date(if(id % 4 = 0, id % 50, 7)) day", "xxhash64(id) key"
    )
    numbered_df = ordering.with_row_number(
        skewed_df, "serial", ["day", "key"], start=2**40
    )
    with_partition_id_df = numbered_df.withColumn("task", spark_partition_id())
    result = with_partition_id_df.toArrow().sort_by(
        [("day", "ascending"), ("key", "ascending")]
    )
    assert result["serial"].to_pylist() == list(range(2**40, 2**40 + 100_000))
    partition_ids = result["task"].to_numpy()
    assert (np.diff(partition_ids) >= 0).all() and np.bincount(
        partition_ids
    ).max() < 40_000


def test_ranks_break_ties_by_key_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(ordering, "LARGEST_BLOCK_ROWS", 70)
    ranked_rows = collect_sorted_rows(
        ordering.with_rank(
            spark.range(1000).selectExpr("id", "(id % 3 - 1) / 7 AS score"),
            "score",
            "id",
        )
    )
    assert [rank for *_, rank in sorted(ranked_rows, key=lambda row: -row[1])] == list(
        range(1, 1001)
    )


_RANDOM = np.random.default_rng(3)


@pytest.mark.parametrize(
    "values",
    [
        [4.0],
        [0.5] * 100,
        np.arange(1, 101) / 100,
        _RANDOM.normal(size=20_001),
        np.concatenate([1e9 + _RANDOM.random(5000), [-1e15, 1e300]]),
        np.concatenate([np.full(3000, 0.7), _RANDOM.random(6000) * 0.72]),
        1 + np.arange(500) * np.finfo(float).eps,
    ],
    ids=["single", "constant", "even", "normal", "clustered", "tied", "adjacent"],
)
def test_percentiles_are_exact(spark, values):
    df = make_df(spark, [(value,) for value in values], struct_of(x=DOUBLE))
    expected = pytest.approx(np.percentile(values, 95), rel=1e-15, abs=0)
    assert exact_percentile(df, col("x"), Fraction(19, 20)) == expected


def test_moments_are_exact_for_extreme_values_and_order_independent(spark):
    values = [Fraction(-9_999_999_999 + i % 3, 100) for i in range(1000)]
    facts_df = make_torque_facts(spark, map(float, values))
    scaling = fit_scaling(facts_df)
    assert scaling.means["torque_value"] == pytest.approx(
        float(mean(values)), rel=1e-15
    )
    assert scaling.deviations["torque_value"] == pytest.approx(
        pstdev(values), rel=1e-13
    )
    assert scaling.deviations["temperature_celsius"] == 0
    assert fit_scaling(facts_df.repartition(7)) == scaling


@pytest.mark.parametrize(
    "values, scores",
    [
        ([500] * 10 + [600], [math.sqrt(10)]),
        ([500] * 9 + [600], []),
        ([500.1] * 20, []),
    ],
)
def test_torque_outliers_must_strictly_exceed_three_sigma(spark, values, scores):
    assert collect_sorted_values(
        find_torque_outliers(make_torque_facts(spark, values)), "torque_zscore"
    ) == pytest.approx(scores)


@pytest.mark.parametrize(
    "peers, score, drifts",
    [(0, 0, False), (4, 2, False), (9, 3, False), (10, math.sqrt(10), True)],
)
def test_drift_requires_enough_peers_and_weights_them_equally(
    spark, peers, score, drifts
):
    baseline_rows = [
        make_fact(100 * machine_id + i, machine_id=machine_id)
        for machine_id in range(1, peers + 1)
        for i in range(machine_id)
    ]
    facts_df = make_facts_df(
        spark, [*baseline_rows, make_fact(1, machine_id=99, torque_value=600)]
    )
    top_row = torque_drift(facts_df).filter("position = 1").first()
    assert (top_row.machine_id, top_row.zscore, top_row.is_drift) == (
        99,
        pytest.approx(score),
        drifts,
    )


@pytest.mark.parametrize(
    "values, units",
    [(range(21), [1] * 19 + [2]), ([300] * 3, [0] * 10 + [3] + [0] * 9)],
)
def test_histogram_includes_max_in_last_bin_and_pads_zero_width_range(
    spark, values, units
):
    facts_df = make_torque_facts(spark, values)
    bins_df = compute_histograms(facts_df, measure_ranges(facts_df, ["torque_value"]))
    assert collect_sorted_rows(bins_df.select("bin", "units")) == list(enumerate(units))


def clip_in_python(values: list) -> tuple:
    retained, iterations = [Fraction(value) for value in values], 0
    while True:
        mean_value, variance = mean(retained), pvariance(retained)
        inliers = [
            value for value in retained if (value - mean_value) ** 2 <= 9 * variance
        ]
        if len(inliers) == len(retained):
            mean_value, stddev = float(mean_value), math.sqrt(variance)
            return (
                iterations,
                len(retained),
                len(values) - len(retained),
                mean_value,
                stddev,
                mean_value - 3 * stddev,
                mean_value + 3 * stddev,
            )
        retained, iterations = inliers, iterations + 1


def test_clipped_limits_match_brute_force(spark, any_folder):
    machine_rows = collect_sorted_rows(
        run_sql(
            any_folder,
            "SELECT machine_id, list(torque_value) FROM fact_production GROUP BY 1",
        )
    )
    expected = [
        (machine_id, *clip_in_python(values)) for machine_id, values in machine_rows
    ]
    assert_same_rows(torque.clipped_torque_limits(spark, any_folder), expected)


def test_clipped_limits_match_brute_force_when_cardinality_exceeds_task_limit(spark):
    rng = random.Random(5)
    values_by_machine = {
        1: [rng.randrange(-50, 50) for _ in range(200)] + [400, 3000, -90_000],
        2: [500] * 9 + [600],
    }
    rows = [
        make_fact(0, machine_id=machine_id, torque_value=value)
        for machine_id, values in values_by_machine.items()
        for value in values
    ]
    expected = [
        (machine_id, *clip_in_python(values))
        for machine_id, values in values_by_machine.items()
    ]
    assert [row[1] for row in expected] == [3, 0]
    assert_same_rows(
        compute_clipped_limits(make_facts_df(spark, rows), most_values=10), expected
    )


def test_job_count_does_not_grow_with_number_of_high_cardinality_machines(spark):
    base_values = [*range(-30, 30), 400, 3000, -90_000]
    sc = spark.sparkContext
    job_counts = []
    for n_machines in (2, 12):
        values_by_machine = {
            machine_id: [value + machine_id for value in base_values]
            for machine_id in range(n_machines)
        }
        rows = [
            make_fact(0, machine_id=machine_id, torque_value=value)
            for machine_id, values in values_by_machine.items()
            for value in values
        ]
        sc.setLocalProperty("spark.jobGroup.id", f"limits of {n_machines}")
        limits_df = compute_clipped_limits(make_facts_df(spark, rows), most_values=10)
        sc.setLocalProperty("spark.jobGroup.id", None)
        assert_same_rows(
            limits_df,
            [
                (machine_id, *clip_in_python(values))
                for machine_id, values in values_by_machine.items()
            ],
        )
        job_counts.append(
            len(sc.statusTracker().getJobIdsForGroup(f"limits of {n_machines}"))
        )
    assert 0 < job_counts[1] <= job_counts[0]


def test_clipped_limits_match_brute_force_when_only_combined_cardinality_exceeds_task_limit(
    spark,
):
    values_by_machine = {
        machine_id: [100 * machine_id + offset for offset in range(8)]
        for machine_id in range(3)
    }
    rows = [
        make_fact(0, machine_id=machine_id, torque_value=value)
        for machine_id, values in values_by_machine.items()
        for value in values
    ]
    expected = [
        (machine_id, *clip_in_python(values))
        for machine_id, values in values_by_machine.items()
    ]
    assert_same_rows(
        compute_clipped_limits(make_facts_df(spark, rows), most_values=10), expected
    )
