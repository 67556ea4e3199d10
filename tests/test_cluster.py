"""Cluster compatibility tests, limited to what can be simulated on a single machine."""

import subprocess
import sys

from pyspark import cloudpickle

from linegauge.kernels.clipping import sigma_clip
from linegauge.kernels.isolation_trees import LeafIndex, grow_tree
from linegauge.kernels.seeding import seed_centres
from linegauge.operators.ordering import with_row_number
from tests.support import collect_sorted_rows


def lose_shuffle_output(spark) -> None:
    """Unregister all shuffle map outputs to simulate executor loss."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    for shuffle_status in (
        tracker.shuffleStatuses()
        .values()
        .toList()
        .toArray(spark._jvm.scala.reflect.ClassTag.AnyRef())
    ):
        shuffle_status.removeOutputsOnExecutor(
            spark.sparkContext._jsc.sc().env().executorId()
        )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    numbered_df = with_row_number(
        spark.range(70_000).selectExpr("xxhash64(id) AS key"), "serial", ["key"]
    )
    original_rows = collect_sorted_rows(numbered_df)
    lose_shuffle_output(spark)
    assert collect_sorted_rows(numbered_df) == original_rows
    assert [row_number for _, row_number in original_rows] == list(range(1, 70_001))


def test_kernels_unpickle_without_package_installed_on_workers(tmp_path):
    pickled_kernels = cloudpickle.dumps(
        [sigma_clip, LeafIndex, grow_tree, seed_centres]
    )
    worker_script = "import pickle, sys; sys.modules['linegauge'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", worker_script],
        input=pickled_kernels,
        cwd=tmp_path,
        check=True,
    )
