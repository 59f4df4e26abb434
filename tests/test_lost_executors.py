"""Test that jobs tolerate the loss of an executor's cached blocks and shuffle files."""

import pytest

from tests.comparing import assert_same_result
from tillstream.catalog import QUERIES
from tillstream.sources import files


def simulate_executor_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().removeRdd(rdd_id)
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.parametrize(
    "name",
    [
        "stream_corrected_metrics",
        "stream_open_carts",
        "identity_clusters",
        "source_conversion_chain",
    ],
)
def test_executor_loss_before_each_write_does_not_change_result(
    spark, odd_dir, monkeypatch, name
):
    expected = QUERIES[name].run(spark, odd_dir).toArrow()
    original_make_folder = files.make_folder

    def make_folder_after_executor_loss(*args, **kwargs):
        simulate_executor_loss(spark)
        original_make_folder(*args, **kwargs)

    monkeypatch.setattr(files, "make_folder", make_folder_after_executor_loss)
    result_df = QUERIES[name].run(spark, odd_dir)
    simulate_executor_loss(spark)
    assert_same_result(result_df, expected)
