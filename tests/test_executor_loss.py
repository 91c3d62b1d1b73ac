"""Tests that multi-step jobs recover from losing executor shuffle files and cached blocks."""

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.support.compare import assert_same_rows
from tremorlake.registry import get_all_jobs


def simulate_executor_loss(spark):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)


@pytest.mark.parametrize(
    "name", ["decluster_catalogue", "earthquake_sequences", "quiet_periods_by_country"]
)
def test_recovers_from_executor_loss_after_each_checkpoint(
    spark, odd_data, monkeypatch, name
):
    expected = get_all_jobs()[name](spark, odd_data).collect()
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_with_executor_loss)
    result_df = get_all_jobs()[name](spark, odd_data)
    for _ in range(2):
        assert_same_rows(result_df.collect(), expected)
        simulate_executor_loss(spark)
