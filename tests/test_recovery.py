"""Tests that order-dependent results stay the same when an executor's shuffle files and cached blocks are lost."""

from pyspark.sql import SparkSession

from starmart.operators.numbering import assign_surrogate_keys, with_running_total
from starmart.scratch import cached, stage
from tests.comparing import rows


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does when it loses its only executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def test_surrogate_keys_and_running_totals_are_stable_after_executor_loss(
    spark, many_partitions
):
    # Nondeterministic input: recomputing it would produce different values and partition assignments.
    random_expr = (
        "CAST(double(reflect('java.lang.Math', 'random')) * 1e6 AS bigint) AS value"
    )
    nondeterministic_df = (
        spark.range(500).selectExpr("id", random_expr).repartition("value")
    )
    results = [
        assign_surrogate_keys(nondeterministic_df, "key"),
        with_running_total(nondeterministic_df, "value", ["value", "id"]),
        stage(nondeterministic_df),
    ]
    before = list(map(rows, results))
    simulate_executor_loss(spark)
    assert list(map(rows, results)) == before


def test_cached_dataframe_is_recomputed_after_executor_loss(spark):
    with cached(spark.range(100).repartition(4)) as cached_df:
        before = rows(cached_df)
        simulate_executor_loss(spark)
        assert rows(cached_df) == before
