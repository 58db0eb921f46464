"""Test that results are unchanged when completed tasks are recomputed after losing their shuffle output."""

import random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import udf
from tests.settings import spark_setting


def collect_before_and_after_shuffle_loss(df: DataFrame) -> tuple[list[str], list[str]]:
    """Collect a DataFrame before and after unregistering the first map output of each of its shuffles."""
    spark = df.sparkSession
    tracker = spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker()
    shuffles = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
        tracker.shuffleStatuses()
    )
    with spark_setting(spark, "spark.sql.adaptive.enabled", "false"):
        existing_shuffle_ids = set(shuffles)
        result = df.repartition(3, df.columns[0])
        before = sorted(map(str, result.collect()))
        for shuffle_id in set(shuffles) - existing_shuffle_ids:
            if map_statuses := list(shuffles[shuffle_id].mapStatuses()):
                tracker.unregisterMapOutput(shuffle_id, 0, map_statuses[0].location())
        return before, sorted(map(str, result.collect()))


def test_shuffle_loss_exposes_nondeterministic_salt(spark):
    salt_udf = udf(lambda _: random.SystemRandom().randrange(100), "int")
    salted_df = spark.range(2000, numPartitions=2).withColumn("lane", salt_udf("id"))
    salt_values_df = spark.range(100).toDF("lane").hint("merge")
    before, after = collect_before_and_after_shuffle_loss(
        salted_df.join(salt_values_df, "lane").select("id")
    )
    assert before != after
