"""Temporarily override a config value on the shared SparkSession."""

from contextlib import contextmanager


@contextmanager
def spark_setting(spark, name: str, value: str):
    original_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, original_value)
