"""Shared readers that load query inputs from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from facetwise.functions.stones import is_valid_feature_row
from facetwise.models.base import to_input_rows
from facetwise.operators.frames import repartition_small_input
from facetwise.operators.splitting import split_by_id
from facetwise.operators.trials import scorable_estimates, with_true_price
from facetwise.sources.readers import read_table
from facetwise.sources.storage import scratch_folder
from facetwise.sources.writers import OutputFolder


def read_raw_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "stones_raw"))


def read_all_stones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stone_features")


def read_valid_stones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_all_stones(spark, data_dir).filter(is_valid_feature_row())


def read_fixed_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid stones as model input rows, assigning every fifth id to the test set."""
    return to_input_rows(
        read_valid_stones(spark, data_dir).withColumn("side", split_by_id())
    )


def read_proposed_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "split_rows")


def read_priced_estimates(
    spark: SparkSession, data_dir: str, *phases: str
) -> DataFrame:
    """Read estimates joined to their true prices. If phases are given, keep only their scorable estimates."""
    tables = read_table(spark, data_dir, "trial_estimates"), read_all_stones(
        spark, data_dir
    )
    return scorable_estimates(*tables, phases) if phases else with_true_price(*tables)


def create_output_folder(spark: SparkSession, purpose: str) -> OutputFolder:
    return OutputFolder(spark, scratch_folder(spark, purpose))
