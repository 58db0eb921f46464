"""Queries that create train/test splits and validate externally proposed ones."""

from pyspark.sql import DataFrame, SparkSession

from facetwise.functions.stones import stratum
from facetwise.jobs.reports import vet_splits
from facetwise.operators import split_checks, splitting
from facetwise.plans.inputs import (
    read_all_stones,
    read_proposed_splits,
    read_valid_stones,
)
from facetwise.sources.readers import table_path
from facetwise.sources.storage import scratch_folder


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out 20% of the valid stones, stratified by clarity and cut."""
    stones = read_valid_stones(spark, data_dir).select(
        "stone_id", stratum().alias("stratum")
    )
    return splitting.stratified_split(stones, "stone_id", "stratum")


def kfold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every stone to a fold for shuffled 3-, 5- and 10-fold cross-validation."""
    return splitting.assign_folds(
        read_all_stones(spark, data_dir).select("stone_id"), "stone_id", [3, 5, 10]
    )


def repeated_shuffle_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create ten independent 80/20 splits for measuring how much a score varies across splits."""
    return splitting.shuffle_splits(
        read_all_stones(spark, data_dir).select("stone_id"), "stone_id", repeats=10
    )


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 500 stones for previews."""
    return splitting.seeded_sample(
        read_all_stones(spark, data_dir), "stone_id", size=500
    )


def split_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each proposed split for size, leakage, unseen grades and drift."""
    splits_path = table_path(data_dir, "split_rows")
    output_dir = scratch_folder(spark, "split-gate")
    return vet_splits(spark, splits_path, output_dir, on_failure="warn")


def stratum_balance_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most imbalanced strata of each split."""
    return split_checks.stratum_gaps(read_proposed_splits(spark, data_dir))


def numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between train and test, per split and numeric column."""
    return split_checks.numeric_drift(read_proposed_splits(spark, data_dir))


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index between train and test, per split and numeric input."""
    return split_checks.population_stability(read_proposed_splits(spark, data_dir))


def grade_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure categorical drift between train and test, per split and grade."""
    return split_checks.grade_drift(read_proposed_splits(spark, data_dir))


def split_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect test rows in each split whose values or key also appear in the training set."""
    return split_checks.leakage(read_proposed_splits(spark, data_dir))


def unseen_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that appear only in the test set, and flag spelling variants."""
    return split_checks.unseen_grades(read_proposed_splits(spark, data_dir))


def predictive_power(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each input alone predicts the price in each split's train and test sets."""
    return split_checks.power_by_side(read_proposed_splits(spark, data_dir))
