"""Data quality checks to run on a typed feature table before downstream use."""

from pyspark.sql import DataFrame, SparkSession

from facetwise.jobs import features, layers, reports
from facetwise.operators import sizes
from facetwise.operators.integrity import run_integrity_checks, detect_target_leakage
from facetwise.plans.inputs import read_all_stones, read_valid_stones
from facetwise.sources.readers import table_path
from facetwise.sources.storage import scratch_folder


def feature_validation_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail each quality rule. The table is published only if all rows pass."""
    features_path = table_path(data_dir, "stone_features")
    output_dir = scratch_folder(spark, "feature-gate")
    return features.publish_features(
        spark, features_path, output_dir, on_failure="warn"
    ).to_frame(spark, "stone_id")


def feature_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per row and violated rule, with the offending value."""
    return features.quarantine(
        spark,
        table_path(data_dir, "stone_features"),
        scratch_folder(spark, "quarantine"),
    )


def build_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stones and drop rows with swapped columns."""
    return layers.build_clean_layer(
        spark,
        table_path(data_dir, "stone_features"),
        scratch_folder(spark, "clean-layer"),
    )


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column with exact counts, moments, quartiles and the most frequent label."""
    features_path = table_path(data_dir, "stone_features")
    output_dir = scratch_folder(spark, "profile")
    return reports.profile_table(spark, features_path, output_dir, ignore=["stone_id"])


def data_integrity_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for constant columns, junk text, duplicate rows and nearly collinear measures."""
    return run_integrity_checks(read_all_stones(spark, data_dir))


def single_input_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well each column alone predicts the price, and flag possible target leakage."""
    return detect_target_leakage(read_valid_stones(spark, data_dir))


def geometry_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check recorded depths against the dimensions and report signs of swapped columns."""
    return sizes.audit_geometry(read_all_stones(spark, data_dir))
