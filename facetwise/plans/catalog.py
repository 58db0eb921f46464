"""Cleaning and data quality profiling queries for the raw catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from facetwise.domain import FIELDS, MEASURES, NUMERIC_COLUMNS, STONE_COLUMNS
from facetwise.functions.stones import is_valid
from facetwise.jobs import features, layers, reports
from facetwise.operators import cleaning, drift, patterns, profiling
from facetwise.operators.frames import repartition_small_input
from facetwise.operators.split_checks import LIMITS
from facetwise.plans.inputs import read_raw_catalog
from facetwise.sources.readers import read_table, table_path
from facetwise.sources.storage import materialize, scratch_folder


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build typed features for the catalog's valid stones, and flag whether the table was published."""
    catalog_path = table_path(data_dir, "stones_raw")
    output_dir = scratch_folder(spark, "feature-table")
    result = features.build_features(spark, catalog_path, output_dir, on_failure="warn")
    return result.features.withColumn("published", lit(result.published))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows excluded from the feature table, with their rejection reasons."""
    return cleaning.get_rejected_rows(read_raw_catalog(spark, data_dir))


def inference_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row's features as used for scoring, with invalid values set to null."""
    stones = cleaning.parse_features(read_raw_catalog(spark, data_dir))
    return stones.select("row_id", *cleaning.cast_to_storage_types([*FIELDS, "volume"]))


def build_typed_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed layer from rows whose cells are all well formed, without semantic validation."""
    return layers.build_typed_layer(
        spark, table_path(data_dir, "stones_raw"), scratch_folder(spark, "typed-layer")
    )


def cell_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and out-of-range cells per source and column."""
    return cleaning.count_cell_states(read_raw_catalog(spark, data_dir))


def mask_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each character pattern per column."""
    raw_catalog = read_table(spark, data_dir, "stones_raw")
    return patterns.mask_frequencies(
        repartition_small_input(raw_catalog), STONE_COLUMNS, raw_catalog.count()
    )


def mask_cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each column's dominant pattern and type, and the number of nonconforming cells."""
    return reports.report_masks(
        spark, table_path(data_dir, "stones_raw"), scratch_folder(spark, "masks")
    )


def missing_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile actual and expected missing value counts per column after pattern-based cleaning."""
    return patterns.reconcile_empty_cells(read_raw_catalog(spark, data_dir))


def mixed_type_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which columns mix numeric and non-numeric values, and how common the minority type is."""
    return profiling.mixed_type_counts(read_raw_catalog(spark, data_dir), STONE_COLUMNS)


def numeric_summary_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and distinct counts of the numeric columns in a single pass."""
    return profiling.sketch_summary(
        cleaning.parse_numbers(read_raw_catalog(spark, data_dir)), NUMERIC_COLUMNS
    )


def source_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the drift between each source's valid values and those of the whole catalog."""
    validity_checks = {name: is_valid(name) for name in MEASURES} | {
        "price": col("price") > 0
    }
    valid_values = cleaning.parse_numbers(read_raw_catalog(spark, data_dir)).select(
        "source_id",
        *(
            when(condition, col(name)).alias(name)
            for name, condition in validity_checks.items()
        )
    )
    distances = drift.sketched_distance_to_whole(
        materialize(valid_values, "numbers"), NUMERIC_COLUMNS, ["source_id"]
    )
    return distances.withColumn("drifted", col("ks") >= LIMITS.of_column())
