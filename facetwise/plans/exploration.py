"""Exploratory data analysis queries for the stones. Most use valid rows only."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from facetwise.domain import GRADES, MEASURES, NUMERIC_COLUMNS
from facetwise.functions.stones import as_double
from facetwise.operators import binning, density, grades, moments, outliers, sizes
from facetwise.operators.frames import melt_numeric
from facetwise.plans.inputs import read_all_stones, read_valid_stones


def _prices_by_label(stones: DataFrame) -> DataFrame:
    return grades.melt_grades(stones.withColumn("value", as_double("price")), ["value"])


def grade_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each raw label per grade."""
    return grades.grade_frequencies(read_all_stones(spark, data_dir))


def grade_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stones per label pair to reveal rare and missing combinations."""
    return grades.grade_crosstabs(read_all_stones(spark, data_dir))


def grade_price_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price, size, price per carat and marginal price per carat for each label."""
    return grades.grade_price_profile(read_valid_stones(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson correlations between the measures, volume and price."""
    return moments.correlation_matrix(
        read_valid_stones(spark, data_dir), [*MEASURES, "volume", "price"]
    )


def carat_bin_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin stones into six size bands of roughly equal count, and return the typical stone of each."""
    return sizes.size_band_profiles(read_valid_stones(spark, data_dir))


def outlier_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's outlier bounds and count the stones outside them."""
    return outliers.count_outliers(
        melt_numeric(read_valid_stones(spark, data_dir), MEASURES, "measure"),
        ["measure"],
    )


def outlier_grade_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grade distribution of each measure's outliers. Outliers that share a grade are not noise."""
    values = melt_numeric(
        read_valid_stones(spark, data_dir), MEASURES, "measure", keep=GRADES
    )
    return outliers.outlier_label_distribution(values, ["measure"], GRADES)


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram with 30 equal-width bins for each measure and the price."""
    return binning.histograms(
        read_valid_stones(spark, data_dir), NUMERIC_COLUMNS, bins=30
    )


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for each measure, the overall price and the price per label."""
    stones = read_valid_stones(spark, data_dir)
    overall = melt_numeric(stones, NUMERIC_COLUMNS).withColumns(
        {"grade": lit("all"), "label": lit("all")}
    )
    per_label = _prices_by_label(stones).withColumn("column_name", lit("price"))
    return outliers.box_statistics(
        overall.unionByName(per_label), ["column_name", "grade", "label"]
    )


def density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a smoothed density for each measure and the price at 1,000 grid points."""
    values = melt_numeric(read_valid_stones(spark, data_dir), NUMERIC_COLUMNS)
    return density.density_curves(
        values, ["column_name"], points=1000, margin_ranges=0.5
    )


def price_violins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price density per label for violin plots."""
    densities = density.violin_densities(
        _prices_by_label(read_valid_stones(spark, data_dir)), ["grade", "label"]
    )
    return densities.withColumnRenamed("grid_value", "price_value")


def price_density_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the joint density of price and each measure, as a scalable alternative to a scatter plot."""
    densities = density.density_maps(
        read_valid_stones(spark, data_dir), MEASURES, against="price"
    )
    return densities.toDF(
        "measure", "measure_no", "price_no", "measure_value", "price_value", "density"
    )
