"""Outlier detection using interquartile range (IQR) fences."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from facetwise.operators.frames import broadcast_join_groups, melt
from facetwise.operators.quantiles import QUARTILES, quantiles

# Distance of the fences from the quartiles, as a multiple of the IQR.
WHISKER_IQR_MULTIPLIER = 1.5
EXTREME_IQR_MULTIPLIER = 3.0


def with_fences(df: DataFrame, by: Sequence[str], iqr_multiplier: float) -> DataFrame:
    """Add per-group quartiles, fences and flags for a ``value`` outside them, for a small number of groups."""
    fences = {
        group: (
            q1,
            median,
            q3,
            q1 - iqr_multiplier * (q3 - q1),
            q3 + iqr_multiplier * (q3 - q1),
        )
        for group, (q1, median, q3) in quantiles(df, "value", QUARTILES, by).items()
    }
    schema = "q1 double, median double, q3 double, low_fence double, high_fence double"
    return broadcast_join_groups(df, by, fences, schema).withColumns(
        {
            "below": col("value") < col("low_fence"),
            "above": col("value") > col("high_fence"),
        }
    )


def find_outliers(
    df: DataFrame, by: Sequence[str], iqr_multiplier: float = EXTREME_IQR_MULTIPLIER
) -> DataFrame:
    """Return the rows whose ``value`` is strictly outside their group's fences."""
    return with_fences(df, by, iqr_multiplier).filter("below OR above")


def count_outliers(
    df: DataFrame, by: Sequence[str], iqr_multiplier: float = EXTREME_IQR_MULTIPLIER
) -> DataFrame:
    """Return each group's fences with the count and fraction of values outside them."""
    return (
        with_fences(df, by, iqr_multiplier)
        .groupBy(*by, "low_fence", "high_fence")
        .agg(
            count_if("below").alias("n_below"),
            count_if("above").alias("n_above"),
            expr("count_if(below OR above) / count(value)").alias("outlier_share"),
        )
    )


def outlier_label_distribution(
    df: DataFrame,
    by: Sequence[str],
    grade_cols: Sequence[str],
    iqr_multiplier: float = EXTREME_IQR_MULTIPLIER,
) -> DataFrame:
    """Return the label distribution of each grade column among each group's outliers."""
    return (
        melt(
            find_outliers(df, by, iqr_multiplier), grade_cols, "grade", "label", keep=by
        )
        .groupBy(*by, "grade", "label")
        .agg(count("*").alias("n_outliers"))
        .withColumn(
            "share",
            col("n_outliers")
            / F.sum("n_outliers").over(Window.partitionBy(*by, "grade")),
        )
    )


def box_statistics(
    df: DataFrame, by: Sequence[str], iqr_multiplier: float = WHISKER_IQR_MULTIPLIER
) -> DataFrame:
    """Compute box plot statistics per group. Whiskers end at the most extreme values inside the fences."""
    return (
        with_fences(df, by, iqr_multiplier)
        .groupBy(*by)
        .agg(
            count("value").alias("n_rows"),
            expr("min(if(below, q1, least(value, q1)))").alias("low_whisker"),
            *(F.min(name).alias(name) for name in ("q1", "median", "q3")),
            expr("max(if(above, q3, greatest(value, q3)))").alias("high_whisker"),
            expr("count_if(below OR above)").alias("n_outliers"),
        )
    )
