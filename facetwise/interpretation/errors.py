"""Prediction error analysis for the stored model, by segment and over time."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    trunc,
    try_divide,
)

from facetwise.domain import GRADES
from facetwise.functions.metrics import percent_error, residual
from facetwise.functions.stones import volume
from facetwise.functions.values import to_utc_date
from facetwise.models.base import PREDICTION_COLUMN
from facetwise.models.stored import StoredModel
from facetwise.operators.binning import band_label, histograms
from facetwise.operators.cleaning import filter_priced_listings
from facetwise.operators.drift import ks_distance
from facetwise.operators.frames import melt, rank_report
from facetwise.operators.split_checks import LIMITS
from facetwise.sources.storage import materialize

CARAT_BAND_EDGES = (0, 0.5, 1, 1.5, 2, 2.5)
RESIDUAL_BINS = 60

# A segment is weak if its MAPE exceeds the overall MAPE by this factor and its sample is large enough.
WEAK_SEGMENT_RATIO = 1.25
MIN_SEGMENT_ROWS = 20


def _errors_by_segment(stones: DataFrame, model: StoredModel, traits: int) -> DataFrame:
    """Compute MAPE per segment, grouping by the carat band and three grades taken ``traits`` at a time."""
    grouped_df = (
        stones.withColumn(PREDICTION_COLUMN, model.price())
        .groupBy(band_label(col("carat"), CARAT_BAND_EDGES).alias("carat"), *GRADES)
        .agg(count("*").alias("n"), F.sum(F.abs(percent_error())).alias("error"))
    )
    grouping_sets = itertools.combinations(["carat", *GRADES], traits)
    dimensions = {":".join(names): concat_ws(":", *names) for names in grouping_sets}
    # Each dimension covers every stone exactly once, so its segments sum to the overall totals.
    dimension_window = Window.partitionBy("dimension")
    overall_mape = F.sum("error").over(dimension_window) / F.sum("n_rows").over(
        dimension_window
    )
    mape = col("error") / col("n_rows")
    return (
        melt(grouped_df, dimensions, "dimension", "segment", keep=["n", "error"])
        .groupBy("dimension", "segment")
        .agg(F.sum("n").alias("n_rows"), F.sum("error").alias("error"))
        .withColumns({"mape_pct": mape, "ratio": try_divide(mape, overall_mape)})
        .drop("error")
    )


def _rank_segments_by_error(segments_df: DataFrame) -> DataFrame:
    return rank_report(
        segments_df, lambda row: (-row.mape_pct, row.dimension, row.segment)
    )


def segment_errors(stones: DataFrame, model: StoredModel) -> DataFrame:
    """Return the MAPE of each carat band and grade label, highest first, with its ratio to the overall MAPE."""
    return _rank_segments_by_error(_errors_by_segment(stones, model, traits=1))


def weak_segments(
    stones: DataFrame,
    model: StoredModel,
    min_ratio: float = WEAK_SEGMENT_RATIO,
    min_rows: int = MIN_SEGMENT_ROWS,
) -> DataFrame:
    """Return two-feature segments (e.g. high carat, poor cut) with MAPE above ``min_ratio`` times the overall MAPE."""
    segments_df = _errors_by_segment(stones, model, traits=2)
    return _rank_segments_by_error(
        segments_df.filter((col("ratio") > min_ratio) & (col("n_rows") >= min_rows))
    )


def residual_histogram(
    stones: DataFrame, model: StoredModel, bins: int = RESIDUAL_BINS
) -> DataFrame:
    """Return a histogram of residuals (predicted minus actual price)."""
    residuals_df = stones.withColumn(PREDICTION_COLUMN, model.price()).select(
        residual().alias("residual")
    )
    return histograms(materialize(residuals_df, "residuals"), ["residual"], bins).drop(
        "column_name"
    )


def monthly_errors(
    raw_df: DataFrame, model: StoredModel, max_drift: float = LIMITS.label_drift
) -> DataFrame:
    """Return error metrics per listing month, with price drift (KS distance) relative to the first month."""
    # Parse and score the listings once; both the error metrics and drift derive from this aggregate.
    monthly_prices_df = materialize(
        filter_priced_listings(raw_df.filter("listed_at IS NOT NULL"))
        .withColumn("volume", volume())
        .withColumn(PREDICTION_COLUMN, model.price())
        .groupBy(
            trunc(to_utc_date(col("listed_at")), "month").alias("month_start"),
            col("price").alias("value"),
        )
        .agg(
            count("*").alias("n"),
            F.sum(F.abs(residual())).alias("miss"),
            F.sum(residual()).alias("excess"),
        ),
        "monthly-prices",
    )
    errors_df = monthly_prices_df.groupBy("month_start").agg(
        F.sum("n").alias("n_rows"),
        expr("sum(miss) / sum(n)").alias("mae"),
        expr("100 * sum(miss / value) / sum(n)").alias("mape_pct"),
        expr("100 * sum(excess / value) / sum(n)").alias("bias_pct"),
    )
    months = sorted(
        month
        for [month] in monthly_prices_df.select("month_start").distinct().collect()
    )
    exploded_months = explode(array(*map(lit, months)).cast("array<date>"))
    baseline_df = monthly_prices_df.filter(
        col("month_start").isin(months[:1])
    ).withColumn("month_start", exploded_months)
    comparison_df = (
        baseline_df.selectExpr("month_start", "value", "n AS n_train", "0 AS n_test")
        .unionByName(
            monthly_prices_df.selectExpr(
                "month_start", "value", "0 AS n_train", "n AS n_test"
            )
        )
        .groupBy("month_start", "value")
        .agg(F.sum("n_train").alias("n_train"), F.sum("n_test").alias("n_test"))
    )
    drift_df = ks_distance(comparison_df, ["month_start"]).select(
        "month_start", col("ks").alias("price_ks")
    )
    return errors_df.join(drift_df, "month_start").withColumn(
        "drifted", col("price_ks") >= max_drift
    )
