"""Price bands (prediction intervals) calibrated on observed errors, with separate bands for high-error segments."""

from collections.abc import Mapping
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, explode, lit, when

from facetwise.domain import DEFAULT_ERROR_PCT
from facetwise.functions.metrics import price_band
from facetwise.models.base import PREDICTION_COLUMN
from facetwise.operators.frames import broadcast_join_groups
from facetwise.operators.quantiles import quantiles

SEGMENTS = ("large", "fair_cut", "low_clarity", "other")
BAND_QUANTILES = (Fraction(1, 10), Fraction(9, 10))
# Segments with fewer rows fall back to the band calibrated on all rows.
MIN_CALIBRATION_ROWS = 20

_ALL_SEGMENTS = "all"


class Band(NamedTuple):
    low_factor: float
    high_factor: float
    n_calibration: int


def segment() -> Column:
    large, fair_cut, low_clarity, other = SEGMENTS
    return (
        when(col("carat") > 2.5, large)
        .when(col("cut") == "Fair", fair_cut)
        .when(col("clarity").isin("I1", "SI2"), low_clarity)
        .otherwise(other)
    )


def fit_bands(predictions_df: DataFrame) -> dict[str, Band]:
    """Compute exact quantiles of the actual-to-predicted price ratio per segment. Empty input produces no bands."""
    ratios_df = predictions_df.select(
        explode(array("segment", lit(_ALL_SEGMENTS))).alias("segment"),
        (col("price") / col(PREDICTION_COLUMN)).alias("ratio"),
    )
    row_counts = dict(ratios_df.groupBy("segment").count().collect())
    factors = quantiles(ratios_df, "ratio", BAND_QUANTILES, ["segment"])
    source_segments = {
        name: name if row_counts.get(name, 0) >= MIN_CALIBRATION_ROWS else _ALL_SEGMENTS
        for name in SEGMENTS
        if row_counts
    }
    return {
        name: Band(*factors[(source,)], row_counts[source])
        for name, source in source_segments.items()
    }


def with_bands(predictions_df: DataFrame, bands: Mapping[str, Band]) -> DataFrame:
    """Add ``low_price``, ``high_price`` and ``n_calibration`` to rows with a segment and a prediction."""
    bands_by_segment = {(name,): band for name, band in bands.items()}
    banded_df = broadcast_join_groups(
        predictions_df,
        ["segment"],
        bands_by_segment,
        "low_price double, high_price double, n_calibration bigint",
    )
    return banded_df.withColumns(
        {
            bound: col(PREDICTION_COLUMN) * col(bound)
            for bound in ("low_price", "high_price")
        }
    )


def compute_band_coverage(
    banded_df: DataFrame, flat_error_pct: float = DEFAULT_ERROR_PCT
) -> DataFrame:
    """Compute, per segment, the fraction of prices within the calibrated band and within a fixed-percentage band."""

    def coverage(low: Column, high: Column) -> Column:
        return avg(col("price").between(low, high).cast("int"))

    return banded_df.groupBy("segment").agg(
        count("*").alias("n_rows"),
        coverage(col("low_price"), col("high_price")).alias("in_learned_band"),
        coverage(*price_band(col(PREDICTION_COLUMN), flat_error_pct)).alias(
            "in_flat_band"
        ),
    )
