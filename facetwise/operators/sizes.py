"""Stone size bands and consistency checks on stone measurements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, lit, rint

from facetwise.domain import DIMENSION_COLUMNS, MEASURES
from facetwise.functions.stones import (
    as_double,
    depth_discrepancy,
    implied_depth,
    column_swap_conditions,
)
from facetwise.functions.values import normalize_missing_values
from facetwise.operators.binning import with_quantile_bin
from facetwise.operators.frames import broadcast_join_groups, melt_numeric
from facetwise.operators.quantiles import MEDIAN, quantiles

SIZE_BANDS = 6
# Recorded and implied depth match if they differ by less than this many percentage points.
CLOSE_DEPTH_GAP = 0.5


def size_band_profiles(stones_df: DataFrame, n_bands: int = SIZE_BANDS) -> DataFrame:
    """Bin stones into roughly equal-frequency carat bands and return the median of each measure per band."""
    binned_df = with_quantile_bin(stones_df, "carat", n_bands)
    melted_df = melt_numeric(binned_df, MEASURES, keep=["bin_no"])
    medians = quantiles(melted_df, "value", [MEDIAN], ["bin_no", "column_name"])
    band_medians = {
        (band,): [medians[band, name][0] for name in MEASURES] for band, _ in medians
    }
    counts_df = binned_df.groupBy("bin_no", "low_edge", "high_edge").agg(
        count("*").alias("n_rows")
    )
    return broadcast_join_groups(
        counts_df,
        ["bin_no"],
        band_medians,
        ", ".join(f"{name} double" for name in MEASURES),
    )


def audit_geometry(stones_df: DataFrame) -> DataFrame:
    """Return a one-row summary of recorded versus implied depth and of suspected column swaps."""
    required_cols = ["carat", "depth_pct", *DIMENSION_COLUMNS]
    valid_df = (
        stones_df.withColumns(normalize_missing_values(stones_df, required_cols))
        .dropna(subset=required_cols)
        .filter(as_double("x") + as_double("y") != 0)
        .withColumn("gap", depth_discrepancy())
    )
    [median_gap] = quantiles(valid_df, "gap", [MEDIAN]).get((), [None])
    return valid_df.agg(
        count("*").alias("n_rows"),
        count_if(rint(implied_depth()) == rint("depth_pct")).alias("n_rounded_match"),
        avg((col("gap") < CLOSE_DEPTH_GAP).cast("int")).alias("close_share"),
        avg("gap").alias("mean_gap"),
        lit(median_gap).cast("double").alias("median_gap"),
        F.max("gap").alias("max_gap"),
        *(
            count_if(condition).alias(f"n_{name}")
            for name, condition in column_swap_conditions().items()
        ),
        avg((col("carat") == 1).cast("int")).alias("one_carat_share"),
    )
