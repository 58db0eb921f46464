"""Pattern-based profiling and cleaning of a raw catalog whose column semantics are not yet known."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, struct, when

from facetwise.functions.text import (
    MISSING_LABEL,
    character_mask,
    is_missing,
    infer_mask_type,
    matches,
)
from facetwise.functions.values import finite_or_null
from facetwise.operators.frames import with_columns_no_pushdown, melt
from facetwise.operators.profiling import aggregate_per_column
from facetwise.sources.schemas import TYPED_CATALOG_TYPES

# Validation regex for each catalog column. The carat pattern rejects stones
# under one carat; lengths must contain a non-zero digit.
LENGTH_PATTERN = r"(?=.*[1-9])[0-9]{0,3}\.[0-9]+"
CELL_PATTERNS = {
    "carat": r"[1-9](\.[0-9]+)?",
    "cut": r"[A-Za-z]++\s*[A-Za-z]*",
    "color": r"[A-Ja-j]",
    "clarity": r"[A-Za-z]{1,3}[0-9]?",
    "depth_pct": r"[0-9]+\.[0-9]+",
    "table_pct": r"[0-9]+\.[0-9]+",
    "price": r"[1-9][0-9]*",
    "x": LENGTH_PATTERN,
    "y": LENGTH_PATTERN,
    "z": LENGTH_PATTERN,
}

# Expected null count per column after cleaning with these patterns.
EXPECTED_EMPTY_CELLS = {
    "carat": 70,
    "cut": 153,
    "color": 227,
    "clarity": 277,
    "depth_pct": 307,
    "table_pct": 251,
    "price": 273,
    "x": 142,
    "y": 147,
    "z": 54,
}

# A mask that covers less than this percentage of the rows is atypical.
ATYPICAL_PCT = 5


def mask_frequencies(
    raw_df: DataFrame, columns: Sequence[str], n_rows: int
) -> DataFrame:
    """Count the character masks of each text column of a table with ``n_rows`` rows."""
    return (
        melt(raw_df, columns)
        .groupBy("column_name", character_mask(col("value")).alias("mask"))
        .agg(count("*").alias("n_cells"))
        .withColumn("share", col("n_cells") / max(n_rows, 1))
    )


def _is_atypical(atypical_pct: float):
    return (col("mask") != MISSING_LABEL) & (col("share") < atypical_pct / 100)


def atypical_masks(
    frequencies_df: DataFrame, atypical_pct: float = ATYPICAL_PCT
) -> DataFrame:
    return frequencies_df.filter(_is_atypical(atypical_pct))


def mask_report(
    frequencies_df: DataFrame, atypical_pct: float = ATYPICAL_PCT
) -> DataFrame:
    """Summarise ``mask_frequencies`` per column: most frequent mask, inferred type, atypical and missing counts."""
    is_atypical = _is_atypical(atypical_pct)

    def count_cells(condition):
        return F.sum(when(condition, col("n_cells")).otherwise(0))

    top_mask = F.min(struct(-col("n_cells"), "mask"))["mask"]
    n_missing = count_cells(col("mask") == MISSING_LABEL)
    return frequencies_df.groupBy("column_name").agg(
        top_mask.alias("top_mask"),
        F.max("n_cells").alias("top_count"),
        infer_mask_type(top_mask).alias("kind"),
        count_if(is_atypical).alias("n_atypical_masks"),
        count_cells(is_atypical).alias("n_atypical_cells"),
        n_missing.alias("n_missing"),
        (100 * n_missing / F.sum("n_cells")).alias("missing_pct"),
    )


def cast_by_pattern(
    raw_df: DataFrame,
    patterns: Mapping[str, str] = CELL_PATTERNS,
    types: Mapping[str, str] = TYPED_CATALOG_TYPES,
) -> DataFrame:
    """Cast each column to its target type. Missing, malformed or overflowing values become null."""

    def cast_column(name: str):
        cell = col(name)
        return when(
            ~is_missing(cell) & matches(cell, patterns[name]),
            cell.try_cast(types[name]),
        )

    float_cols = {
        name: finite_or_null(col(name))
        for name in patterns
        if types[name] in ("float", "double")
    }
    return with_columns_no_pushdown(
        raw_df, {name: cast_column(name) for name in patterns}
    ).withColumns(float_cols)


def reconcile_empty_cells(
    raw_df: DataFrame,
    expected_counts: Mapping[str, int] = EXPECTED_EMPTY_CELLS,
    patterns: Mapping[str, str] = CELL_PATTERNS,
) -> DataFrame:
    """Compare each column's total of missing and malformed cells with its expected count."""

    def build_aggregates(name: str):
        missing = is_missing(col(name))
        return {
            "n_missing": count_if(missing),
            "n_malformed": count_if(~missing & ~matches(col(name), patterns[name])),
            "n_expected": lit(expected_counts[name]).cast("bigint"),
        }

    return (
        aggregate_per_column(raw_df, expected_counts, build_aggregates)
        .withColumn("surplus", expr("n_missing + n_malformed - n_expected"))
        .withColumn("as_expected", col("surplus") == 0)
    )
