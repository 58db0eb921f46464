"""Table-level data quality checks to run before modelling."""

import itertools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col

from facetwise.domain import GRADES, MEASURES, STONE_COLUMNS
from facetwise.functions.stones import is_valid_feature_row
from facetwise.functions.text import is_missing
from facetwise.functions.values import is_true
from facetwise.operators.frames import alias_columns, create_local_df
from facetwise.operators.moments import correlations
from facetwise.operators.predictive_power import single_input_power
from facetwise.operators.profiling import distinct_counts, duplicate_counts
from facetwise.session import run_concurrently

MAX_CORRELATION = 0.9
# A single feature that reduces the error by more than this fraction probably leaks the target (price).
MAX_POWER = 0.8


def special_char_ratios(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the fraction of rows per column whose value is present but has no ASCII letter or digit."""
    ratio_exprs = {
        name: avg(
            (~is_missing(col(name)) & ~col(name).rlike("[A-Za-z0-9]")).cast("int")
        )
        for name in columns
    }
    return df.agg(*alias_columns(ratio_exprs)).first().asDict()


def run_integrity_checks(
    stones_df: DataFrame, max_correlation: float = MAX_CORRELATION
) -> DataFrame:
    """Flag constant columns, values with only special characters, duplicate rows and nearly collinear measures."""
    n_distinct, special_ratios, row_counts, pearson = run_concurrently(
        stones_df.sparkSession,
        lambda: distinct_counts(stones_df, STONE_COLUMNS),
        lambda: special_char_ratios(stones_df, GRADES),
        lambda: duplicate_counts(stones_df, STONE_COLUMNS),
        lambda: correlations(stones_df.filter(is_valid_feature_row()), MEASURES),
    )
    duplicate_ratios = {
        "all": (
            row_counts["n_duplicates"] / row_counts["n_rows"]
            if row_counts["n_rows"]
            else None
        )
    }
    pair_correlations = {
        f"{a}:{b}": pearson[a, b] for a, b in itertools.combinations(MEASURES, 2)
    }
    checks = [
        ("single_value", n_distinct, lambda count: count <= 1),
        ("special_text", special_ratios, lambda ratio: ratio > 0),
        ("duplicates", duplicate_ratios, lambda ratio: ratio > 0),
        ("correlation", pair_correlations, lambda r: abs(r) > max_correlation),
    ]
    return create_local_df(
        stones_df.sparkSession,
        [
            (check, subject, score, score is not None and is_flagged(score))
            for check, scores, is_flagged in checks
            for subject, score in scores.items()
        ],
        "check_name string, subject string, score double, flagged boolean",
    )


def detect_target_leakage(
    stones_df: DataFrame, max_power: float = MAX_POWER
) -> DataFrame:
    """Score the predictive power of volume and each measure and grade, flagging scores above ``max_power``."""
    power_df = single_input_power(
        stones_df, [], "stone_id", [*MEASURES, "volume"], GRADES
    )
    return power_df.withColumn("flagged", is_true(col("power") > max_power))
