"""Stone counts and price statistics by grade."""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, regr_intercept, regr_slope, when

from facetwise.domain import GRADE_SCALES, GRADES
from facetwise.functions.metrics import has_multiple_values
from facetwise.functions.stones import grade_rank, price_per_carat, encode_grade_label
from facetwise.operators.frames import create_local_df, melt
from facetwise.operators.profiling import label_frequencies

GRADE_PAIRS = (("clarity", "color"), ("clarity", "cut"), ("color", "cut"))


def melt_grades(stones_df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Unpivot the three grade columns into ``grade`` and ``label``, giving three rows per stone."""
    return melt(stones_df, GRADES, "grade", "label", keep)


def _with_rank(label_stats_df: DataFrame) -> DataFrame:
    rank = encode_grade_label(col("grade"), col("label")).alias("grade_rank")
    return label_stats_df.select("grade", "label", rank, *label_stats_df.columns[2:])


def grade_frequencies(stones_df: DataFrame) -> DataFrame:
    """Return the count and share of each raw label, including missing and unknown labels."""
    counts_df = label_frequencies(stones_df, GRADES, "grade")
    return _with_rank(counts_df).withColumn(
        "share", col("n_rows") / max(stones_df.count(), 1)
    )


def grade_crosstabs(
    stones_df: DataFrame, pairs: Sequence[tuple[str, str]] = GRADE_PAIRS
) -> DataFrame:
    """Cross-tabulate stones by label for each pair of grades, including zero counts."""
    # Safe to collect: at most 630 rank combinations, including those with a missing or unknown rank.
    combinations = (
        stones_df.groupBy(*(grade_rank(grade).alias(grade) for grade in GRADES))
        .count()
        .collect()
    )
    rows = []
    for row_grade, column_grade in pairs:
        counts = Counter()
        for combination in combinations:
            counts[combination[row_grade], combination[column_grade]] += combination[
                "count"
            ]
        rows += [
            (
                row_grade,
                column_grade,
                row_label,
                column_label,
                row_rank,
                column_rank,
                counts[row_rank, column_rank],
            )
            for row_rank, row_label in enumerate(GRADE_SCALES[row_grade])
            for column_rank, column_label in enumerate(GRADE_SCALES[column_grade])
        ]
    return create_local_df(
        stones_df.sparkSession,
        rows,
        "row_grade string, column_grade string, row_label string, column_label string, "
        "row_rank int, column_rank int, n_rows bigint",
    )


def grade_price_profile(stones_df: DataFrame) -> DataFrame:
    """Compute mean price, carat and price per carat, and a linear regression of price on carat, per label."""
    profile_df = (
        melt_grades(stones_df, ["carat", "price"])
        .groupBy("grade", "label")
        .agg(
            count("*").alias("n_rows"),
            avg("price").alias("mean_price"),
            avg("carat").alias("mean_carat"),
            avg(price_per_carat()).alias("mean_price_per_carat"),
            when(has_multiple_values("carat"), regr_slope("price", "carat")).alias(
                "slope"
            ),
            when(has_multiple_values("carat"), regr_intercept("price", "carat")).alias(
                "intercept"
            ),
        )
    )
    return _with_rank(profile_df)
