"""Column profiling for any table: counts, moments, quartiles and frequent values."""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    skewness,
    sqrt,
    stddev_samp,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType, StructType

from facetwise.functions.metrics import has_multiple_values
from facetwise.functions.text import MISSING_LABEL, is_missing, null_if_missing
from facetwise.functions.values import normalize_missing_values, parse_finite_number
from facetwise.operators.frames import (
    alias_columns,
    coalesce_to_parallelism,
    create_local_df,
    melt,
    melt_numeric,
)
from facetwise.operators.quantiles import QUARTILES, column_quantiles
from facetwise.session import run_concurrently

PROFILE_SCHEMA = """
    column_name string, kind string, n_present bigint, n_missing bigint, n_distinct bigint,
    n_zero bigint, n_negative bigint, mean double, std double, skewness double, min_value double,
    q1 double, median double, q3 double, max_value double, top_label string, top_count bigint
"""

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6%.
DISTINCT_SKETCH_BITS = 15
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def numeric_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def text_columns(df: DataFrame) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def aggregate_per_column(
    df: DataFrame,
    columns: Iterable[str],
    build_aggregates: Callable[[str], Mapping[str, Column]],
) -> DataFrame:
    """Compute the same named aggregates for each column in a single pass, returning one row per column."""
    structs = (
        struct(lit(name).alias("column_name"), *alias_columns(build_aggregates(name)))
        for name in columns
    )
    return df.agg(array(*structs).alias("rows")).select(inline("rows"))


def sketch_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact count, min and max with approximate quartiles and distinct counts in a single pass."""

    def build_aggregates(name: str) -> dict[str, Column]:
        hashed = when(col(name).isNotNull(), xxhash64(name))
        quartiles = percentile_approx(
            name, [float(p) for p in QUARTILES], QUANTILE_ACCURACY
        )
        return {
            "n_numbers": count(name),
            "n_distinct": hll_sketch_estimate(
                hll_sketch_agg(hashed, DISTINCT_SKETCH_BITS)
            ),
            "min_value": F.min(name),
            "q1": quartiles[0],
            "median": quartiles[1],
            "q3": quartiles[2],
            "max_value": F.max(name),
        }

    return aggregate_per_column(coalesce_to_parallelism(df), columns, build_aggregates)


def label_frequencies(
    df: DataFrame, columns: Sequence[str], name_col: str = "column_name"
) -> DataFrame:
    """Count ``n_rows`` per ``label`` in each text column. Missing values share one label."""
    label = coalesce(null_if_missing(col("value")), lit(MISSING_LABEL))
    return (
        melt(df, columns, name_col)
        .groupBy(name_col, label.alias("label"))
        .agg(count("*").alias("n_rows"))
    )


def label_summary(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    """Return each text column's non-missing count, distinct count and mode (ties go to the smallest label)."""
    summary_df = (
        label_frequencies(df, columns)
        .filter(col("label") != MISSING_LABEL)
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_present"),
            count("*").alias("n_distinct"),
            F.min(struct(-col("n_rows"), "label"))["label"].alias("top_label"),
            F.max("n_rows").alias("top_count"),
        )
    )
    return {row.column_name: row for row in summary_df.collect()}


def most_frequent_labels(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    return {name: row.top_label for name, row in label_summary(df, columns).items()}


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return the exact number of distinct non-missing values per column."""
    counts = {
        name: count_distinct(value)
        for name, value in normalize_missing_values(df, columns).items()
    }
    return df.agg(*alias_columns(counts)).first().asDict()


def duplicate_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, int]:
    """Return ``n_rows`` and ``n_duplicates`` (total minus distinct rows), treating missing values as equal."""
    counts_df = df.groupBy(*alias_columns(normalize_missing_values(df, columns))).agg(
        count("*").alias("_n")
    )
    n_rows, n_distinct = counts_df.agg(
        coalesce(F.sum("_n"), lit(0)), count("*")
    ).first()
    return {"n_rows": n_rows, "n_duplicates": n_rows - n_distinct}


def mixed_type_counts(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the missing, numeric and non-numeric values in each text column."""
    cells_df = melt(raw_df, columns).select(
        "column_name",
        is_missing(col("value")).alias("missing"),
        parse_finite_number(col("value")).isNotNull().alias("number"),
    )
    return (
        cells_df.groupBy("column_name")
        .agg(
            count_if("missing").alias("n_missing"),
            count_if("number").alias("n_numbers"),
            count_if(~col("missing") & ~col("number")).alias("n_other"),
        )
        .withColumn(
            "minority_share",
            expr("try_divide(least(n_numbers, n_other), n_numbers + n_other)"),
        )
        .withColumn("mixed", expr("n_numbers > 0 AND n_other > 0"))
    )


def _collect_numeric_summary(df: DataFrame, columns: Sequence[str]) -> dict[str, Row]:
    n = count("value").cast("double")
    sample_skewness = skewness("value") * sqrt(n * (n - 1)) / (n - 2)
    summary_df = (
        melt_numeric(df, columns)
        .groupBy("column_name")
        .agg(
            count("value").alias("n_present"),
            count_if(col("value") == 0).alias("n_zero"),
            count_if(col("value") < 0).alias("n_negative"),
            avg("value").alias("mean"),
            when(has_multiple_values("value"), stddev_samp("value"))
            .when(n > 1, 0.0)
            .alias("std"),
            when(has_multiple_values("value") & (n > 2), sample_skewness).alias(
                "skewness"
            ),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    return {row.column_name: row for row in summary_df.collect()}


def profile(df: DataFrame) -> DataFrame:
    """Return one row of exact statistics per numeric or text column, computed over its non-missing values."""
    numeric_cols = numeric_columns(df)
    text_cols = text_columns(df)
    normalized_df = df.withColumns(normalize_missing_values(df, numeric_cols))
    n_rows, summaries, n_distinct, quartiles, label_summaries = run_concurrently(
        df.sparkSession,
        df.count,
        lambda: (
            _collect_numeric_summary(normalized_df, numeric_cols)
            if numeric_cols
            else {}
        ),
        lambda: distinct_counts(df, numeric_cols) if numeric_cols else {},
        lambda: (
            column_quantiles(normalized_df, numeric_cols, QUARTILES)
            if numeric_cols
            else {}
        ),
        lambda: label_summary(df, text_cols) if text_cols else {},
    )
    summaries |= label_summaries

    def build_profile_row(name: str) -> dict:
        row = {"column_name": name, "kind": "grade", "n_present": 0, "n_distinct": 0}
        if name in numeric_cols:
            row.update(
                kind="numeric", n_zero=0, n_negative=0, n_distinct=n_distinct[name]
            )
            row.update(zip(("q1", "median", "q3"), quartiles.get(name, ())))
        if name in summaries:
            row.update(summaries[name].asDict())
        return row | {"n_missing": n_rows - row["n_present"]}

    schema = StructType.fromDDL(PROFILE_SCHEMA)
    rows = [
        build_profile_row(name)
        for name in df.columns
        if name in numeric_cols + text_cols
    ]
    return create_local_df(
        df.sparkSession, [list(map(row.get, schema.names)) for row in rows], schema
    )
