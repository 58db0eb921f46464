"""Parse and validate raw text rows into typed features.

Training and scoring share the same parsing but handle invalid values differently:
``clean_features`` drops the row, while ``parse_features`` keeps it and sets the value to null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, size, struct, when

from facetwise.domain import (
    CATALOG_COLUMNS,
    CLEANING_DEPTH_TOLERANCE,
    FEATURE_COLUMNS,
    FIELDS,
    GRADES,
    MEASURES,
    NUMERIC_COLUMNS,
    STONE_COLUMNS,
)
from facetwise.functions.stones import (
    all_of,
    depth_discrepancy,
    is_swapped,
    is_valid,
    volume,
)
from facetwise.functions.text import is_missing, parse_number
from facetwise.functions.values import (
    finite_or_null,
    is_true,
    matching_condition_names,
    normalize_missing_values,
)
from facetwise.operators.frames import alias_columns, with_columns_no_pushdown, melt
from facetwise.operators.joins import lookup_join, materialize_lookup
from facetwise.sources.schemas import FEATURE_TYPES
from facetwise.sources.storage import materialize

# A price's absolute value must be below this limit to be stored as a bigint.
PRICE_LIMIT = 1e18

CELL_STATES = ("missing", "unreadable", "out_of_range", "good")


def parse_numbers(
    raw: DataFrame, columns: Sequence[str] = NUMERIC_COLUMNS
) -> DataFrame:
    """Parse string columns as doubles. Unparseable and non-finite values become null."""
    parsed_df = with_columns_no_pushdown(
        raw, {name: parse_number(col(name)) for name in columns}
    )
    return parsed_df.withColumns({name: finite_or_null(col(name)) for name in columns})


def nullify_invalid_fields(parsed_df: DataFrame) -> DataFrame:
    """Set invalid fields to null and add ``volume`` where all three dimensions are valid."""
    validated_columns = {field: when(is_valid(field), col(field)) for field in FIELDS}
    return parsed_df.withColumns(validated_columns).withColumn("volume", volume())


def parse_features(raw: DataFrame) -> DataFrame:
    """Parse raw rows into features, keeping double precision. No rows are dropped."""
    return nullify_invalid_fields(parse_numbers(raw, MEASURES))


def cast_to_storage_types(columns: Sequence[str] = FEATURE_COLUMNS) -> list[Column]:
    """Return feature columns in storage order, cast to their storage types (floats and a truncated price)."""
    return [col(name).cast(FEATURE_TYPES[name]) for name in columns]


def has_valid_fields() -> Column:
    return all_of(is_valid(field) for field in FIELDS)


def has_storable_price() -> Column:
    return F.abs("price") < PRICE_LIMIT


def has_depth_mismatch(tolerance: float = CLEANING_DEPTH_TOLERANCE) -> Column:
    return depth_discrepancy() > tolerance


def filter_priced_listings(raw: DataFrame) -> DataFrame:
    """Return parsed rows with all nine fields valid and a positive price."""
    return parse_numbers(raw).filter(has_valid_fields() & (col("price") > 0))


def filter_consistent_rows(
    raw: DataFrame, depth_tolerance: float = CLEANING_DEPTH_TOLERANCE
) -> DataFrame:
    """Return parsed rows with valid values, no swapped columns and a depth that matches their dimensions."""
    return parse_numbers(raw).filter(
        has_valid_fields()
        & has_storable_price()
        & ~is_swapped()
        & ~has_depth_mismatch(depth_tolerance)
    )


def clean_features(
    raw: DataFrame,
    depth_tolerance: float = CLEANING_DEPTH_TOLERANCE,
    extra_cols: Sequence[str] = (),
) -> DataFrame:
    """Build the feature table by deduplicating consistent rows, keeping the lowest ``row_id`` per stone.

    Rows are filtered before the only shuffle, and deduplicated before they are cast to float.
    The columns in ``extra_cols`` are passed through from the retained row.
    """
    return (
        filter_consistent_rows(raw, depth_tolerance)
        .groupBy(*STONE_COLUMNS)
        .agg(
            F.min("row_id").alias("row_id"),
            *(min_by(name, "row_id").alias(name) for name in extra_cols),
        )
        .withColumn("volume", volume())
        .select("row_id", *cast_to_storage_types(), *extra_cols)
    )


def get_rejected_rows(
    raw: DataFrame, depth_tolerance: float = CLEANING_DEPTH_TOLERANCE
) -> DataFrame:
    """Return every row that ``clean_features`` drops, with the first matching rejection reason."""
    invalid_conditions = {field: ~is_true(is_valid(field)) for field in FIELDS}
    invalid_conditions["price"] = ~is_true(has_storable_price())
    validated_df = materialize(
        parse_numbers(raw).select(
            "row_id",
            "source_id",
            *STONE_COLUMNS,
            matching_condition_names(invalid_conditions).alias("bad_columns"),
        ),
        "judged-rows",
    )
    has_invalid_cell = size("bad_columns") > 0
    duplicates_df = (
        validated_df.filter(~has_invalid_cell)
        .groupBy(*STONE_COLUMNS)
        .agg(F.min("row_id").alias("first_row_id"), count("*").alias("n_copies"))
        .filter("n_copies > 1")
    )
    is_duplicate = col("first_row_id") < col("row_id")
    reason = (
        when(has_invalid_cell, "invalid_cell")
        .when(is_duplicate, "duplicate")
        .when(is_swapped(), "column_swap")
        .when(has_depth_mismatch(depth_tolerance), "geometry")
    )
    return (
        lookup_join(
            validated_df, materialize_lookup(duplicates_df), STONE_COLUMNS, "left"
        )
        .select(
            "row_id",
            "source_id",
            reason.alias("reason"),
            "bad_columns",
            when(is_duplicate, col("first_row_id")).alias("duplicate_of"),
        )
        .filter("reason IS NOT NULL")
    )


def count_cell_states(raw: DataFrame, by: Sequence[str] = ("source_id",)) -> DataFrame:
    """Count the cells in each of the ``CELL_STATES``, per group and stone column."""

    def encode_state(name: str) -> Column:
        is_readable = (
            is_true(is_valid(name)) if name in GRADES else col(name).isNotNull()
        )
        in_range = is_valid(name) if name in MEASURES else lit(True)
        return (
            when(col(f"{name}_missing"), 0)
            .when(~is_readable, 1)
            .when(~in_range, 2)
            .otherwise(3)
        )

    flagged_df = raw.withColumns(
        {f"{name}_missing": is_missing(col(name)) for name in STONE_COLUMNS}
    )
    # There are few distinct state patterns, so pre-aggregating them avoids unpivoting every row.
    patterns_df = (
        parse_numbers(flagged_df)
        .groupBy(*by, *(encode_state(name).alias(name) for name in STONE_COLUMNS))
        .agg(count("*").alias("n"))
    )
    aggs = {
        f"n_{name}": F.sum(when(col("value") == code, col("n")).otherwise(0))
        for code, name in enumerate(CELL_STATES)
    }
    aggs["fault_share"] = (F.sum("n") - aggs["n_good"]) / F.sum("n")
    return (
        melt(patterns_df, STONE_COLUMNS, keep=[*by, "n"])
        .groupBy(*by, "column_name")
        .agg(*alias_columns(aggs))
    )


def distinct_stones(typed_df: DataFrame, id_column: str) -> DataFrame:
    """Deduplicate the stones in a typed table, adding ``n_copies`` and ``swapped``.

    All representations of a missing value compare equal. The row with the lowest id is kept
    with its original values.
    """
    dedup_keys = normalize_missing_values(typed_df, CATALOG_COLUMNS)
    return (
        typed_df.groupBy(
            *(value.alias(f"_{name}") for name, value in dedup_keys.items())
        )
        .agg(
            min_by(struct(id_column, *CATALOG_COLUMNS), id_column).alias("first"),
            count("*").alias("n_copies"),
        )
        .select(
            "first.*",
            "n_copies",
            is_true(expr("_z = _carat OR _y = _depth_pct")).alias("swapped"),
        )
    )
