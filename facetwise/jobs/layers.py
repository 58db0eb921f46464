"""Exploratory data cleaning: a typed layer, then a deduplicated layer without rows that have swapped columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from facetwise.domain import CATALOG_COLUMNS
from facetwise.operators.cleaning import distinct_stones
from facetwise.operators.frames import repartition_small_input
from facetwise.operators.patterns import cast_by_pattern
from facetwise.session import run_concurrently
from facetwise.sources.readers import read_catalog, read_parquet, with_row_id
from facetwise.sources.storage import materialize
from facetwise.sources.writers import OutputFolder

TYPED_LAYER = "typed"
CLEAN_LAYER = "clean"
TYPED_REPORT = "reports/typed_layer.json"
CLEAN_REPORT = "reports/clean_layer.json"


def build_typed_layer(
    spark: SparkSession, catalog_path: str, output_dir: str, *, multiline: bool = True
) -> DataFrame:
    """Cast the catalog columns and write the rows in which all ten values match their column's pattern."""
    output = OutputFolder(spark, output_dir)
    raw_df = repartition_small_input(
        with_row_id(read_catalog(spark, catalog_path, multiline=multiline))
    )
    parsed_df = materialize(
        cast_by_pattern(raw_df).select("row_id", *CATALOG_COLUMNS), "typed-cells"
    )
    null_counts, typed_df = run_concurrently(
        spark,
        parsed_df.agg(
            *(expr(f"count_if({name} IS NULL) AS {name}") for name in CATALOG_COLUMNS)
        ).first,
        lambda: output.write_table(TYPED_LAYER, parsed_df.dropna()),
    )
    output.write_report(TYPED_REPORT, {"missing_cells": null_counts.asDict()})
    return typed_df


def build_clean_layer(
    spark: SparkSession,
    table_path: str,
    output_dir: str,
    *,
    id_column: str = "stone_id",
) -> DataFrame:
    """Deduplicate a typed table, drop rows with swapped columns and write it. Outliers are valid data and are kept."""
    output = OutputFolder(spark, output_dir)
    typed_df = read_parquet(spark, table_path, [id_column, *CATALOG_COLUMNS])
    deduplicated_df = materialize(
        distinct_stones(typed_df, id_column), "distinct-stones"
    )
    counts, clean_df = run_concurrently(
        spark,
        deduplicated_df.selectExpr(
            "coalesce(sum(n_copies - 1), 0) AS duplicate_rows",
            "count_if(swapped) AS swapped_rows",
            "count_if(NOT swapped) AS kept_rows",
        ).first,
        lambda: output.write_table(
            CLEAN_LAYER,
            deduplicated_df.filter("NOT swapped").drop("n_copies", "swapped"),
        ),
    )
    output.write_report(CLEAN_REPORT, counts.asDict())
    return clean_df
