"""Parse and validate uploaded CSV files, stored as a headers table and a lines table.

Each file has its own header, which determines the positions of the nine fields in its lines.
All files are processed together, and line counts may be heavily skewed towards one file.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    asc_nulls_first,
    bool_and,
    coalesce,
    col,
    concat,
    count,
    count_if,
    expr,
    lit,
    posexplode,
    repeat,
    size,
    struct,
    transform,
    when,
)

from facetwise.domain import FIELDS, GRADE_SCALES, INPUTS, MEASURES
from facetwise.functions.csv_lines import unquote_cell, is_well_formed, split_raw_cells
from facetwise.functions.stones import normalize_label, volume
from facetwise.functions.text import (
    ascii_lower,
    is_blank,
    is_missing,
    parse_integer,
    trim_whitespace,
)
from facetwise.functions.values import is_true, matching_condition_names
from facetwise.operators.cleaning import parse_numbers, parse_features
from facetwise.operators.frames import with_columns_no_pushdown
from facetwise.operators.joins import lookup_join
from facetwise.session import get_parallelism

RESERVED_COLUMN = "predicted_price"
ACCEPTED = "admitted"

# Output files are partitioned into ranges of this many line numbers, so no single task writes all of a large file.
LINES_PER_PART = 1_000_000


def read_headers(uploads: DataFrame, *, tolerant: bool = False) -> DataFrame:
    """Parse each upload's header into column ``names``, field ``positions`` and missing fields (``lacking``).

    ``names`` is null for a blank or malformed header. ``tolerant`` ignores case and surrounding whitespace.
    """
    header = col("header_line")

    def parse_column_name(cell: Column) -> Column:
        return (
            ascii_lower(trim_whitespace(unquote_cell(cell)))
            if tolerant
            else unquote_cell(cell)
        )

    names = when(
        ~is_blank(header) & is_well_formed(header),
        transform(split_raw_cells(header), parse_column_name),
    )
    return with_columns_no_pushdown(
        uploads.select("upload_id", "header_line"), {"names": names}
    ).withColumns(
        {
            "n_columns": array_size("names"),
            "positions": array(
                *((array_position("names", field) - 1).cast("int") for field in FIELDS)
            ),
            "lacking": array_except(lit(list(FIELDS)), "names"),
        }
    )


def _drop_blank_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_blank(col("line_text")))


def _with_cells(lines: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(
        lines, {"cells": split_raw_cells(col("line_text"))}
    ).withColumn("n_cells", size("cells"))


def parse_data_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Extract the nine fields as strings from the data lines of the uploads in ``headers``."""
    layouts = headers.select("upload_id", "n_columns", "positions")
    split_lines = _with_cells(
        lookup_join(_drop_blank_lines(lines), layouts, ["upload_id"])
    )
    raw_fields = {
        field: expr(f"get(cells, positions[{index}])")
        for index, field in enumerate(FIELDS)
    }
    unquoted_fields = {field: unquote_cell(col(field)) for field in FIELDS}
    return (
        split_lines.withColumns(raw_fields)
        .withColumns(unquoted_fields)
        .drop("cells", "positions")
    )


def _with_line_stats(
    headers: DataFrame, lines: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Add ``n_lines``, ``readable`` and any extra aggregates over each upload's data lines."""
    line_stats = lines.groupBy("upload_id").agg(
        count("*").alias("n_lines"),
        bool_and(is_well_formed(col("line_text"))).alias("well_formed"),
        F.max("n_cells").alias("most_cells"),
        *extra_aggs,
    )
    has_malformed_lines = is_true(
        ~col("well_formed") | (col("most_cells") > col("n_columns"))
    )
    return headers.join(line_stats, "upload_id", "left").withColumns(
        {
            "n_lines": coalesce("n_lines", lit(0)),
            "readable": col("names").isNotNull() & ~has_malformed_lines,
        }
    )


def _validation_result(verdict: str, failed_fields_col: str | None = None) -> Column:
    failed_fields = (
        col(failed_fields_col) if failed_fields_col else array().cast("array<string>")
    )
    return struct(lit(verdict).alias("verdict"), failed_fields.alias("culprits"))


def _basic_rejection_rules() -> Column:
    unreadable_rule = when(~col("readable"), _validation_result("unreadable"))
    return unreadable_rule.when(
        size("lacking") > 0, _validation_result("missing_columns", "lacking")
    )


def _apply_rejection_rules(uploads: DataFrame, rejection_rules: Column) -> DataFrame:
    return uploads.withColumn(
        "outcome", rejection_rules.otherwise(_validation_result(ACCEPTED))
    ).select(
        "upload_id", "outcome.*", "n_lines", "header_line", "n_columns", "positions"
    )


def validate_strict(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return a ``verdict`` per upload, requiring exact field names, data rows and at least one valid value per input."""
    headers = read_headers(uploads)
    unusable_inputs = matching_condition_names(
        {name: count(name) == 0 for name in INPUTS}
    ).alias("unusable")
    rejection_rules = (
        _basic_rejection_rules()
        .when(
            array_contains("names", RESERVED_COLUMN),
            _validation_result("reserved_column"),
        )
        .when(col("n_lines") == 0, _validation_result("no_rows"))
        .when(size("unusable") > 0, _validation_result("unusable_input", "unusable"))
    )
    return _apply_rejection_rules(
        _with_line_stats(
            headers, parse_features(parse_data_lines(lines, headers)), unusable_inputs
        ),
        rejection_rules,
    )


def validate_tolerant(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Return a ``verdict`` per upload, requiring readable CSV and all field names, ignoring case and padding."""
    headers = read_headers(uploads, tolerant=True)
    return _apply_rejection_rules(
        _with_line_stats(headers, _with_cells(_drop_blank_lines(lines))),
        _basic_rejection_rules(),
    )


def parse_features_tolerant(rows: DataFrame) -> DataFrame:
    """Parse string fields without range checks, and normalize grades to their canonical labels."""
    labels = {
        grade: normalize_label(col(grade), scale)
        for grade, scale in GRADE_SCALES.items()
    }
    return with_columns_no_pushdown(parse_numbers(rows, MEASURES), labels).withColumn(
        "volume", volume()
    )


def infer_column_types(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each readable upload."""
    split_lines = _with_cells(_drop_blank_lines(lines))
    cells = split_lines.select(
        "upload_id", posexplode("cells").alias("position", "cell")
    )
    unquoted_cells = with_columns_no_pushdown(
        cells, {"text": unquote_cell(col("cell"))}
    ).withColumn("number", col("text"))
    type_counts = (
        parse_numbers(unquoted_cells.filter(~is_missing(col("text"))), ["number"])
        .groupBy("upload_id", "position")
        .agg(
            count("number").alias("n_numbers"),
            count_if(col("number").isNull()).alias("n_other"),
            count(parse_integer(col("text"))).alias("n_whole"),
        )
    )
    inferred_type = (
        when(col("n_other") > 0, "string")
        .when(col("n_numbers") == 0, "empty")
        .when(col("n_whole") == col("n_lines"), "bigint")
        .otherwise("double")
    )
    return (
        _with_line_stats(read_headers(uploads), split_lines)
        .filter("readable")
        .select(
            "upload_id", "n_lines", posexplode("names").alias("position", "column_name")
        )
        .join(type_counts, ["upload_id", "position"], "left")
        .fillna(0, ["n_numbers", "n_other", "n_whole"])
        .select(
            "upload_id",
            (col("position") + 1).alias("column_no"),
            "column_name",
            expr("n_lines - n_numbers - n_other").alias("n_missing"),
            "n_numbers",
            "n_other",
            inferred_type.alias("inferred_type"),
            expr("n_numbers > 0 AND n_other > 0").alias("mixed"),
        )
    )


def returned_files(
    scored_lines: DataFrame, headers: DataFrame, lines_per_part: int = LINES_PER_PART
) -> DataFrame:
    """Build the output CSV lines (``text``), partitioned by ``upload_id`` and ``part`` and sorted for writing.

    Every part starts with the header. Short lines are padded to keep the price column aligned.
    """
    padding = repeat(lit(","), expr("n_columns - n_cells + 1"))
    data_lines = scored_lines.select(
        "upload_id",
        expr(f"line_no div {lines_per_part}").alias("part"),
        "line_no",
        concat("line_text", padding, col(RESERVED_COLUMN).cast("string")).alias("text"),
    )
    header_lines = (
        data_lines.select("upload_id", "part")
        .distinct()
        .join(headers, "upload_id")
        .select(
            "upload_id",
            "part",
            concat("header_line", lit(f",{RESERVED_COLUMN}")).alias("text"),
        )
    )
    return (
        data_lines.unionByName(header_lines, allowMissingColumns=True)
        .repartition(get_parallelism(scored_lines.sparkSession), "upload_id", "part")
        .sortWithinPartitions("upload_id", "part", asc_nulls_first("line_no"))
        .drop("line_no")
    )
