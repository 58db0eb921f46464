"""Ingest and score uploaded CSV files, and export them with predicted prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from facetwise.domain import GRADES, SMALL_STONE_CARAT
from facetwise.functions.values import is_true
from facetwise.models.base import PREDICTION_COLUMN
from facetwise.models.pricing import price_summary
from facetwise.models.stored import StoredModel
from facetwise.operators import uploads as files
from facetwise.operators.cleaning import parse_features
from facetwise.operators.frames import repartition_small_input
from facetwise.session import run_concurrently
from facetwise.sources.readers import read_parquet
from facetwise.sources.schemas import TABLE_SCHEMAS
from facetwise.sources.upload_files import read_upload_files
from facetwise.sources.writers import OutputFolder

VERDICTS = "upload_verdicts"
PRICED_LINES = "priced_lines"
RETURNED_FILES = "returned_files"
SUMMARY = "reports/upload_summary"


def import_uploads(
    spark: SparkSession, files_path: str, output_dir: str
) -> tuple[str, str]:
    """Ingest a directory of CSV files into the uploads and upload lines tables, and return the table paths."""
    output = OutputFolder(spark, output_dir)
    table_names = "uploads.parquet", "upload_lines.parquet"
    for name, df in zip(table_names, read_upload_files(spark, files_path)):
        output.write_table(name, df)
    return tuple(map(output.path, table_names))


def score_uploads(
    spark: SparkSession,
    uploads_path: str,
    lines_path: str,
    model_dir: str,
    output_dir: str,
    *,
    tolerant: bool = False
) -> DataFrame:
    """Validate each upload and return the scored lines of the accepted ones.

    Writes each upload's validation result and failure details, the scored lines, a summary per
    upload, and the output CSV files under ``returned_files/upload_id=<id>/part=<n>``.
    ``tolerant`` ignores case and surrounding whitespace in column names and grades, and accepts
    out-of-range numbers.
    """
    output = OutputFolder(spark, output_dir)
    model = StoredModel.load(spark, model_dir)
    uploads_df = read_parquet(spark, uploads_path, ["upload_id", "header_line"])
    lines_df = repartition_small_input(
        read_parquet(spark, lines_path, TABLE_SCHEMAS["upload_lines"])
    )
    validate, extract_features = (
        (files.validate_tolerant, files.parse_features_tolerant)
        if tolerant
        else (files.validate_strict, parse_features)
    )

    accepted_df = output.write_table(VERDICTS, validate(uploads_df, lines_df)).filter(
        col("verdict") == files.ACCEPTED
    )
    scored_df = output.write_table(
        PRICED_LINES,
        extract_features(files.parse_data_lines(lines_df, accepted_df)).select(
            *TABLE_SCHEMAS["upload_lines"],
            "n_cells",
            "n_columns",
            *GRADES,
            is_true(col("carat") < SMALL_STONE_CARAT).alias("small_stone"),
            model.price().alias(PREDICTION_COLUMN),
        ),
    )
    summary_df = scored_df.groupBy("upload_id").agg(
        count("*").alias("n_lines"),
        *price_summary(),
        count_if("small_stone").alias("n_small_stones"),
    )
    run_concurrently(
        spark,
        lambda: output.write_table(SUMMARY, summary_df),
        lambda: output.write_text_files(
            RETURNED_FILES,
            files.returned_files(scored_df, accepted_df),
            ["upload_id", "part"],
        ),
    )
    return scored_df
