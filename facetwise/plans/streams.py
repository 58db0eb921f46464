"""Queries for quote requests and catalog ingestion. Streams stop after processing all available data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from facetwise.domain import FIELDS
from facetwise.functions.forms import form_signature
from facetwise.interpretation.contributions import explain_predictions
from facetwise.models.base import PREDICTION_COLUMN
from facetwise.models.pricing import read_forms
from facetwise.models.stored import StoredModel
from facetwise.sources.readers import read_file_stream, read_table, table_path
from facetwise.sources.storage import scratch_folder
from facetwise.streaming import catalog, confirmations, quotes


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    return read_file_stream(
        spark, table_path(data_dir, table), table, files_per_batch=files_per_batch
    )


def quote_stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each streamed request's price, band and notes, or the fields that failed validation."""
    model = StoredModel.load(spark, data_dir)
    output_dir = scratch_folder(spark, "quotes")
    quotes.start_quoting(
        _read_table_stream(spark, data_dir, "quote_requests"), model, output_dir
    ).awaitTermination()
    return quotes.read_quotes(spark, output_dir)


def _confirm_all(
    spark: SparkSession, data_dir: str, band_source: confirmations.ErrorBandSource
) -> str:
    model = StoredModel.load(spark, data_dir)
    output_dir = scratch_folder(spark, "confirmations")
    streams = (
        _read_table_stream(spark, data_dir, table)
        for table in ("quote_requests", "quote_decisions")
    )
    confirmations.start_confirmations(
        *streams, model, output_dir, bands=band_source
    ).awaitTermination()
    return output_dir


def quote_stream_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's state after applying all decisions, with its price if released."""
    output_dir = _confirm_all(spark, data_dir, confirmations.ErrorBandSource())
    return (
        confirmations.request_table(spark, output_dir)
        .read()
        .select(*confirmations.STATE_TYPES, PREDICTION_COLUMN)
    )


def released_quote_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currently released price, with its notes and a band based on the test error logged as of release."""
    band_source = confirmations.ErrorBandSource(
        runs_path=table_path(data_dir, "training_runs")
    )
    return confirmations.read_released_prices(
        spark, _confirm_all(spark, data_dir, band_source)
    )


def feature_stream_merge(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Incrementally merge all catalog files into the feature table and return the result."""
    output_dir = scratch_folder(spark, "feature-stream")
    catalog_stream = _read_table_stream(spark, data_dir, "stones_raw", files_per_batch)
    catalog.start_feature_merge(catalog_stream, output_dir).awaitTermination()
    return catalog.read_features(spark, output_dir)


def daily_quality_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the catalog rows per day that are complete, have swapped columns or are inconsistent."""
    output_dir = scratch_folder(spark, "daily-quality")
    catalog.start_daily_quality(
        _read_table_stream(spark, data_dir, "stones_raw"), output_dir
    ).awaitTermination()
    return catalog.quality_table(spark, output_dir).read()


def explain_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each complete request's price into a baseline and one multiplier per input."""
    requests = (
        read_table(spark, data_dir, "quote_requests")
        .select("request_id", *FIELDS)
        .distinct()
    )
    return explain_predictions(
        read_forms(requests).filter("NOT rejected"),
        StoredModel.load(spark, data_dir),
        ["request_id"],
    )


def repeated_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signature, request count and session count of each distinct request form."""
    requests = (
        read_table(spark, data_dir, "quote_requests")
        .select("request_id", "session_id", *FIELDS)
        .distinct()
    )
    return (
        requests.groupBy(*FIELDS)
        .agg(
            F.min("request_id").alias("first_request_id"),
            count("*").alias("n_requests"),
            count_distinct("session_id").alias("n_sessions"),
        )
        .select(
            "first_request_id",
            form_signature().alias("signature"),
            "n_requests",
            "n_sessions",
        )
    )
