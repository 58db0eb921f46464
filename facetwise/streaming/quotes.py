"""Streaming job that prices single-stone requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from facetwise.domain import DEFAULT_ERROR_PCT, FIELDS
from facetwise.models.base import PREDICTION_COLUMN
from facetwise.models.pricing import quote
from facetwise.models.stored import StoredModel
from facetwise.sources.schemas import to_ddl
from facetwise.sources.writers import OutputFolder
from facetwise.streaming.sinks import TABLE, start

QUOTE_TYPES = {
    "request_id": "bigint",
    "bad_fields": "array<string>",
    PREDICTION_COLUMN: "double",
    "low_price": "double",
    "high_price": "double",
    "notes": "array<string>",
}


def start_quoting(
    requests_df: DataFrame,
    model: StoredModel,
    output_dir: str,
    interval: str | None = None,
    error_pct: float = DEFAULT_ERROR_PCT,
) -> StreamingQuery:
    """Deduplicate requests and append one priced or rejected row for each, including late arrivals.

    The stream's state is the set of request ids seen so far.
    """
    output = OutputFolder(requests_df.sparkSession, output_dir)
    deduplicated_df = requests_df.select("request_id", *FIELDS).dropDuplicates(
        ["request_id"]
    )
    quotes_df = quote(deduplicated_df, model, error_pct).select(*QUOTE_TYPES)
    return start(
        quotes_df.writeStream.format("parquet").option("path", output.path(TABLE)),
        output,
        interval,
    )


def read_quotes(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema(to_ddl(QUOTE_TYPES)).parquet(
        OutputFolder(spark, output_dir).path(TABLE)
    )
