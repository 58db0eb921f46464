"""Streaming jobs that process incoming raw catalog deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct
from pyspark.sql.streaming import StreamingQuery

from facetwise.domain import GRADES, STONE_COLUMNS
from facetwise.functions.stones import is_swapped, volume
from facetwise.functions.values import is_true, to_utc_date
from facetwise.operators import cleaning
from facetwise.operators.frames import repartition_small_input
from facetwise.sources.schemas import to_ddl
from facetwise.sources.writers import OutputFolder
from facetwise.streaming.sinks import StreamTable, for_each_batch, start


def _stone_table(spark: SparkSession, output_dir: str) -> StreamTable:
    """Return the table of per-stone aggregates, keyed by the ``stone`` struct of unrounded values."""
    key_ddl = to_ddl(
        {name: "string" if name in GRADES else "double" for name in STONE_COLUMNS}
    )
    types = {
        "stone": f"struct<{key_ddl}>",
        "row_id": "bigint",
        "n_copies": "bigint",
        "last_listed_at": "timestamp",
    }
    aggregations = {"row_id": F.min, "n_copies": F.sum, "last_listed_at": F.max}
    return StreamTable(OutputFolder(spark, output_dir), types, "stone", aggregations)


def read_features(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the feature table for all deliveries processed so far."""
    stones_df = (
        _stone_table(spark, output_dir)
        .read()
        .select("*", "stone.*")
        .withColumn("volume", volume())
    )
    return stones_df.select(
        "row_id", *cleaning.cast_to_storage_types(), "n_copies", "last_listed_at"
    )


def clean_delivery(raw_df: DataFrame) -> DataFrame:
    """Return a delivery's valid stones, deduplicated. Prices under 1 are invalid, as they would be stored as 0."""
    return (
        cleaning.filter_consistent_rows(raw_df)
        .filter("price >= 1")
        .groupBy(*STONE_COLUMNS)
        .agg(
            F.min("row_id").alias("row_id"),
            count("*").alias("n_copies"),
            F.max("listed_at").alias("last_listed_at"),
        )
        .withColumn("stone", struct(*STONE_COLUMNS))
    )


def start_feature_merge(
    deliveries_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Upsert each delivery into the table behind ``read_features``, which is the stream's only state."""
    table = _stone_table(deliveries_df.sparkSession, output_dir)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(clean_delivery(repartition_small_input(batch_df)), batch_id)

    return start(
        for_each_batch(deliveries_df.writeStream, upsert_batch), table.output, interval
    )


def quality_table(spark: SparkSession, output_dir: str) -> StreamTable:
    count_types = dict.fromkeys(
        ("n_rows", "n_complete", "n_swapped", "n_contradicting"), "bigint"
    )
    types = {"listed_on": "date", **count_types, "usable_share": "double"}
    return StreamTable(OutputFolder(spark, output_dir), types, "listed_on")


def daily_quality(raw_df: DataFrame) -> DataFrame:
    """Count complete rows per UTC day, and how many of them have swapped values or a depth mismatch."""
    complete = col("complete")
    swapped = is_swapped()
    return (
        cleaning.parse_numbers(raw_df.filter("listed_at IS NOT NULL"))
        .withColumn(
            "complete", is_true(cleaning.has_valid_fields() & col("price").isNotNull())
        )
        .groupBy(to_utc_date(col("listed_at")).alias("listed_on"))
        .agg(
            count("*").alias("n_rows"),
            count_if(complete).alias("n_complete"),
            count_if(complete & swapped).alias("n_swapped"),
            count_if(complete & ~swapped & cleaning.has_depth_mismatch()).alias(
                "n_contradicting"
            ),
        )
        .withColumn(
            "usable_share", expr("(n_complete - n_swapped - n_contradicting) / n_rows")
        )
    )


def start_daily_quality(
    deliveries_df: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that updates ``quality_table``. State is one row per day, so no watermark is needed."""
    table = quality_table(deliveries_df.sparkSession, output_dir)
    writer = daily_quality(deliveries_df).writeStream.outputMode("update")
    return start(writer.foreachBatch(table.merge), table.output, interval)
