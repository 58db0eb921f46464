"""Join keys for rows whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, struct, try_add, xxhash64


def row_key(id_column: str, *content_columns: Column | str) -> Column:
    """Build a deterministic, non-null join key of type ``struct<id, digest>``.

    Rows share a key only if their id and all ``content_columns`` match, so results can be joined
    back to the correct row even when ids are duplicated.
    """
    # Materialized keys have nullable fields. Match that here, or joins add a cast and an extra shuffle.
    digest = try_add(xxhash64(*content_columns, *map(isnull, content_columns)), lit(0))
    return struct(col(id_column).alias("id"), digest.alias("digest"))


def pack_rows(df: DataFrame, key: Column) -> DataFrame:
    """Select ``key`` as ``row`` and nest all columns in a ``cells`` struct to avoid name collisions."""
    return df.select(key.alias("row"), struct("*").alias("cells"))
