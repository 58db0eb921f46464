"""Skew-resistant joins for data where a single key accounts for a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    unix_seconds,
    when,
    xxhash64,
)

from facetwise.operators.frames import estimate_size_bytes, coalesce_to_parallelism
from facetwise.session import get_parallelism
from facetwise.sources.storage import materialize

# Upper bound on both the salt buckets per hot key and the number of keys treated as hot.
MAX_SALT_BUCKETS = 1024


def _fits_broadcast(df: DataFrame) -> bool:
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def materialize_lookup(lookup_df: DataFrame) -> DataFrame:
    """Materialize an aggregated lookup for accurate size statistics, unless it can already be broadcast.

    Spark estimates an aggregate to be as large as its input. Once materialized, it may be small
    enough to broadcast, which avoids shuffling the other side of the join.
    """
    return lookup_df if _fits_broadcast(lookup_df) else materialize(lookup_df, "lookup")


def _num_salt_buckets(df: DataFrame) -> int:
    return min(max(get_parallelism(df.sparkSession), 2), MAX_SALT_BUCKETS)


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Detect hot keys in one pass and return a predicate that matches them.

    A key is hot if it has more than one task's share of the rows. A few false positives are possible.
    """
    if not keys:
        return lit(True)
    key_hash = xxhash64(*keys)
    [hot_hashes] = (
        coalesce_to_parallelism(df.select(key_hash.alias("key")))
        .freqItems(["key"], 1 / _num_salt_buckets(df))
        .first()
    )
    return key_hash.isin(hot_hashes)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a potentially large ``lookup_df`` that has one row per join key.

    A lookup within the session's broadcast threshold is broadcast. Otherwise, hot keys are
    detected in one pass, their rows are salted, and their lookup rows are replicated to every
    salt bucket. ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'.
    """
    if _fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(join_keys), how)

    n_buckets = when(has_hot_key(df, join_keys), _num_salt_buckets(df)).otherwise(1)
    # Hashing the partition id spreads exact duplicates across buckets. Unlike a random salt, it
    # assigns a row to the same bucket when a task is retried.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), n_buckets)
    replicated_df = lookup_df.withColumn(
        "_lane", explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        df.withColumn("_lane", salt)
        .join(replicated_df, [*join_keys, "_lane"], how)
        .drop("_lane")
    )


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key_col: str,
    time_col: str,
    value_col: str,
    period_seconds: int = 60,
) -> DataFrame:
    """Return the latest ``value_col`` from ``right_df`` as of each distinct (key, time) in ``left_df``.

    Timestamp ties resolve to the highest value. Rows earlier than their key's first value are dropped.
    Each key's timeline is partitioned into periods that are sorted separately, with the last value
    from earlier periods carried forward, so a hot key is never sorted in a single task.
    """
    requests_df = left_df.select(key_col, time_col, lit(True).alias("_asked"))
    timeline_df = (
        requests_df.unionByName(
            right_df.select(key_col, time_col, value_col), allowMissingColumns=True
        )
        .groupBy(key_col, time_col)
        .agg(F.max(value_col).alias(value_col), F.max("_asked").alias("_asked"))
        .select(
            key_col,
            time_col,
            "_asked",
            floor(unix_seconds(time_col) / period_seconds).alias("_period"),
            when(col(value_col).isNotNull(), struct(time_col, value_col)).alias(
                "_mark"
            ),
        )
    )
    prior_periods_window = (
        Window.partitionBy(key_col)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Carry-forward rows have a null timestamp, so they sort first within their period.
    carry_forward_df = (
        timeline_df.groupBy(key_col, "_period")
        .agg(F.max("_mark").alias("_mark"), F.max("_asked").alias("_needed"))
        .withColumn("_mark", F.max("_mark").over(prior_periods_window))
        .filter("_needed")
        .drop("_needed")
    )
    running_window = (
        Window.partitionBy(key_col, "_period")
        .orderBy(time_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline_df.unionByName(carry_forward_df, allowMissingColumns=True)
        .withColumn(value_col, F.max("_mark").over(running_window)[value_col])
        .filter(col("_asked") & col(value_col).isNotNull())
        .select(key_col, time_col, value_col)
    )
