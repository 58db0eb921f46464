"""Exact order statistics and running totals that never sort a whole group in one task.

Both split values into narrow range buckets (``slab`` in column and attribute names). A small
aggregate of counts per bucket gives each bucket's offset in sort order; the rest is done per bucket.
"""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    floor,
    lit,
    log,
    signum,
    when,
)
from pyspark.sql.types import StructField, StructType

from facetwise.operators.frames import key_fields, create_local_df

# A bucket spans 0.1% of its values' magnitude, which is at most 16,400 distinct floats.
BUCKETS_PER_LOG_UNIT = 1024
# Lower bound on the logarithm of any positive double.
MIN_LOG = -746
# Maximum number of sub-buckets per refinement pass, across all buckets being refined.
SUB_SLABS_PER_PASS = 1 << 18
# Maximum number of bucket counts a pass may collect to the driver, across all groups.
MAX_COUNTS = 5_000_000
# A bucket may hold any number of distinct doubles. Two more levels at this fan-out give the same bound as for floats.
SUB_BUCKETS = 1 << 14
DOUBLE_LEVELS = 3


def value_bucket(value: Column, level: int = 0) -> Column:
    """Return a finite value's bucket ID at the given level. IDs are non-decreasing in the value; null maps to 0."""
    magnitude = floor(
        (log(F.abs(value.cast("double"))) - MIN_LOG)
        * (BUCKETS_PER_LOG_UNIT * SUB_BUCKETS**level)
    )
    return coalesce(signum(value).cast("bigint") * magnitude, lit(0))


def running_totals(
    counts_df: DataFrame,
    by: Sequence[str],
    weights: Sequence[str],
    levels: int = 1,
    hot: Column | None = None,
) -> DataFrame:
    """Add ``<weight>_through``, the cumulative sum ordered by ``value``, and the group's ``<weight>_total``.

    ``counts_df`` has one row per group and ``value``; there may be any number of groups, of any size.
    One bucket level is enough for floats and prices. Full-precision doubles need ``DOUBLE_LEVELS``.

    A small group has about as many buckets as values, which quadruples its shuffle volume. Pass a
    ``hot`` predicate to bucket only the hot keys and treat every other group as a single bucket.
    """
    bucket_input = col("value") if hot is None else when(hot, col("value"))
    buckets = {
        f"_slab_{level}": value_bucket(bucket_input, level) for level in range(levels)
    }
    return _bucketed_cumulative_sum(
        counts_df.withColumns(buckets), by, [*buckets, "value"], weights
    ).drop(*buckets)


def _bucketed_cumulative_sum(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute cumulative sums per bucket, starting each from an offset row with the total of all earlier buckets."""
    *bucket_cols, sort_col = order_by
    if not bucket_cols:
        group_window = Window.partitionBy(*by).orderBy(sort_col)
        frame_ends = {"through": Window.currentRow, "total": Window.unboundedFollowing}
        frames = {
            name: group_window.rowsBetween(Window.unboundedPreceding, end)
            for name, end in frame_ends.items()
        }
        return rows.withColumns(
            {
                f"{weight}_{name}": F.sum(weight).over(frame)
                for name, frame in frames.items()
                for weight in weights
            }
        )

    bucket_totals_df = rows.groupBy(*by, *bucket_cols).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    offsets_df = _bucketed_cumulative_sum(
        bucket_totals_df, by, bucket_cols, weights
    ).select(
        *by,
        *bucket_cols,
        lit(True).alias("_opening"),
        *((col(f"{weight}_through") - col(weight)).alias(weight) for weight in weights),
        *(f"{weight}_total" for weight in weights),
    )
    running_window = (
        Window.partitionBy(*by, *bucket_cols)
        .orderBy(asc_nulls_last("_opening"), sort_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_sums = {
        f"{weight}_through": F.sum(weight).over(running_window) for weight in weights
    }
    totals = {
        f"{weight}_total": F.max(f"{weight}_total").over(running_window)
        for weight in weights
    }
    with_offsets_df = rows.unionByName(offsets_df, allowMissingColumns=True)
    return (
        with_offsets_df.withColumns(running_sums | totals)
        .filter("_opening IS NULL")
        .drop("_opening")
    )


class _ValueRange(NamedTuple):
    """One group's values from ``low`` to ``high`` inclusive, all within a single bucket."""

    group: tuple
    slab: int
    low: float
    high: float


class BucketCounts(NamedTuple):
    """Adjacent value ranges in ascending order; ``ends`` holds their cumulative counts."""

    slabs: np.ndarray
    lows: np.ndarray
    highs: np.ndarray
    ends: np.ndarray


class OrderStatistics:
    """Look up the value at any position in each group's sort order without shuffling rows.

    The first pass counts rows per bucket. Each later pass subdivides only the value ranges that
    contain a requested position. In practice floats take at most two passes, 64-bit values three
    or four. Only counts are collected to the driver, so groups may be large but must be few.
    """

    def __init__(
        self,
        df: DataFrame,
        value: str,
        by: Sequence[str] = (),
        slab: Column | None = None,
    ):
        self._by = list(by)
        self._rows = df.filter(col(value).isNotNull()).select(
            *by,
            col(value).alias("_value"),
            (value_bucket(col(value)) if slab is None else slab).alias("_slab"),
        )
        self.slabs = _count_value_ranges(self._rows, self._by, [])
        self.sizes = {
            group: int(counts.ends[-1]) for group, counts in self.slabs.items()
        }

    def at(
        self, positions: Mapping[tuple, Iterable[int]]
    ) -> dict[tuple, dict[int, float]]:
        """Return the values at the given zero-based positions for each group."""
        results = {group: {} for group in positions}
        pending = {
            (group, position): (self.slabs[group], position)
            for group, group_positions in positions.items()
            for position in group_positions
        }
        while pending:
            unresolved = {}
            for (group, position), (counts, offset) in pending.items():
                index = np.searchsorted(counts.ends, offset, side="right")
                bucket, low, high, end = (column[index].item() for column in counts)
                start = counts.ends[index - 1].item() if index else 0
                if offset == start or low == high:
                    results[group][position] = low
                elif offset == end - 1:
                    results[group][position] = high
                else:
                    unresolved[group, position] = (
                        _ValueRange(group, bucket, low, high),
                        offset - start,
                    )
            refined = self._cut_finer(
                {value_range for value_range, _ in unresolved.values()}
            )
            pending = {
                key: (refined[value_range], offset)
                for key, (value_range, offset) in unresolved.items()
            }
        return results

    def _cut_finer(
        self, value_ranges: set[_ValueRange]
    ) -> dict[_ValueRange, BucketCounts]:
        if not value_ranges:
            return {}
        join_keys = [*self._by, "_slab"]
        bound_fields = [
            StructField(name, self._rows.schema["_value"].dataType)
            for name in ("_low", "_high")
        ]
        ranges_df = create_local_df(
            self._rows.sparkSession,
            [(*group, bucket, low, high) for group, bucket, low, high in value_ranges],
            StructType(key_fields(self._rows, join_keys) + bound_fields),
        )
        n_sub_buckets = max(SUB_SLABS_PER_PASS // len(value_ranges), 64)
        in_range_df = (
            self._rows.join(broadcast(ranges_df), join_keys)
            .filter("_value BETWEEN _low AND _high")
            .withColumn(
                "_piece",
                expr(f"floor((_value - _low) / (_high - _low) * {n_sub_buckets})"),
            )
        )
        counts = _count_value_ranges(in_range_df, [*self._by, "_low"], ["_piece"])
        return {
            value_range: counts[(*value_range.group, value_range.low)]
            for value_range in value_ranges
        }


def _count_value_ranges(
    rows: DataFrame, by: list[str], sub_bucket_cols: list[str]
) -> dict[tuple, BucketCounts]:
    table = (
        rows.groupBy(*by, "_slab", *sub_bucket_cols)
        .agg(
            F.min("_value").alias("_min"),
            F.max("_value").alias("_max"),
            count("*").alias("_n"),
        )
        .limit(MAX_COUNTS + 1)
        .toArrow()
        .sort_by("_min")
    )
    if len(table) > MAX_COUNTS:
        raise ValueError(
            f"too many groups of {', '.join(by)} to collect their counts; use grouped_quantiles"
        )
    indices = defaultdict(list)
    for position, *group in zip(
        range(len(table)), *(table[name].to_pylist() for name in by)
    ):
        indices[tuple(group)].append(position)
    buckets, lows, highs, counts = (
        table[name].to_numpy() for name in ("_slab", "_min", "_max", "_n")
    )
    return {
        group: BucketCounts(buckets[ix], lows[ix], highs[ix], counts[ix].cumsum())
        for group, ix in indices.items()
    }
