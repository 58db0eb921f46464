"""Sort-merge range join between strings and their matching prefixes.

In sorted order, the strings that share a prefix form one interval, and any two such intervals are
nested or disjoint. A single scan over both sides therefore needs only a stack of active prefixes.
"""

import bisect
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, substring, xxhash64

from facetwise.llm.texts import apply_per_row
from facetwise.session import get_parallelism

SAMPLES_PER_RANGE = 64
# Truncate boundaries to limit the data collected to the driver. Boundaries do not affect the join result.
BOUNDARY_CHARS = 200


def _compute_range_boundaries(keys_df: DataFrame, n_ranges: int) -> list[bytes]:
    """Sample the keys to find boundaries for range partitions of roughly equal size."""
    stride = max(math.ceil(keys_df.count() / (n_ranges * SAMPLES_PER_RANGE)), 1)
    sampled_df = keys_df.filter(pmod(xxhash64("key"), lit(stride)) == 0)
    sample = sorted(
        bytes(key)
        for (key,) in sampled_df.select(substring("key", 1, BOUNDARY_CHARS))
        .distinct()
        .collect()
    )
    step = max(math.ceil(len(sample) / n_ranges), 1)
    return sample[step::step]


def _find_overlapping_ranges(
    key: bytes, is_point: bool, boundaries: list[bytes]
) -> list[int]:
    """Return the single range containing a point, or every range that a prefix's interval overlaps."""
    first = bisect.bisect_right(boundaries, key)
    last = (
        first
        if is_point
        else bisect.bisect_right(
            boundaries, key, key=lambda boundary: boundary[: len(key)]
        )
    )
    return list(range(first, last + 1))


def _match_sorted_prefixes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    stack: list[tuple[bytes, object]] = []
    for batch in batches:
        keys, values = [], []
        for key, is_point, value in zip(
            *(batch[name].to_pylist() for name in ("key", "is_point", "value"))
        ):
            while stack and not key.startswith(stack[-1][0]):
                stack.pop()
            if is_point:
                keys += [key] * len(stack)
                values += [prefix_value for _, prefix_value in stack]
            else:
                stack.append((key, value))
        yield pa.record_batch(
            {
                "key": pa.array(keys, pa.binary()),
                "value": pa.array(values, batch["value"].type),
            }
        )


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join each ``key`` in ``points`` to the ``value`` of every row in ``prefixes`` whose ``key`` is a prefix of it.

    Keys must be non-null and should be distinct on each side, which prevents partition skew even
    when many keys share a prefix. Both inputs can be arbitrarily large, and each is scanned three times.
    """
    combined_df = (
        points.select("key", lit(True).alias("is_point"))
        .unionByName(
            prefixes.select("key", lit(False).alias("is_point"), "value"),
            allowMissingColumns=True,
        )
        .withColumn("key", col("key").cast("binary"))
    )
    boundaries = _compute_range_boundaries(
        combined_df, get_parallelism(points.sparkSession)
    )
    range_ids = apply_per_row(
        lambda key, is_point: _find_overlapping_ranges(key, is_point, boundaries),
        "array<int>",
        "key",
        "is_point",
    )
    return (
        combined_df.withColumn("range", explode(range_ids))
        .repartitionById(len(boundaries) + 1, "range")
        .sortWithinPartitions("key", "is_point")
        .mapInArrow(_match_sorted_prefixes, combined_df.select("key", "value").schema)
        .withColumn("key", col("key").cast("string"))
    )
