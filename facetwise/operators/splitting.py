"""Exact-size random splits, folds and samples that are reproducible for a given seed.

Rows are ordered by a seeded hash of their key. Instead of sorting them, the hashes at the few
split boundaries are looked up and each row's hash is compared with those. This avoids
shuffling rows and makes the result independent of partitioning and task retries.
"""

import math
import warnings
from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    get,
    inline,
    lit,
    row_number,
    sequence,
    shiftright,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from facetwise.domain import SEED, TEST, TRAIN
from facetwise.errors import QualityWarning
from facetwise.operators.binning import EdgeSearch, count_edges_below
from facetwise.operators.frames import broadcast_join_groups, create_local_df
from facetwise.operators.ordering import MAX_COUNTS, OrderStatistics

TEST_FRACTION = Fraction(1, 5)
# Number of high-order hash bits used as a row's bucket ID.
BUCKET_BITS = 10
# More bits would produce too many bucket counts to collect. Bucketing does not affect row order.
MAX_BUCKET_BITS = MAX_COUNTS.bit_length() - 1

# A range of positions in the random order, and the label values assigned to its rows.
Run = tuple[range, tuple]


def random_sort_key(seed: int, salt: str, *keys: Column | str) -> Column:
    """Return the seeded bigint hash that determines a row's position in a random order."""
    return xxhash64(lit(seed), lit(salt), *keys)


class ShuffledOrder:
    """A random ordering of the rows within each group, for a small number of groups.

    ``key`` must be unique within a group. The hash is one-to-one on bigints, so rows never tie.
    Orderings with a different ``seed``, ``salt`` or group are independent of each other.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        salt: str,
        seed: int = SEED,
        by: Sequence[str] = (),
        slab_bits: int = BUCKET_BITS,
    ):
        slab_bits = min(slab_bits, MAX_BUCKET_BITS)
        self._columns = df.columns
        self._by = by
        self._drawn = df.withColumn("_draw", random_sort_key(seed, salt, *by, key))
        self._slab = shiftright("_draw", 64 - slab_bits) + (1 << slab_bits - 1)
        self._n_slabs = 1 << slab_bits
        self._order = OrderStatistics(self._drawn, "_draw", by, slab=self._slab)
        self.sizes = self._order.sizes

    def numbered(self) -> DataFrame:
        """Add each row's zero-based ``position`` in its group. Requires a shuffle, but sorts only within buckets."""
        offsets = {
            group: [
                np.append(0, counts.ends)[
                    np.searchsorted(counts.slabs, range(self._n_slabs))
                ].tolist()
            ]
            for group, counts in self._order.slabs.items()
        }
        df = broadcast_join_groups(
            self._drawn, self._by, offsets, "_firsts array<bigint>"
        )
        df = df.select(
            *self._columns,
            "_draw",
            get("_firsts", self._slab.cast("int")).alias("_first"),
        )
        rank_in_bucket = row_number().over(
            Window.partitionBy(*self._by, "_first").orderBy("_draw")
        )
        return df.select(
            *self._columns, (col("_first") + rank_in_bucket - 1).alias("position")
        )

    def covering(
        self, starts: np.ndarray, stops: np.ndarray
    ) -> tuple[DataFrame, np.ndarray]:
        """Emit each row, with its hash as ``draw``, once per position range (``range_no``) its bucket overlaps.

        Sorted by ``draw``, a range's rows have consecutive positions; each range's first position is also
        returned. Rows that are shuffled by range anyway can then be numbered without an extra shuffle.
        The ordering must be non-empty and ungrouped. Ranges may overlap, but ``starts`` and ``stops``
        must both be non-decreasing.
        """
        counts = self._order.slabs[()]
        offsets = np.append(0, counts.ends)
        bounds = zip(
            counts.slabs.tolist(),
            stops.searchsorted(offsets[:-1], "right"),
            starts.searchsorted(counts.ends),
        )
        pairs = (
            (bucket, range_no)
            for bucket, low, high in bounds
            for range_no in range(low, high)
        )
        bucket_ranges_df = create_local_df(
            self._drawn.sparkSession, pairs, "_slab bigint, range_no int"
        )
        df = self._drawn.withColumn("_slab", self._slab).join(
            broadcast(bucket_ranges_df), "_slab"
        )
        df = df.select(*self._columns, col("_draw").alias("draw"), "range_no")
        return df, offsets[offsets.searchsorted(starts, "right") - 1]

    def deal(
        self, get_ranges: Callable[[tuple, int], Iterable[Run]], label_schema: str
    ) -> DataFrame:
        """Emit each row once per range that contains its position, with that range's labels.

        ``get_ranges`` takes a group and its size; ``label_schema`` is the DDL schema of the label values.
        """
        ranges = {group: list(get_ranges(group, n)) for group, n in self.sizes.items()}
        boundaries = {
            group: sorted(
                {
                    end
                    for span, _ in ranges[group]
                    for end in (span.start, span.stop)
                    if 0 < end < n
                }
            )
            for group, n in self.sizes.items()
        }
        boundary_hashes = self._order.at(
            {group: [pos - 1 for pos in boundaries[group]] for group in boundaries}
        )
        schema = StructType.fromDDL(label_schema)

        def build_segments(group: tuple) -> tuple[list, list]:
            segment_labels = [
                [
                    dict(zip(schema.names, values, strict=True))
                    for span, values in ranges[group]
                    if start in span
                ]
                for start in (0, *boundaries[group])
            ]
            return [
                boundary_hashes[group][pos - 1] for pos in boundaries[group]
            ], segment_labels

        df = broadcast_join_groups(
            self._drawn,
            self._by,
            {group: build_segments(group) for group in boundaries},
            f"_cuts array<bigint>, _labels array<array<{schema.simpleString()}>>",
        )
        max_boundaries = max(map(len, boundaries.values()), default=0)
        df = count_edges_below(
            df, _segment=EdgeSearch("_draw", "_cuts", max_boundaries)
        )
        return df.select(*self._columns, inline(get("_labels", "_segment")))


def fold_ranges(n: int, n_folds: int) -> list[range]:
    """Return consecutive ranges that cover ``n`` positions and differ in length by at most one."""
    boundaries = [math.ceil(Fraction(n * fold, n_folds)) for fold in range(n_folds + 1)]
    return [range(start, stop) for start, stop in zip(boundaries, boundaries[1:])]


def _split_ranges(n_test: int, n: int) -> list[Run]:
    return [(range(n_test), (TEST,)), (range(n_test, n), (TRAIN,))]


def split_by_id(id_col: str = "stone_id") -> Column:
    """Return the fixed split for model comparisons. Holding out every fifth ID keeps it stable as the table grows."""
    return when(col(id_col) % 5 == 0, TEST).otherwise(TRAIN)


def replicate_rows(df: DataFrame, repeats: int) -> DataFrame:
    """Replicate each row once per ``repeat_no`` from 1 to ``repeats``."""
    return df.withColumn("repeat_no", explode(sequence(lit(1), lit(repeats))))


def random_split(
    df: DataFrame,
    key: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``side``, assigning ``test_fraction`` of each group's rows (rounded up) to the test set."""
    order = ShuffledOrder(df, key, "split", seed, by)
    return order.deal(
        lambda _, n: _split_ranges(math.ceil(n * test_fraction), n), "side string"
    )


def shuffle_splits(
    df: DataFrame,
    key: str,
    repeats: int,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Generate independent unstratified splits, identified by ``repeat_no``."""
    return random_split(
        replicate_rows(df, repeats), key, test_fraction, seed, by=["repeat_no"]
    )


def stratified_split(
    df: DataFrame,
    key: str,
    stratum_col: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side`` and ``stratified``, holding out ``test_fraction`` of each of a small number of strata.

    Uses the largest remainder method so that the total is also exact. If any stratum has only
    one row it cannot be split, so this warns and falls back to an unstratified split.
    """
    order = ShuffledOrder(df, key, "split", seed, [stratum_col])
    if singleton_strata := sorted(
        str(name) for (name,), n in order.sizes.items() if n == 1
    ):
        message = f"splitting without strata, because these have a single row: {', '.join(singleton_strata)}"
        warnings.warn(message, QualityWarning, stacklevel=2)
        return random_split(df, key, test_fraction, seed).withColumn(
            "stratified", lit(False)
        )

    quotas = {group: n * test_fraction for group, n in order.sizes.items()}
    test_sizes = {group: math.floor(quota) for group, quota in quotas.items()}
    n_remaining = math.ceil(sum(quotas.values())) - sum(test_sizes.values())
    for group in sorted(quotas, key=lambda group: (-(quotas[group] % 1), group))[
        :n_remaining
    ]:
        test_sizes[group] += 1
    split_df = order.deal(
        lambda group, n: _split_ranges(test_sizes[group], n), "side string"
    )
    return split_df.withColumn("stratified", lit(True))


def chronological_split(
    df: DataFrame, time_col: str, key: str, test_fraction: Fraction = TEST_FRACTION
) -> DataFrame:
    """Add ``side``, holding out the latest ``test_fraction`` of rows (rounded up). The unique ``key`` breaks ties."""
    timed_df = df.withColumn("_time", unix_micros(col(time_col).cast("timestamp")))
    time_stats = OrderStatistics(timed_df, "_time")
    if not time_stats.sizes:
        return df.withColumn("side", lit(TEST))
    n_train = math.floor(time_stats.sizes[()] * (1 - test_fraction))
    cutoff_time = time_stats.at({(): [n_train]})[()][n_train]
    tie_pos = n_train - timed_df.filter(col("_time") < cutoff_time).count()
    cutoff_key = OrderStatistics(timed_df.filter(col("_time") == cutoff_time), key).at(
        {(): [tie_pos]}
    )[()][tie_pos]
    is_test = (col("_time") > cutoff_time) | (col("_time") == cutoff_time) & (
        col(key) >= cutoff_key
    )
    return timed_df.withColumn("side", when(is_test, TEST).otherwise(TRAIN)).drop(
        "_time"
    )


def assign_folds(
    df: DataFrame, key: str, fold_counts: Sequence[int], seed: int = SEED
) -> DataFrame:
    """Add ``fold_of_<k>``, from 1 to k, for each k in ``fold_counts``. Folds differ in size by at most one row."""

    def get_ranges(_: tuple, n: int) -> Iterable[Run]:
        ranges_per_k = [fold_ranges(n, n_folds) for n_folds in fold_counts]
        boundaries = sorted(
            {0, *(span.stop for spans in ranges_per_k for span in spans)}
        )
        for start, stop in zip(boundaries, boundaries[1:]):
            yield range(start, stop), tuple(
                1 + sum(span.stop <= start for span in spans) for spans in ranges_per_k
            )

    label_schema = ", ".join(f"fold_of_{n_folds} int" for n_folds in fold_counts)
    return ShuffledOrder(df, key, "folds", seed).deal(get_ranges, label_schema)


def seeded_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Return a uniform random sample of exactly ``size`` rows, or all rows if there are fewer."""
    order = ShuffledOrder(df, key, "sample", seed)
    return order.deal(
        lambda _, n: [(range(min(size, n)), (True,))], "_drawn boolean"
    ).drop("_drawn")
