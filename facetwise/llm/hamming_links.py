"""Link 64-bit fingerprints within a small Hamming distance using an inverted index of their bytes.

Fingerprints within distance d share at least 8 - d bytes. The index maps each (position, byte) to
a posting list of fingerprints. Shared bytes are counted per pair from these lists, and the exact
distance is computed only for pairs that reach the minimum.

A global index would pair each fingerprint with 1/32 of the others. Instead, fingerprints are first
bucketed on about half of their bytes so that every close pair shares a bucket, and each bucket is
indexed separately. Oversized buckets are replaced by finer buckets keyed on 8 - d bytes.
"""

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode, lit, size, sort_array

from facetwise.functions.arrays import concat_ranges
from facetwise.sources.storage import materialize

MAX_DISTANCE = 3
FINGERPRINTS_PER_BUCKET = 1024

_POSITIONS = range(8)
# Index entries counted per numpy call. Bounds task memory even in the densest bucket.
_COUNT_BATCH_SIZE = 1 << 20


def _masks(groups: Iterable[Iterable[int]], n_excluded: int) -> list[int]:
    """Return every bitmask covering all but ``n_excluded`` groups of byte positions, as signed integers."""
    group_masks = [
        sum(0xFF << 8 * int(position) for position in group) for group in groups
    ]
    masks = [
        sum(selected)
        for selected in itertools.combinations(
            group_masks, len(group_masks) - n_excluded
        )
    ]
    return np.array(masks, dtype=np.uint64).view(np.int64).tolist()


def _find_close_pairs(
    values: np.ndarray, bucket_ids: np.ndarray, mask: int, distance: int
) -> Iterator[np.ndarray]:
    """Yield index pairs of fingerprints that share a bucket and differ by at most ``distance`` bits."""
    # Bucket key bytes always match. Index one only if a close pair might otherwise share no posting list.
    unmasked_first = sorted(_POSITIONS, key=lambda position: mask >> 8 * position & 1)
    n_unmasked = sum(not mask >> 8 * position & 1 for position in _POSITIONS)
    indexed_positions = unmasked_first[: max(n_unmasked, distance + 1)]

    index = []
    for position in indexed_positions:
        terms = bucket_ids * 256 + (values >> 8 * position & 0xFF)
        postings = np.argsort(terms, kind="stable")
        starts = np.argsort(postings) + 1
        index.append(
            (
                postings,
                starts,
                np.searchsorted(terms[postings], terms, "right") - starts,
            )
        )

    running_total = np.cumsum(sum(counts for _, _, counts in index))
    for probes in np.split(
        np.arange(len(values)),
        np.flatnonzero(np.diff(running_total // _COUNT_BATCH_SIZE)) + 1,
    ):
        encoded_pairs = [
            np.repeat(probes, counts[probes]) * len(values)
            + postings[concat_ranges(starts[probes], counts[probes])]
            for postings, starts, counts in index
        ]
        pairs, n_shared = np.unique(np.concatenate(encoded_pairs), return_counts=True)
        pairs = np.array(
            np.divmod(pairs[n_shared >= len(indexed_positions) - distance], len(values))
        )
        diff_bits = (values[pairs[0]] ^ values[pairs[1]]).view(np.uint64)
        yield pairs[:, np.bitwise_count(diff_bits) <= distance]


def _union_pairs(roots: np.ndarray, pairs: np.ndarray) -> None:
    while ((pair_roots := roots[pairs])[0] != pair_roots[1]).any():
        np.minimum.at(roots, pair_roots.max(axis=0), pair_roots.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _link_within_buckets(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for mask in batch["mask"].unique().to_pylist():
            members = batch["members"].filter(pc.equal(batch["mask"], mask))
            values = members.flatten().to_numpy()
            roots = np.arange(len(values))
            for pairs in _find_close_pairs(
                values, members.value_parent_indices().to_numpy(), mask, distance
            ):
                _union_pairs(roots, pairs)
            is_non_root = values != values[roots]
            yield pa.record_batch(
                {"one": values[is_non_root], "other": values[roots[is_non_root]]}
            )


def hamming_links(
    fingerprints: DataFrame, distance: int, bucket_size: int = FINGERPRINTS_PER_BUCKET
) -> DataFrame:
    """Link distinct ``fingerprint`` values into the same connected components as all pairs within ``distance`` bits.

    Each bucket emits fewer edges than it has members, regardless of how many close pairs it contains.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")

    def assign_buckets(df: DataFrame, masks: list[int]) -> DataFrame:
        df = df.withColumn("mask", explode(lit(masks).cast("array<bigint>")))
        return df.withColumn("pinned", col("fingerprint").bitwiseAND(col("mask")))

    bucket_key = ["mask", "pinned"]
    coarse = assign_buckets(
        fingerprints.select("fingerprint"),
        _masks(np.array_split(_POSITIONS, distance + 2), distance),
    )
    oversized = materialize(
        coarse.groupBy(bucket_key)
        .count()
        .filter(col("count") > bucket_size)
        .select(bucket_key),
        "crowded",
    )
    overflow = coarse.join(oversized, bucket_key, "left_semi").select(
        "fingerprint", col("mask").alias("coarse_mask")
    )
    fine = (
        assign_buckets(
            overflow, _masks(([position] for position in _POSITIONS), distance)
        )
        .filter(col("mask").bitwiseAND(col("coarse_mask")) == col("coarse_mask"))
        .drop("coarse_mask")
    )
    return (
        coarse.join(oversized, bucket_key, "left_anti")
        .unionByName(fine)
        .groupBy(bucket_key)
        .agg(collect_set("fingerprint").alias("members"))
        .filter(size("members") > 1)
        .select("mask", sort_array("members").alias("members"))
        .mapInArrow(
            lambda batches: _link_within_buckets(batches, distance),
            "one bigint, other bigint",
        )
    )
