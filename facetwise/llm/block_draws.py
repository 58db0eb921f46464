"""Assign source blocks to output shards.

Each source is a stream of words split into blocks. Its quota is a sequence of draws spanning as
many epochs as needed, with the blocks reshuffled in each epoch. A binary tree partitions all
quotas across the shards. The split at each node is deterministic given the seed, so every shard
can compute its own allocation by traversing from the root, with no coordination between shards.
"""

from dataclasses import dataclass

import numpy as np

from facetwise.functions.arrays import GOLDEN_RATIO_64, concat_ranges, mix64

_FEISTEL_ROUNDS = 6


def sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample ``sample_size`` items without replacement and return the count per category.

    Binomial draws add or remove items until the sample has the requested size. All items are treated
    symmetrically, so the distribution is exact. Unlike numpy's sampler, this supports over a billion items.
    """
    sampled = np.zeros_like(counts)
    while deficit := sample_size - int(sampled.sum()):
        pool = counts - sampled if deficit > 0 else sampled
        sampled = sampled + np.sign(deficit) * rng.binomial(
            pool, abs(deficit) / pool.sum()
        )
    return sampled


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by its key.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = ((np.frexp(sizes)[1] + 1) // 2).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits, key = half_bits[pending], keys[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for _ in range(_FEISTEL_ROUNDS):
            key = key + GOLDEN_RATIO_64
            left, right = right, left ^ (mix64(right ^ key) & mask)
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


@dataclass(frozen=True)
class SplittingTree:
    """Samples ``wanted[s]`` words from each source of ``sizes[s]`` words into shards balanced by block count."""

    sizes: np.ndarray
    wanted: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    @property
    def quotas(self) -> np.ndarray:
        full_epochs, remainder = np.divmod(self.wanted, np.maximum(self.sizes, 1))
        return full_epochs * self._blocks_in(self.sizes) + self._blocks_in(remainder)

    @property
    def n_shards(self) -> int:
        return max(-(-int(self.quotas.sum()) // self.shard_blocks), 1)

    def share(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the offset and count of the draws assigned to this shard, per source."""
        counts, n_shards = self.quotas, self.n_shards
        offsets = np.zeros_like(counts)
        total = int(counts.sum())
        low, high = 0, n_shards
        while high - low > 1:
            middle = (low + high) // 2
            left_capacity = total * middle // n_shards - total * low // n_shards
            left_counts = sample_hypergeometric(
                counts, left_capacity, np.random.default_rng([self.seed, low, high])
            )
            if shard < middle:
                counts, high = left_counts, middle
            else:
                offsets = offsets + left_counts
                counts = counts - left_counts
                low = middle
        return offsets, counts

    def draws(self, shard: int) -> dict[str, np.ndarray]:
        """Return a shard's blocks, each with its shuffled ``position`` and sampled word count."""
        offsets, counts = self.share(shard)
        source = np.repeat(np.arange(len(counts)), counts)
        size = self.sizes[source]
        epoch, step = np.divmod(concat_ranges(offsets, counts), self._blocks_in(size))

        # Keep a source's trailing partial block last in the epoch, so every earlier step yields a full block.
        block = step.copy()
        n_full = size // self.block_words
        is_full = step < n_full
        keys = mix64(
            mix64(source.astype(np.uint64) * GOLDEN_RATIO_64 + np.uint64(self.seed))
            + epoch.astype(np.uint64)
        )
        block[is_full] = permute_indices(step[is_full], n_full[is_full], keys[is_full])

        remaining_words = (
            np.minimum(size, self.wanted[source] - epoch * size)
            - step * self.block_words
        )
        return {
            "shard": np.full(len(source), shard),
            "position": np.random.default_rng(
                [self.seed, shard, shard + 1]
            ).permutation(len(source)),
            "source_no": source,
            "epoch": epoch,
            "block": block,
            "n_drawn": np.minimum(remaining_words, self.block_words),
        }

    def _blocks_in(self, word_counts: np.ndarray) -> np.ndarray:
        return -(-word_counts // self.block_words)
