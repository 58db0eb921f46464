"""An additive regression tree ensemble and its vectorized batch scorer."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

import numpy as np

from facetwise.domain import INPUTS
from facetwise.functions.vectorized import apply_in_chunks

WORD_BITS = 32
# Rows are scored in chunks of about this many mask words so each chunk fits in the CPU cache.
CHUNK_WORDS = 1 << 15


@dataclass(frozen=True)
class LeafBounds:
    """Bin bounds for each leaf, with one row per leaf and one column per feature.

    A feature's *bin* is the number of its ``thresholds`` below the value. A sample reaches a leaf
    when all its bins are between ``first_bin`` and ``last_bin``, inclusive. ``cover`` is the
    fraction of training rows that followed the leaf's path at the splits on that feature.
    """

    thresholds: list[np.ndarray]
    first_bin: np.ndarray
    last_bin: np.ndarray
    cover: np.ndarray
    value: np.ndarray
    tree_no: np.ndarray


@dataclass(frozen=True)
class TreeEnsemble:
    """Trees stored as parallel node arrays. Children are referenced by index; leaves point to themselves."""

    root: np.ndarray
    input_no: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    n_rows: np.ndarray

    @property
    def is_leaf(self) -> np.ndarray:
        return self.left == np.arange(len(self.left))

    def first_trees(self, count: int) -> "TreeEnsemble":
        """Return the first ``count`` trees. Assumes each tree's nodes are stored contiguously."""
        node_mask = np.isin(self.root, np.unique(self.root)[:count])
        return TreeEnsemble(
            *(getattr(self, field.name)[node_mask] for field in fields(self))
        )

    def leaves(self) -> LeafBounds:
        is_leaf = self.is_leaf
        thresholds = []
        split_bin = np.zeros(len(is_leaf), int)
        for input_no in range(len(INPUTS)):
            split_mask = ~is_leaf & (self.input_no == input_no)
            unique_thresholds, split_bin[split_mask] = np.unique(
                self.threshold[split_mask], return_inverse=True
            )
            thresholds.append(unique_thresholds)

        last = np.tile(
            [len(unique_thresholds) for unique_thresholds in thresholds],
            (len(is_leaf), 1),
        )
        first = np.zeros_like(last)
        cover = np.ones(last.shape)
        nodes, tree_no = np.unique(self.root, return_inverse=True)
        while (nodes := nodes[~is_leaf[nodes]]).size:
            split_feature = self.input_no[nodes]
            left = self.left[nodes]
            right = self.right[nodes]
            for child in (left, right):
                first[child], last[child], cover[child] = (
                    first[nodes],
                    last[nodes],
                    cover[nodes],
                )
                cover[child, split_feature] *= self.n_rows[child] / self.n_rows[nodes]
            last[left, split_feature] = np.minimum(
                last[left, split_feature], split_bin[nodes]
            )
            first[right, split_feature] = np.maximum(
                first[right, split_feature], split_bin[nodes] + 1
            )
            nodes = np.concatenate([left, right])

        order = np.flatnonzero(is_leaf)[np.argsort(tree_no[is_leaf], kind="stable")]
        return LeafBounds(
            thresholds,
            first[order],
            last[order],
            cover[order],
            self.value[order],
            tree_no[order],
        )


class BitmaskScorer:
    """Finds every tree's exit leaf with one table lookup per feature instead of traversing nodes.

    Each feature's bin selects a bitmask of reachable leaves. ANDing the masks of all features
    leaves one bit set per tree (based on Lucchese et al., "QuickScorer", SIGIR 2015).
    """

    def __init__(self, ensemble: TreeEnsemble):
        leaves = ensemble.leaves()
        n_leaves = np.bincount(leaves.tree_no)
        self._tree_ends = np.cumsum(-(-n_leaves // WORD_BITS))
        n_words = self._tree_ends[-1]
        leaf_offset = (
            np.arange(len(leaves.value))
            - (n_leaves.cumsum() - n_leaves)[leaves.tree_no]
        )
        word = np.append(0, self._tree_ends)[leaves.tree_no] + leaf_offset // WORD_BITS
        bit = leaf_offset % WORD_BITS

        self._thresholds = leaves.thresholds
        # Each word has an extra slot holding 0, used when a multi-word tree's exit leaf is in another word.
        self._word_starts = np.arange(n_words) * (WORD_BITS + 1)
        self._values = np.zeros(n_words * (WORD_BITS + 1))
        self._values[self._word_starts[word] + bit] = leaves.value
        self._masks = []
        for thresholds, first, last in zip(
            leaves.thresholds, leaves.first_bin.T, leaves.last_bin.T
        ):
            deltas = np.zeros((len(thresholds) + 2, n_words), np.int64)
            np.add.at(deltas, (first, word), 1 << bit)
            np.subtract.at(deltas, (np.maximum(first, last + 1), word), 1 << bit)
            self._masks.append(deltas.cumsum(axis=0).astype(np.uint32))

    def bins(self, input_no: int, values: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._thresholds[input_no], values)

    def in_bins(self, input_no: int, bins: np.ndarray) -> np.ndarray:
        """Return a representative feature value for each bin. All values in a bin score identically."""
        return np.append(self._thresholds[input_no], np.inf).take(bins)

    def _reachable(self, bins: np.ndarray, without: int | None = None) -> np.ndarray:
        first, *rest = (i for i in range(len(INPUTS)) if i != without)
        reachable = self._masks[first].take(bins[:, first], axis=0)
        for input_no in rest:
            reachable &= self._masks[input_no].take(bins[:, input_no], axis=0)
        return reachable

    def _all_bins(self, features: np.ndarray) -> np.ndarray:
        return np.array([self.bins(*column) for column in enumerate(features.T)]).T

    def prices(self, features: np.ndarray) -> np.ndarray:
        """Predict the price for each row of seven features."""
        return self.staged_prices(features, [len(self._tree_ends)])[:, 0]

    def staged_prices(
        self, features: np.ndarray, tree_counts: Sequence[int]
    ) -> np.ndarray:
        """Predict prices using only the first n trees, with one column per n in ``tree_counts``."""

        def score_chunk(bins: np.ndarray) -> np.ndarray:
            values = self._values.take(
                self._word_starts + np.bitwise_count(self._reachable(bins) - 1)
            )
            return np.column_stack(
                [
                    values[:, : self._tree_ends[count - 1]].sum(axis=1)
                    for count in tree_counts
                ]
            )

        return np.exp(
            apply_in_chunks(
                score_chunk,
                self._all_bins(features),
                max(CHUNK_WORDS // len(self._word_starts), 1),
            )
        )

    def _prices_by_bin(
        self, features: np.ndarray, input_no: int, bins: np.ndarray
    ) -> np.ndarray:
        """Return one row of prices per bin of a feature, rescoring only the few trees whose masks change."""
        base_masks = np.ascontiguousarray(
            self._reachable(self._all_bins(features), without=input_no).T
        )
        masks = self._masks[input_no][bins]
        changes = np.vstack([np.ones(len(base_masks), bool), masks[1:] != masks[:-1]])
        values = np.empty(base_masks.shape)
        log_prices = np.empty((len(bins), len(features)))
        for mask, changed, log_price in zip(masks, changes, log_prices):
            leaf_bits = base_masks[changed] & mask[changed, None]
            values[changed] = self._values.take(
                self._word_starts[changed, None] + np.bitwise_count(leaf_bits - 1)
            )
            values.sum(axis=0, out=log_price)
        return np.exp(log_prices, out=log_prices)

    def sweep(
        self, features: np.ndarray, input_no: int, grid: np.ndarray
    ) -> np.ndarray:
        """Predict each row's price at each grid value of one feature. Each distinct bin is scored once."""
        bins, inverse = np.unique(self.bins(input_no, grid), return_inverse=True)
        return self._prices_by_bin(features, input_no, bins)[inverse].T

    def varying(
        self, features: np.ndarray, input_no: int
    ) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that predicts prices given a new value of one feature for each row."""
        prices = self._prices_by_bin(
            features, input_no, np.arange(len(self._masks[input_no]))
        )
        sample_indices = np.arange(len(features))
        return lambda values: prices[self.bins(input_no, values), sample_indices]
