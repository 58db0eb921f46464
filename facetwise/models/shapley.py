"""Exact Shapley values and interaction values for an additive tree ensemble.

The value of a feature subset is the expected output when splits on those features follow the
sample and all others take both branches, weighted by training row counts (Lundberg et al.,
"Consistent Individualized Feature Attribution for Tree Ensembles", 2018).

Attributions are linear in the leaves, and a leaf's contribution depends only on which features on
its path (at most seven) have their split conditions met by the sample. Contributions are therefore
precomputed for every match pattern, and explaining a sample takes one lookup per leaf.
"""

import itertools
import math
from collections.abc import Callable

import numpy as np

from facetwise.domain import INPUTS
from facetwise.models.trees import LeafBounds

# The order of interaction values. A feature paired with itself represents its main effect.
INPUT_PAIRS = list(itertools.combinations_with_replacement(range(len(INPUTS)), 2))

# Maps the features on a path to the output indices they affect and each subset's weight in those outputs.
Weighting = Callable[[list[int]], tuple[list[int], np.ndarray]]


def _subset_masks(n_players: int) -> np.ndarray:
    """Return a boolean matrix whose row s marks the players in the subset with bitmask s."""
    return (np.arange(1 << n_players)[:, None] >> np.arange(n_players) & 1).astype(bool)


def _interaction_index_weights(
    n_players: int, coalition: tuple[int, ...]
) -> np.ndarray:
    """Return each subset's weight in the Shapley interaction index of one or two players."""
    subsets = _subset_masks(n_players)
    n_present = subsets[:, coalition].sum(axis=1)
    n_others = n_players - len(coalition)
    denominators = np.array(
        [(n_others + 1) * math.comb(n_others, size) for size in range(n_others + 1)]
    )
    return (-1.0) ** (len(coalition) - n_present) / denominators[
        subsets.sum(axis=1) - n_present
    ]


def contribution_weights(inputs: list[int]) -> tuple[list[int], np.ndarray]:
    return inputs, np.column_stack(
        [_interaction_index_weights(len(inputs), (a,)) for a in range(len(inputs))]
    )


def interaction_weights(inputs: list[int]) -> tuple[list[int], np.ndarray]:
    players = range(len(inputs))

    def compute_pair_weights(a: int, b: int) -> np.ndarray:
        if a != b:
            return _interaction_index_weights(len(inputs), (a, b)) / 2
        return _interaction_index_weights(len(inputs), (a,)) - sum(
            compute_pair_weights(a, other) for other in players if other != a
        )

    pairs = list(itertools.combinations_with_replacement(players, 2))
    output_indices = [INPUT_PAIRS.index((inputs[a], inputs[b])) for a, b in pairs]
    return output_indices, np.column_stack(
        [compute_pair_weights(a, b) for a, b in pairs]
    )


def base_value(leaves: LeafBounds) -> float:
    """Return the value of the empty subset: the model's mean output on its training rows."""
    return float(leaves.value @ leaves.cover.prod(axis=1))


class Attribution:
    """Maps rows of seven features to ``n_outputs`` attributions each."""

    def __init__(self, leaves: LeafBounds, weighting: Weighting, n_outputs: int):
        self._thresholds = leaves.thresholds
        self._width = n_outputs
        self._groups = []
        path_masks, group_ids = np.unique(leaves.cover < 1, axis=0, return_inverse=True)
        for group_id, path_mask in enumerate(path_masks):
            if inputs := np.flatnonzero(path_mask).tolist():
                self._groups.append(
                    self._tabulate(leaves, group_ids == group_id, inputs, weighting)
                )

    @staticmethod
    def _tabulate(
        leaves: LeafBounds,
        leaf_mask: np.ndarray,
        inputs: list[int],
        weighting: Weighting,
    ):
        """Build lookup tables for the leaves whose paths split on exactly ``inputs``."""
        output_indices, weights = weighting(inputs)
        cover = leaves.cover[leaf_mask][:, None, inputs]
        subset_values = leaves.value[leaf_mask, None] * np.where(
            _subset_masks(len(inputs)), 1, cover
        ).prod(axis=2)
        # A subset takes this value if the sample is within the leaf's bounds on all of the subset's features, else 0.
        patterns = np.arange(subset_values.shape[1])
        is_subset = patterns[:, None] & patterns == patterns
        lookup_table = is_subset @ (subset_values[:, :, None] * weights)

        match_bits = {}
        for bit, input_index in enumerate(inputs):
            bins = np.arange(len(leaves.thresholds[input_index]) + 1)[:, None]
            in_bounds = (leaves.first_bin[leaf_mask, input_index] <= bins) & (
                bins <= leaves.last_bin[leaf_mask, input_index]
            )
            match_bits[input_index] = in_bounds.astype(np.uint8) << bit
        return output_indices, match_bits, lookup_table

    def __call__(self, features: np.ndarray) -> np.ndarray:
        bins = [np.searchsorted(*pair) for pair in zip(self._thresholds, features.T)]
        attributions = np.zeros((len(features), self._width))
        for output_indices, match_bits, lookup_table in self._groups:
            patterns = sum(
                bits.take(bins[input_index], axis=0)
                for input_index, bits in match_bits.items()
            )
            group_attributions = np.zeros((len(features), len(output_indices)))
            for leaf_table, pattern in zip(lookup_table, patterns.T):
                group_attributions += leaf_table.take(pattern, axis=0)
            attributions[:, output_indices] += group_attributions
        return attributions
