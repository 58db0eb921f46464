"""Suffix array construction by two-stage sorting (Itoh and Tanaka, 1999) and repeated substring detection.

Suffixes are sorted by their first ``depth`` bytes only. That is enough to find repeats of that
length, and it keeps long repeats from costing more than short ones.
"""

import numpy as np
import pyarrow as pa

from facetwise.functions.arrays import (
    build_struct_list_array,
    lengths_to_offsets,
    find_run_starts,
)

# Number of suffixes compared per numpy call, small enough to fit in the CPU cache.
_COMPARISON_BATCH_SIZE = 2048


def _prefix_views(data: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's first ``depth`` bytes as a zero-padded string. All share one copy of the data."""
    return np.ndarray(len(data), f"S{depth}", np.pad(data, (0, depth)), strides=1)


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes, which sort before their successors.

    A suffix is S-type if its leading run of equal bytes is followed by a greater byte.
    """
    run_starts = find_run_starts(data)
    is_s_type_run = np.append(data[run_starts[:-1]] < data[run_starts[1:]], False)
    return np.repeat(is_s_type_run, np.diff(run_starts, append=len(data)))


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes in sorted order. ``data`` must not be empty."""
    is_s_type = _s_type_mask(data)
    counts = np.bincount(data, minlength=256)
    bucket_offsets = lengths_to_offsets(counts)
    suffixes = np.empty(len(data), dtype=np.int64)

    # Stage 1: sort the S-type suffixes directly and place them at the end of their first byte's bucket.
    # Reverse them before the stable sort so that the shorter suffix comes first when padding causes a tie.
    s_suffixes = np.flatnonzero(is_s_type)[::-1]
    s_suffixes = s_suffixes[
        np.argsort(_prefix_views(data, depth)[s_suffixes], kind="stable")
    ]
    n_induced = np.cumsum(counts - np.bincount(data[s_suffixes], minlength=256))
    suffixes[np.arange(len(s_suffixes)) + n_induced[data[s_suffixes]]] = s_suffixes

    # Stage 2: induce the order of the L-type suffixes. Each is greater than its successor, so a
    # left-to-right scan reaches the successor first.
    bucket_heads = bucket_offsets[:-1].copy()
    has_l_predecessor = np.concatenate(([False], ~is_s_type))

    def induce(successors: np.ndarray) -> None:
        l_suffixes = successors[has_l_predecessor[successors]] - 1
        l_suffixes = l_suffixes[np.argsort(data[l_suffixes], kind="stable")]
        added = np.bincount(data[l_suffixes], minlength=256)
        suffixes[
            np.arange(len(l_suffixes))
            + np.repeat(bucket_heads - np.cumsum(added) + added, added)
        ] = l_suffixes
        bucket_heads[:] += added

    induce(np.array([len(data)]))
    for byte in np.flatnonzero(counts):
        scan_start = bucket_offsets[byte]
        while scan_start < (scan_end := bucket_heads[byte]):
            induce(suffixes[scan_start:scan_end])
            scan_start = scan_end
        induce(suffixes[scan_start : bucket_offsets[byte + 1]])
    return suffixes


def build_lcp_array(data: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Return the longest common prefix length of each entry in ``suffixes`` and the one before, capped at ``depth``."""
    prefixes = _prefix_views(data, depth + 1)
    lcp = np.zeros(len(suffixes), dtype=np.int64)
    for start in range(1, len(suffixes), _COMPARISON_BATCH_SIZE):
        rows = (
            prefixes[suffixes[start - 1 : start + _COMPARISON_BATCH_SIZE]]
            .view(np.uint8)
            .reshape(-1, depth + 1)
        )
        mismatches = rows[1:] != rows[:-1]
        mismatches[:, depth] = True
        lcp[start : start + len(mismatches)] = mismatches.argmax(axis=1)
    return np.minimum(lcp, len(data) - np.maximum(suffixes, np.roll(suffixes, 1)))


def find_repeated_spans(
    texts: list[bytes], copy_counts: np.ndarray, length: int
) -> pa.ListArray:
    """Return (start, end) spans per text covering every ``length``-byte substring that occurs more than once.

    ``copy_counts`` gives the number of copies each text represents. Substrings never cross text boundaries.
    """
    data = np.frombuffer(b"".join(texts), dtype=np.uint8)
    offsets = lengths_to_offsets([len(text) for text in texts])
    text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
    occurrences = np.where(
        np.arange(len(data)) + length <= offsets[text_ids + 1], copy_counts[text_ids], 0
    )

    suffixes = build_suffix_array(data, length)
    group_starts = np.flatnonzero(build_lcp_array(data, suffixes, length) < length)
    is_repeated = np.empty(len(data), dtype=bool)
    is_repeated[suffixes] = np.repeat(
        np.add.reduceat(occurrences[suffixes], group_starts) > 1,
        np.diff(group_starts, append=len(data)),
    )

    edges = np.flatnonzero(
        np.diff(is_repeated & (occurrences > 0), prepend=False, append=False)
    )
    run_starts, run_ends = edges[::2], edges[1::2] - 1
    text_starts = offsets[text_ids[run_starts]]
    starts = (run_starts - text_starts).astype(np.int32)
    ends = (run_ends + length - text_starts).astype(np.int32)
    return build_struct_list_array(
        text_ids[run_starts], len(texts), start=starts, end=ends
    )
