"""Split texts into overlapping fragments so that identical windows fall in fragments with the same anchor.

A window's anchor is its minimizer: the smallest hash among its byte n-grams, which depends only on
the window's contents. A fragment is a run of consecutive windows with the same anchor, so each window
of a text belongs to exactly one fragment. See Roberts et al., 2004, on minimizers.
"""

import numpy as np
import pyarrow as pa
import xxhash

from facetwise.functions.arrays import (
    GOLDEN_RATIO_64,
    HASH_MULTIPLIERS,
    build_struct_list_array,
    lengths_to_offsets,
    find_run_starts,
)

FRAGMENTS_SCHEMA = "array<struct<anchor: bigint, digest: bigint, start: int, length: int, recurs: boolean>>"

# Windows per numpy call. Positions within a batch must fit in a hash's low bits, even at MAX_WINDOW.
_WINDOW_BATCH_SIZE = 1 << 15
_POSITION_MASK = np.uint64((1 << 20) - 1)
MAX_WINDOW = 1 << 19
# The anchor never changes in periodic text, so split runs after roughly this many windows.
_MAX_RUN = 1024


def _hash_ngrams(data: bytes, gram: int) -> np.ndarray:
    """Hash every n-gram of ``gram`` bytes by combining the hashes of its halves."""
    width = 8 if gram >= 8 else 1
    hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=1).astype(
        np.uint64
    )
    hashes += GOLDEN_RATIO_64
    while True:
        hashes ^= hashes >> 32
        hashes *= HASH_MULTIPLIERS[0]
        if width == gram:
            return hashes
        step = min(width, gram - width)
        hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        width = width + step


def _find_anchor_changes(
    data: bytes, window: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offset and new hash at each minimizer change. Ties go to the leftmost n-gram."""
    window_starts, positions, anchors = [], [], []
    for batch_start in range(0, len(data) - window + 1, _WINDOW_BATCH_SIZE):
        hashes = _hash_ngrams(
            data[batch_start : batch_start + _WINDOW_BATCH_SIZE + window - 1], gram
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while step := min(width, window - gram + 1 - width):
            minima = np.minimum(minima[:-step], minima[step:])
            width = width + step
        changes = find_run_starts(minima)
        min_positions = (minima[changes] & _POSITION_MASK).astype(np.int64)
        window_starts.append(changes + batch_start)
        positions.append(min_positions + batch_start)
        anchors.append(hashes[min_positions])
    changes = find_run_starts(np.concatenate(positions))
    return np.concatenate(window_starts)[changes], np.concatenate(anchors)[
        changes
    ].view(np.int64)


def fragments(texts: list[bytes], window: int, gram: int) -> pa.ListArray:
    """Split each text into fragments. ``recurs`` flags a repeated anchor, so possible duplicates within a fragment."""
    data = b"".join(texts).ljust(window)
    offsets = lengths_to_offsets([len(text) for text in texts])
    stops = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    changes, anchors = _find_anchor_changes(data, window, gram)

    # Keep only runs of windows that do not cross a text boundary.
    splits = np.unique(np.concatenate((changes, offsets, stops)))
    text_idx = np.searchsorted(offsets, splits[:-1], "right") - 1
    in_bounds = splits[:-1] < stops[text_idx]
    starts, ends, text_idx = (
        splits[:-1][in_bounds],
        splits[1:][in_bounds] + window - 1,
        text_idx[in_bounds],
    )
    anchors = anchors[np.searchsorted(changes, starts, "right") - 1]

    first_runs = find_run_starts(
        text_idx, anchors, (starts - offsets[text_idx]) // _MAX_RUN
    )
    n_runs = np.diff(first_runs, append=len(starts))
    starts, ends, text_idx = (
        starts[first_runs],
        ends[first_runs + n_runs - 1],
        text_idx[first_runs],
    )
    digests = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return build_struct_list_array(
        text_idx,
        len(texts),
        anchor=anchors[first_runs],
        digest=np.array(digests, dtype=np.uint64).view(np.int64),
        start=(starts - offsets[text_idx]).astype(np.int32),
        length=(ends - starts).astype(np.int32),
        recurs=n_runs > 1,
    )
