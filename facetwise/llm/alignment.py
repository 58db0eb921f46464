"""Smith-Waterman local alignment of two sequences of words."""

from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell is encoded as score * _SCORE_UNIT + start index, so only one row of the scoring matrix needs to be kept.
_SCORE_UNIT = 1 << 32


class Alignment(NamedTuple):
    score: int
    start: int
    end: int


def align(query: np.ndarray, passage: np.ndarray) -> Alignment:
    """Return the best local alignment's score and its word span in ``passage`` (end exclusive)."""
    initial_row = np.arange(len(passage) + 1)
    gap_penalties = initial_row * (GAP * _SCORE_UNIT)
    best, prev_row = Alignment(0, 0, 0), initial_row
    for word in query:
        diagonal = prev_row[:-1] + np.where(
            passage == word, MATCH * _SCORE_UNIT, MISMATCH * _SCORE_UNIT
        )
        row = np.maximum(initial_row, prev_row + GAP * _SCORE_UNIT)
        np.maximum(row[1:], diagonal, out=row[1:])
        # With a linear gap penalty, the best horizontal gap reduces to a running maximum.
        prev_row = np.maximum.accumulate(row - gap_penalties) + gap_penalties
        end = int(prev_row.argmax())
        score, start = divmod(int(prev_row[end]), _SCORE_UNIT)
        if score > best.score:
            best = Alignment(score, start, end)
    return best
