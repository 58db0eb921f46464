"""A size-bounded Bloom filter over 64-bit hashes, built with Spark and probed with numpy."""

import functools
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

SLOTS_PER_VALUE = 4
# 64 MB. Past this cap the false positive rate rises, but there are never false negatives.
MAX_SLOTS = 1 << 23
# A hash's low bits select a 64-bit slot; the six bits at each of these offsets select a bit within it.
_HASH_SHIFTS = (32, 38, 44, 50)


@dataclass(frozen=True)
class BloomFilter:
    slots: np.ndarray

    @classmethod
    def of(cls, df: DataFrame, column: str) -> Self:
        n_slots = min(1 << (SLOTS_PER_VALUE * df.count()).bit_length(), MAX_SLOTS)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({column}, {shift}) & 63))"
            for shift in _HASH_SHIFTS
        )
        slot_masks = (
            df.groupBy(col(column).bitwiseAND(n_slots - 1))
            .agg(bit_or(expr(mask_sql)))
            .toArrow()
        )
        slots = np.zeros(n_slots, dtype=np.int64)
        slots[slot_masks[0].to_numpy()] = slot_masks[1].to_numpy()
        return cls(slots)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        masks = functools.reduce(
            np.bitwise_or, (1 << (hashes >> shift & 63) for shift in _HASH_SHIFTS)
        )
        return self.slots[hashes & (len(self.slots) - 1)] & masks == masks
