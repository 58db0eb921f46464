"""Tokenize a batch of texts into hashed words, ignoring case and punctuation."""

import unicodedata
from typing import NamedTuple

import numpy as np

from facetwise.functions.arrays import GOLDEN_RATIO_64, lengths_to_offsets, mix64

# Maps each Basic Multilingual Plane code point to its lowercase form if it is a letter, mark or number, else to 0.
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in map(chr, range(1 << 16))
    ],
    dtype=np.uint16,
)
# Kana and ideographs are written without spaces, so each character is treated as a word.
_CJK_RANGE = 0x3040, 0x9FFF
_WORD_BATCH_SIZE = 1 << 13
_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))


class TokenizedTexts(NamedTuple):
    """Concatenated texts and their words. Offsets index characters in ``codes``, which has a 0 before and after each text."""

    codes: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def _hash_words(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute each word's polynomial hash as a difference of prefix sums, divided by the power at its start offset."""
    offset = starts[0] - 1
    codes = codes[offset : ends[-1]]
    starts = starts - offset
    ends = ends - offset
    prefix_sums = np.cumsum(np.cumprod(np.full(len(codes), GOLDEN_RATIO_64)) * codes)
    inverse_powers = np.cumprod(np.full(len(codes), _GOLDEN_INVERSE))
    return mix64(
        (prefix_sums[ends - 1] - prefix_sums[starts - 1]) * inverse_powers[starts]
    )


def split_words(texts: list[bytes]) -> TokenizedTexts:
    """Split texts into runs of letters, marks and numbers. Anything else, including invalid UTF-8, is a delimiter."""
    decoded = [text.decode(errors="replace") for text in texts]
    code_points = np.frombuffer(
        " ".join(["", *decoded, ""]).encode("utf-32-le"), dtype=np.uint32
    )
    codes = _CASE_FOLD_TABLE.take(code_points, mode="clip")

    is_word_char = codes != 0
    is_non_cjk_word_char = is_word_char & (
        (codes < _CJK_RANGE[0]) | (codes > _CJK_RANGE[1])
    )
    is_boundary = ~(is_non_cjk_word_char[:-1] & is_non_cjk_word_char[1:])
    starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
    ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
    hashes = np.empty(len(starts), dtype=np.uint64)
    for batch in (
        slice(offset, offset + _WORD_BATCH_SIZE)
        for offset in range(0, len(starts), _WORD_BATCH_SIZE)
    ):
        hashes[batch] = _hash_words(codes, starts[batch], ends[batch])
    return TokenizedTexts(
        codes,
        lengths_to_offsets([len(text) + 1 for text in decoded]) + 1,
        starts,
        ends,
        hashes,
    )
