"""Detect and mask credentials using known patterns and Shannon entropy.

Each text is scanned independently, so no shuffle is needed and streaming DataFrames are supported.
"""

import bisect
import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from facetwise.llm.texts import apply_per_batch

MASK = "[REDACTED]"

_FINDINGS_SCHEMA = (
    "struct<spans: array<struct<kind: string, start: int, end: int>>, masked: string>"
)
# Sum entropy in fixed point (units of 2 ** -32 bits) so rounding errors do not accumulate along a string.
_ENTROPY_SCALE = 1 << 32


class Span(NamedTuple):
    kind: str
    start: int
    end: int


class _SecretMatch(NamedTuple):
    """A reported span and the part of it to mask."""

    span: Span
    secret: Span


class Signature(NamedTuple):
    """A regex for a known secret format, which must be valid in both Python and RE2.

    The full match is reported. The secret to mask is the last capture group, or the full match if
    there are no groups, and must be at least ``min_length`` characters long.
    """

    kind: str
    pattern: str
    min_length: int = 1


class CharacterClass(NamedTuple):
    """A key alphabet and the per-character entropy threshold for flagging a window.

    A high-entropy interval within ``margin`` characters of either end of its candidate is extended to that end.
    """

    kind: str
    alphabet: str
    window: int
    min_bits: float
    margin: int = 0

    @property
    def pattern(self) -> str:
        return f"[{self.alphabet}]{{{self.window},}}"


SIGNATURES = (
    Signature(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Signature("access", "AKIA[A-Z0-9]{16,}"),
    Signature("hex", "[0-9a-f]{24,}"),
)

# Ordered from narrowest to widest alphabet. Random windows average 3.6, 4.0, 4.0 and 4.2 bits per character.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9a-fA-F", 32, 3.0),
    CharacterClass("entropy_base32", "A-Z2-7", 24, 3.5),
    CharacterClass("entropy_base36", "a-z0-9", 24, 3.5, margin=23),
    CharacterClass("entropy_base64", "A-Za-z0-9+/_-", 24, 4.0),
)

# Five transitions between lowercase letters and digits. An identifier with two embedded numbers has only four.
_ALTERNATING_ALNUM_PATTERN = (
    r"[a-z](?:[0-9]++[a-z]++){2}[0-9]|[0-9](?:[a-z]++[0-9]++){2}[a-z]"
)
# Only lowercase letters and digits, at least one of each, with six consecutive consonants.
_CONSONANT_RUN_PATTERN = r"(?=[a-z]*+[0-9][a-z0-9]*+$).*[b-df-hj-np-tv-xz]{6}"
_NOT_KEY_LOOKAHEAD = f"(?!.*(?:{_ALTERNATING_ALNUM_PATTERN})|{_CONSONANT_RUN_PATTERN})"

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"^[0-9]+$",  # a number
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # a UUID
    r"^sha(256|384|512)-",  # a published checksum
    rf"^{_NOT_KEY_LOOKAHEAD}([A-Z]?[a-z]{{2,}}+|[0-9]{{1,4}}+|[/_-])++$|^[A-Z_]+$",  # words, identifiers and paths
    r"(?i)example|placeholder|changeme|abcdefgh|01234567",  # placeholders and sequential characters
)


def window_entropies(text: str, window: int) -> Iterator[float]:
    """Yield each sliding window's Shannon entropy in bits per character. Each step updates only two counts."""
    terms = [
        round(_ENTROPY_SCALE * count * math.log2(max(count, 1)))
        for count in range(window + 1)
    ]
    counts = Counter()
    total = 0
    max_entropy = math.log2(window)
    for i, char in enumerate(text):
        total += terms[counts[char] + 1] - terms[counts[char]]
        counts[char] += 1
        if i >= window - 1:
            yield max_entropy - total / (_ENTROPY_SCALE * window)
            outgoing_char = text[i - window + 1]
            counts[outgoing_char] -= 1
            total -= terms[counts[outgoing_char] + 1] - terms[counts[outgoing_char]]


def _merge_intervals(intervals: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge overlapping or adjacent intervals. The input must be sorted by start."""
    merged: list[list[int]] = []
    for start, end in intervals:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _find_high_entropy_intervals(
    candidate: re.Match, char_class: CharacterClass
) -> list[list[int]]:
    entropies = enumerate(
        window_entropies(candidate[0], char_class.window), candidate.start()
    )
    intervals = _merge_intervals(
        (start, start + char_class.window)
        for start, bits in entropies
        if bits >= char_class.min_bits
    )
    if intervals and intervals[0][0] - candidate.start() <= char_class.margin:
        intervals[0][0] = candidate.start()
    if intervals and candidate.end() - intervals[-1][1] <= char_class.margin:
        intervals[-1][1] = candidate.end()
    return intervals


def _merge_spans(spans: Iterable[Span]) -> list[list[int]]:
    return _merge_intervals(sorted((span.start, span.end) for span in spans))


def _is_within_intervals(intervals: list[list[int]], start: int, end: int) -> bool:
    index = bisect.bisect_right(intervals, start, key=lambda interval: interval[0])
    return index > 0 and end <= intervals[index - 1][1]


def _mask_spans(text: str, spans: list[Span]) -> str:
    offsets = [
        0,
        *(bound for interval in _merge_spans(spans) for bound in interval),
        len(text),
    ]
    return MASK.join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )


@dataclass(frozen=True)
class SecretScanner:
    """Detect secrets with configurable signature and entropy rules.

    Matches of ``signatures`` are always reported. Runs of characters from one of ``classes`` are
    candidates: their high-entropy intervals are reported unless the run contains an ``allow_list`` match.
    """

    signatures: tuple[Signature, ...] = SIGNATURES
    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def spans(self, text: str) -> list[Span]:
        """Return spans sorted by start, then rule order, omitting high-entropy spans inside an already detected secret."""
        return [match.span for match in self._finds(text)]

    def findings(self, texts: list[bytes]) -> list[tuple[list[Span], str | None]]:
        """Return (spans, masked text) for each text. The masked text is None if there are no secrets."""
        # Prefilter with one linear RE2 pass, which rules out most texts much faster than Python's regex engine.
        combined_pattern = "|".join(
            f"(?:{rule.pattern})" for rule in (*self.signatures, *self.classes)
        )
        candidate_indices = pc.indices_nonzero(
            pc.match_substring_regex(pa.array(texts, pa.binary()), combined_pattern)
        )
        findings = [([], None)] * len(texts)
        for i in candidate_indices.to_pylist():
            text = texts[i].decode(errors="replace")
            if matches := self._finds(text):
                findings[i] = [match.span for match in matches], _mask_spans(
                    text, [match.secret for match in matches]
                )
        return findings

    def _finds(self, text: str) -> list[_SecretMatch]:
        matches = list(self._known_shapes(text))
        allowed_intervals = _merge_spans(self._allowed_strings(text))
        for char_class in self.classes:
            known_secrets = _merge_spans(match.secret for match in matches)
            for candidate in re.finditer(char_class.pattern, text):
                if _is_within_intervals(allowed_intervals, *candidate.span()):
                    continue
                intervals = _find_high_entropy_intervals(candidate, char_class)
                new_spans = (
                    Span(char_class.kind, *interval)
                    for interval in intervals
                    if not _is_within_intervals(known_secrets, *interval)
                )
                matches += [_SecretMatch(span, span) for span in new_spans]
        return sorted(matches, key=lambda match: match.span.start)

    def _known_shapes(self, text: str) -> Iterator[_SecretMatch]:
        for kind, pattern, min_length in self.signatures:
            for match in re.finditer(pattern, text, re.ASCII):
                secret = Span(kind, *match.span(match.re.groups))
                if secret.end - secret.start >= min_length:
                    yield _SecretMatch(Span(kind, *match.span()), secret)

    def _allowed_strings(self, text: str) -> Iterator[Span]:
        for char_class in self.classes:
            for candidate in re.finditer(char_class.pattern, text):
                if any(re.search(pattern, candidate[0]) for pattern in self.allow_list):
                    yield Span(char_class.kind, *candidate.span())


def scan_secrets(
    documents: DataFrame, scanner: SecretScanner = SecretScanner(), text: str = "text"
) -> DataFrame:
    """Add the columns ``secrets``, an array of (kind, start, end), and ``masked_text``.

    The span of an assignment includes its keyword, but only the value is masked.

    Offsets are zero-based, end-exclusive and measured in code points. Texts are never truncated.
    Null and empty texts have no secrets and are returned unchanged. Rows are processed independently,
    so duplicate rows and null ids need no special handling, and empty input produces empty output.
    Existing ``secrets`` and ``masked_text`` columns are overwritten; all other columns are preserved.
    """
    findings = apply_per_batch(scanner.findings, _FINDINGS_SCHEMA, text)
    return documents.withColumns(
        {
            "secrets": findings["spans"],
            "masked_text": coalesce(findings["masked"], text),
        }
    )
