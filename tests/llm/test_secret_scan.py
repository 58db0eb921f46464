"""Tests for secret detection and masking. All credentials in this file are fake."""

import hashlib
import math
import random
import re
from collections import Counter
from string import ascii_lowercase, digits

import pytest
from hypothesis import given
from hypothesis import strategies as st

from facetwise.llm import queries
from facetwise.llm.secret_scan import (
    MASK,
    SecretScanner,
    scan_secrets,
    window_entropies,
)
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    generate_text,
    sorted_rows,
)

RANDOM_KEY = "q7Zr+Lm2Xv9Tb/Kd4Wn8Yc1Hs6Gf3Jp0"
TEXT_FRAGMENTS = [
    "toKen",
    "to\u212aen",
    "API_KEY",
    "=",
    ": ",
    '"',
    "é",
    "AKIA",
    "A1B2C3D4",
    "0a1b2c3d4e5f",
]
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_pattern_matches(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@given(st.text("abcdefgh01", max_size=80), st.integers(1, 24))
def test_rolling_entropy_matches_brute_force(text, window_size):
    windows = [
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    ]
    expected = [
        -sum(
            n / window_size * math.log2(n / window_size)
            for n in Counter(window).values()
        )
        for window in windows
    ]
    assert list(window_entropies(text, window_size)) == pytest.approx(
        expected, abs=1e-8
    )


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
def test_known_pattern_detection_matches_reference_regexes(parts):
    text = "".join(parts)
    [(spans, _)] = SecretScanner().findings([text.encode()])
    assert [
        span for span in spans if span.kind in SECRET_PATTERNS
    ] == find_pattern_matches(text)


@pytest.mark.parametrize(
    ("key", "kind"),
    [
        (RANDOM_KEY, "entropy_base64"),
        ("9F3A7C1E5B2D8046F1C7A93E0B5D2864", "entropy_hex"),
        ("KZ4WQ7MXT2RJ5NHB3VYP6GDS", "entropy_base32"),
        ("k3x9k7q2x5m8w3z7m2b9x4qz", "entropy_base36"),
        ("qz7xkv42mwj9plt83bnd5hrc", "entropy_base36"),
    ],
)
def test_classifies_high_entropy_strings_by_narrowest_charset(key, kind):
    assert SecretScanner().spans(f"ñé {key} end") == [(kind, 3, 3 + len(key))]


@pytest.mark.parametrize(("length", "most_missed"), [(24, 60), (32, 10), (40, 4)])
def test_masks_random_lowercase_alphanumeric_keys(length, most_missed):
    rng = random.Random(length)
    keys = [
        "".join(rng.choices(ascii_lowercase + digits, k=length)) for _ in range(2000)
    ]
    findings = SecretScanner().findings([f"use {key} here".encode() for key in keys])
    assert sum(masked != f"use {MASK} here" for _, masked in findings) <= most_missed


@pytest.mark.parametrize(
    "name",
    [
        "convertutf8tobase64string",
        "Utf8IntoBase64WithSha256Digest",
        "backup2024/run12/shard003/file17_copy",
    ],
)
def test_ignores_identifiers_and_paths_with_few_digits(name):
    assert SecretScanner(allow_list=()).spans(name) and not SecretScanner().spans(name)


def test_sliding_window_finds_key_in_long_low_entropy_string():
    [span] = SecretScanner().spans("z" * 300 + RANDOM_KEY + "z" * 300)
    assert 290 < span.start <= 300 and 332 <= span.end < 342


@pytest.mark.parametrize(
    "harmless",
    [
        "sha256-" + RANDOM_KEY,
        "QuickBrownFoxJumpsOverLazyDog",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcd",
    ],
)
def test_allow_list_suppresses_false_positives(harmless):
    assert SecretScanner(allow_list=()).spans(harmless) and not SecretScanner().spans(
        harmless
    )


def test_allow_list_never_suppresses_known_patterns():
    assert SecretScanner().spans("password=changeme") == [("assign", 0, 17)]


def test_assignment_span_includes_keyword_but_only_value_is_masked():
    findings = SecretScanner().findings([b"my Token: 'abc123' and passwd=short"])
    assert findings == [([("assign", 3, 17)], f"my Token: '{MASK}' and passwd=short")]


def test_preserves_edge_case_rows_and_masks_secret_at_end_of_text(spark):
    prefix = generate_text(1, 60_000)
    rows = [*make_edge_case_documents(), (1, f'{prefix} token = "{"0a1b2c3d" * 4}"')]
    masked = (
        scan_secrets(make_df(spark, rows)).select("doc_id", "masked_text").collect()
    )
    assert sorted_rows(masked) == sorted_rows(
        [*make_edge_case_documents(), (1, f'{prefix} token = "{MASK}"')]
    )
    assert (
        scan_secrets(scan_secrets(make_df(spark, []))).select("secrets").collect() == []
    )


def test_query_counts_and_hashes_known_pattern_matches(spark, medium_dir):
    texts = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.secret_scan(spark, medium_dir).collect()
    assert len(result) == len(texts) and any(row.n_hex for row in result)
    for row in result:
        spans = find_pattern_matches(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans) for kind in SECRET_PATTERNS
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
