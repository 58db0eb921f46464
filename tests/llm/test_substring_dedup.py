import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from facetwise.llm import queries
from facetwise.llm.fragments import fragments
from facetwise.llm.substring_dedup import remove_repeats
from facetwise.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    generate_text,
    sorted_rows,
)

SMALL_ALPHABET_BYTES = st.lists(
    st.sampled_from([0, 97, 98, 255]), min_size=1, max_size=120
).map(bytes)


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Deduplicate by counting every window. Return (id, byte count, removed spans, remaining bytes) per row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[offset : offset + length]
        for text in texts
        for offset in range(len(text) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts, strict=True):
        removed = np.zeros(len(text), dtype=bool)
        for offset in range(len(text) - length + 1):
            if counts[text[offset : offset + length]] > 1:
                removed[offset : offset + length] = True
        spans = (
            np.flatnonzero(np.diff(removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(text),
                list(map(tuple, spans)),
                np.frombuffer(text, np.uint8)[~removed].tobytes(),
            )
        )
    return results


def assert_agrees_with_brute_force(spark, rows: list[tuple], length: int, **options):
    result = remove_repeats(make_df(spark, rows), length, **options).collect()
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.removed)), row.kept)
        for row in result
    ]
    assert sorted_rows(actual) == sorted_rows(brute_force_dedup(rows, length))
    assert all(row.text == row.kept.decode(errors="replace") for row in result)


@settings(deadline=None, max_examples=300)
@given(SMALL_ALPHABET_BYTES, st.sampled_from([1, 3, 8, 200]))
def test_suffix_and_lcp_arrays_match_brute_force(text, depth):
    data = np.frombuffer(text, dtype=np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[offset : offset + depth] for offset in suffix_array]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    expected_lcp = [
        max(
            size
            for size in range(len(previous) + 1)
            if current.startswith(previous[:size])
        )
        for previous, current in zip([b"", *prefixes], prefixes, strict=False)
    ]
    assert list(build_lcp_array(data, suffix_array, depth)) == expected_lcp


@settings(deadline=None)
@given(
    st.lists(SMALL_ALPHABET_BYTES | st.just(b""), min_size=1, max_size=5),
    st.sampled_from([(5, 2), (12, 9), (12, 12)]),
)
def test_each_window_belongs_to_one_fragment_and_equal_windows_share_anchor(
    texts, sizes
):
    window_size, ngram_size = sizes
    anchors_by_window = defaultdict(set)
    for text, text_fragments in zip(
        texts, fragments(texts, window_size, ngram_size).to_pylist(), strict=True
    ):
        starts = []
        for fragment in text_fragments:
            offsets = range(
                fragment["start"],
                fragment["start"] + fragment["length"] - window_size + 1,
            )
            assert fragment["recurs"] or len(
                {text[offset : offset + window_size] for offset in offsets}
            ) == len(offsets)
            starts += offsets
            for offset in offsets:
                anchors_by_window[text[offset : offset + window_size]].add(
                    fragment["anchor"]
                )
        assert starts == list(range(len(text) - window_size + 1))
    assert all(len(anchors) == 1 for anchors in anchors_by_window.values())


def test_dedup_across_and_within_documents_matches_brute_force(spark):
    passage = generate_text(1, 80)
    ascii_text = generate_text(2, 80).encode("ascii", "ignore").decode()
    texts = [
        f"{generate_text(3, 50)} {passage} {generate_text(4, 50)}",
        f"{generate_text(5, 40_000)}{passage}",
        f"{generate_text(6, 60)} between {generate_text(6, 60)}",
        *(
            f"<{ascii_text[:200]}>",
            f"[{ascii_text[:200]}]",
            f"<{ascii_text[210:409]}>",
            f"[{ascii_text[210:409]}]",
        ),
        *(
            "a" * 200,
            "b" * 201,
            "xyz" * 3000,
            "é" + ascii_text[:250] + "é",
            "ĩ" + ascii_text[:250] + "è",
        ),
        *(passage[:100], passage[100:190]),
    ]
    assert_agrees_with_brute_force(
        spark, [*enumerate(texts), *make_edge_case_documents()], 200
    )


@pytest.mark.usefixtures("without_broadcast")
def test_splits_skewed_anchors_without_missing_duplicates(spark):
    shared_line = generate_text(7, 10).encode("ascii", "ignore").decode()[:38]
    rows = [
        (i, f"{generate_text(i % 170, 8)}{shared_line}{generate_text(i + 1000, 8)}")
        for i in range(250)
    ]
    assert_agrees_with_brute_force(
        spark, rows + [(1, generate_text(8, 30))] * 120, 40, shard_bytes=300
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(make_df(spark, [])).collect() == []


def test_query_hashes_deduplicated_text(spark, small_dir):
    rows = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, remaining_bytes in brute_force_dedup(rows, 200)
    ]
    assert sorted_rows(
        queries.repeated_passages(spark, small_dir).collect()
    ) == sorted_rows(expected)
