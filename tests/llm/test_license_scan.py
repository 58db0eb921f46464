import random
import re

import pytest

from facetwise.llm import queries
from facetwise.llm.license_scan import scan_licenses
from facetwise.llm.license_templates import NOTICES, PHRASES, Template
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    generate_text,
    sorted_rows,
)


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_scan(
    text: str | None, templates, threshold: float
) -> tuple[int, list[tuple]]:
    """Compare every block with every template and every position with every phrase; return word count and matches."""
    words, matches = tokenize(text), set()
    stride = max(len(tokenize(template.text)) for template in templates)
    for label, template_text, verbatim in templates:
        pattern = tokenize(template_text)
        if verbatim:
            matches |= {
                (i, label, True, 1.0)
                for i in range(len(words))
                if words[i : i + len(pattern)] == pattern
            }
            continue
        for start in range(0, max(len(words) - stride, 1), stride):
            containment = len(
                set(pattern) & set(words[start : start + 2 * stride])
            ) / len(set(pattern))
            if containment >= threshold:
                matches.add((start, label, False, containment))
    return len(words), sorted(matches)


def assert_agrees_with_brute_force(spark, rows, templates, threshold):
    result = scan_licenses(make_df(spark, rows), templates, threshold).collect()
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.matches))) for row in result
    ]
    assert any(matches for _, _, matches in actual)
    assert sorted_rows(actual) == sorted_rows(
        (doc_id, *brute_force_scan(text, templates, threshold)) for doc_id, text in rows
    )


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(30)]

    def sample_text(n_words: int) -> str:
        return " ".join(rng.choices(vocabulary, range(30, 0, -1), k=n_words))

    templates = [
        Template(f"t{i}", sample_text(rng.randint(3, 12))) for i in range(12)
    ] + [Template("p", "w0 w0", True)]
    assert_agrees_with_brute_force(
        spark, [(i, sample_text(i)) for i in range(120)], templates, threshold
    )


def test_handles_edge_cases_and_phrases_at_every_block_offset(spark):
    rows = [
        (i, f"{generate_text(i, i)} All\nRIGHTS-reserved {generate_text(i, i % 40)}")
        for i in range(110)
    ]
    phrase_variants = [
        "cc cc by by cc_by",
        "by cc",
        "cc é by",
        "cc\u00a0by",
        "GENERAL PUBL\u0130C LICENSE",
        "cc",
    ]
    rows += [
        *make_edge_case_documents(),
        *enumerate(phrase_variants, 200),
        (300, generate_text(1, 60_000) + " CC-BY"),
        *[(None, "cc by")] * 2,
    ]
    assert_agrees_with_brute_force(spark, rows, PHRASES + NOTICES, 0.9)
    assert scan_licenses(make_df(spark, [])).collect() == []


def test_finds_rewrapped_and_edited_notice_without_python_udfs(spark):
    notice = next(template.text for template in NOTICES if template.label == "isc")
    edited = notice.replace("software", "library").replace(", ", ",\n * ")
    result_df = scan_licenses(
        make_df(
            spark, [(1, f"{generate_text(1, 50)}\n{edited}\n{generate_text(2, 50)}")]
        )
    )
    assert {match.label for match in result_df.first().matches} == {"isc"}
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_query_summarizes_phrases_and_labels(spark, medium_dir):
    texts = dict(
        queries.read_table(spark, medium_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    result = queries.license_labels(spark, medium_dir).collect()
    assert len(result) == len(texts) and {"mit", "apache-2.0", "reserved"} <= {
        row.labels for row in result
    }
    for row in result:
        n_words, matches = brute_force_scan(texts[row.doc_id], PHRASES, 1)
        starts = [match[0] for match in matches]
        labels = sorted({match[1] for match in matches})
        assert row[1:5] == (
            n_words,
            len(matches),
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row.base_labels == ",".join(labels)
        assert set(labels) <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
