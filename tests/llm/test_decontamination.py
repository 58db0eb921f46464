"""Tests for benchmark decontamination. The benchmark items and their edited copies are synthetic."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from facetwise.llm import queries
from facetwise.llm.alignment import align
from facetwise.llm.bloom import BloomFilter
from facetwise.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from facetwise.llm.words import split_words
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    generate_text,
    sorted_rows,
)

ITEM_SCHEMA = "item_id bigint, text string"
ITEM_TEXT = generate_text(100, 40)


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), dtype=int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal_score = scores[i, j] + (2 if item_token == passage_token else -1)
            scores[i + 1, j + 1] = max(
                0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    return scores.max()


@given(*[st.lists(st.integers(0, 4), max_size=25)] * 2)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_tokenization_ignores_case_and_punctuation():
    actual, expected = (
        split_words([text.encode()]).hashes
        for text in ("“Él, dijo”—漢字!", "él dijo 漢 字")
    )
    assert len(set(actual)) == 4 and list(actual) == list(expected)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes_df = spark.range(20_000).select("id", xxhash64("id").alias("hash"))
    hits = BloomFilter.of(hashes_df.filter("id < 5000"), "hash").may_hold(
        hashes_df.toArrow()["hash"].to_numpy()
    )
    assert hits[:5000].all() and hits[5000:].sum() < 15


def test_finds_only_verbatim_edited_and_partial_copies(spark):
    words = ITEM_TEXT.split()
    copies = {
        1: ITEM_TEXT,
        2: ", ".join(words).title().replace("Ss", "ß"),
        3: " ".join("other" if i % 5 == 2 else word for i, word in enumerate(words)),
        4: " ".join(
            word + " indeed" * (i % 6 == 0) for i, word in enumerate(words) if i % 11
        ),
        5: " ".join(words[10:25]),
    }
    clean_texts = {6: " ".join(words[:6]), 7: " ".join(sorted(words))}
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 300)} {text} {generate_text(doc_id + 50, 300)}",
        )
        for doc_id, text in (copies | clean_texts).items()
    ]
    rows += [
        (8, f"{generate_text(8, 60_000)} {ITEM_TEXT}"),
        *make_edge_case_documents(),
    ]
    items = [
        (1, ITEM_TEXT),
        (2, ITEM_TEXT),
        (3, None),
        (4, ""),
        (None, "two words"),
        (5, generate_text(101, 30)),
    ]

    overlaps = find_overlaps(
        make_df(spark, rows), make_df(spark, items, ITEM_SCHEMA)
    ).collect()
    assert sorted(row[:2] for row in overlaps) == [
        (doc_id, item_id) for doc_id in (*copies, 8) for item_id in (1, 2)
    ]
    for row in overlaps:
        if row.doc_id in (1, 8):
            assert (row.similarity, dict(rows)[row.doc_id][row.start : row.end]) == (
                1,
                ITEM_TEXT,
            )


@pytest.mark.usefixtures("without_broadcast")
def test_drops_frequently_leaked_item_and_retains_clean_rows_with_same_doc_id(spark):
    clean_rows = [
        *make_edge_case_documents(),
        *((doc_id, generate_text(doc_id, 30)) for doc_id in range(60)),
    ]
    leaked_rows = [
        (None, ITEM_TEXT),
        *((doc_id, f"{generate_text(doc_id, 9)} {ITEM_TEXT}") for doc_id in range(200)),
    ]
    documents_df = make_df(spark, clean_rows + leaked_rows)
    decontaminated_df = drop_contaminated(
        documents_df, make_df(spark, [(1, ITEM_TEXT)], ITEM_SCHEMA)
    )
    assert decontaminated_df.columns == documents_df.columns
    assert sorted_rows(
        decontaminated_df.select("doc_id", "text").collect()
    ) == sorted_rows(clean_rows)


@pytest.mark.usefixtures("without_broadcast")
@pytest.mark.parametrize(
    ("n_copies", "n_quotes"), [(1, 0), (21, 0), (1000, 0), (1, 21)]
)
def test_finds_edited_and_partial_copies_regardless_of_copy_count(
    spark, n_copies, n_quotes
):
    long_item = generate_text(103, 120)
    edited = " ".join(
        "other" if i % 7 in (3, 6) else word for i, word in enumerate(ITEM_TEXT.split())
    )
    excerpt = " ".join(long_item.split()[50:65])
    copies = [(1, edited, 47), (2, excerpt, 30)] * n_copies + [
        (1, ITEM_TEXT, 80),
        (2, long_item, 240),
    ] * n_quotes
    rows, expected = [], []
    for doc_id, (item_id, text, score) in enumerate(copies):
        # A third of the copies have unique context. The rest are in identical passages at different offsets.
        prefix = f"note {doc_id}" + (
            f" {generate_text(104, 250)}" if doc_id % 3 else ""
        )
        rows.append((doc_id, f"{prefix} {text}"))
        expected.append(
            (doc_id, item_id, score, len(prefix) + 1, len(prefix) + 1 + len(text))
        )

    overlaps_df = find_overlaps(
        make_df(spark, rows),
        make_df(spark, [(1, ITEM_TEXT), (2, long_item)], ITEM_SCHEMA),
    )
    assert sorted_rows(overlaps_df.drop("similarity").collect()) == sorted_rows(
        expected
    )


def test_question_template_alone_is_not_contamination(spark):
    template = generate_text(102, 14)
    items = [
        (item_id, f"{template} {generate_text(200 + item_id, 30)}")
        for item_id in range(20)
    ]
    overlaps_df = find_overlaps(
        make_df(spark, [(1, template), (2, items[7][1])]),
        make_df(spark, items, ITEM_SCHEMA),
    )
    assert [row[:2] for row in overlaps_df.collect()] == [(2, 7)]


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        flag_contaminated(
            make_df(spark, []), make_df(spark, [(1, ITEM_TEXT)], ITEM_SCHEMA)
        ).collect()
        == []
    )
    [row] = flag_contaminated(
        make_df(spark, [(1, ITEM_TEXT)]), make_df(spark, [], ITEM_SCHEMA)
    ).collect()
    assert row[:4] == (1, False, 0, None)


def test_query_flags_all_verbatim_copies_and_few_other_documents(spark, medium_dir):
    items = [
        row.text for row in queries.read_table(spark, medium_dir, "benchmark").collect()
    ]
    documents = queries.read_table(spark, medium_dir, "documents").collect()
    leaked_ids = {
        row.doc_id for row in documents if any(item in row.text for item in items)
    }
    result = queries.benchmark_contamination(spark, medium_dir).collect()
    flagged_ids = {row.doc_id for row in result if row.contaminated}
    assert len(result) == len(documents)
    assert (
        leaked_ids
        and leaked_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(leaked_ids)
    )
