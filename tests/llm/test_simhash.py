import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from facetwise.llm import queries
from facetwise.llm.components import connected_components
from facetwise.llm.hamming_links import hamming_links
from facetwise.llm.simhash import SimHash, drop_near_duplicates, near_duplicate_groups
from facetwise.operators.frames import create_local_df
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    generate_text,
    sorted_rows,
)


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: list[int], labels: list[int], max_distance: int
) -> list[int]:
    values = np.array(fingerprints, dtype=np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    while (
        (new_labels := np.where(adjacency, labels, labels.max()).min(axis=1)) != labels
    ).any():
        labels = new_labels
    return labels.tolist()


@given(st.text("aAbÉé \t\n\x0b\x1c\x85\u00a0", max_size=60))
def test_fingerprint_matches_reference(text):
    assert SimHash().fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("distance", "cell_size"), [(1, 4), (2, 1024), (2, 4), (3, 16)]
)
def test_hamming_index_components_match_brute_force(spark, distance, cell_size):
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    while len(values) < 900:
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    unsigned = np.unique(np.array(values, dtype=np.uint64))
    signed = unsigned.view(np.int64).tolist()

    edges_df = hamming_links(
        create_local_df(spark, zip(signed), "fingerprint bigint"), distance, cell_size
    )
    roots = dict(connected_components(edges_df).collect())
    assert [
        roots.get(value, value) for value in signed
    ] == reference_connected_components(unsigned, signed, distance)


@pytest.mark.usefixtures("without_broadcast")
def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges_df = create_local_df(
        spark,
        [*zip(nodes, nodes[1:], strict=False), (500, 500), (601, 600)],
        "a bigint, b bigint",
    )
    assert dict(connected_components(edges_df).collect()) == dict.fromkeys(
        range(1, 300), 0
    ) | {601: 600}


def test_groups_edge_case_rows_and_retains_one_row_per_component(spark):
    original = generate_text(1, 5000)
    duplicates = [
        *((doc_id, original) for doc_id in range(10, 200)),
        (None, original.replace(" ", "\n")),
        (7, original + " end"),
    ]
    documents_df = make_df(spark, make_edge_case_documents() + duplicates)
    groups = (
        near_duplicate_groups(documents_df).select("doc_id", "component_id").collect()
    )
    edge_case_groups = [
        (doc_id, 9001 if doc_id in (9002, 9003) else doc_id)
        for doc_id, _ in make_edge_case_documents()
    ]
    assert sorted_rows(groups) == sorted_rows(
        [*edge_case_groups, *((doc_id, 7) for doc_id, _ in duplicates)]
    )

    deduplicated_df = drop_near_duplicates(documents_df)
    expected = {
        row for row in make_edge_case_documents() if row[0] not in (9002, 9003)
    } | {duplicates[-1]}
    assert deduplicated_df.columns == documents_df.columns
    assert sorted_rows(
        deduplicated_df.select("doc_id", "text").collect()
    ) == sorted_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(make_df(spark, [])).collect() == []


def test_query_matches_all_pairs_comparison(spark, small_dir):
    rows = queries.read_table(spark, small_dir, "documents").collect()
    ids = [row.doc_id for row in rows]
    fingerprints = [reference_fingerprint(row.text) for row in rows]
    expected = zip(
        ids,
        map("{:016x}".format, fingerprints),
        reference_connected_components(fingerprints, ids, 2),
        strict=True,
    )
    assert sorted_rows(
        queries.near_duplicates(spark, small_dir).collect()
    ) == sorted_rows(expected)
