import pytest

import corpus_pipeline
from facetwise.llm import queries
from facetwise.llm.secret_scan import MASK
from facetwise.sources.storage import materialize
from tests.llm.corpora import make_df, generate_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_cleans_previous_stage_output(spark, medium_dir):
    benchmark_text = queries.read_table(spark, medium_dir, "benchmark").first().text
    # The insults and the password are synthetic test data.
    texts = {
        1: "you stupid worthless idiot, you pathetic moron",
        2: generate_text(2, 200),
        3: generate_text(2, 200).replace(" ", "\n"),
        4: f"{generate_text(4, 100)} {benchmark_text} {generate_text(40, 100)}",
        5: f"{generate_text(5, 100)} password: hunter2hunter2",
        6: None,
        7: "",
        8: generate_text(8, 60_000),
        None: generate_text(9, 100),
    }
    rows = [
        (doc_id, text, None, "web" if doc_id else None, None)
        for doc_id, text in texts.items()
    ]
    documents_df = make_df(spark, [*rows, rows[1]], DOCUMENT_SCHEMA)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, medium_dir), name)
        results[name] = documents_df.collect()
        assert (
            name == "mixing"
            or tuple(documents_df.columns) == corpus_pipeline.DOCUMENT_COLUMNS
        )

    ids_by_stage = {
        name: sorted(row.doc_id or 0 for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert ids_by_stage["toxicity"] == [0, 2, 2, 3, 4, 5, 6, 7, 8]
    assert ids_by_stage["near_duplicates"] == [0, 2, 4, 5, 6, 8]
    assert ids_by_stage["decontamination"] == ids_by_stage["secrets"] == [0, 2, 5, 6, 8]
    assert set(ids_by_stage["mixing"]) == {0, 2, 5, 8}
    masked = texts[5].replace("hunter2hunter2", MASK)
    assert [(row.text, row.n_chars) for row in results["secrets"] if row.n_chars] == [
        (masked, len(masked))
    ]
    assert not any("hunter2" in row.text for row in results["mixing"])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, small_dir, name, stage):
    assert stage(spark, make_df(spark, [], DOCUMENT_SCHEMA), small_dir).collect() == []


def test_full_pipeline_retains_most_documents_within_two_epochs(spark, small_dir):
    rows = corpus_pipeline.run(spark, small_dir).collect()
    n_documents = queries.read_table(spark, small_dir, "documents").count()
    assert 0.5 * n_documents < len({row.doc_id for row in rows}) < n_documents
    assert {row.epoch for row in rows} == {0, 1}
