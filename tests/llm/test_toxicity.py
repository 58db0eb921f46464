"""Tests for the toxicity classifier. The insults in this file are synthetic test data."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from facetwise.llm import queries, subword_model, toxicity
from facetwise.llm.subword_model import TrainingConfig, fit
from tests.comparison import to_pandas
from tests.llm.corpora import (
    make_df,
    make_edge_case_documents,
    generate_text,
    sorted_rows,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grumblewart", "snivelgrub", "dungwhiffle"]


def make_toxic_text(seed: int, insult: str) -> str:
    return f"{generate_text(seed, 20)} {insult}, {generate_text(-seed, 10)}"


@pytest.fixture(scope="module")
def examples() -> list[tuple]:
    return [
        (i, generate_text(i, 30) if i % 5 else make_toxic_text(i, INSULTS[i % 3]))
        for i in range(400)
    ]


@pytest.fixture(scope="module")
def classifier(examples):
    labels = np.array([doc_id % 5 == 0 for doc_id, _ in examples], dtype=int)
    return fit(
        [text.encode() for _, text in examples],
        labels,
        np.ones(len(labels)),
        TrainingConfig(),
    )


def test_subword_embeddings_generalize_to_unseen_misspellings(classifier):
    misspelled_texts = [
        make_toxic_text(1000, word).encode()
        for word in ("GRUMBLEWARTS", "snivelgrubb", "dunngwhiffle")
    ]
    assert classifier.scores(misspelled_texts).min() >= toxicity.TOXICITY_THRESHOLD
    assert (
        classifier.scores(
            [generate_text(seed, 30).encode() for seed in range(1000, 1100)]
        ).max()
        < toxicity.TOXICITY_THRESHOLD
    )


def test_score_uses_full_text_and_is_independent_of_batch(classifier):
    texts = [
        b"",
        make_toxic_text(1, INSULTS[0]).encode(),
        b"?!",
        (generate_text(1, 30_000) + f" {INSULTS[1]}" * 2000).encode(),
    ]
    batch_scores = classifier.scores(texts)
    assert list(batch_scores) == pytest.approx(
        [classifier.scores([text])[0] for text in texts]
    )
    assert list(batch_scores >= toxicity.TOXICITY_THRESHOLD) == [
        False,
        True,
        False,
        True,
    ]


def test_absence_of_clean_vocabulary_does_not_imply_toxicity():
    labels = np.array([1, 0, 0, 0, 0] * 60)
    texts = [
        (
            make_toxic_text(i, INSULTS[i % 3])
            if label
            else f"{generate_text(i, 30)} with kind regards"
        )
        for i, label in enumerate(labels)
    ]
    model = fit(
        [text.encode() for text in texts],
        labels,
        np.ones(len(labels)),
        TrainingConfig(),
    )
    assert (
        model.scores(
            [b"", "совсем другой язык".encode(), generate_text(1000, 30).encode()]
        ).max()
        < toxicity.TOXICITY_THRESHOLD
    )
    assert (
        model.scores(
            [f"{make_toxic_text(1000, INSULTS[0])} with kind regards".encode()]
        )
        >= toxicity.TOXICITY_THRESHOLD
    )


def test_chunking_long_texts_does_not_change_model_or_scores(examples, monkeypatch):
    texts = [text.encode() for _, text in examples[:60]]
    labels = np.array([1, 0, 0, 0, 0] * 12)
    monkeypatch.setattr(subword_model, "BUCKET_BITS", 16)
    unchunked_scores = fit(texts, labels, np.ones(60), TrainingConfig()).scores(texts)
    monkeypatch.setattr(subword_model, "BATCH_BYTES", 40)
    assert fit(texts, labels, np.ones(60), TrainingConfig()).scores(
        texts
    ) == pytest.approx(unchunked_scores)


def test_edge_case_rows_do_not_break_training_and_are_retained(spark, examples):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in examples]
    labels += [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (12345, 1),
        (9001, 0),
        (9007, 0),
        (9007, 0),
        (9008, 0),
    ]
    documents_df = make_df(spark, examples + make_edge_case_documents())
    non_toxic_df = toxicity.drop_toxic(
        documents_df,
        toxicity.train_toxicity(documents_df, make_df(spark, labels, LABEL_SCHEMA)),
    )
    expected = [row for row in examples if row[0] % 5] + make_edge_case_documents()
    assert sorted_rows(non_toxic_df.select("doc_id", "text").collect()) == sorted_rows(
        expected
    )


def test_sample_respects_limits_and_weights_restore_class_counts(
    spark, examples, monkeypatch
):
    monkeypatch.setattr(toxicity, "fit", lambda *args: args)
    labels_df = make_df(
        spark, [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in examples], LABEL_SCHEMA
    )
    texts, classes, weights, _ = toxicity.train_toxicity(
        make_df(spark, examples), labels_df, toxicity.SampleLimits(30, 10_000)
    )
    assert 9000 < sum(map(len, texts)) <= 10_000 and np.bincount(classes).max() <= 30
    assert np.bincount(classes, weights) == pytest.approx([320, 80])


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    documents_df = make_df(spark, [(1, "some text"), (2, None)])
    model = toxicity.train_toxicity(documents_df, make_df(spark, labels, LABEL_SCHEMA))
    assert sorted_rows(documents_df.select(toxicity.toxicity(model)).collect()) == [
        (0.0,),
        (0.0,),
    ]
    assert toxicity.drop_toxic(make_df(spark, []), model).collect() == []


def test_high_precision_and_recall_on_held_out_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    scored = to_pandas(
        queries.toxicity_scores(spark, data_dir).join(labels_df, "doc_id")
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 4 == 2 for doc_id in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= 0.3)).all()
    holdout = scored[scored.held_out]
    assert (
        holdout.predicted[holdout.toxic == 1].mean() >= 0.9
        and holdout.toxic[holdout.predicted == 1].mean() >= 0.9
    )


def test_held_out_labels_do_not_affect_scores(spark, medium_dir, tmp_path):
    flipped_label = when(queries.is_held_out(), 1 - col("toxic")).otherwise(
        col("toxic")
    )
    labels_df = queries.read_table(spark, medium_dir, "labels")
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    queries.read_table(spark, medium_dir, "documents").repartition(5).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    original_rows, flipped_rows = (
        sorted(queries.toxicity_scores(spark, data_dir).collect())
        for data_dir in (medium_dir, str(tmp_path))
    )
    assert [row.score for row in original_rows] == pytest.approx(
        [row.score for row in flipped_rows]
    )
