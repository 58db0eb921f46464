"""Toxicity scoring with a subword classifier trained on labelled documents.

Both the training sample and the model are bounded in size, so the model is shipped in the task
closure. Scoring requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, get, length, lit, xxhash64

from facetwise.llm.subword_model import SubwordModel, TrainingConfig, fit
from facetwise.llm.texts import apply_per_batch, to_utf8_bytes
from facetwise.operators.frames import create_local_df
from facetwise.sources.storage import Workspace, materialize

TOXICITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class SampleLimits:
    """Limits on the training sample: documents per class and total bytes of text.

    Documents are sampled by a hash of their id and never truncated. Sample weights restore the
    original class proportions.
    """

    per_class: int = 4000
    max_bytes: int = 32 << 20


def _drawn(
    labels_df: DataFrame, class_counts: dict[int, int], count: int, seed: int
) -> DataFrame:
    """Sample the ``count`` ids with the lowest hash per label, with their rank in ``place``.

    About twice that many rows are collected to the driver.
    """
    unit_hash = xxhash64(lit(seed), "id") / 2.0**64 + 0.5
    fractions = lit(
        [(2 * count + 100) / class_counts.get(label, 1) for label in (0, 1)]
    )
    candidates = sorted(
        labels_df.filter(unit_hash < get(fractions, "label"))
        .select(unit_hash, "id", "label")
        .collect()
    )
    rows_by_label = (
        [row for row in candidates if row.label == label][:count] for label in (0, 1)
    )
    ranked_rows = [
        (row.id, row.label, rank)
        for rows in rows_by_label
        for rank, row in enumerate(rows)
    ]
    return create_local_df(
        labels_df.sparkSession,
        ranked_rows,
        labels_df.withColumn("place", lit(0)).schema,
    )


def _limit_to_byte_budget(sizes_df: DataFrame, max_bytes: int) -> DataFrame:
    """Given (place, label, n_bytes) rows, return the (place, label) pairs that fit the budget, alternating classes."""
    selected = []
    for rank, label, n_bytes in sorted(sizes_df.collect()):
        if n_bytes <= max_bytes:
            selected.append((rank, label))
            max_bytes -= n_bytes
    return create_local_df(sizes_df.sparkSession, selected, "place int, label int")


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> SubwordModel:
    """Train a toxicity classifier on the documents labelled 0 or 1 in ``labels``.

    Other label values, null ids and labels with no matching document are ignored. An id with
    conflicting labels is treated as toxic, and an id with several texts uses the lexicographically
    greatest. Null text is treated as empty. If there are no toxic examples, as with empty inputs,
    the model scores everything 0. Other columns are ignored.
    """
    texts_df = documents.select(
        col(id_column).alias("id"), to_utf8_bytes(text).alias("text")
    )
    labels_df = labels.select(
        col(id_column).alias("id"), col(label).cast("int").alias("label")
    )
    labels_df = (
        labels_df.filter(col("label").isin(0, 1))
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    with Workspace(documents.sparkSession, "toxicity"):
        labels_df = materialize(
            labels_df.join(texts_df.select("id").distinct(), "id", "left_semi"),
            "labels",
        )
        counts = dict(labels_df.groupBy("label").count().collect())
        sample_df = _drawn(labels_df, counts, limits.per_class, config.seed)
        train_df = (
            texts_df.join(broadcast(sample_df), "id")
            .groupBy("place", "label")
            .agg(F.max("text").alias("text"))
        )
        train_df = materialize(train_df, "examples")
        selected_df = _limit_to_byte_budget(
            train_df.select("place", "label", length("text")), limits.max_bytes
        )
        rows = sorted(
            train_df.join(broadcast(selected_df), selected_df.columns).collect()
        )

    classes = np.array([row.label for row in rows], dtype=int)
    class_weights = np.array([counts.get(0, 0), counts.get(1, 0)]) / np.maximum(
        np.bincount(classes, minlength=2), 1
    )
    return fit(
        [bytes(row.text) for row in rows], classes, class_weights[classes], config
    )


def toxicity(model: SubwordModel, text: Column | str = "text") -> Column:
    """Return the probability, from 0 to 1, that each text is toxic.

    The score depends only on the text, which is never truncated. Null or empty texts and texts
    with no words get the same score as a text that is entirely out of vocabulary.
    """
    return apply_per_batch(model.scores, "double", text)


def drop_toxic(
    documents: DataFrame,
    model: SubwordModel,
    threshold: float = TOXICITY_THRESHOLD,
    text: str = "text",
) -> DataFrame:
    """Keep the rows that score below ``threshold``, preserving all columns. Rows are scored independently."""
    return documents.filter(toxicity(model, text) < threshold)
