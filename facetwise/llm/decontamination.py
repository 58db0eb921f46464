"""Detect benchmark contamination in training text, including reworded or edited items.

1. Scan the corpus once. A Bloom filter of the benchmark's word n-grams keeps only the
   passages around candidate hits, so the rest of the text is never shuffled.
2. Join the hits of each distinct passage to the benchmark items. Shared n-grams act as seeds
   that generate candidate (passage, item) pairs.
3. Verify each pair with word-level Smith-Waterman alignment, once for all rows containing the passage.
"""

import functools
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
    md5,
    median,
    struct,
)

from facetwise.functions.arrays import GOLDEN_RATIO_64, mix64
from facetwise.llm.alignment import MATCH, align
from facetwise.llm.bloom import BloomFilter
from facetwise.llm.rows import row_key, pack_rows
from facetwise.llm.texts import apply_per_batch, apply_per_row, to_utf8_bytes
from facetwise.llm.words import TokenizedTexts, split_words
from facetwise.sources.storage import Workspace, materialize

_PASSAGES_SCHEMA = "array<struct<start: int, text: string, hits: array<struct<gram: bigint, place: int>>>>"
# A match that reaches half the maximum score spans at most this multiple of the item's length.
_MAX_SPAN_RATIO = 2


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a passage to a benchmark item.

    A pair is aligned if it shares at least ``min_seeds`` n-grams of ``seed_words`` words. Corpus
    frequency is ignored, since every copy of an item inflates the frequency of its n-grams.
    N-grams found in more than ``template_items`` items are treated as question boilerplate and
    excluded from the seeds, unless most of the item's n-grams are at least as frequent.

    The alignment must reach ``min_similarity`` of the item's maximum score, or the score of
    ``long_match_words`` consecutive matching words.
    """

    seed_words: int = 3
    min_seeds: int = 2
    template_items: int = 8
    min_similarity: float = 0.5
    long_match_words: int = 13


class _NgramBatch(NamedTuple):
    """N-grams for a batch of texts. ``first_words`` holds each text's word offset, then the total word count."""

    words: TokenizedTexts
    first_words: np.ndarray
    places: np.ndarray
    hashes: np.ndarray


def _extract_ngrams(
    texts: list[bytes], length: int, bloom_filter: BloomFilter | None = None
) -> _NgramBatch:
    words = split_words(texts)
    count = max(len(words.hashes) - length + 1, 0)
    shifted = (words.hashes[shift : shift + count] for shift in range(length))
    hashes = mix64(
        functools.reduce(
            lambda acc, word_hash: acc * GOLDEN_RATIO_64 + word_hash, shifted
        )
    ).view(np.int64)
    positions = (
        np.flatnonzero(bloom_filter.may_hold(hashes))
        if bloom_filter
        else np.arange(count)
    )
    word_offsets = np.searchsorted(words.starts, words.text_starts)
    positions = positions[
        positions + length
        <= word_offsets[np.searchsorted(word_offsets, positions, "right")]
    ]
    return _NgramBatch(words, word_offsets, positions, hashes[positions])


def _extract_item_ngrams(
    texts: list[bytes], length: int
) -> list[tuple[int, np.ndarray]]:
    ngrams = _extract_ngrams(texts, length)
    hashes_by_item = np.split(
        ngrams.hashes, np.searchsorted(ngrams.places, ngrams.first_words[1:-1])
    )
    return list(
        zip(
            np.diff(ngrams.first_words).tolist(),
            map(np.unique, hashes_by_item),
            strict=True,
        )
    )


def _find_candidate_passages(
    texts: list[bytes], bloom_filter: BloomFilter, max_span: int, config: MatchConfig
) -> list[list[tuple]]:
    """Group each text's hits at most ``max_span`` words apart into passages, skipping groups with too few seeds."""
    words, word_offsets, positions, hashes = _extract_ngrams(
        texts, config.seed_words, bloom_filter
    )
    hit_offsets = np.searchsorted(positions, word_offsets)
    passages = [[] for _ in texts]
    for text_idx in np.flatnonzero(np.diff(hit_offsets)):
        text = texts[text_idx].decode(errors="replace")
        text_offset = words.text_starts[text_idx]
        hit_indices = np.arange(hit_offsets[text_idx], hit_offsets[text_idx + 1])
        for group in np.split(
            hit_indices, np.flatnonzero(np.diff(positions[hit_indices]) > max_span) + 1
        ):
            if len(group) < config.min_seeds:
                continue
            start = words.starts[
                max(positions[group[0]] - max_span, word_offsets[text_idx])
            ]
            end = words.ends[
                min(positions[group[-1]] + max_span, word_offsets[text_idx + 1] - 1)
            ]
            hits = list(
                zip(
                    hashes[group].tolist(),
                    (words.starts[positions[group]] - start).tolist(),
                    strict=True,
                )
            )
            passages[text_idx].append(
                (
                    int(start - text_offset),
                    text[start - text_offset : end - text_offset],
                    hits,
                )
            )
    return passages


def _align_around_seeds(
    item: bytes, passage: bytes, first_seed: int, last_seed: int
) -> tuple[int, int, int]:
    """Align an item to the passage region around its seeds and return the score and character span."""
    words = split_words([item, passage])
    offset = words.text_starts[1]
    n_words, first, last = np.searchsorted(
        words.starts, [offset, offset + first_seed, offset + last_seed]
    )
    first = max(first - _MAX_SPAN_RATIO * n_words, n_words)
    score, start, end = align(
        words.hashes[:n_words], words.hashes[first : last + _MAX_SPAN_RATIO * n_words]
    )
    return (
        score,
        int(words.starts[first + start] - offset),
        int(words.ends[first + end - 1] - offset),
    )


def _build_seed_index(items: DataFrame, config: MatchConfig) -> DataFrame:
    """Build the (gram, item) inverted index, excluding question boilerplate n-grams."""
    ngrams = items.select("item", explode("grams").alias("gram"))
    item_counts = materialize(
        ngrams.groupBy("gram").agg(F.count("*").alias("n_items")), "holders"
    )
    item_window = Window.partitionBy("item")
    return (
        ngrams.join(item_counts, "gram")
        .withColumn("usual", median("n_items").over(item_window))
        .filter(col("n_items") <= greatest("usual", lit(config.template_items)))
        .select("gram", "item")
    )


def _find_candidate_pairs(
    passages: DataFrame, seed_index: DataFrame, config: MatchConfig
) -> DataFrame:
    return (
        passages.select("passage", inline("hits"))
        .join(seed_index, "gram")
        .groupBy("passage", "item")
        .agg(
            F.count("*").alias("n_seeds"),
            F.min("place").alias("first_seed"),
            F.max("place").alias("last_seed"),
        )
        .filter(col("n_seeds") >= config.min_seeds)
    )


def _match_passages(
    passages: DataFrame, items: DataFrame, seed_index: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the accepted alignments for each distinct passage, with offsets relative to the passage start."""
    unique_passages = passages.select("passage", "text", "hits").dropDuplicates(
        ["passage"]
    )
    best_alignment = apply_per_row(
        _align_around_seeds,
        "struct<score: int, start: int, end: int>",
        "item_text",
        to_utf8_bytes("text"),
        "first_seed",
        "last_seed",
    )
    alignments = (
        _find_candidate_pairs(unique_passages, seed_index, config)
        .join(items.drop("grams"), "item")
        .join(unique_passages.drop("hits"), "passage")
        .select("passage", "item", "n_words", best_alignment.alias("best"))
    )
    is_long_match = col("best.score") >= MATCH * config.long_match_words
    return (
        materialize(alignments, "alignments")
        .withColumn("similarity", col("best.score") / (MATCH * col("n_words")))
        .filter((col("similarity") >= config.min_similarity) | is_long_match)
    )


def _find_best_matches(
    texts: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the best match per row of ``texts`` (row, text) and benchmark item."""
    spark = texts.sparkSession
    keyed_items = benchmark.select(
        "item_id",
        md5(to_utf8_bytes("text")).alias("item"),
        to_utf8_bytes("text").alias("item_text"),
    )
    with Workspace(spark, "decontamination") as workspace:
        parsed = apply_per_batch(
            functools.partial(_extract_item_ngrams, length=config.seed_words),
            "struct<n_words: int, grams: array<bigint>>",
            "item_text",
        )
        items = (
            keyed_items.drop("item_id")
            .distinct()
            .withColumn("parsed", parsed)
            .select("item", "item_text", "parsed.*")
        )
        items = materialize(items, "items")
        seed_index = materialize(_build_seed_index(items, config), "index")
        max_span = _MAX_SPAN_RATIO * (items.agg(F.max("n_words")).first()[0] or 0)
        bloom_filter = BloomFilter.of(seed_index, "gram")

        candidates = apply_per_batch(
            lambda batch: _find_candidate_passages(
                batch, bloom_filter, max_span, config
            ),
            _PASSAGES_SCHEMA,
            "text",
        )
        passages = texts.select("row", inline(candidates)).withColumn(
            "passage", md5(to_utf8_bytes("text"))
        )
        passages = materialize(passages, "passages")

        match = struct(
            col("best.score").alias("score"),
            "similarity",
            (col("start") + col("best.start")).alias("start"),
            (col("start") + col("best.end")).alias("end"),
        )
        return workspace.keep(
            passages.select("row", "start", "passage")
            .join(_match_passages(passages, items, seed_index, config), "passage")
            .select("row", "item", match.alias("copy"))
            .groupBy("row", "item")
            .agg(F.max("copy").alias("copy"))
            .select("row", "item", "copy.*")
            .join(keyed_items.select("item", "item_id").distinct(), "item")
            .select("row", "item_id", "score", "similarity", "start", "end")
        )


def find_overlaps(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and matching item in ``benchmark`` (item_id, text).

    Output columns: the document id, item_id, and the best match's alignment ``score``, ``similarity``
    (1 for a word-for-word match), ``start`` and ``end`` (code point offsets, end exclusive).

    Case and punctuation are ignored, and texts are never truncated. Null texts, empty texts and
    items too short to be seeded (three words by default) never match. Rows are deduplicated by
    id and text; null ids are preserved. Items with identical text are all reported.
    Either DataFrame may be empty. Other columns are ignored.
    """
    texts = documents.select(
        row_key(id_column, text_column).alias("row"), col(text_column).alias("text")
    )
    return (
        _find_best_matches(texts, benchmark, config)
        .select(col("row.id").alias(id_column), "*")
        .drop("row")
    )


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, a ``contaminated`` flag, and its highest-similarity overlap.

    The overlap columns are the same as in ``find_overlaps``; for clean rows they are null and the
    similarity is 0. Ties in similarity are broken by the smallest item_id.
    """
    texts = documents.select(
        row_key(id_column, text_column).alias("row"), col(text_column).alias("text")
    )
    overlap = struct(
        (-col("similarity")).alias("order"),
        "item_id",
        "score",
        "similarity",
        "start",
        "end",
    )
    best_overlaps = (
        _find_best_matches(texts, benchmark, config)
        .groupBy("row")
        .agg(F.min(overlap).alias("best"))
    )
    return texts.join(best_overlaps, "row", "left").select(
        col("row.id").alias(id_column),
        col("best").isNotNull().alias("contaminated"),
        coalesce("best.similarity", lit(0.0)).alias("similarity"),
        *(f"best.{name}" for name in ("item_id", "score", "start", "end")),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows in which ``find_overlaps`` finds a match, preserving all columns.

    A clean row is kept even if it shares its id with a contaminated row.
    """
    rows = pack_rows(documents, row_key(id_column, text_column))
    overlaps = _find_best_matches(
        rows.select("row", col("cells")[text_column].alias("text")), benchmark, config
    )
    return rows.join(overlaps.select("row"), "row", "left_anti").select("cells.*")
