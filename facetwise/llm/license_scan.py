"""Detect license notices with an exact set-similarity join, using only built-in DataFrame functions.

Each text is split into overlapping blocks of words, so any span up to the length of the longest
template fits in one block. A block matches a template if it contains enough of the template's
distinct words. With words sorted by ascending corpus frequency, three filters prune candidate
pairs without false negatives:

- prefix: the block and template must share one of their rarest words;
- length: the block must contain at least as many template words as the minimum overlap;
- position: enough words must follow the shared word on both sides.

The corpus is scanned once. Only its template words are materialized, and only matches are shuffled.
"""

import json
import math
import re
import string
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    from_json,
    get,
    greatest,
    inline,
    least,
    lit,
    map_from_arrays,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from facetwise.llm.license_templates import NOTICES, PHRASES, Template
from facetwise.llm.rows import row_key
from facetwise.operators.frames import with_columns_no_pushdown
from facetwise.sources.storage import materialize

# Matches digits, lowercase ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Caps the total word count of the broadcast template index, where every entry stores its template's words.
MAX_INDEX_WORDS = 10_000_000

_LOWERCASE_TRANSLATION = string.ascii_uppercase, string.ascii_lowercase
_INDEX_SCHEMA = "array<struct<rank int, n_from_here int, label string, needed int, wanted array<int>, phrase array<string>>>"


class _PrefixIndexEntry(NamedTuple):
    """Entry for one prefix word of a template. A match must contain at least ``needed`` of the ranks in ``wanted``."""

    rank: int
    n_from_here: int
    label: str
    needed: int
    wanted: list[int]
    phrase: list[str] | None


def _tokenize_template(template: Template) -> list[str]:
    words = re.findall(
        WORD_PATTERN, template.text.translate(str.maketrans(*_LOWERCASE_TRANSLATION))
    )
    if not words:
        raise ValueError(f"the template for {template.label} has no words")
    return words


def _split_into_blocks(
    texts: DataFrame, vocabulary: Sequence[str], stride: int
) -> DataFrame:
    """Split texts into sliding blocks two strides long, keeping template ``words`` and their positions (``places``)."""
    lowercased = translate(coalesce("text", lit("")), *_LOWERCASE_TRANSLATION)
    tokenized = texts.select(
        "row", regexp_extract_all(lowercased, lit(WORD_PATTERN), 0).alias("all_words")
    )
    starts = sequence(
        lit(0), greatest(col("n_words") - stride - 1, lit(0)), lit(stride)
    )
    blocks = transform(
        starts,
        lambda start: struct(
            start.alias("start"),
            F.slice("all_words", start + 1, 2 * stride).alias("block"),
        ),
    )
    positions = array_compact(
        transform("block", lambda word, position: when(word.isin(vocabulary), position))
    )
    return (
        tokenized.withColumn("n_words", size("all_words"))
        .select("row", "n_words", inline(blocks))
        .withColumn("places", positions)
        .withColumn(
            "words", transform("places", lambda position: get("block", position))
        )
        .drop("block")
    )


def _rank_words_by_frequency(
    blocks: DataFrame, vocabulary: Sequence[str]
) -> dict[str, int]:
    """Rank template words by the number of blocks containing them, rarest first."""
    counts = dict(
        blocks.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: rank
        for rank, word in enumerate(
            sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
        )
    }


def _build_prefix_index(
    template_words: dict[Template, list[str]], ranks: dict[str, int], threshold: float
) -> list[_PrefixIndexEntry]:
    """Index each template's k + 1 rarest words, where k is the number of words a match may omit."""
    entries = []
    for template, words in template_words.items():
        word_ranks = sorted({ranks[word] for word in words})
        min_overlap = (
            len(word_ranks)
            if template.verbatim
            else math.ceil(Fraction(str(threshold)) * len(word_ranks))
        )
        phrase = words if template.verbatim else None
        for i in range(len(word_ranks) - min_overlap + 1):
            entries.append(
                _PrefixIndexEntry(
                    word_ranks[i],
                    len(word_ranks) - i,
                    template.label,
                    min_overlap,
                    word_ranks,
                    phrase,
                )
            )
    if sum(len(entry.wanted) for entry in entries) > MAX_INDEX_WORDS:
        raise ValueError(
            "the templates are too large to broadcast; scan for them in several parts"
        )
    return entries


def _find_similar_pairs(
    blocks: DataFrame, entries: list[_PrefixIndexEntry], ranks: dict[str, int]
) -> DataFrame:
    """Return one row per (block, template) pair that meets the template's threshold, with its ``containment``."""
    indexed_ranks = {entry.rank for entry in entries}
    prefix_words = [word for word, rank in ranks.items() if rank in indexed_ranks]
    min_overlap = min(entry.needed for entry in entries)

    rank_map = map_from_arrays(lit(list(ranks)), lit(list(ranks.values())))
    sorted_ranks = sort_array(
        transform(array_distinct("words"), lambda word: rank_map[word])
    )
    candidate_blocks = with_columns_no_pushdown(
        blocks.filter(exists("words", lambda word: word.isin(prefix_words))),
        {"ranks": sorted_ranks},
    )

    entries_array = from_json(
        lit(json.dumps([entry._asdict() for entry in entries])), _INDEX_SCHEMA
    )
    index = blocks.sparkSession.range(1).select(inline(entries_array))
    length = size("ranks")
    prefix = F.slice("ranks", 1, greatest(length - min_overlap + 1, lit(0)))
    candidate_pairs = (
        candidate_blocks.select("*", posexplode(prefix).alias("position", "rank"))
        .join(broadcast(index), "rank")
        .filter(length >= col("needed"))
        .filter(least(length - col("position"), "n_from_here") >= col("needed"))
    )
    # The join emits a pair once per shared prefix word. Keep only the rarest to deduplicate without a shuffle.
    return (
        with_columns_no_pushdown(
            candidate_pairs, {"shared": array_intersect("ranks", "wanted")}
        )
        .filter(
            (size("shared") >= col("needed")) & (array_min("shared") == col("rank"))
        )
        .withColumn("containment", size("shared") / size("wanted"))
    )


def _find_phrase_starts() -> Column:
    """Return the start position of each exact occurrence of ``phrase`` in a block."""
    length = size("phrase")
    return F.filter(
        "places",
        lambda position, i: (F.slice("words", i + 1, length) == col("phrase"))
        & (get("places", i + length - 1) == position + length - 1),
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[Template] = PHRASES + NOTICES,
    threshold: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``n_words``, and license ``matches`` sorted by position.

    A match is (word, label, verbatim, containment). A block matches a template if it contains at
    least ``threshold`` of the template's distinct words; ``word`` is then the block's zero-based
    word offset. A verbatim template must match exactly, and produces a match at the start of each
    occurrence. Only A-Z are lowercased, and ASCII punctuation separates words.

    Texts are never truncated. Null and empty texts have no words and no matches. Duplicate rows
    and rows with null or duplicate ids each get their own result. Empty input produces empty
    output. Other columns are ignored.
    """
    if not templates or not 0 < threshold <= 1:
        raise ValueError(
            "give at least one template, and a threshold above 0 and up to 1"
        )
    template_words = {template: _tokenize_template(template) for template in templates}
    vocabulary = sorted({word for words in template_words.values() for word in words})

    texts = documents.select(
        row_key(id_column, text_column).alias("row"), col(text_column).alias("text")
    )
    blocks = materialize(
        _split_into_blocks(texts, vocabulary, max(map(len, template_words.values()))),
        "license-blocks",
    )
    ranks = _rank_words_by_frequency(blocks, vocabulary)
    pairs = _find_similar_pairs(
        blocks, _build_prefix_index(template_words, ranks, threshold), ranks
    )

    is_verbatim = col("phrase").isNotNull()
    word_offset = (col("start") + col("place")).cast("bigint")
    match = struct(
        word_offset.alias("word"), "label", is_verbatim.alias("verbatim"), "containment"
    )
    matches = (
        pairs.withColumn(
            "place",
            explode(when(is_verbatim, _find_phrase_starts()).otherwise(lit([0]))),
        )
        .groupBy("row")
        .agg(sort_array(collect_set(match)).alias("matches"))
    )
    return (
        blocks.filter("start = 0")
        .join(materialize(matches, "license-matches"), "row", "left")
        .select(
            col("row.id").alias(id_column),
            col("n_words").cast("bigint"),
            coalesce("matches", array()).alias("matches"),
        )
    )
