"""Remove all duplicate substrings from a corpus using suffix arrays of bounded size.

A suffix array of the full corpus does not fit on one machine, so the corpus is partitioned by content:

1. Split texts into fragments so that identical passages share an anchor (see ``fragments``).
2. Drop anchors that occur only once, since they cannot contain a repeat. Deduplicate the remaining
   fragments before fetching their text, so a passage in a million documents is shuffled only once.
3. Pack whole anchor groups into shards and find each shard's repeats with a suffix array.
   Skewed groups that exceed the shard size are split recursively using longer anchors. This
   terminates because an anchor spanning the full window has only one distinct fragment.
4. Map the spans found in each fragment back to all of its occurrences.
"""

import functools
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    inline,
    lit,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    when,
)

from facetwise.functions.vectorized import batch_by_size
from facetwise.llm.fragments import FRAGMENTS_SCHEMA, MAX_WINDOW, fragments
from facetwise.llm.rows import row_key
from facetwise.llm.suffix_array import find_repeated_spans
from facetwise.llm.texts import (
    BATCH_BYTES,
    apply_per_batch,
    apply_per_row,
    to_utf8_bytes,
)
from facetwise.session import temporary_conf
from facetwise.sources.storage import Workspace, materialize

# Maximum bytes per anchor in one suffix array. Sorting needs about one window length of memory per byte.
MAX_SHARD_BYTES = 1 << 19
# Anchor lengths as fractions of the window: the initial pass, then each further pass over skewed anchors.
ANCHOR_LENGTH_RATIOS = (0.16, 0.64, 0.92, 1.0)

_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _find_shared_fragments(texts_df: DataFrame, window: int, gram: int) -> DataFrame:
    """Return all occurrences of fragments whose anchor appears more than once."""
    text_fragments = apply_per_batch(
        functools.partial(fragments, window=window, gram=gram), FRAGMENTS_SCHEMA, "text"
    )
    with Workspace(texts_df.sparkSession, "anchors") as workspace:
        occurrences_df = materialize(
            texts_df.select("row", "copies", text_fragments.alias("cut")), "places"
        )
        occurrences_df = occurrences_df.select("row", "copies", inline("cut"))
        shared_anchors_df = (
            occurrences_df.groupBy("anchor")
            .agg(F.sum(col("copies") + col("recurs").cast("int")).alias("occurrences"))
            .filter("occurrences > 1")
            .select("anchor")
        )
        return workspace.keep(
            occurrences_df.drop("recurs").join(
                materialize(shared_anchors_df, "shared"), "anchor", "left_semi"
            )
        )


def _slice_bytes(text: bytes, starts: list[int], lengths: list[int]) -> list[bytes]:
    return [
        text[start : start + length]
        for start, length in zip(starts, lengths, strict=True)
    ]


def _deduplicate_fragments(occurrences_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Return (anchor, digest, copies, text) per distinct fragment, reading the text from one occurrence."""
    fragment_texts = apply_per_row(
        _slice_bytes, "array<binary>", "text", "wanted.start", "wanted.length"
    )
    return (
        occurrences_df.groupBy("anchor", "digest", "length")
        .agg(
            F.sum("copies").alias("copies"),
            F.min(struct("row", "start")).alias("place"),
        )
        .groupBy("place.row")
        .agg(
            collect_list(
                struct("anchor", "digest", "copies", "place.start", "length")
            ).alias("wanted")
        )
        .join(texts_df.select("row", "text").dropDuplicates(["row"]), "row")
        .select(inline(arrays_zip("wanted", fragment_texts.alias("text"))))
        .select("wanted.anchor", "wanted.digest", "wanted.copies", "text")
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["n_bytes"].to_pylist()
        for anchor_indices in batch_by_size(
            range(len(batch)), BATCH_BYTES, sizes.__getitem__
        ):
            shard = (
                batch["members"].slice(anchor_indices[0], len(anchor_indices)).flatten()
            )
            spans = find_repeated_spans(
                shard.field("text").to_pylist(),
                shard.field("copies").to_numpy(),
                window,
            )
            yield pa.record_batch(
                {
                    "anchor": shard.field("anchor"),
                    "digest": shard.field("digest"),
                    "spans": spans,
                }
            )


def _find_repeats_in_fragments(
    fragments_df: DataFrame,
    window: int,
    anchor_lengths: Sequence[int],
    shard_bytes: int,
) -> DataFrame:
    """Return (anchor, digest, spans) for fragments with repeats, splitting skewed anchors using ``anchor_lengths``."""
    n_bytes = F.sum(F.length("text")).alias("n_bytes")
    skewed_anchors_df = (
        fragments_df.groupBy("anchor")
        .agg(n_bytes)
        .filter(col("n_bytes") > shard_bytes)
        .select("anchor")
    )
    recursive_results = []
    if (
        anchor_lengths
        and not (
            skewed_anchors_df := materialize(skewed_anchors_df, "crowded")
        ).isEmpty()
    ):
        skewed_fragments_df = fragments_df.join(
            skewed_anchors_df, "anchor", "left_semi"
        )
        skewed_fragments_df = materialize(
            skewed_fragments_df.select(
                struct("anchor", "digest").alias("row"), "copies", "text"
            ),
            "again",
        )
        recursive_results.append(
            _find_repeats_in_texts(
                skewed_fragments_df, window, anchor_lengths, shard_bytes
            ).select("row.*", "spans")
        )
        fragments_df = fragments_df.join(skewed_anchors_df, "anchor", "left_anti")
    spans_df = (
        fragments_df.groupBy("anchor")
        .agg(
            n_bytes,
            collect_list(struct("anchor", "digest", "copies", "text")).alias("members"),
        )
        .mapInArrow(
            lambda batches: _search_shards(batches, window),
            f"anchor bigint, digest bigint, spans {_SPANS_SCHEMA}",
        )
    )
    return functools.reduce(
        DataFrame.unionByName, recursive_results, spans_df.filter(size("spans") > 0)
    )


def _merge_overlapping_spans(spans_df: DataFrame) -> DataFrame:
    """Aggregate (row, span) into a ``spans`` array per row, merging overlapping or adjacent spans."""
    bounds = (
        sort_array(collect_set("span")[bound]).alias(f"{bound}s")
        for bound in ("start", "end")
    )
    # With starts and ends sorted independently, a gap occurs wherever a start exceeds the previous end.
    starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start > get("ends", i - 1))
    )
    ends = F.filter(
        "ends", lambda end, i: (i == size("ends") - 1) | (get("starts", i + 1) > end)
    )
    merged_spans = arrays_zip(starts.alias("start"), ends.alias("end"))
    return (
        spans_df.groupBy("row").agg(*bounds).select("row", merged_spans.alias("spans"))
    )


def _find_repeats_in_texts(
    texts_df: DataFrame, window: int, anchor_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Given (row, copies, text), return each row that contains repeats with the merged ``spans`` they cover."""
    with Workspace(texts_df.sparkSession, "repeats") as workspace:
        occurrences_df = _find_shared_fragments(texts_df, window, anchor_lengths[0])
        fragments_df = materialize(
            _deduplicate_fragments(occurrences_df, texts_df), "fragments"
        )
        repeats_df = materialize(
            _find_repeats_in_fragments(
                fragments_df, window, anchor_lengths[1:], shard_bytes
            ),
            "spans",
        )
        absolute_span = struct(
            *(
                (col("start") + col("span")[bound]).alias(bound)
                for bound in ("start", "end")
            )
        )
        spans_df = occurrences_df.join(repeats_df, ["anchor", "digest"]).select(
            "row", "start", explode("spans").alias("span")
        )
        return workspace.keep(
            _merge_overlapping_spans(
                spans_df.select("row", absolute_span.alias("span"))
            )
        )


def _remove_spans(
    text: bytes | None, starts: list[int], ends: list[int]
) -> bytes | None:
    return text and b"".join(
        text[start:end]
        for start, end in zip([0, *ends], [*starts, len(text)], strict=True)
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    shard_bytes: int = MAX_SHARD_BYTES,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within one document. Matches
    never cross document boundaries and are computed on the original input only. Returns each input
    row's id, ``n_bytes``, ``removed`` (merged spans as start and end byte offsets), ``kept`` (the
    remaining bytes) and ``text`` (``kept`` decoded, with partial characters replaced by U+FFFD).

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Texts are
    searched in full. Duplicate rows count as repeats of each other, and rows with null or duplicate
    ids stay separate. Empty input produces empty output. Other columns are ignored.
    """
    if not 2 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 2 to {MAX_WINDOW}")
    anchor_lengths = sorted(
        {max(round(ratio * min_bytes), 1) for ratio in ANCHOR_LENGTH_RATIOS}
    )
    texts_df = documents.select(
        row_key(id_column, text).alias("row"),
        lit(1).alias("copies"),
        to_utf8_bytes(text).alias("text"),
    )
    # Each step materializes its output, so its shuffle files can be cleaned up to free disk space.
    with temporary_conf(documents.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        spans_df = _find_repeats_in_texts(
            texts_df, min_bytes, anchor_lengths, shard_bytes
        )

    text_with_repeats = when(col("spans").isNotNull(), col("text"))
    remaining_bytes = apply_per_row(
        _remove_spans, "binary", text_with_repeats, "spans.start", "spans.end"
    )
    return (
        texts_df.join(spans_df, "row", "left")
        .select(
            col("row.id").alias(id_column),
            F.length("text").cast("bigint").alias("n_bytes"),
            coalesce("spans", array()).alias("removed"),
            coalesce(remaining_bytes, "text").alias("kept"),
        )
        .withColumn("text", make_valid_utf8(col("kept").cast("string")))
    )
