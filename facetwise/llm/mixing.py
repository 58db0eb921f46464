"""Mix sources by target weight into shuffled shards with exact word counts.

Each source's documents are concatenated in a seeded order and split into blocks of words. A
splitting tree (see ``block_draws``) assigns blocks to shards, and a join on the block number maps
blocks to documents. These steps shuffle only word counts; the text is joined in at the end.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from facetwise.functions.arrays import lengths_to_offsets
from facetwise.llm.block_draws import SplittingTree
from facetwise.llm.rows import row_key
from facetwise.llm.texts import apply_per_batch, apply_per_row, to_utf8_bytes
from facetwise.operators.frames import create_local_df
from facetwise.session import get_parallelism
from facetwise.sources.storage import materialize

# Limit the number of sources, since their sizes are collected and their targets are broadcast.
MAX_SOURCES = 250_000

Weights = Mapping[str | None, float] | Callable[[list[str | None]], Iterable[float]]

_DRAWS_SCHEMA = "shard bigint, position bigint, source_no bigint, epoch bigint, block bigint, n_drawn bigint"


@dataclass(frozen=True)
class MixConfig:
    """Source weights and sampling settings for a mix.

    ``weights`` is either a mapping from source to weight (missing sources get 0) or a function that
    takes the sorted sources, null last, and returns their weights. The total word budget is
    ``total_share`` times the corpus size, with each source capped at ``max_epochs`` times its own size.
    """

    weights: Weights
    total_share: float = 1.0
    max_epochs: float = 2.0
    block_words: int = 1024
    shard_blocks: int = 4096
    seed: int = 42

    def weigh(self, sources: list[str | None]) -> list[float]:
        if isinstance(self.weights, Mapping):
            return [self.weights.get(source, 0) for source in sources]
        return list(itertools.islice(self.weights(sources), len(sources)))


def allocate_capped_targets(
    sizes: Sequence[int], weights: Sequence[float], total: float, max_epochs: float
) -> list[Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    weights = [Fraction(weight) for weight in weights]
    remaining_budget = Fraction(total)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    # Process sources in the order they reach their cap, so a single pass is enough.
    for i in sorted(
        (i for i, weight in enumerate(weights) if weight),
        key=lambda i: sizes[i] / weights[i],
    ):
        targets[i] = min(
            remaining_budget * weights[i] / remaining_weight,
            Fraction(max_epochs) * sizes[i],
        )
        remaining_budget = remaining_budget - targets[i]
        remaining_weight = remaining_weight - weights[i]
    return targets


def _find_word_boundaries(text: bytes) -> np.ndarray:
    """Return alternating start and end offsets of the words in ``text``, split on ASCII whitespace."""
    data = np.frombuffer(b" " + text + b" ", dtype=np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    return np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])


def _count_words(texts: list[bytes]) -> np.ndarray:
    starts = _find_word_boundaries(b" ".join(texts))[::2]
    return np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )


def _slice_by_words(
    text: bytes, first_words: list[int], lengths: list[int]
) -> list[bytes]:
    """Slice by word ranges, keeping trailing whitespace so that consecutive slices reconstruct the text."""
    offsets = np.concatenate(([0], _find_word_boundaries(text)[2::2], [len(text)]))
    return [
        text[offsets[first] : offsets[first + length]]
        for first, length in zip(first_words, lengths, strict=True)
    ]


def _add_word_offsets(sizes_df: DataFrame, seed: int) -> DataFrame:
    """Add ``start``, each document's word offset within its source.

    A source of n documents is hashed into about sqrt(n) buckets, so each running total (within a
    bucket and across a source's buckets) covers only about sqrt(n) rows. Bucket assignment and
    ordering depend only on the document and the seed.
    """
    bucketed_df = sizes_df.withColumn(
        "bucket", pmod(xxhash64(lit(seed), "row"), "n_buckets")
    )

    def count_preceding_words(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_offsets_df = (
        bucketed_df.groupBy("source_no", "bucket")
        .agg(F.sum("size").alias("size"))
        .select(
            "source_no",
            "bucket",
            count_preceding_words(
                Window.partitionBy("source_no").orderBy("bucket")
            ).alias("opening"),
        )
    )
    bucket_window = Window.partitionBy("source_no", "bucket").orderBy(
        xxhash64("row", lit(seed)), "row"
    )
    return bucketed_df.join(bucket_offsets_df, ["source_no", "bucket"]).select(
        "row",
        "source_no",
        "size",
        (col("opening") + count_preceding_words(bucket_window)).alias("start"),
    )


def _draws(spark: SparkSession, tree: SplittingTree) -> DataFrame:
    """Return the sampled blocks of all shards, materialized so Spark does not estimate one row per shard."""

    def sample_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch["id"].to_pylist():
                yield pa.record_batch(tree.draws(shard))

    shards_df = spark.range(
        0, tree.n_shards, 1, min(tree.n_shards, get_parallelism(spark))
    )
    return materialize(shards_df.mapInArrow(sample_blocks, _DRAWS_SCHEMA), "draws")


class Mix:
    """A sampling plan for mixing ``documents``. Sizes are word counts, split on ASCII whitespace.

    Each source contributes its target rounded down to a whole word, sampled without replacement
    within each epoch. The result is deterministic for the same rows and config, regardless of
    input partitioning.

    Null is treated as a regular source. Null and empty texts have size 0 and are never sampled;
    long texts span multiple blocks. Duplicate rows and rows with null or duplicate ids count as
    separate documents. Empty input produces empty results. Other columns are ignored.
    Raises ``ValueError`` if there are more than ``MAX_SOURCES`` sources.
    """

    def __init__(
        self,
        documents: DataFrame,
        config: MixConfig,
        id_column: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        spark = documents.sparkSession
        self._id_column = id_column
        self._texts = documents.select(
            row_key(id_column, text, source).alias("row"),
            col(source).cast("string").alias("name"),
            col(text).alias("text"),
        )
        word_count = apply_per_batch(_count_words, "bigint", "text")
        sizes_df = materialize(
            self._texts.select("row", "name", word_count.alias("size")), "sizes"
        )

        source_stats = (
            sizes_df.groupBy("name")
            .agg(F.sum("size"), count("*"))
            .take(MAX_SOURCES + 1)
        )
        if len(source_stats) > MAX_SOURCES:
            raise ValueError(
                f"more than {MAX_SOURCES} sources; group them before mixing"
            )
        source_stats.sort(key=lambda row: (row[0] is None, row[0] or ""))
        names, sizes, doc_counts = ([row[i] for row in source_stats] for i in range(3))
        targets = allocate_capped_targets(
            sizes,
            config.weigh(names),
            config.total_share * sum(sizes),
            config.max_epochs,
        )

        target_words = np.array(
            [math.floor(target) for target in targets], dtype=np.int64
        )
        self._tree = SplittingTree(
            np.array(sizes, dtype=np.int64),
            target_words,
            config.block_words,
            config.shard_blocks,
            config.seed,
        )
        self._sources = broadcast(
            create_local_df(
                spark,
                zip(
                    itertools.count(),
                    names,
                    sizes,
                    map(float, targets),
                    map(math.isqrt, doc_counts),
                ),
                "source_no bigint, source string, source_size bigint, target double, n_buckets bigint",
            )
        )
        self._sized = sizes_df.join(
            self._sources, col("name").eqNullSafe(col("source"))
        )
        self._placed = _add_word_offsets(self._sized.filter("size > 0"), config.seed)
        self._draws = _draws(spark, self._tree)

    def taken(self) -> DataFrame:
        """Return each input row's id, size, source_size, target, ``taken`` (words sampled, with repeats) and source."""
        output_columns = [
            col("row.id").alias(self._id_column),
            "size",
            "source_size",
            "target",
            "taken",
            "source",
        ]
        return (
            self._pieces("left")
            .groupBy("source_no", "start", "row", "size")
            .agg(coalesce(F.sum("n_words"), lit(0)).alias("taken"))
            .join(self._sources, "source_no")
            .select(output_columns)
            .unionByName(
                self._sized.filter("size = 0")
                .withColumn("taken", col("size"))
                .select(output_columns)
            )
        )

    def shards(self) -> DataFrame:
        """Return the mixed text in reading order, with one partition per shard.

        Each row is the segment of a document within one block: shard, position (of the block in
        the shard), offset (in words, within the block), the id, source, epoch (zero-based),
        first_word (zero-based, within the document), n_words and text.
        """
        segment_columns = [
            "shard",
            "position",
            "offset",
            "source",
            "epoch",
            "first_word",
            "n_words",
        ]
        excerpts = apply_per_row(
            _slice_by_words,
            "array<binary>",
            to_utf8_bytes("text"),
            "pieces.first_word",
            "pieces.n_words",
        )
        return (
            self._pieces("inner")
            .filter("n_words > 0")
            .join(self._sources, "source_no")
            .groupBy("source_no", "start", "row")
            .agg(collect_list(struct(*segment_columns)).alias("pieces"))
            .join(self._texts.select("row", "text").dropDuplicates(["row"]), "row")
            .select("row", inline(arrays_zip("pieces", excerpts.alias("excerpt"))))
            .select(
                col("row.id").alias(self._id_column),
                "pieces.*",
                col("excerpt").cast("string").alias("text"),
            )
            .repartitionById(self._tree.n_shards, col("shard").cast("int"))
            .sortWithinPartitions("shard", "position", "offset")
        )

    def _pieces(self, how: str) -> DataFrame:
        """Join each document to the sampled blocks it spans and compute the overlapping word range."""
        tree = self._tree
        blocks = expr(
            f"sequence(start div {tree.block_words}, (start + size - 1) div {tree.block_words})"
        )
        block_start = col("block") * tree.block_words
        overlap_start = greatest("start", block_start)
        overlap_end = least(
            col("start") + col("size"), block_start + coalesce("n_drawn", lit(0))
        )
        return (
            self._placed.withColumn("block", explode(blocks))
            .join(self._draws, ["source_no", "block"], how)
            .withColumns(
                {
                    "offset": overlap_start - block_start,
                    "first_word": overlap_start - col("start"),
                    "n_words": greatest(overlap_end - overlap_start, lit(0)),
                }
            )
        )
