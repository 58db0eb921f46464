"""Queries that run the corpus operators with standard settings. Each takes ``(spark, data_dir)``.

``data_dir`` contains each table in ``TABLES`` as ``<name>.parquet``. Every query processes its full table.
"""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from facetwise.llm.decontamination import flag_contaminated
from facetwise.llm.license_scan import scan_licenses
from facetwise.llm.mixing import Mix, MixConfig
from facetwise.llm.secret_scan import SIGNATURES, scan_secrets
from facetwise.llm.simhash import near_duplicate_groups
from facetwise.llm.substring_dedup import remove_repeats
from facetwise.llm.subword_model import SubwordModel
from facetwise.llm.toxicity import TOXICITY_THRESHOLD, toxicity, train_toxicity
from facetwise.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from facetwise.llm.vector_search import nearest_neighbours
from facetwise.llm.warc_reader import read_archives, resolve_revisits
from facetwise.llm.warc_writer import write_archives
from facetwise.operators.frames import create_local_df
from facetwise.sources.readers import read_parquet, table_path
from facetwise.sources.storage import scratch_folder

TABLES = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "toxic"),
    "benchmark": ("item_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "pages": ("page_id", "url", "html"),
}

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

STANDARD_MIX = MixConfig(
    lambda sources: itertools.cycle((5, 2, 1)), total_share=1.5, max_epochs=2
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), TABLES[name]).select(
        *TABLES[name]
    )


def is_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from toxicity model training."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def toxicity_model(spark: SparkSession, data_dir: str) -> SubwordModel:
    train_labels_df = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity(read_table(spark, data_dir, "documents"), train_labels_df)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per signature, a digest of those matches' spans, and all secret spans."""
    kinds = [signature.kind for signature in SIGNATURES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, reporting the matched item, its position and its similarity."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 other vectors by inner product for each vector whose id is a multiple of 20."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        vectors_df, vectors_df.filter(col("vec_id") % 20 == 0), count=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching rule in ``URL_RULES``, and verdict (allow by default)."""
    rules_df = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules_df
    ).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return words sampled per document, with source weights cycling 5, 2, 1, a 150% budget and a two-epoch cap."""
    return Mix(read_table(spark, data_dir, "documents"), STANDARD_MIX).taken()


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's verbatim license match positions, all labels, and maximum containment (0 if no match)."""
    verbatim_matches = F.filter("matches", lambda match: match["verbatim"])

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(verbatim_matches).cast("bigint").alias("n_base"),
        array_min(verbatim_matches["word"]).alias("first_word"),
        array_max(verbatim_matches["word"]).alias("last_word"),
        format_labels(verbatim_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each page's record metadata."""
    archive_dir = scratch_folder(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    records_df = resolve_revisits(
        read_archives(spark, archive_dir, keep_payloads=False)
    )
    return records_df.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes; return per-document removal counts and a digest of the remainder."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 2)."""
    groups_df = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's holdout flag, toxicity score and predicted label."""
    score = toxicity(toxicity_model(spark, data_dir))
    return read_table(spark, data_dir, "documents").select(
        "doc_id",
        is_held_out().alias("held_out"),
        score.alias("score"),
        (score >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )
