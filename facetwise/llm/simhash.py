"""Group near-duplicate documents by SimHash fingerprint (Charikar, 2002).

Documents with the same fingerprint are first collapsed into one node, so exact duplicates cost no
more than a single document. See ``hamming_links`` for how similar fingerprints are matched.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, to_json

from facetwise.llm.components import connected_components
from facetwise.llm.hamming_links import hamming_links
from facetwise.llm.rows import row_key, pack_rows
from facetwise.llm.texts import apply_per_row, to_utf8_bytes
from facetwise.sources.storage import Workspace, materialize

# Shingles per NumPy call. The bit counts for a batch must fit in uint16.
_SHINGLE_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of ``shingle_words`` words. Documents are linked within Hamming distance ``max_distance``."""

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42

    def fingerprint(self, text: bytes) -> int:
        """Return a signed 64-bit integer of the bits set in more than half of the shingles' XXH64 hashes.

        ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
        ``shingle_words`` words forms a single shingle, and a text with no words has fingerprint 0.
        """
        words = text.lower().split()
        shifted_words = (
            words[shift:] for shift in range(min(self.shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted_words, strict=False))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, itertools.repeat(self.seed)),
            dtype=np.uint64,
        )
        bit_counts = np.zeros(64, dtype=np.int64)
        for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def fingerprint(text: Column | str, simhash: SimHash = SimHash()) -> Column:
    return apply_per_row(simhash.fingerprint, "bigint", to_utf8_bytes(text))


def _assign_group_representatives(
    documents: DataFrame, simhash: SimHash, key: Column, text: str
) -> DataFrame:
    """Return (row, fingerprint, leader) per document. ``leader`` is the group representative, or null for singletons."""
    fingerprints_df = documents.select(
        key.alias("row"), fingerprint(text, simhash).alias("fingerprint")
    )
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    with Workspace(documents.sparkSession, "simhash") as workspace:
        sort_key = struct(col("row.id").isNull().alias("nameless"), "row")
        nodes_df = fingerprints_df.groupBy("fingerprint").agg(
            F.min(sort_key).alias("claim"), count("*").alias("size")
        )
        nodes_df = materialize(nodes_df, "nodes")
        roots_df = connected_components(
            hamming_links(nodes_df, simhash.max_distance)
        ).toDF("fingerprint", "root")
        nodes_df = nodes_df.join(roots_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        groups_df = nodes_df.groupBy("root").agg(
            F.min("claim")["row"].alias("leader"), F.sum("size").alias("size")
        )
        groups_df = materialize(groups_df.filter("size > 1").drop("size"), "groups")
        representatives_df = workspace.keep(
            nodes_df.join(groups_df, "root").select("fingerprint", "leader")
        )
    return fingerprints_df.join(representatives_df, "fingerprint", "left")


def near_duplicate_groups(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each input row's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Texts are never truncated. Null, empty and blank texts have fingerprint 0 and are linked like
    any other text. Duplicate rows and rows with duplicate ids each produce an output row.
    ``component_id`` is null only if every id in the component is null. Empty input produces empty
    output. Other columns are ignored.
    """
    return _assign_group_representatives(
        documents, simhash, row_key(id_column, text), text
    ).select(
        col("row.id").alias(id_column),
        "fingerprint",
        coalesce("leader", "row")["id"].alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    simhash: SimHash = SimHash(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep only the row with the smallest id in each group from ``near_duplicate_groups``, preserving all columns.

    Ties are broken by a hash of the row's values.
    """
    key = row_key(id_column, text, to_json(struct("*").withField(text, lit(""))))
    representatives_df = _assign_group_representatives(
        documents, simhash, key, text
    ).filter(coalesce("leader", "row") == col("row"))
    packed_df = pack_rows(documents, key).dropDuplicates(["row"])
    return packed_df.join(
        representatives_df.select("row").distinct(), "row", "left_semi"
    ).select("cells.*")
