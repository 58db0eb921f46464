"""Nearest neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
searches one shard for one block, and Spark merges each query's top results across shards.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from facetwise.llm.vantage_tree import VantagePointTree
from facetwise.sources.storage import materialize

_CANDIDATES_SCHEMA = "query_id bigint, query_digest bigint, vec_id bigint, score double"


@dataclass(frozen=True)
class IndexConfig:
    """Settings for building and searching the trees.

    With a ``relaxation`` of 1 the search is exact. Larger values prune more subtrees; a missed
    vector is then closer than the last one returned by at most that factor.
    """

    relaxation: float = 1.5
    shard_rows: int = 8192
    block_queries: int = 8192
    leaf_rows: int = 256

    def __post_init__(self):
        if self.relaxation < 1:
            raise ValueError("relaxation must be at least 1")


def _prepare_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"), col(vector_column).alias("vector")
    )
    vectors = vectors.filter(
        col("id").isNotNull() & squared_norm.between(math.ulp(0), np.finfo(float).max)
    ).distinct()
    return materialize(
        vectors.withColumn("digest", xxhash64("id", "vector")), "vectors"
    )


def _group_by_shard_and_block(df: DataFrame, shard: Column, block: Column):
    group_keys = {"shard": shard, "block": block, "dimension": size("vector")}
    return df.select(
        "*", *(column.alias(name) for name, column in group_keys.items())
    ).groupBy(*group_keys)


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )


def _limit_duplicate_vectors(vectors: np.ndarray, max_copies: int) -> np.ndarray:
    """Return the indices of each vector's first ``max_copies`` occurrences. Later ones would lose every tie-break."""
    row_bytes = vectors.view(f"V{vectors.shape[1] * vectors.itemsize}").ravel()
    group_ids = np.unique(row_bytes, return_inverse=True)[1]
    order = np.argsort(group_ids, kind="stable")
    rank_in_group = np.arange(len(order)) - np.searchsorted(
        group_ids[order], group_ids[order]
    )
    return np.sort(order[rank_in_group < max_copies])


def _search_shard(
    shard: pa.Table, block: pa.Table, count: int, config: IndexConfig
) -> pa.Table:
    query_idx = np.zeros(0, np.int64)
    ids = np.zeros(0, np.int64)
    scores = np.zeros(0)
    if len(shard) and len(block):
        shard = shard.sort_by([("id", "ascending"), ("digest", "ascending")])
        vectors = _to_vector_matrix(shard)
        selected_idx = _limit_duplicate_vectors(vectors, count + 1)
        tree = VantagePointTree(
            shard["id"].to_numpy()[selected_idx],
            vectors[selected_idx],
            config.leaf_rows,
        )
        top_k = tree.search(
            block["id"].to_numpy(), _to_vector_matrix(block), count, config.relaxation
        )
        is_filled = np.isfinite(top_k.scores)
        query_idx = np.nonzero(is_filled)[0]
        ids = top_k.ids[is_filled]
        scores = top_k.scores[is_filled]
    query_keys = block.select(["id", "digest"]).take(query_idx)
    return pa.table(
        {
            "query_id": query_keys["id"],
            "query_digest": query_keys["digest"],
            "vec_id": ids,
            "score": scores,
        }
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    count: int,
    config: IndexConfig = IndexConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's top ``count`` vectors by inner product as (query_id, rank, vec_id, score).

    Ranks start at 1, scores are summed in double precision, and ties go to the smaller id. A query
    never matches its own id. If it has fewer than ``count`` candidates, all are returned.

    Rows are skipped if their id is null, or their vector is null, empty, zero, or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows are deduplicated by
    id and vector; distinct queries that share an id are ranked separately. If either input is
    empty, so is the result. Other columns are ignored.
    """
    vectors = _prepare_vectors(vectors, id_column, vector_column)
    queries = _prepare_vectors(queries, id_column, vector_column)
    n_shards = max(math.ceil(vectors.count() / config.shard_rows), 1)
    n_blocks = max(math.ceil(queries.count() / config.block_queries), 1)

    def hash_partition(n_partitions: int) -> Column:
        return pmod("digest", lit(n_partitions)).cast("int")

    def replicate_to_partitions(n_partitions: int) -> Column:
        return explode(sequence(lit(0), lit(n_partitions - 1)))

    candidates_df = (
        _group_by_shard_and_block(
            vectors, hash_partition(n_shards), replicate_to_partitions(n_blocks)
        )
        .cogroup(
            _group_by_shard_and_block(
                queries, replicate_to_partitions(n_shards), hash_partition(n_blocks)
            )
        )
        .applyInArrow(
            lambda shard, block: _search_shard(shard, block, count, config),
            _CANDIDATES_SCHEMA,
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id", "query_digest").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= count)


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if there are no exact neighbours."""
    join_keys = ["query_id", "vec_id"]
    hits_df = retrieved_df.select(*join_keys, lit(True).alias("hit")).distinct()
    n_hits, n_expected = (
        exact_df.join(hits_df, join_keys, "left")
        .agg(F.count("hit"), F.count("*"))
        .first()
    )
    return n_hits / n_expected if n_expected else 1.0
