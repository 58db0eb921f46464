"""Distributed connected components for graphs that need not fit on a single machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, lit, when

from facetwise.sources.storage import materialize


def _edges(pairs: DataFrame, src: Column, dst: Column, moved: Column) -> DataFrame:
    """Deduplicate and materialize edges, directed from ``node`` to ``lower``, dropping self-loops."""
    endpoints = greatest(src, dst).alias("node"), least(src, dst).alias("lower")
    return materialize(
        pairs.filter(src != dst).groupBy(*endpoints).agg(bool_or(moved).alias("moved")),
        "edges",
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node in ``pairs``. A component's root is its smallest node.

    In each iteration, a node selects its smallest neighbour as its parent. Its parent edge is shortcut
    to the grandparent, and its other edges are rewired to the parents of their endpoints. Path lengths
    halve and the edge count never grows, until only star graphs remain (Liu and Tarjan, 2019).
    """
    edges = _edges(pairs, *map(col, pairs.columns), moved=lit(True))
    while not edges.filter("moved").isEmpty():
        parents = materialize(
            edges.groupBy("node").agg(F.min("lower").alias("parent")), "parents"
        )
        is_parent_edge = col("lower") == col("parent")
        edges = _edges(
            edges.join(parents, "node").join(
                parents.toDF("lower", "above"), "lower", "left"
            ),
            when(is_parent_edge, col("node")).otherwise(col("parent")),
            coalesce("above", "lower"),
            moved=~is_parent_edge | col("above").isNotNull(),
        )
    return edges.select("node", col("lower").alias("root"))
