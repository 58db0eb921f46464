"""Binning of numeric columns. Bins defined by edges are right-closed."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    expr,
    floor,
    get,
    least,
    lit,
    try_divide,
    when,
)

from facetwise.operators.frames import (
    alias_columns,
    broadcast_join_groups,
    create_local_df,
    melt,
)
from facetwise.operators.quantiles import quantile_probabilities, quantiles


class EdgeSearch(NamedTuple):
    """A binary search spec: the value column, the sorted edges column and the maximum edges per row."""

    value: str
    edges: str
    most_edges: int


def count_edges_below(df: DataFrame, **searches: EdgeSearch) -> DataFrame:
    """Add a column for each search, counting the edges strictly below the value.

    The binary search is unrolled into one projection per step, so it stays in whole-stage codegen.
    """
    df = df.withColumns(dict.fromkeys(searches, lit(0)))
    for power in reversed(
        range(max(search.most_edges for search in searches.values()).bit_length())
    ):
        step = 1 << power
        df = df.withColumns(
            {
                name: expr(
                    f"`{name}` + if(`{value_col}` > get(`{edges_col}`, `{name}` + {step - 1}), {step}, 0)"
                )
                for name, (value_col, edges_col, max_edges) in searches.items()
                if step <= max_edges
            }
        )
    return df


def quantile_edges(
    df: DataFrame, value_col: str, bins: int, by: Sequence[str] = ()
) -> dict[tuple, list[float]]:
    """Return the edges of up to ``bins`` equal-frequency bins per group, from minimum to maximum.

    Edges are deduplicated. A constant group gets a single bin with two equal edges.
    """
    group_quantiles = quantiles(
        df, value_col, quantile_probabilities(bins, ends=True), by
    )
    unique_edges = {
        group: sorted(set(edges)) for group, edges in group_quantiles.items()
    }
    return {
        group: edges if len(edges) > 1 else edges * 2
        for group, edges in unique_edges.items()
    }


def with_quantile_bin(df: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Add a 1-based ``bin_no`` with its ``low_edge`` and ``high_edge``. Bin 1 includes the minimum."""
    bin_edges = {
        group: (edges, edges[1:-1])
        for group, edges in quantile_edges(df, value_col, bins).items()
    }
    with_edges_df = broadcast_join_groups(
        df, [], bin_edges, "_edges array<double>, _inner array<double>"
    )
    return (
        count_edges_below(
            with_edges_df, _below=EdgeSearch(value_col, "_inner", bins - 1)
        )
        .withColumns(
            {
                "bin_no": col("_below") + 1,
                "low_edge": get("_edges", "_below"),
                "high_edge": get("_edges", col("_below") + 1),
            }
        )
        .drop("_edges", "_inner", "_below")
    )


def band_label(value: Column, edges: Sequence[float]) -> Column:
    """Return a bin label such as '0.5-1' or '2.5+' for fixed edges, or null at or below the lowest edge."""
    label = when(value <= edges[0], None)
    for low, high in zip(edges, edges[1:]):
        label = label.when(value <= high, f"{low:g}-{high:g}")
    return label.when(value > edges[-1], f"{edges[-1]:g}+")


def histograms(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Compute equal-width histograms from each column's minimum to its maximum, including empty bins."""
    values = {name: col(name).cast("double") for name in columns}
    min_max_exprs = {
        name: array(F.min(value), F.max(value)) for name, value in values.items()
    }
    ranges = {
        name: (low, high) if low < high else (low - 0.5, high + 0.5)
        for name, (low, high) in df.agg(*alias_columns(min_max_exprs))
        .first()
        .asDict()
        .items()
        if low is not None
    }
    bins_df = create_local_df(
        df.sparkSession,
        [
            (
                name,
                i,
                low + i * (high - low) / bins,
                low + (i + 1) * (high - low) / bins,
            )
            for name, (low, high) in ranges.items()
            for i in range(bins)
        ],
        "column_name string, bin_no int, low_edge double, high_edge double",
    )
    if not ranges:
        return bins_df.withColumn("n_rows", lit(0).cast("bigint"))
    bin_indices = {
        name: floor(try_divide(bins * (values[name] - low), lit(high - low)))
        for name, (low, high) in ranges.items()
    }
    counts_df = (
        melt(df, bin_indices)
        .filter("value IS NOT NULL")
        .groupBy(
            "column_name", least("value", lit(bins - 1)).cast("int").alias("bin_no")
        )
        .agg(count("*").alias("n_rows"))
    )
    # Safe to broadcast: at most one row per column and bin.
    return bins_df.join(broadcast(counts_df), ["column_name", "bin_no"], "left").fillna(
        0, "n_rows"
    )
