"""Exact, linearly interpolated quantiles.

Unlike Spark's ``percentile``, these do not gather all of a group's distinct values in one task.
Probabilities are ``Fraction`` objects, so positions such as 0.3 * 10 have no floating-point error.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from facetwise.operators.frames import melt_numeric
from facetwise.operators.ordering import OrderStatistics, running_totals

MEDIAN = Fraction(1, 2)
QUARTILES = (Fraction(1, 4), MEDIAN, Fraction(3, 4))


def quantile_probabilities(n_bins: int, *, ends: bool = False) -> list[Fraction]:
    """Return the probabilities that define ``n_bins`` equal-frequency bins, including 0 and 1 if ``ends``."""
    return [
        Fraction(i, n_bins) for i in (range(n_bins + 1) if ends else range(1, n_bins))
    ]


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[Fraction],
    by: Sequence[str] = (),
) -> dict[tuple, list[float]]:
    """Return quantiles as Python values for a small number of groups of any size. Nulls are ignored."""
    order_stats = OrderStatistics(
        df.withColumn(value_col, col(value_col).cast("double")), value_col, by
    )
    positions = {
        group: [(n - 1) * p for p in probabilities]
        for group, n in order_stats.sizes.items()
    }
    values_by_group = order_stats.at(
        {
            group: {
                round_fn(position)
                for position in group_positions
                for round_fn in (math.floor, math.ceil)
            }
            for group, group_positions in positions.items()
        }
    )

    def interpolate(values: dict[int, float], position: Fraction) -> float:
        low = values[math.floor(position)]
        high = values[math.ceil(position)]
        return low + (high - low) * float(position % 1)

    return {
        group: [
            interpolate(values_by_group[group], position)
            for position in group_positions
        ]
        for group, group_positions in positions.items()
    }


def column_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[Fraction]
) -> dict[str, list[float]]:
    """Compute quantiles for multiple columns in shared passes. Columns without values are omitted."""
    results = quantiles(
        melt_numeric(df, columns), "value", probabilities, ["column_name"]
    )
    return {name: results[(name,)] for name in columns if (name,) in results}


def grouped_quantiles(
    counts_df: DataFrame,
    by: Sequence[str],
    probabilities: Sequence[Fraction],
    hot: Column | None = None,
) -> DataFrame:
    """Return the ``by`` columns and a ``quantiles`` array, for any number of groups of any size.

    ``counts_df`` has one row per group and non-null ``value``, with its count ``n``. For ``hot``, see
    ``running_totals``.
    """
    positions = []
    for p in probabilities:
        scaled = f"(n_total - 1) * {p.numerator}"
        denominator = p.denominator
        floor_pos, ceil_pos = (
            f"({scaled}) div {denominator}",
            f"({scaled} + {denominator - 1}) div {denominator}",
        )
        positions.append(
            (floor_pos, ceil_pos, f"(({scaled}) % {denominator}) / {denominator}")
        )

    def build_interpolation_sql(floor_pos: str, ceil_pos: str, weight: str) -> str:
        low, high = (
            f"min(if(n_through > {position}, value, null))"
            for position in (floor_pos, ceil_pos)
        )
        return f"{low} + ({high} - {low}) * ({weight})"

    quantiles_sql = ", ".join(
        build_interpolation_sql(*position) for position in positions
    )
    return (
        running_totals(counts_df, by, ["n"], hot=hot)
        .groupBy(*by, "n_total")
        .agg(expr(f"array({quantiles_sql})").alias("quantiles"))
        .drop("n_total")
    )


def count_values(
    df: DataFrame, by: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Count occurrences of each non-null value per group, as input for ``grouped_quantiles``."""
    return (
        df.filter(col(value_col).isNotNull())
        .groupBy(*by, col(value_col).cast("double").alias("value"))
        .agg(count("*").alias("n"))
    )
