"""Partial dependence and ICE curves: predicted price as one feature varies and the rest are held fixed."""

from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, get, lag, lit

from facetwise.domain import GRADE_SCALES, INPUTS
from facetwise.functions.stones import volume
from facetwise.functions.values import lookup_by_key
from facetwise.functions.vectorized import apply_in_chunks, to_matrix
from facetwise.models.stored import StoredModel
from facetwise.models.trees import BitmaskScorer
from facetwise.operators.frames import melt
from facetwise.operators.profiling import most_frequent_labels
from facetwise.operators.quantiles import column_quantiles
from facetwise.operators.sizes import size_band_profiles
from facetwise.session import run_concurrently

DEPENDENCE_FEATURES = ("carat", "depth_pct", "table_pct")
# Limit grids to this quantile range; outside it, training data is too sparse for reliable curves.
GRID_QUANTILE_RANGE = (Fraction(1, 20), Fraction(19, 20))


def _build_grids(
    stones: DataFrame, inputs: Sequence[str], points: int
) -> dict[str, np.ndarray]:
    bounds = column_quantiles(stones, inputs, GRID_QUANTILE_RANGE)
    return {name: np.linspace(*bounds.get(name, (0, 0)), points) for name in inputs}


def mean_predictions_over_grid(
    stones: DataFrame, model: StoredModel, grids: Mapping[str, np.ndarray]
) -> DataFrame:
    """Return the mean predicted price across all stones for each ``input_name`` and ``grid_value``.

    Predictions are pre-aggregated per partition to avoid materializing a cross join of stones and grid values.
    """
    scorer = BitmaskScorer(model.ensemble)
    grid_columns = {
        "input_name": [name for name, grid in grids.items() for _ in grid],
        "point_no": np.concatenate(
            [np.arange(len(grid), dtype=np.int32) for grid in grids.values()]
        ),
        "grid_value": np.concatenate(list(grids.values())),
    }

    def aggregate_chunk(chunk: np.ndarray) -> np.ndarray:
        sums = [
            scorer.sweep(chunk, INPUTS.index(name), grid).sum(axis=0)
            for name, grid in grids.items()
        ]
        return np.concatenate(sums)[None]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows, total = 0, 0
        for batch in batches:
            n_rows += len(batch)
            total += apply_in_chunks(aggregate_chunk, to_matrix(batch.columns)).sum(
                axis=0
            )
        if n_rows:
            yield pa.record_batch(
                {**grid_columns, "n": np.full(len(total), n_rows), "total": total}
            )

    return (
        stones.select(*model.inputs())
        .mapInArrow(
            aggregate_partition,
            "input_name string, point_no int, grid_value double, n bigint, total double",
        )
        .groupBy(*grid_columns)
        .agg((F.sum("total") / F.sum("n")).alias("mean_price"))
    )


def partial_dependence(
    stones: DataFrame,
    model: StoredModel,
    inputs: Sequence[str] = DEPENDENCE_FEATURES,
    points: int = 100,
) -> DataFrame:
    """Return each numeric feature's partial dependence curve, both raw and centred on the first grid point."""
    baseline_price = first("mean_price").over(
        Window.partitionBy("input_name").orderBy("point_no")
    )
    curves_df = mean_predictions_over_grid(
        stones, model, _build_grids(stones, inputs, points)
    )
    return curves_df.withColumn("centred_price", col("mean_price") - baseline_price)


def grade_dependence(stones: DataFrame, model: StoredModel) -> DataFrame:
    """Return the mean predicted price per grade label and the percent change from the next lower label."""
    rank_grids = {
        grade: np.arange(len(scale), dtype=float)
        for grade, scale in GRADE_SCALES.items()
    }
    scale = lookup_by_key(
        col("input_name"),
        {grade: lit(list(labels)) for grade, labels in GRADE_SCALES.items()},
    )
    previous_price = lag("mean_price").over(
        Window.partitionBy("input_name").orderBy("point_no")
    )
    return mean_predictions_over_grid(stones, model, rank_grids).select(
        col("input_name").alias("grade"),
        get(scale, "point_no").alias("label"),
        col("point_no").alias("grade_rank"),
        "mean_price",
        (100 * (col("mean_price") / previous_price - 1)).alias("step_pct"),
    )


def ice_curves(
    stones: DataFrame,
    model: StoredModel,
    inputs: Sequence[str] = DEPENDENCE_FEATURES,
    points: int = 20,
) -> DataFrame:
    """Return an individual conditional expectation (ICE) curve per stone and feature.

    ``start_price`` is the prediction at the first grid point, and ``changes`` holds the differences from it.
    """
    curves = {
        name: model.prices_along(name, grid)
        for name, grid in _build_grids(stones, inputs, points).items()
    }
    return melt(
        stones.withColumns(curves), inputs, "input_name", "prices", keep=["stone_id"]
    ).selectExpr(
        "stone_id",
        "input_name",
        "prices[0] AS start_price",
        "transform(prices, price -> price - prices[0]) AS changes",
    )


def clarity_premium(stones: DataFrame, model: StoredModel) -> DataFrame:
    """Predict prices for each size band's typical stone at every clarity, with the worst-to-best price gap."""
    bands_df, grade_modes = run_concurrently(
        stones.sparkSession,
        lambda: size_band_profiles(stones),
        lambda: most_frequent_labels(stones, list(GRADE_SCALES)),
    )
    grade_columns = {
        grade: lit(grade_modes.get(grade)).cast("string") for grade in GRADE_SCALES
    }
    scale = GRADE_SCALES["clarity"]
    prices = col("prices")
    worst_clarity_price = prices[0]
    best_clarity_price = prices[len(scale) - 1]
    return (
        bands_df.withColumns(grade_columns | {"volume": volume()})
        .withColumn("prices", model.prices_along("clarity", range(len(scale))))
        .select(
            "bin_no",
            "carat",
            *(
                prices[rank].alias(f"price_{label.lower()}")
                for rank, label in enumerate(scale)
            ),
            (best_clarity_price - worst_clarity_price).alias("gap"),
            (100 * (best_clarity_price / worst_clarity_price - 1)).alias("gap_pct"),
        )
    )
