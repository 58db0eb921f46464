"""Gaussian kernel density estimation (KDE) over all rows, using Scott's rule for the bandwidth.

Rows are pre-aggregated into cells much narrower than the kernel, each located at the mean of
its rows. Kernels are evaluated per cell, and only at grid points within the cutoff radius, so the
cost after the first aggregation is nearly independent of the row count.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
)
from pyspark.sql.types import StructType

from facetwise.operators.frames import (
    broadcast_join_groups,
    key_fields,
    create_local_df,
    melt_numeric,
)
from facetwise.operators.moments import Moments, compute_moments
from facetwise.session import get_parallelism

# Cell widths in kernel standard deviations. The binning error is at most width^2 / 8 of the
# peak density per axis: 0.05% for curves and 1.6% for maps.
CURVE_CELL_WIDTH = 1 / 16
MAP_CELL_WIDTH = 1 / 4
# A kernel is truncated where it decays to e^-10 of its value at the nearest grid point.
CUTOFF_EXPONENT = 10
# Two columns are treated as collinear when their unexplained variance (1 - r^2) is below this.
SINGULAR = 1e-12

# A grid axis: its first point, the step between points, and the kernel's standard deviation.
_AXIS_TYPE = "struct<start: double, step: double, h: double>"


class _CurveParams(NamedTuple):
    """1D KDE parameters. ``cell`` and ``reach`` are in standard deviations; ``height`` is one row's kernel peak."""

    axis: dict[str, float]
    cell: float
    reach: float
    height: float


class _MapParams(NamedTuple):
    """2D KDE parameters: an x kernel times a y kernel centered on a line with ``slope`` through the data point."""

    x_axis: dict[str, float]
    y_axis: dict[str, float]
    slope: float
    cell: float
    reach: float
    height: float


_CURVE_SCHEMA = f"axis {_AXIS_TYPE}, cell double, reach double, height double"
_MAP_SCHEMA = f"map_no int, x_axis {_AXIS_TYPE}, y_axis {_AXIS_TYPE}, slope double, cell double, reach double, height double"


def _build_axis(
    low: float, high: float, margin: float, points: int, bandwidth: float
) -> dict[str, float]:
    step = (high - low + 2 * margin) / (points - 1)
    return {"start": float(low - margin), "step": float(step), "h": float(bandwidth)}


def _compute_resolution(
    axes: Sequence[dict[str, float]], cell_width: float
) -> tuple[float, float]:
    """Return the cell width and kernel cutoff radius for a grid.

    A grid coarser than the kernel samples only its steep tails, which requires narrower cells.
    """
    max_grid_distance = math.hypot(*(axis["step"] / axis["h"] / 2 for axis in axes))
    return cell_width / max(max_grid_distance, 1), math.sqrt(
        max_grid_distance**2 + 2 * CUTOFF_EXPONENT
    )


def _explode_grid_points(points: int) -> Column:
    return explode(sequence(lit(0), lit(points - 1)))


def _explode_points_within(center: str, radius: str, axis: str, points: int) -> Column:
    """Explode to one row per grid point on ``axis`` within ``radius`` of ``center``."""
    first = f"greatest(ceil(({center} - {radius} - {axis}.start) / {axis}.step), 0)"
    last = f"least(floor(({center} + {radius} - {axis}.start) / {axis}.step), {points - 1})"
    return expr(
        f"explode(if({first} <= {last}, sequence(int({first}), int({last})), null))"
    )


def _plan_curve(
    moments: Moments, points: int, margin_ranges: float, margin_bandwidths: float
) -> _CurveParams:
    [low], [high], [std] = moments.low, moments.high, moments.sample_std
    h = std * moments.n ** (-1 / 5)
    axis = _build_axis(
        low, high, margin_ranges * (high - low) + margin_bandwidths * h, points, h
    )
    return _CurveParams(
        axis,
        *_compute_resolution([axis], CURVE_CELL_WIDTH),
        1 / (moments.n * axis["h"] * math.sqrt(2 * math.pi)),
    )


def density_curves(
    df: DataFrame,
    by: Sequence[str],
    points: int,
    *,
    margin_ranges: float = 0.0,
    margin_bandwidths: float = 0.0,
) -> DataFrame:
    """Estimate the ``density`` of ``value`` on an evenly spaced grid, for a small number of groups.

    The grid extends past each group's minimum and maximum by the given multiples of its range and
    bandwidth. Constant groups have no density and are excluded.
    """
    curve_params = {
        group: _plan_curve(moments, points, margin_ranges, margin_bandwidths)
        for group, moments in compute_moments(df, ["value"], by).items()
        if moments.std[0] > 0
    }

    def join_params(input_df: DataFrame) -> DataFrame:
        return broadcast_join_groups(input_df, by, curve_params, _CURVE_SCHEMA)

    cells_df = (
        join_params(df)
        .groupBy(*by, expr("floor((value - axis.start) / (cell * axis.h))"))
        .agg(avg("value").alias("centre"), count("*").alias("n"))
    )
    kernels_df = (
        join_params(cells_df)
        .withColumn(
            "point_no",
            _explode_points_within("centre", "reach * axis.h", "axis", points),
        )
        .withColumn("u", expr("(axis.start + point_no * axis.step - centre) / axis.h"))
        .select(*by, "point_no", expr("n * height * exp(-u * u / 2)").alias("density"))
    )
    groups_df = create_local_df(
        df.sparkSession, curve_params, StructType(key_fields(df, by))
    )
    zeros_df = groups_df.select(
        *by, _explode_grid_points(points).alias("point_no"), lit(0.0).alias("density")
    )
    density_df = (
        kernels_df.unionByName(zeros_df)
        .groupBy(*by, "point_no")
        .agg(F.sum("density").alias("density"))
    )
    return join_params(density_df).selectExpr(
        *by, "point_no", "axis.start + point_no * axis.step AS grid_value", "density"
    )


def violin_densities(df: DataFrame, by: Sequence[str], points: int = 100) -> DataFrame:
    """Compute density curves extending two bandwidths past the data, with ``width`` normalized to peak at 1."""
    peak = F.max("density").over(Window.partitionBy(*by))
    curves_df = density_curves(df, by, points, margin_bandwidths=2)
    return curves_df.withColumn("width", try_divide("density", peak))


def _plan_map(moments: Moments, points: int) -> _MapParams | None:
    r = moments.correlation(0, 1)
    if r is None or 1 - r * r < SINGULAR:
        return None
    hx, hy = moments.sample_std * moments.n ** (-1 / 6)
    x_axis = _build_axis(moments.low[0], moments.high[0], 3 * hx, points, hx)
    y_axis = _build_axis(
        moments.low[1], moments.high[1], 3 * hy, points, hy * math.sqrt(1 - r * r)
    )
    height = 1 / (moments.n * 2 * math.pi * x_axis["h"] * y_axis["h"])
    return _MapParams(
        x_axis,
        y_axis,
        float(r * hy / hx),
        *_compute_resolution([x_axis, y_axis], MAP_CELL_WIDTH),
        height,
    )


def density_maps(
    df: DataFrame, columns: Sequence[str], against: str, points: int = 200
) -> DataFrame:
    """Estimate the joint ``density`` of each column (x) and ``against`` (y) on a square grid.

    The kernel covariance is proportional to the pair's covariance. Collinear pairs have no density
    and are excluded.
    """
    by = ["column_name"]
    pairs_df = melt_numeric(
        df.withColumn("other", col(against).cast("double")), columns, keep=["other"]
    )
    plans = {
        group: _plan_map(moments, points)
        for group, moments in compute_moments(pairs_df, ["value", "other"], by).items()
    }
    map_params = {
        group: (i, *plan) for i, (group, plan) in enumerate(plans.items()) if plan
    }

    def join_params(input_df: DataFrame) -> DataFrame:
        return broadcast_join_groups(input_df, by, map_params, _MAP_SCHEMA)

    cells_df = (
        join_params(pairs_df)
        .groupBy(
            *by,
            expr("floor((value - x_axis.start) / (cell * x_axis.h))"),
            expr(
                "floor((other - y_axis.start - slope * (value - x_axis.start)) / (cell * y_axis.h))"
            ),
        )
        .agg(avg("value").alias("x"), avg("other").alias("y"), count("*").alias("n"))
        # The cells would fit in one partition, but each explodes into hundreds of grid points.
        .repartition(get_parallelism(df.sparkSession))
    )
    point_id = expr(f"(map_no * {points} + x_no) * {points} + y_no").alias("point")
    density_df = (
        join_params(cells_df)
        .withColumn(
            "x_no", _explode_points_within("x", "reach * x_axis.h", "x_axis", points)
        )
        .withColumn("u", expr("(x_axis.start + x_no * x_axis.step - x) / x_axis.h"))
        .selectExpr(
            "*",
            "y + slope * u * x_axis.h AS ridge",
            "n * height * exp(-u * u / 2) AS peak",
            "y_axis.h * sqrt(greatest(reach * reach - u * u, 0)) AS y_reach",
        )
        .withColumn(
            "y_no", _explode_points_within("ridge", "y_reach", "y_axis", points)
        )
        .withColumn("v", expr("(y_axis.start + y_no * y_axis.step - ridge) / y_axis.h"))
        .groupBy(point_id)
        .agg(expr("sum(peak * exp(-v * v / 2))").alias("density"))
    )
    grid_df = (
        join_params(create_local_df(df.sparkSession, map_params, "column_name string"))
        .withColumn("x_no", _explode_grid_points(points))
        .withColumn("y_no", _explode_grid_points(points))
        .select("*", point_id)
    )
    # Safe to broadcast: at most one row per grid point.
    return grid_df.join(broadcast(density_df), "point", "left").selectExpr(
        *by,
        "x_no",
        "y_no",
        "x_axis.start + x_no * x_axis.step AS x_value",
        "y_axis.start + y_no * y_axis.step AS y_value",
        "coalesce(density, 0) AS density",
    )
