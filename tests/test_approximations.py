"""Test that kernel density estimates and sketches stay within their documented error bounds."""

import numpy as np
import pytest

from facetwise.domain import NUMERIC_COLUMNS
from facetwise.operators import density
from facetwise.operators.cleaning import parse_numbers
from facetwise.operators.frames import create_local_df
from facetwise.plans import catalog, exploration
from facetwise.plans.inputs import read_raw_catalog, read_valid_stones
from tests.comparison import to_pandas


def bandwidth(values: np.ndarray) -> float:
    return values.std(ddof=1) * len(values) ** (-1 / 5)


def assert_kde_1d_close(grid: np.ndarray, actual: np.ndarray, values: np.ndarray):
    h = bandwidth(values)
    exact = np.exp(-(((grid[:, None] - values) / h) ** 2) / 2).mean(axis=1) / (
        h * np.sqrt(2 * np.pi)
    )
    assert actual.min() >= 0
    assert np.abs(actual - exact).max() <= 0.002 * exact.max()


def assert_kde_2d_close(grid: np.ndarray, actual: np.ndarray, points: np.ndarray):
    kernel_cov = np.cov(points.T) * len(points) ** (-1 / 3)
    margin = 3 * np.sqrt(np.diag(kernel_cov))
    assert grid.min(axis=0) == pytest.approx(points.min(axis=0) - margin)
    assert grid.max(axis=0) == pytest.approx(points.max(axis=0) + margin)
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(kernel_cov)).T
    grid_x, grid_y = (grid @ whitening_matrix).T
    exact = sum(
        np.exp(-((grid_x - x) ** 2 + (grid_y - y) ** 2) / 2)
        for x, y in points @ whitening_matrix
    )
    exact *= np.linalg.det(whitening_matrix) / (2 * np.pi * len(points))
    assert np.abs(actual - exact).max() <= 0.02 * exact.max()


@pytest.fixture(scope="module")
def stones(spark, awkward_dir):
    return to_pandas(read_valid_stones(spark, awkward_dir))


def test_density_curves(spark, awkward_dir, stones):
    curves = to_pandas(exploration.density_curves(spark, awkward_dir)).sort_values(
        "point_no"
    )
    assert set(curves.column_name) == set(NUMERIC_COLUMNS)
    for name, curve in curves.groupby("column_name"):
        values = stones[name].to_numpy(float)
        grid = np.linspace(
            values.min() - np.ptp(values) / 2, values.max() + np.ptp(values) / 2, 1000
        )
        assert curve.grid_value.to_numpy() == pytest.approx(grid)
        assert_kde_1d_close(grid, curve.density.to_numpy(), values)


def test_price_violins(spark, awkward_dir, stones):
    violins = to_pandas(exploration.price_violins(spark, awkward_dir)).sort_values(
        "point_no"
    )
    assert len(violins) == 20 * 100
    for (grade, label), violin in violins.groupby(["grade", "label"]):
        prices = stones.price[stones[grade] == label].to_numpy(float)
        grid = np.linspace(
            prices.min() - 2 * bandwidth(prices),
            prices.max() + 2 * bandwidth(prices),
            100,
        )
        assert violin.price_value.to_numpy() == pytest.approx(grid)
        assert_kde_1d_close(grid, violin.density.to_numpy(), prices)
        assert violin.width.to_numpy() == pytest.approx(
            violin.density / violin.density.max()
        )


def test_coarse_grid_captures_kernel_tails(spark):
    values = np.append(np.random.default_rng(3).normal(0, 1, 3000), 900.0)
    rows = [("spike", value) for value in values.tolist()] + [("constant", 1.0)] * 3
    df = create_local_df(spark, rows, "name string, value double")
    curve = to_pandas(density.density_curves(df, ["name"], 20, margin_ranges=0.5))
    assert set(curve.name) == {"spike"}
    assert_kde_1d_close(curve.grid_value.to_numpy(), curve.density.to_numpy(), values)


def test_price_density_maps(spark, awkward_dir, stones):
    maps = to_pandas(exploration.price_density_maps(spark, awkward_dir))
    assert (
        len(maps)
        == len(maps.drop_duplicates(["measure", "measure_no", "price_no"]))
        == 6 * 200 * 200
    )
    for name, group in maps.groupby("measure"):
        grid = group[["measure_value", "price_value"]].to_numpy()
        assert_kde_2d_close(
            grid, group.density.to_numpy(), stones[[name, "price"]].to_numpy(float)
        )


def test_density_maps_handle_high_correlation_and_skip_singular_covariance(spark):
    rng = np.random.default_rng(4)
    y = rng.normal(0, 1, 300)
    x = -y + rng.normal(0, 0.01, 300)
    rows = np.column_stack([x, 3 * y + 1, np.ones(300), y]).tolist()
    df = create_local_df(
        spark, rows, "ridge double, line double, constant double, y double"
    )
    actual = to_pandas(
        density.density_maps(df, ["ridge", "line", "constant"], "y", points=60)
    )
    assert set(actual.column_name) == {"ridge"}
    assert_kde_2d_close(
        actual[["x_value", "y_value"]].to_numpy(),
        actual.density.to_numpy(),
        np.column_stack([x, y]),
    )


def test_approx_numeric_summary_is_within_error_bounds(spark, medium_dir):
    numbers = to_pandas(parse_numbers(read_raw_catalog(spark, medium_dir)))
    summary = catalog.numeric_summary_approx(spark, medium_dir).collect()
    assert [row.column_name for row in summary] == list(NUMERIC_COLUMNS)
    for row in summary:
        values = numbers[row.column_name].dropna()
        assert (row.n_numbers, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.n_distinct == pytest.approx(values.nunique(), rel=0.03)
        for probability, estimate in zip(
            (0.25, 0.5, 0.75), (row.q1, row.median, row.q3)
        ):
            assert (
                (values < estimate).mean() - 0.002
                <= probability
                <= (values <= estimate).mean() + 0.002
            )


def test_source_drift_is_flagged_by_ks_threshold(spark, medium_dir):
    drift = to_pandas(catalog.source_drift_approx(spark, medium_dir))
    assert (
        drift.drifted == (drift.ks >= np.where(drift.column_name == "price", 0.15, 0.2))
    ).all()
    assert 0 < drift.drifted.mean() < 0.5
