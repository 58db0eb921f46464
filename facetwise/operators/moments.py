"""Single-pass means, covariances and correlations for multiple columns."""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from facetwise.operators.frames import create_local_df

MAX_COVAR_COLUMNS = 5


@dataclass(frozen=True)
class Moments:
    """Statistics in the requested column order. ``covariance`` is the population covariance (divisor n)."""

    n: int
    low: np.ndarray
    high: np.ndarray
    mean: np.ndarray
    covariance: np.ndarray

    @property
    def std(self) -> np.ndarray:
        return np.sqrt(np.diag(self.covariance).clip(min=0))

    @property
    def sample_std(self) -> np.ndarray:
        """Sample standard deviations (divisor n - 1)."""
        return self.std * np.sqrt(self.n / (self.n - 1))

    @property
    def scale(self) -> np.ndarray:
        """Divisors for standardisation: the standard deviation, or 1 for a constant column."""
        return np.where(self.std > 0, self.std, 1.0)

    def correlation(self, i: int, j: int) -> float | None:
        """Return the Pearson correlation of two columns, or None if either is constant."""
        std_product = self.std[i] * self.std[j]
        if std_product == 0:
            return None
        return (
            1.0
            if i == j
            else float(np.clip(self.covariance[i, j] / std_product, -1, 1))
        )


def compute_moments(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, Moments]:
    """Compute moments of non-null columns for a small number of groups. Empty groups are omitted.

    ``covar_pop`` uses four aggregation buffer fields per pair, and Spark disables codegen above 100
    fields. Wide inputs therefore use plain sums, centred on a typical value for numerical stability.
    """
    n_columns = len(columns)
    use_sums = len(columns) > MAX_COVAR_COLUMNS
    values_df = df.selectExpr(
        *by, *(f"double(`{name}`) AS v{i}" for i, name in enumerate(columns))
    )
    first_rows = values_df.drop(*by).head(9) if use_sums else []
    shifts = np.median(first_rows, axis=0) if first_rows else np.zeros(n_columns)
    centred_df = values_df.selectExpr(
        "*", *(f"v{i} - {shift!r}D AS c{i}" for i, shift in enumerate(shifts.tolist()))
    )

    pairs = np.triu_indices(n_columns)
    aggregates = [
        [f"min(v{i})" for i in range(n_columns)],
        [f"max(v{i})" for i in range(n_columns)],
        [f"sum(c{i})" for i in range(n_columns)],
        [
            f"sum(c{i} * c{j})" if use_sums else f"covar_pop(c{i}, c{j})"
            for i, j in zip(*pairs)
        ],
    ]
    agg_df = centred_df.groupBy(*by).agg(
        count("*"), *(expr(f"array({', '.join(exprs)})") for exprs in aggregates)
    )

    def build_moments(
        n: int, low: list, high: list, sums: list, products: list
    ) -> Moments:
        centred_mean = np.divide(sums, n)
        covariance = np.zeros((n_columns, n_columns))
        covariance[pairs] = covariance.T[pairs] = products
        if use_sums:
            covariance = covariance / n - np.outer(centred_mean, centred_mean)
        # Floating-point error can give a constant column a non-zero variance and an inexact mean.
        is_varying = np.less(low, high)
        mean = np.where(is_varying, shifts + centred_mean, low)
        return Moments(
            n,
            np.array(low),
            np.array(high),
            mean,
            covariance * np.outer(is_varying, is_varying),
        )

    return {
        row[: len(by)]: build_moments(*row[len(by) :])
        for row in agg_df.collect()
        if row[len(by)]
    }


def correlations(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], float | None]:
    """Return the Pearson correlation of every ordered pair of columns, or None where undefined."""
    moments = compute_moments(df, columns).get(())
    return {
        (columns[i], columns[j]): moments.correlation(i, j) if moments else None
        for i, j in itertools.product(range(len(columns)), repeat=2)
    }


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return create_local_df(
        df.sparkSession,
        [(*pair, r) for pair, r in correlations(df, columns).items()],
        "column_a string, column_b string, correlation double",
    )
