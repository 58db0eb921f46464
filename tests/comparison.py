"""Helpers for running the SQL statements in DuckDB and comparing their results with Spark's."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from facetwise.domain import INPUTS, NUMERIC_INPUTS
from facetwise.plans.sql import load_sql


def run_sql(name: str, data_dir) -> pa.Table:
    return run_statement(load_sql(name), data_dir)


def run_statement(sql: str, data_dir) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql).arrow())


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-8, abs_tol=1e-9)
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            map(_values_match, actual, expected)
        )
    return type(actual) is type(expected) and actual == expected


def _sorted_rows(table: pa.Table) -> list[list]:
    """Return rows sorted by their non-float, non-nested columns, which include the key of every result."""
    sort_key_mask = [
        not (pa.types.is_floating(dtype) or pa.types.is_nested(dtype))
        for dtype in table.schema.types
    ]
    rows = [list(row.values()) for row in table.to_pylist()]
    return sorted(
        rows,
        key=lambda row: [
            str(value) for value, is_sort_key in zip(row, sort_key_mask) if is_sort_key
        ],
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    mismatches = [
        pair
        for pair in zip(_sorted_rows(actual), _sorted_rows(expected))
        if not _values_match(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first (actual, expected): {mismatches[0]}"


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def compute_metrics(predictions: pd.DataFrame) -> dict[str, float]:
    error = predictions.predicted_price - predictions.price
    return {
        "n_rows": len(predictions),
        "mae": error.abs().mean(),
        "rmse": math.sqrt((error**2).mean()),
        "mape_pct": 100 * (error.abs() / predictions.price).mean(),
        "r2": 1 - (error**2).mean() / predictions.price.var(ddof=0),
    }


def standardize_features(stones: pd.DataFrame) -> np.ndarray:
    features = stones[list(INPUTS)].astype(float)
    train = features[stones.side == "train"]
    for name in NUMERIC_INPUTS:
        scale = train[name].std(ddof=0) if train[name].nunique() > 1 else 1
        features[name] = (features[name] - train[name].mean()) / scale
    return features.to_numpy()
