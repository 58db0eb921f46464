"""Regression metrics as aggregate expressions, so any grouping can be evaluated in one pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop, when

METRICS = ("mae", "rmse", "mape_pct", "r2")


def residual(actual: str = "price", predicted: str = "predicted_price") -> Column:
    """Return the predicted value minus the actual value."""
    return col(predicted) - col(actual)


def percent_error(actual: str = "price", predicted: str = "predicted_price") -> Column:
    """Return the signed error as a percentage of the actual value."""
    return try_divide(100 * residual(actual, predicted), col(actual))


def has_multiple_values(col_name: str) -> Column:
    """Check for multiple distinct values in a group. Testing for zero variance is unreliable due to rounding."""
    return F.min(col_name) < F.max(col_name)


def regression_metrics(
    actual: str = "price", predicted: str = "predicted_price"
) -> list[Column]:
    """Return aggregates for ``n_rows`` and the four ``METRICS``. R2 is null if the actual value is constant."""
    error = residual(actual, predicted)
    mse = avg(error * error)
    return [
        count(error).alias("n_rows"),
        avg(F.abs(error)).alias("mae"),
        sqrt(mse).alias("rmse"),
        avg(F.abs(percent_error(actual, predicted))).alias("mape_pct"),
        when(has_multiple_values(actual), 1 - try_divide(mse, var_pop(actual))).alias(
            "r2"
        ),
    ]


def price_band(price: Column, error_pct: Column | float) -> tuple[Column, Column]:
    """Return the bounds ``error_pct`` percent below and above an estimated price."""
    return price * (1 - error_pct / 100), price * (1 + error_pct / 100)
