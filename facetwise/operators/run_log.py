"""Queries over the training run log, whose metrics files may be corrupt."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from facetwise.domain import DEFAULT_ERROR_PCT
from facetwise.functions.values import extract_json_number
from facetwise.operators.frames import with_columns_no_pushdown, top_n_per_group
from facetwise.operators.joins import as_of_join, lookup_join, materialize_lookup


def get_latest_errors(
    runs_df: DataFrame, default: float = DEFAULT_ERROR_PCT
) -> DataFrame:
    """Return the test error of each model's latest finished run, or ``default`` if missing or invalid.

    Never falls back to an older run, whose error belongs to a model that is no longer in service.
    """
    finished_run = when(
        col("finished_at").isNotNull(), struct("finished_at", "run_id", "metrics_json")
    )
    latest_df = runs_df.groupBy("model_name").agg(F.max(finished_run).alias("run"))
    return with_columns_no_pushdown(
        latest_df, {"error": extract_json_number(col("run.metrics_json"), "mape_pct")}
    ).select(
        "model_name",
        "run.run_id",
        coalesce("error", lit(default)).alias("mape_pct"),
        col("error").isNull().alias("is_default"),
    )


def with_error_as_of(
    df: DataFrame, time_col: str, runs_df: DataFrame, model_name: str
) -> DataFrame:
    """Add the ``run_id`` and ``mape_pct`` of the model's latest finished run as of each row's ``time_col``.

    Both are null if there is no such run. ``mape_pct`` is also null if the metric is missing or invalid.
    """
    run = struct(
        "run_id", extract_json_number(col("metrics_json"), "mape_pct").alias("mape_pct")
    )
    finished_df = runs_df.filter(
        (col("model_name") == model_name) & col("finished_at").isNotNull()
    )
    history_df = finished_df.select(
        "model_name",
        col("finished_at").cast("timestamp").alias(time_col),
        run.alias("run"),
    )
    timestamps_df = df.select(lit(model_name).alias("model_name"), time_col).dropna()
    latest_df = as_of_join(
        timestamps_df, history_df, "model_name", time_col, "run"
    ).select(time_col, "run.*")
    return lookup_join(df, materialize_lookup(latest_df), [time_col], "left")


def build_leaderboard(runs_df: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each model's ``top_n`` finished runs with the lowest test error, and their hyperparameters."""
    named_params = F.filter("params", lambda param: param.param_name.isNotNull())
    settings = transform(
        named_params,
        lambda param: concat_ws("", param.param_name, lit("="), param.param_text),
    )
    finished_df = runs_df.filter("finished_at IS NOT NULL")
    scored_df = (
        with_columns_no_pushdown(
            finished_df,
            {"mape_pct": extract_json_number(col("metrics_json"), "mape_pct")},
        )
        .filter("mape_pct IS NOT NULL")
        .withColumn("settings", coalesce(sort_array(settings), array()))
        .select("model_name", "run_id", "finished_at", "mape_pct", "settings")
        .distinct()
    )
    top_runs_df = top_n_per_group(
        scored_df,
        ["model_name"],
        top_n,
        "mape_pct",
        desc("finished_at"),
        desc("run_id"),
    )
    return top_runs_df.select("model_name", "place", "run_id", "mape_pct", "settings")
