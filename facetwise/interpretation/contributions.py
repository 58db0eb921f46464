"""Shapley contributions to log price: per-stone values, aggregate summaries and prediction explanations."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    lit,
    min_by,
    posexplode_outer,
    struct,
    when,
)

from facetwise.domain import GRADES, INPUTS, NUMERIC_INPUTS
from facetwise.functions.metrics import residual
from facetwise.functions.stones import as_double
from facetwise.models.base import PREDICTION_COLUMN
from facetwise.models.shapley import INPUT_PAIRS
from facetwise.models.stored import StoredModel
from facetwise.operators.binning import EdgeSearch, count_edges_below
from facetwise.operators.frames import broadcast_join_groups, rank_report
from facetwise.operators.profiling import aggregate_per_column
from facetwise.operators.quantiles import (
    MEDIAN,
    column_quantiles,
    quantile_probabilities,
)

DEPENDENCE_BINS = 20


def contributions(stones: DataFrame, model: StoredModel) -> DataFrame:
    """Add ``base_value`` and ``from_<input>`` columns, which sum to the log of ``predicted_price``."""
    contribution_cols = {
        f"from_{name}": col("_parts")[i] for i, name in enumerate(INPUTS)
    }
    return (
        stones.withColumn("_parts", model.contributions())
        .withColumns(
            {
                "base_value": lit(model.base_value()),
                **contribution_cols,
                PREDICTION_COLUMN: model.price(),
            }
        )
        .drop("_parts")
    )


def importance(stones: DataFrame, model: StoredModel) -> DataFrame:
    """Rank features by mean absolute contribution."""

    def contribution_aggs(name: str) -> dict:
        contribution = col(f"from_{name}")
        return {
            "mean_abs": avg(F.abs(contribution)),
            "min_contribution": F.min(contribution),
            "max_contribution": F.max(contribution),
        }

    report_df = aggregate_per_column(
        contributions(stones, model), INPUTS, contribution_aggs
    ).withColumnRenamed("column_name", "input_name")
    return rank_report(
        report_df.dropna(), lambda row: (-row.mean_abs, INPUTS.index(row.input_name))
    )


def interaction_strengths(stones: DataFrame, model: StoredModel) -> DataFrame:
    """Rank feature pairs by mean absolute interaction value. Main effects are included but not ranked."""
    means_df = (
        stones.select(model.interactions().alias("values"))
        .select(posexplode_outer("values").alias("pair_no", "value"))
        .groupBy("pair_no")
        .agg(avg(F.abs("value")).alias("mean_abs"))
    )
    pair_names = {(i,): (INPUTS[a], INPUTS[b]) for i, (a, b) in enumerate(INPUT_PAIRS)}
    pairs_df = broadcast_join_groups(
        means_df, ["pair_no"], pair_names, "input_a string, input_b string"
    )
    ranked_df = rank_report(
        pairs_df,
        lambda row: (
            None if row.input_a == row.input_b else (-row.mean_abs, row.pair_no)
        ),
    )
    return ranked_df.select("input_a", "input_b", "mean_abs", "place")


def dependence(
    stones: DataFrame, model: StoredModel, n_bins: int = DEPENDENCE_BINS
) -> DataFrame:
    """Aggregate each feature's contribution by quantile bin or grade rank, with the mean carat per bin."""
    quantiles = column_quantiles(stones, NUMERIC_INPUTS, quantile_probabilities(n_bins))
    edges = (
        {(): [sorted(set(quantiles[name])) for name in NUMERIC_INPUTS]}
        if quantiles
        else {}
    )
    contributions_df = stones.select(
        *model.inputs(), model.contributions().alias("parts")
    )
    with_edges_df = broadcast_join_groups(
        contributions_df,
        [],
        edges,
        ", ".join(f"{name}_edges array<double>" for name in NUMERIC_INPUTS),
    )
    searches = {
        f"{name}_bin": EdgeSearch(name, f"{name}_edges", n_bins - 1)
        for name in NUMERIC_INPUTS
    }
    grade_bins = {f"{grade}_bin": col(grade).cast("int") for grade in GRADES}
    binned_df = count_edges_below(with_edges_df, **searches).withColumns(grade_bins)
    stack_args = ", ".join(
        f"'{name}', {name}_bin, {name}, parts[{i}]" for i, name in enumerate(INPUTS)
    )
    return (
        binned_df.selectExpr(
            "carat",
            f"stack({len(INPUTS)}, {stack_args}) AS (input_name, bin_no, value, part)",
        )
        .groupBy("input_name", "bin_no")
        .agg(
            count("*").alias("n_rows"),
            avg("value").alias("mean_value"),
            avg("carat").alias("mean_carat"),
            avg("part").alias("mean_contribution"),
            F.min("part").alias("min_contribution"),
            F.max("part").alias("max_contribution"),
        )
    )


def explain_predictions(
    stones: DataFrame, model: StoredModel, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Return one row per stone and feature, with the ``multiplier`` that feature applies to ``baseline_price``."""
    struct_exprs = ", ".join(
        f"struct(-abs(parts[{i}]) AS weight, {i} AS no, '{name}' AS name, parts[{i}] AS part)"
        for i, name in enumerate(INPUTS)
    )
    contribution = col("entry.part")
    return (
        stones.select(*passthrough_cols, model.contributions().alias("parts"))
        .selectExpr(
            *passthrough_cols,
            f"posexplode(sort_array(array({struct_exprs}))) AS (position, entry)",
        )
        .select(
            *passthrough_cols,
            col("entry.name").alias("input_name"),
            (col("position") + 1).alias("place"),
            exp(contribution).alias("multiplier"),
            when(contribution > 0, "increases price")
            .otherwise("decreases price")
            .alias("effect"),
            lit(math.exp(model.base_value())).alias("baseline_price"),
        )
    )


def explain_example_stones(stones: DataFrame, model: StoredModel) -> DataFrame:
    """Explain four stones: closest to the median carat, most expensive, most underestimated and most overestimated."""
    [median] = column_quantiles(stones, ["carat"], [MEDIAN]).get("carat", [0.0])
    sort_keys = {
        "typical": F.abs(as_double("carat") - median),
        "dearest": -col("price"),
        "underestimated": residual(),
        "overestimated": -residual(),
    }
    output_cols = ["stone_id", "price", PREDICTION_COLUMN]

    def select_example(case: str) -> dict:
        return {
            "stone": min_by(
                struct(*output_cols, *INPUTS), struct(sort_keys[case], "stone_id")
            )
        }

    examples_df = (
        aggregate_per_column(
            stones.withColumn(PREDICTION_COLUMN, model.price()),
            sort_keys,
            select_example,
        )
        .filter("stone IS NOT NULL")
        .select(col("column_name").alias("case_name"), "stone.*")
    )
    return explain_predictions(examples_df, model, ["case_name", *output_cols]).select(
        "case_name", "input_name", *output_cols, "baseline_price", "multiplier", "place"
    )
