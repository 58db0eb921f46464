"""Interpretation queries for the stored model, evaluated on all valid stones."""

from pyspark.sql import DataFrame, SparkSession

from facetwise.domain import INPUTS
from facetwise.interpretation import (
    contributions,
    dependence,
    errors,
    permutation,
    report,
)
from facetwise.models.base import PREDICTION_COLUMN
from facetwise.models.stored import StoredModel
from facetwise.operators.frames import repartition_small_input
from facetwise.plans.inputs import read_valid_stones


def _load_stones_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, StoredModel]:
    return read_valid_stones(spark, data_dir), StoredModel.load(spark, data_dir)


def _load_repartitioned_stones_and_model(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, StoredModel]:
    """Load the stones and model, repartitioning small inputs for analyses that score each stone many times."""
    stones, model = _load_stones_and_model(spark, data_dir)
    return repartition_small_input(stones), model


def interpretation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all analyses in this module and compare the findings with domain knowledge."""
    return report.interpretation_report(
        *_load_repartitioned_stones_and_model(spark, data_dir)
    )


def segment_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the size bands and labels with the highest prediction error."""
    return errors.segment_errors(*_load_stones_and_model(spark, data_dir))


def weak_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find two-feature segments whose prediction error is well above the overall error."""
    return errors.weak_segments(*_load_stones_and_model(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of residuals in dollars to reveal bias and heavy tails."""
    return errors.residual_histogram(*_load_stones_and_model(spark, data_dir))


def partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean predicted price while varying carat, depth and table one at a time."""
    return dependence.partial_dependence(
        *_load_repartitioned_stones_and_model(spark, data_dir)
    )


def individual_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stone's individual conditional expectation (ICE) curves for carat, depth and table."""
    return dependence.ice_curves(*_load_repartitioned_stones_and_model(spark, data_dir))


def grade_partial_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price effect of each step up a grade's scale, holding other features fixed."""
    return dependence.grade_dependence(
        *_load_repartitioned_stones_and_model(spark, data_dir)
    )


def what_if_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each size band's typical stone at every clarity."""
    return dependence.clarity_premium(*_load_stones_and_model(spark, data_dir))


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fields by the drop in model performance when each is permuted."""
    return permutation.permutation_importance(*_load_stones_and_model(spark, data_dir))


def unused_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each field's variability and importance, flagging fields that vary but have low importance."""
    return permutation.flag_low_importance_fields(
        *_load_stones_and_model(spark, data_dir)
    )


def size_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how importance is split among the size features: dimensions, carat and volume."""
    return report.size_redundancy(
        *_load_repartitioned_stones_and_model(spark, data_dir)
    )


def shapley_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each stone's predicted log price into a base value and one Shapley value per input."""
    shapley_values = contributions.contributions(
        *_load_repartitioned_stones_and_model(spark, data_dir)
    )
    return shapley_values.select(
        "stone_id",
        "base_value",
        *(f"from_{name}" for name in INPUTS),
        PREDICTION_COLUMN,
    )


def shapley_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank inputs by mean absolute Shapley value."""
    return contributions.importance(
        *_load_repartitioned_stones_and_model(spark, data_dir)
    )


def shapley_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input's Shapley contribution as a function of its value."""
    return contributions.dependence(
        *_load_repartitioned_stones_and_model(spark, data_dir)
    )


def shapley_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank input pairs by interaction strength."""
    return contributions.interaction_strengths(
        *_load_repartitioned_stones_and_model(spark, data_dir)
    )


def case_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain the predictions for the typical stone, the most expensive one and the two with the largest errors."""
    return contributions.explain_example_stones(
        *_load_stones_and_model(spark, data_dir)
    )
