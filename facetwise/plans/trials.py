"""Queries that evaluate externally trained candidate models from their logged estimates and metrics."""

from pyspark.sql import DataFrame, SparkSession

from facetwise.domain import TEST, TRAIN
from facetwise.jobs.reports import diagnose_trials
from facetwise.operators import run_log, trials
from facetwise.operators.frames import repartition_small_input
from facetwise.plans.inputs import read_priced_estimates
from facetwise.sources.readers import read_table, table_path
from facetwise.sources.storage import scratch_folder


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and R2 for every candidate model, per study and phase."""
    return trials.phase_scores(read_priced_estimates(spark, data_dir))


def score_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each candidate model's train, cross-validation and test scores per metric."""
    return trials.score_comparison(
        read_priced_estimates(spark, data_dir, TRAIN, trials.CV, TEST)
    )


def candidate_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each study's candidates by test R2, flagging overfitted and underperforming models."""
    r2 = trials.r2_by_phase(
        read_priced_estimates(spark, data_dir, TRAIN, TEST), [TRAIN, TEST]
    )
    return trials.screen(r2, ["study_id"])


def fold_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-fold scores with their mean and spread."""
    return trials.summarize_folds(
        trials.fold_scores(read_priced_estimates(spark, data_dir, trials.CV)),
        trials.MODEL,
    )


def fold_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether cross-validated R2 differs significantly between the models of each study."""
    return trials.compare_means(
        trials.fold_scores(read_priced_estimates(spark, data_dir, trials.CV)),
        ["study_id"],
    )


def fit_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each candidate model as underfitted, overfitted or good, and flag whether it is usable."""
    paths = (
        table_path(data_dir, name) for name in ("trial_estimates", "stone_features")
    )
    return diagnose_trials(spark, *paths, scratch_folder(spark, "diagnoses")).drop(
        "reasons", "actions"
    )


def model_evaluation_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each candidate model's errors and estimates change from train to test."""
    return trials.degradation(read_priced_estimates(spark, data_dir, TRAIN, TEST))


def latest_model_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest test error, which determines its price band."""
    return run_log.get_latest_errors(read_table(spark, data_dir, "training_runs"))


def run_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three logged runs per model, with their hyperparameters."""
    return run_log.build_leaderboard(
        repartition_small_input(read_table(spark, data_dir, "training_runs"))
    )
