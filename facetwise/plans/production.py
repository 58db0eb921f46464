"""Queries that train the production price model and score catalogs and uploads with a stored model."""

import functools
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from facetwise.domain import FIELDS, GRADES
from facetwise.errors import CheckFailedError, QualityWarning
from facetwise.interpretation.errors import monthly_errors
from facetwise.jobs import features, scoring, service, tracking, training, uploads
from facetwise.jobs.stages import run_stages
from facetwise.models import pricing
from facetwise.models.base import PREDICTION_COLUMN
from facetwise.models.ensembles import BoostedTrees
from facetwise.models.growing_trees import TreeSettings
from facetwise.models.selection import LIGHT_GRID, kinds
from facetwise.models.stored import StoredModel
from facetwise.operators.binning import histograms
from facetwise.operators.frames import create_local_df, repartition_small_input
from facetwise.operators.uploads import validate_strict, infer_column_types
from facetwise.plans.inputs import create_output_folder, read_raw_catalog
from facetwise.session import run_concurrently
from facetwise.sources.readers import read_table, table_path
from facetwise.sources.storage import exists, materialize, scratch_folder


def train_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the data, then tune, validate and save the price model. Return each stone's split and prediction."""
    features_path = table_path(data_dir, "stone_features")
    output_dir = scratch_folder(spark, "training")
    return training.train_model(
        spark, features_path, output_dir, grid=LIGHT_GRID, on_failure="warn"
    ).predictions


def track_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save, reload and log a new model, and return the updated run log."""
    run = tracking.track_run(
        spark,
        table_path(data_dir, "stone_features"),
        scratch_folder(spark, "tracking"),
        earlier_runs_path=table_path(data_dir, "training_runs"),
        grid=[],
    )
    is_new = (col("run_id") == run.run_id).alias("is_new")
    return run.log.select(
        "run_id", "model_name", "n_train_rows", "n_test_rows", "metrics_json", is_new
    )


def raw_to_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on the catalog and score every row. Warn and return an empty DataFrame if a check aborts the run."""
    output = create_output_folder(spark, "raw-to-prices")
    try:
        run_stages(
            spark, table_path(data_dir, "stones_raw"), output.root, grid=LIGHT_GRID
        )
    except CheckFailedError as error:
        warnings.warn(str(error), QualityWarning, stacklevel=2)
        return create_local_df(
            spark,
            [],
            f"row_id bigint, in_feature_table boolean, {PREDICTION_COLUMN} double",
        )
    feature_row_ids = output.read_table(features.FEATURES).select(
        "row_id", lit(True).alias("kept")
    )
    predictions = output.read_table(scoring.PREDICTIONS).join(
        feature_row_ids, "row_id", "left"
    )
    return predictions.select(
        "row_id", col("kept").isNotNull().alias("in_feature_table"), PREDICTION_COLUMN
    )


def score_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the stored model's predicted price to every catalog row, leaving the original columns unchanged."""
    return scoring.score_catalog(
        spark,
        table_path(data_dir, "stones_raw"),
        data_dir,
        scratch_folder(spark, "scoring"),
    )


def serve_any_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload linear, hedonic, rate card and forest models, then score every catalog row with each."""
    output = create_output_folder(spark, "serving")
    features_path = table_path(data_dir, "stone_features")
    model_kinds = {
        "linear": "linear",
        "log_linear": "log_linear_model",
        "rate_card": "rate_card",
        "forest": "forest",
    }
    fit = functools.partial(service.tune_model, spark, features_path, grid={})
    run_concurrently(
        spark,
        *(
            functools.partial(fit, output.path(name), kinds()[kind])
            for name, kind in model_kinds.items()
        ),
    )
    model_dirs = {name: output.path(f"{name}/{service.MODEL}") for name in model_kinds}
    if not exists(spark, model_dirs["linear"]):
        return create_local_df(
            spark,
            [],
            "row_id bigint, "
            + ", ".join(f"{name}_price double" for name in model_kinds),
        )
    return scoring.score_side_by_side(
        spark, table_path(data_dir, "stones_raw"), model_dirs, output.root
    )


def tune_any_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid search the ridge penalty, size band count and L2 leaf penalty, and return the cross-validated errors."""
    output = create_output_folder(spark, "tuning")
    features_path = table_path(data_dir, "stone_features")
    searches = {
        "ridge": (kinds()["ridge"], {"ridge": [1, 100, 10_000]}),
        "rate_card": (kinds()["rate_card"], {"bands": [5, 10, 20]}),
        "hist_boosting": (
            BoostedTrees(TreeSettings(trees=300, max_depth=10, learning_rate=0.05)),
            {"l2": [0, 1]},
        ),
    }
    tune = functools.partial(service.tune_model, spark, features_path)
    jobs = (
        functools.partial(tune, output.path(name), *search)
        for name, search in searches.items()
    )
    rows = [
        (name, *map(int, trial.settings.values()), *trial.report().values())
        for name, trials in zip(searches, run_concurrently(spark, *jobs), strict=True)
        for trial in trials
    ]
    scores_schema = "fold_mapes array<double>, cv_mape_pct double, best boolean, test_mape_pct double"
    return create_local_df(
        spark, rows, f"model_name string, setting int, {scores_schema}"
    )


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest listings with the production model, a rate card and a challenger; flag if the challenger won."""
    catalog_path = table_path(data_dir, "stones_raw")
    return service.retrain_and_promote(
        spark, catalog_path, data_dir, scratch_folder(spark, "model")
    )


def calibrated_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test stone's price band, calibrated on the stored model's training errors in its segment."""
    features_path = table_path(data_dir, "stone_features")
    return service.calibrate_bands(
        spark, features_path, data_dir, scratch_folder(spark, "bands")
    )


def prediction_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the stored model's catalog predictions, as a sanity check for a scoring run."""
    scored_catalog = pricing.price_catalog(
        read_raw_catalog(spark, data_dir).select(*FIELDS),
        StoredModel.load(spark, data_dir),
    )
    predictions = materialize(scored_catalog.select(PREDICTION_COLUMN), "prices")
    return histograms(predictions, [PREDICTION_COLUMN], scoring.HISTOGRAM_BINS).drop(
        "column_name"
    )


def mispriced_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most overpriced and ten most underpriced stones per source."""
    return pricing.mispriced_listings(
        read_raw_catalog(spark, data_dir), StoredModel.load(spark, data_dir)
    )


def monthly_model_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored model's monthly errors and flag price drift relative to the first month."""
    return monthly_errors(
        read_raw_catalog(spark, data_dir), StoredModel.load(spark, data_dir)
    )


def _read_upload_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "uploads"), repartition_small_input(
        read_table(spark, data_dir, "upload_lines")
    )


def _score_upload_lines(
    spark: SparkSession, data_dir: str, tolerant: bool
) -> DataFrame:
    paths = (table_path(data_dir, name) for name in ("uploads", "upload_lines"))
    return uploads.score_uploads(
        spark, *paths, data_dir, scratch_folder(spark, "uploads"), tolerant=tolerant
    )


def upload_admission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file for scoring and report any rejection reason."""
    return validate_strict(*_read_upload_tables(spark, data_dir)).select(
        "upload_id", "verdict", "culprits", "n_lines"
    )


def upload_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every readable upload and flag mixed-type columns."""
    return infer_column_types(*_read_upload_tables(spark, data_dir))


def score_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a price for every line of the accepted uploads."""
    return _score_upload_lines(spark, data_dir, tolerant=False).select(
        "upload_id", "line_no", "line_text", PREDICTION_COLUMN
    )


def score_uploads_tolerant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploads like ``score_uploads``, but ignore case and surrounding whitespace, and flag small stones."""
    scored_lines = _score_upload_lines(spark, data_dir, tolerant=True)
    return scored_lines.select(
        "upload_id", "line_no", *GRADES, "small_stone", PREDICTION_COLUMN
    )
