"""Experiment tracking: log the parameters and metrics of each training run and save its model."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, when

from facetwise.domain import FEATURE_COLUMNS, MODEL_NAME, TEST, TRAIN
from facetwise.errors import CheckFailedError
from facetwise.functions.metrics import METRICS
from facetwise.functions.stones import is_valid_feature_row
from facetwise.jobs.training import MODEL_FAMILY, FittedPriceModel, fit_price_model
from facetwise.models.experiments import side
from facetwise.models.growing_trees import TreeSettings
from facetwise.models.selection import DEFAULT_GRID
from facetwise.models.stored import StoredModel
from facetwise.operators.frames import create_local_df, repartition_small_input
from facetwise.operators.splitting import split_by_id
from facetwise.sources.readers import read_parquet
from facetwise.sources.schemas import TABLE_SCHEMAS, to_ddl
from facetwise.sources.writers import OutputFolder

RUN_LOG = "run_log"
RUN_MODELS = "run_models"
# The logged parameter whose value identifies a run's result and names its model directory.
FINGERPRINT_PARAM = "fingerprint"

_LOG_COLUMNS = TABLE_SCHEMAS["training_runs"]


@dataclass(frozen=True)
class TrackedRun:
    run_id: int
    model_path: str
    log: DataFrame


def get_or_create_run_log(
    output: OutputFolder, earlier_runs_path: str | None = None
) -> DataFrame:
    """Return the run log. If it is missing, initialize it with any earlier runs, deduplicated by ``run_id``."""
    if output.has(f"{RUN_LOG}/*.parquet"):
        return output.read_table(RUN_LOG)
    if earlier_runs_path is None:
        return output.write_table(
            RUN_LOG, create_local_df(output.spark, [], to_ddl(_LOG_COLUMNS))
        )
    earlier_runs_df = read_parquet(output.spark, earlier_runs_path, _LOG_COLUMNS)
    return output.write_table(
        RUN_LOG, earlier_runs_df.select(*_LOG_COLUMNS).dropDuplicates(["run_id"])
    )


def log_run(
    output: OutputFolder,
    model_name: str,
    n_train: int,
    n_test: int,
    params: Mapping,
    metrics: Mapping,
) -> int:
    """Append a run unless its ``FINGERPRINT_PARAM`` value is already logged. Return the new or existing run ID."""
    has_same_fingerprint = exists(
        "params",
        lambda param: (param.param_name == FINGERPRINT_PARAM)
        & (param.param_text == params[FINGERPRINT_PARAM]),
    )
    existing_id, max_id = (
        get_or_create_run_log(output)
        .agg(F.min(when(has_same_fingerprint, col("run_id"))), F.max("run_id"))
        .first()
    )
    if existing_id is not None:
        return existing_id
    run_id = (max_id or 0) + 1
    param_entries = [
        (name, None if value is None else str(value)) for name, value in params.items()
    ]
    row = (
        run_id,
        model_name,
        datetime.now(UTC),
        n_train,
        n_test,
        param_entries,
        json.dumps(metrics, sort_keys=True),
    )
    create_local_df(output.spark, [row], to_ddl(_LOG_COLUMNS)).write.mode(
        "append"
    ).parquet(output.path(RUN_LOG))
    return run_id


def _compute_run_fingerprint(model_name: str, fitted: FittedPriceModel) -> str:
    """Return a hash that is stable for the same data and settings. Scores are rounded to ignore floating-point noise."""
    scores = [
        None if score is None else f"{score:.6g}"
        for score in fitted.scores.get(TEST).values()
    ]
    digest = hashlib.sha256(
        json.dumps([model_name, asdict(fitted.settings), scores]).encode()
    )
    for array in astuple(fitted.model.ensemble):
        digest.update(array.tobytes())
    return digest.hexdigest()[:32]


def track_run(
    spark: SparkSession,
    features_path: str,
    output_dir: str,
    *,
    id_column: str = "stone_id",
    earlier_runs_path: str | None = None,
    model_name: str = MODEL_NAME,
    grid: Sequence[TreeSettings] = DEFAULT_GRID,
) -> TrackedRun:
    """Train on the fixed ID-based split, save the model, verify its predictions after reloading, and log the run."""
    output = OutputFolder(spark, output_dir)
    features_df = read_parquet(spark, features_path, [id_column, *FEATURE_COLUMNS])
    valid_df = (
        repartition_small_input(features_df)
        .withColumnRenamed(id_column, "stone_id")
        .filter(is_valid_feature_row())
    )
    stones = valid_df.withColumn("side", split_by_id())
    fitted = fit_price_model(stones, grid, cross_validate=False)
    if fitted is None:
        raise CheckFailedError("training", ["there are no sound stones to train on"])

    fingerprint = _compute_run_fingerprint(model_name, fitted)
    model_path = output.path(f"{RUN_MODELS}/{fingerprint}")
    fitted.save(spark, model_path)
    reloaded = StoredModel.load(spark, model_path)
    if (
        n_changed := side(stones, TEST)
        .filter(reloaded.price() != fitted.model.price())
        .count()
    ):
        raise CheckFailedError(
            "reloading the model", [f"{n_changed} test predictions changed"]
        )

    train_scores = fitted.scores.get(TRAIN)
    test_scores = fitted.scores.get(TEST)
    params = asdict(fitted.settings) | MODEL_FAMILY | {FINGERPRINT_PARAM: fingerprint}
    metrics = {name: test_scores[name] for name in METRICS}
    get_or_create_run_log(output, earlier_runs_path)
    run_id = log_run(
        output,
        model_name,
        train_scores["n_rows"],
        test_scores["n_rows"],
        params,
        metrics,
    )
    return TrackedRun(run_id, model_path, get_or_create_run_log(output))
