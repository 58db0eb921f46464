"""Base classes and shared helpers for price regressors.

Regressors are Spark ML estimators over *input rows*: ``stone_id``, the seven features (with
ordinal-encoded grades) and ``price``. Models add ``predicted_price``, in dollars. Hyperparameters are
Spark ``Params``, and both regressors and models can be saved and loaded, standalone or in a ``Pipeline``.

If the rows have a ``fit_id`` column, one model is trained per id in shared passes over the data,
and each row is scored by the model for its id. As a result, a learning curve with a hundred fits
takes about as many Spark jobs as a single fit.
"""

import copy
import importlib
import json
from abc import abstractmethod
from collections.abc import Callable, Mapping
from typing import Any, ClassVar, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from facetwise.functions.metrics import regression_metrics
from facetwise.functions.stones import model_inputs
from facetwise.operators.frames import alias_columns
from facetwise.sources.storage import read_text, write_text

FIT_ID_COLUMN = "fit_id"
# The id of the model that is fitted on all training rows.
FULL_FIT_ID = 0
PREDICTION_COLUMN = "predicted_price"
# The file in a saved model's folder that holds its fitted state.
MODEL_STATE_FILE = "learned.json"


def to_input_rows(features_df: DataFrame) -> DataFrame:
    """Convert valid feature rows with a ``side`` column to input rows."""
    return features_df.select(
        "stone_id", "side", *alias_columns(model_inputs()), "price"
    )


def with_fit_id(df: DataFrame) -> DataFrame:
    return (
        df
        if FIT_ID_COLUMN in df.columns
        else df.withColumn(FIT_ID_COLUMN, lit(FULL_FIT_ID))
    )


def tunable_param(
    name: str, doc: str, type_converter: Callable = TypeConverters.toInt
) -> Param:
    """Declare a hyperparameter. None bypasses type conversion, so it can be used in a parameter grid where meaningful."""
    return Param(
        Params._dummy(),
        name,
        doc,
        lambda value: None if value is None else type_converter(value),
    )


class PriceModel(Model, MLWritable, MLReadable):
    """A model with fitted state for each ``fit_id``. Rows whose id had no training data are dropped on transform."""

    # Whether prediction avoids a shuffle and therefore preserves row order.
    keeps_order: ClassVar[bool] = True

    def __init__(self, fits: Mapping[int, Any]):
        super().__init__()
        self.fits = fits

    @abstractmethod
    def _price(self, df: DataFrame) -> DataFrame:
        """Add ``predicted_price`` to rows that have a ``fit_id``."""

    @staticmethod
    def _stored(state: Any, folder: str) -> Any:
        """Return one fit's state in JSON-serializable form, writing any tables it has to ``folder``."""
        return state

    @staticmethod
    def _restored(serialized: Any, spark: SparkSession, folder: str) -> Any:
        return serialized

    def describe(self) -> dict:
        """Return the full fit's learned parameters, for interpretable models."""
        return {}

    def full_fit(self) -> Self:
        """Return a copy of the model without its cross-validation fits."""
        model = copy.copy(self)
        model.fits = {
            fit_id: state
            for fit_id, state in self.fits.items()
            if fit_id == FULL_FIT_ID
        }
        return model

    def write(self) -> DefaultParamsWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictions_df = self._price(with_fit_id(dataset))
        return (
            predictions_df
            if FIT_ID_COLUMN in dataset.columns
            else predictions_df.drop(FIT_ID_COLUMN)
        )


class _ModelWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        model = self.instance
        fits = {
            str(fit_id): model._stored(state, f"{path}/fit-{fit_id}")
            for fit_id, state in model.fits.items()
        }
        write_text(self.sparkSession, f"{path}/{MODEL_STATE_FILE}", json.dumps(fits))


class _ModelReader(MLReader):
    def load(self, path: str) -> PriceModel:
        spark = self.sparkSession
        module_name, _, class_name = DefaultParamsReader.loadMetadata(path, spark)[
            "class"
        ].rpartition(".")
        model_class = getattr(importlib.import_module(module_name), class_name)
        fits = json.loads(read_text(spark, f"{path}/{MODEL_STATE_FILE}"))
        return model_class(
            {
                int(fit_id): model_class._restored(
                    serialized, spark, f"{path}/fit-{fit_id}"
                )
                for fit_id, serialized in fits.items()
            }
        )


class PriceRegressor(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **settings):
        super().__init__()
        self._set(**settings)

    @property
    def tunables(self) -> dict[str, Param]:
        return {param.name: param for param in self.params}

    @property
    def settings(self) -> dict[str, Any]:
        return {param.name: value for param, value in self.extractParamMap().items()}

    @abstractmethod
    def _learn(self, train_df: DataFrame) -> PriceModel:
        """Fit one model for each ``fit_id`` in the training data."""

    def _fit(self, dataset: DataFrame) -> PriceModel:
        return self._learn(with_fit_id(dataset))


class PriceEvaluator(Evaluator, DefaultParamsReadable, DefaultParamsWritable):
    """Evaluator of dollar prices for Spark ML tuning, since the built-in evaluator does not support MAPE."""

    metric = tunable_param(
        "metric", "mae, rmse, mape_pct or r2", TypeConverters.toString
    )

    def __init__(self, metric: str = "mape_pct"):
        super().__init__()
        self._set(metric=metric)

    def _evaluate(self, dataset: DataFrame) -> float:
        return dataset.agg(*regression_metrics()).first()[
            self.getOrDefault(self.metric)
        ]

    def isLargerBetter(self) -> bool:
        return self.getOrDefault(self.metric) == "r2"
