"""The serving model: a tree ensemble on log price, plus imputation values for missing features.

A model is stored as a folder with the tables ``model_inputs`` and ``model_nodes``. Training writes
this layout, and all prediction and explanation code reads it.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from facetwise.domain import INPUTS
from facetwise.functions.stones import model_inputs
from facetwise.functions.vectorized import apply_rows
from facetwise.models import shapley
from facetwise.models.base import PREDICTION_COLUMN
from facetwise.models.trees import BitmaskScorer, TreeEnsemble
from facetwise.session import run_concurrently
from facetwise.sources.readers import read_table
from facetwise.sources.schemas import TABLE_SCHEMAS, to_ddl
from facetwise.sources.versions import current_version
from facetwise.sources.writers import OutputFolder

# Every task gets a copy of the model, so its size is checked when it is saved and loaded.
MAX_NODES = 1_000_000


def impute_inputs(fill_values: Mapping[str, float]) -> list[Column]:
    """Return the seven input columns with nulls replaced by their fill values."""
    return [
        coalesce(column, lit(fill_values[name])).alias(name)
        for name, column in model_inputs().items()
    ]


def _validate_node_count(n_nodes: int, folder: str) -> None:
    if not 0 < n_nodes <= MAX_NODES:
        raise ValueError(f"the model in {folder} must have from 1 to {MAX_NODES} nodes")


@dataclass(frozen=True)
class StoredModel:
    """A persisted model whose methods build expressions over feature columns: typed measurements, volume and grade labels."""

    ensemble: TreeEnsemble
    fill_values: Mapping[str, float]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "StoredModel":
        folder = current_version(spark, folder)

        def collect_table(name: str, sort_key: str) -> pa.Table:
            return (
                read_table(spark, folder, name)
                .coalesce(1)
                .limit(MAX_NODES + 1)
                .toArrow()
                .sort_by(sort_key)
            )

        inputs, nodes = run_concurrently(
            spark,
            lambda: collect_table("model_inputs", "input_no"),
            lambda: collect_table("model_nodes", "node_id"),
        )
        if inputs["input_name"].to_pylist() != list(INPUTS):
            raise ValueError(
                f"the model in {folder} does not take the inputs {', '.join(INPUTS)}"
            )
        _validate_node_count(len(nodes), folder)
        return cls(
            _build_ensemble(nodes, folder),
            dict(zip(INPUTS, inputs["fill_value"].to_pylist())),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        trees = self.ensemble
        _validate_node_count(len(trees.root), folder)
        tables = {
            "model_inputs": [
                np.arange(len(INPUTS)),
                list(INPUTS),
                [float(self.fill_values[name]) for name in INPUTS],
            ],
            "model_nodes": [
                np.arange(len(trees.root)),
                trees.root,
                trees.is_leaf,
                trees.input_no,
                trees.threshold,
                trees.left,
                trees.right,
                trees.value,
                trees.n_rows,
            ],
        }
        for name, columns in tables.items():
            df = spark.createDataFrame(
                pa.table(columns, names=list(TABLE_SCHEMAS[name])),
                to_ddl(TABLE_SCHEMAS[name]),
            )
            OutputFolder(spark, folder).write_table(f"{name}.parquet", df.coalesce(1))

    def inputs(self) -> list[Column]:
        return impute_inputs(
            {name: float(value) for name, value in self.fill_values.items()}
        )

    def price(self) -> Column:
        return apply_rows(BitmaskScorer(self.ensemble).prices, self.inputs())

    def add_price(self, features_df: DataFrame) -> DataFrame:
        return features_df.withColumn(PREDICTION_COLUMN, self.price())

    def prices_along(self, input_name: str, grid: Sequence[float]) -> Column:
        """Return an array column of predicted prices, varying one feature over ``grid`` with the others held fixed."""
        scorer = BitmaskScorer(self.ensemble)
        input_index = INPUTS.index(input_name)
        grid_values = np.array(grid, float)
        return apply_rows(
            lambda features: scorer.sweep(features, input_index, grid_values),
            self.inputs(),
            "array<double>",
        )

    def base_value(self) -> float:
        """Return the baseline log price that the Shapley values are added to."""
        return shapley.base_value(self.ensemble.leaves())

    def contributions(self) -> Column:
        """Return an array column of each feature's Shapley value, in log dollars."""
        explainer = shapley.Attribution(
            self.ensemble.leaves(), shapley.contribution_weights, len(INPUTS)
        )
        return apply_rows(explainer, self.inputs(), "array<double>")

    def interactions(self) -> Column:
        """Return an array column of Shapley interaction values, in the order of ``shapley.INPUT_PAIRS``."""
        explainer = shapley.Attribution(
            self.ensemble.leaves(),
            shapley.interaction_weights,
            len(shapley.INPUT_PAIRS),
        )
        return apply_rows(explainer, self.inputs(), "array<double>")


def _build_ensemble(nodes: pa.Table, folder: str) -> TreeEnsemble:
    """Validate that the nodes form trees and remap their ids, which may have gaps, to array indices."""
    columns = {name: nodes[name].to_numpy() for name in TABLE_SCHEMAS["model_nodes"]}
    node_ids = columns["node_id"]
    is_internal = ~columns["is_leaf"]
    # In a forest every node is either a root or the child of exactly one other node.
    referenced_ids = np.concatenate(
        [
            np.unique(columns["root_id"]),
            columns["left_id"][is_internal],
            columns["right_id"][is_internal],
        ]
    )
    if not np.array_equal(np.sort(referenced_ids), node_ids):
        raise ValueError(f"the nodes of the model in {folder} do not form trees")
    left, right = (
        np.searchsorted(
            node_ids, np.where(is_internal, columns[child_column], node_ids)
        )
        for child_column in ("left_id", "right_id")
    )
    return TreeEnsemble(
        np.searchsorted(node_ids, columns["root_id"]),
        columns["input_no"],
        columns["threshold"],
        left,
        right,
        columns["leaf_value"],
        columns["n_rows"],
    )
