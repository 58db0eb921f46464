"""Tests for cross-validation, learning curves, hyperparameter tuning and model selection."""

import math

import numpy as np
import pandas as pd
import pytest

from facetwise.domain import GRADES
from facetwise.models import experiments
from facetwise.plans.inputs import read_fixed_split
from facetwise.plans.trials import fold_anova
from tests import rows
from tests.comparison import to_pandas


@pytest.fixture
def stones(spark, small_dir):
    return read_fixed_split(spark, small_dir)


def test_fold_design_holds_out_each_train_row_once_and_excludes_test_rows(stones):
    design = to_pandas(experiments.build_fold_design(stones))
    train_ids = sorted(to_pandas(stones).query("side == 'train'").stone_id)
    held_out = design[design.side == "test"]
    assert sorted(held_out.stone_id) == train_ids
    assert np.ptp(held_out.fit_id.value_counts()) <= 1
    assert [sorted(group.stone_id) for _, group in design.groupby("fit_id")] == [
        train_ids
    ] * 5


def rate_card_mape(train_df: pd.DataFrame, eval_df: pd.DataFrame) -> float:
    price_per_carat = train_df.price / train_df.carat
    bin_edges = np.unique(train_df.carat.quantile(np.linspace(0, 1, 11)))[1:-1]
    rate_by_band = price_per_carat.groupby(
        np.searchsorted(bin_edges, train_df.carat)
    ).mean()
    predicted_price = (
        eval_df.carat
        * rate_by_band.reindex(np.searchsorted(bin_edges, eval_df.carat))
        .fillna(price_per_carat.mean())
        .to_numpy()
    )
    for grade in GRADES:
        predicted_price *= (
            eval_df[grade]
            .map(
                price_per_carat.groupby(train_df[grade]).mean() / price_per_carat.mean()
            )
            .fillna(1)
        )
    return 100 * (abs(predicted_price - eval_df.price) / eval_df.price).mean()
