"""Tests for random splits: exact sizes, randomness and determinism across row order and partitioning."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, lit

from facetwise.errors import QualityWarning
from facetwise.operators import splitting
from tests.comparison import assert_same_rows, to_pandas

N_ROWS = 3003


@pytest.fixture
def items(spark):
    return spark.range(N_ROWS).withColumn(
        "stratum", expr("string(if(id % 3 = 0, 0, id % 23))")
    )


def test_stratified_split_is_exact_overall_and_in_each_stratum(items):
    split_df = to_pandas(splitting.stratified_split(items, "id", "stratum"))
    assert sorted(split_df.id) == list(range(N_ROWS))
    assert split_df.stratified.all()
    assert (split_df.side == "test").sum() == math.ceil(N_ROWS / 5)
    for _, group in split_df.groupby("stratum"):
        assert abs((group.side == "test").sum() - len(group) / 5) < 1
    assert abs(np.corrcoef(split_df.id, split_df.side == "test")[0, 1]) < 0.06


def test_singleton_stratum_falls_back_to_unstratified_split(spark, items):
    singleton_df = spark.range(N_ROWS, N_ROWS + 1).withColumn("stratum", lit("lone"))
    with pytest.warns(QualityWarning, match="lone"):
        split_df = to_pandas(
            splitting.stratified_split(items.union(singleton_df), "id", "stratum")
        )
    assert not split_df.stratified.any()
    assert (split_df.side == "test").sum() == math.ceil((N_ROWS + 1) / 5)


@pytest.mark.parametrize(
    "draw",
    [
        lambda df, seed: splitting.stratified_split(df, "id", "stratum", seed=seed),
        lambda df, seed: splitting.assign_folds(df, "id", [5], seed),
        lambda df, seed: splitting.seeded_sample(df, "id", 50, seed),
    ],
)
def test_result_depends_on_seed_not_row_order_or_partitioning(items, draw):
    baseline = draw(items, 42).toArrow()
    assert_same_rows(draw(items.orderBy(desc("id")).repartition(7), 42), baseline)
    with pytest.raises(AssertionError):
        assert_same_rows(draw(items, 43), baseline)


@pytest.mark.parametrize("n", [1, 4, N_ROWS])
def test_fold_sizes_differ_by_at_most_one_row(spark, n):
    folds = to_pandas(splitting.assign_folds(spark.range(n), "id", [3, 5, 10]))
    assert sorted(folds.id) == list(range(n))
    for k in (3, 5, 10):
        sizes = np.bincount(folds[f"fold_of_{k}"] - 1, minlength=k)
        assert len(sizes) == k
        assert np.ptp(sizes) <= 1


def test_repeated_splits_are_independent(items):
    splits = to_pandas(splitting.shuffle_splits(items, "id", 10))
    test_id_sets = [
        set(group.id[group.side == "test"]) for _, group in splits.groupby("repeat_no")
    ]
    assert len(splits) == 10 * N_ROWS
    assert [len(test_ids) for test_ids in test_id_sets] == [math.ceil(N_ROWS / 5)] * 10
    assert all(
        0.13 < len(test_id_sets[0] & other_ids) / len(other_ids) < 0.27
        for other_ids in test_id_sets[1:]
    )


def test_sample_preserves_rows_and_returns_all_when_size_exceeds_row_count(items):
    sample = splitting.seeded_sample(items, "id", 500)
    assert sample.distinct().count() == sample.count() == 500
    assert sample.exceptAll(items).isEmpty()
    assert_same_rows(splitting.seeded_sample(items, "id", N_ROWS + 1), items)
