"""Test exact quantiles, running totals and binning against sort-based reference results."""

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, spark_partition_id

from facetwise.operators import ordering
from facetwise.operators.binning import histograms, with_quantile_bin
from facetwise.operators.frames import create_local_df
from facetwise.operators.joins import has_hot_key
from facetwise.operators.quantiles import (
    quantile_probabilities,
    grouped_quantiles,
    quantiles,
    count_values,
)
from facetwise.session import get_parallelism
from tests.settings import spark_setting

QUANTILE_LEVELS = quantile_probabilities(12, ends=True)


@pytest.fixture(scope="module")
def samples():
    rng = np.random.default_rng(1)
    return {
        "wide": rng.normal(0, 1, 3000) * 10.0 ** rng.integers(-300, 300, 3000),
        "narrow": 1e6 + rng.uniform(0, 1e-3, 3000),
        "clustered": np.append(1 + rng.uniform(0, 1e-13, 2000), 1.0005),
        "mostly_equal": np.append(np.full(2000, 0.7), rng.normal(0, 1, 1000)),
        "zeros": np.array([0.0, -0.0, 5e-324, -5e-324]),
        "single": np.array([3.5]),
    }


@pytest.fixture(scope="module")
def values(spark, samples):
    rows = [
        (name, value)
        for name, sample in samples.items()
        for value in [*sample.tolist(), None]
    ]
    return create_local_df(spark, rows, "name string, value double").repartition(5)


def assert_quantiles(actual: dict, samples: dict):
    assert actual.keys() == samples.keys()
    for name, data in samples.items():
        assert actual[name] == pytest.approx(
            np.quantile(data, np.array(QUANTILE_LEVELS, float)), rel=1e-11, abs=1e-320
        )


def test_quantiles_match_numpy(values, samples):
    assert_quantiles(
        {
            name: qs
            for (name,), qs in quantiles(
                values, "value", QUANTILE_LEVELS, ["name"]
            ).items()
        },
        samples,
    )


def test_grouped_quantiles_match_numpy(values, samples):
    assert_quantiles(
        dict(
            grouped_quantiles(
                count_values(values, ["name"]), ["name"], QUANTILE_LEVELS
            ).collect()
        ),
        samples,
    )


def test_order_statistics_are_exact_over_many_refinement_passes(
    values, samples, monkeypatch
):
    monkeypatch.setattr(ordering, "SUB_SLABS_PER_PASS", 1)
    positions_by_group = {
        (name,): range(0, len(sample), 271) for name, sample in samples.items()
    }
    actual = ordering.OrderStatistics(values, "value", ["name"]).at(positions_by_group)
    for (name,), positions in positions_by_group.items():
        assert actual[(name,)] == {
            position: np.sort(samples[name])[position] for position in positions
        }


def test_order_statistics_preserve_bigint_precision(spark):
    df = spark.range(2**62, 2**62 + 5000)
    assert ordering.OrderStatistics(df, "id").at({(): [1, 3333]}) == {
        (): {1: 2**62 + 1, 3333: 2**62 + 3333}
    }


@pytest.mark.parametrize("levels", [1, ordering.DOUBLE_LEVELS])
def test_running_totals(values, levels):
    totals = ordering.running_totals(
        count_values(values, ["name"]), ["name"], ["n"], levels
    )
    for _, group in (
        pd.DataFrame(totals.toArrow().to_pydict()).sort_values("value").groupby("name")
    ):
        assert group.n_through.tolist() == group.n.cumsum().tolist()
        assert set(group.n_total) == {group.n.sum()}


def test_only_skewed_groups_are_split_across_partitions(spark):
    counts = spark.range(9000).selectExpr(
        "if(id % 3 = 0, null, id % 200) AS name", "id + 1.0D AS value", "2 AS n"
    )
    with spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        totals = ordering.running_totals(
            counts, ["name"], ["n"], hot=has_hot_key(counts, ["name"])
        )
        actual = (
            totals.withColumn("task", spark_partition_id())
            .toArrow()
            .to_pandas()
            .sort_values("value")
        )
    for _, group in actual.groupby("name", dropna=False):
        assert group.n_through.tolist() == group.n.cumsum().tolist() and set(
            group.n_total
        ) == {group.n.sum()}
    assert actual[actual.name.isna()].task.value_counts().max() < 750
    assert (actual.groupby("name").task.nunique() > 1).sum() <= get_parallelism(spark)


def test_running_totals_distribute_near_constant_doubles_across_partitions(spark):
    counts = spark.range(4000).selectExpr(
        "1 AS model", "5000 + id * 1e-7 AS value", "1 AS n"
    )
    with spark_setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        totals = ordering.running_totals(
            counts, ["model"], ["n"], ordering.DOUBLE_LEVELS
        )
        actual = (
            totals.withColumn("task", spark_partition_id())
            .toArrow()
            .to_pandas()
            .sort_values("value")
        )
    assert actual.n_through.tolist() == list(range(1, 4001))
    assert actual.task.value_counts().max() < 1000


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(st.integers(0, 9).map(float), min_size=1, max_size=40))
def test_values_fall_within_quantile_bin_edges(spark, numbers):
    binned = with_quantile_bin(
        create_local_df(spark, [(number,) for number in numbers], "v double"), "v", 4
    ).collect()
    edges = np.unique(np.quantile(numbers, np.linspace(0, 1, 5)))
    assert sorted(row.v for row in binned) == sorted(numbers)
    for row in binned:
        assert row.bin_no == max(np.searchsorted(edges, row.v), 1)
        assert row.low_edge < row.v <= row.high_edge or row.v == row.low_edge == min(
            numbers
        )


def test_constant_column_histogram_is_centred_on_its_value(spark):
    bins = (
        histograms(spark.range(7).select(lit(2.0).alias("v")), ["v"], 4)
        .orderBy("bin_no")
        .collect()
    )
    assert [(row.low_edge, row.n_rows) for row in bins] == [
        (1.5, 0),
        (1.75, 0),
        (2.0, 7),
        (2.25, 0),
    ]
