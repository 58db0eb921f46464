"""Tests for model-agnostic persistence, serving, tuning and replacement."""

import math

import numpy as np
import pandas as pd
import pytest
from facetwise.operators.splitting import chronological_split
from tests import rows
from tests.comparison import to_pandas


def test_chronological_split_holds_out_latest_20_percent_and_breaks_ties_by_id(spark):
    listings = [
        rows.make_listing(100 - i, listed_at=rows.at(min(i // 4, 3))) for i in range(21)
    ]
    split_df = chronological_split(
        rows.make_df(spark, "stones_raw", listings), "listed_at", "row_id"
    )
    assert sorted(row.row_id for row in split_df.where("side = 'test'").collect()) == [
        84,
        85,
        86,
        87,
        88,
    ]
