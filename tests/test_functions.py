"""Test column expressions on synthetic text."""

import json
import math
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from facetwise.functions import csv_lines, text
from facetwise.functions.forms import form_signature, entries_signature
from facetwise.functions.values import (
    extract_json_number,
    parse_finite_number,
    to_utc_date,
)
from facetwise.operators.binning import band_label
from facetwise.operators.frames import create_local_df
from tests import rows


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_df(spark, [(value,) for value in values], f"value {data_type}")
    return [result for [result] in df.select(column_fn(col("value"))).collect()]


def reference_parse_number(cell: str) -> float | None:
    cell = cell.strip(text.ASCII_SPACE)
    if re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", cell
    ) and math.isfinite(float(cell)):
        return float(cell)
    return None


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(st.text("0019..eE+-df_x \n\xa0", max_size=7), min_size=100, max_size=300)
)
def test_number_parsing_matches_python_reference(spark, cells):
    assert evaluate(spark, parse_finite_number, cells) == [
        reference_parse_number(cell) for cell in cells
    ]


def test_long_cells_are_not_truncated(spark):
    cells = ["0" * 200_000 + "7", "1" * 200_000 + "x"]
    assert evaluate(spark, parse_finite_number, cells) == [7.0, None]
    assert evaluate(spark, text.character_mask, cells[1:]) == ["D" * 200_000 + "l"]


def test_character_masks_and_inferred_types(spark):
    cells = ["Very Good", "61.5", "-3", "VS1", "N/A", None, "1,5\xa0", "\xe9t\xe9"]
    masks = evaluate(spark, text.character_mask, cells)
    assert masks == [
        "LlllsLlll",
        "DD.D",
        "-D",
        "LLD",
        "NaN",
        "NaN",
        "D,Ds",
        "\xe9l\xe9",
    ]
    assert evaluate(spark, text.infer_mask_type, masks) == [
        *("alphabetic", "continuous", "discrete", "alphanumeric"),
        *("missing", "missing", "unknown", "alphabetic"),
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a," \xe9', max_size=5), min_size=1, max_size=5),
        min_size=30,
        max_size=60,
    )
)
def test_csv_cells_round_trip(spark, records):
    def quote_cell(cell: str) -> str:
        return '"' + cell.replace('"', '""') + '"' if re.search('[," ]', cell) else cell

    lines = [",".join(map(quote_cell, record)) for record in records]
    assert all(evaluate(spark, csv_lines.is_well_formed, lines))
    cells = evaluate(
        spark,
        lambda line: transform(csv_lines.split_raw_cells(line), csv_lines.unquote_cell),
        lines,
    )
    assert cells == records


def test_detects_malformed_csv_quoting(spark):
    assert not any(
        evaluate(
            spark,
            csv_lines.is_well_formed,
            ['"a', 'a"', '"a"b', ' "a"', '"a""', '"' * 100_001],
        )
    )


def test_extract_json_number_requires_single_valid_object(spark):
    large_json = json.dumps({"pad": "x" * 10**6, "k": 4})
    valid = {
        '{"k": 1.5}': 1.5,
        '{"k": "2"}': 2.0,
        '{"k": 1, "k": 3}': 3.0,
        large_json: 4.0,
    }
    invalid = [
        '{"k": 1} 2',
        '{"k": 1},',
        '{"k": 1, "r": NaN}',
        '{"k": 1,}',
        '{"k": 1, "s": "\\q"}',
        '[{"k": 1}]',
        " ",
    ]
    actual = evaluate(
        spark, lambda document: extract_json_number(document, "k"), [*valid, *invalid]
    )
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_date_rolls_over_at_utc_midnight(spark):
    dates = evaluate(spark, to_utc_date, [rows.at(29.99), rows.at(30)], "timestamp")
    assert list(map(str, dates)) == ["2025-03-31", "2025-04-01"]


def test_fixed_bands_are_right_closed(spark):
    labels = evaluate(
        spark,
        lambda value: band_label(value, [0, 0.5, 1]),
        [0.0, 0.5, 0.51, 1.0, 9.0, None],
        "double",
    )
    assert labels == [None, "0-0.5", "0.5-1", "0.5-1", "1+", None]


def test_signature_depends_on_values_but_not_field_order(spark):
    cases = [
        {},
        {"x": "6.95", "y": "6.91"},
        {"cut": None},
        {"cut": ""},
        {"cut": "null"},
        {"carat": "1.250"},
    ]
    requests = rows.make_df(
        spark,
        "quote_requests",
        [rows.make_request(1, **overrides) for overrides in cases],
    )
    decisions = rows.make_df(
        spark,
        "quote_decisions",
        [{"shown": rows.shown(**overrides)} for overrides in cases],
    )
    signatures = [
        signature for [signature] in requests.select(form_signature()).collect()
    ]
    assert len(set(signatures)) == len(cases)
    assert [
        signature
        for [signature] in decisions.select(entries_signature(col("shown"))).collect()
    ] == signatures
