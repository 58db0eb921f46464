"""Validation, geometry and grade encoding expressions for typed stone columns."""

import functools
import math
import operator
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    nullif,
    try_divide,
)

from facetwise.domain import (
    GRADE_SCALES,
    GRADES,
    MEASURE_RANGES,
    MEASURES,
    NUMERIC_INPUTS,
)
from facetwise.functions.text import ascii_lower, null_if_missing, trim_whitespace
from facetwise.functions.values import lookup_by_key

UNKNOWN_RANK = -1


def all_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return functools.reduce(operator.or_, conditions)


def in_range(measure: str, *, as_float: bool = False) -> Column:
    """Check whether a measure is within its allowed range.

    For a float column, pass ``as_float`` to round the bounds to the same precision. Otherwise
    a stone of exactly 5.01 carats would be out of range.
    """
    bounds = MEASURE_RANGES[measure]
    return col(measure).between(*(np.float32(bounds).tolist() if as_float else bounds))


def is_valid(field: str, *, as_float: bool = False) -> Column:
    """Check that a grade has a known label, or that a measure is positive and in range."""
    if field in GRADE_SCALES:
        return col(field).isin(*GRADE_SCALES[field])
    is_in_range = in_range(field, as_float=as_float)
    return (
        is_in_range if MEASURE_RANGES[field][0] > 0 else is_in_range & (col(field) > 0)
    )


def is_valid_feature_row() -> Column:
    """Check that a feature row has valid fields, a positive finite volume and a positive price."""
    fields_valid = all_of(
        is_valid(field, as_float=True) for field in (*MEASURES, *GRADES)
    )
    return (
        fields_valid
        & (col("volume") > 0)
        & (col("volume") < math.inf)
        & (col("price") > 0)
    )


def as_double(col_name: str) -> Column:
    return col(col_name).cast("double")


def volume() -> Column:
    return as_double("x") * as_double("y") * as_double("z")


def implied_depth() -> Column:
    """Compute depth as z over the mean of x and y, in percent. Returns null if x + y is zero."""
    return try_divide(2 * as_double("z"), as_double("x") + as_double("y")) * 100


def depth_discrepancy() -> Column:
    """Return the absolute difference between recorded and implied depth, in percentage points."""
    return F.abs(as_double("depth_pct") - implied_depth())


def column_swap_conditions() -> dict[str, Column]:
    """Return named conditions that detect a value entered in the wrong column."""
    return {
        "z_is_carat": col("z") == col("carat"),
        "y_is_depth": col("y") == col("depth_pct"),
    }


def is_swapped() -> Column:
    return any_of(column_swap_conditions().values())


def ordinal_encode(label: Column, scale: Sequence[str]) -> Column:
    """Return the label's index in ``scale``, or ``UNKNOWN_RANK`` if not found. Nulls are preserved."""
    return (array_position(lit(list(scale)), label) - 1).cast("int")


def grade_rank(grade: str) -> Column:
    return ordinal_encode(col(grade), GRADE_SCALES[grade])


def encode_grade_label(grade: Column, label: Column) -> Column:
    """Ordinal-encode a long-format (grade, label) pair. Unknown labels become null."""
    ranks = {name: ordinal_encode(label, scale) for name, scale in GRADE_SCALES.items()}
    return nullif(lookup_by_key(grade, ranks), lit(UNKNOWN_RANK))


def normalize_label(text: Column, scale: Sequence[str]) -> Column:
    """Map a label to its canonical spelling, ignoring case and padding. Unknown labels are only trimmed."""
    label = trim_whitespace(null_if_missing(text))
    rank = ordinal_encode(
        ascii_lower(label), [canonical.lower() for canonical in scale]
    )
    return coalesce(get(lit(list(scale)), rank), label)


def model_inputs() -> dict[str, Column]:
    """Build the seven model inputs from feature columns: four doubles and three ordinal-encoded grades."""
    numeric_inputs = {name: as_double(name) for name in NUMERIC_INPUTS}
    return numeric_inputs | {grade: grade_rank(grade) for grade in GRADES}


def stratum() -> Column:
    """Build the key for stratified splits from clarity and cut."""
    return concat_ws("_", "clarity", "cut")


def price_per_carat() -> Column:
    return as_double("price") / as_double("carat")
