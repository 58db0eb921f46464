"""Expressions for typed values. The library always represents missing values as null, never NaN or infinity."""

import math
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    floor,
    from_json,
    get,
    lit,
    md5,
    transform,
    unix_seconds,
    when,
)

from facetwise.functions.text import null_if_missing, parse_number

SECONDS_PER_DAY = 86_400


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. Spark orders NaN above infinity, so one comparison excludes both."""
    return F.abs(number) < math.inf


def finite_or_null(number: Column) -> Column:
    return when(is_finite(number), number)


def parse_finite_number(text: Column) -> Column:
    """Parse a numeric string, returning null if it is invalid or not finite."""
    return finite_or_null(parse_number(text))


def normalize_missing_values(
    df: DataFrame, col_names: Iterable[str]
) -> dict[str, Column]:
    """Return expressions that convert missing values to null in the given columns, based on data type."""
    normalizers = {
        "string": null_if_missing,
        "float": finite_or_null,
        "double": finite_or_null,
    }
    dtypes = dict(df.dtypes)
    return {
        name: (
            normalizers[dtypes[name]](col(name))
            if dtypes[name] in normalizers
            else col(name)
        )
        for name in col_names
    }


def is_true(condition: Column) -> Column:
    """Evaluate a condition, treating null as false."""
    return condition.eqNullSafe(True)


def lookup_by_key(key: Column, mapping: Mapping[str, Column]) -> Column:
    """Return the value mapped to ``key``, or null if there is no match."""
    return coalesce(
        *(when(key == name, value) for name, value in mapping.items()), lit(None)
    )


def matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array with the names of all true conditions, in input order."""
    names = array(
        *(when(condition, name).otherwise("") for name, condition in conditions.items())
    )
    return array_remove(names, "")


def to_utc_date(moment: Column) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )


def extract_json_number(document: Column, key: str) -> Column:
    """Extract the number at a top-level key of a single, strictly valid JSON object.

    Numeric strings are also accepted; anything else returns null. Spark's parser ignores content
    after the first value, so the document is wrapped in an array with its checksum appended as a
    sentinel. The checksum is the second element only if the document has no trailing content.
    """
    checksum = md5(document)
    wrapped = concat(lit("["), document, lit(f',{{"{key}":"'), checksum, lit('"}]'))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(wrapped, f"array<struct<`{key}`: string>>", strict_options)[key]

    def parse_if_checksum_matches(values: Column) -> Column:
        return when(get(values, 1) == checksum, parse_finite_number(get(values, 0)))

    # Bind the result to a lambda argument so the document is parsed once, not once per reference.
    return transform(array(parsed), parse_if_checksum_matches)[0]
