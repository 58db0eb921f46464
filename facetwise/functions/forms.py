"""Hash signatures and validation warnings for price request forms."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import array, col, lit, sha2, sort_array, struct, to_json

from facetwise.domain import (
    VALIDATION_DEPTH_TOLERANCE,
    FIELDS,
    MEASURES,
    SMALL_STONE_CARAT,
)
from facetwise.functions.stones import depth_discrepancy, in_range
from facetwise.functions.values import matching_condition_names


def entries_signature(entries: Column) -> Column:
    """Return an order-independent SHA-256 hash of an array of (field_name, field_text) entries."""
    return sha2(to_json(sort_array(entries), {"ignoreNullFields": "false"}), 256)


def form_signature(fields: Iterable[str] = FIELDS) -> Column:
    """Return the signature of a form stored as one column per field."""
    entries = (
        struct(lit(name).alias("field_name"), col(name).alias("field_text"))
        for name in fields
    )
    return entries_signature(array(*entries))


def form_warnings(
    small_carat: float = SMALL_STONE_CARAT,
    depth_tolerance: float = VALIDATION_DEPTH_TOLERANCE,
) -> Column:
    """Return warning codes that flag a price as unreliable. Measures must be numeric but may be invalid."""
    conditions = {f"range_{measure}": ~in_range(measure) for measure in MEASURES}
    conditions["small_stone"] = col("carat") < small_carat
    conditions["geometry"] = (
        (col("x") > 0) & (col("y") > 0) & (depth_discrepancy() > depth_tolerance)
    )
    return matching_condition_names(conditions)
