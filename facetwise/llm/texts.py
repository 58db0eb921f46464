"""Arrow UDF helpers that pass text columns to Python as batches of UTF-8 bytes."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from facetwise.functions.vectorized import batch_by_size

# Bytes of text per numpy call: large enough to amortise Python overhead, small enough to fit in the CPU cache.
BATCH_BYTES = 1 << 17


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(
        (col(text) if isinstance(text, str) else text).cast("binary"), lit(b"")
    )


def apply_per_batch(
    kernel: Callable[[list[bytes]], Sequence], return_type: str, text: Column | str
) -> Column:
    """Apply ``kernel`` to batches of whole texts in an Arrow UDF. It must return one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def text_kernel(texts: pa.Array) -> pa.Array:
        batches = batch_by_size((scalar.as_py() for scalar in texts), BATCH_BYTES)
        return pa.chunked_array(
            [pa.array(kernel(batch), arrow_type) for batch in batches], arrow_type
        ).combine_chunks()

    return text_kernel(to_utf8_bytes(text))


def apply_per_row(func: Callable, return_type: str, *args: Column | str) -> Column:
    """Apply ``func`` to each row in an Arrow UDF. Intended for work that is expensive per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    @arrow_udf(return_type)
    def row_kernel(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                func(*(scalar.as_py() for scalar in row))
                for row in zip(*columns, strict=True)
            ],
            arrow_type,
        )

    return row_kernel(*args)
