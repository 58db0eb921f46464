"""Helpers for reshaping DataFrames and broadcast-joining small sets of fitted values."""

import functools
import json
import math
from collections.abc import Callable, Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    row_number,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from facetwise.session import get_parallelism

# Below this many bytes per core, Spark's own file splitting leaves cores idle.
SPLIT_BYTES = 4 << 20
# Below this input size, task startup overhead outweighs the gain from parallelism.
MIN_TASK_BYTES = 128 << 10
# Each generator becomes one Java method, and the JVM does not JIT-compile methods over 8,000 bytes.
COLUMNS_PER_GENERATOR = 3
# Maximum number of groups whose fitted values can be broadcast.
MAX_ATTACHED_GROUPS = 250_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame without running a job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def repartition_small_input(
    df: DataFrame, *, preserve_order: bool = False
) -> DataFrame:
    """Repartition a small input to parallelize expensive work. Large inputs are returned unchanged.

    ``preserve_order`` assigns consecutive rows to each partition, retaining the scan order.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    n_partitions = (
        min(n_cores, math.ceil(size_bytes / MIN_TASK_BYTES))
        if size_bytes < n_cores * SPLIT_BYTES
        else 1
    )
    if n_partitions <= 1:
        return df
    if not preserve_order:
        return df.repartition(n_partitions)
    indexed_df = df.select(
        monotonically_increasing_id().alias("place"), struct("*").alias("cells")
    )
    return (
        indexed_df.repartitionByRange(n_partitions, "place")
        .sortWithinPartitions("place")
        .select("cells.*")
    )


def coalesce_to_parallelism(df: DataFrame) -> DataFrame:
    """Coalesce to one wave of tasks, limiting the number of partial sketches an aggregation must merge."""
    return df.coalesce(get_parallelism(df.sparkSession))


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add expensive columns like ``withColumns``, but block predicate pushdown through them.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference. It does not push through a generator, so each expression is evaluated once per row.
    """
    temp_names = {name: f"_computed_{i}" for i, name in enumerate(columns)}
    fields = [column.alias(temp_names[name]) for name, column in columns.items()]
    for start in range(0, len(fields), COLUMNS_PER_GENERATOR):
        df = df.select(
            "*", inline(array(struct(*fields[start : start + COLUMNS_PER_GENERATOR])))
        )
    return df.withColumns(
        {name: col(alias) for name, alias in temp_names.items()}
    ).drop(*temp_names.values())


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def melt(
    df: DataFrame,
    values: Mapping[str, Column] | Sequence[str],
    var_name: str = "column_name",
    value_name: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and entry of ``values``, including nulls."""
    columns = alias_columns(values) if isinstance(values, Mapping) else list(values)
    # Fresh aliases make two uses of the result in one plan compare equal, enabling shuffle reuse.
    return df.unpivot(
        [col(id_col).alias(id_col) for id_col in keep], columns, var_name, value_name
    )


def melt_numeric(
    df: DataFrame,
    columns: Iterable[str],
    var_name: str = "column_name",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Unpivot numeric columns of any type into a single ``value`` column of doubles."""
    return melt(
        df,
        {column: col(column).cast("double") for column in columns},
        var_name,
        keep=keep,
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, dfs)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame as a local relation, which can be read without a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def key_fields(df: DataFrame, by: Sequence[str]) -> list[StructField]:
    return [StructField(name, df.schema[name].dataType) for name in by]


def broadcast_join_groups(
    df: DataFrame, by: Sequence[str], values: Mapping[tuple, Sequence], schema: str
) -> DataFrame:
    """Join each group's fitted values to its rows, dropping rows with no matching group.

    ``values`` maps a tuple of ``by`` values to one row of ``schema``. It is broadcast, so the
    groups must be fixed by the job (columns, labels, folds) and not grow with the data. If there
    is only one group, its values are added as literals.
    """
    if len(values) > MAX_ATTACHED_GROUPS:
        raise ValueError(
            f"{len(values)} groups are too many to broadcast; join a table of their values instead"
        )
    value_schema = StructType.fromDDL(schema)
    if len(values) > 1:
        lookup_schema = StructType(key_fields(df, by) + value_schema.fields)
        rows = [(*key, *row) for key, row in values.items()]
        return df.join(
            broadcast(create_local_df(df.sparkSession, rows, lookup_schema)), list(by)
        )
    if not values:
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in value_schema
        }
        return df.where(lit(False)).withColumns(null_columns)
    [(key, row)] = values.items()
    for name, key_value in zip(by, key, strict=True):
        df = df.where(col(name) == key_value)
    literal_struct = from_json(
        lit(json.dumps(dict(zip(value_schema.names, row, strict=True)))), value_schema
    )
    return df.withColumns({name: literal_struct[name] for name in value_schema.names})


def with_row_number(
    df: DataFrame, by: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Add a 1-based row number per group as ``place``. Intended for result tables with small groups."""
    return df.withColumn(
        "place", row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top ``n`` rows per group, with their row number in ``place``.

    Spark also applies the limit before the shuffle, so a large group shuffles only a few rows per task.
    """
    return with_row_number(df, by, *order_by).where(col("place") <= n)


def rank_report(report_df: DataFrame, key: Callable[[Row], tuple | None]) -> DataFrame:
    """Rank a fixed-size report on the driver, adding ``place`` (null where ``key`` returns None)."""
    rows = report_df.collect()
    sorted_rows = sorted((row for row in rows if key(row) is not None), key=key)
    ranked_rows = [(*row, rank) for rank, row in enumerate(sorted_rows, 1)]
    unranked_rows = [(*row, None) for row in rows if key(row) is None]
    schema = StructType(key_fields(report_df, report_df.columns)).add(
        "place", "integer"
    )
    return create_local_df(report_df.sparkSession, ranked_rows + unranked_rows, schema)
