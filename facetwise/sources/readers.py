"""Readers that fail fast with an error naming the missing path or columns."""

import itertools
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, shiftright

from facetwise.domain import STONE_COLUMNS
from facetwise.errors import MalformedInputError, MissingColumnsError, MissingInputError
from facetwise.sources import storage
from facetwise.sources.schemas import TABLE_SCHEMAS, to_ddl

# Short CSV header names, mapped to their canonical column names.
HEADER_ALIASES = {"depth": "depth_pct", "table": "table_pct"}

# Matches a quoted field with inner quotes doubled, or an unquoted field in which quotes are literal.
_CSV_CELL = r'(?:"(?:[^"]++|"")*+"|(?!")[^,]*+)'
_CSV_SUFFIXES = (".csv", ".csv.gz")
# ``monotonically_increasing_id`` stores the row number in this many low bits, with the partition id above them.
_ROW_BITS = 33


def require_path(spark: SparkSession, path: str) -> None:
    if not storage.exists(spark, path):
        raise MissingInputError(f"input not found: {path}")


def missing_columns(df: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from the DataFrame, in the order given."""
    present = set(df.columns)
    return [name for name in required if name not in present]


def require_columns(df: DataFrame, required: Iterable[str], source: str) -> DataFrame:
    if missing := missing_columns(df, required):
        raise MissingColumnsError(source, missing)
    return df


def normalize_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase column names."""
    return df.toDF(*(name.strip().lower() for name in df.columns))


def read_parquet(
    spark: SparkSession, path: str, required: Iterable[str] = ()
) -> DataFrame:
    require_path(spark, path)
    return require_columns(spark.read.parquet(path), required, path)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``TABLE_SCHEMAS`` from ``<data_dir>/<name>.parquet``."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def _in_files(files: list[str]) -> Column:
    """Build a file path predicate that lets Spark prune all other files."""
    return col("_metadata.file_path").isin(files)


def _find_multiline_files(spark: SparkSession, path: str, n_columns: int) -> list[str]:
    """Return the files that may need multiline parsing. Each file can be scanned by multiple tasks."""

    def find_nonmatching_files(lines_df: DataFrame, pattern: str) -> list[str]:
        unmatched_df = lines_df.filter(~col("value").rlike(pattern))
        return [
            row.file_path
            for row in unmatched_df.select("_metadata.file_path").distinct().collect()
        ]

    full_record_regex = (
        rf"\A(?:{_CSV_CELL}(?:,{_CSV_CELL}){{{max(n_columns - 1, 1)}}}+)?\z"
    )
    if not (
        candidates := find_nonmatching_files(spark.read.text(path), full_record_regex)
    ):
        return []
    # Short records are safe to parse by line. Unclosed quotes, embedded carriage returns and
    # whitespace-only records are not.
    single_line_regex = (
        rf"\A(?:(?=[^\r]*+\r?\z)(?![\x00-\x20]*+\z){_CSV_CELL}(?:,{_CSV_CELL})*+)?\r?\z"
    )
    return find_nonmatching_files(
        spark.read.text(path, lineSep="\n").filter(_in_files(candidates)),
        single_line_regex,
    )


def _validate_csv_records(
    spark: SparkSession, path: str, file_filter: Column, n_columns: int, options: dict
) -> None:
    """Raise on malformed records. Spark would silently drop extra fields and merge rows after an unclosed quote."""
    # No record matches this schema, so the raw text of each one lands in the corrupt record column.
    probe_schema = "first boolean, second date, record string"
    records_df = spark.read.csv(
        path, probe_schema, columnNameOfCorruptRecord="record", **options
    ).filter(file_filter)
    valid_record_regex = (
        rf"\A[\r\n]*+{_CSV_CELL}(?:,{_CSV_CELL}){{0,{n_columns - 1}}}+[\r\n]*\z"
    )
    for row in (
        records_df.filter(~col("record").rlike(valid_record_regex))
        .select("*", "_metadata.file_path")
        .take(1)
    ):
        raise MalformedInputError(
            f"{row.file_path} has a record with broken quotes or more than {n_columns} cells: {row.record[:200]!r}"
        )


def read_csv(
    spark: SparkSession, path: str, *, infer_types: bool = False, multiline: bool = True
) -> DataFrame:
    """Read CSV files with a header row, keeping every field as a raw string by default.

    Short records are padded with nulls. Malformed quotes, extra fields and mismatched headers are
    errors. Large files are split across tasks unless they are compressed or have multiline fields.
    With ``multiline=False``, the scan for multiline fields is skipped and they are errors too.
    """
    require_path(spark, path)
    single_line_options = {"header": True, "escape": '"', "multiLine": False}
    multiline_options = single_line_options | {"multiLine": True}
    header_df = spark.read.csv(
        path,
        enforceSchema=False,
        **(multiline_options if multiline else single_line_options),
    )
    if not (n_columns := len(header_df.columns)):
        return header_df
    if not (
        multiline_files := (
            _find_multiline_files(spark, path, n_columns) if multiline else []
        )
    ):
        _validate_csv_records(spark, path, lit(True), n_columns, single_line_options)
        return spark.read.csv(
            path, enforceSchema=False, inferSchema=infer_types, **single_line_options
        )

    is_multiline = _in_files(multiline_files)
    _validate_csv_records(spark, path, is_multiline, n_columns, multiline_options)
    multiline_df = spark.read.csv(
        path, enforceSchema=False, inferSchema=infer_types, **multiline_options
    )
    if len(multiline_files) == len(multiline_df.inputFiles()):
        return multiline_df
    _validate_csv_records(spark, path, ~is_multiline, n_columns, single_line_options)
    other_df = spark.read.csv(
        path, multiline_df.schema, enforceSchema=False, **single_line_options
    ).filter(~is_multiline)
    return multiline_df.filter(is_multiline).union(other_df)


def read_catalog(
    spark: SparkSession,
    path: str,
    required: Iterable[str] = STONE_COLUMNS,
    *,
    multiline: bool = True,
) -> DataFrame:
    """Read a raw catalog with string stone columns, from CSV files if present and otherwise from Parquet."""
    if not (
        path.endswith(_CSV_SUFFIXES)
        or storage.exists(spark, f"{path}/*.{{csv,csv.gz}}")
    ):
        return read_parquet(spark, path, required)
    catalog_df = read_csv(spark, path, multiline=multiline)
    aliases = {
        alias: name
        for alias, name in HEADER_ALIASES.items()
        if name not in catalog_df.columns
    }
    return require_columns(catalog_df.withColumnsRenamed(aliases), required, path)


def _make_ids_contiguous(numbered_df: DataFrame) -> DataFrame:
    """Make row ids contiguous across partitions. Materializes first, as a rescan may be partitioned differently."""
    materialized_df = storage.materialize(numbered_df, "numbered")
    partition_id = shiftright("row_id", _ROW_BITS).cast("int")
    row_counts = dict(materialized_df.groupBy(partition_id).count().collect())
    offsets = itertools.accumulate(
        (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=0
    )
    return materialized_df.withColumn(
        "row_id", lit(list(offsets))[partition_id] + col("row_id") % (1 << _ROW_BITS)
    )


def with_row_id(catalog_df: DataFrame) -> DataFrame:
    """Ensure a freshly read catalog has a numeric ``row_id``, casting the existing column or generating one.

    CSV records are numbered in file order, even when the file spans multiple partitions.
    """
    if "row_id" in catalog_df.columns:
        return catalog_df.withColumn("row_id", col("row_id").cast("bigint"))
    numbered_df = catalog_df.select(monotonically_increasing_id().alias("row_id"), "*")
    is_csv = any(file.endswith(_CSV_SUFFIXES) for file in catalog_df.inputFiles())
    return (
        _make_ids_contiguous(numbered_df)
        if is_csv and catalog_df.rdd.getNumPartitions() > 1
        else numbered_df
    )


def read_file_stream(
    spark: SparkSession,
    path: str,
    table_name: str,
    *,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read the files under ``path`` as a stream, using the table's declared schema."""
    require_path(spark, path)
    reader = spark.readStream.format(file_format).schema(
        to_ddl(TABLE_SCHEMAS[table_name])
    )
    if file_format == "csv":
        reader = reader.options(header=True, escape='"', enforceSchema=False)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if storage.is_file(spark, path):
        # The file stream source requires a directory or glob, so express a single file as a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return reader.load(path)
