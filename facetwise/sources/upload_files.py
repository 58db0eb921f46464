"""Load a directory of CSV files, each with its own header, into the two upload tables."""

import hashlib
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, substring_index, xxhash64

from facetwise.operators.frames import create_local_df, union_all
from facetwise.operators.joins import lookup_join
from facetwise.sources import storage
from facetwise.sources.readers import require_path


def _file_name(file: storage.StoredFile) -> str:
    return file.path.rpartition("/")[2]


def _path_hash(file: storage.StoredFile) -> str:
    return hashlib.sha256(file.path.encode()).hexdigest()


def _scan_lines(spark: SparkSession, path: str, upload_id: Column) -> DataFrame:
    serial = monotonically_increasing_id().alias("serial")
    return spark.read.text(path).select(
        upload_id.alias("upload_id"), "_metadata.file_block_start", serial, "value"
    )


def read_upload_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read every file into the ``uploads`` and ``upload_lines`` tables. ``upload_id`` is a hash of the file path.

    Large files are read in parallel blocks. Line numbers start at each block's byte offset, which
    preserves file order but leaves gaps between blocks. Empty files have a null header.
    """
    require_path(spark, path)
    upload_id = xxhash64("_metadata.file_path")
    # This reads only file metadata, not file contents.
    listing_df = spark.read.format("binaryFile").load(path).filter("length > 0")
    listing_df = listing_df.select(
        upload_id, "modificationTime", substring_index("path", "/", -1)
    )
    scans = [_scan_lines(spark, path, upload_id)]

    # Spark skips empty and hidden files, so hidden files are read from renamed copies.
    files = storage.list_files(spark, path)
    skipped_files = [
        f for f in files if not f.n_bytes or _file_name(f).startswith(("_", "."))
    ]
    if hidden_files := [f for f in skipped_files if f.n_bytes]:
        staging_dir = storage.scratch_folder(spark, "hidden-uploads")
        for file in hidden_files:
            storage.copy_file(
                spark, file.path, f"{staging_dir}/{_path_hash(file)}-{_file_name(file)}"
            )
        scans.append(
            _scan_lines(
                spark,
                staging_dir,
                xxhash64(substring_index("_metadata.file_name", "-", 1)),
            )
        )
    skipped_df = create_local_df(
        spark,
        [
            (
                _path_hash(f),
                datetime.fromtimestamp(f.modified_ms / 1000, UTC),
                _file_name(f),
            )
            for f in skipped_files
        ],
        "upload_id string, uploaded_at timestamp, file_name string",
    )
    uploads_df = skipped_df.withColumn("upload_id", xxhash64("upload_id")).union(
        listing_df
    )

    block_keys = ["upload_id", "file_block_start"]
    raw_lines_df = storage.materialize(union_all(scans), "upload-text")
    block_starts_df = raw_lines_df.groupBy(*block_keys).agg(
        F.min("serial").alias("first_serial")
    )
    lines_df = lookup_join(raw_lines_df, block_starts_df, block_keys).selectExpr(
        "upload_id",
        "file_block_start + serial - first_serial AS line_no",
        "value AS line_text",
    )
    headers_df = lines_df.filter("line_no = 0").selectExpr(
        "upload_id", "line_text AS header_line"
    )
    return uploads_df.join(headers_df, "upload_id", "left"), lines_df.filter(
        "line_no > 0"
    )
