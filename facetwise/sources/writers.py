"""Read and write the tables and reports in a job's output directory."""

import functools
import itertools
import json
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from facetwise.sources import storage
from facetwise.sources.readers import read_parquet, require_path

# Spark's placeholder for a null value in a partition directory name.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def _write_files(
    batches: Iterator[pa.RecordBatch], root: str, by: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive rows with the same partition key to one file, renamed once complete. Yields no rows."""
    rows = (
        row
        for batch in batches
        for row in zip(*(batch[name].to_pylist() for name in (*by, "text")))
    )
    for key, partition_rows in itertools.groupby(rows, lambda row: row[:-1]):
        part_dir = Path(
            root,
            *(
                f"{name}={_HIVE_DEFAULT_PARTITION if val is None else val}"
                for name, val in zip(by, key)
            ),
        )
        part_dir.mkdir(parents=True, exist_ok=True)
        temp_path = part_dir / f".{uuid.uuid4().hex}"
        with temp_path.open("wb") as file:
            file.writelines((row[-1] or b"") + b"\n" for row in partition_rows)
        temp_path.replace(part_dir / "part-00000.txt")
    yield from ()


@dataclass(frozen=True)
class OutputFolder:
    """Named outputs under a common root directory.

    A rerun overwrites outputs with the same name. The directory itself and its other contents
    are left untouched.
    """

    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return storage.exists(self.spark, self.path(name))

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and read it back."""
        df.write.mode("overwrite").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def adopt_table(self, name: str, staging_path: str) -> DataFrame:
        """Publish a table from this run's scratch storage, moving it instead of rewriting it where possible.

        When the table is moved, any existing table with that name is archived under ``replaced/``.
        """
        if not storage.is_same_file_system(self.spark, staging_path, self.root):
            return self.write_table(name, read_parquet(self.spark, staging_path))
        if self.has(name):
            archive_name = f"replaced/{name}-{datetime.now(UTC):%Y%m%dT%H%M%S%f}"
            storage.rename(self.spark, self.path(name), self.path(archive_name))
        storage.rename(self.spark, staging_path, self.path(name))
        return self.read_table(name)

    def read_table(self, name: str) -> DataFrame:
        return read_parquet(self.spark, self.path(name))

    def write_csv(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame as CSV with a header row, preserving whitespace in values."""
        df.write.mode("overwrite").csv(
            self.path(name),
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def write_text_files(
        self, name: str, lines_df: DataFrame, by: Sequence[str]
    ) -> None:
        """Write the ``text`` column to one file per partition key.

        The input must already be partitioned and sorted by the integer columns ``by``.

        On a mounted file system, Hadoop may spawn a process per file and directory to set permissions, and moves
        the files into place serially. In that case tasks write the files directly, and Spark only sets up and
        commits the job.
        """
        if root := storage.to_local_path(self.spark, self.path(name)):
            encoded_df = lines_df.select(
                *(lines_df[key].cast("bigint") for key in by),
                lines_df["text"].cast("binary"),
            )
            lines_df = encoded_df.mapInArrow(
                functools.partial(_write_files, root=root, by=by), lines_df.schema
            )
        lines_df.write.mode("overwrite").partitionBy(*by).text(self.path(name))

    def write_report(self, name: str, report: dict) -> None:
        text = json.dumps(report, indent=2, sort_keys=True, default=str)
        storage.write_text(self.spark, self.path(name), text + "\n")

    def read_report(self, name: str) -> dict:
        require_path(self.spark, self.path(name))
        return json.loads(storage.read_text(self.spark, self.path(name)))
