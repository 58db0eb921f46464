"""Hadoop file system helpers, and scratch storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar
from pathlib import Path
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_RUN_FOLDER = f"facetwise-{uuid.uuid4().hex}"
_ACTIVE_WORKSPACE: ContextVar[str | None] = ContextVar("workspace", default=None)


class StoredFile(NamedTuple):
    path: str
    n_bytes: int
    modified_ms: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches any file or directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.isFile(hadoop_path)


def names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base names of the paths matching a glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return [match.getPath().getName() for match in fs.globStatus(hadoop_path) or ()]


def list_files(spark: SparkSession, pattern: str) -> Iterator[StoredFile]:
    """Yield the files matching a path or glob, and the files directly inside matching directories.

    Unlike a Spark scan, this includes empty files and names that start with ``_`` or a dot.
    """
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or ():
        for status in fs.listStatus(match.getPath()):
            if status.isFile():
                yield StoredFile(
                    status.getPath().toString(),
                    status.getLen(),
                    status.getModificationTime(),
                )


def is_same_file_system(spark: SparkSession, path: str, other_path: str) -> bool:
    return (
        _get_fs_and_path(spark, path)[0]
        .getUri()
        .equals(_get_fs_and_path(spark, other_path)[0].getUri())
    )


def to_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute local path, or None if the path is not on the local file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def copy_file(spark: SparkSession, src: str, dst: str) -> None:
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    file_util.copy(
        *_get_fs_and_path(spark, src),
        *_get_fs_and_path(spark, dst),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Rename a file or directory, failing if the destination already exists."""
    fs, dst_path = _get_fs_and_path(spark, dst)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(_get_fs_and_path(spark, src)[1], dst_path):
        raise OSError(f"could not rename {src} to {dst}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a single small text file, such as a report."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then uses this machine's temporary folder.
    """
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch directory, which is created here and deleted when Spark exits."""
    if workspace_dir := _ACTIVE_WORKSPACE.get():
        return f"{workspace_dir}/{prefix}-{uuid.uuid4().hex}"
    run_dir = f"{shared_folder(spark)}/{_RUN_FOLDER}"
    fs, hadoop_path = _get_fs_and_path(spark, run_dir)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    return f"{run_dir}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write a DataFrame to shared scratch storage as Parquet and read it back.

    This truncates the lineage, and gives downstream steps column pruning and accurate sizes for join planning.
    """
    return write_and_reload(df, scratch_folder(df.sparkSession, prefix))


def write_and_reload(df: DataFrame, path: str, **options) -> DataFrame:
    """Write a DataFrame as Parquet to a new path and read it back."""
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Workspace:
    """Context manager that deletes its scratch tables on exit, without waiting for Spark to shut down."""

    def __init__(self, spark: SparkSession, prefix: str):
        self._spark = spark
        self._folder = scratch_folder(spark, prefix)

    def __enter__(self) -> Self:
        self._outer = _ACTIVE_WORKSPACE.set(self._folder)
        return self

    def __exit__(self, *_) -> None:
        _ACTIVE_WORKSPACE.reset(self._outer)
        fs, hadoop_path = _get_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def keep(self, df: DataFrame, **options) -> DataFrame:
        """Materialize a DataFrame outside the workspace so that it survives cleanup."""
        return write_and_reload(
            df, f"{self._folder}-kept-{uuid.uuid4().hex}", **options
        )
