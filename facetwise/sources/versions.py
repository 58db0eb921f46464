"""Versioned directories, updated atomically by adding a numbered version. Earlier versions are retained."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from facetwise.sources import storage

VERSIONS_DIR = "versions"


def _latest_version_number(spark: SparkSession, folder: str) -> int:
    return max(
        map(int, storage.names(spark, f"{folder}/{VERSIONS_DIR}/[0-9]*")), default=0
    )


def current_version(spark: SparkSession, folder: str) -> str:
    """Return the path of the latest version, or ``folder`` itself if it has no versions."""
    latest_version = _latest_version_number(spark, folder)
    return f"{folder}/{VERSIONS_DIR}/{latest_version}" if latest_version else folder


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path and commit it as the current version if the ``with`` block succeeds."""
    staging_path = f"{folder}/{VERSIONS_DIR}/staged-{uuid.uuid4().hex}"
    yield staging_path
    storage.rename(
        spark,
        staging_path,
        f"{folder}/{VERSIONS_DIR}/{_latest_version_number(spark, folder) + 1}",
    )
