"""Small tables that are replaced as a whole, each version in a folder of its own.

Readers take the newest finished version, so they never see a half-written one.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from sensorlake.sources.files import list_names, path_exists

_PREFIX = "version="


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/{_PREFIX}{version}"


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Whether a Parquet write into the folder completed."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def newest_version(spark: SparkSession, path: str, marker: str = "", below: int | None = None) -> int | None:
    """Number of the newest version that is finished, or None.

    A version of several tables is finished when ``marker``, the one written last, is.
    """
    numbers = sorted((int(n.removeprefix(_PREFIX)) for n in list_names(spark, path) if n.startswith(_PREFIX)), reverse=True)
    for n in numbers:
        if (below is None or n < below) and is_finished(spark, f"{version_path(path, n)}/{marker}".rstrip("/")):
            return n
    return None
