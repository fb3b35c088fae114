"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of ``location``, including its file system scheme."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    file_system.mkdirs(path)


def find_existing_paths(
    spark: SparkSession, base_dir: str, names: list[str]
) -> list[str]:
    """Return the paths of the ``names`` that exist in ``base_dir``, without listing the directory."""
    file_system, path = _get_filesystem_and_path(spark, base_dir)
    if not file_system.exists(path):
        return []
    return [
        f"{base_dir}/{name}"
        for name in names
        if file_system.exists(path.suffix(f"/{name}"))
    ]


def read_json(spark: SparkSession, location: str) -> Any:
    """Read a small JSON file, returning ``None`` if it is missing or malformed (e.g. after an interrupted write)."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return None
    stream = file_system.open(path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, value: Any) -> None:
    """Write ``value`` to a small JSON file."""
    file_system, path = _get_filesystem_and_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(json.dumps(value).encode())
    finally:
        stream.close()


def list_data_entries(spark: SparkSession, location: str) -> list[str]:
    """Return the entry names at ``location`` that Spark reads as data, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, location)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def has_data(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` contains anything other than marker files and staging directories."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.exists(path) and any(
        not status.getPath().getName().startswith(("_", "."))
        for status in file_system.listStatus(path)
    )
