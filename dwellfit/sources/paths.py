"""File listing and versioned output paths on any Hadoop-compatible file system.

An output is replaced by adding a version, which becomes visible only once Spark writes its success marker. An
interrupted job leaves the previous version active. Nothing is deleted; a retention policy can expire old versions.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a folder. A file yields its own name, and a missing path yields an empty list."""
    hadoop_path, fs = _get_hadoop_path_and_fs(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths under a folder that match a glob pattern."""
    glob_path, fs = _get_hadoop_path_and_fs(spark, f"{escape_glob(folder)}/{pattern}")
    return [status.getPath().toString() for status in fs.globStatus(glob_path) or []]


def list_complete_versions(
    spark: SparkSession, folder: str, marker: str = "_SUCCESS"
) -> list[int]:
    """Return the version numbers of the subfolders that contain a file matching `marker`, in ascending order."""
    names = (
        marker_path.split("/")[-2 - marker.count("/")]
        for marker_path in glob_paths(spark, folder, f"[0-9]*/{marker}")
    )
    return sorted({int(name) for name in names if name.isdecimal()})


def get_latest_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the latest complete version, or `path` itself for an unversioned file or table."""
    if versions := list_complete_versions(spark, path):
        return f"{path}/{versions[-1]}"
    if glob_paths(spark, path, "0"):
        raise FileNotFoundError(f"no version of {path} was finished")
    return path


def get_next_version_path(
    spark: SparkSession, folder: str, exclusive: bool = True
) -> str:
    """Return the next version path, skipping incomplete versions. If `exclusive`, fail on any non-version entry."""
    names = list_folder(spark, folder)
    if exclusive and (
        unexpected_names := [name for name in names if not name.isdecimal()]
    ):
        raise FileExistsError(
            f"will not add a version to {folder}, which holds {unexpected_names[0]}"
        )
    return f"{folder}/{max((int(name) for name in names if name.isdecimal()), default=-1) + 1}"


def _get_hadoop_path_and_fs(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop Path and FileSystem objects for a path, since PySpark has no API for listing files."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
