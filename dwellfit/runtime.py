"""Helpers for Spark sessions, shared storage and moving data between the driver and the cluster."""

from __future__ import annotations

import logging
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import resources
from importlib.resources.abc import Traversable
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkContext, SparkFiles, inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_log = logging.getLogger(__package__)
_ship_lock = threading.Lock()
_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


class TooLargeError(ValueError):
    """Raised when data that must fit in memory exceeds its size limit."""


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the configuration that the jobs are tuned for."""
    builder = SparkSession.builder.appName("dwellfit").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the config values that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, which `spark.checkpoint.dir` names.

    Only a local session that names none falls back on a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="dwellfit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, so they do not need it installed.

    The archive is written under the SparkFiles root directory, from which Spark serves it to every executor.
    """
    with _ship_lock:
        if spark.sparkContext in _shipped_contexts:
            return
        archive_path = Path(
            SparkFiles.getRootDirectory(),
            "outgoing",
            f"{__package__}-{uuid.uuid4().hex}.zip",
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for name, source in _sources(resources.files(__package__), __package__):
                zip_file.writestr(name, source)
        spark.sparkContext.addPyFile(str(archive_path))
        _shipped_contexts.add(spark.sparkContext)


def resolve_output_folder(
    spark: SparkSession, job_name: str, output_dir: str | None
) -> str:
    """Return `output_dir` if given; otherwise generate, log and return a unique path in shared storage."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    folder = f"{get_shared_folder(spark)}/dwellfit/{job_name}-{uuid.uuid4().hex}"
    _log.warning("%s was given no output folder and writes to %s", job_name, folder)
    return folder


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, so it is not recomputed and survives executor loss."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run in parallel."""
    return spark.sparkContext.defaultParallelism


def partition_count(frame: DataFrame) -> int:
    """Return the number of partitions in the DataFrame."""
    return frame.rdd.getNumPartitions()


def spread(frame: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the scan has too few partitions to use every core; leave larger scans unchanged."""
    num_slots = task_slots(frame.sparkSession)
    # Counting partitions executes any shuffles in the plan, so skip it for tables with many input files.
    is_small = (
        len(frame.inputFiles()) < num_slots and partition_count(frame) < num_slots
    )
    return frame.repartition(num_slots, key) if is_small else frame


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_at_most(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows to the driver, raising `TooLargeError` instead of truncating if they exceed `limit`."""
    rows = frame.take(limit + 1)
    if len(rows) > limit:
        raise TooLargeError(f"more than {limit:,} {description}")
    return rows


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    actions = list(actions)
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _sources(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _sources(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
