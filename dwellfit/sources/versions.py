"""Versioned tables that a stream updates with one directory per batch, so an interrupted job leaves no partial update.

A replayed batch adds a new version under its own directory. This module never deletes data; directories older than
the latest snapshot can be expired by the storage retention policy.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from dwellfit.operators.changes import latest_per_key
from dwellfit.sources.paths import glob_paths
from dwellfit.sources.tables import write_table

CHANGES_PER_SNAPSHOT = 20


def list_stored_batches(
    spark: SparkSession, folder: str, before: float = math.inf
) -> dict[int, str]:
    """Map each batch id, in ascending order, to the path of the latest complete version under `<folder>/<batch>`."""
    markers = glob_paths(spark, folder, "[0-9]*/[0-9]*/_SUCCESS")
    committed = sorted(tuple(map(int, marker.split("/")[-3:-1])) for marker in markers)
    return {
        batch_id: f"{folder}/{batch_id}/{version}"
        for batch_id, version in committed
        if batch_id < before
    }


@dataclass(frozen=True)
class UpsertTable:
    """A merge-on-read table that a stream upserts into.

    Each batch writes only its changed rows, to its own directory, so replaying a batch is idempotent.
    Reads keep the latest row per key; periodic snapshots bound the number of directories scanned.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    changes_per_snapshot: int = CHANGES_PER_SNAPSHOT

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key. Pass this method to `foreachBatch`."""
        write_table(
            changes_df.selectExpr("*", f"{batch_id}L AS batch_id"),
            f"{self.folder}/changes/{batch_id}",
        )
        if len(self._live_folders()) > self.changes_per_snapshot:
            write_table(self._current(), f"{self.folder}/snapshots/{batch_id}")

    def read(self, before: float = math.inf) -> DataFrame:
        """Return the latest row per key, considering only batch ids less than `before`."""
        return self._current(before).drop("batch_id")

    def _current(self, before: float = math.inf) -> DataFrame:
        paths = self._live_folders(before)
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        stored_df = self.spark.read.schema(schema).parquet(*paths)
        return (
            latest_per_key(stored_df, self.keys, ["batch_id"])
            if len(paths) > 1
            else stored_df
        )

    def _live_folders(self, before: float = math.inf) -> list[str]:
        snapshots = list_stored_batches(self.spark, f"{self.folder}/snapshots", before)
        changes = list_stored_batches(self.spark, f"{self.folder}/changes", before)
        last_snapshot_id = max(snapshots, default=-1)
        return [*snapshots.values()][-1:] + [
            path for batch_id, path in changes.items() if batch_id > last_snapshot_id
        ]
