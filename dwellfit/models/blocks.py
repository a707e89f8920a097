"""Distributed aggregation of NumPy statistics over a table, the core step of every learner."""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from itertools import chain
from typing import Any

import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from dwellfit.functions.arrays import in_blocks
from dwellfit.runtime import materialize, ship_package, task_slots

# Approximate upper bound on the number of partial results merged by a single process.
FAN_IN = 16

# Multiple partial results are collected unmerged only if their total size is known to be within this limit.
MAX_FETCHED_BYTES = 64 * 2**20

# Materialized blocks are read many times, so each task takes the blocks of up to this many input splits.
SPLITS_PER_TASK = 8

_PICKLED_SCHEMA = StructType([StructField("packed", BinaryType())])

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class BlockedTable:
    """A table that each task reads as an iterator of blocks with a bounded number of rows."""

    spark: SparkSession
    source: DataFrame | RDD
    tasks: int
    read: Callable[[Iterable], Iterator[Any]]
    evened_out: bool = False

    @classmethod
    def scan(cls, frame: DataFrame, tasks: int, width: int) -> BlockedTable:
        """Read `frame` as Arrow table blocks that are small enough to expand to `width` values per row."""
        ship_package(frame.sparkSession)
        return cls(frame.sparkSession, frame, tasks, partial(in_blocks, width=width))

    @property
    def passes_at_once(self) -> int:
        """The number of concurrent passes needed to fill every task slot."""
        return math.ceil(task_slots(self.spark) / self.tasks)

    def map(self, func: Callable[[Any], Any]) -> BlockedTable:
        """Lazily apply `func` to each block."""
        read = self.read
        return replace(self, read=lambda partition: map(func, read(partition)))

    @contextmanager
    def cached(self) -> Iterator[BlockedTable]:
        """Cache the transformed blocks on the executors for repeated passes.

        Caching as an RDD lets the bytes reach Python without first being copied into rows and Arrow batches.
        Lineage is preserved, so blocks on a lost executor are recomputed from the source.
        """
        cached_rdd = self._rdd().persist(StorageLevel.MEMORY_AND_DISK_DESER)
        try:
            yield replace(self, source=cached_rdd, read=iter)
        finally:
            cached_rdd.unpersist()

    def materialized(self) -> BlockedTable:
        """Write the transformed blocks to shared storage so that caches can be rebuilt cheaply.

        If there are more tasks than slots, repartition to a multiple of the slot count so that the last wave of a
        pass does not leave most cores idle.
        """
        serialized_df = self._packed()
        tasks = self.tasks
        slots = task_slots(self.spark)
        if tasks > slots and not self.evened_out:
            tasks = slots * math.ceil(tasks / (slots * SPLITS_PER_TASK))
            serialized_df = serialized_df.repartition(tasks)
        return replace(
            self,
            source=materialize(serialized_df),
            tasks=tasks,
            read=_deserialize,
            evened_out=True,
        )

    def total(
        self,
        compute_stats: Callable[[Any], list],
        combine: Callable[[Any, Any], Any] = operator.add,
        size: int | None = None,
    ) -> list:
        """Compute a list of statistics per block and combine the lists element-wise, in a single job.

        Each task combines its own blocks, and a tree reduction merges the partial results before they are collected.
        The final shuffle is skipped if their `size` in bytes is given and the remaining ones are few and small enough.
        """
        partials = self._per_task(compute_stats, combine)
        tasks = self.tasks
        max_collected = min(max(MAX_FETCHED_BYTES // size, 1), FAN_IN) if size else 1
        while tasks > max_collected:
            tasks = math.ceil(tasks / FAN_IN)
            keyed_rdd = partials.mapPartitionsWithIndex(
                lambda index, partition: (
                    (index // FAN_IN, stats) for stats in partition
                )
            )
            partials = keyed_rdd.reduceByKey(
                lambda *pair: _combine_all(pair, combine), tasks
            ).values()
        return _combine_all(partials.collect(), combine)

    def sums(self, compute_stats: Callable[[Any], list], tasks: int) -> RDD:
        """Return an RDD of `(index, sum)` per statistic in `tasks` partitions, without collecting to the driver."""
        return (
            self._per_task(compute_stats, operator.add)
            .flatMap(enumerate)
            .reduceByKey(operator.add, tasks)
        )

    def to_frame(
        self, to_batches: Callable[[Any], Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        """Convert the blocks back to a DataFrame with the given schema."""
        serialized_df = self.map(lambda block: list(to_batches(block)))._packed()
        return serialized_df.mapInArrow(
            lambda batches: chain.from_iterable(_deserialize(batches)), schema
        )

    def _per_task(
        self, compute_stats: Callable[[Any], list], combine: Callable[[Any, Any], Any]
    ) -> RDD:
        read = self.map(compute_stats).read
        return replace(
            self,
            read=lambda partition: filter(
                None, [_combine_all(read(partition), combine)]
            ),
        )._rdd()

    def _rdd(self) -> RDD:
        if isinstance(self.source, RDD):
            return self.source.mapPartitions(self.read)
        return self._packed().rdd.map(lambda row: pickle.loads(row.packed))

    def _packed(self) -> DataFrame:
        read = self.read
        if isinstance(self.source, RDD):
            return self.spark.createDataFrame(
                self._rdd().map(lambda block: (pickle.dumps(block),)), _PICKLED_SCHEMA
            )
        if read is _deserialize:
            return self.source
        return self.source.mapInArrow(
            lambda batches: map(_serialize, read(batches)), _PICKLED_SCHEMA
        )


def _combine_all(partials: Iterable[list], combine: Callable[[Any, Any], Any]) -> list:
    totals: list = []
    for stats in partials:
        totals = list(map(combine, totals, stats)) if totals else stats
    return totals


def _serialize(value: Any) -> pa.RecordBatch:
    return pa.record_batch({"packed": [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)]})


def _deserialize(batches: Batches) -> Iterator[Any]:
    return (
        pickle.loads(value.as_buffer())
        for batch in batches
        for value in batch["packed"]
    )
