"""Helpers for reading tables as file streams and running streaming queries over all available input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from dwellfit.functions.sql import ident, to_aliased_columns
from dwellfit.runtime import temporary_defaults
from dwellfit.sources.paths import escape_glob
from dwellfit.sources.tables import SCHEMAS, table_path
from dwellfit.sources.versions import UpsertTable

# A backlog is processed in micro-batches of roughly this size.
MAX_BYTES_PER_BATCH = 64 * 2**30

# State grows with the number of distinct keys, so store it off-heap unless the session overrides these settings.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream using its declared schema.

    The file source requires a non-glob path to be a directory, so pass a glob, which can also match a single file.
    """
    escaped_path = escape_glob(table_path(data_dir, name))
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", MAX_BYTES_PER_BATCH
    )
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    return reader.option("maxFileAge", "36500d").parquet(
        f"{escaped_path[:-1]}[{escaped_path[-1]}]"
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataStreamWriter:
    """Return a writer that emits each `key` once, no matter how often or how late it is redelivered.

    Spark's built-in deduplication shuffles every duplicate, whereas an aggregation combines them map-side first. A row
    is new if its earliest and latest delivery times are equal; in a streaming query, `now()` is the batch timestamp.
    """
    first_exprs = to_aliased_columns(
        {
            column: f"first({ident(column)})"
            for column in stream.columns
            if column != key
        }
    )
    grouped = stream.selectExpr("*", "now() AS delivered_at").groupBy(ident(key))
    flagged_df = grouped.agg(
        *first_exprs,
        *to_aliased_columns(is_new="min(delivered_at) = max(delivered_at)"),
    )
    return (
        flagged_df.where("is_new")
        .select(*map(ident, stream.columns))
        .writeStream.outputMode("update")
    )


def create_parquet_sink(stream: DataFrame, path: str) -> DataStreamWriter:
    """Return a writer for a Parquet sink. The sink's commit log hides files of uncommitted batches from readers."""
    return stream.writeStream.format("parquet").option("path", path)


def run_available_now(
    spark: SparkSession, writers: Mapping[str, DataStreamWriter], folder: str
) -> None:
    """Run the named streams until all available input is processed. Each is checkpointed under `folder`."""
    queries = []
    try:
        for name, writer in writers.items():
            checkpointed_writer = writer.option(
                "checkpointLocation", f"{folder}/progress/{name}"
            )
            # A query captures the session config at start, so the defaults can be reverted afterwards.
            with temporary_defaults(spark, STATE_SETTINGS):
                queries.append(checkpointed_writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def upsert_aggregate(
    aggregate: DataFrame, keys: Sequence[str], folder: str
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into a stored table, and return the table."""
    table = UpsertTable(
        aggregate.sparkSession, f"{folder}/table", aggregate.schema, keys
    )
    run_available_now(
        table.spark,
        {
            "table": aggregate.writeStream.outputMode("update").foreachBatch(
                table.upsert
            )
        },
        folder,
    )
    return table.read()
