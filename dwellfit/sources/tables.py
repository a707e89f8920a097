"""Schemas for the dwelling tables, and helpers for reading and writing versioned Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from dwellfit.dataset import Dataset, split_columns_by_type
from dwellfit.runtime import run_concurrently
from dwellfit.sources.paths import (
    list_complete_versions,
    get_latest_version_path,
    get_next_version_path,
)

LABEL = "price"

# Sort order for feed events. The last event for a listing is its current version.
EVENT_ORDER = ("changed_at", "event_id")

DWELLING_SCHEMA = StructType(
    [
        StructField("area", DoubleType()),
        StructField("bedrooms", LongType()),
        StructField("bathrooms", LongType()),
        StructField("built", LongType()),
        StructField("city", StringType()),
        StructField("kind", StringType()),
        StructField("garage", StringType()),
        StructField("garden", StringType()),
        StructField("distance", DoubleType()),
        StructField(LABEL, LongType()),
    ]
)

DWELLING_PREDICTORS = split_columns_by_type(
    [field for field in DWELLING_SCHEMA if field.name != LABEL]
)

_DWELLING_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in DWELLING_SCHEMA
)
_TREE_NODE_DDL = (
    "node_no int, feature string, threshold double, missing_left boolean, left_child int, right_child int, "
    "samples bigint, node_value double, squared_error double"
)

SCHEMAS = {
    "listings": f"listing_id bigint, {_DWELLING_DDL}",
    "listings_reload": f"listing_id bigint, {_DWELLING_DDL}",
    "appraisals": f"appraisal_id bigint, {_DWELLING_DDL}",
    "listing_lines": "line_id bigint, file_name string, line_text string",
    "listing_feed": f"event_id bigint, listing_id bigint, changed_at timestamp, {_DWELLING_DDL}",
    "valuations": "valuation_id bigint, listing_id bigint, valuer string, estimate double, made_at timestamp",
    "saved_trees": f"tree_id bigint, model_name string, weight double, nodes array<struct<{_TREE_NODE_DDL}>>",
    "price_guide": "term string, effect double, unit string",
}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a Parquet file, a folder of Parquet files, or a folder of versions."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        get_latest_version_path(spark, table_path(data_dir, name))
    )


def to_dwelling_dataset(df: DataFrame, key: str) -> Dataset:
    """Build a Dataset with the ten dwelling columns as predictors and label. Other columns are passed through."""
    return Dataset.of(
        df, key, LABEL, ignore=set(df.columns) - set(DWELLING_SCHEMA.names)
    )


def read_listings(spark: SparkSession, data_dir: str) -> Dataset:
    """Read the training set, including unlabelled rows."""
    return to_dwelling_dataset(read_table(spark, data_dir, "listings"), "listing_id")


def read_listings_with_inferred_schema(spark: SparkSession, data_dir: str) -> Dataset:
    """Read the training set with the schema inferred from its files, for jobs that inspect it."""
    return Dataset.of(
        spark.read.parquet(
            get_latest_version_path(spark, table_path(data_dir, "listings"))
        ),
        "listing_id",
        LABEL,
    )


def read_appraisals(spark: SparkSession, data_dir: str) -> Dataset:
    """Read the test set, including unlabelled rows."""
    return to_dwelling_dataset(
        read_table(spark, data_dir, "appraisals"), "appraisal_id"
    )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table as the next version under `path`, and read it back."""
    return write_new_table(
        frame.coalesce(1) if frame.isLocal() else frame,
        get_next_version_path(frame.sparkSession, path),
    )


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the latest complete version that `write_table` wrote under `path`, or return None if there is none."""
    versions = list_complete_versions(spark, path)
    return spark.read.parquet(f"{path}/{versions[-1]}") if versions else None


def write_new_table(
    frame: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table to a path that must not exist yet, and read it back."""
    frame.write.parquet(path, mode="errorifexists", partitionBy=list(partition_by))
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write independent tables concurrently, each to a subfolder named after its key."""
    spark = next(iter(tables.values())).sparkSession
    write_actions = [
        partial(write_table, df, f"{folder}/{name}") for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_actions)))
