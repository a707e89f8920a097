"""Key-based filtering and deduplication of text tables that avoids shuffling the text where possible."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, to_json

from dwellfit.functions.sql import ident
from dwellfit.llm.columns import pack_passthrough_columns
from dwellfit.operators.joins import broadcast_if_small
from dwellfit.runtime import materialize


def exclude_keys(df: DataFrame, rejected_df: DataFrame, key: str) -> DataFrame:
    """Anti-join `df` with `rejected_df` on `key`. The rejected keys are broadcast if their measured size is small."""
    keys_df = broadcast_if_small(materialize(rejected_df.select(ident(key))))
    return df.join(keys_df, key, "left_anti").select(*map(ident, df.columns))


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key, chosen deterministically from the row values. All rows with a null key are kept."""
    counts_df = df.selectExpr(f"{ident(key)} AS key").groupBy("key").count()
    duplicate_keys_df = materialize(counts_df.where("count > 1").select("key"))
    if duplicate_keys_df.isEmpty():
        return df
    keyed_df = df.select(col(ident(key)).alias("key"), pack_passthrough_columns(df, ()))
    duplicate_keys_df = broadcast_if_small(duplicate_keys_df)
    row_num = row_number().over(
        Window.partitionBy("key").orderBy(to_json("carried").desc())
    )
    deduplicated_df = (
        keyed_df.join(duplicate_keys_df, "key", "left_semi")
        .withColumn("place", row_num)
        .where("place = 1")
    )
    return (
        keyed_df.join(duplicate_keys_df, "key", "left_anti")
        .union(deduplicated_df.drop("place"))
        .select("carried.*")
    )
