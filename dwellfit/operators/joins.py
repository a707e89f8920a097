"""Join strategies for skewed join keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dwellfit.functions.sql import ident
from dwellfit.runtime import materialize, task_slots

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 * 2**20

# Keys that account for at least this fraction of the rows are salted, so there are at most 100 hot keys.
HOT_KEY_FRACTION = 0.01
SALTS_PER_SLOT = 4


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Return the lookup table materialized with a broadcast hint if it is small enough, or unchanged otherwise.

    Size is measured on the executors, so no data is collected to the driver until it is known to fit.
    """
    limited_df = materialize(lookup_df.limit(MAX_BROADCAST_ROWS + 1))
    num_rows, num_bytes = limited_df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return (
        broadcast(limited_df)
        if num_rows <= MAX_BROADCAST_ROWS and num_bytes <= MAX_BROADCAST_BYTES
        else lookup_df
    )


def join_aggregate(rows: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    """Inner join `rows` to an aggregate that has one row per key.

    Spark only splits a skewed partition if neither side is aggregated in the join stage, so `summary` is materialized first.
    """
    return rows.join(materialize(summary), key)


def salted_join(
    skewed_df: DataFrame, lookup_df: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join on an integer key that is unique in `lookup_df` but may be skewed in `skewed_df`.

    A single-pass sketch detects hot keys. Their rows are salted with a hash of `spread_by`, which should
    vary within each key, and only the matching lookup rows are replicated for each salt value.
    """
    hot_keys = (
        skewed_df.selectExpr(f"{ident(key)} AS key")
        .dropna()
        .freqItems(["key"], HOT_KEY_FRACTION)
        .first()[0]
    )
    is_hot = (
        f"{ident(key)} IN ({', '.join(f'{value}L' for value in hot_keys)})"
        if hot_keys
        else "false"
    )
    num_salts_expr = (
        f"IF({is_hot}, {SALTS_PER_SLOT * task_slots(skewed_df.sparkSession)}, 1)"
    )
    salted_df = skewed_df.selectExpr(
        "*", f"INT(pmod(xxhash64({ident(spread_by)}), {num_salts_expr})) AS salt"
    )
    replicated_df = lookup_df.selectExpr(
        "*", f"explode(sequence(0, {num_salts_expr} - 1)) AS salt"
    )
    return salted_df.join(replicated_df, [key, "salt"]).drop("salt")
