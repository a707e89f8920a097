"""Exact top-k inner product search, using one ball tree per candidate shard.

Query blocks search the shards in waves that grow by a factor of eight. After each wave, a query's k-th best score
becomes the threshold for all shards in the next wave, which prune nodes whose upper bound is below it and return
only better hits. Neither side is broadcast, and a task holds one block and one shard at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from dwellfit.functions.sql import ident, double_literal
from dwellfit.llm import ball_tree
from dwellfit.llm.ball_tree import SENTINEL_SCORE, BallTree, BallTreeSearch
from dwellfit.llm.vectors import IS_FINITE_VECTOR_SQL, map_tiles, to_padded_matrix
from dwellfit.runtime import materialize, ship_package, create_small_df, task_slots

WAVE_GROWTH_FACTOR = 8

# Limits how many times a wave replicates each query, and how many shards it copies per block, to bound the shuffle.
MAX_WAVE_SHARDS = 256

_HITS_SCHEMA = "query_id bigint, id bigint, score bigint"


def quantize_vectors(
    df: DataFrame, scale: float, key_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return `id` and `vector` quantized as `floor(scale * x)`, so inner products are exact and ties deterministic.

    Drops rows with a null key, a null vector, null or non-finite components, or a norm large enough that a score
    could overflow 64 bits. Duplicate keys are deduplicated by keeping the smallest vector.
    """
    return (
        df.selectExpr(
            f"BIGINT({ident(key_col)}) AS id", f"{ident(vector_col)} AS vector"
        )
        .where(f"id IS NOT NULL AND {IS_FINITE_VECTOR_SQL}")
        .where(
            f"aggregate(vector, 0D, (total, x) -> total + pow(abs({double_literal(scale)} * x) + 1, 2)) < {double_literal(2**63)}"
        )
        .groupBy("id")
        .agg(
            expr(
                f"transform(min(vector), x -> floor({double_literal(scale)} * x)) AS vector"
            )
        )
    )


@dataclass(frozen=True)
class TopKSearch:
    """Find the `k` candidates with the largest inner product. The size settings affect performance, not results."""

    k: int
    shard_rows: int = 32_768
    block_rows: int = 16_384
    leaf_rows: int = 256

    def search(self, queries: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return `query_id`, `rank` (one-based), `id` and `score`. Both inputs must come from `quantize_vectors`.

        Ties go to the smaller id, and a query never matches the candidate with the same id. If there are fewer than
        `k` candidates, all are returned. Shorter vectors are zero-padded.
        """
        spark = queries.sparkSession
        ship_package(spark)
        queries = materialize(queries)
        candidates = materialize(candidates)
        num_blocks, query_width = self._parts_and_width(queries, self.block_rows)
        num_shards, candidate_width = self._parts_and_width(candidates, self.shard_rows)
        width = max(query_width, candidate_width, 1)
        trees_df = materialize(self._trees(candidates, num_shards, width))

        top_k_df = create_small_df(spark, [], f"{_HITS_SCHEMA}, rank int")
        wave_start = 0
        while wave_start < num_shards:
            wave_end = min(
                max(1, WAVE_GROWTH_FACTOR * wave_start),
                wave_start + MAX_WAVE_SHARDS,
                num_shards,
            )
            # Block b visits the shards round-robin starting at shard b, so each wave spreads its load over all shards.
            steps = explode(sequence(lit(wave_start), lit(wave_end - 1))).alias("step")
            tiles_df = spark.range(num_blocks).select(col("id").alias("block"), steps)
            kth_hits_df = top_k_df.where(col("rank") == self.k).selectExpr(
                "query_id AS id", "id AS last_id", "score"
            )
            hits_df = map_tiles(
                queries.join(kth_hits_df, "id", "left").select(
                    "*", _hash_bucket("id", num_blocks).alias("block"), steps
                ),
                tiles_df.withColumn(
                    "shard", (col("block") + col("step")) % num_shards
                ).join(trees_df, "shard"),
                ("block", "step"),
                partial(self._search_tile, width),
                _HITS_SCHEMA,
            )
            rank = row_number().over(
                Window.partitionBy("query_id").orderBy(desc("score"), "id")
            )
            top_k_df = materialize(
                top_k_df.drop("rank")
                .union(hits_df)
                .withColumn("rank", rank)
                .where(col("rank") <= self.k)
            )
            wave_start = wave_end
        return top_k_df.select("query_id", "rank", "id", "score")

    def _parts_and_width(self, vectors: DataFrame, max_rows: int) -> tuple[int, int]:
        """Return the partition count and the maximum vector dimension.

        Uses enough partitions to stay within `max_rows` each and, unless they would be tiny, to fill every task slot.
        """
        num_rows, width = vectors.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 0)"
        ).first()
        return (
            max(
                -(-num_rows // max_rows),
                min(task_slots(vectors.sparkSession), num_rows // self.leaf_rows),
                1,
            ),
            width,
        )

    def _trees(self, candidates: DataFrame, num_shards: int, width: int) -> DataFrame:
        def build_tree(shard: pa.Table) -> pa.Table:
            tree = BallTree.build(
                shard["id"].to_numpy(),
                to_padded_matrix(shard["vector"], width),
                self.leaf_rows,
            )
            return tree.to_table().append_column("shard", shard["shard"][:1])

        sharded_df = candidates.withColumn(
            "shard", _hash_bucket("id", num_shards)
        ).repartition(num_shards, "shard")
        return sharded_df.groupBy("shard").applyInArrow(
            build_tree, f"{ball_tree.SCHEMA}, shard bigint"
        )

    def _search_tile(self, width: int, block: pa.Table, shard: pa.Table) -> pa.Table:
        """Seed each query's `k` slots with its current k-th best hit, search the shard and return the updated slots."""
        query_ids = block["id"].to_numpy()
        kth_scores = block["score"].fill_null(SENTINEL_SCORE).to_numpy()[:, None]
        kth_ids = block["last_id"].fill_null(0).to_numpy()[:, None]
        scores = kth_scores.repeat(self.k, axis=1)
        ids = kth_ids.repeat(self.k, axis=1)
        if shard:
            BallTreeSearch(
                BallTree.from_table(shard),
                query_ids,
                to_padded_matrix(block["vector"], width),
                scores,
                ids,
            ).run()
        is_updated = (scores != kth_scores) | (ids != kth_ids)
        return pa.table(
            {
                "query_id": query_ids[np.nonzero(is_updated)[0]],
                "id": ids[is_updated],
                "score": scores[is_updated],
            }
        )


def _hash_bucket(key_col: str, num_buckets: int) -> Column:
    return pmod(xxhash64(key_col), lit(num_buckets))
