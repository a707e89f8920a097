"""Approximate k-NN graph, refined by NN-descent (Dong, Charikar and Li, 2011) until its links reach a target recall.

Each round groups the vectors into small cells and compares all pairs within each cell. A local-join cell holds a node
with some of its neighbours and reverse neighbours, so that neighbours of neighbours are compared. A random-hyperplane
LSH bucket seeds the graph and finds pairs that have no neighbour in common.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    when,
)

from dwellfit.functions.arrays import to_list_array
from dwellfit.functions.draws import DEFAULT_SEED, draw_random_bits, random_hash_expr
from dwellfit.llm.ragged import find_run_starts
from dwellfit.llm.vectors import to_normalized_matrix, rebatch_by_key
from dwellfit.operators.joins import join_aggregate
from dwellfit.runtime import materialize

_log = logging.getLogger(__name__)

SIGNATURE_BITS = 40

# The graph has converged once a round increases the link count by no more than this fraction.
CONVERGENCE_THRESHOLD = 0.005

# The recall audit ignores pairs that are within rounding error of the threshold.
_ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class NeighbourGraph:
    """Search result: the links at or above the threshold (`node`, `other`, `saturated`) and the measured recall.

    A node is saturated if links fill its neighbour list at the maximum size, so it may have more. Recall covers only
    links between unsaturated nodes; the links of saturated nodes are left to an exact comparison.
    """

    links: DataFrame
    recall: float
    rounds: int


@dataclass(frozen=True)
class NeighbourDescent:
    """NN-descent search. List capacity starts at `neighbours` and doubles, up to `max_neighbours`, when links fill it.

    For each node, a round joins `joined_neighbours` list entries and `seed_tables` LSH buckets of about `bucket_rows`
    rows. The search stops once the links between unsaturated nodes have converged and a random sample of `audit_rows`
    such nodes reaches `target_recall` against brute force. It fails if this takes more than `max_rounds`. Both checks
    exclude saturated nodes, so a large cluster of near-duplicates cannot end the search early for the other rows.
    """

    threshold: float
    neighbours: int = 8
    max_neighbours: int = 64
    joined_neighbours: int = 3
    seed_tables: int = 6
    bucket_rows: int = 64
    cell_rows: int = 256
    audit_rows: int = 2048
    target_recall: float = 0.98
    max_rounds: int = 100
    seed: int = DEFAULT_SEED

    def run(self, nodes: DataFrame, width: int) -> NeighbourGraph:
        """Find the links within each `scope`. Each row must have a unique `node` and a non-zero `vector`."""
        panel = self._panel(nodes, width)
        bits = ceil(log2(greatest(count("*") / self.bucket_rows, lit(1)))).alias("bits")
        nodes = join_aggregate(nodes, nodes.groupBy("scope").agg(bits), "scope")
        nodes = materialize(nodes.select("node", "scope", "bits", "vector"))

        knn_df = nodes.selectExpr(
            "node", "node AS other", "0D AS merit", "false AS joined", "0D AS bar"
        ).limit(0)
        is_link = col("merit") >= self.threshold
        is_saturated = coalesce(col("bar") >= self.threshold, lit(False))
        expected, audited_saturated_count = None, None
        for round_idx in range(self.max_rounds):
            prev_knn_df, knn_df = knn_df, materialize(
                self._refined(knn_df, nodes, panel, round_idx)
            )
            if not round_idx:
                continue
            saturated = materialize(
                knn_df.where(is_saturated).select("node").distinct()
            )
            links, prev_links = (
                _exclude_incident_links(df.where(is_link), saturated)
                for df in (knn_df, prev_knn_df)
            )
            link_count = links.count()
            prev_count = prev_links.count()
            _log.info(
                "round %d: %d list entries link unsaturated nodes, %d before",
                round_idx + 1,
                link_count,
                prev_count,
            )
            if link_count > prev_count * (1 + CONVERGENCE_THRESHOLD):
                continue
            # Saturated nodes stay saturated, so the ground truth remains valid until their count changes.
            if (saturated_count := saturated.count()) != audited_saturated_count:
                unsaturated = nodes.join(saturated, "node", "left_anti").withColumn(
                    "copies", lit(1)
                )
                expected = materialize(
                    self._true_link_counts(
                        unsaturated,
                        self._panel(unsaturated, width) if saturated_count else panel,
                    )
                )
                audited_saturated_count = saturated_count
            recall = _compute_mean_recall(
                links.groupBy("node").agg(count("*").alias("found")), expected
            )
            _log.info("round %d: audited recall %.4f", round_idx + 1, recall)
            if recall >= self.target_recall:
                all_links = knn_df.where(is_link).select(
                    "node", "other", is_saturated.alias("saturated")
                )
                return NeighbourGraph(all_links, recall, round_idx + 1)
        raise RuntimeError(
            f"the neighbour graph did not reach its target recall in {self.max_rounds} rounds"
        )

    def audit_counts(self, nodes: DataFrame, width: int) -> float:
        """Return the mean recall of the `found` link counts on a sample, weighting each neighbour by its `copies`."""
        expected = self._true_link_counts(nodes, self._panel(nodes, width))
        return _compute_mean_recall(nodes.select("node", "found"), expected)

    def _panel(self, nodes: DataFrame, width: int) -> Broadcast[_AuditSample]:
        shuffled = nodes.select("node", "scope", "vector").orderBy(
            expr(random_hash_expr("node", "audit", self.seed))
        )
        return nodes.sparkSession.sparkContext.broadcast(
            _AuditSample.of(shuffled.limit(self.audit_rows).toArrow(), width)
        )

    def _true_link_counts(
        self, nodes: DataFrame, panel: Broadcast[_AuditSample]
    ) -> DataFrame:
        """Compute brute-force link counts, weighted by `copies`, for each sampled node that has links."""
        count_fn = partial(
            _count_audit_links, panel, self.threshold + _ROUNDING_TOLERANCE
        )
        counts = nodes.select("node", "scope", "vector", "copies").mapInArrow(
            count_fn, "node bigint, links bigint"
        )
        return counts.groupBy("node").agg(F.sum("links").alias("expected"))

    def _refined(
        self,
        knn_df: DataFrame,
        nodes: DataFrame,
        panel: Broadcast[_AuditSample],
        round_idx: int,
    ) -> DataFrame:
        """Run one round. `joined` marks entries already used in a local join; `bar` is a full list's lowest score."""
        join_rank = row_number().over(
            Window.partitionBy("node").orderBy("joined", desc("merit"), "other")
        )
        knn_df = knn_df.withColumn("chosen", join_rank <= self.joined_neighbours)
        assignments = _build_neighbourhoods(knn_df.where("chosen")).union(
            self._buckets(nodes, panel, round_idx)
        )
        members = (
            self._in_small_cells(materialize(assignments), round_idx)
            .join(nodes.select("node", "vector"), "node")
            .join(knn_df.select("node", "bar").distinct(), "node", "left")
        )
        compare_fn = partial(self._compare_cells, panel.value.vectors.shape[1])
        cells = members.repartition("cell").sortWithinPartitions("cell", "node")
        candidates = cells.mapInArrow(
            compare_fn, "node bigint, other bigint, merit double"
        )
        existing = knn_df.selectExpr(
            "node", "other", "merit", "joined OR chosen AS joined"
        )
        return self._shortlisted(
            existing.union(candidates.withColumn("joined", lit(False)))
        )

    def _buckets(
        self, nodes: DataFrame, panel: Broadcast[_AuditSample], round_idx: int
    ) -> DataFrame:
        signature_fn = partial(
            _compute_lsh_signatures, panel, self.seed_tables, (self.seed, round_idx)
        )
        signatures = nodes.mapInArrow(
            signature_fn,
            "node bigint, scope bigint, bits bigint, patterns array<bigint>",
        )
        cell_sql = "xxhash64(scope, table, pattern % shiftleft(1L, INT(bits))) AS cell"
        exploded = signatures.select(
            "*", posexplode("patterns").alias("table", "pattern")
        )
        return exploded.where("bits > 0 OR table = 0").selectExpr(
            cell_sql, "node", "true AS fresh"
        )

    def _in_small_cells(self, assignments: DataFrame, round_idx: int) -> DataFrame:
        """Keep the cells that have new pairs to compare, and split oversized ones using a per-round salt."""
        cells = assignments.groupBy("cell").agg(
            count("*").alias("size"), bool_or("fresh").alias("live")
        )
        salt_sql = (
            f"pmod(xxhash64(node, cell, {round_idx}), ceil(size / {self.cell_rows}))"
        )
        active = join_aggregate(assignments, cells.where("live AND size > 1"), "cell")
        return active.selectExpr(f"xxhash64(cell, {salt_sql}) AS cell", "node")

    def _compare_cells(
        self, width: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each node's candidate neighbours from its cell. Cells of equal size are stacked and scored together."""
        for members in rebatch_by_key(batches, "cell"):
            node_ids = members["node"].to_numpy()
            min_scores = members["bar"].fill_null(-np.inf).to_numpy()
            vectors = to_normalized_matrix(members["vector"], width)
            cell_starts = find_run_starts(members["cell"].to_numpy())
            sizes = np.diff(cell_starts, append=len(node_ids))
            candidates = []
            for size in np.unique(sizes):
                rows = cell_starts[sizes == size, None] + np.arange(size)
                scores = self._merits(node_ids[rows], vectors[rows])
                sorted_scores = np.sort(scores, axis=2)
                upper, lower = (
                    sorted_scores[:, :, [-min(k, size)]]
                    for k in (self.neighbours, self.max_neighbours)
                )
                is_top_k = scores >= np.clip(self.threshold, lower, upper)
                cell, src, dst = np.nonzero(
                    is_top_k & (scores > min_scores[rows][:, :, None])
                )
                candidates.append(
                    (
                        node_ids[rows[cell, src]],
                        node_ids[rows[cell, dst]],
                        scores[cell, src, dst],
                    )
                )
            yield pa.record_batch(
                list(map(np.concatenate, zip(*candidates))),
                names=["node", "other", "merit"],
            )

    def _merits(self, node_ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        """Score all pairs in stacked cells: the cosine similarity for non-links, or a priority above 1 for links.

        Priorities only matter when a list overflows. Links are then priority-sampled by cosine distance (Duffield,
        Lund and Thorup, 2007), since keeping only the nearest would disconnect dense clusters from each other.
        """
        scores = vectors @ vectors.mT
        scores[node_ids[:, :, None] == node_ids[:, None, :]] = -np.inf
        link_idx = cell, src, dst = np.nonzero(scores >= self.threshold)
        node_hashes = draw_random_bits(node_ids, self.seed, 0, 64)
        draws = (
            draw_random_bits(
                node_hashes[cell, src] ^ node_ids[cell, dst], self.seed, 1, 32
            )
            + 1
        )
        scores[link_idx] = (
            2 + (1 + _ROUNDING_TOLERANCE - scores[link_idx]) * 2**32 / draws
        )
        return scores

    def _shortlisted(self, entries: DataFrame) -> DataFrame:
        """Keep each node's top k entries, doubling k until it exceeds the link count or reaches `max_neighbours`."""
        pairs = entries.repartition("node").groupBy("node", "other")
        rank_window = Window.partitionBy("node").orderBy(desc("merit"), "other")
        full_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        link_count = count_if(col("merit") >= self.threshold).over(full_window)
        doublings = ceil(log2(greatest((link_count + 1) / self.neighbours, lit(1))))
        return (
            pairs.agg(F.max("merit").alias("merit"), bool_or("joined").alias("joined"))
            .withColumn("place", row_number().over(rank_window))
            .withColumn(
                "places",
                least(self.neighbours * 2**doublings, lit(self.max_neighbours)),
            )
            .where("place <= places")
            .withColumn(
                "bar",
                F.max(when(expr("place = places"), col("merit"))).over(full_window),
            )
            .drop("place", "places")
        )


@dataclass(frozen=True)
class _AuditSample:
    """Node IDs, scopes and normalized vectors of the sample used to measure recall."""

    nodes: np.ndarray
    scopes: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> _AuditSample:
        return cls(
            rows["node"].to_numpy(),
            rows["scope"].to_numpy(),
            to_normalized_matrix(rows["vector"], width),
        )


def _exclude_incident_links(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Drop the links that have either endpoint in `nodes`."""
    return links.join(nodes, "node", "left_anti").join(
        nodes.toDF("other"), "other", "left_anti"
    )


def _compute_mean_recall(found: DataFrame, expected: DataFrame) -> float:
    recalls = expected.join(found, "node", "left").selectExpr(
        "least(coalesce(found, 0) / expected, 1) AS share"
    )
    return recalls.selectExpr("coalesce(avg(share), 1D)").first()[0]


def _build_neighbourhoods(entries: DataFrame) -> DataFrame:
    """Build the local-join cells by assigning both endpoints of each entry to the cell of each endpoint."""
    endpoints = entries.selectExpr(
        "explode(array(node, other)) AS pivot", "array(node, other) AS ends", "joined"
    )
    assignments = endpoints.selectExpr(
        "xxhash64(pivot) AS cell", "explode(ends) AS node", "joined"
    )
    return assignments.groupBy("cell", "node").agg((~bool_and("joined")).alias("fresh"))


def _compute_lsh_signatures(
    panel: Broadcast[_AuditSample],
    tables: int,
    seed: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute one random-hyperplane LSH signature per hash table for each vector.

    Hyperplanes of even-numbered tables pass through the origin, so they rarely separate a linked pair. The rest pass
    through the sample mean, so they split the vectors evenly even if all of them point in a similar direction.
    """
    mean = panel.value.vectors.sum(axis=0) / max(len(panel.value.nodes), 1)
    planes = np.random.default_rng(seed).standard_normal(
        (len(mean), tables * SIGNATURE_BITS)
    )
    offsets = mean @ planes * np.repeat(np.arange(tables) % 2, SIGNATURE_BITS)
    for batch in batches:
        sign_bits = to_normalized_matrix(batch["vector"], len(mean)) @ planes > offsets
        signatures = sign_bits.reshape(len(batch), tables, SIGNATURE_BITS) @ (
            1 << np.arange(SIGNATURE_BITS)
        )
        yield batch.drop_columns("vector").append_column(
            "patterns", to_list_array(signatures)
        )


def _count_audit_links(
    panel: Broadcast[_AuditSample], threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sample = panel.value
    link_counts = np.zeros(len(panel.value.nodes), np.int64)
    for batch in batches:
        copies = batch["copies"].to_numpy().astype(np.int64)
        for start in range(0, len(batch), 1024):
            chunk = _AuditSample.of(batch.slice(start, 1024), sample.vectors.shape[1])
            src, dst = np.nonzero(sample.vectors @ chunk.vectors.T >= threshold)
            is_linked = (sample.scopes[src] == chunk.scopes[dst]) & (
                sample.nodes[src] != chunk.nodes[dst]
            )
            np.add.at(link_counts, src[is_linked], copies[start + dst[is_linked]])
    yield pa.record_batch(
        {"node": sample.nodes[link_counts > 0], "links": link_counts[link_counts > 0]}
    )
