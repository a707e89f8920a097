"""Exact Jaccard self-join on word shingles, using prefix filtering with multiple global orderings (Rong et al., 2013).

If two sets meet the threshold, their prefixes overlap under any global ordering of the shingles. Candidate pairs are
generated from the first ordering, pruned by each additional ordering, and only then verified against the full sets.
Every ordering starts with the shingles unique to one set. These can never match, so they are counted but not stored.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    monotonically_increasing_id,
    struct,
)

from dwellfit.functions.sql import to_aliased_columns
from dwellfit.llm.components import connected_components
from dwellfit.llm.shingles import build_shingle_sets
from dwellfit.llm.texts import select_keyed_texts
from dwellfit.operators.joins import broadcast_if_small, join_aggregate
from dwellfit.runtime import materialize, temporary_defaults

# Number of shingles sampled per document during screening, as a multiple of its prefix length.
SCREENING_MARGIN = 1.6

# Approximate number of sets per block when joining the sets that share a prefix shingle.
BLOCK_SETS = 1000

# Each expensive step ends in a checkpoint, after which its shuffle files only waste executor disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `threshold`.

    The threshold is checked with integer arithmetic, so pairs exactly at the threshold match. Shingles are compared by
    64-bit hash. Texts that are null or contain no words have an empty set and never match. Each row is treated as a
    separate document, even if its key is null or duplicated. Columns other than the key and the text are ignored.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.orders < 2 or not 0 < self.threshold <= 1:
            raise ValueError(
                "needs at least one word per shingle, two orders, and a threshold above 0 and up to 1"
            )

    def groups(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's key, `n_shingles` and `component_id`, the smallest key in its connected component.

        Each set is first compared with one hub per prefix shingle, which connects a cluster of near-duplicates in
        linear time. The remaining candidate pairs are then verified, skipping those already in the same component.
        """
        isolated_docs, candidate_docs, set_groups, records = self._index(
            select_keyed_texts(documents, key, text)
        )
        postings = self._postings(records)
        components = connected_components(
            self._verified(_generate_hub_pairs(postings), records)
        )
        pending_pairs = materialize(
            _generate_cross_component_pairs(_attach_components(postings, components))
        )
        if not pending_pairs.isEmpty():
            pending_nodes = broadcast_if_small(
                pending_pairs.selectExpr("explode(array(a, b)) AS node").distinct()
            )
            new_edges = materialize(
                self._verified(
                    pending_pairs, records.join(pending_nodes, "node", "left_semi")
                )
            )
            if not new_edges.isEmpty():
                components = connected_components(
                    components.toDF("a", "b").union(new_edges.select("a", "b"))
                )

        set_groups = materialize(_attach_components(set_groups, components))
        component_ids = set_groups.groupBy("component").agg(
            *to_aliased_columns(component_id="min(first_key)")
        )
        return (
            candidate_docs.join(
                join_aggregate(set_groups, component_ids, "component").select(
                    "digest", "component_id"
                ),
                "digest",
                "left",
            )
            .selectExpr("key", "size", "coalesce(component_id, key)")
            .union(isolated_docs.select("key", "size", "key"))
            .toDF(key, "n_shingles", "component_id")
        )

    def links(
        self, documents: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return matching pairs as `left_id`, `right_id` and `similarity`, with the smaller key on the left.

        Documents with identical sets are each paired with the one with the smallest key, which represents them in all
        other pairs. Near-duplicates produce one row per pair, so prefer `groups` when clusters may be large.
        """
        _, candidate_docs, set_groups, records = self._index(
            select_keyed_texts(documents, key, text)
        )
        pairs = _generate_cross_component_pairs(
            self._postings(records).withColumn("component", col("node"))
        )
        near_matches = (
            self._verified(pairs, records)
            .join(set_groups.selectExpr("node AS a", "first_key AS key_a"), "a")
            .join(set_groups.selectExpr("node AS b", "first_key AS key_b"), "b")
            .selectExpr(
                "least(key_a, key_b) AS left_id",
                "greatest(key_a, key_b) AS right_id",
                "similarity",
            )
        )
        exact_matches = candidate_docs.join(
            set_groups.select("digest", "first_key"), "digest"
        ).selectExpr("first_key", "key", "1D")
        return near_matches.union(exact_matches).where("left_id < right_id")

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(10**6)

    @property
    def _least_overlap(self) -> str:
        """SQL expression for the minimum overlap that a set of `size` shingles needs to match another set."""
        return f"(size * {self._ratio.numerator} + {self._ratio.denominator - 1}) DIV {self._ratio.denominator}"

    def _index(
        self, texts: DataFrame
    ) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Return the screened-out rows, the candidate rows, their distinct sets, and the records of matchable sets."""
        with temporary_defaults(texts.sparkSession, _SHUFFLE_CLEANUP_CONF):
            key_counts = texts.groupBy("key").count()
            isolated_docs = materialize(
                self._loners(texts).join(
                    key_counts.where("count = 1"), "key", "left_semi"
                )
            )
            candidate_keys = broadcast_if_small(
                key_counts.join(isolated_docs, "key", "left_anti").selectExpr(
                    "key AS wanted"
                )
            )
            candidate_docs = build_shingle_sets(
                texts.join(candidate_keys, expr("key <=> wanted"), "left_semi"),
                self.shingle_words,
            )
            candidate_docs = materialize(
                candidate_docs.withColumn("node", monotonically_increasing_id())
            )
            representative_aggs = to_aliased_columns(
                node="min(node)", first_key="min(key)"
            )
            set_groups = materialize(
                candidate_docs.where("size > 0")
                .groupBy("digest")
                .agg(*representative_aggs)
            )
            distinct_sets = candidate_docs.join(
                broadcast_if_small(set_groups.select("node")), "node", "left_semi"
            )
            return (
                isolated_docs,
                candidate_docs.select("key", "size", "digest"),
                set_groups,
                materialize(self._records(distinct_sets)),
            )

    def _loners(self, texts: DataFrame) -> DataFrame:
        """Find documents that cannot match because they have enough unique shingles to fill their prefix.

        Counting a fixed fraction of the hash space across the corpus proves this for most documents. The rest proceed
        to the full join, so the fraction affects only performance.
        """
        sample_fraction = min(1.0, SCREENING_MARGIN * (1 - self.threshold))
        postings = build_shingle_sets(
            texts, self.shingle_words, sample_fraction
        ).selectExpr("*", "explode(shingles) AS shingle")
        shingle_stats = postings.groupBy("shingle").agg(
            *to_aliased_columns(holders="count(*)", key="min(key)", size="min(size)")
        )
        unique_counts = (
            shingle_stats.where("holders = 1").groupBy("key", "size").count()
        )
        return unique_counts.where(f"size - count < {self._least_overlap}").select(
            "key", "size"
        )

    def _records(self, shingle_sets: DataFrame) -> DataFrame:
        """Build the prefix-filter record for each set.

        `shared` lists the shingles that also occur in other sets, rarest first, and its first `lead` elements are in
        the prefix. `prefixes` holds the prefixes under the additional orderings.
        """
        postings = shingle_sets.select(
            "node", "size", explode("shingles").alias("shingle")
        )
        frequencies = (
            postings.groupBy("shingle")
            .agg(count("*").alias("frequency"))
            .where("frequency > 1")
        )
        entries = collect_list(struct("frequency", "shingle")).alias("entries")
        prefix_exprs = (
            f"slice(sort_array(transform(entries, entry -> {_sort_key(ordering)})), 1, lead)"
            for ordering in range(1, self.orders)
        )
        return (
            join_aggregate(postings, frequencies, "shingle")
            .groupBy("node", "size")
            .agg(entries)
            .withColumn("lead", expr(f"INT(size(entries) - {self._least_overlap} + 1)"))
            .where("lead > 0")
            .selectExpr(
                "node",
                "size",
                "lead",
                "sort_array(entries).shingle AS shared",
                f"array({', '.join(prefix_exprs)}) AS prefixes",
            )
        )

    def _postings(self, records: DataFrame) -> DataFrame:
        """Build an inverted index of the prefixes under the first ordering.

        `reach` is the positional filter bound: the maximum size of a matching set if this is the first common shingle.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        return records.selectExpr(
            "node",
            "size",
            "size(shared) AS sharing",
            "posexplode(slice(shared, 1, lead)) AS (position, shingle)",
        ).selectExpr(
            "shingle",
            "node",
            "size",
            f"(sharing - position) * {numerator + denominator}L DIV {numerator} - size AS reach",
        )

    def _verified(self, pairs: DataFrame, records: DataFrame) -> DataFrame:
        """Return the candidate pairs (`a`, `b`) that pass every additional prefix filter and meet the threshold.

        Hubs are on side `a`, which uses plain joins so that Spark can split skewed partitions.
        """
        numerator, denominator = self._ratio.as_integer_ratio()
        prefix_filter = " AND ".join(
            f"arrays_overlap(prefixes_a[{i}], prefixes[{i}])"
            for i in range(self.orders - 1)
        )
        return (
            pairs.join(records.selectExpr("node AS a", "prefixes AS prefixes_a"), "a")
            .join(records.withColumnRenamed("node", "b"), "b")
            .where(prefix_filter)
            .join(
                records.selectExpr("node AS a", "size AS size_a", "shared AS shared_a"),
                "a",
            )
            .selectExpr(
                "a",
                "b",
                "size_a + size AS sizes",
                "size(array_intersect(shared_a, shared)) AS overlap",
            )
            .where(f"overlap * {numerator + denominator}L >= sizes * {numerator}")
            .selectExpr("a", "b", "overlap / (sizes - overlap) AS similarity")
        )


def _sort_key(ordering: int) -> str:
    """Return the SQL sort key for an additional ordering: a frequency bucket, then a hash specific to the ordering.

    Each successive ordering uses coarser frequency buckets.
    """
    frequency_bucket = f"floor(log2(entry.frequency) / {3 * ordering})"
    return f"shiftleft({frequency_bucket}, 56) + shiftrightunsigned(xxhash64(entry.shingle, {ordering}), 8)"


def _attach_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _generate_hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each set with the hub of each of its prefix shingles: the set in which it appears relatively earliest."""
    hub_agg = expr("max(struct(reach / size AS merit, node, size, reach)) AS hub")
    hubs = postings.groupBy("shingle").agg(hub_agg)
    pairs = join_aggregate(postings, hubs, "shingle").where("node != hub.node")
    return (
        pairs.where("size <= hub.reach AND hub.size <= reach")
        .selectExpr("hub.node AS a", "node AS b")
        .distinct()
    )


def _generate_cross_component_pairs(postings: DataFrame) -> DataFrame:
    """Generate all candidate pairs whose sets are in different components.

    For each shingle, only sets outside its largest component probe for matches, which avoids self-joining that
    component. The join is salted by block to distribute frequent shingles across tasks.
    """
    component_stats = postings.groupBy("shingle", "component").agg(
        count("*").alias("sets"), F.min("size").alias("smallest")
    )
    shingle_stats = component_stats.groupBy("shingle").agg(
        count("*").alias("components"),
        F.max(struct("sets", "component"))["component"].alias("largest"),
        F.min("smallest").alias("smallest"),
        ceil(F.sum("sets") / BLOCK_SETS).alias("blocks"),
    )
    candidates = materialize(
        join_aggregate(
            postings, shingle_stats.where("components > 1"), "shingle"
        ).where("reach >= smallest")
    )
    probes = candidates.where("component != largest").selectExpr(
        "shingle",
        "explode(sequence(0, blocks - 1)) AS block",
        "struct(node, size, reach, component) AS visitor",
    )
    return (
        candidates.withColumn("block", expr("pmod(xxhash64(node), blocks)"))
        .join(probes, ["shingle", "block"])
        .where("component = largest OR component < visitor.component")
        .where("size <= visitor.reach AND visitor.size <= reach")
        .selectExpr(
            "least(node, visitor.node) AS a", "greatest(node, visitor.node) AS b"
        )
        .distinct()
    )
