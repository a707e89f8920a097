"""Embedding deduplication: link vectors by cosine similarity and keep one per connected component."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, posexplode

from dwellfit.functions.sql import ident, to_aliased_columns, double_literal
from dwellfit.llm.components import connected_components
from dwellfit.llm.nn_descent import NeighbourDescent
from dwellfit.llm.vectors import IS_FINITE_VECTOR_SQL, map_tiles, to_normalized_matrix
from dwellfit.operators.joins import join_aggregate
from dwellfit.runtime import materialize, ship_package

TILE_ROWS = 2048

# Margin added to angle bounds, in radians. It exceeds the rounding error of any arc cosine.
_ANGLE_TOLERANCE = 1e-5

_L2_NORM_SQL = "sqrt(aggregate({0}, 0D, (total, x) -> total + DOUBLE(x) * x))"


def find_near_duplicate_vectors(
    rows: DataFrame,
    descent: NeighbourDescent,
    key: str = "vec_id",
    vector: str = "embedding",
    within: str | None = None,
) -> DataFrame:
    """Return one row per key with `n_links`, `component_id`, `kept` and `audited_recall`.

    `component_id` is the smallest key in the connected component, and `kept` is true for that key. Every link has a
    cosine similarity of at least the threshold, in double precision. The search is approximate and may miss links,
    except for rows whose neighbour list is saturated. `audited_recall` is the lower of the search recall and the recall
    of the final link counts, each measured by brute force on a sample.

    If `within` is set, only rows with equal values in that column can be linked. A row has no links if that value is
    null, or if its vector is null, zero, or contains null or non-finite elements. Short vectors are zero-padded.
    Rows with a null key are dropped. Duplicate keys are reduced to the row with the largest `within` value, with ties
    going to the largest vector.
    """
    ship_package(rows.sparkSession)
    vectors = materialize(_select_valid_vectors(rows, key, vector, within))
    # Collapse exact duplicates into a single node before searching.
    node_aggs = to_aliased_columns(
        node="min(key)", copies="count(*)", vector="min(vector)"
    )
    nodes = materialize(
        vectors.where("usable").groupBy("scope", "digest").agg(*node_aggs)
    )
    width = nodes.selectExpr("coalesce(max(size(vector)), 1)").first()[0]
    graph = descent.run(nodes.select("node", "scope", "vector"), width)

    nodes = _merge_saturated_components(
        _assign_knn_components(graph.links, nodes), descent.threshold, width
    )
    components = nodes.groupBy("component").agg(
        *to_aliased_columns(first="min(node)", crowded="bool_or(saturated)")
    )
    nodes = materialize(join_aggregate(nodes, components, "component"))
    exact_counts = materialize(
        _count_exact_links(nodes.where("crowded"), descent.threshold, width)
    )
    nodes = nodes.join(exact_counts, "node", "left").withColumn(
        "found", expr("coalesce(counted, listed, 0)")
    )
    recall = min(graph.recall, descent.audit_counts(nodes, width))
    link_counts = nodes.selectExpr(
        "scope", "digest", "copies - 1 + found AS n_links", "first"
    )
    return vectors.join(link_counts, ["scope", "digest"], "left").selectExpr(
        f"key AS {ident(key)}",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(first, key) AS component_id",
        "coalesce(first, key) = key AS kept",
        f"{double_literal(recall)} AS audited_recall",
    )


def _select_valid_vectors(
    rows: DataFrame, key: str, vector: str, within: str | None
) -> DataFrame:
    """Deduplicate by key, adding a hash of the group, a 128-bit digest of the vector and a `usable` flag."""
    entry_sql = f"struct({ident(within) if within else 0} AS label, {ident(vector)} AS vector) AS entry"
    keyed_df = rows.selectExpr(f"BIGINT({ident(key)}) AS key", entry_sql).where(
        "key IS NOT NULL"
    )
    return (
        keyed_df.groupBy("key")
        .agg(F.max("entry").alias("entry"))
        .select("key", "entry.*")
        .selectExpr(
            "key",
            "vector",
            "xxhash64(label, label IS NULL) AS scope",
            "struct(xxhash64(vector, size(vector)) AS low, xxhash64(size(vector), vector) AS high) AS digest",
            f"label IS NOT NULL AND {IS_FINITE_VECTOR_SQL} AND exists(vector, x -> x != 0) AS usable",
        )
    )


def _assign_knn_components(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each node's connected `component`, `listed` (the total `copies` of its neighbours) and `saturated` flag."""
    edges = materialize(
        links.selectExpr(
            "least(node, other) AS a", "greatest(node, other) AS b"
        ).distinct()
    )
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
    neighbours_by_node = directed_edges.join(
        nodes.selectExpr("node AS other", "copies"), "other"
    ).groupBy("node")
    members = connected_components(edges).join(
        links.select("node", "saturated").distinct(), "node", "left"
    )
    members = members.join(
        neighbours_by_node.agg(*to_aliased_columns(listed="sum(copies)")), "node"
    )
    filled_cols = to_aliased_columns(
        component="coalesce(component, node)", saturated="coalesce(saturated, false)"
    )
    return materialize(
        nodes.join(members, "node", "left").select(
            *nodes.columns, "listed", *filled_cols
        )
    )


def _merge_saturated_components(
    nodes: DataFrame, threshold: float, width: int
) -> DataFrame:
    """Merge components connected by any link of a saturated node, since its neighbour list may have been truncated.

    Each component's saturated nodes are enclosed in a bounding ball. They are compared, tile by tile, with every node
    of another component within the threshold angle of that ball. Comparison tasks emit only component pairs.
    """
    all_nodes = nodes.select("node", "scope", "component", "saturated", "vector")
    saturated = all_nodes.where("saturated")
    if saturated.isEmpty():
        return nodes
    balls = _compute_bounding_balls(saturated, width)
    candidate_fn = partial(_find_candidates_in_tile, threshold, width)
    candidates = materialize(
        _map_all_pairs(
            balls, all_nodes, "scope", candidate_fn, "component bigint, node bigint"
        )
    )
    if candidates.isEmpty():
        return nodes
    candidates = materialize(
        candidates.join(nodes.selectExpr("node", "component AS home", "vector"), "node")
    )
    edge_fn = partial(_find_component_edges_in_tile, threshold, width)
    component_edges = _map_all_pairs(
        saturated, candidates, "component", edge_fn, "a bigint, b bigint"
    ).distinct()
    merged_df = nodes.join(
        connected_components(component_edges).toDF("component", "merged"),
        "component",
        "left",
    )
    return materialize(
        merged_df.withColumn("component", coalesce("merged", "component")).drop(
            "merged"
        )
    )


def _compute_bounding_balls(members: DataFrame, width: int) -> DataFrame:
    """Return each component (as `node`) with its `scope`, `centre` and `radius`, the largest angle to a member."""

    def compute_angles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cosines = np.einsum(
                "ij,ij->i",
                to_normalized_matrix(batch["vector"], width),
                to_normalized_matrix(batch["centre"], width),
            )
            yield batch.select(["component", "scope"]).append_column(
                "angle", pa.array(np.arccos(cosines.clip(-1, 1)))
            )

    centroids = materialize(_compute_centroids(members))
    angles = members.join(centroids, "component").mapInArrow(
        compute_angles, "component bigint, scope bigint, angle double"
    )
    radii = angles.groupBy("component", "scope").agg(F.max("angle").alias("radius"))
    return materialize(
        radii.join(centroids, "component").withColumnRenamed("component", "node")
    )


def _compute_centroids(members: DataFrame) -> DataFrame:
    """Compute each component's mean direction. A zero mean falls back to an axis, as bounds hold for any `centre`."""
    with_norms = members.selectExpr(
        "component", "vector", f"{_L2_NORM_SQL.format('vector')} AS norm"
    )
    sums = with_norms.select("component", "norm", posexplode("vector")).groupBy(
        "component", "pos"
    )
    sums = sums.agg(expr("coalesce(sum(try_divide(col, norm)), 0D) AS total")).groupBy(
        "component"
    )
    centroids = sums.agg(
        expr("sort_array(collect_list(struct(pos, total))).total AS centre")
    )
    return centroids.selectExpr(
        "component", "IF(exists(centre, x -> x != 0), centre, array(1D)) AS centre"
    )


def _map_all_pairs(
    left: DataFrame,
    right: DataFrame,
    key: str,
    tile_fn: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `tile_fn` to the tiled cross product for each key. Each left-right `node` pair is in exactly one tile."""
    row_blocks, column_blocks = (
        df.groupBy(key).agg(expr(f"ceil(count(*) / {TILE_ROWS}) AS {name}"))
        for df, name in ((left, "rows"), (right, "columns"))
    )
    grid_sizes = row_blocks.join(column_blocks, key)
    left = join_aggregate(left, grid_sizes, key).selectExpr(
        "*",
        "pmod(xxhash64(node), rows) AS row",
        "explode(sequence(0L, columns - 1)) AS column",
    )
    right = join_aggregate(right, grid_sizes, key).selectExpr(
        "*",
        "explode(sequence(0L, rows - 1)) AS row",
        "pmod(xxhash64(node), columns) AS column",
    )
    # Both sides may derive from the same DataFrame, so re-alias the columns to avoid ambiguous references.
    return map_tiles(
        left.toDF(*left.columns),
        right.toDF(*right.columns),
        (key, "row", "column"),
        tile_fn,
        schema,
    )


def _find_candidates_in_tile(
    threshold: float, width: int, balls: pa.Table, nodes: pa.Table
) -> pa.Table:
    """Find other components' nodes in range of each ball. Saturated pairs use only the lower component ID's ball."""
    ball_component = balls["node"].to_numpy()[:, None]
    node_component = nodes["component"].to_numpy()
    cosines = (
        to_normalized_matrix(balls["centre"], width)
        @ to_normalized_matrix(nodes["vector"], width).T
    )
    max_angle = (
        balls["radius"].to_numpy()[:, None] + math.acos(threshold) + _ANGLE_TOLERANCE
    )
    is_eligible = np.where(
        nodes["saturated"].to_numpy(),
        ball_component < node_component,
        ball_component != node_component,
    )
    ball_idx, node_idx = np.nonzero(
        is_eligible & ((cosines >= np.cos(max_angle)) | (max_angle >= math.pi))
    )
    return pa.table(
        {
            "component": ball_component[ball_idx, 0],
            "node": nodes["node"].to_numpy()[node_idx],
        }
    )


def _find_component_edges_in_tile(
    threshold: float, width: int, members: pa.Table, near: pa.Table
) -> pa.Table:
    """Return an edge from the members' component to each other component that has a node linked to a member."""
    cosines = (
        to_normalized_matrix(members["vector"], width)
        @ to_normalized_matrix(near["vector"], width).T
    )
    linked_components = np.unique(
        near["home"].to_numpy()[(cosines >= threshold).any(axis=0)]
    )
    return pa.table(
        {
            "a": near["component"].to_numpy()[: len(linked_components)],
            "b": linked_components,
        }
    )


def _count_exact_links(members: DataFrame, threshold: float, width: int) -> DataFrame:
    """Count each node's links exactly, weighted by `copies`, for components that contain a saturated node.

    Core nodes, those within half the threshold angle of the centroid, are all linked to each other and need no pairwise
    comparison. The remaining (fringe) nodes are compared with every member, tile by tile. Tasks emit counts, not pairs.
    """
    if members.isEmpty():
        return members.selectExpr("node", "0L AS counted")
    members = members.selectExpr(
        "node",
        "component",
        "copies",
        "vector",
        f"{_L2_NORM_SQL.format('vector')} AS norm",
    )
    dot_product_sql = "aggregate(zip_with(vector, centre, (x, y) -> coalesce(x * y, 0)), 0D, (total, x) -> total + x)"
    min_cosine = double_literal(math.sqrt((1 + threshold) / 2) + 1e-9)
    is_core_sql = f"{dot_product_sql} > {min_cosine} * norm * {_L2_NORM_SQL.format('centre')} AND norm > 0 AS core"
    members = join_aggregate(members, _compute_centroids(members), "component")
    members = materialize(
        members.selectExpr("node", "component", "copies", "vector", is_core_sql)
    )

    sizes = members.groupBy("component").agg(
        expr("sum(IF(core, copies, 0)) AS core_copies"),
        expr(f"ceil(count_if(NOT core) / {TILE_ROWS}) AS rows"),
        expr(f"ceil(count(*) / {TILE_ROWS}) AS columns"),
    )
    members = materialize(join_aggregate(members, sizes, "component"))
    fringe = members.where("NOT core").selectExpr(
        "*",
        "pmod(xxhash64(node), rows) AS row",
        "explode(sequence(0L, columns - 1)) AS column",
    )
    all_members = members.where("rows > 0").selectExpr(
        "*",
        "explode(sequence(0L, rows - 1)) AS row",
        "pmod(xxhash64(node), columns) AS column",
    )
    count_fn = partial(_count_links_in_tile, threshold, width)
    tile_counts = map_tiles(
        fringe,
        all_members,
        ("component", "row", "column"),
        count_fn,
        "node bigint, counted bigint",
    )
    core_counts = members.where("core").selectExpr("node", "core_copies - copies")
    return (
        tile_counts.union(core_counts)
        .groupBy("node")
        .agg(F.sum("counted").alias("counted"))
    )


def _count_links_in_tile(
    threshold: float, width: int, fringe: pa.Table, members: pa.Table
) -> pa.Table:
    """Count links for each fringe node, and also for core members, which never appear on the row side of a tile."""
    fringe_ids = fringe["node"].to_numpy()
    member_ids = members["node"].to_numpy()
    is_core = members["core"].to_numpy()
    cosines = (
        to_normalized_matrix(fringe["vector"], width)
        @ to_normalized_matrix(members["vector"], width).T
    )
    is_linked = (cosines >= threshold) & (fringe_ids[:, None] != member_ids)
    counts = np.append(
        is_linked @ members["copies"].to_numpy(),
        (fringe["copies"].to_numpy() @ is_linked)[is_core],
    )
    return pa.table(
        {"node": np.append(fringe_ids, member_ids[is_core]), "counted": counts}
    )
