"""Tests for top-k search and near-duplicate vector detection against a brute-force baseline."""

import math

import numpy as np
import pytest

from dwellfit.llm import jobs, near_vectors
from dwellfit.llm.ball_tree import SENTINEL_SCORE, BallTree, BallTreeSearch
from dwellfit.llm.near_vectors import find_near_duplicate_vectors
from dwellfit.llm.nn_descent import NeighbourDescent
from dwellfit.llm.top_k import TopKSearch, quantize_vectors
from dwellfit.runtime import create_small_df
from tests.helpers import fetch
from tests.llm.made_up import find_connected_components, with_clashing_columns

INVALID_EMBEDDINGS = [None, [1.0, None], [math.nan, 1.0], [math.inf, 1.0], [-math.inf]]


def make_embeddings(spark, rows):
    return with_clashing_columns(
        create_small_df(
            spark, rows, "vec_id bigint, embedding array<double>, label int"
        )
    )


def expected_top_k(vectors, query_ids, k):
    rows = []
    for query_id in sorted(query_ids):
        scores = [
            (-sum(a * b for a, b in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in vectors
            if vec_id != query_id
        ]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return rows


def expected_adjacency(vectors, labels, threshold):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )


def generate_clusters(seed, sizes, spread, width=24):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(len(sizes), width))
    return np.repeat(centres, sizes, axis=0) + spread * rng.normal(
        size=(sum(sizes), width)
    )


@pytest.mark.parametrize(
    "search", [TopKSearch(7), TopKSearch(7, shard_rows=40, block_rows=30, leaf_rows=3)]
)
def test_top_k_matches_brute_force_with_ties_duplicates_and_invalid_vectors(
    spark, search
):
    rng = np.random.default_rng(0)
    valid_vectors = [
        *rng.integers(-2, 3, (300, 4)).tolist(),
        *[[2, 2, 2, 2]] * 150,
        [],
        [1],
    ]
    vectors = dict(
        zip(rng.permutation(np.arange(-200, 252)).tolist(), valid_vectors, strict=True)
    )
    vectors |= {900: [10**9 + 1, 1], 901: [10**9 + 1, 2], 2**60: [10**9 + 3, 1]}
    rows = [
        (vec_id, [x + 0.5 for x in vector], 0) for vec_id, vector in vectors.items()
    ]
    rows += [
        (1000 + 4 * n, vector, None)
        for n, vector in enumerate([*INVALID_EMBEDDINGS, [1e30]])
    ]
    rows += [*rows[:9], (None, [9.0], 0)]
    quantized_df = quantize_vectors(make_embeddings(spark, rows), scale=1)
    expected = expected_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 4 == 0], 7
    )
    assert (
        sorted(search.search(quantized_df.where("id % 4 = 0"), quantized_df).collect())
        == expected
    )


@pytest.mark.parametrize("count", [0, 1, 3])
def test_returns_all_candidates_when_fewer_than_k(spark, count):
    quantized_df = quantize_vectors(
        make_embeddings(spark, [(n, [n - 1.0], 0) for n in range(count)]), scale=1
    )
    expected = expected_top_k({n: [n - 1] for n in range(count)}, range(count), 5)
    assert (
        sorted(TopKSearch(5).search(quantized_df, quantized_df).collect()) == expected
    )


def test_ball_tree_prunes_using_bounds_and_shared_score_threshold():
    points = (100 * generate_clusters(0, [64] * 32, spread=0.05, width=8)).astype(
        np.int64
    )
    ids = np.arange(len(points))
    tree = BallTree.build(ids, points, leaf_rows=16)
    query_ids = ids[::50]

    def count_dot_products(kth_score):
        top_scores = np.full((len(query_ids), 5), kth_score)
        return (
            BallTreeSearch(
                tree,
                query_ids,
                points[query_ids],
                top_scores,
                np.zeros_like(top_scores),
            )
            .run()
            .products
        )

    assert (
        count_dot_products(10**9)
        == 0
        < count_dot_products(SENTINEL_SCORE)
        < 0.3 * len(query_ids) * len(points)
    )


def test_sample_embedding_search_matches_brute_force(sample):
    rows = [row for row in sample.records("embeddings") if row["embedding"] is not None]
    vectors = {
        row["vec_id"]: [math.floor(64 * x) for x in row["embedding"]] for row in rows
    }
    expected = expected_top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
    )
    assert (
        sorted(jobs.search_embeddings(sample.spark, sample.path).collect()) == expected
    )


def test_finds_edges_near_threshold_without_false_positives(spark):
    vectors = generate_clusters(
        1, [1] * 1500 + [2] * 300 + [12] * 30 + [40] * 3, spread=0.26
    )
    labels = np.random.default_rng(1).choice(3, len(vectors), p=[0.8, 0.1, 0.1])
    embeddings_df = make_embeddings(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    actual = fetch(
        find_near_duplicate_vectors(
            embeddings_df, NeighbourDescent(0.93), within="label"
        ),
        "vec_id",
    )
    adjacency = expected_adjacency(vectors, labels, 0.93)
    component_ids = np.array(
        list(
            find_connected_components(
                range(len(vectors)), zip(*np.nonzero(adjacency))
            ).values()
        )
    )
    assert (actual["n_links"] <= adjacency.sum(axis=1)).all() and actual[
        "n_links"
    ].sum() >= 0.98 * adjacency.sum()
    assert (component_ids[actual["component_id"]] == component_ids).all() and (
        actual["component_id"] == component_ids
    ).mean() >= 0.99
    assert (
        actual["kept"].equals(actual["vec_id"] == actual["component_id"])
        and actual["audited_recall"].min() >= 0.98
    )


def test_neighbour_join_recovers_edges_missed_by_seeding(spark):
    vectors = generate_clusters(2, [20] * 50, spread=0.22)
    rows = ((n, 0, vector) for n, vector in enumerate(vectors.tolist()))
    nodes_df = create_small_df(
        spark, rows, "node bigint, scope bigint, vector array<double>"
    )
    weak_seed_params = {
        "threshold": 0.93,
        "seed_tables": 1,
        "bucket_rows": 1,
        "max_rounds": 7,
    }
    assert NeighbourDescent(**weak_seed_params).run(nodes_df, 24).recall >= 0.98
    with pytest.raises(RuntimeError, match="recall"):
        NeighbourDescent(**weak_seed_params, joined_neighbours=0).run(nodes_df, 24)


def test_edge_counts_are_exact_for_clusters_larger_than_max_neighbours(
    spark, monkeypatch
):
    monkeypatch.setattr(near_vectors, "TILE_ROWS", 50)
    tight_cluster = generate_clusters(3, [300], spread=0.02)
    loose_cluster = generate_clusters(4, [200], spread=0.19)
    vectors = np.vstack(
        [
            tight_cluster,
            loose_cluster,
            loose_cluster[:1].repeat(400, axis=0),
            generate_clusters(5, [1] * 100, spread=0),
        ]
    )
    embeddings_df = make_embeddings(
        spark, ((n, vector, 0) for n, vector in enumerate(vectors.tolist()))
    )
    actual = fetch(
        find_near_duplicate_vectors(
            embeddings_df, NeighbourDescent(0.93, max_neighbours=16)
        ),
        "vec_id",
    )
    assert (
        actual["n_links"].tolist()
        == expected_adjacency(vectors, np.zeros(len(vectors)), 0.93)
        .sum(axis=1)
        .tolist()
    )
    assert actual["kept"].sum() == 102


def test_connected_tight_clusters_form_one_component(spark):
    centres = generate_clusters(6, [4], spread=0.12).repeat(150, axis=0)
    vectors = centres + 0.002 * np.random.default_rng(7).normal(size=centres.shape)
    embeddings_df = make_embeddings(
        spark, ((n, vector, 0) for n, vector in enumerate(vectors.tolist()))
    )
    result_df = find_near_duplicate_vectors(embeddings_df, NeighbourDescent(0.93))
    assert result_df.where("n_links = 599 AND component_id = 0").count() == 600


def generate_chained_clusters(num_clusters, cluster_size, width=24):
    """Generate tight clusters on a circle, connected only through one member offset 7 degrees to each side."""
    angles = np.radians(
        np.add.outer(35 * np.arange(num_clusters), [-7, 7, *[0] * (cluster_size - 2)])
    ).ravel()
    noise = 0.002 * np.random.default_rng(8).normal(size=(len(angles), width - 2))
    return np.column_stack([np.cos(angles), np.sin(angles), noise])


def test_merges_large_clusters_connected_by_single_edge_within_label(
    spark, monkeypatch
):
    monkeypatch.setattr(near_vectors, "TILE_ROWS", 400)
    vectors = generate_chained_clusters(4, 1000)
    labels = np.repeat([0, 0, 0, 1], 1000)
    adjacency = expected_adjacency(vectors, labels, 0.93)
    assert adjacency[:1000, 1000:].sum() == adjacency[:2000, 2000:].sum() == 1
    embeddings_df = make_embeddings(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    actual = fetch(
        find_near_duplicate_vectors(
            embeddings_df, NeighbourDescent(0.93), within="label"
        ),
        "vec_id",
    )
    assert actual["vec_id"][actual["kept"]].tolist() == [0, 3000]
    assert (actual["component_id"] == 3000 * labels).all() and (
        actual["n_links"] == adjacency.sum(axis=1)
    ).all()
    assert set(actual["audited_recall"]) == {1.0}


def test_count_audit_uses_all_edges_regardless_of_neighbour_limit(spark):
    rows = (
        (n, 0, vector, 2, 100)
        for n, vector in enumerate(generate_clusters(9, [201], spread=0.02).tolist())
    )
    nodes_df = create_small_df(
        spark,
        rows,
        "node bigint, scope bigint, vector array<double>, copies bigint, found bigint",
    )
    assert NeighbourDescent(0.93).audit_counts(nodes_df, 24) == 0.25


def test_large_near_duplicate_cluster_does_not_stop_search_early(spark):
    planes = np.linalg.qr(np.random.default_rng(10).normal(size=(40, 24, 2))).Q
    pairs = np.vstack([planes[:, :, 0], planes @ [0.94, math.sqrt(1 - 0.94**2)]])
    vectors = np.vstack([pairs, generate_clusters(11, [3000], spread=0.001)])
    rows = (
        (n, int(n < len(pairs)), vector) for n, vector in enumerate(vectors.tolist())
    )
    nodes_df = create_small_df(
        spark, rows, "node bigint, scope bigint, vector array<double>"
    )
    graph = NeighbourDescent(0.93, seed_tables=1, bucket_rows=1).run(nodes_df, 24)
    pair_recall = (
        graph.links.where(f"node < {len(pairs)}").count()
        / expected_adjacency(pairs, np.zeros(len(pairs)), 0.93).sum()
    )
    assert pair_recall >= 0.98 and graph.recall == pytest.approx(pair_recall)


def test_invalid_vectors_and_null_or_unique_labels_have_no_edges(spark):
    singletons = (
        [(vector, 0) for vector in [*INVALID_EMBEDDINGS, [0.0, 0.0], []]] * 2
        + [([1.0, 0.0], None)] * 2
        + [([1.0, 0.0], 1)]
    )
    rows = [(n, *row) for n, row in enumerate(singletons)]
    rows += [
        (50, [1.0, 0.0], 0),
        (50, [1.0, 0.0], 0),
        (51, [1e300], 0),
        (52, [1e-300, 0.0], 0),
        (None, [1.0], 0),
    ]
    result_df = find_near_duplicate_vectors(
        make_embeddings(spark, rows), NeighbourDescent(0.93), within="label"
    )
    expected = [(n, 0, n, True) for n in range(len(singletons))] + [
        (n, 2, 50, n == 50) for n in (50, 51, 52)
    ]
    assert sorted(result_df.drop("audited_recall").collect()) == expected


def test_empty_input_returns_no_clusters(spark):
    assert (
        find_near_duplicate_vectors(
            make_embeddings(spark, []), NeighbourDescent(0.93)
        ).count()
        == 0
    )


def test_returns_all_sample_embeddings_with_edge_counts(sample):
    actual = sample.run(jobs.deduplicate_embeddings, "vec_id")
    embeddings = sample.frame("embeddings")
    valid_embeddings = embeddings.dropna()
    adjacency = expected_adjacency(
        np.stack(valid_embeddings["embedding"]).astype(float),
        valid_embeddings["label"].to_numpy(),
        0.93,
    )
    assert (
        actual["vec_id"].equals(embeddings["vec_id"])
        and 0.9 * adjacency.sum() <= actual["n_links"].sum() <= adjacency.sum()
    )
