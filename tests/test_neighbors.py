"""Check the k-nearest-neighbor join against a brute-force all-pairs search."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx

from dwellfit.dataset import Dataset
from dwellfit.functions.kd_tree import PointIndex
from dwellfit.models.nearest_neighbors import NearestNeighbors
from dwellfit.models.selection import predict_out_of_fold
from dwellfit.models.training import TrainingSet
from dwellfit.operators import neighbors
from dwellfit.plans import comparables
from dwellfit.sources.tables import read_listings
from tests import brute_force
from tests.brute_force import Encoder
from tests.helpers import make_dataset, fetch


@pytest.fixture
def expected(tables):
    """Return the five nearest listings for each appraisal and their distances, flattened in appraisal order."""
    train = tables.priced()
    encode = Encoder(train)
    positions, distances = brute_force.find_nearest_neighbors(
        encode(train), encode(tables.frame("appraisals")), 5
    )
    return train.iloc[positions.ravel()].reset_index(drop=True), distances.ravel()


def compute_neighbor_recall(result: pd.DataFrame, train: pd.DataFrame) -> float:
    """Return the recall of a kNN self-join.

    Also asserts that each listing has five distinct neighbors other than itself, with correct distances and ranks.
    """
    x = Encoder(train)(train)
    ids = train.listing_id.to_numpy()
    assert (
        result.listing_id.tolist() == ids.repeat(5).tolist()
        and (result.listing_id != result.neighbor_id).all()
    )
    assert not result.duplicated(["listing_id", "neighbor_id"]).any()
    true_distances = np.linalg.norm(
        x.repeat(5, axis=0) - x[ids.searchsorted(result.neighbor_id)], axis=1
    )
    assert result.feature_distance.to_numpy() == approx(true_distances, abs=1e-9)
    in_rank_order = result.assign(rounded=true_distances.round(6)).sort_values(
        ["listing_id", "rounded", "neighbor_id"]
    )
    assert in_rank_order.index.is_monotonic_increasing
    return np.mean(
        true_distances
        <= brute_force.find_nearest_neighbors(x, x, 6)[1][:, -1].repeat(5) + 1e-6
    )


@pytest.mark.parametrize(
    "rows_per_group", [neighbors.ROWS_PER_GROUP, 25], ids=["roomy", "crowded"]
)
def test_knn_join_matches_brute_force(tables, expected, monkeypatch, rows_per_group):
    monkeypatch.setattr(neighbors, "ROWS_PER_GROUP", rows_per_group)
    monkeypatch.setattr(neighbors, "MAX_CELLS", 20)
    result = tables.run(comparables.knn_join, "appraisal_id", "rank")
    assert result.listing_id.tolist() == expected[0].listing_id.tolist()
    assert result.feature_distance.to_numpy() == approx(expected[1], abs=1e-9)


def test_predictions_are_mean_neighbor_prices(tables, expected):
    result = tables.run(comparables.knn_regression, "appraisal_id")
    assert result.prediction.to_numpy() == approx(
        expected[0].price.to_numpy().reshape(-1, 5).mean(axis=1), rel=1e-12
    )


def test_neighbor_report_preserves_raw_listing_values(tables, expected):
    result = tables.run(comparables.neighbor_report, "appraisal_id", "rank")
    pd.testing.assert_frame_equal(
        result[expected[0].columns], expected[0], check_dtype=False, check_exact=True
    )
    np.testing.assert_array_equal(
        result.actual_price, tables.frame("appraisals").price.repeat(5)
    )
    assert result.prediction.tolist() == approx(
        result.groupby("appraisal_id").price.transform("mean").tolist()
    )


def test_self_join_has_full_recall_regardless_of_parallelism(tables, monkeypatch):
    result = tables.run(comparables.knn_join_approx, "listing_id", "rank")
    assert compute_neighbor_recall(result, tables.priced()) == 1
    monkeypatch.setattr(neighbors, "task_slots", lambda spark: 3)
    assert tables.run(comparables.knn_join_approx, "listing_id", "rank").equals(result)


def test_returns_all_points_when_fewer_than_k_and_breaks_ties_by_lowest_id(spark):
    points = make_dataset(
        spark, "x double, y double", [(2.0, 10.0), (-2.0, 20.0), (0.0, 60.0)]
    )
    queries = make_dataset(spark, "x double, y double", [(0.0, None)])
    model = NearestNeighbors().fit(points)
    assert fetch(model.search.pairs(queries, 5), "rank").neighbor_id.tolist() == [
        2,
        0,
        1,
    ]
    assert fetch(model.predict(queries)).prediction.tolist() == [30.0]
    assert model.predict(queries.where("false")).count() == 0


@settings(max_examples=25, deadline=None, database=None)
@given(
    seed=st.integers(0, 2**32),
    count=st.integers(1, 1500),
    k=st.integers(1, 30),
    decimals=st.integers(0, 3),
)
def test_point_index_matches_brute_force_on_one_hot_features(seed, count, k, decimals):
    rng = np.random.default_rng(seed)
    coords = np.vstack(
        [
            rng.normal(size=(2, count + 40)).round(decimals),
            rng.geometric(0.4, (2, count + 40)) - 1,
        ]
    )
    dense = np.vstack(
        [
            coords[:2],
            *(coords[2:] == level for level in range(1, int(coords[2:].max()) + 1)),
        ]
    ).T
    index = PointIndex(
        coords[:, 40:], np.arange(count), np.zeros(count), numbers=2, k=k
    )
    _, positions, _ = index.search(coords[:, :40], np.full(40, np.inf))
    assert (
        index.ids[positions].tolist()
        == brute_force.find_nearest_neighbors(dense[40:], dense[:40], k)[0]
        .ravel()
        .tolist()
    )


def test_cells_stay_balanced_with_many_duplicate_points(spark):
    points = Dataset.of(
        spark.range(100_000).selectExpr("id", "id % 1000 AS x", "1D AS y"), "id", "y"
    )
    _, layout = NearestNeighbors().fit(points).search._route(points, 5)
    assert layout.probe_counts.sum() == 100_000 and layout.probe_counts.max() < 25_000


def test_completed_queries_are_materialized_without_neighbors(spark, monkeypatch):
    points = make_dataset(
        spark, "x double, y double", [(float(n), float(n)) for n in range(600)]
    )
    materialized = []
    materialize = neighbors.materialize
    monkeypatch.setattr(
        neighbors,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    result = fetch(NearestNeighbors(3).fit(points).predict(points), "x")
    assert result.prediction.tolist() == [1, *range(1, 599), 598]
    assert 0 < materialized[-1].where("neighbors IS NOT NULL").count() < 60


def test_search_memory_does_not_grow_with_number_of_ties():
    """Each point has a unique category level, so all are equidistant from a query at the baseline level."""

    def measure_peak_memory(count: int) -> int:
        index = PointIndex(
            np.arange(1.0, count + 1)[None],
            np.arange(count),
            np.zeros(count),
            numbers=0,
            k=5,
        )
        tracemalloc.start()
        try:
            _, positions, _ = index.search(np.zeros((1, 1000)), np.full(1000, np.inf))
            assert index.ids[positions].tolist() == [0, 1, 2, 3, 4] * 1000
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(4000) < 1.5 * measure_peak_memory(1000)


def test_search_computes_few_exact_distances_even_far_from_origin(monkeypatch):
    coords = np.random.default_rng(0).normal(1e6, size=(4, 5200))
    computed, distance_fn = [], PointIndex._distances
    monkeypatch.setattr(
        PointIndex,
        "_distances",
        lambda *args: computed.append(distance_fn(*args)) or computed[-1],
    )
    index = PointIndex(
        coords[:, 200:], np.arange(5000), np.zeros(5000), numbers=4, k=20
    )
    _, positions, _ = index.search(coords[:, :200], np.full(200, np.inf))
    assert (
        index.ids[positions].tolist()
        == brute_force.find_nearest_neighbors(coords.T[200:], coords.T[:200], 20)[0]
        .ravel()
        .tolist()
    )
    assert sum(distances.size for distances in computed) < 2 * len(positions)


@pytest.mark.parametrize("far", [1e30, 1e200, np.inf])
def test_distant_query_returns_lowest_ids_when_distances_lose_precision(far):
    points = np.random.default_rng(0).normal(size=(2, 2000))
    index = PointIndex(points, np.arange(2000), np.zeros(2000), numbers=2, k=3)
    _, positions, _ = index.search(np.array([[far], [0.0]]), np.array([np.inf]))
    assert index.ids[positions].tolist() == [0, 1, 2]


def test_serialized_indexes_are_under_half_the_raw_point_size(spark, monkeypatch):
    columns = [f"pmod(xxhash64(id, {n}), 50) AS x{n}" for n in range(4)]
    points = Dataset.of(
        spark.range(20_000).selectExpr("id", *columns, "DOUBLE(id % 1000) AS y"),
        "id",
        "y",
    )
    materialized = []
    materialize = neighbors.materialize
    monkeypatch.setattr(
        neighbors,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    assert (
        len(fetch(NearestNeighbors().fit(points).predict(points.where("id < 100"))))
        == 100
    )
    assert (
        materialized[-1].selectExpr("sum(length(index))").first()[0]
        < 20_000 * 6 * 8 / 2
    )


@pytest.mark.parametrize(
    "rows_per_group", [neighbors.ROWS_PER_GROUP, 15], ids=["roomy", "crowded"]
)
def test_folds_share_one_search_with_per_fold_preprocessing(
    spark, awkward, monkeypatch, rows_per_group
):
    search_calls = []
    summarized = neighbors.NeighborSearch.summarized
    monkeypatch.setattr(
        neighbors.NeighborSearch,
        "summarized",
        lambda *args: search_calls.append(1) or summarized(*args),
    )
    monkeypatch.setattr(neighbors, "ROWS_PER_GROUP", rows_per_group)
    monkeypatch.setattr(neighbors, "MAX_CELLS", 20)
    training = TrainingSet.folded(read_listings(spark, awkward.path))
    priced = awkward.priced()
    result = fetch(predict_out_of_fold([NearestNeighbors(3)], training), "listing_id")
    assert (
        len(search_calls) == 1
        and result.listing_id.tolist() == priced.listing_id.tolist()
    )
    for in_fold in (result.fold.to_numpy() == fold for fold in range(5)):
        train = priced[~in_fold]
        encode = Encoder(priced[~in_fold])
        positions, _ = brute_force.find_nearest_neighbors(
            encode(train), encode(priced[in_fold]), 3
        )
        assert result.prediction[in_fold].to_numpy() == approx(
            train.price.to_numpy()[positions].mean(axis=1), rel=1e-12
        )
