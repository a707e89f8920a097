"""Tests that compare decision trees with a brute-force reference and check ensemble accuracy on held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx
from dwellfit.functions.draws import draw_poisson_counts
from dwellfit.models.splitting import Bins
from dwellfit.models.training import TrainingSet
from dwellfit.plans import tree_models
from tests import brute_force
from tests.brute_force import Encoder
from tests.helpers import fetch


def assert_same_tree(
    actual: pd.DataFrame, nodes: list[dict], feature_names: list[str]
) -> None:
    assert actual.node_no.tolist() == list(range(len(nodes)))
    assert actual.feature.tolist() == [
        feature_names[node["feature"]] if "feature" in node else None for node in nodes
    ]
    expected = pd.DataFrame(nodes)
    structure = actual[["parent_no", "depth", "threshold", "samples"]].to_numpy(float)
    np.testing.assert_array_equal(
        structure, expected[["parent", "depth", "threshold", "samples"]].to_numpy(float)
    )
    assert actual.iloc[:, -2:].to_numpy() == approx(
        expected[["mean", "var"]].to_numpy(), rel=1e-9, abs=1e-9
    )


def single_tree_error(tables) -> float:
    test = tables.priced("appraisals")
    return brute_force.metrics(
        test.price, brute_force.tree_prices(tables.priced(), test)
    )[0]


def test_decision_tree_nodes_and_predictions_match_brute_force(tables):
    train = tables.priced()
    encoder = Encoder(train, scaled=False)
    nodes = brute_force.grow_tree(
        encoder(train), train.price.to_numpy(float), max_depth=6
    )
    assert_same_tree(
        tables.run(tree_models.decision_tree_nodes, "node_no"), nodes, encoder.names
    )

    result = tables.run(tree_models.decision_tree_predict, "appraisal_id")
    test_features = encoder(tables.frame("appraisals"))
    assert result.leaf_no.tolist() == brute_force.find_leaves(nodes, test_features)
    assert result.prediction.to_numpy() == approx(
        brute_force.predict_tree(nodes, test_features), rel=1e-12
    )


def test_random_forest_outperforms_single_tree(tables):
    result = tables.run(tree_models.random_forest)
    assert len(result) == len(tables.frame("appraisals"))
    assert result.prediction.between(
        tables.priced().price.min(), tables.priced().price.max()
    ).all()
    assert (result.price - result.prediction).abs().mean() < single_tree_error(tables)


def test_forest_feature_importances_are_close_to_single_tree(tables):
    train = tables.priced()
    encoder = Encoder(train, scaled=False)
    nodes = brute_force.grow_tree(encoder(train), train.price.to_numpy(float), 6)
    gains = np.zeros(len(encoder.names))
    for node in filter(lambda node: "feature" in node, nodes):
        children_sse = sum(
            nodes[child]["samples"] * nodes[child]["var"] for child in node["children"]
        )
        gains[node["feature"]] += node["samples"] * node["var"] - children_sse
    result = tables.run(tree_models.forest_feature_importance, "rank").set_index(
        "feature"
    )
    assert (
        result.importance.is_monotonic_decreasing
        and result.importance.sum() == approx(1)
    )
    assert result.importance[encoder.names].to_numpy() == approx(
        gains / gains.sum(), abs=0.15
    )


def test_gradient_boosting_outperforms_single_tree(tables):
    result = tables.run(tree_models.gradient_boosting)
    assert (result.price - result.prediction).abs().mean() < 0.8 * single_tree_error(
        tables
    )


def test_boosting_variant_metrics_match_their_predictions(tables):
    result = tables.run(tree_models.boosting_variants)
    baseline_mae = single_tree_error(tables)
    assert result.settings.nunique() == 3 and len(result) == 3 * len(
        tables.frame("appraisals")
    )
    for _, group in result.dropna(subset="price").groupby("model_name"):
        assert group[["mae", "rmse", "r2"]].iloc[0].tolist() == approx(
            brute_force.metrics(group.price, group.prediction)
        )
        assert group.mae.iloc[0] < baseline_mae


def test_bootstrap_counts_follow_poisson_distribution_including_tail():
    frequencies = (
        np.bincount(draw_poisson_counts(np.arange(10**7), seed=0, draw=0).astype(int))
        / 10**7
    )
    assert frequencies[:9] == approx(
        [1 / (math.e * math.factorial(count)) for count in range(9)], rel=0.3
    )


@pytest.mark.parametrize("rows, slots", [(0, 2), (50, 1), (30_000, 1), (30_000, 5)])
def test_multi_column_histogram_matches_per_column_histograms(rows, slots):
    rng = np.random.default_rng(0)
    bin_counts = [256, 10, 1, 33, 7, 3, 2]
    offsets = np.cumsum([0, *bin_counts])
    codes = np.array(
        [rng.integers(n_bins, size=rows) for n_bins in bin_counts], np.uint8
    )
    slot_ids = rng.integers(slots, size=rows)
    weights = rng.normal(size=rows)
    expected = np.zeros((2, slots, offsets[-1]))
    for offset, column_codes in zip(offsets, codes):
        np.add.at(expected, (0, slot_ids, offset + column_codes), 1)
        np.add.at(expected, (1, slot_ids, offset + column_codes), weights)
    bins = Bins(None, offsets, *np.zeros((2, offsets[-1])))
    assert bins.histogram(codes, slot_ids, slots, [None, weights]) == approx(
        expected, abs=1e-9
    )
