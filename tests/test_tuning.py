"""Test cross-validation and hyperparameter search against reference models refitted on every fold."""

from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pytest import approx

from dwellfit.models.linear import LeastSquares
from dwellfit.models.mllib import MllibRegressor
from dwellfit.models.selection import GridSearch, cross_validate, build_parameter_grid
from dwellfit.models.training import TrainingSet
from dwellfit.plans import tuning
from dwellfit.plans.shared_sql import COLUMNS
from dwellfit.sources import model_store
from dwellfit.sources.tables import read_appraisals
from tests import brute_force
from tests.brute_force import Encoder
from tests.helpers import make_dataset, fetch


def fold_metrics(rows: pd.DataFrame, predict_fn) -> np.ndarray:
    """Return per-fold MAE, RMSE and R-squared, using ``predict_fn(train, validation)`` for predictions."""
    splits = (
        (rows.iloc[train_idx], rows.iloc[val_idx])
        for train_idx, val_idx in brute_force.folds(len(rows))
    )
    return np.array(
        [
            brute_force.metrics(val.price, predict_fn(train, val))
            for train, val in splits
        ]
    )


def predict_out_of_fold(rows: pd.DataFrame) -> np.ndarray:
    splits = brute_force.folds(len(rows))
    return np.concatenate(
        [
            brute_force.linear_prices(rows.iloc[train], rows.iloc[val])
            for train, val in splits
        ]
    )


def tuned_ridge(x: np.ndarray, y: np.ndarray) -> tuple:
    return brute_force.ridge(
        x, y, min((0.1, 1, 10), key=partial(brute_force.leave_one_out_error, x, y))
    )


def tuned_net(x: np.ndarray, y: np.ndarray, l1_ratio: float) -> tuple:
    _, errors, weights, intercepts = brute_force.compute_regularization_path(
        x, y, l1_ratio
    )
    return weights[:, errors.argmin()], intercepts[errors.argmin()]


def neighbor_prices(train: pd.DataFrame, rows: pd.DataFrame, k: int = 5) -> np.ndarray:
    encode = Encoder(train)
    return train.price.to_numpy()[
        brute_force.find_nearest_neighbors(encode(train), encode(rows), k)[0]
    ].mean(axis=1)


LINEAR_PREDICT_FUNCTIONS = {
    "ols": brute_force.linear_prices,
    "ridge": partial(brute_force.linear_prices, fit=tuned_ridge),
    "lasso": partial(brute_force.linear_prices, fit=partial(tuned_net, l1_ratio=1.0)),
    "elastic_net": partial(
        brute_force.linear_prices, fit=partial(tuned_net, l1_ratio=0.5)
    ),
    "svr": partial(brute_force.linear_prices, fit=brute_force.support_vectors),
}


def test_out_of_fold_predictions(tables):
    rows = tables.priced()
    actual = tables.run(tuning.out_of_fold_predictions, "listing_id")
    assert actual.fold.tolist() == [
        n
        for n, (_, val_idx) in enumerate(brute_force.folds(len(rows)))
        for _ in val_idx
    ]
    np.testing.assert_allclose(actual.prediction, predict_out_of_fold(rows), atol=1e-4)


def test_errors_by_missing_pattern(tables):
    rows = tables.priced()
    missing_mask = rows[list(COLUMNS[:-1])].replace([np.inf, -np.inf], np.nan).isna()
    patterns = [
        ",".join(missing_mask.columns[row_mask]) or "none"
        for row_mask in missing_mask.to_numpy()
    ]
    residuals = (rows.price - predict_out_of_fold(rows)).groupby(patterns)
    expected = residuals.agg(
        [
            "size",
            lambda r: r.abs().mean(),
            lambda r: np.sqrt(np.square(r).mean()),
            "mean",
        ]
    )
    actual = tables.run(tuning.error_by_missing_pattern, "missing_pattern").set_index(
        "missing_pattern"
    )
    assert actual.index.tolist() == expected.index.tolist()
    np.testing.assert_allclose(actual, expected, atol=1e-4)


def test_cross_validated_linear_model(tables):
    expected = fold_metrics(tables.priced(), brute_force.linear_prices)
    actual = tables.run(tuning.cross_validate_linear, "fold")
    assert actual[["mae", "rmse", "r2"]].to_numpy() == approx(
        expected
    ) and actual.n.sum() == len(tables.priced())
    summary = actual[["mean_mae", "mean_rmse", "mean_r2", "std_r2"]].drop_duplicates()
    assert summary.to_numpy().ravel() == approx(
        [*expected.mean(axis=0), expected[:, 2].std(ddof=1)]
    )


def test_fewer_rows_than_folds_raises(spark):
    with pytest.raises(ValueError, match="4 rows into 5 folds"):
        TrainingSet.folded(
            make_dataset(spark, "x int, y int", [(1, 1)] * 4 + [(1, None)])
        )


def test_ridge_grid_search(tables):
    actual = tables.run(tuning.cv_results_ridge, "alpha")
    assert actual.alpha.tolist() == [0.01, 0.1, 1, 10, 100, 1000, 10000]
    assert actual["rank"].tolist() == actual.mean_rmse.rank(method="min").tolist()
    for alpha, *scores, _ in actual.itertuples(index=False):
        predict_fn = partial(
            brute_force.linear_prices, fit=partial(brute_force.ridge, alpha=alpha)
        )
        rmse = fold_metrics(tables.priced(), predict_fn)[:, 1]
        assert scores == approx([*rmse, rmse.mean(), rmse.std()], rel=1e-8)


def test_linear_models_tune_regularization_with_nested_cv(tables):
    actual = tables.run(tuning.compare_linear_models, "rank")
    assert actual.mean_rmse.is_monotonic_increasing and set(actual.model_name) == set(
        LINEAR_PREDICT_FUNCTIONS
    )
    for name, *means, std_r2, _ in actual.itertuples(index=False):
        expected = fold_metrics(tables.priced(), LINEAR_PREDICT_FUNCTIONS[name])
        tolerance = 5e-3 if name == "svr" else 1e-7
        assert means == approx(expected.mean(axis=0), rel=tolerance)
        assert std_r2 == approx(expected[:, 2].std(ddof=1), abs=tolerance)


def test_knn_grid_search(tables):
    actual = tables.run(tuning.grid_search_knn, "k")
    assert (
        actual.k.tolist() == [1, 3, 5, 10, 20]
        and actual.chosen.tolist() == (actual["rank"] == 1).tolist()
    )
    for row in actual.itertuples():
        rmse = fold_metrics(tables.priced(), partial(neighbor_prices, k=row.k))[:, 1]
        assert [row.mean_rmse, row.std_rmse] == approx(
            [rmse.mean(), rmse.std()], rel=1e-9
        )


def test_tree_grid_search_and_refit(tables, tmp_path):
    rows = tables.priced()
    grid = [
        {"max_depth": depth, "min_leaf": leaf}
        for depth in (4, 6, 8)
        for leaf in (1, 20)
    ]
    scores = [
        fold_metrics(rows, partial(brute_force.tree_prices, **params))[:, 1].mean()
        for params in grid
    ]
    best_params = grid[np.argmin(scores)]
    actual = tables.run(tuning.tune_and_refit_tree, "appraisal_id", output=tmp_path)
    assert actual.iloc[0, 2:].tolist() == approx(
        [*best_params.values(), min(scores)], rel=1e-9
    )
    np.testing.assert_allclose(
        actual.prediction,
        brute_force.tree_prices(rows, tables.frame("appraisals"), **best_params),
    )
    assert pd.read_parquet(tmp_path / "candidates").sort_values(
        "candidate"
    ).mean_rmse.tolist() == approx(scores)


def test_svr_grid_search(tables, tmp_path):
    actual = tables.run(tuning.grid_search_svr, "candidate", output=tmp_path)
    grid = [
        [e, g, k]
        for e in (0.01, 0.1, 1)
        for g in ("scale", "0.01", "0.1", "1")
        for k in ("rbf", "linear")
    ]
    assert actual[["epsilon", "gamma", "kernel"]].to_numpy().tolist() == grid
    assert actual["rank"].tolist() == actual.mean_rmse.rank(method="min").tolist()
    assert np.flatnonzero(actual.chosen).tolist() == [actual.mean_rmse.argmin()]
    linear_results = actual[actual.kernel == "linear"]
    assert linear_results.groupby("epsilon").mean_rmse.nunique().tolist() == [1, 1, 1]
    expected_rmse = fold_metrics(tables.priced(), LINEAR_PREDICT_FUNCTIONS["svr"])[
        :, 1
    ].mean()
    assert linear_results.mean_rmse.to_numpy() == approx(expected_rmse, rel=5e-3)
    saved_model = model_store.load(tables.spark, f"{tmp_path}/model")
    assert (
        fetch(saved_model.predict(read_appraisals(tables.spark, tables.path)))
        .prediction.notna()
        .all()
    )


def test_tree_depth_validation_curve(tables):
    train = tables.priced()
    test = tables.priced("appraisals")
    encode = Encoder(train, scaled=False)
    nodes = brute_force.grow_tree(
        encode(train), train.price.to_numpy(float), max_depth=10
    )
    actual = tables.run(tuning.validation_curve_tree_depth, "max_depth")
    assert actual.max_depth.tolist() == list(range(1, 11))
    for split, rows in (("train", train), ("test", test)):
        predictions_by_depth = (
            brute_force.predict_tree(nodes, encode(rows), depth)
            for depth in range(1, 11)
        )
        expected = [
            brute_force.metrics(rows.price, predictions)[1:]
            for predictions in predictions_by_depth
        ]
        np.testing.assert_allclose(
            actual[[f"{split}_rmse", f"{split}_r2"]], expected, rtol=1e-9
        )


def test_knn_validation_curve(awkward):
    train = awkward.priced()
    actual = awkward.run(tuning.validation_curve_neighbors, "k")
    for split, rows in (("train", train), ("test", awkward.priced("appraisals"))):
        expected = [
            brute_force.metrics(rows.price, neighbor_prices(train, rows, k))[1:]
            for k in (1, 3, 5, 10, 20)
        ]
        np.testing.assert_allclose(
            actual[[f"{split}_rmse", f"{split}_r2"]], expected, rtol=1e-9
        )


def test_boosting_validation_curve(sample):
    train = sample.priced()
    test = sample.priced("appraisals")
    actual = sample.run(tuning.validation_curve_boosting, "n_trees")
    assert (
        actual.n_trees.tolist() == list(range(101))
        and actual.train_rmse.is_monotonic_decreasing
    )
    assert (
        actual.train_rmse.iloc[-1]
        < brute_force.metrics(train.price, brute_force.tree_prices(train, train, 3))[1]
    )
    for split, rows in (("train", train), ("test", test)):
        assert actual[f"{split}_rmse"][0] == approx(
            brute_force.metrics(rows.price, train.price.mean())[1]
        )
        np.testing.assert_allclose(
            actual[f"{split}_r2"],
            1 - actual[f"{split}_rmse"] ** 2 / np.var(rows.price),
            atol=1e-9,
        )


def test_leaderboard_saves_best_model(sample, tmp_path):
    train = sample.priced()
    test = sample.priced("appraisals")
    actual = sample.run(tuning.holdout_leaderboard, "rank", output=tmp_path).set_index(
        "model_name"
    )
    assert (
        len(actual) == 10
        and actual.rmse.is_monotonic_increasing
        and set(actual.n) == {len(test)}
    )
    reference_predictors = {
        "fit_predict_linear": LINEAR_PREDICT_FUNCTIONS["ols"],
        "ridge_cv": LINEAR_PREDICT_FUNCTIONS["ridge"],
        "lasso_cv": LINEAR_PREDICT_FUNCTIONS["lasso"],
        "elastic_net_cv": LINEAR_PREDICT_FUNCTIONS["elastic_net"],
        "decision_tree_predict": brute_force.tree_prices,
        "knn_regression": neighbor_prices,
    }
    for name, predict_fn in reference_predictors.items():
        expected = brute_force.metrics(test.price, predict_fn(train, test))
        assert actual.loc[name, ["mae", "rmse", "r2"]].tolist() == approx(expected)
    best_model = model_store.load(sample.spark, f"{tmp_path}/model")
    predictions = fetch(
        best_model.predict(read_appraisals(sample.spark, sample.path).labelled())
    )
    assert brute_force.metrics(predictions.price, predictions.prediction)[1] == approx(
        actual.rmse.iloc[0]
    )


def test_mllib_regressors_support_cross_validation_and_grid_search(spark):
    rng = np.random.default_rng(5)
    rows = [
        (x, "ab"[n % 2], 3 * x + n % 2 + rng.normal(0, 0.1))
        for n, x in enumerate(rng.normal(size=100))
    ]
    training = TrainingSet.folded(
        make_dataset(spark, "x double, kind string, y double", rows), folds=3
    )
    mllib_result, ols_result = cross_validate(
        [MllibRegressor(LinearRegression()), LeastSquares()], training
    )
    assert mllib_result.rmse == approx(ols_result.rmse)
    search = GridSearch.run(
        build_parameter_grid(MllibRegressor(DecisionTreeRegressor()), maxDepth=(1, 4)),
        training,
    )
    assert search.winner.settings == {"scaled": True, "maxDepth": 4}
