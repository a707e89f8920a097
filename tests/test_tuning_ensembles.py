"""Test hyperparameter search for ensembles and user-supplied regressors against independent per-fold fits."""

import numpy as np
import pandas as pd
from pyspark.ml.regression import LinearRegression
from pytest import approx
from dwellfit.models.mllib import MllibRegressor
from dwellfit.models.selection import holdout_metrics
from dwellfit.models.training import TrainingSet
from dwellfit.plans import lineup, tuning
from dwellfit.sources import model_store
from dwellfit.sources.tables import read_appraisals, read_listings
from tests import brute_force
from tests.brute_force import Encoder
from tests.helpers import make_dataset, fetch


def fold_error(estimator, tables, fold: int) -> float:
    training = TrainingSet.folded(read_listings(tables.spark, tables.path))
    return holdout_metrics(
        [estimator.fit(training.part(fold))], training.data.where(f"fold = {fold}")
    )[0].rmse


def stored_test_error(tables, output_dir) -> float:
    model = model_store.load(tables.spark, f"{output_dir}/model")
    return holdout_metrics([model], read_appraisals(tables.spark, tables.path))[0].rmse


def tweedie_error(train: pd.DataFrame, eval_df: pd.DataFrame, power: float) -> float:
    """Fit a log-link Tweedie GLM by iteratively reweighted least squares and return its RMSE on ``eval_df``."""
    encode = Encoder(train)
    y = train.price.to_numpy(float)
    design = np.column_stack([encode(train), np.ones(len(y))])
    log_mu = np.full(len(y), np.log(y.mean()))
    for _ in range(200):
        sqrt_weights = np.exp(log_mu * (1 - power / 2))
        coefs = np.linalg.lstsq(
            design * sqrt_weights[:, None],
            (log_mu + y / np.exp(log_mu) - 1) * sqrt_weights,
        )[0]
        log_mu = design @ coefs
    return brute_force.metrics(
        eval_df.price, np.exp(encode(eval_df) @ coefs[:-1] + coefs[-1])
    )[1]


def test_boosting_grid_is_ordered_by_learning_rate_depth_and_tree_count():
    actual = [
        (candidate.learning_rate, candidate.max_depth, candidate.trees)
        for candidate in lineup.BOOSTING_GRID
    ]
    assert actual == [
        (rate, depth, trees)
        for rate in (0.1, 0.3)
        for depth in (2, 3, 4)
        for trees in (50, 100)
    ]


def test_random_forest_candidate_scores_match_independent_fits(awkward, tmp_path):
    actual = awkward.run(tuning.tune_random_forest, "mean_rmse", output=tmp_path)
    assert (
        actual["rank"].tolist() == list(range(1, 13))
        and actual.chosen.tolist() == [True] + [False] * 11
    )
    assert actual.test_rmse[0] == approx(stored_test_error(awkward, tmp_path))
    assert actual.groupby("max_depth").train_rmse.mean().is_monotonic_decreasing
    saved_candidates = pd.read_parquet(tmp_path / "candidates").set_index("candidate")
    assert saved_candidates.rmse_3[5] == approx(
        fold_error(lineup.FOREST_GRID[4], awkward, 3)
    )


def test_tweedie_regressors_match_irls_reference(sample, tmp_path):
    actual = sample.run(
        tuning.tune_supplied_regressor, "variance_power", output=tmp_path
    )
    train = sample.priced().query("price > 0")
    test = sample.priced("appraisals")
    for row in actual.itertuples():
        folds = (
            (train.iloc[train_idx], train.iloc[val_idx])
            for train_idx, val_idx in brute_force.folds(len(train))
        )
        splits = (*folds, (train, train), (train, test))
        *cv_rmses, train_rmse, test_rmse = (
            tweedie_error(*split, row.variance_power) for split in splits
        )
        assert [row.mean_rmse, row.train_rmse, row.test_rmse] == approx(
            [np.mean(cv_rmses), train_rmse, test_rmse], rel=1e-7
        )
    assert actual.test_rmse[actual.chosen].item() == approx(
        stored_test_error(sample, tmp_path)
    )


def test_tuning_accepts_custom_regressor_and_grid(spark, awkward):
    grid = {"regParam": (0.0, 1e6)}
    actual = fetch(
        tuning.tune_supplied_regressor(
            spark, awkward.path, None, LinearRegression(), grid
        ),
        "reg_param",
    )
    assert actual.chosen.tolist() == [True, False]
    train = awkward.priced().query("price > 0")
    test = awkward.priced("appraisals")
    assert actual.test_rmse[0] == approx(
        brute_force.metrics(test.price, brute_force.linear_prices(train, test))[1]
    )


def test_mllib_regressor_receives_sparse_vectors_for_high_cardinality_categories(
    spark, monkeypatch
):
    data = make_dataset(
        spark,
        "x double, town string, y double",
        [(float(n), f"t{n % 30}", 2.0 * n) for n in range(90)],
    )
    captured, original_fit = [], LinearRegression.fit
    monkeypatch.setattr(
        LinearRegression,
        "fit",
        lambda self, df: captured.extend(df.collect()) or original_fit(self, df),
    )
    model = MllibRegressor(LinearRegression()).fit(data)
    assert len(captured) == 90 and all(
        len(row.features) == 30 and len(row.features.values) <= 2 for row in captured
    )
    assert fetch(model.predict(data), "x").prediction.to_numpy() == approx(
        2.0 * np.arange(90), abs=1e-6
    )
