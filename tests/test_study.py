"""Tests for the end-to-end jobs and the command-line interface."""

import math

import numpy as np
import pandas as pd
from pytest import approx

from dwellfit.__main__ import discover_jobs, main
from dwellfit.plans import lineup, study, tuning
from dwellfit.sources import model_store
from dwellfit.sources.tables import read_table
from tests import brute_force
from tests.helpers import fetch


def test_full_study_evaluates_every_model_family_on_saved_split(sample, tmp_path):
    leaderboard = sample.run(study.full_study, "rank", output=tmp_path).set_index(
        "model_name"
    )
    train, test = (
        pd.read_parquet(tmp_path / "data" / split).sort_values("line_id")
        for split in ("train", "test")
    )
    assert (
        set(leaderboard.index) == {*lineup.MODEL_FAMILIES, study.TUNED}
        and leaderboard.cv_rmse.is_monotonic_increasing
    )
    assert (
        set(leaderboard.n_test) == {len(test)}
        and leaderboard.test_r2.drop("elastic_net_cv").min() > 0.2
    )

    encoder = brute_force.Encoder(train)
    expected_predictions = {
        "fit_predict_linear": brute_force.linear_prices(train, test),
        "decision_tree_predict": brute_force.tree_prices(train, test),
        "knn_regression": train.price.to_numpy()[
            brute_force.find_nearest_neighbors(encoder(train), encoder(test), 5)[0]
        ].mean(axis=1),
    }
    for name, predictions in expected_predictions.items():
        assert leaderboard.test_rmse[name] == approx(
            brute_force.metrics(test.price, predictions)[1]
        )


def test_ensembles_outperform_single_tree_on_same_folds(sample):
    listings = sample.priced()
    result = sample.run(tuning.compare_tree_ensembles, "rank", "fold")
    splits = [
        (listings.iloc[train_idx], listings.iloc[test_idx])
        for train_idx, test_idx in brute_force.folds(len(listings))
    ]
    baseline_mae = np.mean(
        [
            (test.price - brute_force.tree_prices(train, test)).abs().mean()
            for train, test in splits
        ]
    )
    assert (
        result.mean_rmse.is_monotonic_increasing
        and (result.mean_mae < baseline_mae).all()
    )
    assert result.n.tolist() == [len(test) for _, test in splits] * 4
    np.testing.assert_allclose(
        result.r2, 1 - result.rmse**2 / ([np.var(test.price) for _, test in splits] * 4)
    )


def test_cli_runs_job_and_writes_result(awkward, tmp_path, capsys):
    assert {"full_study", "stream_load_csv"} <= set(
        discover_jobs()
    ) and "read_listings" not in discover_jobs()
    main(["fit_preprocessor", "--data", awkward.path, "--output", str(tmp_path)])
    assert "num__area" in capsys.readouterr().out
    assert (
        len(pd.read_parquet(tmp_path / "result"))
        == model_store.load(awkward.spark, f"{tmp_path}/preparation").width
    )
