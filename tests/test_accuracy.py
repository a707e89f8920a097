"""Accuracy requirements for models trained on 10,000 or more rows."""

from dwellfit.plans import linear_models, tree_models, tuning


def mean_absolute_error(predictions) -> float:
    return (predictions.price - predictions.prediction).abs().mean()


def test_training_set_has_enough_rows(large):
    assert len(large.priced()) >= 10_000


def test_rbf_svr_mae_is_close_to_linear_model(large):
    rbf, linear = (
        large.run(job)
        for job in (linear_models.svr_rbf, linear_models.fit_predict_linear)
    )
    assert mean_absolute_error(rbf) <= 1.4 * mean_absolute_error(linear)


def test_rbf_svr_cv_rmse_is_close_to_linear_model(large):
    rbf_rmse = (
        large.run(tuning.grid_search_svr)
        .query("gamma == 'scale' and kernel == 'rbf'")
        .mean_rmse
    )
    assert (
        len(rbf_rmse) == 3
        and rbf_rmse.max() <= 1.5 * large.run(tuning.cross_validate_linear).mean_rmse[0]
    )


def test_boosting_variants_outperform_single_tree(large):
    max_mae = 0.8 * mean_absolute_error(large.run(tree_models.decision_tree_predict))
    for _, predictions in large.run(tree_models.boosting_variants).groupby(
        "model_name"
    ):
        assert mean_absolute_error(predictions) <= max_mae
