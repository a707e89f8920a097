"""Check linear and support vector models against NumPy reference solutions."""

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from dwellfit.models import support_vectors
from dwellfit.models.linear import ElasticNet, LeastSquares, TunedLasso
from dwellfit.models.support_vectors import SupportVectorRegressor
from dwellfit.plans import linear_models
from dwellfit.sources import model_store
from tests import brute_force
from tests.brute_force import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS, Encoder
from tests.helpers import Tables, make_dataset, fetch


@pytest.fixture
def design(tables):
    train = tables.priced()
    encode = Encoder(train)
    return encode, encode(train), train.price.to_numpy(float)


def test_least_squares_predicts_every_appraisal(tables):
    appraisals = tables.frame("appraisals")
    result = tables.run(linear_models.fit_predict_linear, "appraisal_id")
    pd.testing.assert_frame_equal(
        result[["appraisal_id", "price"]], appraisals[["appraisal_id", "price"]]
    )
    assert result.prediction.to_numpy() == approx(
        brute_force.linear_prices(tables.priced(), appraisals), rel=1e-9
    )


def test_coefficients_in_standardized_and_original_units(tables, design):
    encode, x, y = design
    weights, intercept = brute_force.ridge(x, y)
    terms = [name[5:] for name in encode.names]
    result = (
        tables.run(linear_models.linear_coefficients)
        .set_index("term")
        .loc[[*terms, "Intercept"]]
    )
    assert result.standardized.to_numpy() == approx([*weights, intercept], abs=1e-4)
    unscaled = Encoder(tables.priced(), scaled=False)(tables.priced())
    original = result.original.to_numpy()
    assert unscaled @ original[:-1] + original[-1] == approx(
        x @ weights + intercept, abs=1e-3
    )
    assert (
        result["rank"][:-1].tolist()
        == (np.argsort(np.argsort(weights.round(2), kind="stable")) + 1).tolist()
    )
    assert np.isnan(result["rank"]["Intercept"])


def test_price_guide_effects_are_relative_to_baseline_levels(tables, design):
    encode = design[0]
    guide = tables.frame("price_guide").set_index("term")
    baselines = {
        c: guide.effect.get(f"{c}_{encode.levels[c][0]}", np.nan)
        for c in CATEGORICAL_COLUMNS
    }
    expected = {column: guide.effect[column] for column in NUMERIC_COLUMNS}
    expected |= {
        f"{c}_{v}": guide.effect.get(f"{c}_{v}", np.nan) - baselines[c]
        for c, v in encode.indicators
    }
    expected["Intercept"] = guide.effect["Intercept"] + sum(baselines.values())

    result = tables.run(linear_models.coefficient_recovery, "term").set_index("term")
    assert result.expected.to_dict() == approx(expected, nan_ok=True)
    assert result.fitted.tolist() == approx(
        tables.run(linear_models.linear_coefficients, "term").original.tolist()
    )
    assert result["difference"].tolist() == approx(
        (result.fitted - result.expected).tolist(), nan_ok=True
    )
    assert result.unit.tolist() == [guide.unit.get(term) for term in result.index]


def test_residual_report(tables, tmp_path):
    test = tables.priced("appraisals")
    predicted = brute_force.linear_prices(tables.priced(), test)
    residuals = test.price - predicted
    all_prices = [*test.price, *predicted]
    residual_stats = [
        residuals.mean(),
        residuals.std(),
        residuals.min(),
        residuals.max(),
    ]
    expected = [
        len(test),
        *brute_force.metrics(test.price, predicted),
        *residual_stats,
        min(all_prices),
        max(all_prices),
    ]
    assert tables.run(linear_models.residual_report, output=tmp_path).iloc[
        0
    ].tolist() == approx(expected)
    stored = pd.read_parquet(tmp_path / "residuals").sort_values("appraisal_id")
    assert stored.residual.tolist() == approx(residuals.tolist())
    histogram = pd.read_parquet(tmp_path / "histogram").sort_values("bin")
    assert histogram.n.tolist() == np.histogram(residuals, 20)[0].tolist()


def test_report_metrics_are_null_without_priced_appraisals(spark, awkward, tmp_path):
    unpriced = [row | {"price": None} for row in awkward.records("appraisals")]
    tables = Tables.of(
        spark, tmp_path, listings=awkward.records("listings"), appraisals=unpriced
    )
    report = tables.run(linear_models.residual_report)
    assert report.n.tolist() == [0] and report.drop(columns="n").isna().all(axis=None)
    assert tables.run(linear_models.ridge_cv).test_rmse.isna().all()


def test_ridge_alpha_is_selected_by_leave_one_out_cv(tables, design, tmp_path):
    (encode, x, y), test = design, tables.priced("appraisals")
    result = tables.run(linear_models.ridge_cv, "alpha", output=tmp_path)
    fits = [brute_force.ridge(x, y, alpha) for alpha in (0.1, 1, 10)]
    errors = [brute_force.leave_one_out_error(x, y, alpha) for alpha in (0.1, 1, 10)]
    assert result.loo_mse.tolist() == approx(errors, rel=1e-9)
    test_errors = [
        brute_force.metrics(test.price, encode(test) @ weights + bias)[1]
        for weights, bias in fits
    ]
    assert result.test_rmse.tolist() == approx(test_errors)
    assert np.flatnonzero(result.chosen).tolist() == [np.argmin(errors)]
    assert model_store.load(tables.spark, f"{tmp_path}/model").coefficients == approx(
        fits[np.argmin(errors)][0]
    )


def test_lasso_path(tables, design):
    (encode, x, y), test = design, tables.priced("appraisals")
    alphas, errors, weights, intercepts = brute_force.compute_regularization_path(
        x, y, l1_ratio=1.0
    )
    test_errors = test.price.to_numpy()[:, None] - encode(test) @ weights - intercepts
    result = tables.run(linear_models.lasso_cv, "step")
    assert result.alpha.to_numpy() == approx(alphas, rel=1e-9)
    assert result.cv_mse.to_numpy() == approx(errors, rel=1e-8)
    assert result.test_rmse.to_numpy() == approx(
        np.sqrt(np.square(test_errors).mean(axis=0)), rel=1e-8
    )
    assert np.flatnonzero(result.chosen).tolist() == [errors.argmin()]


def test_elastic_net_refit(tables, design):
    encode, x, y = design
    alphas, errors, weights, intercepts = brute_force.compute_regularization_path(
        x, y, l1_ratio=0.5
    )
    best = errors.argmin()
    result = (
        tables.run(linear_models.elastic_net_cv)
        .set_index("feature")
        .loc[[*encode.names, "Intercept"]]
    )
    assert result.coefficient.to_numpy() == approx(
        [*weights[:, best], intercepts[best]], abs=1e-4
    )
    assert result[["alpha", "cv_mse"]].drop_duplicates().to_numpy().ravel() == approx(
        [alphas[best], errors[best]]
    )


def test_linear_svr_minimizes_objective(tables, design):
    encode, x, y = design
    result = (
        tables.run(linear_models.svr_linear)
        .set_index("feature")
        .loc[[*encode.names, "Intercept"]]
    )
    *weights, intercept = result.coefficient
    objective = brute_force.support_vector_objective(x, y, np.array(weights), intercept)
    assert result.objective.to_numpy() == approx(objective, rel=1e-9) and set(
        result.n_train
    ) == {len(y)}
    assert objective == approx(
        brute_force.support_vector_objective(x, y, *brute_force.support_vectors(x, y)),
        rel=5e-4,
    )


def test_rbf_svr_outperforms_mean_baseline(tables, design):
    _, x, y = design
    result = tables.run(linear_models.svr_rbf, "appraisal_id")
    assert result.gamma.to_numpy() == approx(1 / (x.shape[1] * x.var()), rel=1e-9)
    assert np.isfinite(result.prediction).all() and len(result) == len(
        tables.frame("appraisals")
    )
    assert (result.price - result.prediction).abs().mean() < 0.6 * (
        result.price - y.mean()
    ).abs().mean()


@pytest.mark.parametrize(
    "rows, cost, epsilon",
    [(8, 1e5, 0.1), (60, 1.0, 0.5), (200, 0.01, 0.0), (200, 10.0, 2.5)],
)
def test_linear_svr_minimizes_objective_across_sizes_and_hyperparameters(
    spark, rows, cost, epsilon
):
    rng = np.random.default_rng(rows)
    x = rng.normal(size=(rows, 3))
    x = (x - x.mean(axis=0)) / x.std(axis=0)
    y = x @ [3.0, -2.0, 0.0] + rng.standard_t(3, rows)
    data = make_dataset(
        spark, "a double, b double, c double, y double", np.column_stack([x, y])
    )
    model = SupportVectorRegressor("linear", cost, epsilon).fit(data)
    fits = (
        (model.coefficients, model.intercept),
        brute_force.support_vectors(x, y, cost, epsilon),
    )
    objective, optimum = (
        brute_force.support_vector_objective(x, y, *fit, cost, epsilon) for fit in fits
    )
    assert objective == approx(optimum, rel=1e-3)


def test_rbf_svr_fits_nonlinear_function(spark):
    x = np.linspace(-3, 3, 400)
    data = make_dataset(spark, "x double, y double", zip(x, 100 * np.sin(2 * x)))
    predicted = fetch(
        SupportVectorRegressor("rbf", gamma=2.0, landmarks=40).fit(data).predict(data)
    )
    assert predicted.prediction.to_numpy() == approx(predicted.y.to_numpy(), abs=0.5)


def test_svr_raises_when_fit_does_not_converge(spark, monkeypatch):
    monkeypatch.setattr(support_vectors, "MAX_PASSES", 2)
    with pytest.raises(ArithmeticError, match="did not converge"):
        SupportVectorRegressor("linear").fit(
            make_dataset(spark, "x double, y double", [(n, n**2) for n in range(20)])
        )


def test_features_collinear_with_highest_cardinality_column_get_minimum_norm_solution(
    spark,
):
    rng = np.random.default_rng(0)
    town = rng.permutation(60) % 6
    y = rng.normal(size=60)
    rows = [
        (float(code**2), f"t{code}", f"r{code // 3}", label)
        for code, label in zip(town, y)
    ]
    x = np.column_stack(
        [
            (town**2 - np.mean(town**2)) / np.std(town**2),
            town[:, None] == np.arange(1, 6),
            town >= 3,
        ]
    )
    model = LeastSquares().fit(
        make_dataset(
            spark, "altitude double, town string, region string, y double", rows
        )
    )
    assert model.coefficients == approx(brute_force.ridge(x, y)[0], abs=1e-9)


def test_collinear_features_get_equal_coefficients(spark):
    rows = [(n, 10 * n, 7.0, 3.0 * n + 1) for n in range(6)]
    data = make_dataset(spark, "a bigint, b bigint, constant double, y double", rows)
    assert LeastSquares().fit(data).coefficients == approx(
        [1.5 * np.std(range(6))] * 2 + [0], abs=1e-9
    )
    assert ElasticNet(0.1, l1_ratio=1.0).fit(data).coefficients.sum() == approx(
        3 * np.std(range(6)) - 0.1
    )


@pytest.mark.parametrize(
    "learner",
    [
        LeastSquares(),
        TunedLasso(),
        SupportVectorRegressor("linear"),
        SupportVectorRegressor("rbf"),
    ],
)
def test_constant_label_is_predicted_exactly(spark, learner):
    data = make_dataset(
        spark,
        "x double, kind string, y double",
        [(n / 3, "ab"[n % 2], 5.0) for n in range(10)],
    )
    assert fetch(learner.fit(data).predict(data)).prediction.tolist() == approx(
        [5.0] * 10
    )
