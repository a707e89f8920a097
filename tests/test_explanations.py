"""Check SHAP reports against brute-force subset enumeration, and permutation importance against naive shuffling."""

from functools import cache
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml.regression import LinearRegression
from pytest import approx

from dwellfit.explain import permutation
from dwellfit.models.linear import LeastSquares
from dwellfit.models.mllib import MllibRegressor
from dwellfit.models.nearest_neighbors import NearestNeighbors
from dwellfit.plans import explanations
from dwellfit.plans.shared_sql import COLUMNS
from dwellfit.sources.tables import read_appraisals, read_listings
from dwellfit.sources.tree_tables import read_saved_trees
from tests import brute_force
from tests.brute_force import Encoder, StoredModel
from tests.helpers import Tables, make_dataset, fetch

PREDICTORS = COLUMNS[:-1]


class ExpectedExplanations(NamedTuple):
    """A stored model with its brute-force SHAP values (indexed by appraisal id) and pairwise interaction values."""

    name: str
    model: StoredModel
    shap: pd.DataFrame
    pairs: dict

    def strength(self, a: str, b: str) -> float:
        return np.abs(self.pairs.get((a, b), self.pairs.get((b, a), 0.0))).mean()

    def partner(self, feature: str) -> str | None:
        others = [other for other in self.model.features if other != feature]
        return max(
            others,
            key=lambda other: round(self.strength(feature, other), 3),
            default=None,
        )


@cache
def truths(tables: Tables) -> list[ExpectedExplanations]:
    appraisals = tables.frame("appraisals")
    expected = []
    for name, model in StoredModel.all_of(
        tables.records("saved_trees"), appraisals
    ).items():
        shap, interactions = model.shapley()
        expected.append(
            ExpectedExplanations(
                name,
                model,
                pd.DataFrame(shap, index=appraisals.appraisal_id),
                interactions,
            )
        )
    return expected


def assert_job_output(
    tables: Tables, job, num_key_columns: int, expected_rows: list[tuple]
) -> None:
    result = tables.run(job)
    key, expected = list(result.columns[:num_key_columns]), pd.DataFrame(
        expected_rows, columns=result.columns
    )
    result, expected = (
        df.sort_values(key, ignore_index=True) for df in (result, expected)
    )
    assert (
        result[key].to_numpy(object).tolist() == expected[key].to_numpy(object).tolist()
    )
    pd.testing.assert_frame_equal(
        result, expected, check_dtype=False, rtol=1e-9, atol=1e-6
    )


def sort_names_descending(values: pd.Series, decimals: int = 3) -> list[str]:
    return sorted(values.index, key=lambda name: -round(values[name], decimals))


def test_shap_values(tables):
    rows = [
        (name, row_id, feature, value, shap_value, base)
        for name, model, shap, _ in truths(tables)
        for base in [model.base()]
        for feature in shap
        for (row_id, shap_value), value in zip(
            shap[feature].items(), model.inputs[feature]
        )
    ]
    assert_job_output(tables, explanations.shap_values, 3, rows)


def test_shap_interactions(tables):
    rows = []
    for name, _, shap, pairs in truths(tables):
        main_effects = {
            (f, f): shap[f]
            - sum(interaction for pair, interaction in pairs.items() if f in pair)
            for f in shap
        }
        rows += [
            (name, n, *pair, v)
            for pair, values in (pairs | main_effects).items()
            for n, v in zip(shap.index, values)
        ]
    assert_job_output(tables, explanations.shap_interactions, 4, rows)


def test_shap_importance(tables):
    rows = []
    for expected in truths(tables):
        means = expected.shap.abs().mean()
        rows += [
            (expected.name, feature, means[feature], rank)
            for rank, feature in enumerate(sort_names_descending(means), 1)
        ]
    assert_job_output(tables, explanations.shap_importance, 2, rows)


def test_shap_distribution(tables):
    rows = []
    for name, model, shap, _ in truths(tables):
        for feature in shap:
            values = pd.Series(model.inputs[feature], shap.index)
            deciles = (
                10 * (values.rank(method="min") - 1) // values.count() + 1
            ).fillna(0)
            for decile, decile_shap in shap[feature].groupby(deciles):
                inputs = values[deciles == decile]
                stats = decile_shap.agg(["min", "median", "mean", "max"])
                rows.append(
                    (
                        name,
                        feature,
                        int(decile),
                        len(decile_shap),
                        inputs.min(),
                        inputs.max(),
                        *stats,
                    )
                )
    assert_job_output(tables, explanations.shap_distribution, 3, rows)


def test_shap_waterfall(tables):
    rows = []
    for name, model, shap, _ in truths(tables):
        base = model.base()
        for row_id, row_shap in shap.iterrows():
            ends = base + row_shap[sort_names_descending(row_shap.abs())].cumsum()
            rows += [
                (name, row_id, n, f, row_shap[f], end - row_shap[f], end)
                for n, (f, end) in enumerate(ends.items(), 1)
            ]
    assert_job_output(tables, explanations.shap_waterfall, 3, rows)


def test_shap_force(tables):
    rows = []
    for name, model, shap, _ in truths(tables):
        base = model.base()
        for (row_id, row_shap), prediction in zip(shap.iterrows(), model.predictions()):
            top_features = [
                next(iter(sort_names_descending(signed[signed.round(3) > 0])), None)
                for signed in (row_shap, -row_shap)
            ]
            rows.append(
                (
                    name,
                    row_id,
                    base,
                    row_shap[row_shap > 0].sum(),
                    row_shap[row_shap < 0].sum(),
                    prediction,
                    *top_features,
                )
            )
    assert_job_output(tables, explanations.shap_force, 2, rows)


def test_shap_decision_path(tables):
    rows = []
    for name, model, shap, _ in truths(tables):
        base, order = model.base(), sort_names_descending(-shap.head(20).abs().sum())
        for row_id, row_shap in shap.head(20)[order].iterrows():
            rows += [
                (name, row_id, n, f, row_shap[f], base + end)
                for n, (f, end) in enumerate(row_shap.cumsum().items(), 1)
            ]
    assert_job_output(tables, explanations.shap_decision_path, 3, rows)


def test_interaction_strengths(tables):
    matrix_rows, partner_rows, top_rows = [], [], []
    for expected in truths(tables):
        name, features = expected.name, expected.model.features
        matrix_rows += [
            (name, a, b, expected.strength(a, b)) for a in features for b in features
        ]
        partner_rows += [
            (name, a, b, expected.strength(a, b) if b else None)
            for a in features
            for b in [expected.partner(a)]
        ]
        ranked_pairs = sorted(
            combinations(features, 2),
            key=lambda pair: -round(expected.strength(*pair), 3),
        )
        top_rows += [
            (name, rank, *pair, expected.strength(*pair))
            for rank, pair in enumerate(ranked_pairs[:15], 1)
        ]
    assert_job_output(tables, explanations.interaction_matrix, 3, matrix_rows)
    assert_job_output(tables, explanations.strongest_interaction, 2, partner_rows)
    assert_job_output(tables, explanations.top_interactions, 2, top_rows)


def test_shap_dependence(tables):
    rows = []
    for expected in truths(tables):
        for feature in {"num__area", "num__distance"} & set(expected.shap):
            partner = expected.partner(feature)
            inputs = expected.model.inputs
            for n, (row_id, shap_value) in enumerate(expected.shap[feature].items()):
                partner_value = inputs[partner][n] if partner else np.nan
                rows.append(
                    (
                        expected.name,
                        row_id,
                        feature,
                        inputs[feature][n],
                        shap_value,
                        partner,
                        partner_value,
                    )
                )
    assert_job_output(tables, explanations.shap_dependence, 3, rows)


def test_column_rankings(tables):
    impurity = tables.run(explanations.impurity_importance)
    rows = []
    for name, model, shap, _ in truths(tables):
        importances = (
            impurity[impurity.model_name == name].set_index("feature").importance
        )
        features_by_column = {
            column: [f for f in shap if model.column(f) == column]
            for column in PREDICTORS
        }
        by_impurity = pd.Series(
            {
                column: importances[features].sum()
                for column, features in features_by_column.items()
            }
        )
        by_shap = pd.Series(
            {
                column: shap[features].sum(axis=1).abs().mean()
                for column, features in features_by_column.items()
            }
        )
        rankings = sort_names_descending(by_impurity, 9), sort_names_descending(by_shap)
        rows += [
            (
                name,
                c,
                by_impurity[c],
                by_shap[c],
                *(ranking.index(c) + 1 for ranking in rankings),
            )
            for c in PREDICTORS
        ]
    assert_job_output(tables, explanations.ranked_features, 2, rows)


def test_worst_errors(tables):
    priced, rows = tables.priced(), []
    for name, model in StoredModel.all_of(
        tables.records("saved_trees"), priced
    ).items():
        scored = priced.assign(
            prediction=model.predictions(), error=model.predictions() - priced.price
        )
        worst = scored.iloc[
            np.argsort(-scored.error.abs().round(6), kind="stable")[:100]
        ]
        shap = pd.DataFrame(
            StoredModel(model.trees, worst).shapley()[0], index=range(len(worst))
        )
        for n, row in enumerate(worst.itertuples()):
            top_contribution = next(
                ((f, shap[f][n]) for f in sort_names_descending(shap.loc[n].abs())),
                (None, np.nan),
            )
            rows.append(
                (
                    name,
                    n + 1,
                    row.listing_id,
                    row.price,
                    row.prediction,
                    row.error,
                    *top_contribution,
                )
            )
    assert_job_output(tables, explanations.worst_errors_explained, 2, rows)


def test_permutation_importance_matches_naive_shuffling(tables):
    test = tables.priced("appraisals")
    rng = np.random.default_rng(0)
    result = tables.run(explanations.permutation_importance, "model_name", "rank")
    repeated = pd.concat([test] * 100, ignore_index=True)
    shuffled_indices = np.concatenate([rng.permutation(len(test)) for _ in range(100)])
    for name, model in StoredModel.all_of(tables.records("saved_trees"), test).items():
        model_rows, baseline = (
            result[result.model_name == name],
            brute_force.metrics(test.price, model.predictions())[2],
        )
        assert model_rows.column_name.tolist() == sort_names_descending(
            model_rows.set_index("column_name").importance[list(PREDICTORS)], 20
        )
        for row in model_rows.itertuples():
            shuffled = repeated.assign(
                **{row.column_name: test[row.column_name].to_numpy()[shuffled_indices]}
            )
            predictions = (
                StoredModel(model.trees, shuffled).predictions().reshape(100, -1)
            )
            r2_drops = np.array(
                [
                    baseline - brute_force.metrics(test.price, y_pred)[2]
                    for y_pred in predictions
                ]
            )
            assert row.baseline_r2 == approx(baseline)
            assert row.importance == approx(r2_drops.mean(), abs=r2_drops.std() + 1e-9)
            bootstrap_stds = rng.choice(r2_drops, (5_000, 20)).std(axis=1)
            assert (
                0.8 * bootstrap_stds.min() - 1e-9
                <= row.std_importance
                <= 1.25 * bootstrap_stds.max() + 1e-9
            )


def test_rescoring_affected_trees_matches_full_rescoring(tables):
    appraisals = read_appraisals(tables.spark, tables.path)
    batch = appraisals.rows.toArrow()
    trees = tables.records("saved_trees")
    rows = batch.to_pandas()
    shuffled_indices = np.random.default_rng(1).permutation(len(batch))
    models = read_saved_trees(tables.spark, tables.path, appraisals).models
    for column in PREDICTORS:
        for name, reference in StoredModel.all_of(
            trees, rows.assign(**{column: rows[column].values[shuffled_indices]})
        ).items():
            assert models[name].shuffled_predictor(batch)(
                column, shuffled_indices
            ) == approx(reference.predictions())


def test_each_repeat_assigns_rows_to_different_groups(spark, monkeypatch):
    monkeypatch.setattr(permutation, "GROUP_ROWS", 50)
    data = make_dataset(spark, "x int, y double", [(n, 0.0) for n in range(200)])
    groups = (
        permutation._assign_permutation_groups(data, rows=200, repeats=3, seed=0)
        .agg({"x": "collect_list"})
        .collect()
    )
    assert (
        len({frozenset(members) for _, members in groups}) == 12
        and sum(len(row[1]) for row in groups) == 600
    )


def test_linear_permutation_importance_with_many_groups(spark, monkeypatch):
    monkeypatch.setattr(permutation, "GROUP_ROWS", 2000)
    x = np.random.default_rng(3).normal(size=(20_000, 3))
    data = make_dataset(
        spark,
        "a double, b double, c double, y double",
        np.column_stack([x, x @ [2.0, 1.0, 0.0]]),
    )
    models = {"linear": LeastSquares().fit(data)}
    result = fetch(permutation.compute_permutation_importance(models, data), "rank")
    assert result.importance.tolist() == approx([1.6, 0.4, 0.0], abs=0.03)
    reordered_result = fetch(
        permutation.compute_permutation_importance(
            models, data.with_rows(data.rows.sort("b"))
        ),
        "rank",
    )
    assert reordered_result.importance.tolist() == approx(
        result.importance.tolist(), abs=1e-12
    )


def test_spark_scored_models_use_same_permutations(spark, awkward):
    listings = read_listings(spark, awkward.path)
    models = {
        "stock": MllibRegressor(LinearRegression()).fit(listings),
        "nearest": NearestNeighbors().fit(listings),
    }
    result = fetch(
        permutation.compute_permutation_importance(
            models, read_appraisals(spark, awkward.path)
        ),
        "model_name",
        "rank",
    )
    mllib_result = result[result.pop("model_name") == "stock"].reset_index(drop=True)
    pd.testing.assert_frame_equal(
        mllib_result, awkward.run(explanations.linear_permutation_importance, "rank")
    )
    assert result.column_name[result["rank"] == 1].tolist() == ["area", "area"]


def test_shap_report_for_newly_trained_model_matches_saved_trees(tables, tmp_path):
    result = tables.run(explanations.shap_report, output=tmp_path)
    appraisals = tables.frame("appraisals")
    encode = Encoder(tables.priced(), scaled=False)
    wide = result.pivot(index="appraisal_id", columns="feature")
    model = StoredModel(pq.read_table(tmp_path / "trees").to_pylist(), appraisals)
    shap = pd.DataFrame(model.shapley()[0]).reindex(
        columns=encode.names, fill_value=0.0
    )
    np.testing.assert_array_equal(
        wide["feature_value"][encode.names], encode(appraisals)
    )
    np.testing.assert_allclose(wide["shap"][encode.names], shap, atol=1e-6)
    np.testing.assert_allclose(wide["prediction"].mean(axis=1), model.predictions())
    np.testing.assert_allclose(result.base, tables.priced().price.mean(), rtol=1e-12)
    for table in (
        "predictions",
        "importance",
        "distribution",
        "waterfall",
        "force",
        "dependence",
        "decision_paths",
    ):
        assert len(pd.read_parquet(tmp_path / table)) > 0
    assert (
        len(pd.read_parquet(tmp_path / "interaction_matrix")) == len(encode.names) ** 2
    )
    assert len(pd.read_parquet(tmp_path / "top_interactions")) == 15


@pytest.mark.parametrize("empty", ["appraisals", "saved_trees"])
def test_reports_are_empty_without_rows_or_models(spark, awkward, tmp_path, empty):
    rows = {
        name: [] if name == empty else awkward.records(name)
        for name in ("appraisals", "saved_trees")
    }
    tables = Tables.of(spark, tmp_path, **rows)
    for job in (
        explanations.shap_importance,
        explanations.shap_distribution,
        explanations.shap_interactions,
        explanations.shap_dependence,
        explanations.interaction_matrix,
        explanations.strongest_interaction,
        explanations.top_interactions,
        explanations.permutation_importance,
    ):
        assert tables.run(job).empty
