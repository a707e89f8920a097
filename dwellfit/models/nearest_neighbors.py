"""K-nearest neighbors regression."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame

from dwellfit.dataset import Dataset
from dwellfit.functions.sql import ident
from dwellfit.models.base import Learner, Model
from dwellfit.models.training import TrainingSet
from dwellfit.operators.joins import salted_join
from dwellfit.operators.neighbors import NeighborSearch, explode_neighbors
from dwellfit.runtime import run_concurrently, materialize


@dataclass(frozen=True)
class NeighborModel(Model):
    """A k-nearest neighbors model that keeps its training rows in a distributed table.

    A model trained with a held-out fold also references the search shared by all folds, in `across_folds`.
    """

    search: NeighborSearch
    k: int
    across_folds: NeighborSearch | None = None

    def predict(self, data: Dataset) -> DataFrame:
        return _explode_candidate_predictions(
            data, _predict_from_neighbors(self.search, data, {0: self.k})
        ).drop("candidate")

    @classmethod
    def predict_many(
        cls, models: Sequence[Sequence[NeighborModel]], data: Dataset
    ) -> DataFrame:
        """Predict with every candidate, sharing one search at the largest k across candidates and folds where possible."""
        if shared_search := _find_shared_search(models):
            k_values = {
                candidate: fold_models[0].k
                for candidate, fold_models in enumerate(models)
            }
            probes = data.where(f"fold BETWEEN 0 AND {len(shared_search.folds) - 1}")
            return _explode_candidate_predictions(
                data, _predict_from_neighbors(shared_search, probes, k_values)
            )
        searches, k_values = {}, defaultdict(dict)
        for candidate, fold_models in enumerate(models):
            for fold, model in enumerate(fold_models):
                searches[fold, id(model.search)] = model.search
                k_values[fold, id(model.search)][candidate] = model.k
        jobs = [
            partial(
                _predict_from_neighbors,
                searches[key],
                data.where(f"fold = {key[0]}"),
                k_values[key],
            )
            for key in searches
        ]
        return _explode_candidate_predictions(
            data, reduce(DataFrame.unionByName, run_concurrently(data.spark, jobs))
        )

    def report(self, data: Dataset) -> DataFrame:
        """Return each row's neighbors and their raw columns, along with its `actual_<label>` and `prediction`."""
        points = self.search.points
        nearest_df = self.search.nearest(data, self.k).selectExpr(
            "*", f"{_mean_label_expr(self.k)} AS prediction"
        )
        actual_col = ident(f"actual_{data.label}")
        labels_df = data.rows.selectExpr(
            f"{ident(data.key)} AS id", f"{ident(data.label)} AS {actual_col}"
        )
        attributes_df = points.rows.selectExpr(
            f"{ident(points.key)} AS neighbor_id", *map(ident, points.values)
        )
        pairs_df = explode_neighbors(
            materialize(nearest_df.join(labels_df, "id")), actual_col, "prediction"
        )
        return salted_join(
            pairs_df, attributes_df, "neighbor_id", spread_by="probe_id"
        ).select(
            "probe_id",
            "rank",
            "neighbor_id",
            "feature_distance",
            *map(ident, points.values),
            actual_col,
            "prediction",
        )


@dataclass(frozen=True)
class NearestNeighbors(Learner):
    """Predicts the unweighted mean label of the `k` nearest training rows in standardized feature space."""

    k: int = 5

    @property
    def family(self) -> Hashable:
        return NearestNeighbors

    @classmethod
    def fit_many(
        cls, learners: Sequence[NearestNeighbors], training: TrainingSet
    ) -> list[list[Model]]:
        searches = [
            NeighborSearch(training.part(split), profile.preparation, profile.rows)
            for split, profile in enumerate(training.profiles)
        ]
        folds = training.held_out[: len(set(training.held_out) - {None})]
        shared_searches = [None] * len(searches)
        if len(folds) > 1 and folds == tuple(range(len(folds))):
            row_count = sum(search.count for search in searches[: len(folds)]) // (
                len(folds) - 1
            )
            preparations = tuple(training.preparations[: len(folds)])
            shared_searches[: len(folds)] = [
                NeighborSearch(training.data, preparations[0], row_count, preparations)
            ] * len(folds)
        return [
            [
                NeighborModel(search, learner.k, shared)
                for search, shared in zip(searches, shared_searches)
            ]
            for learner in learners
        ]


def _find_shared_search(
    models: Sequence[Sequence[NeighborModel]],
) -> NeighborSearch | None:
    """Return the cross-fold search if every candidate has exactly its folds, in order and with a single k, else None."""
    shared_search = models[0][0].across_folds
    same_search_and_k = all(
        model.across_folds is shared_search and model.k == fold_models[0].k
        for fold_models in models
        for model in fold_models
    )
    folds_match = (
        tuple(model.search.preparation for model in fold_models) == shared_search.folds
        for fold_models in models
    )
    return (
        shared_search
        if shared_search and same_search_and_k and all(folds_match)
        else None
    )


def _predict_from_neighbors(
    search: NeighborSearch, data: Dataset, k_by_candidate: dict[int, int]
) -> DataFrame:
    prediction_exprs = (
        f"struct({candidate} AS candidate, {_mean_label_expr(k)} AS prediction)"
        for candidate, k in k_by_candidate.items()
    )
    summary_df = search.summarized(
        data, max(k_by_candidate.values()), f"array({', '.join(prediction_exprs)})"
    )
    return summary_df.selectExpr(f"id AS {ident(data.key)}", "summary AS predictions")


def _explode_candidate_predictions(
    data: Dataset, predictions_df: DataFrame
) -> DataFrame:
    """Join predictions before exploding them, so each row is shuffled once regardless of the number of candidates."""
    return (
        data.rows.join(predictions_df, data.key)
        .selectExpr("*", "inline_outer(predictions)")
        .drop("predictions")
    )


def _mean_label_expr(k: int) -> str:
    sum_expr = f"aggregate(slice(neighbors.label, 1, {k}), 0D, (total, label) -> total + label)"
    return f"{sum_expr} / least(size(neighbors), {k})"
