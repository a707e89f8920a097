"""Cross-validation, grid search, validation curves and leaderboards for any learner.

Fitting and scoring are distributed. Only the metrics, a few numbers per candidate and fold, are
collected to the driver and ranked.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, product
from statistics import fmean, pstdev, stdev
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from dwellfit.dataset import Dataset
from dwellfit.functions.metrics import r_squared
from dwellfit.functions.sql import ident, to_aliased_columns, double_literal
from dwellfit.models.base import Learner, Model, fit_all, predict_all, predict_held_out
from dwellfit.models.training import TrainingSet
from dwellfit.operators.diagnostics import ErrorAnalysis
from dwellfit.runtime import run_concurrently, create_small_df

# Scores within this relative tolerance differ only because of floating-point summation order across tasks.
SUMMATION_TOLERANCE = 1e-13


@dataclass(frozen=True)
class FoldScores:
    """Metrics of one learner on each held-out fold. Means weight all folds equally."""

    n: tuple[int, ...]
    mae: tuple[float, ...]
    rmse: tuple[float, ...]
    r2: tuple[float, ...]

    @property
    def mean_rmse(self) -> float:
        return fmean(self.rmse)


class Scores(NamedTuple):
    """Metrics of one model on a dataset. The metrics are None if the dataset is empty."""

    n: int = 0
    mae: float | None = None
    rmse: float | None = None
    r2: float | None = None


def build_parameter_grid(learner: Learner, **choices: Iterable) -> list[Learner]:
    """Return one learner per combination of hyperparameter values. The last hyperparameter varies fastest."""
    return [
        learner.with_settings(**dict(zip(choices, values)))
        for values in product(*choices.values())
    ]


def predict_out_of_fold(
    learners: Sequence[Learner], training: TrainingSet
) -> DataFrame:
    """Return out-of-fold predictions for a folded training set, one per row and `candidate`."""
    return predict_held_out(fit_all(learners, training.for_validation), training.data)


def cross_validate(
    learners: Sequence[Learner], training: TrainingSet
) -> list[FoldScores]:
    """Score each learner on the folds of a folded training set."""
    return score_folds(fit_all(learners, training.for_validation), training.data)


def score_folds(models: Sequence[Sequence[Model]], data: Dataset) -> list[FoldScores]:
    """Score `models[candidate][fold]` on the rows of that fold. Equivalent models get identical scores."""
    metrics_df = ErrorAnalysis(
        predict_held_out(models, data), data.label, by=("candidate", "fold")
    ).metrics()
    scores: list[FoldScores] = []
    for rows in batched(sorted(metrics_df.collect()), len(models[0])):
        current = FoldScores(
            *zip(*((row.n, row.mae, row.rmse, row.r2) for row in rows))
        )
        matches = (
            prior
            for prior in scores
            if np.allclose(prior.rmse, current.rmse, SUMMATION_TOLERANCE, atol=0)
        )
        scores.append(next(matches, current))
    return scores


def compare_learners(
    learners: Mapping[str, Learner], training: TrainingSet
) -> DataFrame:
    """Cross-validate named learners on the same folds and summarise them with `build_comparison_table`."""
    scores = cross_validate(list(learners.values()), training)
    return build_comparison_table(training.data.spark, dict(zip(learners, scores)))


def build_comparison_table(
    spark: SparkSession, scores: Mapping[str, FoldScores]
) -> DataFrame:
    """Return one row per model and fold, with the model's summary metrics and its rank by mean RMSE, then name."""
    rows = []
    for rank, name in enumerate(
        sorted(scores, key=lambda name: (scores[name].mean_rmse, name)), start=1
    ):
        cv = scores[name]
        summary = (fmean(cv.mae), cv.mean_rmse, fmean(cv.r2), stdev(cv.r2), rank)
        rows += [
            (name, fold, *metrics, *summary)
            for fold, metrics in enumerate(zip(cv.n, cv.mae, cv.rmse, cv.r2))
        ]
    return create_small_df(
        spark,
        rows,
        "model_name string, fold int, n bigint, mae double, rmse double, r2 double, "
        "mean_mae double, mean_rmse double, mean_r2 double, std_r2 double, rank int",
    )


def drop_fold_details(comparison_df: DataFrame) -> DataFrame:
    """Reduce the output of `build_comparison_table` to one summary row per learner."""
    return comparison_df.where("fold = 0").drop("fold", "n", "mae", "rmse", "r2")


@dataclass(frozen=True)
class GridSearch:
    """Cross-validated grid search. Selects the candidate with the lowest mean RMSE, or the earliest one on ties."""

    training: TrainingSet
    candidates: Sequence[Learner]
    scores: Sequence[FoldScores]
    refits: Sequence[Model] = ()

    @classmethod
    def run(cls, candidates: Sequence[Learner], training: TrainingSet) -> GridSearch:
        """Cross-validate the candidates on a folded training set."""
        return cls(training, candidates, cross_validate(candidates, training))

    @classmethod
    def run_with_refits(
        cls, candidates: Sequence[Learner], training: TrainingSet
    ) -> GridSearch:
        """Cross-validate the candidates and refit each on all rows, in the same passes over the data."""
        fitted = fit_all(candidates, training)
        scores = score_folds(
            [split_models[:-1] for split_models in fitted], training.data
        )
        return cls(
            training, candidates, scores, [split_models[-1] for split_models in fitted]
        )

    @property
    def chosen(self) -> int:
        return int(np.argmin([scores.mean_rmse for scores in self.scores]))

    @property
    def winner(self) -> Learner:
        return self.candidates[self.chosen]

    def refit(self) -> Model:
        """Return the best candidate, including its preprocessing, fitted on all training rows."""
        return (
            self.refits[self.chosen]
            if self.refits
            else fit_all([self.winner], self.training.for_refit)[0][0]
        )

    def curves(self, test: Dataset) -> DataFrame:
        """Return the RMSE and R-squared of each refitted `candidate` on the training and labelled test rows."""
        spark = test.spark
        datasets = (self.training.data.spread(), test)
        scores = zip(
            *run_concurrently(
                spark,
                [partial(holdout_metrics, self.refits, data) for data in datasets],
            )
        )
        rows = (
            (n, train.rmse, holdout.rmse, train.r2, holdout.r2)
            for n, (train, holdout) in enumerate(scores, start=1)
        )
        schema = "candidate int, train_rmse double, test_rmse double, train_r2 double, test_r2 double"
        return create_small_df(spark, rows, schema)

    def results(self) -> DataFrame:
        """Return one row per `candidate` (1-based) with its `parameters`, fold RMSEs, their mean and std, and rank."""
        means = [scores.mean_rmse for scores in self.scores]
        rows = []
        for index, (learner, scores) in enumerate(zip(self.candidates, self.scores)):
            parameters = {name: str(value) for name, value in learner.settings.items()}
            ranking = (
                1 + sum(mean < means[index] for mean in means),
                index == self.chosen,
            )
            rows.append(
                (
                    index + 1,
                    parameters,
                    *scores.rmse,
                    means[index],
                    pstdev(scores.rmse),
                    *ranking,
                )
            )
        fold_schema = ", ".join(
            f"rmse_{fold} double" for fold in range(len(self.scores[0].rmse))
        )
        return create_small_df(
            self.training.data.spark,
            rows,
            f"candidate int, parameters map<string, string>, {fold_schema}, "
            "mean_rmse double, std_rmse double, rank int, chosen boolean",
        )


def holdout_metrics(models: Sequence[Model], test: Dataset) -> list[Scores]:
    """Compute each model's metrics on the labelled test rows."""
    metrics_df = ErrorAnalysis(
        predict_all(models, test.labelled()), test.label, by=("candidate",)
    ).metrics()
    scores_by_candidate = {
        candidate: Scores(*values) for candidate, *values in metrics_df.collect()
    }
    return [
        scores_by_candidate.get(candidate, Scores()) for candidate in range(len(models))
    ]


def build_leaderboard(
    models: Mapping[str, Model], test: Dataset
) -> tuple[DataFrame, Model]:
    """Rank named models by test RMSE, breaking ties by name. Return the leaderboard and the best model."""
    metrics = dict(zip(models, holdout_metrics(list(models.values()), test)))
    ranking = sorted(models, key=lambda name: (metrics[name].rmse or 0.0, name))
    rows = [(name, *metrics[name], rank) for rank, name in enumerate(ranking, start=1)]
    schema = "model_name string, n bigint, mae double, rmse double, r2 double, rank int"
    return create_small_df(test.spark, rows, schema), models[ranking[0]]


def fit_named(
    learners: Mapping[str, Learner], training: TrainingSet
) -> dict[str, Model]:
    """Fit each named learner on all rows of the training set."""
    fitted = fit_all(list(learners.values()), training.for_refit)
    return {name: model for name, (model,) in zip(learners, fitted)}


def compute_validation_curve(
    learner: Learner, param_name: str, values: Sequence, train: Dataset, test: Dataset
) -> DataFrame:
    """Compute the training and test RMSE and R-squared for each value of one hyperparameter."""
    fitted = fit_all(
        build_parameter_grid(learner, **{param_name: values}), TrainingSet.whole(train)
    )
    models = [model for (model,) in fitted]

    def evaluate(prefix: str, data: Dataset) -> DataFrame:
        label = ident(data.label)
        mse_df = models[0].mean_squared_errors(models, data)
        variance, is_constant = (
            data.labelled()
            .rows.selectExpr(f"var_pop({label})", f"min({label}) = max({label})")
            .first()
        )
        r2 = r_squared(
            "mean_square",
            double_literal(variance or 0),
            constant=str(bool(is_constant)),
        )
        return mse_df.select(
            "candidate",
            *to_aliased_columns(
                {f"{prefix}_rmse": "sqrt(mean_square)", f"{prefix}_r2": r2}
            ),
        )

    metrics_df = evaluate("train", train.spread()).join(
        evaluate("test", test), "candidate", "left"
    )
    param_col = lit(list(values))[col("candidate")].alias(param_name)
    return metrics_df.select(
        param_col, "train_rmse", "test_rmse", "train_r2", "test_r2"
    )
