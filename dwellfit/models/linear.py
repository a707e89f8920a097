"""Least squares, ridge, lasso and elastic net.

A single pass aggregates the cross products of the features and label. The fit for any penalty and fold is
derived from these sufficient statistics, so a regularization path of a hundred penalties scans the table once.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Hashable, Iterable, Sequence
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import batched

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dwellfit.dataset import Dataset
from dwellfit.functions.arrays import Batch
from dwellfit.functions.missing import finite_double
from dwellfit.functions.sql import ident, to_aliased_columns, double_array_literal
from dwellfit.models.base import Learner, Model, RowModel
from dwellfit.models.blocks import BlockedTable
from dwellfit.models.moments import Moments
from dwellfit.models.training import RawBlock, TrainingSet
from dwellfit.operators.histograms import compute_column_order_statistics
from dwellfit.operators.ordering import DEFAULT_FOLDS, compute_fold_starts
from dwellfit.operators.preparation import Feature, Preparation, Vocabulary


@dataclass(frozen=True)
class LinearModel(RowModel):
    """A linear model over standardized features that computes predictions with a native SQL expression."""

    preparation: Preparation
    coefficients: np.ndarray
    intercept: float

    @property
    def effects(self) -> dict[Feature, float]:
        return dict(zip(self.preparation.features, self.coefficients.tolist()))

    def premiums(self, category_idx: int) -> np.ndarray:
        """Return the coefficient for each level code of a categorical column, with zero for the baseline."""
        span = self.preparation.indicator_spans[category_idx]
        return np.append(0.0, self.coefficients[span.start : span.stop])

    def predict_batch(self, batch: Batch) -> np.ndarray:
        numeric = self.preparation.numeric
        columns = self.preparation.compact_columns(batch)
        terms = [
            (values - s.mean) / s.scale * coef
            for s, values, coef in zip(numeric, columns, self.coefficients)
        ]
        terms += [
            self.premiums(i).take(codes)
            for i, codes in enumerate(columns[len(numeric) :])
        ]
        return sum(terms, self.intercept)

    def predict(self, data: Dataset) -> DataFrame:
        position_exprs = [
            vocabulary.position
            for vocabulary in Vocabulary.per_column([self.preparation])
        ]
        return data.rows.withColumn(
            "prediction", expr(_prediction_expr([self], "0", position_exprs))
        )

    @classmethod
    def predict_many(
        cls, models: Sequence[Sequence[LinearModel]], data: Dataset
    ) -> DataFrame:
        """Predict with every candidate, looking up category levels once before exploding each row by candidate."""
        all_models = [model for fold_models in models for model in fold_models]
        vocabularies = Vocabulary.per_column(
            [model.preparation for model in all_models]
        )
        position_exprs = {
            f"level_position_{i}": vocabulary.position
            for i, vocabulary in enumerate(vocabularies)
        }
        indexed_df = data.rows.select("*", *to_aliased_columns(position_exprs))
        exploded_df = indexed_df.selectExpr(
            "*", f"explode(sequence(0, {len(models) - 1})) AS candidate"
        )
        prediction = _prediction_expr(
            all_models, f"(candidate * {len(models[0])} + fold)", list(position_exprs)
        )
        return exploded_df.withColumn("prediction", expr(prediction)).drop(
            *position_exprs
        )


def _prediction_expr(
    models: Sequence[LinearModel], model_idx_expr: str, position_exprs: Sequence[str]
) -> str:
    """Build the SQL prediction expression for the model selected by `model_idx_expr`.

    `position_exprs` gives each categorical value's index in the models' shared vocabulary. Constants are looked up
    in array literals, so the generated code does not grow with the number of models or levels.
    """

    def lookup_expr(values: Iterable[float]) -> str:
        return f"{double_array_literal(values)}[{model_idx_expr}]"

    preparations = [model.preparation for model in models]
    terms = [lookup_expr(model.intercept for model in models)]
    for position, states in enumerate(
        zip(*(preparation.numeric for preparation in preparations))
    ):
        imputed = f"coalesce({finite_double(states[0].column)}, {lookup_expr(state.fill for state in states)})"
        slope = lookup_expr(
            model.coefficients[position] / state.scale
            for model, state in zip(models, states)
        )
        terms.append(
            f"({imputed} - {lookup_expr(state.mean for state in states)}) * {slope}"
        )
    for i, (vocabulary, position) in enumerate(
        zip(Vocabulary.per_column(preparations), position_exprs)
    ):
        get_codes = cache(vocabulary.codes)
        level_coefs = [
            model.premiums(i).take(get_codes(model.preparation.categorical[i]))
            for model in models
        ]
        terms.append(
            f"{double_array_literal(np.ravel(level_coefs))}[{model_idx_expr} * {len(level_coefs[0])} + {position}]"
        )
    return " + ".join(terms)


def compute_moments(
    training: TrainingSet, blocks: BlockedTable, boundaries: Sequence[Sequence[int]]
) -> list[list[Moments]]:
    """For each training split, compute the moments of the key ranges delimited by its boundaries."""
    splits = list(zip(training.readers, training.preparations, boundaries))
    num_ranges = len(boundaries[0]) + 1

    def compute_block_moments(block: RawBlock) -> list[Moments]:
        moments = []
        for reader, preparation, start_keys in splits:
            keys, columns, labels = reader.examples(block)
            range_ids = np.searchsorted(
                np.array(start_keys, np.int64), keys, side="right"
            )
            for range_id in range(num_ranges):
                row_idx = np.flatnonzero(range_ids == range_id)
                moments.append(
                    Moments.of(
                        preparation,
                        [column[row_idx] for column in columns],
                        labels[row_idx],
                    )
                )
        return moments

    result_bytes = (
        8
        * num_ranges
        * sum(
            (training.narrow_width + 2) * (prep.width + 2)
            for prep in training.preparations
        )
    )
    return [
        list(split_moments)
        for split_moments in batched(
            blocks.total(compute_block_moments, Moments.merge, result_bytes), num_ranges
        )
    ]


class LinearStatistics:
    """Training set aggregations shared by the linear learners, each computed at most once."""

    def __init__(self, training: TrainingSet):
        self.training = training
        self._by_fold: dict[int, list[list[Moments]]] = {}

    @cached_property
    def moments(self) -> list[Moments]:
        """The moments of each training split."""
        range_moments = next(iter(self._by_fold.values()), None) or self._measure(
            [[]] * len(self.training.profiles)
        )
        return [Moments.pooled(fold_moments) for fold_moments in range_moments]

    def fold_moments(self, num_folds: int) -> list[list[Moments]]:
        """For each training split, return the moments of its contiguous inner folds."""
        if num_folds not in self._by_fold:
            self._by_fold[num_folds] = self._measure(self._fold_boundaries(num_folds))
        return self._by_fold[num_folds]

    def model(self, split: int, coefficients: np.ndarray) -> LinearModel:
        """Build the model for one training split from the given coefficients."""
        return LinearModel(
            self.training.preparations[split],
            coefficients,
            self.moments[split].intercept(coefficients),
        )

    def leave_one_out_errors(self, alphas: Sequence[float]) -> list[np.ndarray]:
        """Compute the exact leave-one-out MSE for every training split and ridge penalty in a single pass."""
        splits = list(
            zip(self.training.readers, self.training.preparations, self.moments)
        )

        def compute_block_errors(block: RawBlock) -> list[np.ndarray]:
            errors = []
            for reader, preparation, moments in splits:
                _, columns, labels = reader.examples(block)
                design = preparation.narrow_design(columns)
                residuals = [
                    moments.left_out_residuals(alpha)(*design, labels)
                    for alpha in alphas
                ]
                errors.append(np.square(residuals).sum(axis=1))
            return errors

        error_sums = self.training.blocks(self.training.narrow_width).total(
            compute_block_errors, size=8 * len(splits) * len(alphas)
        )
        return [
            errors / moments.rows for errors, moments in zip(error_sums, self.moments)
        ]

    def _measure(self, boundaries: Sequence[Sequence[int]]) -> list[list[Moments]]:
        return compute_moments(
            self.training, self.training.blocks(self.training.narrow_width), boundaries
        )

    def _fold_boundaries(self, num_folds: int) -> list[list[int]]:
        """For each training split, return the start key of every inner fold except the first."""
        training = self.training
        num_outer_folds = sum(held_out is not None for held_out in training.held_out)

        def compute_boundary_ranks(total_rows: int) -> list[list[int]]:
            ranks_by_split = []
            for held_out, profile in zip(training.held_out, training.profiles):
                holdout_start = (
                    total_rows
                    if held_out is None
                    else compute_fold_starts(total_rows, num_outer_folds)[held_out]
                )
                starts = compute_fold_starts(profile.rows, num_folds)[1:]
                ranks_by_split.append(
                    [
                        start + (total_rows - profile.rows) * (start >= holdout_start)
                        for start in starts
                    ]
                )
            return ranks_by_split

        key_stats = compute_column_order_statistics(
            training.data.rows,
            ident(training.data.key),
            lambda n: np.ravel(compute_boundary_ranks(n)),
        )
        return [
            key_stats.values_at(ranks)
            for ranks in compute_boundary_ranks(key_stats.total)
        ]


@dataclass(frozen=True)
class RegularizationPath:
    """Models fitted on the same rows at several penalties, with the validation error of each."""

    alphas: Sequence[float]
    errors: Sequence[float]
    models: Sequence[LinearModel]

    @property
    def chosen(self) -> int:
        """The index of the lowest validation error. Ties resolve to the first index."""
        return int(np.argmin(self.errors))

    @property
    def best(self) -> LinearModel:
        return self.models[self.chosen]


class LinearLearner(Learner):
    """Base class for learners that are fitted from `LinearStatistics`."""

    @property
    def family(self) -> Hashable:
        return LinearLearner

    @classmethod
    def fit_many(
        cls, learners: Sequence[LinearLearner], training: TrainingSet
    ) -> list[list[Model]]:
        statistics = LinearStatistics(training)
        return [learner.solve(statistics) for learner in learners]

    @abstractmethod
    def solve(self, statistics: LinearStatistics) -> list[LinearModel]:
        """Fit one model per training split."""


@dataclass(frozen=True)
class LeastSquares(LinearLearner):
    """Ordinary least squares with an intercept."""

    def solve(self, statistics: LinearStatistics) -> list[LinearModel]:
        return [
            statistics.model(split, moments.least_squares())
            for split, moments in enumerate(statistics.moments)
        ]


@dataclass(frozen=True)
class Ridge(LinearLearner):
    """Minimises the sum of squared errors plus `alpha` times the sum of squared coefficients."""

    alpha: float = 1.0

    def solve(self, statistics: LinearStatistics) -> list[LinearModel]:
        return [
            statistics.model(split, moments.ridge(self.alpha))
            for split, moments in enumerate(statistics.moments)
        ]


@dataclass(frozen=True)
class ElasticNet(LinearLearner):
    """Minimises `MSE / 2 + alpha * (l1_ratio * ||w||_1 + (1 - l1_ratio) * ||w||_2^2 / 2)`. A ratio of 1 is the lasso."""

    alpha: float = 1.0
    l1_ratio: float = 0.5

    def solve(self, statistics: LinearStatistics) -> list[LinearModel]:
        return [
            statistics.model(
                split, moments.elastic_net_path([self.alpha], self.l1_ratio)[0]
            )
            for split, moments in enumerate(statistics.moments)
        ]


class SelfTuningLearner(LinearLearner):
    """A linear learner that selects its penalty by cross-validation on the training data."""

    def solve(self, statistics: LinearStatistics) -> list[LinearModel]:
        return [path.best for path in self.paths(statistics)]

    def path(self, data: Dataset) -> RegularizationPath:
        """Compute the regularization path on the labelled rows of `data`."""
        return self.paths(LinearStatistics(TrainingSet.whole(data)))[0]

    @abstractmethod
    def paths(self, statistics: LinearStatistics) -> list[RegularizationPath]:
        """Compute one regularization path per training split."""


@dataclass(frozen=True)
class TunedRidge(SelfTuningLearner):
    """Ridge regression with the penalty selected by leave-one-out cross-validation."""

    alphas: tuple[float, ...] = (0.1, 1.0, 10.0)

    def paths(self, statistics: LinearStatistics) -> list[RegularizationPath]:
        models_by_split = zip(
            *(Ridge(alpha).solve(statistics) for alpha in self.alphas)
        )
        errors_by_split = statistics.leave_one_out_errors(self.alphas)
        return [
            RegularizationPath(self.alphas, errors.tolist(), models)
            for errors, models in zip(errors_by_split, models_by_split)
        ]


@dataclass(frozen=True)
class TunedElasticNet(SelfTuningLearner):
    """Elastic net with the penalty selected by cross-validation over contiguous folds.

    Penalties decrease geometrically from `alpha_max`, the smallest one that keeps every coefficient
    at zero, to `lowest_share * alpha_max`.
    """

    l1_ratio: float = 0.5
    steps: int = 100
    lowest_share: float = 1e-3
    folds: int = DEFAULT_FOLDS

    def paths(self, statistics: LinearStatistics) -> list[RegularizationPath]:
        paths = []
        for split, fold_moments in enumerate(statistics.fold_moments(self.folds)):
            moments = statistics.moments[split]
            alpha_max = (
                np.abs(moments.slope(0 * moments.mean[:-1])).max(initial=0.0)
                / moments.rows
                / self.l1_ratio
            )
            alphas = (
                alpha_max * self.lowest_share ** np.linspace(0, 1, self.steps)
            ).tolist()
            errors = np.mean(
                [
                    self._fold_errors(fold_moments, fold, alphas)
                    for fold in range(self.folds)
                ],
                axis=0,
            )
            models = [
                statistics.model(split, coefs)
                for coefs in moments.elastic_net_path(alphas, self.l1_ratio)
            ]
            paths.append(RegularizationPath(alphas, errors.tolist(), models))
        return paths

    def _fold_errors(
        self, fold_moments: list[Moments], fold: int, alphas: list[float]
    ) -> list[float]:
        train_moments = Moments.pooled(fold_moments[:fold] + fold_moments[fold + 1 :])
        coef_path = train_moments.elastic_net_path(alphas, self.l1_ratio)
        return [
            fold_moments[fold].mean_squared_error(coefs, train_moments.intercept(coefs))
            for coefs in coef_path
        ]


@dataclass(frozen=True)
class TunedLasso(TunedElasticNet):
    """Lasso with the penalty selected by cross-validation over contiguous folds."""

    l1_ratio: float = 1.0
