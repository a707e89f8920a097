"""Support vector regression with a linear or approximate Gaussian (RBF) kernel.

The objective is `|w|^2 / 2 + cost * sum(max(0, |error| - epsilon))`, solved by majorisation-minimisation.
Each pass builds a quadratic upper bound on the loss that is tight at the current solution, sums it over
all rows, and steps towards its minimum. The Gaussian kernel uses the Nystroem approximation with a few
hundred landmark rows (Williams and Seeger, 2001), so every row contributes to the fit without
materialising the full kernel matrix.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache, cached_property, partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dwellfit.dataset import Dataset
from dwellfit.functions.arrays import Batch, sum_by_code
from dwellfit.functions.draws import DEFAULT_SEED, uniform
from dwellfit.functions.metrics import residual
from dwellfit.functions.sql import double_literal
from dwellfit.models.base import Learner, Model, RowModel
from dwellfit.models.blocks import BlockedTable
from dwellfit.models.linear import LinearModel, compute_moments
from dwellfit.models.moments import Moments
from dwellfit.models.training import (
    MIN_ROWS_PER_TASK,
    SplitEncoding,
    RawBlock,
    TrainingSet,
)
from dwellfit.operators.preparation import Preparation

# A fit has converged once the relative change in its objective is within CALM_SHARE for CALM_PASSES consecutive passes.
CALM_PASSES, CALM_SHARE = 2, 2e-5
MAX_PASSES = 1000

# Over-relaxation factor. Any value below 2 still lowers the objective, and longer steps converge faster.
STEP_SIZE = 1.8

# Diagonal damping stops rounding errors from dominating steps when landmarks nearly coincide. The minimum is unchanged.
DAMPING = 1e-12

# The kinks in the loss are smoothed over a width that halves every pass, down to this fraction of the mean error.
MIN_SMOOTHING_WIDTH = 1e-4

# With a kernel, computing the Hessian dominates each pass. Given this many rows per term, it changes little after
# the first few passes, so the last Hessian is reused for as long as the steps keep lowering the objective.
STEADY_ROWS_PER_TERM, STEADY_AFTER_PASSES = 128, 3

# Kernel values are computed in batches of this many rows so that they fit in the CPU cache.
KERNEL_BATCH_ROWS = 1024
KERNEL_JITTER = 1e-8
DRAWS_PER_LANDMARK = 4

# Kernel evaluation is expensive enough per row to justify the task startup overhead for this few rows.
KERNEL_ROWS_PER_TASK = 4096


class _DesignBlock(NamedTuple):
    """A row slice of a block, with its dense terms (the last is the intercept's 1) and optional level codes."""

    rows: slice
    dense: np.ndarray
    levels: np.ndarray | None = None


@dataclass(frozen=True, eq=False)
class LinearBasis:
    """Identity basis over the preprocessed features.

    The highest-cardinality categorical column is sparse: one term per level, with at most one set in each row.
    """

    preparation: Preparation

    @property
    def levels(self) -> int:
        return len(self.preparation.widest_span)

    @property
    def penalty(self) -> np.ndarray:
        return np.eye(self.preparation.width - self.levels)

    @property
    def origin(self) -> int:
        """Grouping key. Bases with the same key return the same output from `locate`."""
        return id(self)

    def locate(self, columns: Sequence[np.ndarray]) -> Iterator[_DesignBlock]:
        features, codes = self.preparation.narrow_design(columns)
        yield _DesignBlock(
            slice(None), np.column_stack([features, np.ones(len(features))]), codes
        )

    def expand(self, design: _DesignBlock) -> _DesignBlock:
        return design

    def model(self, dense: np.ndarray, level_weights: np.ndarray) -> Model:
        coefficients = np.insert(
            dense[:-1], self.preparation.widest_span.start, level_weights
        )
        return LinearModel(self.preparation, coefficients, float(dense[-1]))


@dataclass(frozen=True, eq=False)
class GaussianBasis:
    """Basis of kernel similarities `exp(-gamma * distance^2)` between a row and each landmark.

    Only the one-hot indicators set in at least one landmark are stored. Any other indicator set in a row
    adds 1 to all of that row's squared distances.
    """

    preparation: Preparation
    indicators: np.ndarray
    landmarks: np.ndarray
    gamma: float

    levels = 0

    @property
    def penalty(self) -> np.ndarray:
        similarities = self._similarities(
            self._distances(self.landmarks, np.square(self.landmarks).sum(axis=1))
        )
        return similarities[:, :-1] + KERNEL_JITTER * np.eye(len(self.landmarks))

    @property
    def origin(self) -> int:
        """Grouping key. Bases with the same key return the same output from `locate`."""
        return id(self.landmarks)

    def locate(self, columns: Sequence[np.ndarray]) -> Iterator[_DesignBlock]:
        """Yield batches of squared distances to the landmarks, which can be reused for any `gamma`."""
        num_numeric = len(self.preparation.numeric)
        for start in range(0, len(columns[0]), KERNEL_BATCH_ROWS):
            rows = slice(start, start + KERNEL_BATCH_ROWS)
            features = self.preparation.design_matrix(
                [column[rows] for column in columns], self.indicators
            )
            norms = sum(
                (codes[rows] > 0 for codes in columns[num_numeric:]),
                np.square(features[:, :num_numeric]).sum(axis=1),
            )
            yield _DesignBlock(rows, self._distances(features, norms))

    def expand(self, design: _DesignBlock) -> _DesignBlock:
        return design._replace(dense=self._similarities(design.dense))

    def model(self, dense: np.ndarray, level_weights: np.ndarray) -> Model:
        return KernelModel(self, dense[:-1], float(dense[-1]))

    def _distances(self, features: np.ndarray, squared_norms: np.ndarray) -> np.ndarray:
        return (
            np.column_stack([features, squared_norms, np.ones(len(features))])
            @ self._factors
        )

    def _similarities(self, squared_distances: np.ndarray) -> np.ndarray:
        exponent = squared_distances * -self.gamma
        # Clip similarities at e^-100, because products of smaller values are subnormal and slow.
        return np.exp(np.clip(exponent, -100.0, 0.0, out=exponent), out=exponent)

    @cached_property
    def _factors(self) -> np.ndarray:
        """The matrix that maps `[features, squared norm, 1]` to all squared distances, plus a trailing zero."""
        factors = [
            -2 * self.landmarks.T,
            np.ones(len(self.landmarks)),
            np.square(self.landmarks).sum(axis=1),
        ]
        return np.pad(np.vstack(factors), [(0, 0), (0, 1)])


Basis = LinearBasis | GaussianBasis


@dataclass(frozen=True)
class KernelModel(RowModel):
    """A model that predicts a weighted sum of kernel similarities to the landmark rows."""

    basis: GaussianBasis
    weights: np.ndarray
    intercept: float

    def predict_batch(self, batch: Batch) -> np.ndarray:
        return self.predict_batch_many([self], batch)[0]

    @classmethod
    def predict_batch_many(
        cls, models: Sequence[KernelModel], batch: Batch
    ) -> list[np.ndarray]:
        predictions = [np.empty(len(batch)) for _ in models]
        for basis in {model.basis for model in models}:
            for rows, terms, _ in map(
                basis.expand, basis.locate(basis.preparation.compact_columns(batch))
            ):
                for model, predicted in zip(models, predictions):
                    if model.basis is basis:
                        predicted[rows] = np.einsum(
                            "ij,j->i", terms, np.append(model.weights, model.intercept)
                        )
        return predictions


@dataclass(frozen=True)
class SupportVectorRegressor(Learner):
    """Epsilon-insensitive regression, which is far more robust to label outliers than least squares.

    A `gamma` of "scale" means `1 / (num_features * variance)`, with the variance taken over the whole feature matrix.
    """

    kernel: Literal["linear", "rbf"] = "rbf"
    cost: float = 100_000.0
    epsilon: float = 0.1
    gamma: float | Literal["scale"] = "scale"
    landmarks: int = 256
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.kernel not in ("linear", "rbf"):
            raise ValueError(f"unknown kernel {self.kernel!r}")

    @property
    def family(self) -> Hashable:
        return SupportVectorRegressor

    @classmethod
    def fit_many(
        cls, learners: Sequence[SupportVectorRegressor], training: TrainingSet
    ) -> list[list[Model]]:
        """Fit all learners on all training splits, sharing the cached rows, landmark samples and every pass."""
        rows_per_task = (
            KERNEL_ROWS_PER_TASK
            if any(learner._kernel for learner in learners)
            else MIN_ROWS_PER_TASK
        )
        with training.blocks(training.narrow_width, rows_per_task).cached() as blocks:
            moments = [
                overall
                for (overall,) in compute_moments(
                    training, blocks, [[]] * len(training.profiles)
                )
            ]
            get_sample = cache(
                lambda count, seed: _sample_landmark_candidates(training, count, seed)
            )
            get_rbf_basis = cache(
                lambda split, count, seed: _build_gaussian_basis(
                    training, split, get_sample(count, seed), count
                )
            )

            @cache
            def get_basis(split: int, kernel: tuple | None) -> Basis:
                if kernel is None:
                    return LinearBasis(training.preparations[split])
                gamma, count, seed = kernel
                gamma = (
                    _compute_scale_gamma(moments[split])
                    if gamma == "scale"
                    else float(gamma)
                )
                return replace(get_rbf_basis(split, count, seed), gamma=gamma)

            @cache
            def get_solver(
                split: int, kernel: tuple | None, cost: float, epsilon: float
            ) -> _SolverState:
                return _SolverState(
                    training.readers[split],
                    get_basis(split, kernel),
                    cost,
                    epsilon,
                    moments[split],
                )

            splits = range(len(moments))
            solvers = [
                [
                    get_solver(split, svr._kernel, svr.cost, svr.epsilon)
                    for split in splits
                ]
                for svr in learners
            ]
            _minimise(
                blocks,
                list(
                    dict.fromkeys(
                        solver for per_split in solvers for solver in per_split
                    )
                ),
            )
        return [[solver.best for solver in per_split] for per_split in solvers]

    def linear_objective(self, model: LinearModel, data: Dataset) -> tuple[int, float]:
        """Return the number of labelled rows and a linear model's objective value on them."""
        loss_expr = f"greatest(abs({residual(data.label, 'prediction')}) - {double_literal(self.epsilon)}, 0D)"
        num_rows, loss = (
            model.predict(data.labelled())
            .selectExpr("count(*)", f"coalesce(sum({loss_expr}), 0D)")
            .first()
        )
        return num_rows, float(
            model.coefficients @ model.coefficients / 2 + self.cost * loss
        )

    @property
    def _kernel(self) -> tuple | None:
        return (
            None if self.kernel == "linear" else (self.gamma, self.landmarks, self.seed)
        )


class _SolverState:
    """State of one minimisation. `solution` holds the dense weights, the intercept and then the level weights."""

    def __init__(
        self,
        encoding: SplitEncoding,
        basis: Basis,
        cost: float,
        epsilon: float,
        moments: Moments,
    ):
        self.reader = encoding
        self.basis = basis
        self.cost = cost
        self.epsilon = epsilon
        self.rows = moments.rows
        self.penalty = np.pad(basis.penalty, (0, 1))
        self.solution = np.zeros(len(self.penalty) + basis.levels)
        self.solution[len(self.penalty) - 1] = moments.mean[-1]
        self.corner = math.sqrt(moments.spread[-1] / moments.rows) or 1.0
        self.best: Model | None = None
        self.objective = math.inf
        self.lowest = math.inf
        self.passes = 0
        self.calm_passes = 0
        self.steady = isinstance(
            basis, GaussianBasis
        ) and self.rows >= STEADY_ROWS_PER_TERM * len(self.solution)
        self.curvature, self.fallback = None, None

    @property
    def converged(self) -> bool:
        return self.calm_passes >= CALM_PASSES or self.objective == 0

    @property
    def needs_curvature(self) -> bool:
        return (
            self.curvature is None
            or not self.steady
            or self.passes < STEADY_AFTER_PASSES
        )

    def advance(
        self,
        hessian: np.ndarray,
        level_hessian: np.ndarray,
        neg_gradient: np.ndarray,
        loss: float,
        error: float,
    ) -> None:
        """Take one optimisation step using the statistics aggregated at the current solution.

        `hessian` is empty if it was not recomputed. A step taken with a stale Hessian is rolled back if it
        increases the objective.
        """
        dense, level_weights = np.split(self.solution, [len(self.penalty)])
        objective = (
            dense @ self.penalty @ dense + level_weights @ level_weights
        ) / 2 + self.cost * loss
        if (
            self.fallback is not None
            and objective - self.objective > CALM_SHARE * objective
        ):
            self.solution, self.objective, self.curvature, self.fallback = (
                self.fallback,
                math.inf,
                None,
                None,
            )
            return
        self.curvature, self.fallback = (
            (hessian, None) if hessian.size else (self.curvature, self.solution)
        )
        is_stable = abs(self.objective - objective) <= CALM_SHARE * objective
        self.objective, self.passes, self.calm_passes = (
            objective,
            self.passes + 1,
            self.calm_passes + 1 if is_stable else 0,
        )
        if objective < self.lowest:
            self.lowest, self.best = objective, self.basis.model(dense, level_weights)

        # Levels are mutually exclusive, so their Hessian block is diagonal. Eliminate them first (Schur complement).
        rhs, level_rhs = np.split(
            self.cost * neg_gradient - np.append(self.penalty @ dense, level_weights),
            [len(dense)],
        )
        coupling = self.cost * level_hessian
        level_diagonal = coupling[:, -1] + 1
        multipliers = coupling.T / level_diagonal
        schur = self.cost * self.curvature + self.penalty - multipliers @ coupling
        step = np.linalg.solve(
            schur + DAMPING * np.diag(np.diag(schur)), rhs - multipliers @ level_rhs
        )
        step = np.append(step, (level_rhs - coupling @ step) / level_diagonal)
        self.solution = self.solution + step * (STEP_SIZE if self.passes > 1 else 1.0)
        self.corner = (
            error / self.rows * max(0.5 ** (self.passes + 1), MIN_SMOOTHING_WIDTH)
            or self.corner
        )


class _BasisSolutions(NamedTuple):
    """Snapshot of the solvers that share a basis, sent to tasks. `solutions` has one column per solver."""

    reader: SplitEncoding
    basis: Basis
    solutions: np.ndarray
    epsilon: np.ndarray
    corner: np.ndarray
    with_curvature: bool

    @classmethod
    def of(cls, solvers: Sequence[_SolverState]) -> _BasisSolutions:
        solutions, epsilon, smoothing = map(
            np.array, zip(*((s.solution, s.epsilon, s.corner) for s in solvers))
        )
        with_curvature = any(solver.needs_curvature for solver in solvers)
        return cls(
            solvers[0].reader,
            solvers[0].basis,
            solutions.T,
            epsilon,
            smoothing,
            with_curvature,
        )

    @property
    def dense_terms(self) -> int:
        return len(self.solutions) - self.basis.levels

    def empty_sums(self) -> list[np.ndarray]:
        """Return zeroed sums for the dense and level Hessians and each solver's negative gradient, loss and error."""
        width = self.dense_terms
        num_solvers = len(self.epsilon)
        hessian_shape = (width, width) if self.with_curvature else 0
        return list(
            map(
                np.zeros,
                (
                    hessian_shape,
                    (self.basis.levels, width),
                    self.solutions.shape,
                    num_solvers,
                    num_solvers,
                ),
            )
        )

    def add(
        self, sums: list[np.ndarray], design: _DesignBlock, labels: np.ndarray
    ) -> None:
        """Accumulate a batch of rows into `sums` in place. Runs on executors.

        The loss equals the mean of `|residual - epsilon|` and `|residual + epsilon|`, minus a constant. The solvers
        share one Hessian built from each row's largest weight, which is a valid upper bound for all of them.
        """
        (rows, terms, codes), width, num_levels = (
            self.basis.expand(design),
            self.dense_terms,
            self.basis.levels,
        )
        hessian, level_hessian, neg_gradients, losses, errors = sums
        residuals = labels[rows] - np.ascontiguousarray(
            (terms @ self.solutions[:width]).T
        )
        if num_levels:
            residuals -= np.pad(self.solutions[width:].T, [(0, 0), (1, 0)]).take(
                codes, axis=1
            )
        epsilon = self.epsilon[:, None]
        abs_residuals = np.abs(residuals)
        shifted = np.array([residuals - epsilon, residuals + epsilon])
        weights = 0.5 / np.maximum(np.abs(shifted), self.corner[:, None])
        pseudo_residuals = (weights * shifted).sum(axis=0)
        max_weights = weights.sum(axis=0).max(axis=0)[:, None]
        neg_gradients[:width] += (pseudo_residuals @ terms).T
        losses += np.maximum(abs_residuals - epsilon, 0).sum(axis=1)
        errors += abs_residuals.sum(axis=1)
        if num_levels:
            neg_gradients[width:] += sum_by_code(
                codes, pseudo_residuals.T, num_levels + 1
            )[1:]
            level_hessian += sum_by_code(codes, terms * max_weights, num_levels + 1)[1:]
        if self.with_curvature:
            terms *= np.sqrt(max_weights)
            hessian += terms.T @ terms


def _minimise(blocks: BlockedTable, solvers: Sequence[_SolverState]) -> None:
    """Run all solvers to convergence, sharing one pass over the data per iteration."""
    while active := [solver for solver in solvers if not solver.converged]:
        if any(solver.passes == MAX_PASSES for solver in active):
            raise ArithmeticError(
                f"support vector regression did not converge in {MAX_PASSES} passes"
            )
        bases = dict.fromkeys(solver.basis for solver in active)
        groups = [
            [solver for solver in active if solver.basis is basis] for basis in bases
        ]
        statistics = _measure_bounds(blocks, list(map(_BasisSolutions.of, groups)))
        for group, (hessian, level_hessian, neg_gradients, losses, errors) in zip(
            groups, statistics
        ):
            for solver, *sums in zip(group, neg_gradients.T, losses, errors):
                solver.advance(hessian, level_hessian, *sums)


def _measure_bounds(
    blocks: BlockedTable, bounds: Sequence[_BasisSolutions]
) -> list[list[np.ndarray]]:
    return blocks.total(
        partial(_compute_block_statistics, bounds),
        combine=lambda left, right: list(map(np.add, left, right)),
        size=8
        * sum(
            len(bound.solutions) * bound.dense_terms + bound.solutions.size
            for bound in bounds
        ),
    )


def _compute_block_statistics(
    bounds: Sequence[_BasisSolutions], block: RawBlock
) -> list[list[np.ndarray]]:
    statistics = [bound.empty_sums() for bound in bounds]
    by_origin = defaultdict(list)
    for bound, sums in zip(bounds, statistics):
        by_origin[bound.basis.origin].append((bound, sums))
    for group in by_origin.values():
        first, _ = group[0]
        _, columns, labels = first.reader.examples(block)
        for design in first.basis.locate(columns):
            for bound, sums in group:
                bound.add(sums, design, labels)
    return statistics


def _sample_landmark_candidates(
    training: TrainingSet, count: int, seed: int
) -> pa.Table:
    """Sample enough rows for `count` landmarks per training split, oversampling to allow for duplicates."""
    fraction = (
        DRAWS_PER_LANDMARK * count / min(profile.rows for profile in training.profiles)
    )
    random_df = training.data.rows.selectExpr(
        "*", f"{uniform(training.data.key, 'landmark', seed)} AS chance"
    )
    return (
        random_df.where(f"chance < {double_literal(fraction)}")
        .toArrow()
        .sort_by("chance")
    )


def _build_gaussian_basis(
    training: TrainingSet, split: int, sample: pa.Table, count: int
) -> GaussianBasis:
    """Build a basis whose landmarks are the first `count` distinct sampled rows in the training split."""
    held_out = training.held_out[split]
    preparation = training.preparations[split]
    split_sample = (
        sample
        if held_out is None
        else sample.filter(pc.not_equal(sample["fold"], held_out))
    )
    columns = preparation.compact_columns(split_sample)
    landmark_indices = np.sort(
        np.unique(np.array(columns), axis=1, return_index=True)[1]
    )[:count]
    columns = [column[landmark_indices] for column in columns]
    categoricals = zip(preparation.indicator_spans, columns[len(preparation.numeric) :])
    indicators = np.array(
        sorted(
            {span[code - 1] for span, codes in categoricals for code in codes if code}
        ),
        np.intp,
    )
    return GaussianBasis(
        preparation,
        indicators,
        preparation.design_matrix(columns, indicators),
        gamma=1.0,
    )


def _compute_scale_gamma(moments: Moments) -> float:
    means = moments.mean[:-1]
    total_variance = moments.spread[:-1].sum() / moments.rows + len(means) * np.var(
        means
    )
    return float(1 / total_variance) if total_variance > 0 else 1.0
