"""Sufficient statistics for linear regression, and the solvers that use them.

A row sets at most one indicator of the highest-cardinality categorical column, so that column needs no cross products
with itself. Each of its levels stores a count and the means of the other features, and is eliminated from the normal
equations in closed form. Time and memory are therefore linear rather than quadratic in the number of its levels.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np

from dwellfit.functions.arrays import sum_by_code
from dwellfit.operators.preparation import Preparation

# Correlation matrix eigenvalues below this threshold indicate collinear features.
RANK_TOLERANCE = 1e-12

# Relative tolerance by which a zero coefficient's gradient may exceed the L1 penalty at the optimum (KKT condition).
OPTIMALITY_TOLERANCE = 1e-9
MAX_STEPS_PER_FEATURE = 50


@dataclass(frozen=True)
class Moments:
    """Row `counts` and `means` for each level of the highest-cardinality categorical column.

    `means` covers the other features, followed by the label. `within` is the within-level scatter matrix: the summed
    cross products of deviations from those means. Level 0 is the baseline, and the indicators of the remaining
    levels begin at feature index `start`.
    """

    counts: np.ndarray
    means: np.ndarray
    within: np.ndarray
    start: int

    @classmethod
    def of(
        cls,
        preparation: Preparation,
        columns: Sequence[np.ndarray],
        labels: np.ndarray,
        copies: np.ndarray | int = 1,
    ) -> Moments:
        """Compute the moments of a block of compact rows, using `copies` as frequency weights."""
        (features, levels), span = (
            preparation.narrow_design(columns),
            preparation.widest_span,
        )
        matrix = np.column_stack([features, labels])
        copies = np.broadcast_to(copies, len(labels))
        counts = np.bincount(levels, copies, len(span) + 1)
        means = (
            sum_by_code(levels, matrix * copies[:, None], len(counts))
            / np.maximum(counts, 1)[:, None]
        )
        matrix -= means[levels]
        matrix *= np.sqrt(copies)[:, None]
        return cls(counts, means, matrix.T @ matrix, span.start)

    @classmethod
    def pooled(cls, partial_moments: Iterable[Moments]) -> Moments:
        """Merge the moments of several disjoint sets of rows."""
        return reduce(cls.merge, partial_moments)

    def merge(self, other: Moments) -> Moments:
        """Merge with the moments of a disjoint set of rows (Chan, Golub and LeVeque, 1983)."""
        counts = self.counts + other.counts
        deltas = other.means - self.means
        mean_updates = deltas * (other.counts / np.maximum(counts, 1))[:, None]
        between_scatter = (deltas.T * self.counts) @ mean_updates
        return Moments(
            counts,
            self.means + mean_updates,
            self.within + other.within + between_scatter,
            self.start,
        )

    @cached_property
    def rows(self) -> int:
        return int(self.counts.sum())

    @cached_property
    def mean(self) -> np.ndarray:
        """The mean of each feature, followed by that of the label."""
        return self._joined(self._centre, self.counts / self.rows)

    @cached_property
    def spread(self) -> np.ndarray:
        """The sum of squared deviations of each feature, followed by that of the label."""
        sum_squares = np.diag(self.within) + self.counts @ np.square(self._offsets)
        return self._joined(sum_squares, self.counts * (1 - self.counts / self.rows))

    def slope(self, coefficients: np.ndarray) -> np.ndarray:
        """Return each centred feature's dot product with the residuals: the negative gradient of half the squared error."""
        residual_weights, residuals = self._level_residuals(coefficients)
        residual_sums = self.counts * (residuals - self.counts @ residuals / self.rows)
        return self._joined(
            (self.within @ residual_weights + residual_sums @ self._offsets)[:-1],
            residual_sums,
        )

    def intercept(self, coefficients: np.ndarray) -> float:
        """Return the unpenalised intercept for the given coefficients."""
        return float(self.mean[-1] - self.mean[:-1] @ coefficients)

    def mean_squared_error(self, coefficients: np.ndarray, intercept: float) -> float:
        """Compute the MSE of any linear model on these rows without rescanning them."""
        residual_weights, residuals = self._level_residuals(coefficients)
        between_sse = self.counts @ np.square(
            residuals + self._centre @ residual_weights - intercept
        )
        return (
            float(
                max(residual_weights @ self.within @ residual_weights, 0.0)
                + between_sse
            )
            / self.rows
        )

    def least_squares(self) -> np.ndarray:
        """Return the minimum-norm least-squares coefficients. Every level must have at least one row.

        Collinearity is detected on the correlation scale, so that a very rare level is not treated as collinear.
        """
        norms = np.sqrt(self._split(self.spread[:-1])[0])
        norms[norms == 0] = 1.0
        eigvals, eigvecs = np.linalg.eigh(
            self.within[:-1, :-1] / np.outer(norms, norms)
        )
        eigvecs /= norms[:, None]
        nonzero = eigvals > RANK_TOLERANCE * eigvals.max(initial=1.0)
        baseline_diffs = self.means - self.means[0]
        weights = eigvecs[:, nonzero] @ (
            eigvecs[:, nonzero].T @ self.within[:-1, -1] / eigvals[nonzero]
        )
        solution = self._joined(weights, baseline_diffs @ np.append(-weights, 1.0))
        null_basis = np.linalg.qr(
            self._joined(
                eigvecs[:, ~nonzero], -baseline_diffs[:, :-1] @ eigvecs[:, ~nonzero]
            )
        ).Q
        return solution - null_basis @ (null_basis.T @ solution)

    def ridge(self, alpha: float) -> np.ndarray:
        """Minimise the sum of squared errors plus `alpha` times the squared L2 norm."""
        ones = np.ones(len(self.mean) - 1)
        return (
            self._solve(alpha * ones, 0 * ones, ones > 0)
            if alpha
            else self.least_squares()
        )

    def left_out_residuals(
        self, alpha: float
    ) -> Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]:
        """Return a function that computes leave-one-out ridge residuals from a narrow design matrix and labels.

        `alpha` must be positive. A row's leave-one-out residual is its residual divided by one minus its leverage.
        """
        non_baseline = np.arange(len(self.counts)) > 0
        shrinkage = np.where(non_baseline, alpha / (self.counts + alpha), 1.0)
        centre, offsets, scatter = self._reduced(shrinkage)
        inverse = np.linalg.inv(scatter[:-1, :-1] + alpha * np.eye(len(scatter) - 1))
        weights = inverse @ scatter[:-1, -1]
        shrunk_means = centre + (1 - shrinkage)[:, None] * offsets
        level_leverage = non_baseline / (self.counts + alpha) + np.square(shrinkage) / (
            self.counts @ shrinkage
        )

        def compute_residuals(
            features: np.ndarray, levels: np.ndarray, labels: np.ndarray
        ) -> np.ndarray:
            centred = features - shrunk_means[levels, :-1]
            leverage = level_leverage[levels] + np.einsum(
                "ij,ij->i", centred @ inverse, centred
            )
            return (labels - shrunk_means[levels, -1] - centred @ weights) / (
                1 - leverage
            )

        return compute_residuals

    def elastic_net_path(
        self, alphas: Iterable[float], l1_ratio: float
    ) -> list[np.ndarray]:
        """For each alpha, minimise half the mean squared error plus the elastic-net penalty."""
        path = [np.zeros(len(self.mean) - 1)]
        for alpha in alphas:
            # A small extra L2 penalty makes the solution unique when features are collinear.
            l2_penalty = (
                self.rows * alpha * (1 - l1_ratio) + RANK_TOLERANCE * self.spread[:-1]
            )
            path.append(
                self._minimise_l1(
                    l2_penalty, self.rows * alpha * l1_ratio, start=path[-1]
                )
            )
        return path[1:]

    def _minimise_l1(
        self, l2_penalty: np.ndarray, l1_penalty: float, start: np.ndarray
    ) -> np.ndarray:
        """Minimise a quadratic plus an L1 penalty exactly, using an active-set search over the coefficient signs."""
        current, signs = start, np.sign(start)
        for _ in range(MAX_STEPS_PER_FEATURE * (len(start) + 1)):
            candidate = self._solve(l2_penalty, -l1_penalty * signs, signs != 0)
            flipped = np.flatnonzero(candidate * signs < 0)
            if len(flipped):
                step_sizes = current[flipped] / (current[flipped] - candidate[flipped])
                signs[flipped[step_sizes == step_sizes.min()]] = 0
                current = (current + step_sizes.min() * (candidate - current)) * np.abs(
                    signs
                )
                continue
            current = candidate
            neg_gradient = self.slope(candidate)
            entering = (
                (signs == 0)
                & (l2_penalty > 0)
                & (np.abs(neg_gradient) > l1_penalty * (1 + OPTIMALITY_TOLERANCE))
            )
            if not entering.any():
                return current
            signs[entering] = np.sign(neg_gradient[entering])
        raise ArithmeticError("the L1-penalised fit did not converge")

    def _solve(
        self, l2_penalty: np.ndarray, linear_term: np.ndarray, active: np.ndarray
    ) -> np.ndarray:
        """Minimise `(squared error + l2_penalty @ w**2) / 2 - linear_term @ w` with non-`active` coefficients fixed at zero."""
        (
            (l2_penalty, level_l2_penalty),
            (linear_term, level_linear_term),
            (active, level_active),
        ) = map(self._split, (l2_penalty, linear_term, active))
        level_hessian = np.where(level_active, self.counts + level_l2_penalty, np.inf)
        shrinkage = np.where(level_active, level_l2_penalty / level_hessian, 1.0)
        absorbed_fraction = self.counts / level_hessian
        _, offsets, scatter = self._reduced(shrinkage)

        active_idx = np.flatnonzero(active)
        weights = np.zeros(len(active))
        rhs = (
            scatter[:-1, -1]
            + linear_term
            - (absorbed_fraction * level_linear_term) @ offsets[:, :-1]
        )
        weights[active_idx] = np.linalg.solve(
            scatter[np.ix_(active_idx, active_idx)] + np.diag(l2_penalty[active_idx]),
            rhs[active_idx],
        )
        residuals = offsets @ np.append(
            -weights, 1.0
        ) + absorbed_fraction @ level_linear_term / (self.counts @ shrinkage)
        return self._joined(
            weights, absorbed_fraction * residuals + level_linear_term / level_hessian
        )

    def _reduced(
        self, shrinkage: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Eliminate the level coefficients and return the centre, level offsets and scatter of the reduced problem.

        `shrinkage` is the fraction of each level's mean residual that its coefficient does not absorb.
        """
        weights = self.counts * shrinkage
        centre = weights @ self._offsets / weights.sum()
        offsets = self._offsets - centre
        return (
            self._centre + centre,
            offsets,
            self.within + (offsets.T * weights) @ offsets,
        )

    def _level_residuals(
        self, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        weights, level_coefs = self._split(coefficients)
        residual_weights = np.append(-weights, 1.0)
        return residual_weights, self._offsets @ residual_weights - level_coefs

    @cached_property
    def _centre(self) -> np.ndarray:
        return self.counts @ self.means / self.rows

    @cached_property
    def _offsets(self) -> np.ndarray:
        return self.means - self._centre

    def _split(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Split a per-feature vector into the other features' values and per-level values, with zero for the baseline."""
        before, level_values, after = np.split(
            values, [self.start, self.start + len(self.counts) - 1]
        )
        return np.append(before, after), np.append(0, level_values)

    def _joined(self, other_values: np.ndarray, level_values: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [other_values[: self.start], level_values[1:], other_values[self.start :]]
        )
