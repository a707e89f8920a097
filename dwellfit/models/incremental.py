"""Incremental least squares that updates a fit without rescanning previously processed rows.

New rows shift the medians and modes, which changes how earlier rows are imputed. The state therefore aggregates
terms that are independent of imputation: each zero-filled numeric column, a missing flag per column, and the label.
Imputed numeric values are linear in these terms for any fill value. Rows with the same raw categories share the same
one-hot indicators, so the indicator cross products can be derived from the term sums grouped by categorical columns.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwellfit.dataset import Dataset
from dwellfit.functions.arrays import to_matrix
from dwellfit.functions.missing import finite_double, is_present
from dwellfit.functions.sql import ident, to_aliased_columns, explode_rows_expr
from dwellfit.models.blocks import BlockedTable
from dwellfit.models.linear import LinearModel
from dwellfit.models.moments import Moments
from dwellfit.operators.histograms import (
    FINE_SCALE,
    Histogram,
    middle_ranks,
    compute_order_statistics,
)
from dwellfit.operators.preparation import (
    CategoryState,
    EmptyColumnError,
    NumericState,
    Preparation,
)
from dwellfit.runtime import materialize, partition_count


def count_values(data: Dataset, previous_counts: DataFrame | None = None) -> DataFrame:
    """Count the values of each numeric column and add any previous counts. The result is used to compute medians."""
    row_exprs = (
        {"series": str(i), "value": finite_double(column)}
        for i, column in enumerate(data.numeric)
    )
    values_df = data.rows.selectExpr(
        explode_rows_expr(row_exprs), "1L AS weight"
    ).where("value IS NOT NULL")
    combined_df = (
        values_df if previous_counts is None else values_df.unionByName(previous_counts)
    )
    return combined_df.groupBy("series", "value").agg(
        *to_aliased_columns(weight="sum(weight)")
    )


@dataclass(frozen=True)
class RunningRegression:
    """Running moments of the missing flags, numeric columns and label, with their per-group sums in `groups`."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    rows: int
    mean: np.ndarray
    scatter: np.ndarray
    groups: DataFrame | None

    @classmethod
    def empty(cls, data: Dataset) -> RunningRegression:
        """Create an empty state for the columns of `data`."""
        num_terms = 2 * len(data.numeric) + len(data.categorical) + 1
        return cls(
            data.numeric,
            data.categorical,
            0,
            np.zeros(num_terms),
            np.zeros((num_terms, num_terms)),
            None,
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categorical

    @property
    def empty_columns(self) -> list[str]:
        """Columns with only missing values so far. A model cannot be fitted until this list is empty."""
        return [
            column
            for column, missing_rate in zip(self.columns, self.mean)
            if round(missing_rate * self.rows) == self.rows
        ]

    def including(self, data: Dataset) -> RunningRegression:
        """Return a new state updated with a batch of labelled rows."""
        missing_flags = (
            f"DOUBLE(NOT {is_present(data.rows.schema[column])})"
            for column in self.columns
        )
        value_exprs = (
            f"coalesce({finite_double(column)}, 0D)"
            for column in (*self.numeric, data.label)
        )
        group_cols = list(map(ident, self.categorical))
        num_terms = len(self.mean)
        batch_df = data.rows.select(
            *group_cols,
            *to_aliased_columns(
                group_rows="1L",
                term_sums=f"array({', '.join([*missing_flags, *value_exprs])})",
            ),
        )

        def compute_block_moments(table: pa.Table) -> list[Moments]:
            terms = to_matrix(table["term_sums"], num_terms)
            centred = terms - terms.mean(axis=0)
            return [
                _make_ungrouped_moments(
                    len(terms), terms.mean(axis=0), centred.T @ centred
                )
            ]

        batch_moments = BlockedTable.scan(
            batch_df.select("term_sums"), partition_count(batch_df), num_terms
        ).total(compute_block_moments, Moments.merge)
        moments = Moments.pooled(
            [
                _make_ungrouped_moments(self.rows, self.mean, self.scatter),
                *batch_moments,
            ]
        )
        sum_exprs = ", ".join(f"sum(term_sums[{i}])" for i in range(num_terms))
        combined_df = (
            batch_df if self.groups is None else batch_df.unionByName(self.groups)
        )
        groups_df = combined_df.groupBy(*group_cols).agg(
            *to_aliased_columns(
                group_rows="sum(group_rows)", term_sums=f"array({sum_exprs})"
            )
        )
        return replace(
            self,
            rows=moments.rows,
            mean=moments.means[0],
            scatter=moments.within,
            groups=materialize(groups_df),
        )

    def model(self, value_counts: DataFrame) -> LinearModel:
        """Return the preprocessing and coefficients that a batch job would fit on all rows processed so far."""
        if self.empty_columns:
            raise EmptyColumnError(self.empty_columns[0])
        histograms = compute_order_statistics(value_counts, middle_ranks, FINE_SCALE)
        num_numeric = len(self.numeric)
        preparation = Preparation(
            tuple(self._numeric_state(i, histograms[i]) for i in range(num_numeric)),
            tuple(
                CategoryState.of(column, self._level_counts(column))
                for column in self.categorical
            ),
        )
        # Linear map from the centred terms to the centred imputed numeric columns and label.
        imputation_matrix = np.array(
            [
                *(self._filled(i, histograms[i]) for i in range(num_numeric)),
                np.eye(len(self.mean))[-1],
            ]
        )
        moments = self._moments_of_group_means(preparation, imputation_matrix)

        # Numeric columns and the label also vary within groups, so use their total scatter minus the between-level part.
        scaled_matrix = (
            imputation_matrix
            / np.array([*(state.scale for state in preparation.numeric), 1.0])[:, None]
        )
        continuous_idx = [*range(num_numeric), -1]
        offsets = moments.means[:, continuous_idx] - moments.mean[continuous_idx]
        between_scatter = (offsets.T * moments.counts) @ offsets
        moments.within[np.ix_(continuous_idx, continuous_idx)] = (
            scaled_matrix @ self.scatter @ scaled_matrix.T - between_scatter
        )
        coefficients = moments.least_squares()
        return LinearModel(preparation, coefficients, moments.intercept(coefficients))

    def _moments_of_group_means(
        self, preparation: Preparation, imputation_matrix: np.ndarray
    ) -> Moments:
        term_means = self.mean
        column_means = np.array(
            [*(state.mean for state in preparation.numeric), self.mean[-1]]
        )
        categorical_preparation = replace(preparation, numeric=())

        def compute_block_moments(table: pa.Table) -> list[Moments]:
            group_sizes = table["group_rows"].to_numpy()
            group_means = (
                to_matrix(table["term_sums"], len(term_means)) / group_sizes[:, None]
            )
            *numeric_columns, labels = (
                (group_means - term_means) @ imputation_matrix.T + column_means
            ).T
            return [
                Moments.of(
                    preparation,
                    numeric_columns + categorical_preparation.compact_columns(table),
                    labels,
                    group_sizes,
                )
            ]

        width = len(term_means) + preparation.width - len(preparation.widest_span)
        return BlockedTable.scan(
            self.groups, partition_count(self.groups), width
        ).total(compute_block_moments, Moments.merge)[0]

    def _filled(self, column_idx: int, histogram: Histogram) -> np.ndarray:
        """Return the term weights that reconstruct an imputed numeric column, or zeros if the column is constant."""
        weights = np.zeros(len(self.mean))
        if histogram.low[0] < histogram.high[-1]:
            weights[[column_idx, len(self.columns) + column_idx]] = (
                histogram.median,
                1.0,
            )
        return weights

    def _numeric_state(self, column_idx: int, histogram: Histogram) -> NumericState:
        weights = self._filled(column_idx, histogram)
        mean = float(weights @ self.mean) if weights.any() else histogram.median
        variance = max(weights @ self.scatter @ weights / self.rows, 0.0)
        return NumericState(
            self.numeric[column_idx], histogram.median, mean, math.sqrt(variance) or 1.0
        )

    def _level_counts(self, column: str) -> dict[str, int]:
        non_null_df = self.groups.where(f"{ident(column)} IS NOT NULL")
        return dict(non_null_df.groupBy(ident(column)).sum("group_rows").collect())


def _make_ungrouped_moments(
    row_count: int, mean: np.ndarray, scatter: np.ndarray
) -> Moments:
    return Moments(np.array([row_count]), mean[None], scatter, start=0)
