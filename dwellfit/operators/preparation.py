"""Imputation, scaling and one-hot encoding, fitted on training rows and then applied unchanged.

Applying a preparation is a projection with the fitted state inlined as literals. It needs no shuffle and
also works on streaming DataFrames. NumPy-based models apply the same state to Arrow batches.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import DataFrame

from dwellfit.dataset import Dataset
from dwellfit.functions.arrays import Batch, to_float_array, encode_levels
from dwellfit.functions.missing import finite_double
from dwellfit.functions.sql import (
    ident,
    to_aliased_columns,
    double_literal,
    explode_rows_expr,
    index_of_expr,
    text,
    string_array_literal,
)
from dwellfit.operators.histograms import Histogram, compute_histograms, middle_ranks
from dwellfit.runtime import run_concurrently

# A histogram bin holds at most 1 / PROFILE_DETAIL of a column's values, unless it has a single distinct value.
PROFILE_DETAIL = 1024


class EmptyColumnError(ValueError):
    """Raised when a column has no non-missing values to impute from."""

    def __init__(self, column: str):
        super().__init__(f"column {column!r} has no values to learn from")


@dataclass(frozen=True)
class Feature:
    """An encoded feature: a numeric column, or the one-hot indicator for one level of a categorical column."""

    column: str
    level: str | None = None

    @property
    def term(self) -> str:
        return self.column if self.level is None else f"{self.column}_{self.level}"

    @property
    def name(self) -> str:
        return ("num__" if self.level is None else "cat__") + self.term


@dataclass(frozen=True)
class NumericState:
    """A numeric column's median, and its mean and population standard deviation after median imputation."""

    column: str
    fill: float
    mean: float
    scale: float

    @classmethod
    def of(cls, column: str, present: Histogram | None, rows: int) -> NumericState:
        """Derive the moments of the imputed column from those of its non-missing values."""
        if present is None:
            raise EmptyColumnError(column)
        median = present.median
        if present.low[0] == present.high[-1]:
            return cls(column, median, mean=median, scale=1.0)
        present_ratio = present.total / rows
        offset = present.mean - median
        variance = (
            present_ratio * present.variance
            + present_ratio * (1 - present_ratio) * offset * offset
        )
        return cls(
            column,
            median,
            mean=median + present_ratio * offset,
            scale=math.sqrt(variance) or 1.0,
        )

    @property
    def filled(self) -> str:
        return f"coalesce({finite_double(self.column)}, {double_literal(self.fill)})"

    @property
    def z_score(self) -> str:
        return f"({self.filled} - {double_literal(self.mean)}) / {double_literal(self.scale)}"


@dataclass(frozen=True)
class CategoryState:
    """A categorical column's mode and its levels in code point order.

    The first level is the baseline and has no indicator. Unseen levels are encoded as the baseline.
    """

    column: str
    fill: str
    levels: tuple[str, ...]

    @classmethod
    def of(cls, column: str, counts: Mapping[str, int]) -> CategoryState:
        """Build the state from level counts. Ties for the mode resolve to the first level in sort order."""
        if not counts:
            raise EmptyColumnError(column)
        levels = tuple(sorted(counts))
        return cls(column, max(levels, key=counts.__getitem__), levels)

    @property
    def features(self) -> list[Feature]:
        return [Feature(self.column, level) for level in self.levels[1:]]

    @property
    def width(self) -> int:
        return len(self.levels) - 1

    @property
    def filled(self) -> str:
        return f"coalesce({ident(self.column)}, {text(self.fill)})"

    @property
    def code(self) -> str:
        """SQL expression for the one-based index of the active indicator, or 0 if none is active."""
        return index_of_expr(self.levels[1:], self.filled)

    @property
    def indicators(self) -> str:
        """SQL expression for the one-hot array. It slices one constant so the plan does not grow with the levels."""
        zeros = f"array_repeat(0D, {self.width})"
        return f"slice(concat({zeros}, array(1D), {zeros}), {self.width + 2} - {self.code}, {self.width})"


@dataclass(frozen=True)
class Vocabulary:
    """The union of a column's levels across several preparations, so they can share one lookup per row."""

    column: str
    levels: tuple[str, ...]

    @classmethod
    def per_column(cls, preparations: Sequence[Preparation]) -> list[Vocabulary]:
        """Build one vocabulary per categorical column of the given preparations."""
        return [
            cls(
                states[0].column,
                tuple(sorted({level for state in states for level in state.levels})),
            )
            for states in zip(
                *(preparation.categorical for preparation in preparations)
            )
        ]

    @property
    def position(self) -> str:
        """SQL expression for the vocabulary index: 0 for unknown levels, 1 to n for known levels, n + 1 for null."""
        return f"coalesce({index_of_expr(self.levels, ident(self.column))}, {len(self.levels) + 1})"

    def codes(self, state: CategoryState) -> np.ndarray:
        """Return a lookup array from vocabulary index to the category code used by `state`."""
        code_by_level = {level: code for code, level in enumerate(state.levels)}
        return np.array(
            [0, *(code_by_level.get(level, 0) for level in (*self.levels, state.fill))],
            np.int32,
        )


@dataclass(frozen=True)
class Preparation:
    """Fitted preprocessing state that encodes rows like the training data: numeric features, then indicators."""

    numeric: tuple[NumericState, ...]
    categorical: tuple[CategoryState, ...]

    @classmethod
    def learn(cls, data: Dataset) -> Preparation:
        """Fit on all rows of `data`."""
        return profile_columns(data)[0].preparation

    @property
    def columns(self) -> list[str]:
        return [state.column for state in (*self.numeric, *self.categorical)]

    @property
    def features(self) -> list[Feature]:
        numeric_features = [Feature(state.column) for state in self.numeric]
        return numeric_features + [
            feature for state in self.categorical for feature in state.features
        ]

    @property
    def feature_names(self) -> list[str]:
        return [feature.name for feature in self.features]

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(state.width for state in self.categorical)

    @cached_property
    def indicator_spans(self) -> list[range]:
        """The feature index range of each categorical column's indicators."""
        offsets = accumulate(
            (state.width for state in self.categorical), initial=len(self.numeric)
        )
        return [range(start, stop) for start, stop in pairwise(offsets)]

    @property
    def widest_span(self) -> range:
        """The indicator range of the highest-cardinality column. Estimators use its codes without one-hot expansion."""
        return max(self.indicator_spans, key=len, default=range(0))

    def fill(self, rows: DataFrame) -> DataFrame:
        """Impute missing values, replacing the original columns. Numeric columns are cast to double."""
        return _replace_columns(
            rows,
            {
                state.column: state.filled
                for state in (*self.numeric, *self.categorical)
            },
        )

    def standardize(self, rows: DataFrame) -> DataFrame:
        """Replace the numeric columns with their z-scores."""
        return _replace_columns(
            rows, {state.column: state.z_score for state in self.numeric}
        )

    def feature_array(self, scaled: bool) -> str:
        """Return the SQL expression for one row of the design matrix."""
        numeric_exprs = ", ".join(
            state.z_score if scaled else state.filled for state in self.numeric
        )
        return f"concat({', '.join([f'array({numeric_exprs})', *(state.indicators for state in self.categorical)])})"

    def transform(self, data: Dataset, scaled: bool) -> DataFrame:
        """Return the design matrix as `(key, features)`, with the feature `names` in the column metadata."""
        matrix = data.rows.selectExpr(
            ident(data.key), f"{self.feature_array(scaled)} AS features"
        )
        return matrix.withMetadata("features", {"names": self.feature_names})

    def transform_long(self, data: Dataset, scaled: bool) -> DataFrame:
        """Return the design matrix in long format, with one row per key and feature, including zeros."""
        key = ident(data.key)
        exploded = data.rows.selectExpr(
            key,
            f"posexplode({self.feature_array(scaled)}) AS (feature_no, feature_value)",
        )
        names_literal = string_array_literal(self.feature_names)
        return exploded.selectExpr(
            key,
            "feature_no",
            f"{names_literal}[feature_no] AS feature",
            "feature_value",
        )

    def compact_columns(self, batch: Batch) -> list[np.ndarray]:
        """Return the imputed numeric columns, followed by the codes of each categorical column. Runs on executors."""
        numeric_arrays = [
            to_float_array(batch[state.column], missing=state.fill)
            for state in self.numeric
        ]
        return numeric_arrays + [
            encode_levels(
                batch[state.column],
                state.levels,
                unknown=0,
                null=state.levels.index(state.fill),
            )
            for state in self.categorical
        ]

    def design_matrix(
        self,
        compact_arrays: Sequence[np.ndarray],
        indicator_indices: np.ndarray | None = None,
    ) -> np.ndarray:
        """Build a matrix of z-scores followed by all indicators, or only those at `indicator_indices`. Runs on executors."""
        num_numeric = len(self.numeric)
        indicator_indices = (
            np.arange(num_numeric, self.width)
            if indicator_indices is None
            else indicator_indices
        )
        feature_to_col = np.full(self.width, -1)
        feature_to_col[indicator_indices] = num_numeric + np.arange(
            len(indicator_indices)
        )
        matrix = np.zeros(
            (len(compact_arrays[0]), num_numeric + len(indicator_indices))
        )
        for position, state in enumerate(self.numeric):
            matrix[:, position] = (compact_arrays[position] - state.mean) / state.scale
        for span, codes in zip(self.indicator_spans, compact_arrays[num_numeric:]):
            col_indices = np.append(-1, feature_to_col[span.start : span.stop]).take(
                codes
            )
            active_rows = np.flatnonzero(col_indices >= 0)
            matrix[active_rows, col_indices[active_rows]] = 1.0
        return matrix

    def narrow_design(
        self, compact_arrays: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the design matrix without the highest-cardinality column, and that column's codes. Runs on executors."""
        num_numeric = len(self.numeric)
        widest = self.widest_span
        if not widest:
            return self.design_matrix(compact_arrays), np.zeros(
                len(compact_arrays[0]), np.intp
            )
        other_indices = np.r_[num_numeric : widest.start, widest.stop : self.width]
        return (
            self.design_matrix(compact_arrays, other_indices),
            compact_arrays[num_numeric + self.indicator_spans.index(widest)],
        )


@dataclass(frozen=True)
class Profile:
    """The row count, fitted preparation and numeric column histograms of a set of rows."""

    rows: int
    preparation: Preparation
    distributions: tuple[Histogram, ...]


def profile_columns(
    data: Dataset, leave_out: Sequence[int | None] = (None,)
) -> list[Profile]:
    """Compute one profile per held-out `fold` in `leave_out`, where None profiles all rows.

    Counts are aggregated per fold and summed afterwards, so five folds need no more scans than one.
    """
    fold_expr = "0" if all(held_out is None for held_out in leave_out) else "fold"
    histograms, level_counts = run_concurrently(
        data.spark,
        [
            partial(stats_fn, data, fold_expr, leave_out)
            for stats_fn in (_compute_numeric_histograms, _level_counts)
        ],
    )
    profiles = []
    for held_out in leave_out:
        *distributions, row_count_histogram = (
            histograms[held_out].get(series) for series in range(len(data.numeric) + 1)
        )
        num_rows = row_count_histogram.total if row_count_histogram else 0
        preparation = Preparation(
            tuple(
                NumericState.of(column, histogram, num_rows)
                for column, histogram in zip(data.numeric, distributions)
            ),
            tuple(
                CategoryState.of(column, level_counts[held_out][column])
                for column in data.categorical
            ),
        )
        profiles.append(Profile(num_rows, preparation, tuple(distributions)))
    return profiles


def unpivot_categories(data: Dataset) -> DataFrame:
    """Unpivot the categorical columns into `(column_name, level)` rows, including nulls."""
    unpivot_expr = explode_rows_expr(
        {"column_name": text(column), "level": ident(column)}
        for column in data.categorical
    )
    return data.rows.selectExpr(unpivot_expr)


def _compute_numeric_histograms(
    data: Dataset, fold: str, leave_out: Sequence[int | None]
) -> dict[int | None, dict[int, Histogram]]:
    """Compute a histogram per numeric column, plus a final one over a constant that provides the row count."""

    def select_bins_to_refine(histogram: Histogram) -> np.ndarray:
        oversized_bins = np.flatnonzero(
            histogram.count > histogram.total / PROFILE_DETAIL
        )
        return np.union1d(
            oversized_bins, histogram.holding(middle_ranks(histogram.total))
        )

    unpivot_expr = f"posexplode(array({', '.join([*map(finite_double, data.numeric), '0D'])})) AS (series, value)"
    return compute_histograms(
        data.rows.selectExpr(f"{fold} AS stratum", unpivot_expr),
        select_bins_to_refine,
        leave_out,
    )


def _level_counts(
    data: Dataset, fold: str, leave_out: Sequence[int | None]
) -> dict[int | None, dict[str, Counter]]:
    counts = {
        held_out: {column: Counter() for column in data.categorical}
        for held_out in leave_out
    }
    if not data.categorical:
        return counts
    unpivoted = data.rows.selectExpr(
        f"{fold} AS stratum",
        f"posexplode(array({', '.join(map(ident, data.categorical))}))",
    )
    fold_counts = (
        unpivoted.where("col IS NOT NULL").groupBy("stratum", "pos", "col").count()
    )
    for stratum, position, level, count in zip(
        *fold_counts.toArrow().to_pydict().values()
    ):
        for held_out in leave_out:
            if stratum != held_out:
                counts[held_out][data.categorical[position]][level] += count
    return counts


def _replace_columns(rows: DataFrame, replacements: Mapping[str, str]) -> DataFrame:
    return rows.select(
        *to_aliased_columns(
            {name: replacements.get(name, ident(name)) for name in rows.columns}
        )
    )
