"""Feature preparation that keeps categorical levels in a DataFrame, for jobs that only encode or store them.

Models already store a value per level, so they collect the levels into their own state. These jobs do not need to.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dwellfit.dataset import Dataset
from dwellfit.functions.sql import ident, to_aliased_columns, explode_rows_expr, text
from dwellfit.operators.joins import broadcast_if_small
from dwellfit.operators.ordering import number_sorted
from dwellfit.operators.preparation import (
    CategoryState,
    EmptyColumnError,
    Feature,
    NumericState,
    Preparation,
    unpivot_categories,
)
from dwellfit.runtime import run_concurrently, create_small_df


@dataclass(frozen=True)
class CategorySummary:
    """A categorical column's mode, baseline (first) level and number of one-hot indicators."""

    column: str
    fill: str
    baseline: str
    width: int


@dataclass(frozen=True)
class PreparationTable:
    """Fitted preparation state. `levels` has the `column_name`, `level`, `code` and `feature` name of each indicator."""

    numeric: tuple[NumericState, ...]
    categorical: tuple[CategorySummary, ...]
    levels: DataFrame

    @classmethod
    def learn(cls, data: Dataset) -> PreparationTable:
        """Fit on all rows of `data`, which must have at least one categorical column."""
        counts_df = (
            unpivot_categories(data)
            .where("level IS NOT NULL")
            .groupBy("column_name", "level")
            .count()
        )
        fit_numeric = partial(Preparation.learn, replace(data, categorical=()))
        rank_levels = partial(number_sorted, counts_df, "column_name", "level")
        numeric_prep, ranked_df = run_concurrently(
            data.spark, [fit_numeric, rank_levels]
        )

        agg_exprs = to_aliased_columns(
            fill="min(struct(-count, level)).level",
            baseline="min(level)",
            width="count(*) - 1",
        )
        stats_by_column = {
            row[0]: row
            for row in ranked_df.groupBy("column_name").agg(*agg_exprs).collect()
        }
        for column in data.categorical:
            if column not in stats_by_column:
                raise EmptyColumnError(column)
        feature_expr = "concat('cat__', column_name, '_', level)"
        encoded_df = ranked_df.select(
            "column_name",
            "level",
            *to_aliased_columns(code="INT(group_row_no)", feature=feature_expr),
        )
        summaries = tuple(
            CategorySummary(*stats_by_column[column]) for column in data.categorical
        )
        return cls(numeric_prep.numeric, summaries, encoded_df.where("code > 0"))

    @property
    def width(self) -> int:
        return len(self.numeric) + sum(summary.width for summary in self.categorical)

    def hot_indicators(self, data: Dataset) -> DataFrame:
        """Return a sparse one-hot encoding: the active indicator per row and categorical column, or nulls if none."""
        category_exprs = (
            {
                "column_name": text(summary.column),
                "level": f"coalesce({ident(summary.column)}, {text(summary.fill)})",
                "width": str(summary.width),
            }
            for summary in self.categorical
        )
        unpivoted_df = data.rows.selectExpr(
            ident(data.key), explode_rows_expr(category_exprs)
        )
        encoded_df = unpivoted_df.join(
            broadcast_if_small(self.levels), ["column_name", "level"], "left"
        )
        return encoded_df.selectExpr(
            ident(data.key), "column_name", "width", "code - 1 AS hot_index", "feature"
        )

    def describe(self) -> DataFrame:
        """Return the fitted state with one row per feature, in feature order."""
        spark = self.levels.sparkSession
        base_schema = "feature_no int, feature string, column_name string"
        numeric_rows = (
            (i, Feature(s.column).name, s.column, s.fill, s.mean, s.scale)
            for i, s in enumerate(self.numeric)
        )
        numeric_df = create_small_df(
            spark,
            numeric_rows,
            f"{base_schema}, fill_number double, mean double, scale double",
        )
        offsets = accumulate(
            (summary.width for summary in self.categorical), initial=len(self.numeric)
        )
        categories_df = create_small_df(
            spark,
            (
                (summary.column, offset, summary.fill, summary.baseline)
                for summary, offset in zip(self.categorical, offsets)
            ),
            "column_name string, start int, fill_level string, dropped_level string",
        )
        indicators_df = self.levels.join(
            broadcast(categories_df), "column_name"
        ).selectExpr(
            "start + code - 1 AS feature_no",
            "feature",
            "column_name",
            "level",
            "fill_level",
            "dropped_level",
        )
        return numeric_df.unionByName(indicators_df, allowMissingColumns=True).sort(
            "feature_no"
        )

    def fetch(self) -> Preparation:
        """Collect the levels to the driver and return the `Preparation` used by models and design matrices."""
        levels = {summary.column: [summary.baseline] for summary in self.categorical}
        for column, level in (
            self.levels.sort("code").select("column_name", "level").toLocalIterator()
        ):
            levels[column].append(level)
        states = (
            CategoryState(summary.column, summary.fill, tuple(levels[summary.column]))
            for summary in self.categorical
        )
        return Preparation(self.numeric, tuple(states))
