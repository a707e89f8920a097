"""Regression error reports on actual and predicted values, providing the data for standard diagnostic plots.

Each report is a partial aggregation followed by a small shuffle, so a heavily skewed group
costs no more than any other.
"""

from __future__ import annotations

from dataclasses import dataclass, replace, replace

from pyspark.sql import DataFrame

from dwellfit.dataset import Dataset
from dwellfit.functions import metrics
from dwellfit.functions.missing import is_present
from dwellfit.functions.sql import ident, to_aliased_columns, text
from dwellfit.operators.joins import broadcast_if_small, salted_join
from dwellfit.runtime import materialize

DEFAULT_BINS = 20
DEFAULT_PERCENTS = (1, 5, 25, 50, 75, 95, 99)
SKETCH_ACCURACY = 10_000


def join_predictions_to_labels(
    predictions_df: DataFrame,
    prediction_key: str,
    prediction_col: str,
    data: Dataset,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Join separately stored predictions to their labels, dropping rows where either is missing."""
    labels_df = data.labelled().rows.select(*map(ident, (data.key, data.label, *carry)))
    return salted_join(
        predictions_df.where(is_present(predictions_df.schema[prediction_col])),
        labels_df,
        data.key,
        prediction_key,
    )


@dataclass(frozen=True)
class ErrorAnalysis:
    """Error reports comparing the `predicted` and `actual` columns, grouped by the `by` columns."""

    pairs: DataFrame
    actual: str
    predicted: str = "prediction"
    by: tuple[str, ...] = ()

    def materialized(self) -> ErrorAnalysis:
        """Return a copy with only the required columns materialized, for reports that first compute value ranges."""
        return replace(
            self,
            pairs=materialize(
                self.pairs.select(*map(ident, (*self.by, self.actual, self.predicted)))
            ),
        )

    def per_row(self) -> DataFrame:
        """Return each row with its `residual` (actual - predicted) and `error` (predicted - actual)."""
        error_expr = f"{ident(self.predicted)} - DOUBLE({ident(self.actual)})"
        return self.pairs.selectExpr(
            "*", f"{self._residual} AS residual", f"{error_expr} AS error"
        )

    def metrics(self) -> DataFrame:
        """Compute the row count, MAE, RMSE and R-squared."""
        return self._aggregate(metrics.error_metrics(*self._columns))

    def running_metrics(self, previous_df: DataFrame | None = None) -> DataFrame:
        """Compute `metrics` for the groups in `pairs`, merged with `previous_df`, an earlier result of this method.

        The result includes the mean, variance and range of the actual values, which are needed to merge R-squared.
        """
        actual_expr = f"DOUBLE({ident(self.actual)})"
        label_stats = {
            "mean": "avg",
            "variance": "var_pop",
            "low": "min",
            "high": "max",
        }
        current_df = self._aggregate(
            metrics.error_metrics(*self._columns)
            | {name: f"{func}({actual_expr})" for name, func in label_stats.items()}
        )
        if previous_df is None:
            return current_df

        window = f"OVER (PARTITION BY struct({', '.join(self._groups)}))"
        combined_df = current_df.selectExpr("*", "true AS fresh").unionByName(
            previous_df.selectExpr("*", "false AS fresh")
        )
        centred_df = combined_df.selectExpr(
            "*", f"mean - sum(n * mean) {window} / sum(n) {window} AS shift"
        )
        mse = "sum(n * rmse * rmse) / sum(n)"
        variance = "sum(n * (variance + shift * shift)) / sum(n)"
        agg_exprs = to_aliased_columns(
            n="sum(n)",
            mae="sum(n * mae) / sum(n)",
            rmse=f"sqrt({mse})",
            r2=metrics.r_squared(mse, variance, constant="min(low) = max(high)"),
            mean="sum(n * mean) / sum(n)",
            variance=variance,
            low="min(low)",
            high="max(high)",
            fresh="bool_or(fresh)",
        )
        return (
            centred_df.groupBy(*self._groups)
            .agg(*agg_exprs)
            .where("fresh")
            .drop("fresh")
        )

    def summary(self) -> DataFrame:
        """Compute the bias, spread and extremes of the residuals."""
        moments = metrics.residual_moments(*self._columns)
        extremes = metrics.residual_extremes(*self._columns)
        return self._aggregate({"n": "count(*)", **moments, **extremes})

    def overview(self) -> DataFrame:
        """Compute the error metrics, residual summary and value range in a single aggregation."""
        builders = (
            metrics.error_metrics,
            metrics.residual_moments,
            metrics.residual_extremes,
            metrics.joint_range,
        )
        return self._aggregate(
            {
                name: expr
                for builder in builders
                for name, expr in builder(*self._columns).items()
            }
        )

    def ranked_within(self, segment_col: str) -> DataFrame:
        """Compute metrics and bias per segment and group, ranking each segment's groups by RMSE to two decimals."""
        agg_exprs = {
            **metrics.error_metrics(*self._columns),
            "mean_residual": f"avg({self._residual})",
        }
        segment_metrics_df = replace(self, by=(segment_col, *self.by))._aggregate(
            agg_exprs
        )
        rank_expr = f"rank() OVER (PARTITION BY {ident(segment_col)} ORDER BY round(rmse, 2)) AS rank"
        return segment_metrics_df.selectExpr("*", rank_expr)

    def quantiles(self, percentiles: tuple[int, ...] = DEFAULT_PERCENTS) -> DataFrame:
        """Compute approximate percentiles of the residuals, using one mergeable sketch per group."""
        fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
        sketch_expr = f"percentile_approx({self._residual}, array({fractions}), {SKETCH_ACCURACY})"
        quantiles_df = self._aggregate(
            {"n": "count(*)", "found": sketch_expr}
        ).selectExpr("*", "posexplode(found)")
        return quantiles_df.selectExpr(
            *self._groups,
            f"array({', '.join(map(str, percentiles))})[pos] AS pct",
            "n",
            "col AS residual",
        )

    def histogram(self, bins: int = DEFAULT_BINS) -> DataFrame:
        """Count the residuals in equal-width bins, including empty bins."""
        ranges_df = self._ranges(_nonzero_range_exprs(self._residual))
        bin_cols = to_aliased_columns(
            bin=metrics.equal_width_bin(self._residual, "low", "high", bins)
        )
        counts_df = self._keyed(
            self._with(ranges_df)
            .groupBy(*self._groups, *bin_cols)
            .agg(*to_aliased_columns(n="count(*)"))
        )
        all_bins_df = ranges_df.selectExpr("*", f"explode(sequence(1, {bins})) AS bin")
        return all_bins_df.join(counts_df, ["grouping", "bin"], "left").selectExpr(
            *(f"grouping.{column}" for column in self._groups),
            "bin",
            f"low + (bin - 1) * (high - low) / {bins} AS bin_low",
            f"IF(bin = {bins}, high, low + bin * (high - low) / {bins}) AS bin_high",
            "coalesce(n, 0L) AS n",
        )

    def against_fitted(self, bins: int = DEFAULT_BINS) -> DataFrame:
        """Compute the bias and spread of the residuals in equal-width bins of the predicted value."""
        prediction_col = ident(self.predicted)
        bin_cols = to_aliased_columns(
            bin=metrics.equal_width_bin(prediction_col, "low", "high", bins)
        )
        agg_exprs = {
            "n": "count(*)",
            f"mean_{self.predicted}": f"avg({prediction_col})",
        }
        with_bounds_df = self._with(self._ranges(_nonzero_range_exprs(prediction_col)))
        return with_bounds_df.groupBy(*self._groups, *bin_cols).agg(
            *to_aliased_columns(agg_exprs | metrics.residual_moments(*self._columns))
        )

    def grid(self, bins: int = DEFAULT_BINS) -> DataFrame:
        """Compute a square 2D histogram of actual vs. predicted values, with perfect predictions on the diagonal."""
        bin_cols = to_aliased_columns(
            actual_bin=metrics.equal_width_bin(
                f"DOUBLE({ident(self.actual)})", "line_low", "line_high", bins
            ),
            predicted_bin=metrics.equal_width_bin(
                ident(self.predicted), "line_low", "line_high", bins
            ),
        )
        with_bounds_df = self._with(self._ranges(metrics.joint_range(*self._columns)))
        agg_exprs = to_aliased_columns(
            n="count(*)", line_low="min(line_low)", line_high="max(line_high)"
        )
        return with_bounds_df.groupBy(*self._groups, *bin_cols).agg(*agg_exprs)

    @property
    def _columns(self) -> tuple[str, str]:
        return self.actual, self.predicted

    @property
    def _residual(self) -> str:
        return metrics.residual(*self._columns)

    @property
    def _groups(self) -> list[str]:
        return [ident(column) for column in self.by]

    def _keyed(self, df: DataFrame) -> DataFrame:
        """Add a struct of the grouping columns to use as a null-safe join key."""
        return df.selectExpr("*", f"struct({', '.join(self._groups)}) AS grouping")

    def _aggregate(self, agg_exprs: dict[str, str]) -> DataFrame:
        return self.pairs.groupBy(*self._groups).agg(*to_aliased_columns(agg_exprs))

    def _ranges(self, bound_exprs: dict[str, str]) -> DataFrame:
        ranges_df = (
            self._keyed(self._aggregate({**bound_exprs, "n": "count(*)"}))
            .where("n > 0")
            .select("grouping", *bound_exprs)
        )
        return broadcast_if_small(ranges_df) if self.by else ranges_df

    def _with(self, ranges_df: DataFrame) -> DataFrame:
        """Join each row to its group's range. Without grouping columns, use a scalar subquery instead."""
        if self.by:
            return self._keyed(self.pairs).join(ranges_df, "grouping")
        bounds = ranges_df.drop("grouping").selectExpr("struct(*)").scalar()
        return self.pairs.withColumn("ends", bounds).select("*", "ends.*")


def errors_by_missing_pattern(scored_data: Dataset) -> DataFrame:
    """Compute `prediction` error metrics per combination of missing predictors ('none' for complete rows)."""
    missing_exprs = (
        f"IF({is_present(scored_data.rows.schema[name])}, NULL, {text(name)})"
        for name in scored_data.predictors
    )
    pattern_cols = to_aliased_columns(
        missing_pattern=f"coalesce(nullif(concat_ws(',', {', '.join(missing_exprs)}), ''), 'none')"
    )
    analysis = ErrorAnalysis(
        scored_data.rows.select("*", *pattern_cols),
        scored_data.label,
        by=("missing_pattern",),
    )
    return analysis.overview().select(
        "missing_pattern", "n", "mae", "rmse", "mean_residual"
    )


def _nonzero_range_exprs(expr: str) -> dict[str, str]:
    """Return SQL expressions for the min and max of `expr`, each padded by 0.5 if they are equal."""
    margin = f"IF(min({expr}) = max({expr}), 0.5D, 0D)"
    return {"low": f"min({expr}) - {margin}", "high": f"max({expr}) + {margin}"}
