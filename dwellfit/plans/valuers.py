"""Jobs that evaluate external valuers' estimates against the listed prices.

Every finite estimate of a labelled listing is included, without deduplication. Null valuers form a single group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellfit.operators.diagnostics import ErrorAnalysis, join_predictions_to_labels
from dwellfit.sources.tables import read_listings, read_table


def prediction_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each estimate to the actual price, and compute the signed residual and error."""
    errors_df = _build_valuer_error_analysis(spark, data_dir).per_row()
    return errors_df.select(
        "valuation_id", "listing_id", "valuer", "price", "estimate", "residual", "error"
    )


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valuer's MAE, RMSE and R-squared."""
    return _build_valuer_error_analysis(spark, data_dir).metrics()


def residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each valuer's residuals: mean, standard deviation, minimum and maximum."""
    return _build_valuer_error_analysis(spark, data_dir).summary()


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each valuer's residuals in 20 equal-width bins."""
    return _build_valuer_error_analysis(spark, data_dir).materialized().histogram()


def residual_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate residual percentiles per valuer, which are more robust to outliers than a histogram."""
    return _build_valuer_error_analysis(spark, data_dir).quantiles()


def residual_vs_fitted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each valuer's residuals by estimate bin to show whether bias and spread vary with the estimate."""
    return _build_valuer_error_analysis(spark, data_dir).materialized().against_fitted()


def actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 2D histogram of actual versus estimated prices per valuer. Exact estimates fall on the diagonal."""
    return _build_valuer_error_analysis(spark, data_dir).materialized().grid()


def metrics_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per valuer and city, and rank the valuers within each city."""
    return _build_valuer_error_analysis(spark, data_dir).ranked_within("city")


def _build_valuer_error_analysis(spark: SparkSession, data_dir: str) -> ErrorAnalysis:
    listings = read_listings(spark, data_dir)
    valuations_df = read_table(spark, data_dir, "valuations")
    joined_df = join_predictions_to_labels(
        valuations_df, "valuation_id", "estimate", listings, carry=("city",)
    )
    return ErrorAnalysis(joined_df, listings.label, "estimate", by=("valuer",))
