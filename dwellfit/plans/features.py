"""Jobs that impute, scale and encode dwelling features."""

from __future__ import annotations

from dataclasses import astuple, replace

from pyspark.sql import DataFrame, SparkSession

from dwellfit.dataset import Dataset
from dwellfit.operators.imputation import (
    approximate_medians,
    fill_missing,
    most_frequent_levels,
)
from dwellfit.operators.levels import PreparationTable
from dwellfit.operators.preparation import Preparation
from dwellfit.runtime import resolve_output_folder, create_small_df
from dwellfit.sources import model_store
from dwellfit.sources.tables import read_appraisals, read_listings, write_table


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric values in the listings with exact medians."""
    numeric_data = _select_numeric_features(read_listings(spark, data_dir))
    return Preparation.learn(numeric_data).fill(numeric_data.rows)


def impute_median_approx(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute missing numeric values with medians from a one-pass sketch, write the listings, and return a summary."""
    listings = read_listings(spark, data_dir)
    medians = approximate_medians(listings)
    imputed_df = fill_missing(
        listings.rows, {median.column: median.value for median in medians}
    )
    write_table(
        imputed_df,
        f"{resolve_output_folder(spark, 'impute_median_approx', output_dir)}/listings_filled",
    )
    schema = "column_name string, n_present bigint, n_filled bigint, fill_value double"
    return create_small_df(
        spark,
        (astuple(replace(median, value=float(median.value))) for median in medians),
        schema,
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categorical values in the listings with each column's mode."""
    listings = read_listings(spark, data_dir)
    return fill_missing(
        listings.rows.select(listings.key, *listings.categorical),
        most_frequent_levels(listings),
    )


def standardize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert the imputed numeric columns to z-scores, and save the medians, means and scales."""
    numeric_data = _select_numeric_features(read_listings(spark, data_dir))
    preparation = Preparation.learn(numeric_data)
    model_store.save(
        spark,
        preparation,
        f"{resolve_output_folder(spark, 'standardize', output_dir)}/preparation",
    )
    return preparation.standardize(numeric_data.rows)


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode the appraisals using the listings' levels; the first level and unseen levels set no indicator."""
    categorical_data = replace(read_listings(spark, data_dir), numeric=())
    return PreparationTable.learn(categorical_data).hot_indicators(
        read_appraisals(spark, data_dir)
    )


def prepare_linear(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the scaled design matrix for linear and distance-based models, and write its ordered feature names."""
    output_path = resolve_output_folder(spark, "prepare_linear", output_dir)
    return _build_design_matrix(
        read_listings(spark, data_dir), output_path, scaled=True
    )


def prepare_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the unscaled design matrix for tree models, and write its ordered feature names."""
    output_path = resolve_output_folder(spark, "prepare_tree", output_dir)
    return _build_design_matrix(
        read_listings(spark, data_dir), output_path, scaled=False
    )


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the preprocessor on all listings, save it for downstream jobs, and return the saved state."""
    path = f"{resolve_output_folder(spark, 'fit_preprocessor', output_dir)}/preparation"
    model_store.save(
        spark, PreparationTable.learn(read_listings(spark, data_dir)), path
    )
    return model_store.load(spark, path).describe()


def named_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on labelled listings and encode the appraisals in long format, one named feature per row."""
    preparation = Preparation.learn(read_listings(spark, data_dir).labelled())
    return preparation.transform_long(read_appraisals(spark, data_dir), scaled=True)


def _build_design_matrix(data: Dataset, output_path: str, scaled: bool) -> DataFrame:
    preparation = Preparation.learn(data)
    feature_names_df = create_small_df(
        data.spark,
        enumerate(preparation.feature_names),
        "feature_no int, feature string",
    )
    write_table(feature_names_df, f"{output_path}/feature_names")
    return preparation.transform(data, scaled)


def _select_numeric_features(data: Dataset) -> Dataset:
    return replace(data, rows=data.rows.select(data.key, *data.numeric), categorical=())
