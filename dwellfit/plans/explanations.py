"""Explainability jobs for saved tree models and newly fitted models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellfit.dataset import Dataset
from dwellfit.explain.contributions import Contributions
from dwellfit.explain.distribution import summarize_contributions_by_band
from dwellfit.explain.impurity import compute_pooled_impurity_importance
from dwellfit.explain.interactions import InteractionStrengths, compute_row_interactions
from dwellfit.explain.labels import NamedModels
from dwellfit.explain.permutation import compute_permutation_importance
from dwellfit.explain.reports import (
    rank_columns_by_importance,
    build_shap_reports,
    select_first_rows,
    find_worst_predictions,
)
from dwellfit.models.boosting import GradientBoosting
from dwellfit.models.linear import LeastSquares
from dwellfit.models.selection import fit_named
from dwellfit.models.training import TrainingSet
from dwellfit.runtime import resolve_output_folder
from dwellfit.sources.tables import (
    DWELLING_PREDICTORS,
    read_appraisals,
    read_listings,
    read_table,
    write_tables,
)
from dwellfit.sources.tree_tables import models_to_table, read_saved_trees

# Features included in the SHAP dependence reports.
DEPENDENCE_FEATURES = ("num__area", "num__distance")


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact per-feature SHAP values for each saved model and appraisal."""
    return (
        Contributions.of(*_load_models_and_appraisals(spark, data_dir))
        .per_feature()
        .drop("prediction")
    )


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by mean absolute SHAP value."""
    return Contributions.of(*_load_models_and_appraisals(spark, data_dir)).importance()


def shap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each feature's SHAP value distribution in ten bins ordered by feature value."""
    return summarize_contributions_by_band(
        Contributions.of(*_load_models_and_appraisals(spark, data_dir)).materialized()
    )


def shap_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulate SHAP values from the base value to each appraisal's prediction, largest contribution first."""
    return Contributions.of(*_load_models_and_appraisals(spark, data_dir)).waterfall()


def shap_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each appraisal's positive and negative SHAP values, and report the top feature in each direction."""
    return Contributions.of(*_load_models_and_appraisals(spark, data_dir)).force()


def shap_decision_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP decision paths for the first twenty appraisals, using a shared feature order."""
    appraisals = read_appraisals(spark, data_dir)
    models = read_saved_trees(spark, data_dir, appraisals).models
    return Contributions.of(models, select_first_rows(appraisals)).decision_paths()


def shap_dependence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute SHAP dependence for area and distance, with the value of each one's strongest interacting feature."""
    models_and_data = _load_models_and_appraisals(spark, data_dir)
    return Contributions.of(*models_and_data).dependence(
        DEPENDENCE_FEATURES, InteractionStrengths.of(*models_and_data).partners
    )


def shap_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each SHAP value into a main effect and pairwise interactions."""
    return compute_row_interactions(*_load_models_and_appraisals(spark, data_dir))


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean absolute SHAP interaction value for each pair of features."""
    return InteractionStrengths.of(
        *_load_models_and_appraisals(spark, data_dir)
    ).matrix()


def strongest_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each feature, find the other feature it interacts with most strongly."""
    return InteractionStrengths.of(
        *_load_models_and_appraisals(spark, data_dir)
    ).strongest_partners()


def top_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each saved model's fifteen strongest interactions."""
    return InteractionStrengths.of(
        *_load_models_and_appraisals(spark, data_dir)
    ).top_pairs()


def impurity_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each saved model's features by their share of the total reduction in squared error."""
    trees_df = read_table(spark, data_dir, "saved_trees")
    return compute_pooled_impurity_importance(trees_df, *DWELLING_PREDICTORS).drop(
        "column_name"
    )


def ranked_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw columns by impurity importance and by SHAP importance, to show where the two disagree."""
    return rank_columns_by_importance(
        read_table(spark, data_dir, "saved_trees"),
        read_appraisals(spark, data_dir).spread(),
    )


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each saved model's drop in R-squared on the labelled appraisals when one column is permuted."""
    appraisals = read_appraisals(spark, data_dir)
    return compute_permutation_importance(
        read_saved_trees(spark, data_dir, appraisals).models, appraisals
    )


def linear_permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit OLS and measure the drop in test R-squared per permuted column, treating each categorical as one column."""
    models = {"ols": LeastSquares().fit(read_listings(spark, data_dir))}
    return compute_permutation_importance(
        models, read_appraisals(spark, data_dir)
    ).drop("model_name")


def worst_errors_explained(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each saved model's 100 largest errors on the listings, with the top contributing feature for each."""
    listings = read_listings(spark, data_dir)
    return find_worst_predictions(
        read_saved_trees(spark, data_dir, listings).models, listings
    )


def shap_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit gradient boosting on the listings, write the model and its SHAP reports, and return the SHAP values."""
    training_set = TrainingSet.whole(read_listings(spark, data_dir))
    appraisals = read_appraisals(spark, data_dir)
    models = fit_named({"gradient_boosting": GradientBoosting()}, training_set)
    imputed = appraisals.with_rows(training_set.preparations[0].fill(appraisals.rows))
    tables = {
        **build_shap_reports(models, imputed, DEPENDENCE_FEATURES),
        "trees": models_to_table(spark, models),
    }
    return write_tables(
        tables, resolve_output_folder(spark, "shap_report", output_dir)
    )["contributions"].drop("model_name")


def _load_models_and_appraisals(
    spark: SparkSession, data_dir: str
) -> tuple[NamedModels, Dataset]:
    appraisals = read_appraisals(spark, data_dir)
    return read_saved_trees(spark, data_dir, appraisals).models, appraisals.spread()
