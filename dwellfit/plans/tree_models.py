"""Jobs that train trees and ensembles on the labelled listings, or score with saved tree models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from dwellfit.explain.impurity import compute_mean_impurity_importance
from dwellfit.explain.nodes import describe_tree, profile_nodes
from dwellfit.models.base import Learner, predict_named
from dwellfit.models.boosting import GradientBoosting
from dwellfit.models.decision_tree import DecisionTree
from dwellfit.models.forest import RandomForest
from dwellfit.models.selection import fit_named, holdout_metrics
from dwellfit.models.training import TrainingSet
from dwellfit.plans.lineup import BOOSTING_VARIANTS
from dwellfit.runtime import resolve_output_folder, create_small_df
from dwellfit.sources.tables import read_appraisals, read_listings, write_table
from dwellfit.sources.tree_tables import publish_models, read_saved_trees


def decision_tree_nodes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a depth-6 decision tree with exact splits, and export each node's split rule and statistics."""
    nodes_df = describe_tree(spark, DecisionTree().fit(read_listings(spark, data_dir)))
    path = f"{resolve_output_folder(spark, 'decision_tree_nodes', output_dir)}/nodes"
    return write_table(nodes_df.withColumnRenamed("mean_label", "mean_price"), path)


def decision_tree_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each appraisal's price as the mean training price in its leaf of a depth-6 tree."""
    model = DecisionTree().fit(read_listings(spark, data_dir))
    return model.place_in_leaves(read_appraisals(spark, data_dir)).selectExpr(
        "appraisal_id", "price", "leaf_no", "leaf_value AS prediction"
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict appraisal prices with a random forest of 100 bootstrapped trees."""
    return _predict_appraisals(RandomForest(), spark, data_dir)


def gradient_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict appraisal prices with 100 gradient-boosted trees of depth 3."""
    return _predict_appraisals(GradientBoosting(), spark, data_dir)


def boosting_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict appraisal prices with three boosting configurations, and attach their hyperparameters and metrics."""
    appraisals = read_appraisals(spark, data_dir)
    models = fit_named(
        BOOSTING_VARIANTS, TrainingSet.whole(read_listings(spark, data_dir))
    )
    summary_rows = (
        (
            name,
            ", ".join(
                f"{param}={value}"
                for param, value in BOOSTING_VARIANTS[name].settings.items()
            ),
            *metrics,
        )
        for name, metrics in zip(
            models, holdout_metrics(list(models.values()), appraisals)
        )
    )
    schema = "model_name string, settings string, n bigint, mae double, rmse double, r2 double"
    predictions_df = predict_named(models, appraisals).join(
        broadcast(create_small_df(spark, summary_rows, schema)), "model_name"
    )
    return predictions_df.select(
        "model_name",
        "appraisal_id",
        "price",
        "prediction",
        "settings",
        "mae",
        "rmse",
        "r2",
    )


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the encoded features by their share of the squared error reduction in a random forest."""
    return compute_mean_impurity_importance(
        spark, RandomForest().fit(read_listings(spark, data_dir))
    )


def score_saved_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict listing prices with each saved tree model."""
    listings = read_listings(spark, data_dir)
    predictions_df = predict_named(
        read_saved_trees(spark, data_dir, listings).models, listings.spread()
    )
    return predictions_df.select("model_name", "listing_id", "prediction")


def tree_node_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the current labelled listings at each node of the saved trees to show data drift."""
    listings = read_listings(spark, data_dir)
    nodes_df = profile_nodes(read_saved_trees(spark, data_dir, listings), listings)
    return nodes_df.withColumnRenamed("mean_label", "mean_price")


def refresh_saved_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the three saved tree models on the current listings, publish a new version, and return its nodes."""
    learners = {
        "single_tree": DecisionTree(),
        "forest": RandomForest(),
        "boosted": GradientBoosting(),
    }
    models = fit_named(learners, TrainingSet.whole(read_listings(spark, data_dir)))
    trees_df = publish_models(
        spark, models, resolve_output_folder(spark, "refresh_saved_trees", output_dir)
    )
    numbered_df = trees_df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY model_name ORDER BY tree_id) - 1 AS tree_no",
    )
    nodes_df = numbered_df.selectExpr(
        "model_name", "tree_no", "weight", "inline(nodes)"
    )
    return nodes_df.select(
        "model_name", "tree_no", "node_no", "weight", *nodes_df.columns[4:]
    )


def _predict_appraisals(
    learner: Learner, spark: SparkSession, data_dir: str
) -> DataFrame:
    model = learner.fit(read_listings(spark, data_dir))
    return model.predict(read_appraisals(spark, data_dir)).select(
        "appraisal_id", "price", "prediction"
    )
