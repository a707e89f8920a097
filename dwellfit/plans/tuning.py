"""Jobs that cross-validate, tune and compare models. Preprocessing is fitted separately for each fold."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.ml import Estimator
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_position, col, lit, when

from dwellfit.functions.sql import to_aliased_columns
from dwellfit.models.base import Learner
from dwellfit.models.boosting import GradientBoosting
from dwellfit.models.decision_tree import DecisionTree
from dwellfit.models.linear import LeastSquares
from dwellfit.models.mllib import MllibRegressor
from dwellfit.models.nearest_neighbors import NearestNeighbors
from dwellfit.models.selection import (
    GridSearch,
    compare_learners,
    fit_named,
    holdout_metrics,
    build_leaderboard,
    predict_out_of_fold,
    build_parameter_grid,
    compute_validation_curve,
    drop_fold_details,
)
from dwellfit.models.training import TrainingSet
from dwellfit.operators.diagnostics import errors_by_missing_pattern
from dwellfit.plans import lineup
from dwellfit.runtime import resolve_output_folder
from dwellfit.sources import model_store
from dwellfit.sources.tables import read_appraisals, read_listings, write_table

CURVE_DEPTHS = range(1, 11)

_RANKING_COLUMNS = ("mean_rmse", "std_rmse", "rank", "chosen")


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear model's out-of-fold prediction for each labelled listing."""
    return predict_out_of_fold(
        [LeastSquares()], _load_cv_folds(spark, data_dir)
    ).select("listing_id", "fold", "price", "prediction")


def error_by_missing_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the linear model's out-of-fold error per missing-value pattern to show the impact of imputation."""
    training = _load_cv_folds(spark, data_dir)
    return errors_by_missing_pattern(
        training.data.with_rows(predict_out_of_fold([LeastSquares()], training))
    )


def cross_validate_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the linear model's error and its variability with 5-fold cross-validation."""
    return compare_learners(
        {"ols": LeastSquares()}, _load_cv_folds(spark, data_dir)
    ).drop("model_name", "rank")


def compare_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank five linear regressors on the same folds. Regularization is tuned within each fold's training rows."""
    return drop_fold_details(
        compare_learners(lineup.LINEAR_MODELS, _load_cv_folds(spark, data_dir))
    )


def compare_tree_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank a random forest and three boosted ensembles on the same folds."""
    return compare_learners(lineup.TREE_ENSEMBLES, _load_cv_folds(spark, data_dir))


def cv_results_ridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fold scores, their mean and standard deviation, and the rank for seven ridge alpha values."""
    results_df = GridSearch.run(
        lineup.RIDGE_GRID, _load_cv_folds(spark, data_dir)
    ).results()
    return results_df.selectExpr("DOUBLE(parameters.alpha) AS alpha", "*").drop(
        "candidate", "parameters", "chosen"
    )


def grid_search_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the number of neighbours with 5-fold cross-validation."""
    results_df = GridSearch.run(
        lineup.NEIGHBOR_GRID, _load_cv_folds(spark, data_dir)
    ).results()
    return results_df.selectExpr("INT(parameters.k) AS k", *_RANKING_COLUMNS)


def grid_search_svr(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune support vector regression with 5-fold cross-validation, and save the best model refitted on all rows."""
    search = GridSearch.run(lineup.SUPPORT_VECTOR_GRID, _load_cv_folds(spark, data_dir))
    model_store.save(
        spark,
        search.refit(),
        f"{resolve_output_folder(spark, 'grid_search_svr', output_dir)}/model",
    )
    param_exprs = (
        "DOUBLE(parameters.epsilon) AS epsilon",
        "parameters.gamma",
        "parameters.kernel",
    )
    return search.results().selectExpr("candidate", *param_exprs, *_RANKING_COLUMNS)


def tune_and_refit_tree(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune tree depth and leaf size, save the scores and the refitted best model, and predict appraisal prices."""
    folder = resolve_output_folder(spark, "tune_and_refit_tree", output_dir)
    search = GridSearch.run(lineup.TREE_GRID, _load_cv_folds(spark, data_dir))
    model = search.refit()
    write_table(search.results(), f"{folder}/candidates")
    model_store.save(spark, model, f"{folder}/model")
    best_result = {
        **search.winner.settings,
        "cv_rmse": search.scores[search.chosen].mean_rmse,
    }
    predictions_df = model.predict(read_appraisals(spark, data_dir)).select(
        "appraisal_id", "prediction"
    )
    return predictions_df.withColumns(
        {name: lit(value) for name, value in best_result.items()}
    )


def grid_search_boosting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune the boosting learning rate, depth and tree count with 5-fold CV; test and save the refitted best model."""
    search = GridSearch.run_with_refits(
        lineup.BOOSTING_GRID, _load_cv_folds(spark, data_dir)
    )
    model_store.save(
        spark,
        search.refit(),
        f"{resolve_output_folder(spark, 'grid_search_boosting', output_dir)}/model",
    )
    (test_metrics,) = holdout_metrics(
        [search.refit()], read_appraisals(spark, data_dir)
    )
    results_df = search.results()
    param_cols = to_aliased_columns(
        learning_rate="DOUBLE(parameters.learning_rate)",
        max_depth="INT(parameters.max_depth)",
        n_trees="INT(parameters.trees)",
    )
    test_rmse = when(col("chosen"), lit(test_metrics.rmse).cast("double")).alias(
        "test_rmse"
    )
    return results_df.select(
        "candidate",
        *param_cols,
        *results_df.drop("candidate", "parameters").columns,
        test_rmse,
    )


def tune_random_forest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Tune forest depth and tree count with 5-fold CV, report training and test metrics, and save the best model."""
    search = GridSearch.run_with_refits(
        lineup.FOREST_GRID, _load_cv_folds(spark, data_dir)
    )
    results_df = _save_search_results(
        search, data_dir, resolve_output_folder(spark, "tune_random_forest", output_dir)
    )
    ranked_ids = sorted(
        range(1, len(search.scores) + 1),
        key=lambda candidate: search.scores[candidate - 1].mean_rmse,
    )
    ranked_df = results_df.withColumn(
        "rank", array_position(lit(ranked_ids), col("candidate")).cast("int")
    )
    param_cols = to_aliased_columns(
        max_depth="INT(parameters.max_depth)", n_trees="INT(parameters.trees)"
    )
    return ranked_df.select(
        *param_cols, *_RANKING_COLUMNS, "train_rmse", "test_rmse", "train_r2", "test_r2"
    )


def tune_supplied_regressor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    regressor: Estimator | Learner | None = None,
    grid: Mapping[str, Sequence] | None = None,
) -> DataFrame:
    """Tune any regressor on the listings with a positive price, test every candidate, and save the best model.

    `regressor` is an MLlib estimator or a dwellfit learner. `grid` maps parameter names to candidate values, and each
    parameter becomes an output column. The default is a log-link Tweedie model tuned over three variance powers.
    """
    if regressor is None:
        regressor = GeneralizedLinearRegression(
            family="tweedie", linkPower=0.0, tol=1e-8, maxIter=200
        )
        grid = grid or {"variancePower": (1.0, 1.5, 2.0)}
    learner, grid = (
        regressor if isinstance(regressor, Learner) else MllibRegressor(regressor)
    ), grid or {}
    training = TrainingSet.folded(read_listings(spark, data_dir).where("price > 0"))
    search = GridSearch.run_with_refits(build_parameter_grid(learner, **grid), training)
    results_df = _save_search_results(
        search,
        data_dir,
        resolve_output_folder(spark, "tune_supplied_regressor", output_dir),
    )
    param_cols = (
        lit(list(values))[col("candidate") - 1].alias(
            re.sub("(?=[A-Z])", "_", name).lower()
        )
        for name, values in zip(grid, zip(*product(*grid.values())))
    )
    return results_df.select(*param_cols, *_RANKING_COLUMNS, "train_rmse", "test_rmse")


def validation_curve_tree_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a decision tree's training and test error at each depth to show underfitting and overfitting."""
    train = read_listings(spark, data_dir)
    test = read_appraisals(spark, data_dir)
    return compute_validation_curve(
        DecisionTree(), "max_depth", CURVE_DEPTHS, train, test
    )


def validation_curve_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training and test error after each boosting iteration."""
    train = read_listings(spark, data_dir)
    test = read_appraisals(spark, data_dir)
    learner = GradientBoosting()
    curve_df = compute_validation_curve(
        learner, "trees", range(learner.trees + 1), train, test
    )
    return curve_df.withColumnRenamed("trees", "n_trees")


def validation_curve_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the k-NN training and test error for increasing k. A training row may be its own neighbour."""
    train = read_listings(spark, data_dir)
    test = read_appraisals(spark, data_dir)
    return compute_validation_curve(
        NearestNeighbors(), "k", lineup.NEIGHBOR_COUNTS, train, test
    )


def holdout_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit every model family on the listings, rank them on the labelled appraisals, and save the best model."""
    models = fit_named(
        lineup.MODEL_FAMILIES, TrainingSet.whole(read_listings(spark, data_dir))
    )
    leaderboard_df, best_model = build_leaderboard(
        models, read_appraisals(spark, data_dir)
    )
    model_store.save(
        spark,
        best_model,
        f"{resolve_output_folder(spark, 'holdout_leaderboard', output_dir)}/model",
    )
    return leaderboard_df


def _load_cv_folds(spark: SparkSession, data_dir: str) -> TrainingSet:
    return TrainingSet.folded(read_listings(spark, data_dir))


def _save_search_results(search: GridSearch, data_dir: str, folder: str) -> DataFrame:
    """Save the best model to `model`, and each candidate's fold, training and test scores to `candidates`."""
    spark = search.training.data.spark
    model_store.save(spark, search.refit(), f"{folder}/model")
    curves_df = search.curves(read_appraisals(spark, data_dir))
    return write_table(
        search.results().join(curves_df, "candidate"), f"{folder}/candidates"
    )
