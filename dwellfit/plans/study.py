"""End-to-end jobs that run from raw CSV lines to model evaluation results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from dwellfit.dataset import Dataset
from dwellfit.explain.coefficients import build_coefficient_table
from dwellfit.explain.impurity import compute_mean_impurity_importance
from dwellfit.explain.permutation import compute_permutation_importance
from dwellfit.explain.reports import build_shap_reports
from dwellfit.models.base import Learner, Model, RowModel, fit_all
from dwellfit.models.linear import LeastSquares, LinearModel
from dwellfit.models.selection import (
    FoldScores,
    GridSearch,
    build_comparison_table,
    holdout_metrics,
    score_folds,
)
from dwellfit.models.training import TrainingSet
from dwellfit.models.trees import TreeEnsemble
from dwellfit.operators.diagnostics import ErrorAnalysis
from dwellfit.operators.profiling import count_missing_values
from dwellfit.operators.sampling import mark_test_rows, split_train_test
from dwellfit.operators.validation import run_checks
from dwellfit.plans.explanations import DEPENDENCE_FEATURES
from dwellfit.plans.lineup import MODEL_FAMILIES, TREE_GRID
from dwellfit.runtime import run_concurrently, resolve_output_folder, create_small_df
from dwellfit.sources import model_store
from dwellfit.sources.csv_lines import audit_lines, load_lines
from dwellfit.sources.tables import (
    DWELLING_SCHEMA,
    to_dwelling_dataset,
    read_table,
    write_table,
    write_tables,
)

TUNED = "tuned"


def train_evaluate_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the CSV lines, split the labelled rows 80/20, fit least squares, and evaluate it on both splits."""
    folder = resolve_output_folder(spark, "train_evaluate_from_csv", output_dir)
    dataset = to_dwelling_dataset(
        load_lines(
            read_table(spark, data_dir, "listing_lines"), DWELLING_SCHEMA, folder
        ),
        "line_id",
    )
    split = mark_test_rows(dataset.labelled())
    predictions_df = LeastSquares().fit(split.where("NOT is_test")).predict(split)
    split_metrics_df = broadcast(
        ErrorAnalysis(predictions_df, split.label, by=("is_test",)).metrics()
    )
    joined_df = predictions_df.join(split_metrics_df, "is_test")
    return joined_df.select(
        split.key, split.label, "is_test", "prediction", "mae", "rmse", "r2"
    )


def full_study(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load, validate and split the CSV lines; compare, tune and explain all model families; save the results."""
    lines_df = read_table(spark, data_dir, "listing_lines")
    return run_study(
        lines_df,
        MODEL_FAMILIES,
        TREE_GRID,
        resolve_output_folder(spark, "full_study", output_dir),
    )


def run_study(
    lines_df: DataFrame,
    learners: Mapping[str, Learner],
    grid: Sequence[Learner],
    folder: str,
) -> DataFrame:
    """Evaluate the given learners and the best grid candidate on the CSV data, and return the leaderboard.

    Models are ranked by cross-validation on the training set. The test set is not used for model
    selection, so the test error of the selected model is an unbiased estimate.
    """
    train, test = _load_and_split(lines_df, f"{folder}/data")
    training = TrainingSet.folded(train)
    fitted_models = fit_all([*learners.values(), *grid], training)
    all_scores = score_folds(
        [learner_models[:-1] for learner_models in fitted_models], training.data
    )
    search = GridSearch(training, grid, all_scores[len(learners) :])

    index_by_name = {name: index for index, name in enumerate(learners)} | {
        TUNED: len(learners) + search.chosen
    }
    ranked_names = sorted(
        index_by_name,
        key=lambda name: (all_scores[index_by_name[name]].mean_rmse, name),
    )
    scores = {name: all_scores[index_by_name[name]] for name in ranked_names}
    models = {name: fitted_models[index_by_name[name]][-1] for name in ranked_names}

    model_store.save(test.spark, models[ranked_names[0]], f"{folder}/model")
    report_builders = (
        partial(_build_leaderboard, scores, models, test),
        partial(_build_error_tables, models[ranked_names[0]], test, folder),
        partial(_build_explanations, models, test),
    )
    leaderboard_df, error_tables, explanations = run_concurrently(
        test.spark, report_builders
    )
    cv_tables = {
        "cross_validation": build_comparison_table(test.spark, scores),
        "tuning": search.results(),
    }
    return write_tables(
        {"leaderboard": leaderboard_df, **cv_tables, **error_tables, **explanations},
        folder,
    )["leaderboard"]


def _load_and_split(lines_df: DataFrame, folder: str) -> tuple[Dataset, Dataset]:
    dataset = to_dwelling_dataset(
        load_lines(lines_df, DWELLING_SCHEMA, folder).drop("file_name"), "line_id"
    )
    tables = {
        "audit": audit_lines(lines_df, DWELLING_SCHEMA),
        "checks": run_checks(dataset, [dataset.key, *DWELLING_SCHEMA.names]),
        "missing": count_missing_values(dataset),
        **split_train_test(mark_test_rows(dataset.labelled())),
    }
    saved_tables = write_tables(tables, folder)
    return dataset.with_rows(saved_tables["train"]), dataset.with_rows(
        saved_tables["test"]
    )


def _build_leaderboard(
    scores: Mapping[str, FoldScores], ranked: Mapping[str, Model], test: Dataset
) -> DataFrame:
    test_metrics = holdout_metrics(list(ranked.values()), test)
    return create_small_df(
        test.spark,
        (
            (name, scores[name].mean_rmse, *test_metrics[i], i + 1, i == 0)
            for i, name in enumerate(ranked)
        ),
        "model_name string, cv_rmse double, n_test bigint, test_mae double, test_rmse double, test_r2 double, "
        "rank int, chosen boolean",
    )


def _build_error_tables(
    model: Model, test: Dataset, folder: str
) -> dict[str, DataFrame]:
    residuals_df = ErrorAnalysis(
        model.predict(test).select(test.key, test.label, "prediction"), test.label
    ).per_row()
    analysis = ErrorAnalysis(
        write_table(residuals_df, f"{folder}/errors/residuals"), test.label
    )
    return {
        "errors/overview": analysis.overview(),
        "errors/histogram": analysis.histogram(),
        "errors/against_fitted": analysis.against_fitted(),
        "errors/grid": analysis.grid(),
    }


def _build_explanations(
    ranked: Mapping[str, Model], test: Dataset
) -> dict[str, DataFrame]:
    """Build each type of explanation for the highest-ranked model that supports it."""

    def select_best(model_type: type[Model]) -> dict[str, Model]:
        return dict(
            [
                (name, model)
                for name, model in ranked.items()
                if isinstance(model, model_type)
            ][:1]
        )

    tables = {}
    if best_row_model := select_best(RowModel):
        tables["permutation"] = compute_permutation_importance(best_row_model, test)
    if best_linear := select_best(LinearModel):
        tables["coefficients"] = build_coefficient_table(
            test.spark, *best_linear.values()
        )
    if best_ensemble := select_best(TreeEnsemble):
        tables["impurity"] = compute_mean_impurity_importance(
            test.spark, *best_ensemble.values()
        )
        tables |= build_shap_reports(best_ensemble, test, DEPENDENCE_FEATURES)
    return {f"explanations/{name}": df for name, df in tables.items()}
