"""Reports that combine several model explanations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dwellfit.dataset import Dataset
from dwellfit.explain.contributions import Contributions
from dwellfit.explain.distribution import summarize_contributions_by_band
from dwellfit.explain.impurity import compute_pooled_impurity_importance
from dwellfit.explain.interactions import InteractionStrengths
from dwellfit.explain.labels import NamedModels, quantize_for_ranking
from dwellfit.functions.sql import ident, to_aliased_columns, string_array_literal
from dwellfit.models.base import predict_named
from dwellfit.operators.diagnostics import ErrorAnalysis
from dwellfit.runtime import run_concurrently, materialize
from dwellfit.sources.tree_tables import models_from_table

DEFAULT_DECISION_PATHS = 20
DEFAULT_WORST_PREDICTIONS = 100


def select_first_rows(data: Dataset, count: int = DEFAULT_DECISION_PATHS) -> Dataset:
    """Return the `count` rows with the lowest keys. The default is small enough for a decision plot."""
    return data.with_rows(data.rows.sort(ident(data.key)).limit(count))


def build_shap_reports(
    models: NamedModels, data: Dataset, dependence_features: Sequence[str]
) -> dict[str, DataFrame]:
    """Build all SHAP reports, keyed by name, from shared attributions.

    `dependence_features` selects the features for the dependence report.
    """
    distributed_data = data.spread()
    attributions = (
        Contributions.of(models, distributed_data),
        InteractionStrengths.of(models, distributed_data),
    )
    contributions, interactions = run_concurrently(
        data.spark, [attribution.materialized for attribution in attributions]
    )
    predictions_df = predict_named(models, data).select(
        "model_name", ident(data.key), ident(data.label), "prediction"
    )
    return {
        "predictions": ErrorAnalysis(predictions_df, data.label).per_row(),
        "contributions": contributions.per_feature(),
        "importance": contributions.importance(),
        "distribution": summarize_contributions_by_band(contributions),
        "waterfall": contributions.waterfall(),
        "force": contributions.force(),
        "dependence": contributions.dependence(
            dependence_features, interactions.partners
        ),
        "decision_paths": Contributions.of(
            models, select_first_rows(data)
        ).decision_paths(),
        "interaction_matrix": interactions.matrix(),
        "top_interactions": interactions.top_pairs(),
    }


def rank_columns_by_importance(trees_df: DataFrame, data: Dataset) -> DataFrame:
    """Rank the raw columns by impurity importance and SHAP importance for each model in a tree table."""
    join_keys = ["model_name", "column_name"]
    feature_impurity_df = compute_pooled_impurity_importance(
        trees_df, data.numeric, data.categorical
    )
    impurity_df = feature_impurity_df.groupBy(*join_keys).agg(
        *to_aliased_columns(impurity_share="sum(importance)")
    )
    shap_df = Contributions.of(
        models_from_table(trees_df, data).models, data
    ).column_importance(data.predictors)
    explode_expr = f"posexplode({string_array_literal(data.predictors)}) AS (column_no, column_name)"
    model_columns_df = (
        trees_df.select("model_name").distinct().selectExpr("*", explode_expr)
    )
    joined_df = (
        model_columns_df.join(impurity_df, join_keys, "left")
        .join(shap_df, join_keys, "left")
        .fillna(0.0)
    )

    def rank_by(score_expr: str) -> str:
        return f"row_number() OVER (PARTITION BY model_name ORDER BY {score_expr} DESC, column_no)"

    rank_cols = to_aliased_columns(
        impurity_rank=rank_by("round(impurity_share, 9)"),
        shap_rank=rank_by(quantize_for_ranking("mean_abs_shap")),
    )
    return joined_df.select(*join_keys, "impurity_share", "mean_abs_shap", *rank_cols)


def find_worst_predictions(
    models: NamedModels, data: Dataset, count: int = DEFAULT_WORST_PREDICTIONS
) -> DataFrame:
    """Return each model's largest absolute errors, with the top contributing feature for each prediction.

    Spark keeps only each task's top rows before the shuffle, and SHAP values are computed only for the selected rows.
    """
    key_col = ident(data.key)
    label_col = ident(data.label)
    predictions_df = predict_named(models, data.labelled().spread()).select(
        "model_name", key_col, label_col, "prediction"
    )
    rank_expr = f"row_number() OVER (PARTITION BY model_name ORDER BY rint(abs(error) * 1e6) DESC, {key_col}) AS rank"
    ranked_df = (
        ErrorAnalysis(predictions_df, data.label).per_row().selectExpr("*", rank_expr)
    )
    top_errors_df = broadcast(materialize(ranked_df.where(f"rank <= {count}")))
    contributions = Contributions.of(
        models, data.with_rows(data.rows.join(top_errors_df, data.key, "left_semi"))
    )
    joined_df = contributions.top_feature().join(
        top_errors_df, ["model_name", data.key]
    )
    return joined_df.select(
        "model_name",
        "rank",
        key_col,
        label_col,
        "prediction",
        "error",
        "top_feature",
        "top_shap",
    )
