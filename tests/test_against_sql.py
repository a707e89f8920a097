"""Compare job results with equivalent reference SQL queries run in DuckDB."""

import pytest

from dwellfit.plans import (
    explanations,
    explanations_sql,
    features,
    features_sql,
    ingest_sql,
    quality,
    quality_sql,
    splits,
    splits_sql,
    tree_models,
    tree_models_sql,
    valuers,
    valuers_sql,
)
from dwellfit.streaming import feed, feed_sql, lines, valuations, valuations_sql
from tests.helpers import assert_same_rows

REFERENCE_SQL_BY_JOB = {
    quality.null_profile: quality_sql.MISSING_COUNTS,
    quality.column_roles: quality_sql.ROLES_AND_WIDTHS,
    quality.table_diff: quality_sql.RELOAD_DIFF,
    quality.unseen_levels: quality_sql.UNSEEN_LEVELS,
    quality.row_lookup: quality_sql.ROWS_AT_POSITIONS,
    splits.feature_label_split: splits_sql.PRICED_LISTINGS,
    splits.kfold_assign: splits_sql.CONTIGUOUS_FOLDS,
    features.impute_median: features_sql.MEDIAN_IMPUTED,
    features.impute_mode: features_sql.MODE_IMPUTED,
    features.standardize: features_sql.Z_SCORES,
    features.one_hot: features_sql.ONE_HOT_INDICATORS,
    features.prepare_linear: features_sql.SCALED_DESIGN_MATRIX,
    features.prepare_tree: features_sql.UNSCALED_DESIGN_MATRIX,
    features.fit_preprocessor: features_sql.PREPARATION_STATE,
    features.named_features: features_sql.NAMED_APPRAISAL_FEATURES,
    valuers.prediction_errors: valuers_sql.SIGNED_ERRORS,
    valuers.regression_metrics: valuers_sql.METRICS_PER_VALUER,
    valuers.metrics_by_city: valuers_sql.METRICS_PER_CITY,
    valuers.residual_summary: valuers_sql.RESIDUAL_SUMMARY,
    valuers.residual_histogram: valuers_sql.RESIDUAL_BINS,
    valuers.residual_vs_fitted: valuers_sql.RESIDUALS_PER_ESTIMATE_BIN,
    valuers.actual_vs_predicted: valuers_sql.PRICE_ESTIMATE_GRID,
    tree_models.score_saved_trees: tree_models_sql.STORED_MODEL_PREDICTIONS,
    tree_models.tree_node_profile: tree_models_sql.PRICES_PER_NODE,
    explanations.impurity_importance: explanations_sql.IMPURITY_IMPORTANCES,
    lines.stream_load_csv: ingest_sql.ACCEPTED_LINES,
    feed.stream_latest_tree_prices: feed_sql.LATEST_TREE_PREDICTIONS,
    feed.stream_input_profile: feed_sql.DAILY_INPUT_PROFILE,
    valuations.stream_daily_metrics: valuations_sql.DAILY_METRICS,
}


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(tables, job):
    assert_same_rows(
        job(tables.spark, tables.path).toArrow(), tables.sql(REFERENCE_SQL_BY_JOB[job])
    )
