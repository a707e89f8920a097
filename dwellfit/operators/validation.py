"""Data quality checks on a training table and its preprocessed features. Failures are reported as rows, not raised."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from dwellfit.dataset import Dataset
from dwellfit.functions.missing import is_finite, is_present
from dwellfit.functions.sql import ident, to_aliased_columns, explode_rows_expr, text
from dwellfit.operators.preparation import EmptyColumnError, Preparation
from dwellfit.runtime import create_small_df

PREPARED_CHECKS = ("linear_no_gaps", "tree_no_gaps", "rows_kept")


def run_checks(data: Dataset, expected_columns: Sequence[str]) -> DataFrame:
    """Run all checks and return one `(check_name, checked, violations, passed)` row per check."""
    results = [
        _check_columns(data, expected_columns),
        _check_label(data),
        _check_prepared_features(data),
    ]
    return reduce(DataFrame.unionByName, results).selectExpr(
        "*", "violations = 0 AS passed"
    )


def _check_columns(data: Dataset, expected_columns: Sequence[str]) -> DataFrame:
    match_count = sum(
        actual == expected
        for actual, expected in zip(data.rows.columns, expected_columns)
    )
    result = (
        "columns_expected",
        len(expected_columns),
        len(expected_columns) - match_count,
    )
    return create_small_df(
        data.spark, [result], "check_name string, checked bigint, violations bigint"
    )


def _check_label(data: Dataset) -> DataFrame:
    present_expr = positive_expr = "false"
    if data.label in data.rows.columns:
        present_expr = is_present(data.rows.schema[data.label])
        positive_expr = f"{present_expr} AND {ident(data.label)} > 0"
    return _count_violations(
        data.rows,
        {
            f"{data.label}_present": present_expr,
            f"{data.label}_positive": positive_expr,
        },
    )


def _check_prepared_features(data: Dataset) -> DataFrame:
    """Preprocess for linear and tree models, then reconcile both outputs with the source by key in one shuffle."""
    try:
        preparation = Preparation.learn(data)
    except EmptyColumnError:
        return _count_violations(data.rows, dict.fromkeys(PREPARED_CHECKS, "false"))

    key_expr = f"{ident(data.key)} AS row_key"
    # Validate each category's code instead of its one-hot indicators, so the cost does not grow with cardinality.
    code_checks = [
        f"{state.code} BETWEEN 0 AND {state.width}" for state in preparation.categorical
    ]
    variant_dfs = [data.rows.selectExpr(key_expr, "'source' AS form", "false AS gaps")]
    for variant, scaled in (("linear", True), ("tree", False)):
        finite_checks = [
            is_finite(f"({state.z_score if scaled else state.filled})")
            for state in preparation.numeric
        ]
        has_missing_expr = f"({' AND '.join([*finite_checks, *code_checks, 'true'])}) IS NOT TRUE AS gaps"
        variant_dfs.append(
            data.rows.selectExpr(key_expr, f"'{variant}' AS form", has_missing_expr)
        )
    conditions = (
        "NOT bool_or(gaps AND form = 'linear')",
        "NOT bool_or(gaps AND form = 'tree')",
        "count_if(form = 'linear') = 1 AND count_if(form = 'tree') = 1",
    )
    aggregations = to_aliased_columns(
        dict(zip(PREPARED_CHECKS, conditions)), copies="count_if(form = 'source')"
    )
    per_key_df = (
        reduce(DataFrame.unionByName, variant_dfs).groupBy("row_key").agg(*aggregations)
    )
    return _count_violations(
        per_key_df, {check: check for check in PREPARED_CHECKS}, weight="copies"
    )


def _count_violations(
    df: DataFrame, conditions: Mapping[str, str], weight: str = "1L"
) -> DataFrame:
    violation_exprs = {
        check: f"coalesce(sum(IF({condition}, 0L, {weight})), 0L)"
        for check, condition in conditions.items()
    }
    totals_df = df.agg(
        *to_aliased_columns(violation_exprs, checked=f"coalesce(sum({weight}), 0L)")
    )
    result_rows = (
        {"check_name": text(check), "checked": "checked", "violations": ident(check)}
        for check in conditions
    )
    return totals_df.selectExpr(explode_rows_expr(result_rows))
