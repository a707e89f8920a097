"""Data profiling: missing values, column roles, unseen levels and table diffs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from dwellfit.dataset import Dataset
from dwellfit.functions.missing import is_present, null_if_missing
from dwellfit.functions.sql import ident, to_aliased_columns, explode_rows_expr, text
from dwellfit.operators.preparation import unpivot_categories


def count_missing_values(data: Dataset) -> DataFrame:
    """Count missing values in the label and every predictor in a single aggregation."""
    missing_count_exprs = (
        f"count_if(NOT {is_present(data.rows.schema[column])})"
        for column in data.values
    )
    totals = data.rows.agg(
        *to_aliased_columns(
            n_rows="count(*)", gaps=f"array({', '.join(missing_count_exprs)})"
        )
    )
    row_exprs = (
        {
            "column_name": text(column),
            "n_rows": "n_rows",
            "n_missing": f"gaps[{position}]",
        }
        for position, column in enumerate(data.values)
    )
    counts = totals.selectExpr(explode_rows_expr(row_exprs))
    return counts.selectExpr("*", "try_divide(n_missing, n_rows) AS missing_share")


def describe_roles(data: Dataset) -> DataFrame:
    """Return each column's role, exact distinct count and number of encoded features."""
    columns_by_role = {
        "numeric": data.numeric,
        "category": data.categorical,
        "label": (data.label,),
    }
    distinct_count_exprs = {
        column: f"count(DISTINCT {null_if_missing(data.rows.schema[column])})"
        for column in data.values
    }
    row_exprs = (
        {
            "column_name": text(column),
            "role": text(role),
            "role_no": str(position),
            "n_distinct": ident(column),
        }
        for role, columns in columns_by_role.items()
        for position, column in enumerate(columns)
    )
    feature_count_expr = "CASE role WHEN 'numeric' THEN 1L WHEN 'label' THEN 0L ELSE greatest(n_distinct - 1, 0L) END"
    counts = data.rows.agg(*to_aliased_columns(distinct_count_exprs)).selectExpr(
        explode_rows_expr(row_exprs)
    )
    return counts.selectExpr("*", f"{feature_count_expr} AS n_features")


def find_unseen_levels(train_data: Dataset, new_data: Dataset) -> DataFrame:
    """Return levels of `new_data` absent from `train_data`, with their frequency and the level they are `encoded_as`.

    Both sides are reduced to distinct levels before the join, regardless of cardinality.
    """
    train_levels = unpivot_categories(train_data).distinct()
    baselines = train_levels.groupBy("column_name").agg(
        *to_aliased_columns(encoded_as="min(level)")
    )
    new_level_counts = (
        unpivot_categories(new_data)
        .groupBy("column_name", "level")
        .agg(*to_aliased_columns(n_rows="count(*)"))
    )
    totals = new_level_counts.groupBy("column_name").agg(
        *to_aliased_columns(total="sum(n_rows)")
    )
    return (
        new_level_counts.where("level IS NOT NULL")
        .join(train_levels, ["column_name", "level"], "left_anti")
        .join(totals, "column_name")
        .join(baselines, "column_name", "left")
        .selectExpr(
            "column_name", "level", "n_rows", "n_rows / total AS share", "encoded_as"
        )
    )


def diff_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare two named tables as multisets of rows, treating all kinds of missing value as equal.

    Rows count +1 on the left and -1 on the right, so one aggregation finds differences in both directions.
    Each result row gives the `side` with more occurrences and the difference in count as `surplus`.
    """
    (left_name, left), (right_name, right) = tables.items()
    normalized_cols = to_aliased_columns(
        {field.name: null_if_missing(field) for field in left.schema}
    )
    signed = left.select(*normalized_cols, *to_aliased_columns(sign="1L")).unionByName(
        right.select(*normalized_cols, *to_aliased_columns(sign="-1L"))
    )
    columns = [ident(column) for column in left.columns]
    mismatches = (
        signed.groupBy(*columns)
        .agg(*to_aliased_columns(balance="sum(sign)"))
        .where("balance != 0")
    )
    side_expr = f"IF(balance > 0, {text(left_name)}, {text(right_name)}) AS side"
    return mismatches.selectExpr(*columns, side_expr, "abs(balance) AS surplus")
