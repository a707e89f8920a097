"""Shared fragments of the DuckDB reference SQL, which tests use to verify job results independently of Spark."""

from __future__ import annotations

from collections.abc import Iterable

COLUMNS = (
    "area",
    "bedrooms",
    "bathrooms",
    "built",
    "city",
    "kind",
    "garage",
    "garden",
    "distance",
    "price",
)
NUMERIC_COLUMNS = ("area", "bedrooms", "bathrooms", "built", "distance")
CATEGORICAL_COLUMNS = ("city", "kind", "garage", "garden")

COLUMN_LIST_SQL = ", ".join(COLUMNS)

FINITE_DECIMALS = "if(isfinite(area), area, NULL) AS area, if(isfinite(distance), distance, NULL) AS distance"

ERROR_METRICS = """
    count(*) AS n, avg(abs(residual)) AS mae, sqrt(avg(residual * residual)) AS rmse,
    CASE WHEN min(price) < max(price) THEN 1 - avg(residual * residual) / var_pop(price)
         WHEN max(abs(residual)) = 0 THEN 1 ELSE 0 END AS r2"""


def format_per_column(
    columns: Iterable[str], template: str, separator: str = ", "
) -> str:
    """Format `template` for each column and join the results; `{c}` is the column name and `{i}` its index."""
    return separator.join(
        template.format(c=column, i=index) for index, column in enumerate(columns)
    )


def union_per_column(columns: Iterable[str], template: str) -> str:
    """Build one query per column from `template` and combine them with UNION ALL."""
    return format_per_column(columns, template, "\nUNION ALL\n")


def unpivot_sql(table: str, passthrough_columns: str) -> str:
    """Build a query with one row per dwelling and column, holding its `level` (if categorical) and a `missing` flag."""
    numeric_select = f"SELECT {passthrough_columns}, '{{c}}' AS column_name, NULL::TEXT AS level, isfinite({{c}}) IS NOT TRUE AS missing"
    categorical_select = f"SELECT {passthrough_columns}, '{{c}}', {{c}}, {{c}} IS NULL"
    queries = (
        union_per_column((*NUMERIC_COLUMNS, "price"), f"{numeric_select} FROM {table}"),
        union_per_column(CATEGORICAL_COLUMNS, f"{categorical_select} FROM {table}"),
    )
    return "\nUNION ALL\n".join(queries)
