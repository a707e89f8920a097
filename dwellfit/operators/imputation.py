"""Missing-value imputation for tables that only need cleaning rather than full feature preparation."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from dwellfit.dataset import Dataset
from dwellfit.functions.missing import null_if_missing
from dwellfit.functions.sql import to_aliased_columns
from dwellfit.operators.preparation import EmptyColumnError, unpivot_categories

# The relative rank error of an approximate median is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


@dataclass(frozen=True)
class ApproximateMedian:
    """A column's approximate median (always an observed value), with exact counts of present and missing values."""

    column: str
    present: int
    missing: int
    value: float


def approximate_medians(
    data: Dataset, accuracy: int = SKETCH_ACCURACY
) -> list[ApproximateMedian]:
    """Compute the approximate median of every numeric column in a single pass."""
    cleaned_exprs = [
        null_if_missing(data.rows.schema[column]) for column in data.numeric
    ]
    stats_row = data.rows.selectExpr(
        *(
            f"struct(count({c}), count(*) - count({c}), percentile_approx({c}, 0.5, {accuracy}))"
            for c in cleaned_exprs
        )
    ).first()
    medians = [
        ApproximateMedian(column, *stats)
        for column, stats in zip(data.numeric, stats_row)
    ]
    for median in medians:
        if not median.present:
            raise EmptyColumnError(median.column)
    return medians


def most_frequent_levels(data: Dataset) -> dict[str, str]:
    """Return the mode of each categorical column, at any cardinality. Ties go to the first level in code point order."""
    counts_df = (
        unpivot_categories(data)
        .where("level IS NOT NULL")
        .groupBy("column_name", "level")
        .count()
    )
    modes = dict(
        counts_df.groupBy("column_name")
        .agg(*to_aliased_columns(mode="min(struct(-count, level)).level"))
        .collect()
    )
    for column in data.categorical:
        if column not in modes:
            raise EmptyColumnError(column)
    return modes


def fill_missing(df: DataFrame, fill_values: dict[str, float | str]) -> DataFrame:
    """Replace missing values in each given column with its fill value, preserving the column's type."""
    imputed_cols = {}
    for column, value in fill_values.items():
        field = df.schema[column]
        imputed_cols[column] = coalesce(
            expr(null_if_missing(field)), lit(value).cast(field.dataType)
        )
    return df.withColumns(imputed_cols)
