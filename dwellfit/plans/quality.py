"""Data quality jobs that validate and profile the training table before model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellfit.operators.ordering import get_rows_at_positions
from dwellfit.operators.profiling import (
    describe_roles,
    diff_tables,
    find_unseen_levels,
    count_missing_values,
)
from dwellfit.operators.validation import run_checks
from dwellfit.sources.tables import (
    DWELLING_SCHEMA,
    read_appraisals,
    read_listings,
    read_listings_with_inferred_schema,
    read_table,
)

PREVIEW_ROWS = 5


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the listings' columns, prices, and preprocessed features for both linear and tree models."""
    return run_checks(
        read_listings_with_inferred_schema(spark, data_dir),
        ["listing_id", *DWELLING_SCHEMA.names],
    )


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each column's role from its data type, and count the features it adds to the design matrix."""
    return describe_roles(read_listings_with_inferred_schema(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's null, NaN and infinite values."""
    return count_missing_values(read_listings(spark, data_dir))


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between two loads of the listings; the result is empty if they match."""
    return diff_tables(
        {
            name: read_table(spark, data_dir, name)
            for name in ("listings", "listings_reload")
        }
    )


def unseen_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List test category levels absent from the training data, which models silently encode as the baseline level."""
    return find_unseen_levels(
        read_listings(spark, data_dir).labelled(), read_appraisals(spark, data_dir)
    )


def row_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the listings in ID order: the first few rows, one row at each decile, and the last row."""

    def get_preview_positions(row_count: int) -> list[int]:
        return [
            *range(PREVIEW_ROWS),
            *(row_count * decile // 10 for decile in range(1, 10)),
            row_count - 1,
        ]

    return get_rows_at_positions(
        read_table(spark, data_dir, "listings"), "listing_id", get_preview_positions
    )
