"""Missing-value expressions. Nulls and numeric NaN or infinity count as missing; empty strings do not."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, FloatType, StructField

from dwellfit.functions.sql import ident


def is_finite(expr: str) -> str:
    """Return a predicate for finite numbers. Spark orders NaN above infinity, so one comparison rejects both."""
    return f"abs(DOUBLE({expr})) < DOUBLE('Infinity')"


def finite_double(column: str) -> str:
    """Return SQL that casts a numeric column to double, replacing missing values with null."""
    return f"IF({is_finite(ident(column))}, DOUBLE({ident(column)}), NULL)"


def is_present(field: StructField) -> str:
    """Return a predicate that is true for non-missing values and false otherwise, never null."""
    column = ident(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"({column} IS NOT NULL AND {is_finite(column)})"
    return f"({column} IS NOT NULL)"


def null_if_missing(field: StructField) -> str:
    """Return SQL that replaces missing values with null, preserving the column's type."""
    return f"IF({is_present(field)}, {ident(field.name)}, NULL)"
