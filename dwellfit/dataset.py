"""A DataFrame wrapper that tracks the key, label and predictor columns for regression."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegralType, NumericType, StringType, StructField

from dwellfit.functions.missing import is_present
from dwellfit.functions.sql import ident
from dwellfit.runtime import ship_package, spread


def split_columns_by_type(
    fields: Sequence[StructField],
) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Return the numeric column names and the string column names, each in input order."""
    numeric_cols = tuple(
        field.name for field in fields if isinstance(field.dataType, NumericType)
    )
    return numeric_cols, tuple(
        field.name for field in fields if isinstance(field.dataType, StringType)
    )


@dataclass(frozen=True)
class Dataset:
    """A DataFrame with a unique integer key, numeric and categorical predictors, and a numeric label."""

    rows: DataFrame
    key: str
    label: str
    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, label: str, ignore: Collection[str] = ()
    ) -> Dataset:
        """Create a dataset, inferring numeric and categorical (string) predictors from the schema.

        All processing starts from a dataset, so this also ships the package to the executors.
        """
        ship_package(rows.sparkSession)
        if not isinstance(rows.schema[key].dataType, IntegralType):
            raise TypeError(f"key column {key!r} must hold integers")
        predictor_fields = [
            field for field in rows.schema if field.name not in {key, label, *ignore}
        ]
        return cls(rows, key, label, *split_columns_by_type(predictor_fields))

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    @property
    def predictors(self) -> tuple[str, ...]:
        """The numeric and categorical column names, in schema order."""
        return tuple(
            name
            for name in self.rows.columns
            if name in self.numeric + self.categorical
        )

    @property
    def values(self) -> tuple[str, ...]:
        """The predictor and label column names, in schema order."""
        value_cols = {*self.numeric, *self.categorical, self.label}
        return tuple(name for name in self.rows.columns if name in value_cols)

    def with_rows(self, rows: DataFrame) -> Dataset:
        """Return a copy with the same column roles and a different DataFrame."""
        return replace(self, rows=rows)

    def where(self, condition: str) -> Dataset:
        """Filter rows by a SQL condition."""
        return self.with_rows(self.rows.where(condition))

    def labelled(self) -> Dataset:
        """Drop rows with a missing label. Labels are never imputed."""
        return self.where(is_present(self.rows.schema[self.label]))

    def spread(self) -> Dataset:
        """Repartition as needed so that expensive per-row work uses every core."""
        return self.with_rows(spread(self.rows, ident(self.key)))
