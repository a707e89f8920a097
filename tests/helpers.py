"""Test helpers for running jobs on a directory of tables and comparing their results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dwellfit.dataset import Dataset
from dwellfit.runtime import create_small_df
from dwellfit.sources.tables import SCHEMAS


@dataclass(frozen=True)
class Tables:
    """A directory of Parquet tables."""

    spark: SparkSession
    folder: Path

    @classmethod
    def of(cls, spark: SparkSession, folder: Path, **rows: list[dict]) -> Tables:
        tables = cls(spark, folder)
        for name, records in rows.items():
            tables.append(name, records)
        return tables

    @property
    def path(self) -> str:
        return str(self.folder)

    def append(self, name: str, records: list[dict]) -> None:
        """Append records to a table as a new part file."""
        table_dir = self.folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
        )

    def records(self, name: str) -> list[dict]:
        return pq.read_table(self.folder / f"{name}.parquet").to_pylist()

    def frame(self, name: str) -> pd.DataFrame:
        """Read a table into pandas, sorted by its first column."""
        pdf = pd.read_parquet(self.folder / f"{name}.parquet")
        return pdf.sort_values(pdf.columns[0], ignore_index=True)

    def priced(self, name: str = "listings") -> pd.DataFrame:
        return self.frame(name).dropna(subset="price", ignore_index=True)

    def run(
        self,
        job: Callable[..., DataFrame],
        *sort_columns: str,
        output: Path | None = None,
    ) -> pd.DataFrame:
        """Run a job and collect its result into pandas, sorted by the given columns."""
        result = job(self.spark, self.path, *([str(output)] if output else []))
        return fetch(result, *sort_columns)

    def sql(self, query: str) -> pa.Table:
        with duckdb.connect() as connection:
            for table_path in self.folder.glob("*.parquet"):
                if table_path.stem in SCHEMAS:
                    connection.register(table_path.stem, pq.read_table(table_path))
            return pa.table(connection.sql(query))


def fetch(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)


def make_dataset(spark: SparkSession, schema: str, rows) -> Dataset:
    """Build a dataset from rows of features followed by the label `y`, keyed by row index."""
    return Dataset.of(
        create_small_df(
            spark, ((i, *row) for i, row in enumerate(rows)), f"id bigint, {schema}"
        ),
        "id",
        "y",
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order. Floats use a tolerance, and NaN is distinct from null."""
    assert actual.column_names == expected.column_names
    assert len(actual) == len(expected)
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        field.name
        for field in actual.schema
        if field.name not in float_columns and not pa.types.is_list(field.type)
    ]

    def sort_key(row: dict) -> list:
        return [(row[name] is None, row[name]) for name in exact_columns] + [
            f"{row[name] or 0:.5e}" for name in float_columns
        ]

    for actual_row, expected_row in zip(
        sorted(actual.to_pylist(), key=sort_key),
        sorted(expected.to_pylist(), key=sort_key),
    ):
        assert _is_close(list(actual_row.values()), list(expected_row.values())), (
            actual_row,
            expected_row,
        )


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
