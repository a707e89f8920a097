"""Row numbering in key order and contiguous fold assignment, without a global window over the table."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from dwellfit.dataset import Dataset
from dwellfit.functions.sql import ident, to_aliased_columns
from dwellfit.operators.histograms import compute_column_order_statistics
from dwellfit.runtime import materialize, partition_count, create_small_df, task_slots

DEFAULT_FOLDS = 5
RANGES_PER_TASK = 4
MAX_RANGES = 200_000


@dataclass(frozen=True)
class Folds:
    """Contiguous folds of a table in key order, defined by the first key of each fold."""

    first_keys: tuple[int, ...]

    @classmethod
    def of(cls, data: Dataset, count: int = DEFAULT_FOLDS) -> Folds:
        """Find the first key of each fold without sorting or shuffling the rows."""
        key_stats = compute_column_order_statistics(
            data.rows,
            ident(data.key),
            lambda num_rows: compute_fold_starts(num_rows, count),
        )
        starts = compute_fold_starts(key_stats.total if key_stats else 0, count)
        return cls(tuple(key_stats.values_at(starts)))

    def __len__(self) -> int:
        return len(self.first_keys)

    def assign(self, data: Dataset) -> Dataset:
        """Add a zero-based `fold` column."""
        return data.with_rows(
            data.rows.withColumn(
                "fold", expr(_fold_index_expr(ident(data.key), self.first_keys))
            )
        )


def compute_fold_starts(rows: int, num_folds: int) -> list[int]:
    """Return the start position of each fold. The first `rows % num_folds` folds get one extra row."""
    if num_folds < 2 or rows < num_folds:
        raise ValueError(f"cannot cut {rows} rows into {num_folds} folds")
    fold_size, remainder = divmod(rows, num_folds)
    return [fold * fold_size + min(fold, remainder) for fold in range(num_folds)]


def add_row_numbers(rows: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Add a zero-based `row_no` in key order, and return the result along with the row count.

    Rows are ranked within key ranges of roughly equal size, then offset by the row count of the
    preceding ranges. The range boundaries are literals in the plan, so task retries are deterministic.
    """
    # Import lazily: every estimator's tasks load this module, and MLlib pulls in pandas, which slows each of them down.
    from pyspark.ml.feature import Bucketizer

    spark = rows.sparkSession
    num_ranges = min(
        RANGES_PER_TASK * max(task_slots(spark), partition_count(rows)), MAX_RANGES
    )
    with_double_key = rows.selectExpr("*", f"DOUBLE({ident(key)}) AS key_place")
    boundaries = with_double_key.approxQuantile(
        "key_place", [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
    bucketed = Bucketizer(
        splits=splits, inputCol="key_place", outputCol="key_range"
    ).transform(with_double_key)

    range_sizes = dict(sorted(bucketed.groupBy("key_range").count().collect()))
    offsets = create_small_df(
        spark,
        zip(range_sizes, accumulate(range_sizes.values(), initial=0)),
        "key_range double, before bigint",
    )
    row_no_expr = f"before + row_number() OVER (PARTITION BY key_range ORDER BY {ident(key)}) - 1 AS row_no"
    numbered = bucketed.join(broadcast(offsets), "key_range").selectExpr(
        *map(ident, rows.columns), row_no_expr
    )
    return numbered, sum(range_sizes.values())


def number_sorted(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Sort by `group` and `order`, then apply `add_group_row_numbers`.

    The two columns can have any type but must form a unique key. Assumes a small number of groups.
    """
    sorted_df = rows.sort(ident(group), ident(order)).selectExpr(
        "*", "spark_partition_id() AS sorted_part"
    )
    return add_group_row_numbers(sorted_df, group, "sorted_part").drop("sorted_part")


def add_group_row_numbers(rows: DataFrame, group: str, run_col: str) -> DataFrame:
    """Add zero-based row numbers: `row_no` across all rows and `group_row_no` within each group.

    Each group must consist of runs that are contiguous within a partition and ordered by `run_col`. Each task numbers
    its rows locally, so the cumulative sums process only one count per run.
    """
    with_ids = materialize(
        rows.selectExpr("*", "monotonically_increasing_id() AS serial")
    )
    run_keys = [group, run_col]
    run_stats = with_ids.groupBy(*map(ident, run_keys)).agg(
        *to_aliased_columns(size="count(*)", first="min(serial)")
    )
    offset_cols = to_aliased_columns(
        overall=f"sum(size) OVER (ORDER BY {ident(group)}, {ident(run_col)}) - size - first",
        in_group=f"sum(size) OVER (PARTITION BY {ident(group)} ORDER BY {ident(run_col)}) - size - first",
    )
    row_number_cols = to_aliased_columns(
        row_no="serial + overall", group_row_no="serial + in_group"
    )
    return with_ids.join(
        run_stats.select(*map(ident, run_keys), *offset_cols), run_keys
    ).select(*map(ident, rows.columns), *row_number_cols)


def assign_folds(
    rows: DataFrame, key: str, num_folds: int = DEFAULT_FOLDS
) -> DataFrame:
    """Add `row_no` and `fold`. If there are fewer rows than folds, the trailing folds are empty."""
    numbered, num_rows = add_row_numbers(rows, key)
    return numbered.selectExpr(
        "*",
        f"{_fold_index_expr('row_no', compute_fold_starts(max(num_rows, num_folds), num_folds))} AS fold",
    )


def get_rows_at_positions(
    rows: DataFrame, key: str, positions_fn: Callable[[int], Sequence[int]]
) -> DataFrame:
    """Return the rows at the positions that `positions_fn` computes from the row count, with their `row_no`.

    Only the key column is read to find the keys; the rows are then fetched with a filter that is
    pushed down to the scan. Out-of-range positions are ignored.
    """

    def get_valid_positions(num_rows: int) -> list[int]:
        return sorted(
            {
                position
                for position in positions_fn(num_rows)
                if 0 <= position < num_rows
            }
        )

    key_stats = compute_column_order_statistics(rows, ident(key), get_valid_positions)
    positions = get_valid_positions(key_stats.total) if key_stats else []
    if not positions:
        return rows.selectExpr("BIGINT(NULL) AS row_no", "*").where("false")
    key_values = key_stats.values_at(positions)
    map_entries = ", ".join(
        f"{value}L, {position}L" for value, position in zip(key_values, positions)
    )
    return rows.where(col(ident(key)).isin(key_values)).selectExpr(
        f"map({map_entries})[{ident(key)}] AS row_no", "*"
    )


def _fold_index_expr(value_expr: str, starts: Sequence[int]) -> str:
    return " + ".join(f"INT({value_expr} >= {start}L)" for start in starts[1:])
