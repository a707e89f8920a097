"""Exact-size random sampling.

Each row gets a seeded hash of its key. Sampling k rows means finding the k-th smallest hash and
comparing each row against that threshold, so the rows are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from fractions import Fraction

from pyspark.sql import DataFrame

from dwellfit.dataset import Dataset
from dwellfit.functions.draws import DEFAULT_SEED, random_hash_expr
from dwellfit.functions.sql import ident, to_aliased_columns, explode_rows_expr
from dwellfit.operators.histograms import compute_order_statistics

TEST_FRACTION = Fraction(1, 5)


def build_exact_sample_conditions(
    data: Dataset,
    fractions: Mapping[str, Fraction],
    round_fn: Callable[[Fraction], int],
    seed: int,
) -> dict[str, str]:
    """For each named fraction, build a SQL condition that matches exactly that fraction of the rows.

    The samples are independent, and all thresholds are computed in the same passes over the data.
    """
    hash_exprs = [random_hash_expr(data.key, name, seed) for name in fractions]

    def compute_sample_sizes(num_rows: int) -> list[int]:
        return [round_fn(num_rows * fraction) for fraction in fractions.values()]

    if not all(0 <= fraction <= 1 for fraction in fractions.values()):
        raise ValueError("a share of the rows must lie between 0 and 1")
    hashes = data.rows.selectExpr(
        explode_rows_expr(
            {"series": str(i), "value": expr} for i, expr in enumerate(hash_exprs)
        )
    )
    order_stats = compute_order_statistics(
        hashes,
        lambda num_rows: [size - 1 for size in compute_sample_sizes(num_rows) if size],
    )
    conditions = dict.fromkeys(fractions, "false")
    for series, (name, size) in enumerate(
        zip(fractions, compute_sample_sizes(order_stats[0].total if order_stats else 0))
    ):
        if size:
            conditions[name] = (
                f"({hash_exprs[series]} <= {order_stats[series].values_at([size - 1])[0]}L)"
            )
    return conditions


def mark_test_rows(
    data: Dataset, fraction: Fraction = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> Dataset:
    """Add an `is_test` flag that is true for a random `fraction` of the rows, rounded up."""
    conditions = build_exact_sample_conditions(
        data, {"is_test": fraction}, math.ceil, seed
    )
    return data.with_rows(data.rows.select("*", *to_aliased_columns(conditions)))


def split_train_test(data: Dataset) -> dict[str, DataFrame]:
    """Split on the `is_test` flag into train and test DataFrames, dropping the flag."""
    return {
        "train": data.rows.where("NOT is_test").drop("is_test"),
        "test": data.rows.where("is_test").drop("is_test"),
    }


def blank_cells(
    data: Dataset, fractions: Mapping[str, Fraction], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Set a random fraction (rounded down) of each named column to null, and flag those rows in `<column>_blanked`."""
    conditions = build_exact_sample_conditions(data, fractions, math.floor, seed)
    passthrough_exprs = {name: ident(name) for name in data.rows.columns}
    masked_exprs = {
        name: f"IF({condition}, NULL, {ident(name)})"
        for name, condition in conditions.items()
    }
    flag_exprs = {
        f"{name}_blanked": condition for name, condition in conditions.items()
    }
    return data.rows.select(
        *to_aliased_columns(passthrough_exprs | masked_exprs | flag_exprs)
    )
