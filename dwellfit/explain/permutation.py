"""Permutation importance: the drop in a model's R-squared when one raw column is permuted.

Each repeat randomly reassigns the rows to groups of bounded size and permutes each column within
those groups. This permutes the whole column such that a row is equally likely to receive its value
from any other row, and the repeats are independent. All repeats share a single Spark shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from dwellfit.dataset import Dataset
from dwellfit.explain.labels import model_name
from dwellfit.functions.arrays import to_float_array
from dwellfit.functions.draws import DEFAULT_SEED, random_hash_expr
from dwellfit.functions.metrics import residual
from dwellfit.functions.sql import (
    ident,
    to_aliased_columns,
    double_literal,
    string_array_literal,
)
from dwellfit.models.base import Model, RowModel
from dwellfit.runtime import materialize, task_slots

DEFAULT_REPEATS = 20

# Further digits only reflect summation order and would break ties between unused columns.
DROP_DECIMALS = 12

GROUP_ROWS = 2**15
GROUPS_PER_TASK = 32


def compute_permutation_importance(
    models: Mapping[str, Model],
    data: Dataset,
    repeats: int = DEFAULT_REPEATS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return the baseline R-squared, mean and standard deviation of its drop, and rank per model and predictor."""
    data, label_col = data.labelled(), ident(data.label)
    rows, variance = data.rows.selectExpr(
        "count(*)", f"IF(min({label_col}) < max({label_col}), var_pop({label_col}), 0D)"
    ).first()
    groups = _assign_permutation_groups(data, rows, repeats, seed)
    permutations = _GroupPermutations(data.predictors, data.label, seed)

    models_by_no = dict(enumerate(models.values()))
    row_models = {
        model_no: model
        for model_no, model in models_by_no.items()
        if isinstance(model, RowModel)
    }
    error_dfs = [permutations.errors_in_task(groups, row_models)]
    if spark_model_nos := models_by_no.keys() - row_models.keys():
        copies = data.with_rows(materialize(permutations.copies(groups, data)))
        error_dfs += [
            _compute_permuted_errors(model_no, models_by_no[model_no], copies)
            for model_no in spark_model_nos
        ]

    r2_expr = (
        f"1 - sum(error) / {double_literal(rows * variance)}"
        if variance
        else "DOUBLE(sum(error) = 0)"
    )
    scores_df = (
        reduce(DataFrame.unionByName, error_dfs)
        .groupBy("model_no", "column_no", "repeat")
        .agg(*to_aliased_columns(r2=r2_expr))
    )
    baseline_expr = (
        "first(r2) OVER (PARTITION BY model_no, column_no ORDER BY repeat) AS before"
    )
    drop_expr = f"round(before - r2, {DROP_DECIMALS})"
    agg_cols = to_aliased_columns(
        before="min(before)",
        importance=f"avg({drop_expr})",
        std_importance=f"stddev_pop({drop_expr})",
    )
    with_baseline_df = (
        scores_df.repartition("model_no")
        .selectExpr("*", baseline_expr)
        .where("repeat > 0")
    )
    importance_df = with_baseline_df.groupBy("model_no", "column_no").agg(*agg_cols)
    return importance_df.selectExpr(
        model_name(models),
        f"{string_array_literal(data.predictors)}[column_no] AS column_name",
        "min(before) OVER (PARTITION BY model_no) AS baseline_r2",
        "importance",
        "std_importance",
        "row_number() OVER (PARTITION BY model_no ORDER BY importance DESC, column_no) AS rank",
    )


def _assign_permutation_groups(
    data: Dataset, rows: int, repeats: int, seed: int
) -> GroupedData:
    """Replicate the rows once per repeat and hash each replica into its own set of groups."""
    groups = max(math.ceil(rows / GROUP_ROWS), 1)
    hashed_df = data.rows.selectExpr(
        *map(ident, data.values),
        f"{random_hash_expr(data.key, 'permutation', seed)} AS ticket",
    )
    repeated_df = hashed_df.selectExpr(
        "*", f"explode(sequence(1L, {repeats})) AS repeat"
    )
    assigned_df = repeated_df.selectExpr(
        "*",
        f"INT(repeat * {groups} + pmod(xxhash64(ticket, repeat), {groups})) AS dealt_to",
    )
    num_partitions = max(task_slots(data.spark), repeats * groups // GROUPS_PER_TASK)
    return assigned_df.repartitionById(num_partitions, "dealt_to").groupBy("dealt_to")


@dataclass(frozen=True)
class _GroupPermutations:
    """Permutations of each column within a group. Repeat 0 is the unpermuted baseline."""

    columns: tuple[str, ...]
    label: str
    seed: int

    def errors_in_task(
        self, groups: GroupedData, models: Mapping[int, RowModel]
    ) -> DataFrame:
        """Score permutations in the task that generates them, so tasks only emit sums of squared errors."""

        def score_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            group = pa.Table.from_batches(batches).sort_by("ticket")
            labels = to_float_array(group[self.label])
            permutations = list(self._donors(group))
            for model_no, model in models.items():
                predict = model.shuffled_predictor(group.select(self.columns))
                errors = [
                    (
                        model_no,
                        column_no,
                        repeat,
                        np.square(
                            labels - predict(self.columns[column_no], indices)
                        ).sum(),
                    )
                    for column_no, repeat, indices in permutations
                ]
                yield pa.record_batch(
                    list(zip(*errors)),
                    names=["model_no", "column_no", "repeat", "error"],
                )

        return groups.applyInArrow(
            score_group,
            "model_no bigint, column_no bigint, repeat bigint, error double",
        )

    def copies(self, groups: GroupedData, data: Dataset) -> DataFrame:
        """Return every permuted copy of the rows with new keys, for models that need Spark to predict."""
        value_cols = list(data.values)

        def permute_group(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            group = pa.Table.from_batches(batches).sort_by("ticket")
            for column_no, repeat, indices in self._donors(group):
                id_cols = {
                    "column_no": np.full(len(group), column_no),
                    "repeat": np.full(len(group), repeat),
                }
                permuted_col = {
                    self.columns[column_no]: group[self.columns[column_no]].take(
                        indices
                    )
                }
                yield from pa.table(
                    {name: group[name] for name in value_cols} | permuted_col | id_cols
                ).to_batches()

        schema = data.rows.selectExpr(
            *map(ident, value_cols), "0L AS column_no", "0L AS repeat"
        ).schema.toNullable()
        return groups.applyInArrow(permute_group, schema).selectExpr(
            f"monotonically_increasing_id() AS {ident(data.key)}", "*"
        )

    def _donors(self, group: pa.Table) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield `(column_no, repeat, permutation indices)` inside a task. Groups of repeat 1 also yield repeat 0."""
        rng = np.random.default_rng([self.seed, group["dealt_to"][0].as_py()])
        repeat = group["repeat"][0].as_py()
        for column_no in range(len(self.columns)):
            if repeat == 1:
                yield column_no, 0, np.arange(len(group))
            yield column_no, repeat, rng.permutation(len(group))


def _compute_permuted_errors(model_no: int, model: Model, copies: Dataset) -> DataFrame:
    error_expr = f"pow({residual(copies.label, 'prediction')}, 2) AS error"
    return model.predict(copies).selectExpr(
        f"{model_no}L AS model_no", "column_no", "repeat", error_expr
    )
