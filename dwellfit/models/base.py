"""Base classes and shared helpers for learners and fitted models."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from dataclasses import asdict, replace
from functools import partial, reduce
from typing import Self, TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr, lit, struct

from dwellfit.dataset import Dataset
from dwellfit.functions.arrays import Batch, to_float_array, to_list_array, in_blocks
from dwellfit.functions.metrics import residual
from dwellfit.functions.sql import ident, to_aliased_columns, string_array_literal
from dwellfit.models.training import TrainingSet
from dwellfit.runtime import run_concurrently

T = TypeVar("T")


class Model(ABC):
    """A fitted regressor bundled with its preprocessing, so it predicts directly from raw columns."""

    @abstractmethod
    def predict(self, data: Dataset) -> DataFrame:
        """Return the rows of `data` with a `prediction` column added."""

    @classmethod
    def predict_many(cls, models: Sequence[Sequence[Self]], data: Dataset) -> DataFrame:
        """Return each row once per `candidate`, with the `prediction` from `models[candidate][fold]`.

        The input must have a `fold` column. Subclasses override this to score all models in a single scan.
        """
        prediction_dfs = (
            model.predict(data.where(f"fold = {fold}")).selectExpr(
                "*", f"{candidate} AS candidate"
            )
            for candidate, fold_models in enumerate(models)
            for fold, model in enumerate(fold_models)
        )
        return reduce(DataFrame.unionByName, prediction_dfs)

    @classmethod
    def mean_squared_errors(cls, models: Sequence[Self], data: Dataset) -> DataFrame:
        """Return each `candidate`'s MSE on the labelled rows as `mean_square`. Empty if no rows are labelled."""
        error = residual(data.label, "prediction")
        predictions_df = predict_all(models, data.labelled())
        return predictions_df.groupBy("candidate").agg(
            *to_aliased_columns(mean_square=f"avg({error} * {error})")
        )


class RowModel(Model):
    """A model that scores each row independently, so it needs no shuffle and supports streaming DataFrames."""

    @abstractmethod
    def predict_batch(self, batch: Batch) -> np.ndarray:
        """Return predictions for a batch of raw rows. Runs on executors."""

    @classmethod
    def predict_batch_many(
        cls, models: Sequence[Self], batch: Batch
    ) -> list[np.ndarray]:
        """Return each model's predictions for a batch. Runs on executors; overrides may share work across models."""
        return [model.predict_batch(batch) for model in models]

    def shuffled_predictor(
        self, batch: pa.Table
    ) -> Callable[[str, np.ndarray], np.ndarray]:
        """Return a function that scores the batch with one column permuted by row indices. Runs on executors."""

        def predict(column: str, indices: np.ndarray) -> np.ndarray:
            return self.predict_batch(
                batch.drop_columns(column).append_column(
                    column, batch[column].take(indices)
                )
            )

        return predict

    def predict(self, data: Dataset) -> DataFrame:
        @arrow_udf("double")
        def predict(rows: pa.Array) -> pa.Array:
            return pa.array(self.predict_batch(pa.RecordBatch.from_struct_array(rows)))

        return data.rows.withColumn(
            "prediction", predict(struct(*map(ident, data.predictors)))
        )

    @classmethod
    def predict_many(cls, models: Sequence[Sequence[Self]], data: Dataset) -> DataFrame:
        @arrow_udf("array<double>")
        def predict(folds: pa.Array, rows: pa.Array) -> pa.Array:
            batch = pa.RecordBatch.from_struct_array(rows)
            fold_ids = folds.to_numpy()
            predictions = np.empty((len(batch), len(models)))
            for fold in np.unique(fold_ids):
                in_fold = fold_ids == fold
                fold_predictions = cls.predict_batch_many(
                    [fold_models[fold] for fold_models in models], batch.filter(in_fold)
                )
                predictions[in_fold] = np.transpose(fold_predictions)
            return to_list_array(predictions)

        predictions_df = data.rows.withColumn(
            "predictions", predict("fold", struct(*map(ident, data.predictors)))
        )
        return predictions_df.selectExpr(
            "*", "posexplode_outer(predictions) AS (candidate, prediction)"
        ).drop("predictions")

    @classmethod
    def mean_squared_errors(cls, models: Sequence[Self], data: Dataset) -> DataFrame:
        """Compute each candidate's MSE from per-block sums, which avoids emitting a row per prediction."""
        label = data.label

        def sum_squared_errors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in in_blocks(batches, len(models)):
                actual, candidate_ids = to_float_array(block[label]), np.arange(
                    len(models), dtype=np.int32
                )
                sse = [
                    np.square(actual - predicted).sum()
                    for predicted in cls.predict_batch_many(models, block)
                ]
                yield pa.record_batch(
                    {
                        "candidate": candidate_ids,
                        "n": [len(block)] * len(models),
                        "squares": sse,
                    }
                )

        labelled_df = data.labelled().rows.select(*map(ident, data.values))
        partial_sums_df = labelled_df.mapInArrow(
            sum_squared_errors, "candidate int, n bigint, squares double"
        )
        return partial_sums_df.groupBy("candidate").agg(
            *to_aliased_columns(mean_square="sum(squares) / sum(n)")
        )


class Learner(ABC):
    """A regressor's hyperparameters. Subclasses are frozen dataclasses."""

    @property
    def settings(self) -> dict[str, object]:
        return asdict(self)

    def with_settings(self, **settings: object) -> Self:
        """Return a copy with the given settings overridden."""
        return replace(self, **settings)

    def fit(self, data: Dataset) -> Model:
        """Fit the preprocessing and the model on the labelled rows of `data`."""
        return self.fit_many([self], TrainingSet.whole(data))[0][0]

    @property
    def family(self) -> Hashable:
        """Grouping key. Learners in the same family are fitted together and share passes over the data."""
        return self

    @classmethod
    @abstractmethod
    def fit_many(
        cls, learners: Sequence[Self], training: TrainingSet
    ) -> list[list[Model]]:
        """Fit learners of the same family, returning one model per learner and training split."""


def fit_all(learners: Sequence[Learner], training: TrainingSet) -> list[list[Model]]:
    """Fit one model per learner and training split. Different families are fitted concurrently."""
    families = _group_indices_by(learners, lambda learner: learner.family)
    fit_jobs = [
        partial(learners[group[0]].fit_many, [learners[i] for i in group], training)
        for group in families
    ]
    models_by_index = {}
    for group, models in zip(families, run_concurrently(training.data.spark, fit_jobs)):
        models_by_index.update(zip(group, models))
    return [models_by_index[index] for index in range(len(learners))]


def predict_held_out(models: Sequence[Sequence[Model]], data: Dataset) -> DataFrame:
    """Run `Model.predict_many` for candidates that may have different model types."""
    prediction_dfs = []
    for group in _group_indices_by(models, lambda fold_models: type(fold_models[0])):
        group_df = models[group[0]][0].predict_many([models[i] for i in group], data)
        prediction_dfs.append(
            group_df.withColumn(
                "candidate", expr(f"array({', '.join(map(str, group))})[candidate]")
            )
        )
    return reduce(DataFrame.unionByName, prediction_dfs)


def predict_all(models: Sequence[Model], data: Dataset) -> DataFrame:
    """Return each row once per model, with the model's index as `candidate` and its `prediction`."""
    single_fold_data = data.with_rows(data.rows.withColumn("fold", lit(0)))
    return predict_held_out([[model] for model in models], single_fold_data).drop(
        "fold"
    )


def predict_named(models: Mapping[str, Model], data: Dataset) -> DataFrame:
    """Return each row once per named model, with its `model_name` and `prediction`."""
    if not models:
        return data.rows.selectExpr(
            "*", "DOUBLE(NULL) AS prediction", "STRING(NULL) AS model_name"
        ).where("false")
    predictions_df = predict_all(list(models.values()), data)
    return predictions_df.selectExpr(
        "*", f"{string_array_literal(models)}[candidate] AS model_name"
    ).drop("candidate")


def _group_indices_by(
    items: Sequence[T], key: Callable[[T], Hashable]
) -> list[list[int]]:
    groups = defaultdict(list)
    for index, item in enumerate(items):
        groups[key(item)].append(index)
    return list(groups.values())
