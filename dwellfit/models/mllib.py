"""Adapter that lets any MLlib regressor be tuned and compared like the built-in learners."""

from __future__ import annotations

from collections.abc import Hashable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from dwellfit.dataset import Dataset
from dwellfit.functions.sql import ident
from dwellfit.models.base import Learner, Model
from dwellfit.models.training import TrainingSet
from dwellfit.operators.preparation import Preparation
from dwellfit.runtime import run_concurrently


@dataclass(frozen=True)
class MllibModel(Model):
    """A fitted MLlib model together with the preprocessing used to train it."""

    preparation: Preparation
    scaled: bool
    stages: PipelineModel

    def predict(self, data: Dataset) -> DataFrame:
        predictions_df = self.stages.transform(
            _add_features_column(data, self.preparation, self.scaled)
        )
        return predictions_df.select(*map(ident, data.rows.columns), "prediction")


@dataclass(frozen=True)
class MllibRegressor(Learner):
    """Wraps an estimator that reads the default `features` and `label` columns and writes `prediction`."""

    estimator: Estimator
    scaled: bool = True

    @property
    def settings(self) -> dict[str, object]:
        params = {
            param.name: value
            for param, value in self.estimator.extractParamMap().items()
        }
        return {
            "scaled": self.scaled,
            **{name: params[name] for name in params if self.estimator.isSet(name)},
        }

    def with_settings(self, **settings: object) -> MllibRegressor:
        """Return a copy with the given settings. All but `scaled` are estimator params, such as `maxDepth`."""
        scaled = bool(settings.pop("scaled", self.scaled))
        return MllibRegressor(
            self.estimator.copy(
                {self.estimator.getParam(k): v for k, v in settings.items()}
            ),
            scaled,
        )

    @property
    def family(self) -> Hashable:
        return MllibRegressor, self.scaled

    @classmethod
    def fit_many(
        cls, learners: Sequence[MllibRegressor], training: TrainingSet
    ) -> list[list[Model]]:
        """Preprocess and cache one training split at a time, and fit all candidates on it concurrently."""
        scaled = learners[0].scaled
        label_expr = f"DOUBLE({ident(training.data.label)}) AS label"
        models = []
        for split, preparation in enumerate(training.preparations):
            features_df = _sparsify_features(
                _add_features_column(training.part(split), preparation, scaled),
                preparation.width,
            )
            train_df = features_df.selectExpr("features", label_expr).persist()
            try:
                fit_jobs = [
                    partial(learner.estimator.copy().fit, train_df)
                    for learner in learners
                ]
                fitted_models = run_concurrently(training.data.spark, fit_jobs)
            finally:
                train_df.unpersist()
            models.append(
                [
                    MllibModel(preparation, scaled, PipelineModel([model]))
                    for model in fitted_models
                ]
            )
        return list(map(list, zip(*models)))


def _add_features_column(
    data: Dataset, preparation: Preparation, scaled: bool
) -> DataFrame:
    return data.rows.withColumn(
        "features", array_to_vector(expr(preparation.feature_array(scaled)))
    )


def _sparsify_features(df: DataFrame, width: int) -> DataFrame:
    """Convert `features` to sparse vectors where that saves space, so training passes skip the zeros."""
    annotated_df = df.withMetadata("features", {"ml_attr": {"num_attrs": width}})
    assembler = VectorAssembler(inputCols=["features"], handleInvalid="keep")
    return (
        assembler.transform(annotated_df)
        .drop("features")
        .withColumnRenamed(assembler.getOutputCol(), "features")
    )
