"""Save and load fitted state on any file system that Spark can write to.

The state is serialized as one JSON document. Referenced tables and MLlib models are saved alongside
it under unique names, so the previous model stays active until a new version of the document is
committed. Loading instantiates only allowlisted classes and never executes stored code.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import fields, is_dataclass
from typing import Any

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from dwellfit.dataset import Dataset
from dwellfit.models.incremental import RunningRegression
from dwellfit.models.linear import LinearModel
from dwellfit.models.mllib import MllibModel
from dwellfit.models.nearest_neighbors import NeighborModel
from dwellfit.models.support_vectors import GaussianBasis, KernelModel
from dwellfit.models.trees import Tree, TreeEnsemble
from dwellfit.operators.levels import CategorySummary, PreparationTable
from dwellfit.operators.neighbors import NeighborSearch
from dwellfit.operators.preparation import (
    CategoryState,
    Feature,
    NumericState,
    Preparation,
)
from dwellfit.runtime import create_small_df
from dwellfit.sources.paths import (
    get_latest_version_path,
    glob_paths,
    get_next_version_path,
)
from dwellfit.sources.tables import write_new_table

# Glob for the last file that `save` writes, relative to the model path.
SAVED_MARKER = "state/[0-9]*/_SUCCESS"

_SERIALIZABLE_CLASSES = {
    cls.__name__: cls
    for cls in (
        CategoryState,
        CategorySummary,
        Dataset,
        Feature,
        GaussianBasis,
        KernelModel,
        LinearModel,
        MllibModel,
        NeighborModel,
        NeighborSearch,
        NumericState,
        Preparation,
        PreparationTable,
        RunningRegression,
        Tree,
        TreeEnsemble,
    )
}


def save(spark: SparkSession, fitted: Any, path: str) -> None:
    """Save a fitted preprocessor or model as the latest version at `path`."""

    def encode(value: Any) -> dict:
        if isinstance(value, np.ndarray):
            return {
                "type": "array",
                "dtype": value.dtype.name,
                "values": value.tolist(),
            }
        if isinstance(value, DataFrame):
            name = f"rows-{uuid.uuid4().hex}"
            write_new_table(value, f"{path}/{name}")
            return {"type": "table", "name": name}
        if isinstance(value, PipelineModel):
            name = f"mllib-{uuid.uuid4().hex}"
            value.save(f"{path}/{name}")
            return {"type": "mllib", "name": name}
        if is_dataclass(value) and type(value).__name__ in _SERIALIZABLE_CLASSES:
            return {
                "type": type(value).__name__,
                **{field.name: getattr(value, field.name) for field in fields(value)},
            }
        raise TypeError(f"cannot store a {type(value).__name__}")

    state_df = create_small_df(
        spark, [(json.dumps(fitted, default=encode),)], "value string"
    )
    state_df.coalesce(1).write.text(get_next_version_path(spark, f"{path}/state"))


def load(spark: SparkSession, path: str) -> Any:
    """Load the latest version saved at `path`."""

    def decode(obj: dict) -> Any:
        type_name = obj.pop("type")
        if type_name == "array":
            return np.array(obj["values"], obj["dtype"])
        if type_name == "table":
            return spark.read.parquet(f"{path}/{obj['name']}")
        if type_name == "mllib":
            return PipelineModel.load(f"{path}/{obj['name']}")
        return _SERIALIZABLE_CLASSES[type_name](
            **{name: tuple(v) if isinstance(v, list) else v for name, v in obj.items()}
        )

    return json.loads(
        spark.read.text(get_latest_version_path(spark, f"{path}/state")).first().value,
        object_hook=decode,
    )


def load_or_fit(spark: SparkSession, path: str, fit: Callable[[], Any]) -> Any:
    """Load the state saved at `path` if it exists; otherwise call `fit`, then save and return the result."""
    if glob_paths(spark, path, SAVED_MARKER):
        return load(spark, path)
    fitted = fit()
    save(spark, fitted, path)
    return fitted
