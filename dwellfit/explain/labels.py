"""SQL expressions that map model and feature indices back to names, applied after the expensive computation."""

from __future__ import annotations

from collections.abc import Mapping

from dwellfit.functions.sql import string_array_literal
from dwellfit.models.trees import TreeEnsemble

NamedModels = Mapping[str, TreeEnsemble]


def model_name(models: Mapping[str, object]) -> str:
    """Build a SQL expression that looks up `model_name` from a row's `model_no`."""
    return f"{string_array_literal(models)}[model_no] AS model_name"


def feature_name_expr(models: NamedModels, position_expr: str) -> str:
    """Build a SQL expression that looks up a feature name by position in the row's model. A null position gives null."""
    name_arrays = ", ".join(
        string_array_literal(feature.name for feature in model.features)
        for model in models.values()
    )
    return (
        f"CAST(array({name_arrays}) AS ARRAY<ARRAY<STRING>>)[model_no][{position_expr}]"
    )


def quantize_for_ranking(value_expr: str) -> str:
    """Build a SQL expression for a value in whole thousandths, so floating-point noise cannot break ranking ties."""
    return f"(rint({value_expr} * 1000) + 0D)"
