"""Per-row SHAP values for tree models, and the reports derived from them.

Computing SHAP values needs no shuffle. Each row's values are stored in one array, so per-row
reports are projections and global reports use partial aggregation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dwellfit.dataset import Dataset
from dwellfit.explain.labels import (
    NamedModels,
    quantize_for_ranking,
    feature_name_expr,
    model_name,
)
from dwellfit.explain.leaf_paths import compute_shap_values, compute_base_value
from dwellfit.functions.arrays import to_list_array, in_blocks
from dwellfit.functions.sql import (
    ident,
    to_aliased_columns,
    double_array_literal,
    string_array_literal,
)
from dwellfit.models.trees import build_feature_matrix
from dwellfit.runtime import materialize

_SCHEMA = "model_no int, row_key bigint, base double, prediction double, inputs array<double>, shaps array<double>"


@dataclass(frozen=True)
class Contributions:
    """SHAP results per model and row: `base`, `prediction`, and the per-feature arrays `inputs` and `shaps`."""

    frame: DataFrame
    models: NamedModels
    key: str

    @classmethod
    def of(cls, models: NamedModels, data: Dataset) -> Contributions:
        """Compute SHAP values for every model and row."""
        ensembles, key = list(models.values()), data.key
        row_width = 4 * max((len(model.features) for model in ensembles), default=0)

        def explain_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in in_blocks(batches, row_width):
                for model_no, model in enumerate(ensembles):
                    split_values = model.split_values(block)
                    columns = {
                        "model_no": np.full(len(block), model_no, np.int32),
                        "row_key": block[key].to_numpy().astype(np.int64),
                        "base": np.full(len(block), compute_base_value(model)),
                        "prediction": sum(model.outputs(split_values)),
                        "inputs": to_list_array(
                            build_feature_matrix(
                                block, model.features, [np.nan] * len(model.features)
                            ).T
                        ),
                        "shaps": to_list_array(
                            compute_shap_values(model, split_values, pairs=[])[0].T
                        ),
                    }
                    yield pa.record_batch(columns)

        return cls(
            data.rows.select(*map(ident, (key, *data.predictors))).mapInArrow(
                explain_partition, _SCHEMA
            ),
            models,
            key,
        )

    def materialized(self) -> Contributions:
        """Return a materialized copy that several reports can reuse without recomputation."""
        return replace(self, frame=materialize(self.frame))

    @property
    def cells(self) -> DataFrame:
        """The exploded view: one row per model, input row and feature `position`, with `shap` and `feature_value`."""
        exploded_df = self.frame.selectExpr(
            "*", "posexplode(shaps) AS (position, shap)"
        )
        return exploded_df.selectExpr("*", "inputs[position] AS feature_value").drop(
            "inputs", "shaps"
        )

    def per_feature(self) -> DataFrame:
        """Return one row per model, input row and feature. The base value plus the SHAP values equals the prediction."""
        return self.cells.selectExpr(
            *self._identity,
            self._feature,
            "feature_value",
            "shap",
            "base",
            "prediction",
        )

    def importance(self) -> DataFrame:
        """Return each feature's mean absolute SHAP value, ranked within its model."""
        importance_df = self.cells.groupBy("model_no", "position").agg(
            *to_aliased_columns(importance="avg(abs(shap))")
        )
        rank_expr = f"row_number() OVER (PARTITION BY model_no ORDER BY {quantize_for_ranking('importance')} DESC, position) AS rank"
        return importance_df.selectExpr(
            model_name(self.models), self._feature, "importance", rank_expr
        )

    def column_importance(self, columns: Sequence[str]) -> DataFrame:
        """Return `mean_abs_shap` per source column. Its features are summed per row first, so they may cancel out."""
        column_shap_expr = self._column_total(columns)
        exploded_df = self.frame.selectExpr(
            "*",
            f"posexplode({string_array_literal(columns)}) AS (column_no, column_name)",
        )
        importance_df = exploded_df.groupBy("model_no", "column_no", "column_name").agg(
            *to_aliased_columns(found=f"avg(abs({column_shap_expr}))")
        )
        return importance_df.selectExpr(
            model_name(self.models), "column_name", "found AS mean_abs_shap"
        )

    def per_column(self, columns: Sequence[str]) -> DataFrame:
        """Return `base`, `prediction` and an array of source column `contributions` for each model and input row."""
        totals_expr = f"transform(sequence(0, {len(columns) - 1}), column_no -> {self._column_total(columns)})"
        return self.frame.selectExpr(
            *self._identity, "base", "prediction", f"{totals_expr} AS contributions"
        )

    def waterfall(self) -> DataFrame:
        """Return each row's waterfall steps from base value to prediction, largest absolute SHAP value first."""
        steps_df = self.frame.selectExpr(
            "model_no",
            "row_key",
            "base",
            f"sort_array({_ranked_contributions_expr('abs(shap)')}) AS steps",
        )
        running_total_expr = "aggregate(steps.shap, array(base), (walk, shap) -> concat(walk, array(element_at(walk, -1) + shap)))"
        exploded_df = steps_df.selectExpr(
            "*", f"{running_total_expr} AS walk"
        ).selectExpr("*", "posexplode_outer(steps)")
        return exploded_df.where("pos IS NOT NULL").selectExpr(
            *self._identity,
            "pos + 1 AS step",
            f"{feature_name_expr(self.models, 'col.position')} AS feature",
            "col.shap",
            "walk[pos] AS start_value",
            "walk[pos + 1] AS end_value",
        )

    def force(self) -> DataFrame:
        """Return force plot data: each row's positive and negative SHAP totals and the top feature in each direction."""

        def top_feature_expr(score_expr: str) -> str:
            return feature_name_expr(
                self.models,
                f"array_min(filter({_ranked_contributions_expr(score_expr)}, each -> each.place < 0)).position",
            )

        return self.frame.selectExpr(
            *self._identity,
            "base",
            f"{_shap_sum_expr('shaps', 'greatest(shap, 0D)')} AS push_up",
            f"{_shap_sum_expr('shaps', 'least(shap, 0D)')} AS push_down",
            "prediction",
            f"{top_feature_expr('shap')} AS top_up",
            f"{top_feature_expr('-shap')} AS top_down",
        )

    def top_feature(self) -> DataFrame:
        """Return each row's `top_feature` by absolute SHAP value, with its signed value as `top_shap`."""
        top_df = self.frame.selectExpr(
            "model_no",
            "row_key",
            f"array_min({_ranked_contributions_expr('abs(shap)')}) AS top",
        )
        name_expr = f"{feature_name_expr(self.models, 'top.position')} AS top_feature"
        return top_df.selectExpr(*self._identity, name_expr, "top.shap AS top_shap")

    def decision_paths(self) -> DataFrame:
        """Return decision plot data: each row's running total, with features in ascending importance per model."""
        importance_df = self.cells.groupBy("model_no", "position").agg(
            *to_aliased_columns(weight="sum(abs(shap))")
        )
        step_expr = f"row_number() OVER (PARTITION BY model_no ORDER BY {quantize_for_ranking('weight')}, position) AS step"
        feature_order_df = broadcast(
            importance_df.selectExpr("model_no", "position", step_expr)
        )
        running_total_expr = "base + sum(shap) OVER (PARTITION BY model_no, row_key ORDER BY step) AS running_value"
        steps_df = self.cells.join(feature_order_df, ["model_no", "position"])
        return steps_df.selectExpr(
            *self._identity, "step", self._feature, "shap", running_total_expr
        )

    def dependence(self, features: Sequence[str], partners_df: DataFrame) -> DataFrame:
        """Return dependence plot data for `features`, with the values of their `InteractionStrengths.partners`."""
        selected_partners_df = partners_df.where(
            f"array_contains({string_array_literal(features)}, {feature_name_expr(self.models, 'position')})"
        )
        partner_lookup_df = broadcast(selected_partners_df)
        return self.frame.join(partner_lookup_df, "model_no").selectExpr(
            *self._identity,
            self._feature,
            "inputs[position] AS feature_value",
            "shaps[position] AS shap",
            f"{feature_name_expr(self.models, 'partner_position')} AS partner",
            "inputs[partner_position] AS partner_value",
        )

    def _column_total(self, columns: Sequence[str]) -> str:
        """Build a SQL expression that sums a row's SHAP values over the features of source column `column_no`."""
        source_cols_by_model = [
            [feature.column for feature in model.features]
            for model in self.models.values()
        ]
        starts_expr = double_array_literal(
            source_cols.index(column) + 1 if column in source_cols else 1
            for source_cols in source_cols_by_model
            for column in columns
        )
        counts_expr = double_array_literal(
            source_cols.count(column)
            for source_cols in source_cols_by_model
            for column in columns
        )
        index_expr = f"model_no * {len(columns)} + column_no"
        return _shap_sum_expr(
            f"slice(shaps, INT({starts_expr}[{index_expr}]), INT({counts_expr}[{index_expr}]))",
            "shap",
        )

    @property
    def _identity(self) -> tuple[str, str]:
        return model_name(self.models), f"row_key AS {ident(self.key)}"

    @property
    def _feature(self) -> str:
        return f"{feature_name_expr(self.models, 'position')} AS feature"


def _shap_sum_expr(shaps_expr: str, value_expr: str) -> str:
    return f"aggregate({shaps_expr}, 0D, (total, shap) -> total + {value_expr})"


def _ranked_contributions_expr(score_expr: str) -> str:
    """Build a SQL array of a row's SHAP values as structs that sort by descending `score_expr`, then feature order."""
    return f"transform(shaps, (shap, position) -> struct(0D - {quantize_for_ranking(score_expr)} AS place, position, shap))"
