"""Pairwise SHAP interaction values for tree models, per row and aggregated as mean absolute strengths."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from dwellfit.dataset import Dataset
from dwellfit.explain.labels import (
    NamedModels,
    quantize_for_ranking,
    feature_name_expr,
    model_name,
)
from dwellfit.explain.leaf_paths import compute_shap_values, find_interacting_pairs
from dwellfit.functions.arrays import to_list_array, in_blocks
from dwellfit.functions.sql import ident, to_aliased_columns, double_array_literal
from dwellfit.models.trees import TreeEnsemble
from dwellfit.runtime import materialize

DEFAULT_TOP_PAIRS = 15

_STRENGTH_COLUMNS = ("model_no", "a", "b", "strength")

FeaturePairs = list[tuple[int, int]]


def compute_row_interactions(models: NamedModels, data: Dataset) -> DataFrame:
    """Return, per model and row, each feature's main effect and the interaction of each pair sharing a tree path.

    A main effect is reported as a feature paired with itself. It sums with the feature's interactions to its SHAP value.
    """
    ensembles, key = list(models.values()), data.key
    pairs_by_model = [find_interacting_pairs(model) for model in ensembles]

    def explain_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block, model_no, main_effects, interactions in _iter_attributions(
            batches, ensembles, pairs_by_model
        ):
            for (feature_a, feature_b), interaction in zip(
                pairs_by_model[model_no], interactions
            ):
                main_effects[feature_a] -= interaction
                main_effects[feature_b] -= interaction
            columns = {
                "model_no": np.full(len(block), model_no, np.int32),
                "row_key": block[key].to_numpy().astype(np.int64),
                "effects": to_list_array(np.vstack([interactions, main_effects]).T),
            }
            yield pa.record_batch(columns)

    effects_df = _select_inputs(data).mapInArrow(
        explain_partition, "model_no int, row_key bigint, effects array<double>"
    )
    output_pairs = [
        pairs + [(i, i) for i in range(len(model.features))]
        for pairs, model in zip(pairs_by_model, ensembles)
    ]
    index_expr = f"INT({double_array_literal(np.cumsum([0, *map(len, output_pairs)]))}[model_no]) + pos"
    position_arrays = (
        double_array_literal(pair[side] for pairs in output_pairs for pair in pairs)
        for side in range(2)
    )
    feature_a_expr, feature_b_expr = (
        feature_name_expr(models, f"INT({positions}[{index_expr}])")
        for positions in position_arrays
    )
    return effects_df.selectExpr(
        "model_no", "row_key", "posexplode(effects)"
    ).selectExpr(
        model_name(models),
        f"row_key AS {ident(key)}",
        f"{feature_a_expr} AS feature_a",
        f"{feature_b_expr} AS feature_b",
        "col AS interaction",
    )


@dataclass(frozen=True)
class InteractionStrengths:
    """Mean absolute SHAP interaction per model and ordered pair of feature positions `a` and `b`."""

    frame: DataFrame
    models: NamedModels

    @classmethod
    def of(cls, models: NamedModels, data: Dataset) -> InteractionStrengths:
        """Pre-aggregate per partition for pairs that share a tree path, then zero-fill the other pairs once."""
        ensembles = list(models.values())
        pairs_by_model = [find_interacting_pairs(model) for model in ensembles]

        def aggregate_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros(len(pairs) + 1) for pairs in pairs_by_model]
            for block, model_no, _, interactions in _iter_attributions(
                batches, ensembles, pairs_by_model
            ):
                totals[model_no] += np.append(
                    np.abs(interactions).sum(axis=1), len(block)
                )
            for model_no, (pairs, total) in enumerate(zip(pairs_by_model, totals)):
                # Emit the row count as the total of the sentinel pair (-1, -1).
                a, b = np.array([*pairs, (-1, -1)], np.int32).T
                yield pa.record_batch(
                    {
                        "model_no": np.full(len(a), model_no, np.int32),
                        "a": a,
                        "b": b,
                        "total": total,
                    }
                )

        partial_sums_df = (
            _select_inputs(data)
            .mapInArrow(aggregate_partition, "model_no int, a int, b int, total double")
            .where("total > 0")
        )
        sums_df = partial_sums_df.groupBy("model_no", "a", "b").agg(
            *to_aliased_columns(total="sum(total)")
        )
        num_features_expr = f"INT({double_array_literal(len(model.features) for model in ensembles)}[model_no])"
        all_positions_expr = (
            f"slice(sequence(0, {num_features_expr}), 1, {num_features_expr})"
        )
        cells_df = sums_df.selectExpr(
            "*", f"explode(IF(a < 0, {all_positions_expr}, array(a, b))) AS one"
        )
        cells_df = cells_df.selectExpr(
            "*",
            f"explode(IF(a < 0, {all_positions_expr}, array(a + b - one))) AS other",
        )
        agg_exprs = to_aliased_columns(
            strength="sum(IF(a < 0, 0, total)) / sum(IF(a < 0, total, 0))"
        )
        return cls(
            cells_df.groupBy("model_no", "one", "other")
            .agg(*agg_exprs)
            .toDF(*_STRENGTH_COLUMNS),
            models,
        )

    def materialized(self) -> InteractionStrengths:
        """Return a materialized copy that several reports can reuse without recomputation."""
        return replace(self, frame=materialize(self.frame))

    @property
    def partners(self) -> DataFrame:
        """The `partner_position` and `strength` of the strongest interaction, if any, for each feature `position`."""
        best_partner_expr = f"min(IF(a = b, NULL, struct(0D - {quantize_for_ranking('strength')} AS place, b, strength)))"
        best_partners_df = self.frame.groupBy("model_no", "a").agg(
            *to_aliased_columns(best=best_partner_expr)
        )
        return best_partners_df.selectExpr(
            "model_no", "a AS position", "best.b AS partner_position", "best.strength"
        )

    def matrix(self) -> DataFrame:
        """Return the strength of every ordered feature pair, with zeros on the diagonal."""
        return self.frame.selectExpr(model_name(self.models), *self._pair, "strength")

    def strongest_partners(self) -> DataFrame:
        """Return each feature's strongest interaction partner, breaking ties by feature order."""
        feature_expr, partner_expr = (
            feature_name_expr(self.models, position_col)
            for position_col in ("position", "partner_position")
        )
        name_exprs = (f"{feature_expr} AS feature", f"{partner_expr} AS partner")
        return self.partners.selectExpr(
            model_name(self.models), *name_exprs, "strength"
        )

    def top_pairs(self, limit: int = DEFAULT_TOP_PAIRS) -> DataFrame:
        """Return each model's strongest pairs of distinct features, breaking ties by feature order."""
        rank_expr = f"row_number() OVER (PARTITION BY model_no ORDER BY {quantize_for_ranking('strength')} DESC, a, b) AS rank"
        top_df = (
            self.frame.where("a < b")
            .selectExpr("*", rank_expr)
            .where(f"rank <= {limit}")
        )
        return top_df.selectExpr(
            model_name(self.models), "rank", *self._pair, "strength"
        )

    @property
    def _pair(self) -> list[str]:
        return [
            f"{feature_name_expr(self.models, side)} AS feature_{side}"
            for side in ("a", "b")
        ]


def _select_inputs(data: Dataset) -> DataFrame:
    return data.rows.select(*map(ident, (data.key, *data.predictors)))


def _iter_attributions(
    batches: Iterator[pa.RecordBatch],
    models: Sequence[TreeEnsemble],
    pairs_by_model: Sequence[FeaturePairs],
) -> Iterator[tuple[pa.Table, int, np.ndarray, np.ndarray]]:
    """Yield `(block, model_no, shap_values, interactions)` for each block and model. Runs on executors."""
    row_width = max(
        (
            len(pairs) + 3 * len(model.features)
            for pairs, model in zip(pairs_by_model, models)
        ),
        default=0,
    )
    for block in in_blocks(batches, row_width):
        for model_no, model in enumerate(models):
            yield block, model_no, *compute_shap_values(
                model, model.split_values(block), pairs_by_model[model_no]
            )
