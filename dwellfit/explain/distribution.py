"""SHAP value distributions by feature quantile band: a tabular equivalent of a beeswarm plot.

Bands and medians are exact. Both are computed from order statistics, because a window or median
aggregate per feature would limit parallelism to one task per feature.
"""

from __future__ import annotations

import math
from itertools import accumulate

from pyspark.sql import DataFrame

from dwellfit.explain.contributions import Contributions
from dwellfit.explain.labels import feature_name_expr, model_name
from dwellfit.functions.sql import to_aliased_columns, double_array_literal
from dwellfit.operators.histograms import (
    FINE_SCALE,
    middle_ranks,
    compute_order_statistics,
)

DEFAULT_BANDS = 10


def summarize_contributions_by_band(
    contributions: Contributions, num_bands: int = DEFAULT_BANDS
) -> DataFrame:
    """Summarize SHAP values per model, feature and band. The input is scanned several times, so materialize it first.

    Bands are numbered from 1 and assigned by the fraction of strictly smaller values, so ties fall in
    the same band. Missing values go to band 0.
    """
    feature_offsets = list(
        accumulate(
            (len(model.features) for model in contributions.models.values()), initial=0
        )
    )
    cells_df = contributions.cells.selectExpr(
        "*",
        f"INT({double_array_literal(feature_offsets)}[model_no]) + position AS feature_no",
    )

    def get_boundary_ranks(row_count: int) -> list[int]:
        return [(band * row_count - 1) // num_bands for band in range(1, num_bands)]

    values_df = cells_df.selectExpr("feature_no AS series", "feature_value AS value")
    feature_stats = compute_order_statistics(values_df, get_boundary_ranks, FINE_SCALE)
    upper_bounds = [
        (
            feature_stats[i].values_at(get_boundary_ranks(feature_stats[i].total))
            if i in feature_stats
            else None
        )
        for i in range(feature_offsets[-1])
    ]
    above_bound_exprs = (
        f"INT(feature_value > {double_array_literal(bounds[band] if bounds else math.inf for bounds in upper_bounds)}[feature_no])"
        for band in range(num_bands - 1)
    )
    banded_df = cells_df.selectExpr(
        "*",
        f"IF(feature_value IS NULL, 0, {' + '.join(['1', *above_bound_exprs])}) AS band",
    )
    banded_df = banded_df.selectExpr(
        "*", f"feature_no * {num_bands + 1} + band AS series"
    )

    shap_stats = compute_order_statistics(
        banded_df.selectExpr("series", "shap AS value"), middle_ranks
    )
    medians_expr = double_array_literal(
        shap_stats[i].median if i in shap_stats else math.nan
        for i in range(feature_offsets[-1] * (num_bands + 1))
    )
    agg_exprs = to_aliased_columns(
        n="count(*)",
        min_value="min(feature_value)",
        max_value="max(feature_value)",
        min_shap="min(shap)",
        median_shap=f"{medians_expr}[series]",
        mean_shap="avg(shap)",
        max_shap="max(shap)",
    )
    name_exprs = (
        model_name(contributions.models),
        f"{feature_name_expr(contributions.models, 'position')} AS feature",
    )
    summary_df = banded_df.groupBy("model_no", "position", "series", "band").agg(
        *agg_exprs
    )
    return summary_df.selectExpr(*name_exprs, "*").drop(
        "model_no", "position", "series"
    )
