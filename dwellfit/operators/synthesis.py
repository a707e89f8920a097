"""Synthetic tables and labels with known ground truth, for validating fitted models."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array
from pyspark.sql.types import IntegralType

from dwellfit.dataset import Dataset
from dwellfit.functions.draws import DEFAULT_SEED, gaussian_expr, uniform
from dwellfit.functions.missing import finite_double, is_finite
from dwellfit.functions.sql import (
    ident,
    to_aliased_columns,
    double_literal,
    text,
    string_array_literal,
)
from dwellfit.operators.histograms import FINE_SCALE, compute_order_statistics
from dwellfit.operators.joins import broadcast_if_small
from dwellfit.operators.preparation import EmptyColumnError, Feature, unpivot_categories

INTERCEPT = "Intercept"

# Larger effects are not valid prices: sums that include them would lose whole-euro precision.
MAX_EFFECT = 1e15


@dataclass(frozen=True)
class IntegerDomain:
    """Uniform distribution over the integers from `low` to `high`, inclusive."""

    low: int
    high: int

    def draw(self, uniform_expr: str) -> str:
        return f"{self.low}L + floor({uniform_expr} * {double_literal(self.high - self.low + 1)})"


@dataclass(frozen=True)
class RealDomain:
    """Continuous uniform distribution from `low` to `high`, rounded to `decimals` places."""

    low: float
    high: float
    decimals: int = 1

    def draw(self, uniform_expr: str) -> str:
        return f"bround({double_literal(self.low)} + {uniform_expr} * {double_literal(self.high - self.low)}, {self.decimals})"


@dataclass(frozen=True)
class CategoricalDomain:
    """Uniform distribution over the given category levels."""

    levels: tuple[str, ...]

    def draw(self, uniform_expr: str) -> str:
        return f"get({string_array_literal(self.levels)}, INT({uniform_expr} * {len(self.levels)}))"


Domain = IntegerDomain | RealDomain | CategoricalDomain


def infer_domains(data: Dataset, price_guide: DataFrame) -> dict[str, Domain]:
    """Infer each predictor's sampling domain.

    Numeric columns use their 5th to 95th percentile range. Categorical columns use the observed levels that have a
    valid effect in `price_guide`.
    """
    unpivot_expr = f"posexplode(array({', '.join(map(finite_double, data.numeric))})) AS (series, value)"
    distributions = compute_order_statistics(
        data.rows.selectExpr(unpivot_expr), _trimmed_range_ranks, FINE_SCALE
    )
    domains = {}
    for series, distribution in distributions.items():
        column, (low, high) = data.numeric[series], distribution.values_at(
            _trimmed_range_ranks(distribution.total)
        )
        is_integral = isinstance(data.rows.schema[column].dataType, IntegralType)
        domains[column] = (
            IntegerDomain(int(low), int(high)) if is_integral else RealDomain(low, high)
        )

    levels_df = (
        unpivot_categories(data)
        .distinct()
        .selectExpr("*", "column_name || '_' || level AS term")
    )
    matched_df = levels_df.join(
        price_guide.where(f"abs(effect) < {double_literal(MAX_EFFECT)}"),
        "term",
        "left_semi",
    )
    for column, levels in (
        matched_df.groupBy("column_name")
        .agg(sort_array(collect_list("level")))
        .collect()
    ):
        domains[column] = CategoricalDomain(tuple(levels))
    if empty_columns := [column for column in data.predictors if column not in domains]:
        raise EmptyColumnError(empty_columns[0])
    return {column: domains[column] for column in data.predictors}


def generate_random_columns(
    keys_df: DataFrame,
    key: str,
    domains: Mapping[str, Domain],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample one independent value per key from each domain. Use `spark.range(n)` to generate `n` keys."""
    sample_exprs = {
        column: domain.draw(uniform(key, f"draw {column}", seed))
        for column, domain in domains.items()
    }
    return keys_df.select(ident(key), *to_aliased_columns(sample_exprs))


def add_synthetic_label(
    data: Dataset, price_guide: DataFrame, noise: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add `guide_price` (the sum of a row's known effects) and `label` (that sum plus Gaussian noise, rounded).

    `price_guide` has one `(term, effect)` row per term. Both columns are null if a predictor value or an effect is
    missing.
    """
    effects_df = broadcast_if_small(
        price_guide.where(is_finite("effect")).select("term", "effect")
    )
    coefficients = dict(
        effects_df.where(col("term").isin(INTERCEPT, *data.numeric)).collect()
    )

    def effect_literal(term: str) -> str:
        return (
            double_literal(coefficients[term])
            if term in coefficients
            else "DOUBLE(NULL)"
        )

    df = data.rows
    term_exprs = [
        effect_literal(INTERCEPT),
        *(f"{finite_double(c)} * {effect_literal(c)}" for c in data.numeric),
    ]
    for index, column in enumerate(data.categorical):
        join_key = f"guide_term_{index}"
        effect_column = f"guide_premium_{index}"
        keyed_df = df.selectExpr(
            "*", f"{text(Feature(column, '').term)} || {ident(column)} AS {join_key}"
        )
        df = keyed_df.join(effects_df.toDF(join_key, effect_column), join_key, "left")
        term_exprs.append(effect_column)
    priced_df = df.selectExpr(
        *map(ident, data.rows.columns), f"{' + '.join(term_exprs)} AS guide_price"
    )
    noisy_price_expr = f"guide_price + {double_literal(noise)} * {gaussian_expr(data.key, 'noise', seed)}"
    return priced_df.selectExpr(
        "*", f"try_cast(rint({noisy_price_expr}) AS BIGINT) AS label"
    )


def _trimmed_range_ranks(total: int) -> list[int]:
    return [total // 20, total - 1 - total // 20]
