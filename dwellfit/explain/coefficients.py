"""Report linear model coefficients in original units and compare them with reference effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellfit.functions.missing import finite_double
from dwellfit.functions.sql import to_aliased_columns
from dwellfit.models.linear import LinearModel
from dwellfit.operators.preparation import Feature
from dwellfit.operators.synthesis import INTERCEPT
from dwellfit.runtime import create_small_df


def get_unscaled_coefficients(model: LinearModel) -> dict[str, float]:
    """Return each term's coefficient in the original feature units, with the intercept last."""
    coefficients = {feature.term: coef for feature, coef in model.effects.items()}
    for state in model.preparation.numeric:
        coefficients[state.column] /= state.scale
    centering_offset = sum(
        coefficients[state.column] * state.mean for state in model.preparation.numeric
    )
    return {**coefficients, INTERCEPT: model.intercept - centering_offset}


def build_coefficient_table(spark: SparkSession, model: LinearModel) -> DataFrame:
    """Return standardized and unscaled coefficients, ranked by signed standardized value rounded to two decimals."""
    standardized = {feature.term: coef for feature, coef in model.effects.items()}
    unscaled = get_unscaled_coefficients(model)
    sorted_terms = sorted(standardized, key=lambda term: round(standardized[term], 2))
    rows = [
        (term, standardized[term], unscaled[term], rank)
        for rank, term in enumerate(sorted_terms, start=1)
    ]
    rows.append((INTERCEPT, model.intercept, unscaled[INTERCEPT], None))
    return create_small_df(
        spark, rows, "term string, standardized double, original double, rank int"
    )


def compare_with_reference(model: LinearModel, reference_df: DataFrame) -> DataFrame:
    """Compare each fitted coefficient with the value implied by a `(term, effect, unit)` reference table.

    The model encodes each categorical level relative to its column's baseline, and its intercept absorbs all
    baselines. The reference effects are first converted to the same encoding so that the two are comparable.
    """
    coefficients = get_unscaled_coefficients(model)
    categorical_states = model.preparation.categorical
    contrasts = [(term, term, 1.0) for term in coefficients]
    for state in categorical_states:
        baseline = Feature(state.column, state.levels[0]).term
        contrasts += [
            (INTERCEPT, baseline, 1.0),
            *((feature.term, baseline, -1.0) for feature in state.features),
        ]
    contrasts_df = create_small_df(
        reference_df.sparkSession,
        (
            (fitted_term, coefficients[fitted_term], term, sign)
            for fitted_term, term, sign in contrasts
        ),
        "subject string, fitted double, term string, sign double",
    )
    effect_expr = finite_double("effect")
    agg_exprs = to_aliased_columns(
        expected=f"IF(count({effect_expr}) = count(*), sum(sign * {effect_expr}), NULL)",
        unit="max(IF(term = subject, unit, NULL))",
    )
    comparison_df = (
        contrasts_df.join(reference_df, "term", "left")
        .groupBy("subject", "fitted")
        .agg(*agg_exprs)
    )
    return comparison_df.selectExpr(
        "subject AS term",
        "fitted",
        "expected",
        "fitted - expected AS difference",
        "unit",
    )
