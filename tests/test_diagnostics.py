"""Edge case tests for error metrics and residual reports."""

import math

import pytest
from pytest import approx

from dwellfit.operators.diagnostics import ErrorAnalysis
from dwellfit.plans import valuers, valuers_sql
from dwellfit.runtime import create_small_df
from tests.helpers import fetch


def errors(spark, actual, predicted) -> ErrorAnalysis:
    return ErrorAnalysis(
        create_small_df(spark, zip(actual, predicted), "y double, prediction double"),
        "y",
    )


@pytest.mark.parametrize(
    "actual, predicted, expected",
    [
        ((3, 8, 9), (3, 8, 9), (0, 0, 1)),
        ((2, 4, 6, 8), (4, 4, 6, 4), (1.5, math.sqrt(5), 0)),
        ((0, 2), (4, -2), (4, 4, -15)),
        ((1, 1), (1, 1), (0, 0, 1)),
        ((1, 1), (2, 1), (0.5, math.sqrt(0.5), 0)),
        ((7,), (5,), (2, 2, 0)),
    ],
)
def test_metrics(spark, actual, predicted, expected):
    assert tuple(errors(spark, actual, predicted).metrics().first()) == approx(
        (len(actual), *expected)
    )


def test_max_residual_falls_in_last_bin(spark):
    assert fetch(errors(spark, (0, 10), (0, 0)).histogram(), "bin").n.tolist() == [
        1,
        *[0] * 18,
        1,
    ]


def test_histogram_of_constant_residuals_has_unit_range(spark):
    result = fetch(errors(spark, (3, 3), (0, 0)).histogram(), "bin")
    assert (
        result.bin_low.min(),
        result.bin_high.max(),
        result.bin[result.n == 2].item(),
    ) == (2.5, 3.5, 11)


def test_empty_input_produces_no_bins(spark):
    analysis = errors(spark, (), ())
    assert (
        analysis.histogram().isEmpty()
        and analysis.against_fitted().isEmpty()
        and analysis.grid().isEmpty()
    )


def test_approximate_quantiles_are_within_rank_error_bounds(tables):
    reference = (
        tables.sql(valuers_sql.VALUATION_RESIDUALS)
        .to_pandas()
        .fillna({"valuer": "<null>"})
    )
    result = tables.run(valuers.residual_quantiles_approx).fillna({"valuer": "<null>"})
    assert len(result) == 7 * reference.valuer.nunique()
    for valuer, pct, n, residual in result.itertuples(index=False):
        valuer_residuals = reference.residual[reference.valuer == valuer]
        assert (
            n == len(valuer_residuals)
            and valuer_residuals.min() <= residual <= valuer_residuals.max()
        )
        assert (valuer_residuals < residual).sum() <= (pct / 100 + 0.001) * n + 1
        assert (valuer_residuals <= residual).sum() >= (pct / 100 - 0.001) * n - 1
