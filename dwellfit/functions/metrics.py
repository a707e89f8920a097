"""Aggregate expressions that measure predictions against actual values."""

from __future__ import annotations

from dwellfit.functions.sql import ident


def residual(actual: str, predicted: str) -> str:
    """Actual minus predicted: positive where the prediction is too low."""
    return f"(DOUBLE({ident(actual)}) - {ident(predicted)})"


def r_squared(mean_square: str, variance: str, constant: str) -> str:
    """R², which has no meaning if the actual values are `constant`: it is then 1 without errors and else 0."""
    return f"IF({constant}, DOUBLE({mean_square} = 0), 1 - try_divide({mean_square}, {variance}))"


def error_metrics(actual: str, predicted: str) -> dict[str, str]:
    """The row count, MAE, RMSE and R²."""
    truth = ident(actual)
    error = residual(actual, predicted)
    mean_square = f"avg({error} * {error})"
    return {
        "n": "count(*)",
        "mae": f"avg(abs({error}))",
        "rmse": f"sqrt({mean_square})",
        "r2": r_squared(
            mean_square, f"var_pop({truth})", constant=f"min({truth}) = max({truth})"
        ),
    }


def residual_moments(actual: str, predicted: str) -> dict[str, str]:
    """The bias of the residuals and their sample deviation."""
    error = residual(actual, predicted)
    return {"mean_residual": f"avg({error})", "std_residual": f"stddev_samp({error})"}


def residual_extremes(actual: str, predicted: str) -> dict[str, str]:
    """The smallest and the largest residual."""
    error = residual(actual, predicted)
    return {"min_residual": f"min({error})", "max_residual": f"max({error})"}


def joint_range(actual: str, predicted: str) -> dict[str, str]:
    """The ends of the line of perfect predictions: the range of both columns together."""
    both = f"DOUBLE({ident(actual)}), {ident(predicted)}"
    return {"line_low": f"min(least({both}))", "line_high": f"max(greatest({both}))"}


def equal_width_bin(value: str, low: str, high: str, bins: int) -> str:
    """The bin, from 1, of a value in a range. The last bin is closed; a range of one point uses the middle."""
    position = f"try_divide({bins} * ({value} - {low}), {high} - {low})"
    return f"INT(least(coalesce(floor({position}), {bins // 2}), {bins - 1})) + 1"
