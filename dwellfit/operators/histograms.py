"""Exact medians and other order statistics, computed without sorting or collecting the raw values.

The first aggregation counts values in log-scale buckets (cells) and records each cell's min and max.
The counts identify the cell that contains a target rank. If that cell has more than one distinct
value, further aggregations subdivide only that range until the target cell has a single value.
Every pass uses map-side aggregation, so skew (such as one value in a third of the rows) adds no
cost, and the number of cells collected to the driver per pass is bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from dwellfit.functions.sql import to_aliased_columns
from dwellfit.runtime import TooLargeError, create_small_df

# Cells per factor of e in the first pass. The fine scale distinguishes integers up to about
# 2,000, so years, room counts and rounded measurements usually need no second pass.
FINE_SCALE = 2048
COARSE_SCALE = 32

# Below this scale, all doubles with the same sign fall into one cell.
MIN_SCALE = 1 / 710

# Total budget of new cells per refinement pass, and limits on the number of subdivisions per range.
CELLS_PER_PASS = 2**18
MIN_CUTS, MAX_CUTS = 16, 4096

# Maximum number of (cell, stratum) rows collected per pass, at about 60 bytes each.
MAX_FETCHED_CELLS = 2**22


@dataclass(frozen=True)
class Histogram:
    """Counts for one series in disjoint, ascending ranges, with the mean and variance of the whole series."""

    cell: np.ndarray
    low: np.ndarray
    high: np.ndarray
    count: np.ndarray
    mean: float
    variance: float

    @property
    def total(self) -> int:
        return int(self.count.sum())

    def holding(self, ranks: Sequence[int]) -> np.ndarray:
        """Return the indices of the cells that contain the given zero-based ranks."""
        return np.searchsorted(np.cumsum(self.count), ranks, side="right")

    def values_at(self, ranks: Sequence[int]) -> list:
        """Return the values at the given ranks, which are exact once their cells are refined to a single value."""
        return self.low[self.holding(ranks)].tolist()

    @property
    def median(self) -> float:
        """The middle value, or the mean of the two middle values."""
        lower, upper = self.values_at(middle_ranks(self.total))
        return lower if lower == upper else lower / 2 + upper / 2


def middle_ranks(total: int) -> list[int]:
    """Return the two ranks that define the median. They are equal when `total` is odd."""
    return [(total - 1) // 2, total // 2]


def compute_order_statistics(
    values: DataFrame,
    get_ranks: Callable[[int], Sequence[int]],
    scale: int = COARSE_SCALE,
) -> dict[int, Histogram]:
    """Compute a histogram per series that is exact at the ranks `get_ranks` returns for the series size.

    `values` has the columns `series` and `value`, and an optional `weight` column of frequency counts.
    """
    histograms = compute_histograms(
        values.selectExpr("*", "0 AS stratum"),
        lambda h: h.holding(get_ranks(h.total)),
        [None],
        scale,
    )
    return histograms[None]


def compute_column_order_statistics(
    rows: DataFrame, value: str, get_ranks: Callable[[int], Sequence[int]]
) -> Histogram | None:
    """Run `compute_order_statistics` on a single SQL expression. Return None if it has no non-null values."""
    return compute_order_statistics(
        rows.selectExpr("0 AS series", f"{value} AS value"), get_ranks
    ).get(0)


def compute_histograms(
    values: DataFrame,
    select_cells: Callable[[Histogram], np.ndarray],
    holdout_strata: Sequence[int | None],
    scale: int = FINE_SCALE,
) -> dict[int | None, dict[int, Histogram]]:
    """Compute per-series histograms with each of `holdout_strata` excluded in turn, sharing the same passes.

    `values` has the columns `series`, `stratum` and `value` (a finite double or a long). Series and
    strata must have low cardinality, on the order of a model's features and folds. Cells are refined
    until each one chosen by `select_cells` has a single distinct value. If the first pass produces
    too many cells to collect, it is retried at a coarser scale.
    """
    bucketed_df, cells = _compute_log_buckets(values, scale)
    while True:
        cells = cells.sort_values(["series", "low"])
        by_holdout = {
            holdout: _build_series_histograms(cells, holdout)
            for holdout in holdout_strata
        }
        histograms = [
            histogram
            for per_series in by_holdout.values()
            for histogram in per_series.values()
        ]
        is_unresolved = cells["cell"].isin(
            [
                cell
                for h in histograms
                for cell in _find_unresolved_cells(h, select_cells(h))
            ]
        )
        if not is_unresolved.any():
            return by_holdout
        refined_cells = _aggregate_cells(
            _subdivide_cells(bucketed_df, cells[is_unresolved]),
            ["parent", "cut"],
            cells["cell"].max() + 1,
        )
        cells = pd.concat([cells[~is_unresolved], refined_cells])


def _compute_log_buckets(
    values: DataFrame, scale: float
) -> tuple[DataFrame, pd.DataFrame]:
    """Return the values with a log-scale `band` and the aggregated cells, reducing `scale` until they can be collected."""
    weight_expr = "weight" if "weight" in values.columns else "1L"
    bucketed_df = values.where("value IS NOT NULL").selectExpr(
        "series",
        "stratum",
        "value",
        f"{weight_expr} AS weight",
        f"floor(signum(value) * log1p(abs(DOUBLE(value))) * {scale}D) AS band",
    )
    try:
        return bucketed_df, _aggregate_cells(bucketed_df, [], first_cell=0)
    except TooLargeError:
        if scale < MIN_SCALE:
            raise
    return _compute_log_buckets(values, scale / MIN_CUTS)


def _aggregate_cells(
    bucketed_df: DataFrame, subdivision_cols: list[str], first_cell: int
) -> pd.DataFrame:
    """Aggregate by cell and stratum, and assign cell IDs that are shared across strata."""
    cell_keys = ["series", "band", *subdivision_cols]
    agg_exprs = to_aliased_columns(
        count="sum(weight)",
        low="min(value)",
        high="max(value)",
        mean="sum(DOUBLE(value) * weight) / sum(weight)",
        variance="var_pop(value)",
    )
    cells = (
        bucketed_df.groupBy(*cell_keys, "stratum")
        .agg(*agg_exprs)
        .limit(MAX_FETCHED_CELLS + 1)
        .toArrow()
        .to_pandas()
    )
    if len(cells) > MAX_FETCHED_CELLS:
        raise TooLargeError(f"more than {MAX_FETCHED_CELLS:,} histogram cells")
    return cells.assign(cell=first_cell + cells.groupby(cell_keys).ngroup()).drop(
        columns=subdivision_cols
    )


def _subdivide_cells(bucketed_df: DataFrame, cells: pd.DataFrame) -> DataFrame:
    """Filter to the values in the given cells and assign each an equal-width sub-bucket index, `cut`."""
    ranges = cells.groupby(["cell", "series", "band"], as_index=False).agg(
        {"low": "min", "high": "max"}
    )
    value_type = bucketed_df.schema["value"].dataType.simpleString()
    schema = (
        f"parent bigint, series int, band bigint, start {value_type}, stop {value_type}"
    )
    bounds_df = broadcast(
        create_small_df(
            bucketed_df.sparkSession, ranges.itertuples(index=False), schema
        )
    )
    num_cuts = min(max(CELLS_PER_PASS // len(ranges), MIN_CUTS), MAX_CUTS)
    in_range_df = bucketed_df.join(bounds_df, ["series", "band"]).where(
        "value BETWEEN start AND stop"
    )
    return in_range_df.selectExpr(
        "*", f"floor((value - start) / (stop - start) * {num_cuts}) AS cut"
    )


def _build_series_histograms(
    cells: pd.DataFrame, holdout_stratum: int | None
) -> dict[int, Histogram]:
    included_cells = (
        cells if holdout_stratum is None else cells[cells["stratum"] != holdout_stratum]
    )
    columns = {
        name: included_cells[name].to_numpy()
        for name in ("cell", "low", "high", "count", "mean", "variance")
    }
    return {
        int(series): _merge_strata(
            **{name: column[indices] for name, column in columns.items()}
        )
        for series, indices in included_cells.groupby("series").indices.items()
    }


def _merge_strata(
    cell: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    count: np.ndarray,
    mean: np.ndarray,
    variance: np.ndarray,
) -> Histogram:
    offsets = np.flatnonzero(np.diff(cell, prepend=-1))
    mean = np.clip(mean, low, high)
    with np.errstate(over="ignore"):
        overall_mean = np.average(mean, weights=count)
        overall_variance = np.average(
            variance + (mean - overall_mean) ** 2, weights=count
        )
    return Histogram(
        cell=cell[offsets],
        low=low[offsets],
        high=np.maximum.reduceat(high, offsets),
        count=np.add.reduceat(count, offsets),
        mean=float(overall_mean),
        variance=float(overall_variance),
    )


def _find_unresolved_cells(histogram: Histogram, indices: np.ndarray) -> np.ndarray:
    return histogram.cell[indices][histogram.low[indices] < histogram.high[indices]]
