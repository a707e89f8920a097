"""Tests for order statistics, positional row lookup and fold assignment."""

import random
import statistics

import numpy as np
import pytest

from dwellfit.dataset import Dataset
from dwellfit.operators import histograms
from dwellfit.operators.histograms import middle_ranks, compute_order_statistics
from dwellfit.operators.ordering import Folds, assign_folds, get_rows_at_positions
from dwellfit.runtime import TooLargeError, create_small_df
from tests.helpers import make_dataset, fetch


def test_order_statistics_are_exact_across_distributions(spark):
    rng = np.random.default_rng(0)
    series = [
        rng.normal(size=3_001),
        1.7e9 + rng.uniform(size=2_000),
        np.exp(rng.uniform(-700, 700, 500)) * rng.choice([-1, 1], 500),
        np.concatenate(
            [np.full(700, 0.1), 0.1 + np.spacing(0.1) * rng.integers(-9, 9, 1_400)]
        ),
        5e-324 * rng.integers(-50, 50, 100),
        np.array([-1.7e308, 1.7e308]),
        np.array([7.0]),
    ]
    rows = [
        (series_id, value)
        for series_id, values in enumerate(series)
        for value in values
    ]

    def get_ranks(total: int) -> list[int]:
        return [0, total // 7, *middle_ranks(total), total - 1]

    stats = compute_order_statistics(
        create_small_df(
            spark, [*rows, (0, None), (9, None)], "series int, value double"
        ),
        get_ranks,
    )
    assert sorted(stats) == list(range(len(series)))
    for series_id, values in enumerate(series):
        assert (
            stats[series_id].values_at(get_ranks(len(values)))
            == np.sort(values)[get_ranks(len(values))].tolist()
        )


def test_median_of_wide_value_range_is_exact_within_cell_limit(spark, monkeypatch):
    monkeypatch.setattr(histograms, "MAX_FETCHED_CELLS", 300)
    values = np.exp(np.random.default_rng(0).uniform(0, 700, 2_001))
    df = create_small_df(
        spark, ((0, value) for value in values), "series int, value double"
    )
    stats = compute_order_statistics(df, middle_ranks)[0]
    assert (
        stats.median == np.median(values)
        and stats.total == len(values)
        and len(stats.cell) <= 300
    )


def test_raises_when_series_count_exceeds_cell_limit(spark, monkeypatch):
    monkeypatch.setattr(histograms, "MAX_FETCHED_CELLS", 2)
    with pytest.raises(TooLargeError):
        compute_order_statistics(
            create_small_df(
                spark, [(0, 1.0), (1, 1.0), (2, 1.0)], "series int, value double"
            ),
            middle_ranks,
        )


def test_weighted_median_treats_weights_as_frequencies(spark):
    counts_df = create_small_df(
        spark,
        [(0, 1.0, 3), (0, 1.0001, 1), (0, 5.0, 2)],
        "series int, value double, weight bigint",
    )
    assert compute_order_statistics(counts_df, middle_ranks)[
        0
    ].median == statistics.median([1, 1, 1, 1.0001, 5, 5])


@pytest.mark.parametrize(
    "count, sizes", [(12, [3, 3, 2, 2, 2]), (5, [1] * 5), (3, [1, 1, 1]), (0, [])]
)
def test_remainder_rows_are_assigned_to_earlier_folds(spark, count, sizes):
    result = fetch(assign_folds(spark.range(count), "id"), "id")
    assert result.row_no.tolist() == list(range(count))
    assert result.fold.tolist() == [
        fold for fold, size in enumerate(sizes) for _ in range(size)
    ]


def test_folds_by_boundary_key_match_folds_by_row_number(spark):
    rng = random.Random(0)
    keys = {
        -(2**63),
        2**63 - 1,
        *range(2**63 - 300, 2**63 - 1, 2),
        *(rng.randint(-(2**63), 0) for _ in range(100)),
    }
    data = Dataset.of(
        create_small_df(spark, ((key, 0) for key in keys), "id bigint, y int"),
        "id",
        "y",
    )
    by_key = fetch(Folds.of(data).assign(data).rows, "id")
    by_row_no = fetch(assign_folds(data.rows, "id"), "id")
    assert by_row_no.row_no.tolist() == list(range(len(keys)))
    assert by_key.fold.tolist() == by_row_no.fold.tolist()


@pytest.mark.parametrize("count, expected", [(3, [0, 2]), (0, [])])
def test_out_of_range_positions_are_ignored(spark, count, expected):
    df = make_dataset(spark, "y int", [(n,) for n in range(count)]).rows
    assert (
        fetch(
            get_rows_at_positions(df, "id", lambda total: [0, 0, total - 1, 9]),
            "row_no",
        ).row_no.tolist()
        == expected
    )
