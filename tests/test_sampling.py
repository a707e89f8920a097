"""Tests for random splits, null injection and synthetic data with known ground truth."""

import math
from fractions import Fraction

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from dwellfit.dataset import Dataset
from dwellfit.explain.coefficients import compare_with_reference
from dwellfit.models.linear import LeastSquares
from dwellfit.operators.preparation import Preparation
from dwellfit.operators.sampling import blank_cells, mark_test_rows
from dwellfit.operators.synthesis import (
    IntegerDomain,
    CategoricalDomain,
    RealDomain,
    add_synthetic_label,
    generate_random_columns,
)
from dwellfit.plans import known_truth, splits
from dwellfit.runtime import create_small_df
from dwellfit.sources.tables import read_table
from tests.brute_force import CATEGORICAL_COLUMNS, NUMERIC_COLUMNS
from tests.helpers import make_dataset, fetch

DOMAINS = {
    "rooms": IntegerDomain(1, 6),
    "distance": RealDomain(0.5, 30.0),
    "town": CategoricalDomain(("A", "B", "C")),
}


def test_holdout_split_is_exactly_sized_disjoint_and_balanced(tables, tmp_path):
    priced = tables.priced()
    result = tables.run(splits.holdout_split, "listing_id", output=tmp_path)
    assert (
        result.listing_id.tolist() == priced.listing_id.tolist()
        and result.is_test.sum() == math.ceil(len(priced) / 5)
    )
    for groups in (
        priced.city,
        priced.index // 100,
        priced.price.rank(method="first") // 100,
    ):
        sizes = result.groupby(groups).size()
        test_counts = result.is_test.groupby(groups).sum()
        assert ((test_counts - sizes / 5).abs() <= 2 * np.sqrt(sizes) + 1).all()
    stored = pd.concat(pd.read_parquet(tmp_path / split) for split in ("train", "test"))
    pd.testing.assert_frame_equal(
        stored.sort_values("listing_id", ignore_index=True), priced, check_dtype=False
    )


@pytest.mark.parametrize("count", [0, 1, 5, 6, 1_001])
def test_split_is_independent_of_row_order(spark, count):
    data = make_dataset(spark, "y int", [(0,)] * count)
    marked = fetch(mark_test_rows(data).rows, "id")
    assert marked.is_test.sum() == math.ceil(count / 5)
    assert fetch(
        mark_test_rows(data.with_rows(data.rows.repartition(7))).rows, "id"
    ).equals(marked)


def test_inject_nulls_sets_exactly_the_flagged_cells_to_null(tables):
    listings = tables.frame("listings")
    result = tables.run(known_truth.inject_nulls, "listing_id")
    for column, nulls_per_250 in {
        "area": 8,
        "city": 6,
        "kind": 5,
        "distance": 5,
    }.items():
        flags = result.pop(f"{column}_blanked")
        assert flags.sum() == len(listings) * nulls_per_250 // 250
        listings.loc[flags, column] = None
    pd.testing.assert_frame_equal(result, listings, check_exact=True)


def test_nulls_are_injected_independently_per_column(spark):
    data = make_dataset(spark, "a int, b int, y int", [(1, 1, 1)] * 4_000)
    result = fetch(
        blank_cells(data, {"a": Fraction(1, 2), "b": Fraction(1, 2), "y": Fraction(0)})
    )
    assert (result.a_blanked & result.b_blanked).sum() == approx(
        1_000, abs=80
    ) and not result.y_blanked.any()


def test_additive_label_is_guide_price_plus_noise(tables):
    listings = tables.frame("listings")
    effects = tables.frame("price_guide").set_index("term").effect
    expected = effects["Intercept"] + sum(
        listings[column] * effects[column] for column in NUMERIC_COLUMNS
    )
    expected += sum(
        (column + "_" + listings[column]).map(effects) for column in CATEGORICAL_COLUMNS
    )
    result = tables.run(known_truth.additive_label, "listing_id")
    np.testing.assert_allclose(
        result.guide_price, expected.where(np.isfinite(expected)), rtol=1e-12
    )
    assert result.label.notna().equals(result.guide_price.abs() < 2.0**63)
    noise = (result.label - result.guide_price).dropna()
    assert (noise.mean(), noise.std()) == approx(
        (0, 30_000), abs=120_000 / math.sqrt(len(noise))
    )


def test_synthetic_listings_stay_within_observed_domains(tables):
    listings = tables.frame("listings")
    result = tables.run(known_truth.synthetic_listings, "listing_id")
    assert result.listing_id.equals(listings.listing_id) and result.columns.equals(
        listings.columns
    )
    for column in NUMERIC_COLUMNS:
        observed = listings[column][np.isfinite(listings[column])]
        assert (
            result[column].between(observed.min() - 0.05, observed.max() + 0.05).all()
        )
    assert all(
        set(result[column]) <= set(listings[column].dropna())
        for column in CATEGORICAL_COLUMNS
    )
    assert (result.price > 0).all()


def test_least_squares_recovers_price_guide_from_synthetic_listings(large):
    synthetic = Dataset.of(
        known_truth.synthetic_listings(large.spark, large.path), "listing_id", "price"
    )
    guide_df = read_table(large.spark, large.path, "price_guide")
    result = (
        fetch(compare_with_reference(LeastSquares().fit(synthetic), guide_df))
        .set_index("term")
        .drop("Intercept")
    )
    assert result.fitted[NUMERIC_COLUMNS].tolist() == approx(
        result.expected[NUMERIC_COLUMNS].tolist(), rel=0.15
    )
    assert (result["difference"].abs() < 7_000).all()


def test_random_columns_are_independent_of_partitioning(spark):
    single, multi = (
        fetch(
            generate_random_columns(
                spark.range(0, 250, 1, n_partitions), "id", DOMAINS
            ),
            "id",
        )
        for n_partitions in (1, 9)
    )
    assert (
        single.equals(multi)
        and set(single.rooms) == set(range(1, 7))
        and set(single.town) == set("ABC")
    )


def test_least_squares_recovers_coefficients_from_synthetic_labels(spark):
    effects = {
        "Intercept": 5e4,
        "rooms": 8e3,
        "distance": -2.5e3,
        "town_A": 3e4,
        "town_B": 8e4,
        "town_C": 2e4,
    }
    guide_df = create_small_df(
        spark,
        ((*item, None) for item in effects.items()),
        "term string, effect double, unit string",
    )
    unlabelled = Dataset.of(
        generate_random_columns(spark.range(50_000), "id", DOMAINS), "id", "label"
    )
    labelled = unlabelled.with_rows(
        add_synthetic_label(unlabelled, guide_df, noise=3_000.0)
    )
    assert Preparation.learn(labelled).feature_names == [
        "num__rooms",
        "num__distance",
        "cat__town_B",
        "cat__town_C",
    ]
    result = fetch(
        compare_with_reference(LeastSquares().fit(labelled), guide_df), "term"
    )
    assert (
        result.expected.tolist() == [8e4, -2.5e3, 8e3, 5e4, -1e4]
        and result["difference"].abs().max() < 200
    )
