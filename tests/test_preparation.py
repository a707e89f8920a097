"""Tests for imputation, scaling, encoding and training data validation."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from dwellfit.dataset import Dataset
from dwellfit.models.training import TrainingSet
from dwellfit.operators.imputation import approximate_medians, most_frequent_levels
from dwellfit.operators.levels import PreparationTable
from dwellfit.operators.preparation import EmptyColumnError, Preparation
from dwellfit.operators.profiling import diff_tables, count_missing_values
from dwellfit.operators.validation import run_checks
from dwellfit.plans import features, quality
from dwellfit.sources.tables import read_appraisals, read_listings
from tests import brute_force
from tests.brute_force import NUMERIC_COLUMNS, Encoder
from tests.helpers import make_dataset, fetch


def encode_rows(
    preparation: Preparation, data: Dataset, scaled: bool
) -> list[list[float]]:
    return [
        row.tolist()
        for row in fetch(preparation.transform(data, scaled), data.key).features
    ]


def violations(data: Dataset, expected_columns: list[str]) -> dict[str, int]:
    return (
        fetch(run_checks(data, expected_columns))
        .set_index("check_name")
        .violations.to_dict()
    )


def test_median_averages_middle_values_and_ignores_null_and_non_finite(spark):
    data = make_dataset(
        spark,
        "x double, y int",
        [(x, 0) for x in (1, 2, 3, 10, None, math.nan, math.inf, -math.inf)],
    )
    assert encode_rows(Preparation.learn(data), data, scaled=False) == [
        [1],
        [2],
        [3],
        [10],
        *[[2.5]] * 4,
    ]


def test_scale_is_population_stddev_or_one_for_constant_column(spark):
    data = make_dataset(
        spark,
        "x int, constant double, y int",
        [(1, 0.1, 0), (2, 0.1, 0), (3, None, 0), (10, 0.1, 0)],
    )
    x, constant = (preparation := Preparation.learn(data)).numeric
    assert (x.mean, x.scale, constant.scale) == approx((4, math.sqrt(12.5), 1))
    assert [row[1] for row in encode_rows(preparation, data, scaled=True)] == [
        0,
        0,
        0,
        0,
    ]


def test_mode_ties_break_alphabetically_and_first_and_unseen_levels_encode_as_zeros(
    spark,
):
    train = make_dataset(
        spark,
        "c string, y int",
        [(level, 0) for level in ("c", "c", "b", "b", "a", None, None, None)],
    )
    test = make_dataset(
        spark, "c string, y int", [(level, 0) for level in ("a", "c", "z", None)]
    )
    assert encode_rows(Preparation.learn(train), test, scaled=True) == [
        [0, 0],
        [0, 1],
        [0, 0],
        [1, 0],
    ]
    assert most_frequent_levels(train) == {"c": "b"}


def test_handles_special_characters_in_names_and_single_level_columns(spark):
    data = make_dataset(
        spark,
        "`a.b` int, `c``d e` string, same string, y int",
        [(1, "x.y", "s", 0), (3, "`", "s", 0)],
    )
    preparation = Preparation.learn(data)
    assert preparation.feature_names == ["num__a.b", "cat__c`d e_x.y"]
    assert encode_rows(preparation, data, scaled=True) == [[-1, 1], [1, 0]]


@pytest.mark.parametrize(
    "learn, rows, column",
    [
        (Preparation.learn, [(math.nan, "a", 0)], "x"),
        (Preparation.learn, [(1.0, None, 0)], "c"),
        (Preparation.learn, [], "x"),
        (approximate_medians, [(math.inf, "a", 0)], "x"),
        (most_frequent_levels, [(1.0, None, 0)], "c"),
    ],
)
def test_all_missing_column_raises_error_with_column_name(spark, learn, rows, column):
    with pytest.raises(EmptyColumnError, match=f"'{column}'"):
        learn(make_dataset(spark, "x double, c string, y int", rows))


def test_preparation_table_matches_in_memory_preparation(spark, awkward):
    listings = read_listings(spark, awkward.path)
    assert PreparationTable.learn(listings).fetch() == Preparation.learn(listings)


def test_sql_and_numpy_encodings_match(spark, awkward):
    preparation = Preparation.learn(read_listings(spark, awkward.path))
    appraisals = read_appraisals(spark, awkward.path)
    matrix = preparation.design_matrix(
        preparation.compact_columns(appraisals.rows.toArrow().sort_by("appraisal_id"))
    )
    assert matrix.tolist() == encode_rows(preparation, appraisals, scaled=True)


def test_fold_preparation_excludes_held_out_rows(spark, awkward):
    listings = awkward.priced()
    training_set = TrainingSet.folded(read_listings(spark, awkward.path))
    for (train_idx, _), preparation in zip(
        brute_force.folds(len(listings)), training_set.preparations
    ):
        expected = Encoder(listings.iloc[train_idx])
        assert preparation.feature_names == expected.names
        assert [
            numeric.fill for numeric in preparation.numeric
        ] == expected.medians.tolist()
        assert [numeric.scale for numeric in preparation.numeric] == approx(
            expected.scales.tolist(), rel=1e-12
        )


@pytest.mark.parametrize("job", [features.prepare_linear, features.prepare_tree])
def test_feature_names_are_written_to_schema_metadata_and_output(
    spark, awkward, tmp_path, job
):
    names = Encoder(awkward.frame("listings")).names
    assert (
        job(spark, awkward.path, str(tmp_path)).schema["features"].metadata["names"]
        == names
    )
    assert (
        pd.read_parquet(tmp_path / "feature_names")
        .sort_values("feature_no")
        .feature.tolist()
        == names
    )


def test_approximate_median_imputation_fills_only_missing_values(tables, tmp_path):
    listings = tables.frame("listings")
    report = tables.run(features.impute_median_approx, output=tmp_path)
    assert report.column_name.tolist() == NUMERIC_COLUMNS
    for column, n_present, n_filled, fill_value in report.itertuples(index=False):
        present = listings[column][np.isfinite(listings[column])]
        assert (n_present, n_filled) == (len(present), len(listings) - len(present))
        assert (
            max((present < fill_value).mean(), (present > fill_value).mean()) <= 0.501
        )
        listings[column] = present.reindex(listings.index, fill_value=fill_value)
    stored = pd.read_parquet(tmp_path / "listings_filled").sort_values(
        "listing_id", ignore_index=True
    )
    pd.testing.assert_frame_equal(stored, listings, check_dtype=False, check_exact=True)


def test_validate_listings_reports_violation_counts(tables):
    price = tables.frame("listings").price
    report = tables.run(quality.validate_listings).set_index("check_name")
    failing = {
        "price_present": price.isna().sum(),
        "price_positive": (~(price > 0)).sum(),
    }
    passing = dict.fromkeys(
        ["columns_expected", "linear_no_gaps", "tree_no_gaps", "rows_kept"], 0
    )
    assert report.violations.to_dict() == failing | passing and report.passed.equals(
        report.violations == 0
    )
    assert report.checked.to_dict() == dict.fromkeys(report.index, len(price)) | {
        "columns_expected": 11
    }


def test_failed_checks_are_reported_without_raising(spark):
    data = make_dataset(spark, "x double, y int", [(1.0, 1), (None, 2)])
    counts = violations(
        data.with_rows(data.rows.union(data.rows.limit(1))), ["id", "y", "x", "z"]
    )
    assert (
        counts["columns_expected"],
        counts["rows_kept"],
        counts["tree_no_gaps"],
    ) == (3, 2, 0)
    assert violations(data.where("x IS NULL"), data.rows.columns)["linear_no_gaps"] == 1


def test_missing_share_is_null_for_empty_table(spark):
    result = fetch(count_missing_values(make_dataset(spark, "x double, y int", [])))
    assert result.n_missing.tolist() == [0, 0] and result.missing_share.isna().all()


def test_diff_tables_ignores_row_order(spark, awkward):
    df = read_listings(spark, awkward.path).rows
    assert diff_tables({"first": df, "second": df.sort("area")}).isEmpty()
