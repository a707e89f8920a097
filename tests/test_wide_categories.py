"""Test high-cardinality categorical features using synthetic tables with tens of thousands of towns."""

import numpy as np
import pytest
from pytest import approx
from dwellfit.models.training import TrainingSet
from dwellfit.plans import features, linear_models, quality
from dwellfit.sources.tables import table_path
from tests.helpers import Tables


def make_market_tables(spark, data_dir, towns: int, listings: int) -> Tables:
    """Write synthetic listings and appraisals whose prices are exactly linear in area plus a per-town premium."""
    listings_df = spark.range(listings, numPartitions=4).selectExpr(
        "id AS listing_id",
        "DOUBLE(20 + pmod(hash(id), 200)) AS area",
        *(
            f"BIGINT(pmod(hash(id, '{name}'), 5)) AS {name}"
            for name in ("bedrooms", "bathrooms", "built")
        ),
        f"format_string('town %06d', id % {towns}) AS city",
        *(
            f"IF(hash(id, '{name}') > 0, 'Yes', 'No') AS {name}"
            for name in ("kind", "garage", "garden")
        ),
        "DOUBLE(pmod(hash(id, 0), 30)) AS distance",
        f"BIGINT(3000 * area + 500 * (id % {towns} % 101)) AS price",
    )
    listings_df.write.parquet(table_path(data_dir, "listings"))
    appraisals_df = listings_df.where("listing_id % 499 = 1").withColumnRenamed(
        "listing_id", "appraisal_id"
    )
    appraisals_df.write.parquet(table_path(data_dir, "appraisals"))
    return Tables(spark, data_dir)


@pytest.fixture(scope="module")
def country(spark, tmp_path_factory):
    return make_market_tables(
        spark, tmp_path_factory.mktemp("country"), towns=30_000, listings=120_000
    )


def test_least_squares_recovers_per_town_premiums(country):
    actual = country.run(linear_models.fit_predict_linear)
    assert actual.prediction.to_numpy() == approx(actual.price.to_numpy(), abs=1e-4)


def test_linear_svr_objective_is_no_worse_than_true_coefficients(country):
    actual = country.run(linear_models.svr_linear)
    area = country.frame("listings").area
    true_objective = (
        (3000 * area.std(ddof=0)) ** 2
        + np.square(500.0 * (np.arange(30_000) % 101)).sum()
    ) / 2
    assert len(actual) == 30_008 and actual.objective[0] <= true_objective


def test_encoding_preprocessing_and_validation_handle_high_cardinality(spark, tmp_path):
    tables = make_market_tables(spark, tmp_path, towns=200_000, listings=200_000)
    encoded = tables.run(features.one_hot).query("column_name == 'city'")
    assert (encoded.hot_index == encoded.appraisal_id - 1).all() and set(
        encoded.width
    ) == {199_999}
    assert tables.run(
        features.fit_preprocessor, "feature_no"
    ).feature_no.tolist() == list(range(200_007))
    assert tables.run(quality.validate_listings).passed.tolist() == [True] * 6
