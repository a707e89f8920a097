"""Nearest-neighbor jobs that find the labelled listings most similar to a dwelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellfit.models.nearest_neighbors import NearestNeighbors
from dwellfit.sources.tables import read_appraisals, read_listings

_ID_COLUMN_RENAMES = {"probe_id": "appraisal_id", "neighbor_id": "listing_id"}


def knn_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact five nearest labelled listings for each appraisal."""
    model = NearestNeighbors().fit(read_listings(spark, data_dir))
    return model.search.pairs(
        read_appraisals(spark, data_dir), model.k
    ).withColumnsRenamed(_ID_COLUMN_RENAMES)


def knn_join_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of each labelled listing, excluding the listing itself.

    Approximate results are allowed, but this implementation is exact: as the table grows, fewer listings need a
    search beyond their own cell, so an approximation would save very little.
    """
    model = NearestNeighbors().fit(read_listings(spark, data_dir))
    return model.search.own_pairs(model.k).withColumnRenamed("probe_id", "listing_id")


def knn_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each appraisal's price as the mean price of its five nearest listings."""
    model = NearestNeighbors().fit(read_listings(spark, data_dir))
    return model.predict(read_appraisals(spark, data_dir)).select(
        "appraisal_id", "price", "prediction"
    )


def neighbor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw values of each appraisal's five nearest listings, with its actual and predicted price."""
    model = NearestNeighbors().fit(read_listings(spark, data_dir))
    return model.report(read_appraisals(spark, data_dir)).withColumnsRenamed(
        _ID_COLUMN_RENAMES
    )
