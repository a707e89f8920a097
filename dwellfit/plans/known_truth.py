"""Jobs that generate data with known ground truth, for evaluating imputation and models."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from dwellfit.operators.sampling import blank_cells
from dwellfit.operators.synthesis import (
    add_synthetic_label,
    generate_random_columns,
    infer_domains,
)
from dwellfit.sources.tables import read_listings, read_table

# Standard deviation, in euros, of the noise added to synthetic prices.
PRICE_NOISE = 30_000.0

# Fraction of each column's values to set to null.
NULL_FRACTIONS = {
    "area": Fraction(8, 250),
    "city": Fraction(6, 250),
    "kind": Fraction(5, 250),
    "distance": Fraction(5, 250),
}


def additive_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a label with known true effects for each listing: its price guide value plus noise."""
    price_guide = read_table(spark, data_dir, "price_guide")
    labelled_df = add_synthetic_label(
        read_listings(spark, data_dir), price_guide, PRICE_NOISE
    )
    return labelled_df.select("listing_id", "guide_price", "label")


def inject_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set an exact fraction of randomly chosen values in four columns to null, and flag them."""
    return blank_cells(read_listings(spark, data_dir), NULL_FRACTIONS)


def synthetic_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each listing with a synthetic one, priced from the price guide plus noise.

    Features are sampled from typical numeric ranges and known levels, independently of each other and of the source
    row, so the table can be shared or used to test whether a model recovers the guide's effects. In the rare case
    that noise takes a price below one euro, it is clipped to one euro.
    """
    listings = read_listings(spark, data_dir)
    price_guide = read_table(spark, data_dir, "price_guide")
    synthetic_data = listings.with_rows(
        generate_random_columns(
            listings.rows, listings.key, infer_domains(listings, price_guide)
        )
    )
    priced_df = add_synthetic_label(
        synthetic_data, price_guide, PRICE_NOISE
    ).selectExpr("*", "IF(label < 1, 1, label) AS price")
    return priced_df.to(listings.rows.schema)
