"""Jobs that split the labelled listings for training and testing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellfit.operators.ordering import assign_folds
from dwellfit.operators.sampling import mark_test_rows, split_train_test
from dwellfit.runtime import resolve_output_folder
from dwellfit.sources.tables import read_listings, write_tables


def feature_label_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the labelled listings' predictors and labels to separate tables, and return them joined on ID."""
    labelled = read_listings(spark, data_dir).labelled()
    tables = {
        "predictors": labelled.rows.drop(labelled.label),
        "labels": labelled.rows.select(labelled.key, labelled.label),
    }
    saved_tables = write_tables(
        tables, resolve_output_folder(spark, "feature_label_split", output_dir)
    )
    return saved_tables["predictors"].join(saved_tables["labels"], labelled.key)


def holdout_split(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an exact 80/20 random train/test split of the labelled listings, and return each row's assignment."""
    flagged = mark_test_rows(read_listings(spark, data_dir).labelled())
    saved_tables = write_tables(
        split_train_test(flagged),
        resolve_output_folder(spark, "holdout_split", output_dir),
    )
    train_df, test_df = (
        saved_tables[split].selectExpr(flagged.key, f"{split == 'test'} AS is_test")
        for split in ("train", "test")
    )
    return train_df.unionByName(test_df)


def kfold_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the labelled listings in ID order and assign them to five contiguous folds."""
    labelled = read_listings(spark, data_dir).labelled()
    return assign_folds(labelled.rows.select(labelled.key), labelled.key)
