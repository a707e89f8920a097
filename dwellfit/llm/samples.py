"""Size-limited stratified sampling of labelled texts for training classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, expr, row_number

from dwellfit.functions.draws import DEFAULT_SEED, uniform
from dwellfit.functions.sql import ident
from dwellfit.runtime import collect_at_most, materialize

MAX_CLASSES = 1000


def is_held_out(key: str) -> Column:
    """Return a predicate that deterministically holds out a third of the keys for classifier evaluation."""
    return crc32(col(ident(key)).cast("string").cast("binary")) % 3 == 1


def sample_per_class(
    texts: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, dict]:
    """Return up to `per_class` random (`key`, `label`, `text`) rows per class, and the class sizes before sampling.

    `labels` has `key` and `label` columns. Rows with a null in either, or with no matching text, are dropped. Keys
    are deduplicated by taking the maximum label and the maximum text. Only the sampled texts are shuffled.
    """
    labelled_df = labels.dropna().groupBy("key").agg(F.max("label").alias("label"))
    labelled_df = materialize(
        labelled_df.join(texts.select("key").distinct(), "key", "left_semi")
    )
    class_counts_df = labelled_df.groupBy("label").count()
    class_sizes = dict(sorted(collect_at_most(class_counts_df, MAX_CLASSES, "classes")))
    # Downsample each class first, with some margin over its quota, so that no task has to rank an entire class.
    candidates_df = (
        labelled_df.join(broadcast(class_counts_df), "label")
        .withColumn("draw", expr(uniform("key", "labelled sample", DEFAULT_SEED)))
        .where(col("draw") * col("count") < 2 * per_class + 50)
    )
    row_num = row_number().over(Window.partitionBy("label").orderBy("draw", "key"))
    sampled_df = (
        candidates_df.withColumn("place", row_num)
        .where(col("place") <= per_class)
        .select("key", "label")
    )
    return (
        texts.join(broadcast(sampled_df), "key")
        .groupBy("key", "label")
        .agg(F.max("text").alias("text")),
        class_sizes,
    )
