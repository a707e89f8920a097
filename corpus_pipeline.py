"""Corpus pipeline: language filtering, quality filtering, near-duplicate removal and sequence packing.

Every stage takes the Spark session, the previous stage's output, and the input table directory. Each result is
written to Parquet and read back, so losing an executor only recomputes the current stage. The filtering stages
preserve all input columns, and every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dwellfit.llm.jaccard import JaccardJoin
from dwellfit.llm.jobs import (
    train_language_model,
    build_packing_manifest,
    train_quality_model,
)
from dwellfit.llm.selecting import deduplicate_by_key, exclude_keys
from dwellfit.llm.tables import read_corpus_table
from dwellfit.runtime import resolve_output_folder
from dwellfit.sources.tables import write_new_table

# Texts that mix known languages score well above this threshold; texts in an unknown script score well below it.
MIN_LANGUAGE_CONFIDENCE = 0.25

# Clean texts score near 1, or somewhat lower if they are short and contain codes. Random letters score near 0.3.
MIN_TRIGRAM_COVERAGE = 0.65


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no trained language in script or spelling.

    Texts of only a few letters are kept. Texts in other languages with similar spelling may also pass the filter.
    """
    return train_language_model(docs).keep(
        docs, MIN_LANGUAGE_CONFIDENCE, min_familiarity=MIN_TRIGRAM_COVERAGE
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose labelled neighbours are mostly low quality. Keep all documents if there are no labels."""
    return train_quality_model(docs, read_corpus_table(spark, sf_dir, "labels")).keep(
        docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (Jaccard threshold 0.8 on five-word shingles).

    Rows with the same `doc_id` are treated as duplicates. Rows with a null `doc_id` cannot be identified and are kept.
    """
    docs = deduplicate_by_key(docs, "doc_id")
    components_df = JaccardJoin(shingle_words=5, threshold=0.8).groups(docs)
    return exclude_keys(docs, components_df.where("doc_id != component_id"), "doc_id")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, write each output under its stage name, and return the final output.

    Existing tables are never overwritten, so `output_dir` must not contain results from an earlier run.
    """
    output_root = resolve_output_folder(spark, "corpus_pipeline", output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_new_table(stage(spark, docs, sf_dir), f"{output_root}/{name}")
    return docs
