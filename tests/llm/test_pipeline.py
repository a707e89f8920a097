"""Tests for the corpus pipeline, using the sample corpus plus a few synthetic documents."""

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from dwellfit.llm.selecting import deduplicate_by_key
from dwellfit.llm.tables import read_corpus_table
from tests.llm.made_up import make_documents, generate_text


def copy_tables(sample, output_dir, transform):
    for name in ("documents", "labels"):
        table = pq.read_table(sample.folder / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(transform(name, table.to_pylist()), table.schema),
            output_dir / f"{name}.parquet",
        )


def test_each_stage_drops_expected_documents_and_adds_none(sample, corpus, tmp_path):
    high_quality_docs = (
        corpus.merge(sample.frame("labels")).query("quality == 1").dropna(subset="text")
    )
    words = " ".join(high_quality_docs.query("lang == 'en'")["text"]).split()
    sampled_words = random.Random(0).choices(words, k=400)
    extra_docs = {
        9000: None,
        9001: "12 345 !!!",
        9002: " ".join(f"{word.upper()}!!" for word in sampled_words),
        9003: " ".join(sampled_words),
        9004: " ".join(sampled_words),
        9005: " ".join([*sampled_words[:200], "changed", *sampled_words[201:]]),
    }
    rows = [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [
            *extra_docs.items(),
            (9003, extra_docs[9003]),
            (None, "no id"),
        ]
    ]
    copy_tables(
        sample, tmp_path, lambda name, records: records + rows * (name == "documents")
    )

    packed_df = corpus_pipeline.run(sample.spark, str(tmp_path), str(tmp_path / "out"))
    stage_outputs = [
        pq.read_table(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
    ]
    stage_ids = [set(table["doc_id"].to_pylist()) for table in stage_outputs]
    assert [doc_ids & set(extra_docs) for doc_ids in stage_ids] == [
        {9002, 9003, 9004, 9005},
        {9003, 9004, 9005},
        {9003},
        {9003},
    ]
    assert stage_ids[0] >= stage_ids[1] >= stage_ids[2] == stage_ids[
        3
    ] and packed_df.where("piece = 0").count() == len(stage_outputs[2])
    assert all(
        table.column_names == list(corpus.columns) for table in stage_outputs[:-1]
    )
    assert high_quality_docs["doc_id"].isin(stage_ids[1]).mean() >= 0.98


def test_drops_unknown_languages_in_known_script_and_keeps_clean_documents(
    sample, corpus, tmp_path
):
    # Both the gibberish and the unseen language are synthetic.
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(60)
    )
    unseen_language_text = generate_text(
        rng, 60, ("kyy", "sso", "uk", "pii", "hjo", "lma")
    )
    rows = [
        {"doc_id": -1, "text": gibberish},
        {"doc_id": -2, "text": unseen_language_text},
    ]
    copy_tables(
        sample, tmp_path, lambda name, records: records + rows * (name == "documents")
    )
    docs_df = read_corpus_table(sample.spark, str(tmp_path), "documents")
    filtered_df = corpus_pipeline.keep_known_languages(
        sample.spark, docs_df, str(tmp_path)
    )
    has_letters = [any(map(str.isalpha, text)) for text in corpus["text"].fillna("")]
    assert (
        sorted(row.doc_id for row in filtered_df.select("doc_id").collect())
        == corpus["doc_id"][has_letters].tolist()
    )


def test_pipeline_handles_empty_tables(sample, tmp_path):
    copy_tables(sample, tmp_path, lambda name, records: [])
    assert corpus_pipeline.run(sample.spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_extra_columns(sample, corpus, name, stage):
    docs_df = make_documents(
        sample.spark, corpus["text"].dropna()[:30].tolist()
    ).selectExpr("*", "'en' AS lang")
    result_df = stage(sample.spark, docs_df, sample.path)
    assert (
        result_df.columns == docs_df.columns
        and 0 < result_df.count()
        and result_df.exceptAll(docs_df).isEmpty()
    )


def test_deduplicate_by_key_keeps_one_row_per_key(spark):
    docs_df = make_documents(spark, ["a", "b", "b", "c", "d"], [1, 1, 1, 2, None])
    assert sorted(deduplicate_by_key(docs_df, "doc_id").select("text").collect()) == [
        ("b",),
        ("c",),
        ("d",),
    ]
