"""Tests for the language and quality classifiers: exact inference, held-out accuracy and edge cases."""

import random
import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from dwellfit.llm import jobs
from dwellfit.llm.chains import forward_backward
from dwellfit.llm.language import LanguageLearner
from dwellfit.llm.quality import QualityLearner, compute_term_vectors
from dwellfit.llm.samples import is_held_out, sample_per_class
from dwellfit.llm.tables import read_corpus_table
from dwellfit.runtime import create_small_df
from tests.helpers import fetch
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    make_string_array,
)

# Two synthetic languages that share the word "na".
SYLLABLES = {"north": ("ka", "lo", "mi", "na"), "south": ("tré", "vu", "zhe", "na")}


@pytest.fixture(scope="module")
def two_languages(spark):
    rng = random.Random(0)
    rows = [
        (n, generate_text(rng, 40, SYLLABLES[lang]), lang)
        for n, lang in enumerate(list(SYLLABLES) * 200)
    ]
    rows += [
        (1000, None, "north"),
        (1001, "kalo", None),
        (None, "kalo", "south"),
        rows[0],
    ]
    return LanguageLearner().fit(
        create_small_df(spark, rows, "doc_id bigint, text string, lang string")
    )


@pytest.mark.parametrize("lengths", [[3, 0, 1, 5, 2, 5], [1], [0], []])
def test_forward_backward_matches_brute_force(lengths):
    rng = np.random.default_rng(0)
    potentials = rng.random((sum(lengths), 3))
    initial = rng.random(3)
    transitions = rng.random((3, 3))
    marginals = np.zeros_like(potentials)
    transition_counts = np.zeros((3, 3))
    for start, length in zip(np.cumsum([0, *lengths]), lengths):
        rows = np.arange(start, start + length)
        weights = {}
        for path in product(range(3), repeat=length) if length else ():
            weights[path] = (
                initial[path[0]]
                * potentials[rows, path].prod()
                * transitions[path[:-1], path[1:]].prod()
            )
        for path, weight in weights.items():
            marginals[rows, path] += weight / sum(weights.values())
            for transition in pairwise(path):
                transition_counts[transition] += weight / sum(weights.values())
    actual = forward_backward(potentials, np.array(lengths, int), initial, transitions)
    np.testing.assert_allclose(actual[0], marginals)
    np.testing.assert_allclose(actual[1], transition_counts)


def test_labels_each_span_of_code_switched_text(spark, two_languages):
    expected_spans = [
        ("north", "Kalo mika na lomi, kami"),
        ("south", "trévu zhe na vuzhe 42 VUTRÉ zhevu"),
    ]
    expected_spans.append(("north", "milo kaka"))
    text = "😀  " + "\n".join(words for _, words in expected_spans) + " !"
    (row,) = two_languages.identify(make_documents(spark, [text])).collect()
    assert [
        (span.lang, text[span.start : span.start + span.length]) for span in row.spans
    ] == expected_spans
    assert 0.5 <= row.score < 0.6
    assert np.trace(two_languages.transitions) > np.trace(
        two_languages.transitions[::-1]
    )


def test_long_text_is_classified_without_truncation(spark, two_languages):
    rng = random.Random(1)
    text = f"{generate_text(rng, 10_000, SYLLABLES['north'])} {generate_text(rng, 30_000, SYLLABLES['south'])}"
    assert (
        two_languages.identify(make_documents(spark, [text])).first().lang_pred
        == "south"
    )


def test_only_texts_without_letters_are_undetermined(spark, two_languages):
    texts = [*EDGE_CASE_TEXTS, "123 ... ½ Ⅷ", "😀"]
    predictions = fetch(
        two_languages.identify(
            make_documents(spark, texts * 2, [*range(len(texts))] * 2)
        ),
        "doc_id",
    )
    has_letters = [any(map(str.isalpha, text or "")) for text in np.repeat(texts, 2)]
    assert (predictions["lang_pred"] != "und").tolist() == has_letters
    assert predictions["score"].between(0, 1).all()


def test_filters_by_language_and_confidence_with_null_keys(spark, two_languages):
    texts = [
        "kalo mika lomi",
        "trévu zhevu",
        "kalo mika trévu zhevu",
        "123",
        None,
        "слова другого письма",
    ]
    docs_df = make_documents(spark, texts, [None] * 6)
    assert {row.text for row in two_languages.keep(docs_df, 0.9).collect()} == set(
        texts[:3]
    )
    assert two_languages.keep(docs_df, 0.9, ["north"]).collect() == docs_df.take(1)


def test_large_script_language_is_not_rejected_for_unseen_trigrams(spark):
    # A synthetic language with a 500-character script.
    rng = random.Random(2)
    script = [chr(0x4E00 + n) for n in range(500)]
    docs_df = make_documents(
        spark, ["".join(rng.choices(script, k=150)) for _ in range(60)]
    ).withColumn("lang", lit("x"))
    model = LanguageLearner().fit(docs_df.where(~is_held_out("doc_id")))
    assert model.keep(docs_df, 0.25, min_familiarity=0.65).count() == 60


def test_language_accuracy_on_held_out_set(sample, corpus):
    predictions = sample.run(jobs.identify_languages, "doc_id")
    assert predictions["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in corpus["doc_id"]
    ]
    eval_mask = (
        predictions["held_out"] & corpus["lang"].notna() & corpus["text"].notna()
    )
    assert (predictions["lang_pred"] == corpus["lang"])[eval_mask].mean() >= 0.95


def test_quality_balanced_accuracy_on_held_out_set(sample):
    predictions = (
        sample.run(jobs.score_quality, "doc_id")
        .merge(sample.frame("labels"))
        .query("held_out")
    )
    assert (predictions["predicted"] == predictions["quality"]).groupby(
        predictions["quality"]
    ).mean().mean() >= 0.8


def test_predictions_are_independent_of_held_out_labels_and_row_order(sample):
    docs_df, labels_df = (
        read_corpus_table(sample.spark, sample.path, name)
        for name in ("documents", "labels")
    )
    relabelled_df = docs_df.withColumn(
        "lang", when(is_held_out("doc_id"), "xx").otherwise(col("lang"))
    ).repartition(11)
    flipped_df = labels_df.withColumn(
        "quality", F.abs(is_held_out("doc_id").cast("int") - col("quality"))
    )
    assert set(jobs.predict_languages(docs_df).collect()) == set(
        jobs.predict_languages(relabelled_df).collect()
    )
    assert set(jobs.score_document_quality(docs_df, labels_df).collect()) == set(
        jobs.score_document_quality(relabelled_df, flipped_df).collect()
    )


def test_quality_scores_match_weighted_knn_vote(spark):
    rng = random.Random(2)
    corruptions = (
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text[:9] * 30,
    )
    texts = [
        (
            corruptions[n % 3](generate_text(rng, 50))
            if n % 2 == 0
            else generate_text(rng, 50)
        )
        for n in range(400)
    ]
    label_rows = [*((n, n % 2) for n in range(200)), (0, 0), (300, None), (999, 1)]
    labels_df = create_small_df(spark, label_rows, "doc_id int, quality int")
    model = QualityLearner(documents_per_label=60, neighbours=5).fit(
        make_documents(spark, texts), labels_df
    )
    predictions = fetch(
        model.score(make_documents(spark, [*texts, *EDGE_CASE_TEXTS])), "doc_id"
    )
    assert (
        len(model.voters) == 120
        and predictions["predicted"][200:400].tolist() == [0, 1] * 100
    )

    for text, score in zip(
        [*texts, *EDGE_CASE_TEXTS], predictions["score"], strict=True
    ):
        cosines = model.voters @ (
            compute_term_vectors(make_string_array([text or ""]))[0] @ model.projection
        )
        weights = np.where(
            cosines >= np.sort(cosines)[-5] - 1e-12,
            np.maximum(cosines, 0) ** model.sharpness,
            0,
        )
        assert score == pytest.approx(
            np.average(model.labels, weights=weights) if weights.any() else 0.5
        )


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS, []], ids=["odd", "empty"])
def test_returns_default_predictions_without_labels(spark, texts):
    docs_df = make_documents(spark, texts).withColumn("lang", lit(None).cast("string"))
    assert jobs.predict_languages(docs_df).select("lang_pred", "score").collect() == [
        ("und", 0)
    ] * len(texts)
    scores_df = jobs.score_document_quality(
        docs_df, create_small_df(spark, [], "doc_id bigint, quality int")
    )
    assert [row.score for row in scores_df.collect()] == [0.5] * len(texts)


def test_sample_per_class_caps_rows_and_reports_full_class_counts(spark):
    df = spark.range(5000).selectExpr(
        "id AS key", "STRING(id) AS text", "IF(id < 3, 'rare', 'hot') AS label"
    )
    sampled_df, class_counts = sample_per_class(
        df.select("key", "text"), df.select("key", "label"), per_class=10
    )
    assert class_counts == {"hot": 4997, "rare": 3}
    assert dict(sampled_df.groupBy("label").count().collect()) == {"hot": 10, "rare": 3}
