"""Tests for the Jaccard similarity join and connected components against an all-pairs baseline."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from dwellfit.llm import jaccard, jobs
from dwellfit.llm.components import connected_components
from dwellfit.llm.jaccard import JaccardJoin
from dwellfit.runtime import create_small_df
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    find_connected_components,
)


def make_shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    )


def expected_edges(shingles, threshold):
    pairs = combinations((doc_id for doc_id in sorted(shingles) if shingles[doc_id]), 2)
    return [
        (a, b)
        for a, b in pairs
        if len(shingles[a] & shingles[b])
        >= Fraction(str(threshold)) * len(shingles[a] | shingles[b])
    ]


def expected_clusters(texts, width, threshold):
    shingles = {doc_id: make_shingles(text, width) for doc_id, text in texts.items()}
    components = find_connected_components(
        shingles, expected_edges(shingles, threshold)
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id)
        for doc_id, component_id in components.items()
    )


def generate_near_duplicates(seed):
    """Generate groups of texts by repeatedly editing earlier ones, so many pairs fall near the similarity threshold."""
    rng, texts = random.Random(seed), []
    shared_prefix = generate_text(rng, 60)
    for num_words in (2, 6, 12, 30, 60, 150):
        variants = [
            generate_text(rng, num_words).split(),
            f"{shared_prefix} {generate_text(rng, num_words // 2)}".split(),
        ]
        for _ in range(25):
            edited = list(rng.choice(variants))
            position = rng.randrange(len(edited) + 1)
            edited[position : position + rng.randint(0, 2)] = (
                generate_text(rng, rng.randint(0, 2)).upper().split()
            )
            variants.append(edited)
        texts += [rng.choice(" \n\t").join(variant) for variant in variants]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(
    ("width", "threshold"), [(4, 0.85), (5, 0.8), (1, 0.5), (2, 1.0)]
)
def test_clusters_match_brute_force(spark, width, threshold):
    texts = [
        *generate_near_duplicates(width),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "É a",
        "é A",
    ]
    actual = (
        JaccardJoin(width, threshold).groups(make_documents(spark, texts)).collect()
    )
    assert sorted(actual) == expected_clusters(dict(enumerate(texts)), width, threshold)


def test_finds_all_edges_between_distinct_shingle_sets(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", 7)
    texts = generate_near_duplicates(0)
    shingles = {doc_id: make_shingles(text, 3) for doc_id, text in enumerate(texts)}
    canonical_ids = {
        shingle_set: doc_id for doc_id, shingle_set in reversed(shingles.items())
    }
    expected = [
        (a, b)
        for a, b in expected_edges(shingles, 0.8)
        if canonical_ids[shingles[a]] == a and canonical_ids[shingles[b]] in (a, b)
    ]
    actual = sorted(JaccardJoin(3, 0.8).links(make_documents(spark, texts)).collect())
    assert actual == [
        (a, b, len(shingles[a] & shingles[b]) / len(shingles[a] | shingles[b]))
        for a, b in expected
    ]


def test_similarity_threshold_is_inclusive(spark):
    sizes = [("a", 20), ("a", 17), ("b", 20), ("b", 16)]
    texts = [
        " ".join(f"{letter}{number}" for number in range(size))
        for letter, size in sizes
    ]
    actual = sorted(JaccardJoin(1, 0.85).groups(make_documents(spark, texts)).collect())
    assert [row.component_id for row in actual] == [0, 0, 2, 3]


def test_large_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    candidate_counts = []
    original_verify = JaccardJoin._verified
    monkeypatch.setattr(
        JaccardJoin,
        "_verified",
        lambda *args: candidate_counts.append(args[1].count())
        or original_verify(*args),
    )
    words = generate_text(random.Random(1), 200).split()
    texts = [
        " ".join([*words[: i % 200], f"edit{i}", *words[i % 200 + 1 :]])
        for i in range(1500)
    ]
    assert (
        JaccardJoin()
        .groups(make_documents(spark, texts))
        .where("component_id != 0")
        .count()
        == 0
    )
    assert sum(candidate_counts) < 10 * len(texts)


def test_preserves_rows_with_duplicate_or_null_keys(spark):
    text_a, text_b, text_c = (
        generate_text(random.Random(seed), 80) for seed in range(3)
    )
    clusters_df = JaccardJoin().groups(
        make_documents(
            spark,
            [text_a, text_a, text_b, text_b, text_c, None],
            [5, 5, 5, None, None, 1],
        )
    )
    expected = [(5, 76, 5)] * 3 + [(None, 76, 5), (None, 76, None), (1, 0, 1)]
    assert sorted(map(tuple, clusters_df.collect()), key=str) == sorted(
        expected, key=str
    )


def test_empty_input_returns_no_clusters(spark):
    assert JaccardJoin().groups(make_documents(spark, [])).count() == 0


def test_sample_corpus_clusters_match_brute_force(sample):
    expected = expected_clusters(
        {row["doc_id"]: row["text"] for row in sample.records("documents")}, 4, 0.85
    )
    assert (
        sorted(jobs.group_similar_documents(sample.spark, sample.path).collect())
        == expected
    )


def test_connected_components_handles_long_paths_and_hubs_with_few_edges_per_task(
    spark,
):
    edges = (
        [(n, n + 1) for n in range(600) if n != 300]
        + [(-(2**62), n) for n in range(1000, 1400)]
        + [(7, 7), (2, 1)]
    )
    edges_df = create_small_df(spark, edges, "a bigint, b bigint").repartition(8)
    components = dict(connected_components(edges_df, edges_per_task=150).collect())
    assert find_connected_components(
        components, components.items()
    ) == find_connected_components(components, edges)
    assert len(set(components.values())) == 3 and len(components) == 1002
