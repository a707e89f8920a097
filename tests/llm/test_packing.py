"""Tests for tokenization against the reference tokenizer and sequence packing against exhaustive search."""

import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dwellfit.llm import jobs, texts
from dwellfit.llm.packing import assemble_sequences, pack_sequences, plan_sequences
from dwellfit.llm.tables import resolve_tokenizer_path
from dwellfit.llm.tokenizing import TokenEncoder, tokenize_into_pieces
from dwellfit.runtime import create_small_df
from tests.helpers import fetch
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    edge_case_text_strategy,
    make_documents,
    make_string_array,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder.load(resolve_tokenizer_path(jobs.BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def true_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def assert_contiguous(packed, capacity):
    packed = packed.sort_values(["sequence_id", "offset"])
    end_offsets = packed.groupby("sequence_id")["length"].cumsum()
    assert (
        packed["offset"] == end_offsets - packed["length"]
    ).all() and end_offsets.max() <= capacity


@settings(deadline=None, max_examples=300)
@given(st.lists(edge_case_text_strategy, max_size=6))
def test_per_word_encoding_matches_reference_tokenizer(encoder, true_ids, input_texts):
    ids, offsets = encoder.encode(make_string_array(input_texts))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(true_ids, input_texts))


def test_cache_eviction_does_not_change_token_ids(monkeypatch, encoder, true_ids):
    monkeypatch.setattr(texts, "MEMO_BYTES", 200)
    for text in EDGE_CASE_TEXTS[1:] * 2:
        assert encoder.encode(make_string_array([text]))[0].tolist() == true_ids(text)


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    encoder = TokenEncoder.load(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = (
        Tokenizer.from_str(encoder.definition)
        .encode(EDGE_CASE_TEXTS[6], add_special_tokens=False)
        .ids
    )
    assert (
        encoder.encode(make_string_array([EDGE_CASE_TEXTS[6], ""]))[0].tolist()
        == expected
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=10))
def test_each_sequence_is_maximally_filled_from_remaining_pieces(lengths):
    remaining = Counter(lengths)
    for pattern in plan_sequences(remaining, 20):
        for _ in range(pattern.sequences):
            subset_sums = (
                sum(subset)
                for size in range(remaining.total() + 1)
                for subset in combinations(remaining.elements(), size)
            )
            assert sum(Counter(pattern.copies).elements()) == max(
                total for total in subset_sums if total <= 20
            )
            assert Counter(pattern.copies) <= remaining
            remaining = remaining - Counter(pattern.copies)
    assert not remaining


def test_packing_plan_size_is_bounded_for_large_corpus():
    length_counts = {length: 10**9 // length for length in range(1, 257)}
    patterns = plan_sequences(length_counts, 256)
    total_tokens = sum(length * count for length, count in length_counts.items())
    assert (
        len(patterns) < 1000
        and sum(pattern.sequences for pattern in patterns)
        <= total_tokens / 256 * 1.0001
    )


def test_sample_corpus_packing_is_lossless_and_near_optimal(sample, true_ids):
    packed = sample.run(jobs.pack_documents, "doc_id", "piece")
    expected = []
    for document in sorted(sample.records("documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*true_ids(document["text"]), 0], "<u4")
        starts = sorted({0, *range(len(ids) % 2048, len(ids), 2048)})
        for piece_index, (start, piece_ids) in enumerate(
            zip(starts, np.split(ids, starts[1:]))
        ):
            expected.append(
                [
                    document["doc_id"],
                    piece_index,
                    start,
                    len(piece_ids),
                    zlib.crc32(piece_ids.tobytes()),
                ]
            )
    assert (
        packed[["doc_id", "piece", "start", "length", "ids_crc32"]].to_numpy().tolist()
        == expected
    )
    assert_contiguous(packed, 2048)
    assert packed["sequence_id"].nunique() <= packed["length"].sum() // 2048 + 2


def test_assembled_sequences_preserve_edge_case_and_duplicate_documents(
    spark, encoder, true_ids
):
    docs_df = make_documents(
        spark,
        [*EDGE_CASE_TEXTS, "twice", "twice", "no id"],
        [*range(len(EDGE_CASE_TEXTS)), 90, 90, None],
    )
    packed_df = pack_sequences(
        tokenize_into_pieces(docs_df, encoder, 64, end_id=7), 64, ["doc_id", "piece"]
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.token_ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    actual = {}
    for row in packed_df.orderBy("piece").collect():
        actual.setdefault(row.doc_id, []).extend(
            sequences[row.sequence_id][row.offset : row.offset + row.length]
        )
    expected = {
        doc_id: [*true_ids(text), 7]
        for doc_id, text in [*enumerate(EDGE_CASE_TEXTS), (None, "no id")]
    }
    assert actual == expected | {90: [*true_ids("twice"), 7] * 2}


def test_packing_skewed_lengths_is_independent_of_row_order(spark):
    pieces_df = with_clashing_columns(
        spark.range(20_000).selectExpr(
            "id", "IF(id % 3 = 0, 30, id % 97 + 1) AS length"
        )
    )
    first, second = (
        fetch(pack_sequences(pieces_df.repartition(num_partitions), 100, ["id"]), "id")
        for num_partitions in (1, 5)
    )
    assert first.equals(second) and (first["rank"] == "other").all()
    assert_contiguous(first, 100)


def test_pieces_with_invalid_lengths_get_null_offsets(spark):
    pieces_df = create_small_df(
        spark, enumerate([None, 0, -1, 11, 10]), "id int, length int"
    )
    assert [
        row.offset
        for row in pack_sequences(pieces_df, 10, ["id"]).orderBy("id").collect()
    ] == [None] * 4 + [0]


def test_empty_input_returns_empty_manifest(spark):
    assert jobs.build_packing_manifest(make_documents(spark, [])).count() == 0
