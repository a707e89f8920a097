"""Tests for token counting, encoding and decoding against the SentencePiece and tokenizers libraries."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec
from tokenizers.models import Unigram

from dwellfit.llm import jobs
from dwellfit.llm.piece_model import SPACE_SYMBOL, SentencePieceModel, PieceType
from dwellfit.llm.sentence_pieces import decode, encode
from dwellfit.llm.suffix_array import SuffixArray
from dwellfit.llm.tables import resolve_tokenizer_path
from dwellfit.llm.texts import SEPARATOR, to_code_points, joined, joined_code_points
from dwellfit.llm.token_counts import count_tokens
from dwellfit.runtime import create_small_df
from tests.llm.made_up import EDGE_CASE_TEXTS, make_documents, with_clashing_columns


@pytest.fixture(scope="module")
def published():
    return SentencePieceModel.load(resolve_tokenizer_path(jobs.PIECE_MODEL_FILE))


def make_tiny_model(seed, model_type, byte_fallback):
    """Build a model with a synthetic vocabulary that has many tied scores and pieces that may span spaces."""
    rng, proto = random.Random(seed), ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = (
        model_type,
        byte_fallback,
    )
    proto.normalizer_spec.remove_extra_whitespaces = byte_fallback
    proto.pieces.add(piece="<unk>", type=PieceType.UNKNOWN)
    proto.pieces.add(piece="<s>", type=PieceType.CONTROL)
    for byte in range(256 * byte_fallback):
        proto.pieces.add(piece=f"<0x{byte:02X}>", type=PieceType.BYTE)
    alphabet = (
        f"ab{SPACE_SYMBOL}" if model_type == TrainerSpec.BPE else f"abé{SPACE_SYMBOL}"
    )
    multi_char_pieces = {
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(90)
    }
    for piece in ["a", "b", SPACE_SYMBOL, *sorted(multi_char_pieces)]:
        proto.pieces.add(piece=piece, score=-rng.randint(1, 4))
    return SentencePieceModel(proto.SerializeToString())


def random_texts(alphabet):
    rng = random.Random(0)
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(1500)]


def assert_matches_sentencepiece(spark, model, texts):
    processor = SentencePieceProcessor(model_proto=model.serialized)
    docs_df = make_documents(spark, texts)
    expected = [processor.encode(text or "") for text in texts]
    encoded = sorted(encode(docs_df, model).collect())
    assert [row.ids for row in encoded] == expected
    expected_round_trips = [
        processor.decode(ids) == (text or "") for ids, text in zip(expected, texts)
    ]
    assert [row.round_trips for row in encoded] == expected_round_trips
    assert [
        row.n_tokens for row in sorted(count_tokens(docs_df, model).collect())
    ] == list(map(len, expected))


@settings(deadline=None)
@given(
    st.text("abc日", min_size=1, max_size=200),
    st.lists(st.text("abcd", min_size=1, max_size=30), max_size=8),
)
def test_suffix_array_finds_all_occurrences(text, patterns):
    patterns = [*patterns, text[-30:], text[:25]]
    index = SuffixArray(to_code_points(text), depth=30)
    actual = index.occurrences(
        to_code_points("".join(patterns)), np.array(list(map(len, patterns)))
    )
    expected = [
        (start, n)
        for start in range(len(text))
        for n, pattern in enumerate(patterns)
        if text.startswith(pattern, start)
    ]
    assert sorted(zip(*actual)) == expected


@pytest.mark.parametrize("unigram", [False, True], ids=["bpe", "unigram"])
def test_pretrained_model_encoding_matches_sentencepiece(spark, published, unigram):
    texts = [*EDGE_CASE_TEXTS, *random_texts("   ==--**eeinrstt\r\né𠜎")]
    assert_matches_sentencepiece(
        spark, published.as_unigram() if unigram else published, texts
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize(
    "kind", [TrainerSpec.UNIGRAM, TrainerSpec.BPE], ids=["unigram", "bpe"]
)
def test_tie_breaking_and_unknown_characters_match_sentencepiece(
    spark, kind, byte_fallback
):
    assert_matches_sentencepiece(
        spark,
        make_tiny_model(byte_fallback, kind, byte_fallback),
        random_texts("aaabbb  é😀"),
    )


@settings(deadline=None, database=None)
@given(words=st.lists(st.text()))
def test_joining_preserves_words_and_appends_separators(words):
    expected = "".join(word + SEPARATOR for word in words)
    sliced = pa.array(["é", *words], pa.large_string())[1:]
    assert joined(sliced) == expected and joined_code_points(sliced).tolist() == list(
        map(ord, expected)
    )


def test_token_counts_match_tokenizers_library(spark):
    model = make_tiny_model(7, TrainerSpec.UNIGRAM, byte_fallback=False)
    texts = random_texts("aaabbb  😀")
    reference_model = Unigram(
        [(piece.piece, piece.score) for piece in model.proto.pieces], 0, False
    )
    normalize = SentencePieceProcessor(model_proto=model.serialized).normalize
    actual = sorted(count_tokens(make_documents(spark, texts), model).collect())
    assert [row.n_tokens for row in actual] == [
        len(reference_model.tokenize(normalize(text))) for text in texts
    ]


@pytest.mark.parametrize("trims", [False, True])
def test_decoding_arbitrary_ids_matches_sentencepiece(spark, published, trims):
    model = (
        make_tiny_model(0, TrainerSpec.BPE, byte_fallback=True) if trims else published
    )
    rng = random.Random(1)
    processor = SentencePieceProcessor(model_proto=model.serialized)
    id_pool = [
        0,
        1,
        1,
        35,
        198,
        172,
        243,
        162,
        model.pieces[SPACE_SYMBOL],
        model.pieces[SPACE_SYMBOL],
        *range(259, 275),
    ]
    id_lists = [rng.choices(id_pool, k=rng.randint(0, 6)) for _ in range(1000)]
    ids_df = create_small_df(
        spark, enumerate([*id_lists, None, [None, -1, 10**6]]), "n int, ids array<int>"
    )
    actual = [
        row.text
        for row in decode(with_clashing_columns(ids_df), model).orderBy("n").collect()
    ]
    assert actual == [
        *map(processor.decode, id_lists),
        None,
        processor.decode([0, 0, 0]),
    ]


@pytest.mark.parametrize("keys", [[3, 3, None], []], ids=["repeated", "empty"])
def test_preserves_row_count_regardless_of_keys(spark, keys):
    docs_df = make_documents(spark, ["ab ab"] * len(keys), keys)
    model = make_tiny_model(0, TrainerSpec.UNIGRAM, False)
    assert (
        encode(docs_df, model).count()
        == count_tokens(docs_df, model).count()
        == len(keys)
    )


def test_sample_corpus_ids_and_token_counts_match_sentencepiece(
    sample, corpus, published
):
    texts = corpus["text"].fillna("").tolist()
    encoded = sample.run(jobs.encode_documents, "doc_id")
    assert list(map(list, encoded["ids"])) == SentencePieceProcessor(
        model_proto=published.serialized
    ).encode(texts)
    assert encoded["round_trips"].all()
    unigram_processor = SentencePieceProcessor(
        model_proto=published.as_unigram().serialized
    )
    token_counts = sample.run(jobs.count_document_tokens, "doc_id")
    assert token_counts["n_tokens"].tolist() == list(
        map(len, unigram_processor.encode(texts))
    )
