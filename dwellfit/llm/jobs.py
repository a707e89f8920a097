"""Jobs that run the corpus operators on full tables with production settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    expr,
    length,
    size,
    sort_array,
    struct,
)

from dwellfit.llm import sentence_pieces
from dwellfit.llm.chat import ChatFormat, extract_loss_text, parse_turns
from dwellfit.llm.jaccard import JaccardJoin
from dwellfit.llm.language import LanguageLearner, LanguageModel
from dwellfit.llm.near_vectors import find_near_duplicate_vectors
from dwellfit.llm.nn_descent import NeighbourDescent
from dwellfit.llm.packing import pack_sequences
from dwellfit.llm.piece_model import SentencePieceModel
from dwellfit.llm.quality import QualityLearner, QualityModel
from dwellfit.llm.samples import is_held_out
from dwellfit.llm.sharding import ShardTable
from dwellfit.llm.tables import read_corpus_table, resolve_tokenizer_path
from dwellfit.llm.token_counts import count_tokens
from dwellfit.llm.tokenizing import TokenEncoder, tokenize_into_pieces
from dwellfit.llm.top_k import TopKSearch, quantize_vectors
from dwellfit.operators.joins import broadcast_if_small
from dwellfit.runtime import resolve_output_folder

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
MAX_SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
NUM_SHARDS = 64


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens, splitting only documents that exceed that length."""
    return build_packing_manifest(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )


def build_packing_manifest(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece to a sequence. Token IDs are replaced with a checksum to avoid shuffling them."""
    encoder = TokenEncoder.load(resolve_tokenizer_path(BYTE_BPE_FILE, tokenizer_dir))
    pieces = tokenize_into_pieces(
        documents, encoder, MAX_SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return pack_sequences(
        checksummed, MAX_SEQUENCE_TOKENS, identity=("doc_id", "piece")
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    return JaccardJoin(shingle_words=4, threshold=0.85).groups(
        read_corpus_table(spark, data_dir, "documents")
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to 64 balanced shards and read them back. Assignments are stable as the corpus grows."""
    path = f"{resolve_output_folder(spark, 'shard_documents', output_dir)}/shards"
    return ShardTable.fill(range(NUM_SHARDS)).write(
        read_corpus_table(spark, data_dir, "documents"), "doc_id", path
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the documents and predict the language of every document."""
    return predict_languages(read_corpus_table(spark, data_dir, "documents"))


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Fit the language identification model, excluding held-out documents."""
    return LanguageLearner().fit(documents.where(~is_held_out("doc_id")))


def predict_languages(documents: DataFrame) -> DataFrame:
    """Return each document's predicted language and span count. `held_out` rows are excluded from training."""
    held_out = is_held_out("doc_id").alias("held_out")
    n_spans = size("spans").alias("n_spans")
    predictions = train_language_model(documents).identify(documents)
    return predictions.select(
        "doc_id", held_out, "lang_pred", "score", "certainty", n_spans
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document, using the SentencePiece vocabulary as a unigram model."""
    model = SentencePieceModel.load(
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    ).as_unigram()
    return count_tokens(read_corpus_table(spark, data_dir, "documents"), model)


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece IDs and check that it round-trips through decoding."""
    model = SentencePieceModel.load(
        resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    encoded = sentence_pieces.encode(
        read_corpus_table(spark, data_dir, "documents"), model
    )
    return encoded.select(
        "doc_id", size("ids").cast("bigint").alias("n_tokens"), "ids", "round_trips"
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on two thirds of the labels and score the quality of every document."""
    return score_document_quality(
        *(read_corpus_table(spark, data_dir, name) for name in ("documents", "labels"))
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model, excluding held-out labels."""
    return QualityLearner().fit(documents, labels.where(~is_held_out("doc_id")))


def score_document_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the probability that each document is high quality. `held_out` labels are excluded from training."""
    scores = train_quality_model(documents, labels).score(documents)
    return scores.select(
        "doc_id", is_held_out("doc_id").alias("held_out"), "score", "predicted"
    )


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as training text, with loss spans covering the assistant's messages."""
    short_conversations, long_segments = _format_short_and_long(
        read_corpus_table(spark, data_dir, "conversations")
    )
    return short_conversations.union(long_segments)


def audit_formatting(turns: DataFrame) -> DataFrame:
    """Format conversations, parse them back, and return checksums of the turns and of the text in the loss spans.

    Each checksum covers a full conversation. Short conversations are therefore shuffled once, unsplit. Long ones are
    formatted and parsed segment by segment, and combined only in the final aggregation.
    """
    short_conversations, long_segments = _format_short_and_long(turns)
    return _compute_round_trip_checksums(short_conversations).union(
        _compute_round_trip_checksums(long_segments)
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an exact top-20 inner product search for every twentieth embedding against all the others."""
    vectors = quantize_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), scale=64
    )
    return (
        TopKSearch(k=20)
        .search(vectors.where("id % 20 = 0"), vectors)
        .withColumnRenamed("id", "vec_id")
    )


def deduplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings within each label by cosine similarity >= 0.93, and flag one per cluster to keep."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(
        embeddings, NeighbourDescent(threshold=0.93), within="label"
    )


def _format_short_and_long(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Format short conversations as single rows and long ones as segments, by turn count rather than turn number."""
    formatter = ChatFormat()
    turns = turns.select("conv_id", "turn", "role", "text")
    long_ids = (
        turns.groupBy("conv_id")
        .count()
        .where(col("count") > formatter.turns_per_segment)
    )
    long_ids = broadcast_if_small(long_ids.selectExpr("conv_id AS long_id"))
    join_condition = expr("conv_id <=> long_id")
    short_conversations = ChatFormat(turns_per_segment=None).format(
        turns.join(long_ids, join_condition, "left_anti").repartition("conv_id")
    )
    return short_conversations, formatter.format(
        turns.join(long_ids, join_condition, "left_semi")
    )


def _compute_round_trip_checksums(segments: DataFrame) -> DataFrame:
    formatted = col("formatted")
    parsed = segments.withColumn("turns", parse_turns(formatted, col("continued_role")))
    segment = struct(
        "segment",
        expr(
            r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '')"
        ).alias("listing"),
        extract_loss_text(formatted, col("loss_spans")).alias("loss"),
    )
    conversations = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        F.sum(length(formatted)).alias("formatted_chars"),
        sort_array(collect_list(segment)).alias("segments"),
    )
    return conversations.selectExpr(
        "conv_id",
        "n_turns",
        "sha2(array_join(segments.listing, ''), 256) AS turns_sha256",
        "BIGINT(length(array_join(segments.loss, ''))) AS loss_chars",
        "sha2(array_join(segments.loss, ''), 256) AS loss_sha256",
        "formatted_chars",
    )
