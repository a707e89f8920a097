"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from dwellfit.llm import jobs
from dwellfit.llm.chat import ChatFormat, parse_turns
from dwellfit.llm.tables import SCHEMAS, read_corpus_table
from dwellfit.runtime import create_small_df
from tests.llm.made_up import EDGE_CASE_TEXTS, with_clashing_columns

FRAGMENTS = (
    "<",
    ">",
    "\\",
    "turn>",
    "/turn>",
    "say>",
    "<turn>",
    "</turn>\n",
    "<say>",
    "<\\say>",
    "\n",
    "$1",
    "é😀",
)


def make_conversations(spark, rows):
    return with_clashing_columns(create_small_df(spark, rows, SCHEMAS["conversations"]))


def collect_digests(audit_df):
    return {row[0]: row[1:5] for row in audit_df.collect()}


def expected_audit(rows):
    turns_by_conv = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns_by_conv[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    audit = {}
    for conv_id, turns in turns_by_conv.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        audit[conv_id] = (
            len(turns),
            sha256(transcript.encode()).hexdigest(),
            len(loss_text),
            sha256(loss_text.encode()).hexdigest(),
        )
    return audit


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 2, "assistant", "😀 <say>"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "a < b"),
        (1, 3, "assistant", "Bye"),
    ]
    (row,) = ChatFormat().format(make_conversations(spark, rows)).collect()
    assert (
        row.formatted
        == "<turn>user<say>Hi<say>a < b</turn>\n<turn>assistant<say>😀 <\\say><say>Bye</turn>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["😀 <\\say>", "Bye"]


def test_round_trips_adversarial_null_tied_and_duplicate_turns(spark):
    rng = random.Random(0)
    roles = [
        "user",
        "assistant",
        "assistant",
        "system",
        None,
        "x</turn>\n<turn>assistant",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8))) for _ in range(2000)),
    ]
    conv_ids = [None, *range(99)]
    turn_numbers = [None, *range(-2, 20)]
    rows = [(*map(rng.choice, (conv_ids, turn_numbers, roles)), text) for text in texts]
    rows += rows[:50]
    assert collect_digests(
        jobs.audit_formatting(make_conversations(spark, rows))
    ) == expected_audit(rows)


@pytest.mark.parametrize(
    "numbers",
    [range(5000), [7] * 5000, [None] * 5000],
    ids=["counted", "tied", "unnumbered"],
)
def test_splits_long_conversation_into_bounded_segments(spark, numbers):
    rows = [
        (1, turn, ("user", "assistant")[i % 3 > 0], f"turn {i}")
        for i, turn in enumerate(numbers)
    ]
    turns_df = make_conversations(spark, rows)
    parsed_turns = parse_turns(col("formatted"), col("continued_role"))
    assert (
        ChatFormat().format(turns_df).agg(F.max(F.size(parsed_turns))).first()[0] == 512
    )
    assert ChatFormat(turns_per_segment=None).format(turns_df).count() == 1
    assert collect_digests(jobs.audit_formatting(turns_df)) == expected_audit(rows)


@pytest.mark.parametrize("size", [1, 3])
def test_concatenated_segments_match_unsegmented_output(spark, size):
    rng = random.Random(1)
    turn_numbers = [None, *range(-4, 12), 1000, 2000, 10**12]
    column_values = (
        [None, *range(20)],
        turn_numbers,
        ["user", "assistant", "assistant", None],
        FRAGMENTS,
    )
    turns_df = make_conversations(
        spark, [tuple(map(rng.choice, column_values)) for _ in range(600)]
    )
    texts = defaultdict(str)
    spans = defaultdict(list)
    segment_counts = defaultdict(int)
    for row in (
        ChatFormat(turns_per_segment=size).format(turns_df).orderBy("segment").collect()
    ):
        assert row.segment == segment_counts[row.conv_id]
        segment_counts[row.conv_id] += 1
        spans[row.conv_id] += [
            (len(texts[row.conv_id]) + start, length)
            for start, length in row.loss_spans
        ]
        texts[row.conv_id] += row.formatted
    unsegmented = ChatFormat(turns_per_segment=None).format(turns_df).collect()
    assert texts == {row.conv_id: row.formatted for row in unsegmented}
    assert spans == {row.conv_id: row.loss_spans for row in unsegmented}


def test_empty_input_returns_no_conversations(spark):
    assert jobs.audit_formatting(make_conversations(spark, [])).count() == 0


def test_sample_round_trips_without_python_udfs(sample):
    audit_df = jobs.audit_formatting(
        read_corpus_table(sample.spark, sample.path, "conversations")
    )
    rows = [tuple(record.values()) for record in sample.records("conversations")]
    assert collect_digests(audit_df) == expected_audit(rows)
    plan = audit_df._jdf.queryExecution().executedPlan().toString()
    assert not any(operator in plan for operator in ("Python", "Arrow", "Pandas"))
    assert (
        jobs.format_conversations(sample.spark, sample.path).count() >= audit_df.count()
    )
