"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <turn>user<say>Hello<say>Anyone there?</turn>
    <turn>assistant<say>Yes.</turn>

Consecutive turns with the same role are merged into one block, where each keeps its own `<say>`. Markers inside a role
or text, including already escaped ones, are escaped by inserting a backslash after the `<`. Nothing else is modified,
so turns round-trip exactly and message content cannot inject a turn from another role.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    flatten,
    floor,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    regexp_extract_all,
    regexp_replace,
    row_number,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from dwellfit.functions.sql import ident

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"

_MARKER_LOOKAHEAD = r"(?=\\*+(?:/?turn|say)>)"


@dataclass(frozen=True)
class ChatFormat:
    """Chat formatter, configured with the roles included in the loss and the maximum turns per output row.

    Conversations are split into segments of `turns_per_segment` consecutive turn numbers, which distributes very long
    conversations across tasks. `None` disables splitting. Concatenating the segments in order gives the same text
    either way, because a block can span multiple segments.
    """

    loss_roles: Sequence[str] = ("assistant",)
    turns_per_segment: int | None = 512

    def format(
        self,
        turns: DataFrame,
        key: str = "conv_id",
        turn: str = "turn",
        role: str = "role",
        text: str = "text",
    ) -> DataFrame:
        """Return one row per segment: the key, zero-based `segment`, `formatted`, `loss_spans` and `continued_role`.

        Each span holds the zero-based `start` and the `length`, in code points, of one message from a loss role.
        `continued_role` is the role of the block continued from the previous segment, or null if the segment starts a
        new block. Null roles and texts are treated as empty strings. Null turn numbers sort last, ties are broken by
        role and text, and duplicate rows are kept. Rows with a null key are grouped into one conversation.
        """
        turn_number = col(ident(turn))
        role_name, content = (
            coalesce(col(ident(name)).cast("string"), lit("")) for name in (role, text)
        )
        entry = struct(
            turn_number.isNull().alias("unnumbered"),
            turn_number.alias("turn"),
            role_name.alias("role"),
            content.alias("text"),
        )
        entries = turns.select(col(ident(key)).alias("key"), entry.alias("entry"))
        segments = (
            _split_into_segments(entries, self.turns_per_segment)
            if self.turns_per_segment
            else _group_as_single_segment(entries)
        )
        continued_role = when(
            col("before") == col("turns")[0]["role"], col("before")
        ).alias("continued_role")
        return (
            segments.withColumn("blocks", _group_turns_by_role(col("turns")))
            .select(
                "key",
                "segment",
                continued_role,
                flatten(transform("blocks", self._parts)).alias("parts"),
            )
            .select(
                col("key").alias(key),
                "segment",
                array_join("parts.text", "").alias("formatted"),
                _compute_loss_spans(col("parts")).alias("loss_spans"),
                "continued_role",
            )
        )

    def _parts(self, block: Column, block_index: Column) -> Column:
        """Render a block as an array of text parts, each flagged with whether it is included in the loss.

        The opening or closing marker is omitted when the block continues across that segment boundary.
        """
        is_loss_role = (
            block["role"].isin(*self.loss_roles) if self.loss_roles else lit(False)
        )
        message_parts = transform(
            block["texts"],
            lambda text: array(
                _make_text_part(lit(SAY)),
                _make_text_part(escape_markers(text), is_loss_role),
            ),
        )
        continues_previous = (block_index == 0) & (block["role"] == col("before"))
        continues_into_next = (block_index == size("blocks") - 1) & (
            block["role"] == col("after")
        )
        opening = when(continues_previous, "").otherwise(_opening(block["role"]))
        closing = when(continues_into_next, "").otherwise(CLOSE)
        return concat(
            array(_make_text_part(opening)),
            flatten(message_parts),
            array(_make_text_part(closing)),
        )


def escape_markers(text: Column) -> Column:
    """Escape any chat markers in the text."""
    return regexp_replace(text, "<" + _MARKER_LOOKAHEAD, r"<\\")


def unescape(text: Column) -> Column:
    """Reverse `escape_markers`."""
    return regexp_replace(text, r"<\\" + _MARKER_LOOKAHEAD, "<")


def parse_turns(formatted: Column, continued_role: Column | None = None) -> Column:
    """Parse each turn's `role` and `text` from a formatted conversation, or from a segment and its `continued_role`."""

    def parse_block(fields: Column) -> Column:
        texts = transform(F.slice(fields, 2, size(fields)), unescape)
        return arrays_zip(array_repeat(unescape(fields[0]), size(fields) - 1), texts)

    with_opening = (
        formatted
        if continued_role is None
        else concat_ws("", _opening(continued_role), formatted)
    )
    blocks = regexp_extract_all(with_opening, lit(rf"(?s){OPEN}(.*?)(?:{CLOSE}|\z)"), 1)
    turns = flatten(
        transform(transform(blocks, lambda block: split(block, SAY)), parse_block)
    )
    return turns.cast("array<struct<role: string, text: string>>")


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Unescape the text covered by each loss span and concatenate the results without a separator."""
    texts = transform(
        loss_spans,
        lambda span: unescape(substring(formatted, span["start"] + 1, span["length"])),
    )
    return array_join(texts, "")


def _group_as_single_segment(entries: DataFrame) -> DataFrame:
    """Collect each conversation's sorted `turns` into a single segment."""
    conversations = entries.groupBy("key").agg(
        sort_array(collect_list("entry")).alias("turns")
    )
    return conversations.selectExpr(
        "*", "0L AS segment", "STRING(NULL) AS before", "STRING(NULL) AS after"
    )


def _split_into_segments(entries: DataFrame, max_turns: int) -> DataFrame:
    """Return segments of up to `max_turns` sorted `turns`, with the roles immediately `before` and `after` each.

    Turns are bucketed into ranges of `max_turns` turn numbers. Each bucket yields one segment, or several if duplicate
    turn numbers overflow it. The conversation-wide window sorts only per-bucket summaries, which contain no text.
    """
    bucket = struct("key", floor(col("entry.turn") / max_turns).alias("number"))
    entries = entries.withColumn("stretch", bucket)
    turn_and_role = struct("entry.turn", "entry.role")
    bucket_stats = entries.groupBy("stretch").agg(
        ceil(count("*") / max_turns).alias("segments"),
        F.min(turn_and_role).alias("first"),
        F.max(turn_and_role).alias("last"),
    )
    conversation_window = Window.partitionBy("stretch.key").orderBy(
        asc_nulls_last("stretch.number")
    )
    bucket_context = bucket_stats.select(
        "stretch",
        (F.sum("segments").over(conversation_window) - col("segments")).alias(
            "earlier"
        ),
        lag("last.role").over(conversation_window).alias("before"),
        lead("first.role").over(conversation_window).alias("after"),
    )
    bucket_window = Window.partitionBy("stretch").orderBy("entry")
    ranked_entries = entries.join(bucket_context, "stretch").withColumns(
        {
            "place": row_number().over(bucket_window) - 1,
            "before": coalesce(lag("entry.role").over(bucket_window), "before"),
            "after": coalesce(lead("entry.role").over(bucket_window), "after"),
        }
    )
    segments = ranked_entries.groupBy(
        "stretch", expr(f"earlier + place DIV {max_turns} AS segment")
    ).agg(
        sort_array(collect_list("entry")).alias("turns"),
        min_by("before", "place").alias("before"),
        max_by("after", "place").alias("after"),
    )
    return segments.withColumn("key", col("stretch.key"))


def _opening(role: Column) -> Column:
    return concat(lit(OPEN), escape_markers(role))


def _make_text_part(text: Column, in_loss: Column | None = None) -> Column:
    return struct(
        text.alias("text"),
        (lit(False) if in_loss is None else in_loss).alias("trained"),
    )


def _group_turns_by_role(turns: Column) -> Column:
    """Group consecutive sorted turns with the same role into blocks of `role` and `texts`."""

    def add_turn(runs: Column, turn: Column) -> Column:
        last_run = try_element_at(runs, lit(-1))
        extended = array_append(
            F.slice(runs, 1, size(runs) - 1),
            last_run.withField("count", last_run["count"] + 1),
        )
        next_start = coalesce(last_run["first"] + last_run["count"], lit(1))
        new_run = struct(
            turn["role"].alias("role"), next_start.alias("first"), lit(1).alias("count")
        )
        return when(last_run["role"] == turn["role"], extended).otherwise(
            array_append(runs, new_run)
        )

    def to_block(run: Column) -> Column:
        return struct(
            run["role"].alias("role"),
            F.slice(turns, run["first"], run["count"])["text"].alias("texts"),
        )

    empty_runs = array().cast("array<struct<role: string, first: int, count: int>>")
    return transform(aggregate(turns, empty_runs, add_turn), to_block)


def _compute_loss_spans(parts: Column) -> Column:
    def add_part(acc: Column, part: Column) -> Column:
        length = F.length(part["text"])
        span = struct(acc["position"].alias("start"), length.alias("length"))
        spans = when(part["trained"], array_append(acc["spans"], span)).otherwise(
            acc["spans"]
        )
        return struct(
            (acc["position"] + length).alias("position"), spans.alias("spans")
        )

    initial = struct(lit(0), array()).cast(
        "struct<position: int, spans: array<struct<start: int, length: int>>>"
    )
    return aggregate(parts, initial, add_part)["spans"]
