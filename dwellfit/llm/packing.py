"""Bin packing of pieces into training sequences with the minimum bin slack heuristic (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the plan is computed from a histogram of lengths. The sizes of the
histogram and the plan are bounded by the capacity, regardless of corpus size. The pieces are never collected to the
driver: each is ranked among those of its length and joined to the plan on length and rank to get its position.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dwellfit.functions.sql import ident
from dwellfit.llm.columns import pack_passthrough_columns
from dwellfit.runtime import materialize, create_small_df

# Minimum number and approximate maximum size of the salted groups used for ranking, so no length is a hot key.
MIN_GROUPS = 4096
GROUP_ROWS = 1_000_000

_RUNS_SCHEMA = "run_length bigint, first_rank bigint, end_rank bigint, first_sequence bigint, copies bigint, base bigint"


@dataclass(frozen=True)
class PackingPattern:
    """The number of pieces of each length in a sequence, and the number of sequences that use this pattern."""

    copies: Mapping[int, int]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build a packing plan by repeatedly choosing the combination of remaining lengths with the least slack.

    Ties favour a combination that includes the longest piece, which saves short pieces for filling the last gaps.
    A combination stays optimal until one of its lengths runs out, so it is reused without repeating the search.
    """
    remaining = {length: count for length, count in counts.items() if count}
    lengths, patterns = sorted(remaining), []
    # The best achievable fill never increases as pieces are consumed, so it bounds the next search.
    max_fill = capacity
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        copies = Counter([longest]) + _solve_subset_sum(
            lengths, remaining, max_fill - longest
        )
        remaining[longest] += 1
        if sum(copies.elements()) < max_fill:
            copies = max(
                copies,
                _solve_subset_sum(lengths, remaining, max_fill),
                key=lambda subset: sum(subset.elements()),
            )
        max_fill = sum(copies.elements())
        patterns.append(
            PackingPattern(
                copies,
                min(remaining[length] // count for length, count in copies.items()),
            )
        )
        for length, count in copies.items():
            remaining[length] -= count * patterns[-1].sequences
            if not remaining[length]:
                lengths.remove(length)
    return patterns


def pack_sequences(
    pieces: DataFrame,
    capacity: int,
    identity: Sequence[str],
    length_col: str = "length",
) -> DataFrame:
    """Add `sequence_id` and `offset` to every piece, replacing any existing columns with those names.

    Sequences are numbered from 0, hold at most `capacity` tokens and have no gaps. Pieces of equal length are
    ordered by a hash of the `identity` columns, so the result does not depend on row order. Duplicate rows each get
    their own position. A piece whose length is null, below 1 or above the capacity gets nulls. All other columns pass
    through a checkpoint and one shuffle, so drop unneeded ones first.
    """
    spark = pieces.sparkSession
    piece_length = col(ident(length_col)).cast("bigint")
    df = materialize(
        pieces.select(
            when(piece_length.between(1, capacity), piece_length)
            .otherwise(0)
            .alias("length"),
            xxhash64(*map(ident, identity)).alias("ticket"),
            pack_passthrough_columns(pieces, ("sequence_id", "offset")),
        )
    )
    counts = dict(df.groupBy("length").count().collect())
    runs = create_small_df(
        spark,
        _iter_pattern_runs(plan_sequences({**counts, 0: 0}, capacity)),
        _RUNS_SCHEMA,
    )
    join_condition = expr(
        "length = run_length AND rank >= first_rank AND rank < end_rank"
    )
    return (
        _rank_within_length(df, counts)
        .join(broadcast(runs), join_condition, "left")
        .selectExpr(
            "carried.*",
            "first_sequence + (rank - first_rank) DIV copies AS sequence_id",
            "base + (rank - first_rank) % copies * length AS offset",
        )
    )


def assemble_sequences(
    packed_df: DataFrame, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Return one row per sequence with its concatenated binary `token_ids` and the start `offsets` of its pieces."""
    parts = sort_array(
        collect_list(struct("offset", col(ident(token_ids_col)).alias("ids")))
    )
    sequences = (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    return sequences.selectExpr(
        "sequence_id",
        "aggregate(parts.ids, X'', (before, ids) -> concat(before, ids)) AS token_ids",
        "parts.offset AS offsets",
    )


def _solve_subset_sum(
    lengths: list[int], remaining: Mapping[int, int], capacity: int
) -> Counter[int]:
    """Return the combination of lengths with the largest sum up to `capacity`.

    Bit `s` of the `reachable` bitset is set if some combination sums to `s`. Lengths are tried in descending order,
    with their counts split into chunks of 1, 2, 4 and so on (binary splitting), until an exact fit is found.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, capacity)]):
        available = min(remaining[length], capacity // length)
        chunk_size = 1
        while available:
            chunk_size = min(chunk_size, available)
            steps.append((length, chunk_size, reachable))
            reachable |= (reachable << length * chunk_size) & mask
            available = available - chunk_size
            chunk_size = 2 * chunk_size
        if reachable >> capacity:
            break
    target = reachable.bit_length() - 1
    selected = Counter()
    for length, chunk_size, prev_reachable in reversed(steps):
        if not prev_reachable >> target & 1:
            selected[length] += chunk_size
            target -= length * chunk_size
    return selected


def _iter_pattern_runs(patterns: Sequence[PackingPattern]) -> Iterator[tuple[int, ...]]:
    """Yield one `_RUNS_SCHEMA` row per pattern and length, mapping a range of ranks to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for pattern in patterns:
        base_offset = 0
        for length, copies in pattern.copies.items():
            num_pieces = copies * pattern.sequences
            yield length, next_rank[length], next_rank[
                length
            ] + num_pieces, first_sequence, copies, base_offset
            next_rank[length] += num_pieces
            base_offset += length * copies
        first_sequence += pattern.sequences


def _rank_within_length(df: DataFrame, counts: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` per length by numbering rows within salted groups and adding each group's offset."""
    group_rows = min(GROUP_ROWS, sum(counts.values()) // MIN_GROUPS + 1)
    salt_counts = [
        (length, -(-count // group_rows)) for length, count in counts.items()
    ]
    salted = df.join(
        broadcast(
            create_small_df(df.sparkSession, salt_counts, "length bigint, salts bigint")
        ),
        "length",
    )
    salted = salted.withColumn("salt", pmod("ticket", "salts"))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    offsets = (
        salted.groupBy("length", "salt")
        .count()
        .select("length", "salt", (running_total - col("count")).alias("first"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("ticket")
    )
    return salted.join(offsets, ["length", "salt"]).withColumn(
        "rank", col("first") + row_number - 1
    )
