"""Small test tables for the corpus operators. All texts here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from hypothesis import strategies
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from dwellfit.runtime import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "  two  spaces\n\n and a tab\t ",
    "it's they'll 12345 3.14 <|endoftext|> <s> </s> <unk> <0x41>",
    "\x00 nul \x1f \x7f \x85 no break   em 　 wide  ",
    "İstanbul STRASSE ẞ é ﬁ ▁ ▁mark",
    "日本語のテキスト 𠜎𠜱 😀👩‍👩‍👧",
    " " * 70 + "x" + "=" * 301,
    "ab" * 1500,
    "a long text, " * 6000,
]

# Column names that the operators use internally, for testing name collisions.
CLASHING_NAMES = (
    "key",
    "size",
    "length",
    "score",
    "count",
    "label",
    "node",
    "rank",
    "offset",
    "carried",
    "a.b",
)

edge_case_text_strategy = strategies.text(
    "ab tin'sé日𠜎 \n\t ▁=1", max_size=40
) | strategies.text(max_size=20)


def make_string_array(texts: Iterable[str]) -> pa.Array:
    return pa.array(texts, pa.large_string())


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("other") for name in CLASHING_NAMES if name not in df.columns}
    )


def make_documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    """Build documents with extra columns that must not affect any operator. Ids count from 0 unless given."""
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return with_clashing_columns(
        create_small_df(spark, rows, "doc_id bigint, text string")
    )


def generate_text(
    rng: random.Random,
    num_words: int,
    syllables: Sequence[str] = ("ka", "lo", "mi", "ne", "su", "ra"),
) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
