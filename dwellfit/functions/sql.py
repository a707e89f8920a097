"""Helpers for rendering identifiers and literals as Spark SQL.

Fitted state is embedded in expressions as literals, which Catalyst folds into generated code.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9 _,.\-]*")


def ident(name: str) -> str:
    """Quote a column name so that dots, spaces and backticks are safe."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """Return a string literal. Strings with special characters are hex-encoded so parser settings can't alter them."""
    if _PLAIN_TEXT.fullmatch(value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def double_literal(value: float) -> str:
    """Return a full-precision double literal."""
    return f"DOUBLE('{float(value)!r}')"


def string_array_literal(values: Iterable[str]) -> str:
    """Return an array literal of strings."""
    return f"CAST(array({', '.join(map(text, values))}) AS ARRAY<STRING>)"


def index_of_expr(values: Sequence[str], lookup_expr: str) -> str:
    """Return SQL for the 1-based index of a string in distinct `values`: 0 if not found, and null for null input.

    The values are embedded as a constant hash table, so the cost per row does not grow with their number.
    """
    buckets = [[] for _ in range(len(values) // 2 + 1)]
    for position, value in enumerate(values, start=1):
        buckets[zlib.crc32(value.encode()) % len(buckets)].append(position)
    bucket_values = _from_json(
        [[values[position - 1] for position in bucket] for bucket in buckets],
        "array<array<string>>",
    )
    bucket_positions = _from_json(
        [[0, *bucket] for bucket in buckets], "array<array<int>>"
    )
    bucket = f"crc32({lookup_expr}) % {len(buckets)}"
    return f"{bucket_positions}[{bucket}][array_position({bucket_values}[{bucket}], {lookup_expr})]"


def double_array_literal(values: Iterable[float]) -> str:
    """Return an array literal of doubles, encoded as a single token so that long arrays parse quickly."""
    csv_values = ",".join(repr(float(value)) for value in values)
    return (
        f"CAST(split('{csv_values}', ',') AS ARRAY<DOUBLE>)"
        if csv_values
        else "CAST(array() AS ARRAY<DOUBLE>)"
    )


def utc_date(column: str) -> str:
    """Return SQL for the UTC date of a timestamp column, regardless of the session time zone."""
    return f"date_from_unix_date(INT(floor(unix_seconds({ident(column)}) / 86400)))"


def explode_rows_expr(rows: Iterable[Mapping[str, str]]) -> str:
    """Return SQL that explodes each input row into `rows`, each a mapping of column name to expression."""
    structs = (
        ", ".join(f"{value} AS {ident(name)}" for name, value in row.items())
        for row in rows
    )
    return f"inline(array({', '.join(f'struct({fields})' for fields in structs)}))"


def to_aliased_columns(
    expressions: Mapping[str, str] | None = None, /, **named_expressions: str
) -> list[Column]:
    """Convert SQL expressions to columns, each aliased to its key."""
    return [
        expr(f"{value} AS {ident(name)}")
        for name, value in {**(expressions or {}), **named_expressions}.items()
    ]


def _from_json(value: list, schema: str) -> str:
    return f"from_json({text(json.dumps(value, separators=(',', ':')))}, '{schema}')"
