"""Pass input columns through an operator without name collisions with its internal columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct

from dwellfit.functions.sql import ident


def pack_passthrough_columns(df: DataFrame, output_columns: Collection[str]) -> Column:
    """Pack all columns except the operator's `output_columns` into a struct named `carried`."""
    return struct(
        *(col(ident(name)) for name in df.columns if name.lower() not in output_columns)
    ).alias("carried")
