"""Deduplication to the top-ranked row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanmill.functions.expressions import to_named_columns


def max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], /, **aggregates: str
) -> DataFrame:
    """Return the maximum row per key, comparing the ``order_by`` columns from left to right.

    Strings compare by code point and nulls sort lowest. The result has the keys, the ``order_by``
    columns and any additional ``aggregates`` over all rows of the key.

    This uses an aggregation instead of a window, so each task shuffles only one row per key and
    the same call works on a streaming DataFrame.
    """
    packed = rows.selectExpr("*", f"struct({', '.join(order_by)}) AS _row")
    max_rows = packed.groupBy(*keys).agg(
        *to_named_columns(_row="max(_row)", **aggregates)
    )
    return max_rows.selectExpr(*keys, "_row.*", *aggregates)
