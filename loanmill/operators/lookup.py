"""Joins on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROUTE_COLUMN = "_lookup_route"


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, allowing Spark to split hot keys.

    Adaptive query execution splits a skewed join partition into several tasks only if both sides
    are shuffled for that join alone and nothing downstream relies on its partitioning. An
    aggregation on the same keys, before or after, silently disables this. Adding a hash of the keys
    to the join gives it its own partitioning. The keys must have the same types on both sides.
    """
    key_hash = F.hash(*join_keys)
    joined = df.withColumn(_ROUTE_COLUMN, key_hash).join(
        lookup_df.withColumn(_ROUTE_COLUMN, key_hash), [*join_keys, _ROUTE_COLUMN], how
    )
    return joined.drop(_ROUTE_COLUMN)
