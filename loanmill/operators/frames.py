"""Helpers for creating and combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from loanmill.functions.expressions import literal


def union_all(
    dfs: Iterable[DataFrame], allow_missing_columns: bool = False
) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df, allow_missing_columns), dfs)


def create_literal_df(
    spark: SparkSession, schema: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame that needs no Python workers. ``rows`` must not be empty."""
    values = ", ".join(f"({', '.join(map(literal, row))})" for row in rows)
    columns = ", ".join(
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in schema.items()
    )
    return spark.sql(
        f"SELECT {columns} FROM VALUES {values} AS given({', '.join(schema)})"
    )


def create_empty_df(spark: SparkSession, schema: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return create_literal_df(spark, schema, [[None] * len(schema)]).limit(0)
