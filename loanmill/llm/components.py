"""Distributed connected components for graphs that do not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from loanmill.operators.lookup import skew_aware_join
from loanmill.session import stage_as_parquet


def find_component_roots(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Input edges must point from a ``node`` to a smaller ``parent``. Roots have no output row.
    Alternates large-star and small-star steps (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014), so the iteration count is polylogarithmic even for a path graph and the edge
    count never grows. Adjacency lists are never materialised.
    """
    edges_df = stage_as_parquet(edges_df.distinct())
    while not _has_converged(edges_df):
        edges_df = stage_as_parquet(_small_star(_large_star(edges_df)))
    return edges_df.withColumnRenamed("parent", "root")


def _get_min_parents(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("parent").alias("lowest"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents_df = _get_min_parents(edges_df).withColumnRenamed("node", "parent")
    return skew_aware_join(edges_df, grandparents_df, ["parent"], "left").select(
        "node", coalesce("lowest", "parent").alias("parent")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    joined_df = skew_aware_join(edges_df, _get_min_parents(edges_df), ["node"])
    return joined_df.select(
        child.alias("node"), col("lowest").alias("parent")
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges_df.select(
        posexplode(array("parent", "node")).alias("is_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), count("*").alias("n")
    )
    return degrees_df.filter("is_child = 1 AND n > 1").count() == 0
