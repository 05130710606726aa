"""Exact medians of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanmill.functions.expressions import to_named_columns

# Histogram resolution: the bucket width is about (1 + abs(value)) / 4096.
_BUCKETS_PER_LOG_UNIT = 4096

_LOWER_MIDDLE = "(_total + 1) DIV 2"
_UPPER_MIDDLE = "_total DIV 2 + 1"


def exact_median(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str
) -> DataFrame:
    """Compute the exact ``median`` per group, averaging the two middle values for an even count.

    Each row of ``counts`` represents ``weight`` occurrences of ``value``. Values and keys must be
    non-null. Spark's built-in ``median`` collects all of a group's values in one task. This uses a
    histogram to find the one or two narrow buckets that contain the middle ranks, and sorts only
    those. ``counts`` is scanned twice.
    """
    partition_cols = ", ".join(keys)
    bucketed = counts.selectExpr(
        *keys,
        f"{value} AS _value",
        f"{weight} AS _weight",
        f"floor(signum({value}) * log1p(abs({value})) * {_BUCKETS_PER_LOG_UNIT}) AS _bucket",
    )
    median_buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(*to_named_columns(_size="sum(_weight)"))
        .selectExpr(
            "*",
            f"sum(_size) OVER (PARTITION BY {partition_cols} ORDER BY _bucket) - _size AS _below",
            f"sum(_size) OVER (PARTITION BY {partition_cols}) AS _total",
        )
        .filter(f"_below < {_UPPER_MIDDLE} AND _below + _size >= {_LOWER_MIDDLE}")
    )
    ranked = (
        bucketed.join(median_buckets, [*keys, "_bucket"])
        .groupBy(*keys, "_below", "_total", "_value")
        .agg(*to_named_columns(_weight="sum(_weight)"))
        .selectExpr(
            "*",
            f"_below + sum(_weight) OVER (PARTITION BY {partition_cols}, _below ORDER BY _value) AS _rank",
        )
    )
    lower, upper = (
        f"min(if(_rank >= {rank}, _value, NULL))"
        for rank in (_LOWER_MIDDLE, _UPPER_MIDDLE)
    )
    return ranked.groupBy(*keys).agg(
        *to_named_columns(median=f"({lower} + {upper}) / 2")
    )
