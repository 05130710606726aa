"""Global running aggregates and row numbers, without a single-partition sort."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from loanmill.functions.expressions import to_named_columns
from loanmill.session import checkpoint_df

_COMBINE_TEMPLATES = {
    "sum": "coalesce({0}, 0) + coalesce({1}, 0)",
    "min": "least({0}, {1})",
}
_CURRENT_RANGE_WINDOW = "PARTITION BY _range ORDER BY _place ROWS UNBOUNDED PRECEDING"
_PRECEDING_RANGES_WINDOW = (
    "ORDER BY _range ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
)


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Literal["sum", "min"],
    value: str,
    *order_by: str | Column,
) -> DataFrame:
    """Add the running ``agg_func(value)`` as ``output_col``. ``order_by`` must be unique per row.

    Rows are range-partitioned evenly, regardless of their value distribution, and the partitions
    are scanned in parallel. Only one total per partition goes to a single task, which computes
    each partition's offset. ``df`` is checkpointed eagerly to keep the partition boundaries fixed.
    """
    partitioned = checkpoint_df(
        df.orderBy(*order_by).selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    offsets = (
        partitioned.groupBy("_range")
        .agg(*to_named_columns(_total=f"{agg_func}({value})"))
        .selectExpr(
            "_range",
            f"{agg_func}(_total) OVER ({_PRECEDING_RANGES_WINDOW}) AS _inherited",
        )
    )
    partitioned = partitioned.join(broadcast(offsets), "_range")
    running_expr = _COMBINE_TEMPLATES[agg_func].format(
        "_inherited", f"{agg_func}({value}) OVER ({_CURRENT_RANGE_WINDOW})"
    )
    return partitioned.selectExpr(*df.columns, f"{running_expr} AS {output_col}")


def with_row_number(
    df: DataFrame, output_col: str, *order_by: str | Column
) -> DataFrame:
    """Add a 1-based int row number as ``output_col``, ordered by ``order_by``."""
    return with_running_aggregate(df, output_col, "sum", "1", *order_by).withColumn(
        output_col, col(output_col).cast("int")
    )
