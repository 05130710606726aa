"""Monitoring queries over the landing folder's file listing.

``files`` has one row per file name, with ``arrived_at`` and ``removed_at`` (null until removed).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from loanmill.functions.csv_lines import is_csv_name
from loanmill.functions.expressions import literal, to_named_columns
from loanmill.operators.running import with_running_aggregate

IS_CSV = is_csv_name("file_name")


def get_files_present_at(files: DataFrame, as_of: datetime) -> DataFrame:
    """Return the files present in the landing folder at ``as_of``."""
    as_of_expr = literal(as_of)
    return files.filter(
        f"arrived_at <= {as_of_expr} AND (removed_at IS NULL OR removed_at > {as_of_expr})"
    )


def get_unloaded_files(files: DataFrame, bronze: DataFrame) -> DataFrame:
    """Return the CSV files with no rows in Bronze, by anti-joining its distinct file names."""
    loaded_files = bronze.selectExpr("_source_file AS file_name").distinct()
    return files.filter(IS_CSV).join(loaded_files, "file_name", "left_anti")


def get_new_files(files: DataFrame, bronze: DataFrame, now: datetime) -> DataFrame:
    """Return the CSV files present at ``now`` that have not been loaded yet."""
    return get_unloaded_files(get_files_present_at(files, now), bronze).select(
        "file_name", "size_bytes", "arrived_at"
    )


def check_readiness(files: DataFrame, now: datetime) -> DataFrame:
    """Return a one-row readiness summary. The folder is ready if it contains only CSV files."""
    metrics = to_named_columns(
        csv_files=f"count_if({IS_CSV})",
        blocking_files=f"count_if(NOT {IS_CSV})",
        oldest_blocking_arrival=f"min(if({IS_CSV}, NULL, arrived_at))",
        is_fit_for_run=f"count_if(NOT {IS_CSV}) = 0",
    )
    return get_files_present_at(files, now).agg(*metrics)


def landing_rejects(files: DataFrame, now: datetime) -> DataFrame:
    """Return each non-CSV file with its blocking interval and the CSV arrivals during it.

    Arrivals are the difference between a running count at the interval's two endpoints, so the
    cost stays linear however many intervals overlap.
    """
    now_expr = literal(now)
    arrived_files = files.filter(f"arrived_at <= {now_expr}")
    blocking_intervals = arrived_files.filter(f"NOT {IS_CSV}").selectExpr(
        "file_name",
        "arrived_at",
        f"coalesce(removed_at > {now_expr}, true) AS still_present",
        f"least(removed_at, {now_expr}) AS blocked_until",
    )
    endpoints = blocking_intervals.selectExpr(
        "*", "stack(2, arrived_at, -1, blocked_until, 1) AS (moment, sign)"
    )
    arrival_counts = (
        arrived_files.filter(IS_CSV)
        .selectExpr("arrived_at AS moment", "1 AS arrivals")
        .unionByName(endpoints.selectExpr("moment", "0 AS arrivals"))
        .groupBy("moment")
        .agg(*to_named_columns(arrivals="sum(arrivals)"))
    )
    running_counts = with_running_aggregate(
        arrival_counts, "arrivals_so_far", "sum", "arrivals", "moment"
    )
    return (
        endpoints.join(running_counts, "moment")
        .groupBy(*blocking_intervals.columns)
        .agg(
            *to_named_columns(
                csv_arrivals="greatest(sum(sign * (arrivals_so_far - arrivals)), 0)"
            )
        )
    )
