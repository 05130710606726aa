"""Runs of consecutive equal values per key (gaps and islands)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanmill.functions.dates import truncate_to_day


def collapse_runs(
    observations: DataFrame, key_col: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse a key's consecutive observations with the same value, using null-safe equality.

    ``observations`` has one row per key and timestamp. Each output run has its key and value,
    ``valid_from`` (its first timestamp), ``observations`` (its row count), and the next run's first
    timestamp and value as ``valid_to`` and ``next_value``, both null for the last run.

    No task receives a key's full history. Runs are found within each day first; those with a
    neighbour on both sides are final, so at most two per day need to be merged across days.
    """
    initial_runs = observations.selectExpr(
        f"{key_col} AS key",
        f"{value_col} AS value",
        f"{time_col} AS valid_from",
        "1L AS observations",
        "false AS has_previous",
        f"if(false, struct({time_col} AS valid_from, {value_col} AS value), NULL) AS next",
    )
    daily_runs = _merge_adjacent_runs(initial_runs, lane=truncate_to_day("valid_from"))
    runs = _merge_adjacent_runs(
        daily_runs, lane="if(has_previous AND next IS NOT NULL, valid_from, NULL)"
    )
    return runs.selectExpr(
        f"key AS {key_col}",
        f"value AS {value_col}",
        "valid_from",
        "next.valid_from AS valid_to",
        "next.value AS next_value",
        "observations",
    )


def _merge_adjacent_runs(partial_runs: DataFrame, lane: str) -> DataFrame:
    """Merge adjacent runs with equal values, partitioned by key and the SQL expression ``lane``.

    A run with a known neighbour (``has_previous``, ``next``) is not extended on that side.
    """
    ordered_window = "PARTITION BY key, lane ORDER BY valid_from"
    running_window = f"{ordered_window} ROWS UNBOUNDED PRECEDING"
    with_neighbours = partial_runs.selectExpr("*", f"{lane} AS lane").selectExpr(
        "* EXCEPT (next)",
        f"lag(struct(value)) OVER ({ordered_window}) AS previous",
        f"coalesce(next, lead(struct(valid_from, value)) OVER ({ordered_window})) AS next",
        f"sum(observations) OVER ({running_window}) AS seen",
    )
    is_run_start = "has_previous OR previous IS NULL OR NOT previous.value <=> value"
    run_start = (
        "struct(valid_from, seen - observations AS seen_before,"
        " has_previous OR previous IS NOT NULL AS has_previous)"
    )
    return (
        with_neighbours.selectExpr(
            "*",
            f"last(if({is_run_start}, {run_start}, NULL), true) OVER ({running_window}) AS opening",
        )
        .filter("next IS NULL OR NOT next.value <=> value")
        .selectExpr(
            "key",
            "value",
            "opening.valid_from",
            "seen - opening.seen_before AS observations",
            "opening.has_previous",
            "next",
        )
    )
