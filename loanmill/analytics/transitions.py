"""Loan status transitions derived from the delivery history.

A version is the record kept after deduplicating by loan id and load timestamp. Statuses are raw
strings; data quality rules are not applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanmill.domain import (
    ACTIVE_STATUSES,
    DEFAULT_STATUSES,
    GRADES,
    LOAN_STATUSES,
    PAID_STATUSES,
)
from loanmill.functions.arithmetic import ratio
from loanmill.functions.expressions import to_named_columns, is_in
from loanmill.functions.parsing import code
from loanmill.models.deliveries import (
    fields_through,
    deduplicate_loans,
    deduplicate_by_keys,
)
from loanmill.operators.absorption import absorption_probability
from loanmill.operators.runs import collapse_runs


def _get_loan_versions(bronze_df: DataFrame) -> DataFrame:
    deliveries_df = bronze_df.filter("id IS NOT NULL")
    return deduplicate_by_keys(
        deliveries_df, ["id", "_loaded_at"], fields_through("loan_status")
    )


def build_status_history(bronze_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per loan and consecutive run of the same status."""
    return collapse_runs(
        _get_loan_versions(bronze_df), "id", "_loaded_at", "loan_status"
    ).selectExpr(
        "id AS loan_id",
        "valid_from",
        "valid_to",
        "loan_status",
        "valid_to IS NULL AS is_current",
        "observations AS versions",
    )


def status_moves(bronze_df: DataFrame) -> DataFrame:
    """Count each loan's transitions (``moves``) between consecutive versions with a known status.

    A run of n versions yields n - 1 self-transitions, plus one transition if another run follows.
    """
    known_status_df = _get_loan_versions(bronze_df).filter(
        is_in("loan_status", LOAN_STATUSES)
    )
    return (
        collapse_runs(known_status_df, "id", "_loaded_at", "loan_status")
        .selectExpr(
            "id",
            "loan_status AS from_status",
            "stack(2, loan_status, observations - 1, next_value, 1L) AS (to_status, moves)",
        )
        .filter("to_status IS NOT NULL AND moves > 0")
    )


def compute_roll_rates(bronze_df: DataFrame) -> DataFrame:
    """Compute the share of transitions from each source status to each target status."""
    total_outgoing = "sum(moves) OVER (PARTITION BY from_status)"
    return (
        status_moves(bronze_df)
        .groupBy("from_status", "to_status")
        .agg(*to_named_columns(moves="sum(moves)", loans="count(DISTINCT id)"))
        .selectExpr("*", f"{ratio('moves', total_outgoing)} AS roll_rate")
    )


def compute_lifetime_default_probability(bronze_df: DataFrame) -> DataFrame:
    """Estimate lifetime default probability by grade and active status at the observed roll rates.

    All of a loan's transitions are attributed to the grade in its latest delivery.
    """
    grades_df = (
        deduplicate_loans(bronze_df, fields_through("grade"))
        .selectExpr("id", f"{code('grade')} AS grade")
        .filter(is_in("grade", GRADES))
    )
    transitions_df = (
        status_moves(bronze_df)
        .groupBy("id", *to_named_columns(source="from_status", target="to_status"))
        .agg(*to_named_columns(weight="sum(moves)"))
    )
    probabilities_df = absorption_probability(
        transitions_df.join(grades_df, "id"),
        "grade",
        transient=ACTIVE_STATUSES,
        hits=DEFAULT_STATUSES,
        misses=PAID_STATUSES,
    )
    return probabilities_df.selectExpr(
        "grade",
        "source AS status_name",
        "weight AS moves",
        "probability AS default_probability",
    )
