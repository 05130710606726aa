"""Point-in-time warehouse state at the end of each load month.

To avoid a full rebuild per month, each loan is deduplicated to one record per month and compared
with its previous record. The deltas are summed per month and accumulated into running totals.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from loanmill.functions.dates import truncate_to_month
from loanmill.functions.expressions import to_select_exprs, to_named_columns
from loanmill.models.deliveries import CORE_FIELDS, deduplicate_by_keys
from loanmill.models.rules import validate_loans
from loanmill.models.silver import enrich_loans, standardise_loans

_IS_VALID_LOAN = "loan_id IS NOT NULL AND is_dq_passed"


def _get_month_end_states(bronze_df: DataFrame, as_of: date, **state: str) -> DataFrame:
    """Return the current (``after``) and previous (``before``) ``state`` per loan and load month.

    Each loan contributes at most one row per month to the window. Rows with a null id are kept, as
    one row per month, so that a month containing only such rows still appears.
    """
    deliveries_df = bronze_df.selectExpr(
        "*", f"{truncate_to_month('_loaded_at')} AS load_month"
    )
    deduped_df = standardise_loans(
        deduplicate_by_keys(deliveries_df, ["id", "load_month"], CORE_FIELDS)
    )
    return (
        enrich_loans(validate_loans(deduped_df, as_of), as_of)
        .selectExpr(
            "loan_id",
            "load_month",
            f"struct({', '.join(to_select_exprs(state))}) AS after",
        )
        .selectExpr(
            "*", "lag(after) OVER (PARTITION BY loan_id ORDER BY load_month) AS before"
        )
    )


def _running_total(delta: str) -> str:
    return f"sum({delta}) OVER (ORDER BY load_month)"


def compute_portfolio_by_load_month(bronze_df: DataFrame, as_of: date) -> DataFrame:
    """Compute month-end portfolio size, exposure, defaults and quarantined loan count."""
    metrics = {
        "loans": f"if({_IS_VALID_LOAN}, 1, 0)",
        "rejected_loans": "if(loan_id IS NOT NULL AND NOT is_dq_passed, 1, 0)",
        "funded": f"if({_IS_VALID_LOAN}, funded_amnt, 0)",
        "outstanding": f"if({_IS_VALID_LOAN}, outstanding_principal, 0)",
        "defaults": f"if({_IS_VALID_LOAN}, is_default, 0)",
    }
    deltas = {
        name: f"sum(after.{name} - coalesce(before.{name}, 0))" for name in metrics
    }
    return (
        _get_month_end_states(bronze_df, as_of, **metrics)
        .groupBy("load_month")
        .agg(*to_named_columns(**deltas))
        .selectExpr(
            "load_month",
            *to_select_exprs({name: _running_total(name) for name in metrics}),
        )
    )


def count_fact_changes(bronze_df: DataFrame, as_of: date) -> DataFrame:
    """Count the fact table inserts, updates and deletes caused by each month's deliveries."""
    # A valid loan always has a vintage, so a non-null vintage means it is in the fact table.
    states_df = _get_month_end_states(
        bronze_df, as_of, vintage=f"if({_IS_VALID_LOAN}, vintage_quarter, NULL)"
    )
    change_counts = to_named_columns(
        inserted="count_if(before.vintage IS NULL AND after.vintage IS NOT NULL)",
        updated="count_if(before.vintage IS NOT NULL AND after.vintage IS NOT NULL)",
        deleted="count_if(before.vintage IS NOT NULL AND after.vintage IS NULL)",
        vintage_moves="count_if(before.vintage <> after.vintage)",
    )
    monthly_df = states_df.groupBy("load_month").agg(*change_counts)
    return monthly_df.selectExpr(
        "*", f"{_running_total('inserted - deleted')} AS fact_rows"
    )
