"""The loan-grain fact table: eight dimension keys and the measures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from loanmill.functions.arithmetic import ratio
from loanmill.functions.expressions import to_select_exprs, literal

# Dimension keys that are aliases of Silver columns.
NATURAL_KEYS = {
    "date_key": "issue_date",
    "state_code": "addr_state",
    "purpose_name": "purpose",
    "status_name": "loan_status",
    "vintage_date_key": "vintage_quarter",
}

FACT_COLUMNS = """
    loan_id date_key borrower_key credit_profile_key loan_terms_key state_code purpose_name
    status_name vintage_date_key loan_amnt funded_amnt installment int_rate annual_inc dti
    outstanding_principal total_pymnt recoveries fico_avg fico_range_low fico_range_high
    credit_history_years open_acc total_acc revol_bal revol_util pub_rec pub_rec_bankruptcies
    mort_acc delinq_2yrs inq_last_6mths is_default expected_annual_interest net_loss_amount
    loss_given_default repayment_ratio _loaded_at
""".split()

# Net loss on a defaulted loan; negative if it returned more than was lent, null if recoveries is null.
_UNRECOVERED = "(loan_amnt - total_pymnt - recoveries)"
# The quotient has 19 decimal places, so rounding it to 4 matches rounding the exact value.
_UNRECOVERED_SHARE = f"try_divide(CAST({_UNRECOVERED} AS DECIMAL(19, 0)), CAST(loan_amnt AS DECIMAL(18, 0)))"

MEASURES = {
    "expected_annual_interest": "loan_amnt * int_rate / 100D",
    "net_loss_amount": f"if(is_default = 1, {_UNRECOVERED}, 0L)",
    "loss_given_default": f"if(is_default = 1, CAST(round({_UNRECOVERED_SHARE}, 4) AS DOUBLE), 0D)",
    "repayment_ratio": ratio("total_pymnt", "funded_amnt"),
}


def with_fact_columns(loans: DataFrame) -> DataFrame:
    """Add the fact table's natural keys and derived measures to valid Silver loans."""
    return loans.selectExpr(
        "*", *to_select_exprs(NATURAL_KEYS), *to_select_exprs(MEASURES)
    )


def fct_loans(loans: DataFrame, run_time: datetime) -> DataFrame:
    """Build one fact row per valid loan, including loans with a null dimension key."""
    processed_at = f"{literal(run_time)} AS _gold_processed_at"
    return with_fact_columns(loans).selectExpr(*FACT_COLUMNS, processed_at)
