"""Loss given default (LGD): the share of an active loan that would be lost if it defaulted today.

The loss is the loan amount minus payments and recoveries. Payments to date are known for an active
loan, so only the recovery rate on the remainder is modeled, using defaulted loans. Recovery takes
years, so the model controls for each default's workout progress and predicts for a completed
workout; otherwise recent defaults would bias the recovery rate downward.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from loanmill.domain import ACTIVE_STATUSES
from loanmill.functions.expressions import is_in
from loanmill.scoring.logistic import ORIGINATION_FEATURES, clamp, fit_logistic
from loanmill.session import stage_as_parquet

_UNPAID = "greatest(loan_amnt - total_pymnt, 0)"
_UNPAID_SHARE = f"{_UNPAID} / loan_amnt"
_RECOVERY_RATE = clamp(f"try_divide(recoveries, {_UNPAID})", 0, 1, missing=0)
_COLUMNS = """
    loan_id grade int_rate term_months loan_amnt installment loan_age_months loan_status is_default
    total_pymnt recoveries
""".split()

# Collections are assumed to be complete this many months after the last paid installment.
WORKOUT_MONTHS = 24
_MONTHS_UNPAID = "loan_age_months - try_divide(total_pymnt, installment)"
_WORKOUT_PROGRESS = clamp(f"({_MONTHS_UNPAID}) / {WORKOUT_MONTHS}", 0, 1, missing=1)

# Product and repayment features only. Borrower attributes predict default, not recovery.
_FEATURES = {
    **{name: ORIGINATION_FEATURES[name] for name in ("grade", "rate", "long_term")},
    "unpaid_share": f"4 * {_UNPAID_SHARE}",
    "paid_share": f"ln(1.02 - {_UNPAID_SHARE})",
    "workout": f"4 * if(is_default = 1, {_WORKOUT_PROGRESS}, 1)",
}


def fit_recovery_model(loans: DataFrame) -> PipelineModel:
    """Fit a model of the recovery rate on the unpaid amount, using only defaulted loans.

    Loans are weighted by unpaid share, as the rate is mostly noise when little is left to recover.
    """
    defaulted = loans.filter(
        f"is_default = 1 AND recoveries IS NOT NULL AND {_UNPAID} > 0"
    )
    return fit_logistic(
        defaulted, _FEATURES, _RECOVERY_RATE, "recovery_rate", weight=_UNPAID_SHARE
    )


def predict_losses(loans: DataFrame, model: PipelineModel) -> DataFrame:
    """Predict each loan's loss if it defaulted now, as a share of ``loan_amnt`` and in dollars."""
    return model.transform(loans).selectExpr(
        "loan_id",
        "grade",
        "loan_amnt",
        f"{_UNPAID_SHARE} AS unpaid_share",
        "recovery_rate",
        f"{_UNPAID_SHARE} * (1 - recovery_rate) AS predicted_lgd",
        f"{_UNPAID} * (1 - recovery_rate) AS loss_if_defaulted",
    )


def predict_active_loan_losses(loans: DataFrame) -> DataFrame:
    """Fit the recovery model on defaulted loans and predict losses for active loans."""
    staged_loans = stage_as_parquet(loans.selectExpr(*_COLUMNS))
    return predict_losses(
        staged_loans.filter(is_in("loan_status", ACTIVE_STATUSES)),
        fit_recovery_model(staged_loans),
    )
