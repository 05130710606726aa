"""The fourteen data quality rules, which define the flags, pass/fail result and failure reasons."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from loanmill.domain import FICO_MAX, FICO_MIN, GRADES, LOAN_STATUSES, STATES
from loanmill.functions.arithmetic import at_most_one_percent_above
from loanmill.functions.expressions import (
    to_select_exprs,
    literal,
    to_named_columns,
    is_in,
)

REASON_SEPARATOR = ", "


@dataclass(frozen=True)
class Rule:
    """A validation rule that passes if all its conditions are true. A null condition fails it."""

    flag: str
    reason: str
    conditions: tuple[str, ...]

    def holds(self, as_of: date | None) -> str:
        predicate = " AND ".join(f"({condition})" for condition in self.conditions)
        as_of_expr = "current_date()" if as_of is None else literal(as_of)
        return f"coalesce({predicate.replace(':as_of', as_of_expr)}, false)"


def _rule(name: str, *conditions: str, reported_as: str | None = None) -> Rule:
    return Rule(f"is_valid_{name}", f"invalid_{reported_as or name}", conditions)


def _non_decreasing(*terms: str | int) -> str:
    """Build the SQL predicate for ``a <= b <= c ...`` over columns and bounds."""
    return " AND ".join(f"{low} <= {high}" for low, high in zip(terms, terms[1:]))


def _null_or(column: str, condition: str) -> str:
    return f"{column} IS NULL OR {condition}"


# Failure reasons are reported in this order. Amounts are whole dollars, rates whole percentages.
RULES = (
    _rule("state", is_in("addr_state", STATES)),
    _rule("loan_status", is_in("loan_status", LOAN_STATUSES)),
    _rule("grade", is_in("grade", GRADES)),
    _rule(
        "fico", _non_decreasing(FICO_MIN, "fico_range_low", "fico_range_high", FICO_MAX)
    ),
    _rule(
        "financials",
        _non_decreasing(1, "funded_amnt", "loan_amnt"),
        at_most_one_percent_above("funded_amnt_inv", "funded_amnt"),
    ),
    _rule(
        "loan_amnt",
        _non_decreasing(500, "loan_amnt", 50_000),
        reported_as="loan_amount",
    ),
    _rule("dti", _null_or("dti", _non_decreasing(0, "dti", 199))),
    _rule("int_rate", _non_decreasing(0, "int_rate", 40)),
    _rule("revol_util", _null_or("revol_util", _non_decreasing(0, "revol_util", 150))),
    _rule(
        "payment",
        "total_pymnt >= 0",
        "outstanding_principal >= 0",
        at_most_one_percent_above("outstanding_principal", "funded_amnt"),
    ),
    _rule("credit_history", _non_decreasing("earliest_cr_line_date", "issue_date")),
    _rule("revolving", "revol_bal >= 0", reported_as="revolving_balance"),
    _rule(
        "credit_accounts",
        "open_acc >= 0",
        "pub_rec >= 0",
        _null_or("total_acc", _non_decreasing("open_acc", "total_acc")),
    ),
    _rule("loan_date", _non_decreasing("issue_date", ":as_of")),
)

FLAG_COLUMNS = [rule.flag for rule in RULES]


def validate_loans(loans: DataFrame, as_of: date | None) -> DataFrame:
    """Add one non-null flag per rule, the overall ``is_dq_passed`` flag and ``dq_fail_reasons``.

    If ``as_of`` is None, use the date on which the query or micro-batch runs.
    """
    # The observed metric blocks predicate pushdown. Without it, a filter on is_dq_passed would
    # inline the upstream parsing into every comparison, more than doubling the run time.
    observed = loans.observe(
        f"validation_{uuid.uuid4().hex}", *to_named_columns(rows="count(*)")
    )
    flagged = observed.selectExpr(
        "*", *to_select_exprs({rule.flag: rule.holds(as_of) for rule in RULES})
    )
    reason_exprs = ", ".join(
        f"if({rule.flag}, NULL, '{rule.reason}')" for rule in RULES
    )
    return flagged.selectExpr(
        "*",
        f"{' AND '.join(FLAG_COLUMNS)} AS is_dq_passed",
        f"concat_ws('{REASON_SEPARATOR}', {reason_exprs}) AS dq_fail_reasons",
    )
