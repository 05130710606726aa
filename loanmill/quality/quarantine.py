"""Quarantine aging: how long quarantined loans have gone without a valid delivery."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from loanmill.functions.dates import truncate_to_day
from loanmill.functions.expressions import literal, to_named_columns
from loanmill.models.deliveries import CORE_FIELDS, deduplicate_by_keys
from loanmill.models.rules import validate_loans
from loanmill.models.silver import passed, rejected, standardise_loans
from loanmill.operators.lookup import skew_aware_join
from loanmill.session import stage_as_parquet

_LAST_PASSED_AGGREGATES = {
    "last_passed_at": "max(_loaded_at)",
    "last_good_outstanding": "max_by(outstanding_principal, _loaded_at)",
}


def aging(bronze: DataFrame, as_of: date) -> DataFrame:
    """Return each quarantined loan's time in quarantine, failure reasons and last valid balance.

    Deduplication leaves one version per loan and load. A loan is in quarantine exactly when it has
    failing versions with no later passing one. Bronze is read and validated once, and a loan's
    versions are only aggregated, never collected into an array.
    """
    deduplicated = deduplicate_by_keys(
        bronze.filter("id IS NOT NULL"), ["id", "_loaded_at"], CORE_FIELDS
    )
    versions = stage_as_parquet(
        validate_loans(standardise_loans(deduplicated), as_of).select(
            "loan_id",
            "_loaded_at",
            "is_dq_passed",
            "dq_fail_reasons",
            "outstanding_principal",
        )
    )
    last_passed = (
        passed(versions)
        .groupBy("loan_id")
        .agg(*to_named_columns(**_LAST_PASSED_AGGREGATES))
    )
    aggregates = to_named_columns(
        dq_fail_reasons="max_by(dq_fail_reasons, _loaded_at)",
        quarantined_since="min(_loaded_at)",
        days_quarantined=f"datediff({literal(as_of)}, {truncate_to_day('min(_loaded_at)')})",
        failed_versions="count(*)",
        entry_reasons="min_by(dq_fail_reasons, _loaded_at)",
        **{name: f"max({name})" for name in _LAST_PASSED_AGGREGATES},
    )
    return (
        skew_aware_join(rejected(versions), last_passed, ["loan_id"], "left")
        .filter("coalesce(_loaded_at > last_passed_at, true)")
        .groupBy("loan_id")
        .agg(*aggregates)
    )
