"""Deduplicate loan deliveries, keeping the latest record for each loan.

A loan is redelivered whenever it changes, and files are sometimes loaded twice. The most recently
loaded row is kept. Ties go to the greatest file name, then to the greater value in the first
column that differs, so the result never depends on row order. Deduplication selects whole rows and
runs before validation; ids are compared as exact strings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanmill.operators.latest import max_row_per_key

# The Bronze fields that Silver uses besides the id, in file order.
SILVER_FIELDS = """
    member_id loan_amnt funded_amnt funded_amnt_inv term int_rate installment grade sub_grade
    emp_title emp_length home_ownership annual_inc verification_status issue_d loan_status purpose
    title zip_code addr_state dti delinq_2yrs earliest_cr_line fico_range_low fico_range_high
    inq_last_6mths open_acc pub_rec revol_bal revol_util total_acc out_prncp total_pymnt recoveries
    application_type tot_coll_amt all_util inq_fi avg_cur_bal bc_open_to_buy
    chargeoff_within_12_mths delinq_amnt mort_acc pub_rec_bankruptcies tot_hi_cred_lim
    total_bc_limit hardship_flag debt_settlement_flag
""".split()

LINEAGE_COLUMNS = ["_source_file", "_loaded_at"]


def fields_through(last_field: str) -> list[str]:
    """Return the Silver fields up to and including ``last_field``.

    Later fields only break ties between rows that match on all of these, so a job that needs none
    of them gets the same values without reading or shuffling them.
    """
    return SILVER_FIELDS[: SILVER_FIELDS.index(last_field) + 1]


# Fields needed to validate and classify a loan; the remaining fields are credit-bureau details.
CORE_FIELDS = fields_through("application_type")


def get_dedup_order(fields: Sequence[str]) -> list[str]:
    """Return the ordering columns for deduplication, highest precedence first."""
    return ["_loaded_at", "_source_file", *fields]


def deduplicate_by_keys(
    bronze: DataFrame, keys: Sequence[str], fields: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return the latest record per group of ``keys``, with ``fields`` and the lineage columns."""
    order_columns = [name for name in get_dedup_order(fields) if name not in keys]
    return max_row_per_key(bronze, keys, order_columns, **aggregates)


def deduplicate_loans(
    bronze: DataFrame, fields: Sequence[str] = SILVER_FIELDS, **aggregates: str
) -> DataFrame:
    """Return the latest record for each loan, dropping rows with a null id."""
    latest_records = deduplicate_by_keys(
        bronze.filter("id IS NOT NULL"), ["id"], fields, **aggregates
    )
    return latest_records.selectExpr("id", *fields, *LINEAGE_COLUMNS, *aggregates)
