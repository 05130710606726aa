"""Test deduplication, derived columns and data quality rules using handcrafted loans."""

import itertools
from datetime import date, datetime

import pytest

from loanmill.models import silver
from loanmill.models.deliveries import CORE_FIELDS, SILVER_FIELDS, deduplicate_loans
from loanmill.models.rules import RULES
from loanmill.sources.schemas import LOAN_FIELDS
from loanmill.sources.tables import read_table
from tests.support import NOW, TODAY, assert_same_rows, collect_by_key, make_loan

# Field overrides for a valid loan, paired with the expected failure reasons.
VALIDATION_CASES = [
    ({}, ""),
    ({"addr_state": " dc "}, ""),
    ({"addr_state": "PR"}, "invalid_state"),
    ({"addr_state": None}, "invalid_state"),
    ({"loan_status": "current"}, "invalid_loan_status"),
    ({"grade": " g "}, ""),
    ({"grade": "H"}, "invalid_grade"),
    ({"fico_range_low": "300", "fico_range_high": "850"}, ""),
    ({"fico_range_low": "299"}, "invalid_fico"),
    ({"fico_range_high": "851"}, "invalid_fico"),
    ({"fico_range_high": "699"}, "invalid_fico"),
    ({"funded_amnt_inv": "10100"}, ""),
    ({"funded_amnt_inv": "10101"}, "invalid_financials"),
    ({"funded_amnt_inv": None}, "invalid_financials"),
    ({"funded_amnt": "10001"}, "invalid_financials"),
    ({"loan_amnt": "50000.4"}, ""),
    ({"loan_amnt": "50001"}, "invalid_loan_amount"),
    (
        {"loan_amnt": "499", "funded_amnt": "499", "funded_amnt_inv": "0"},
        "invalid_loan_amount",
    ),
    ({"dti": "unknown"}, ""),
    ({"dti": "199.5"}, "invalid_dti"),
    ({"dti": "-1"}, "invalid_dti"),
    ({"int_rate": "40.4%"}, ""),
    ({"int_rate": "40.5%"}, "invalid_int_rate"),
    ({"int_rate": None}, "invalid_int_rate"),
    ({"revol_util": None}, ""),
    ({"revol_util": "151%"}, "invalid_revol_util"),
    ({"out_prncp": "10101"}, "invalid_payment"),
    ({"total_pymnt": "-1"}, "invalid_payment"),
    ({"earliest_cr_line": "Mar-2017"}, ""),
    ({"earliest_cr_line": "Apr-2017"}, "invalid_credit_history"),
    ({"revol_bal": "-1"}, "invalid_revolving_balance"),
    ({"total_acc": None}, ""),
    ({"total_acc": "7"}, "invalid_credit_accounts"),
    ({"pub_rec": None}, "invalid_credit_accounts"),
    ({"issue_d": "Jun-2021"}, ""),
    ({"issue_d": "Jul-2021"}, "invalid_loan_date"),
    (
        {"issue_d": "2017", "grade": None},
        "invalid_grade, invalid_credit_history, invalid_loan_date",
    ),
]

# Field overrides for a valid loan, paired with the expected Silver column values.
DERIVED_COLUMN_CASES = [
    (
        {},
        {
            "fico_avg": 702,
            "int_rate": 13,
            "term_months": 36,
            "vintage_quarter": date(2017, 1, 1),
        },
    ),
    (
        {},
        {
            "credit_history_years": 16,
            "loan_age_months": 51,
            "mort_acc": 0,
            "delinq_2yrs": None,
        },
    ),
    (
        {},
        {
            "borrower_key": "Rent||Verified||4-6 years||50K-75K",
            "credit_profile_key": "B||Near-Prime",
        },
    ),
    (
        {},
        {
            "loan_terms_key": "36||Medium (10-20%)||Individual",
            "_silver_processed_at": NOW,
        },
    ),
    (
        {"fico_range_low": "719", "fico_range_high": "720"},
        {"fico_avg": 720, "risk_segment": "Prime"},
    ),
    ({"fico_range_low": None}, {"fico_avg": None, "risk_segment": "Deep-Subprime"}),
    (
        {"annual_inc": None, "revol_util": None},
        {"income_band": "150K+", "revol_util_band": "High (70%+)"},
    ),
    ({"int_rate": "9.5%"}, {"int_rate_band": "Medium (10-20%)"}),
    ({"emp_length": "1 year"}, {"emp_length_bucket": "Unknown"}),
    ({"emp_length": "< 1 year"}, {"emp_length_bucket": "<1 year"}),
    (
        {"emp_length": None, "emp_title": " "},
        {"emp_length": "Unknown", "emp_title": None},
    ),
    (
        {"home_ownership": None, "term": "n/a"},
        {"borrower_key": None, "loan_terms_key": None},
    ),
    ({"purpose": " HOUSE"}, {"purpose": "House", "purpose_category": "Major Purchase"}),
    ({"addr_state": "md"}, {"us_region": "South"}),
    ({"loan_status": "Default"}, {"is_default": 1}),
    ({"loan_status": "Late (31-120 days)"}, {"is_default": 0}),
]
CASES = [
    *(
        (overrides, {"dq_fail_reasons": reasons})
        for overrides, reasons in VALIDATION_CASES
    ),
    *DERIVED_COLUMN_CASES,
]


@pytest.fixture(scope="module")
def cleaned(bronze):
    bronze_df = bronze(
        make_loan(i, **overrides) for i, (overrides, _) in enumerate(CASES)
    )
    return collect_by_key(silver.silver_loans(bronze_df, NOW), "loan_id")


@pytest.mark.parametrize("number", range(len(CASES)))
def test_silver_row_has_expected_values(cleaned, number):
    overrides, expected = CASES[number]
    assert {
        name: cleaned[str(number)][name] for name in expected
    } == expected, overrides


def test_dq_flags_pass_status_and_fail_reasons_are_consistent(cleaned):
    for row in cleaned.values():
        assert len(row) == 84
        assert row["dq_fail_reasons"] == ", ".join(
            r.reason for r in RULES if row[r.flag] is False
        )
        assert row["is_dq_passed"] is all(row[rule.flag] for rule in RULES)
    assert all(any(not row[rule.flag] for row in cleaned.values()) for rule in RULES)


def test_deduplication_selects_whole_row_by_load_time_then_file_then_values(bronze):
    later_load_time = datetime(2021, 2, 1)
    rows = [
        make_loan(1, _source_file="z", title="old"),
        make_loan(1, _source_file="a", _loaded_at=later_load_time, grade=None),
        make_loan(2, _source_file="a", loan_amnt="99999"),
        make_loan(2, _source_file="b"),
        make_loan(3, loan_amnt="9", grade="A"),
        make_loan(3, loan_amnt="10000", grade="G"),
        *(make_loan(loan_id) for loan_id in ("01", " 1", None)),
    ]
    actual = collect_by_key(deduplicate_loans(bronze(rows)), "id")
    assert actual.keys() == {"1", "2", "3", "01", " 1"}
    assert (actual["1"]["grade"], actual["1"]["title"]) == (None, None)
    assert actual["2"]["_source_file"] == "b"
    assert actual["3"]["grade"] == "A"


def test_deduplication_is_order_independent_and_idempotent(bronze):
    rows = [
        make_loan(1, grade=g, title=t)
        for g, t in itertools.product(["A", "B", None], ["x", None])
    ]
    deduplicated_df = deduplicate_loans(bronze(rows))
    assert_same_rows(
        deduplicate_loans(bronze([*reversed(rows), *rows])), deduplicated_df
    )
    assert_same_rows(deduplicate_loans(deduplicated_df), deduplicated_df)


def test_pruning_trailing_fields_preserves_remaining_values(spark, data_folder):
    assert SILVER_FIELDS == [field for field in LOAN_FIELDS if field in SILVER_FIELDS]
    bronze_df = read_table(spark, data_folder("awkward"), "loans_raw")
    core_df = silver.clean_loans(bronze_df, TODAY, CORE_FIELDS)
    assert_same_rows(
        core_df,
        silver.passed(silver.silver_loans(bronze_df, NOW)).select(core_df.columns),
    )
