"""Silver layer: one typed, standardised, enriched and validated row per loan.

Deduplication is the only shuffle. Every later step is a projection, so Spark can prune the
columns that a consumer does not select.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from loanmill import domain
from loanmill.functions import parsing
from loanmill.functions.arithmetic import rounded_half
from loanmill.functions.dates import month_diff
from loanmill.functions.expressions import to_select_exprs, literal, is_in
from loanmill.functions.labels import map_to_band, map_to_group
from loanmill.models.deliveries import CORE_FIELDS, deduplicate_loans
from loanmill.models.rules import validate_loans

KEY_SEPARATOR = "||"

# Bronze fields grouped by parser. Fields in none of these lists are not parsed.
NUMBER_FIELDS = """
    loan_amnt funded_amnt funded_amnt_inv term int_rate installment annual_inc dti delinq_2yrs
    fico_range_low fico_range_high inq_last_6mths open_acc pub_rec revol_bal revol_util total_acc
    out_prncp total_pymnt recoveries tot_coll_amt all_util inq_fi avg_cur_bal bc_open_to_buy
    chargeoff_within_12_mths delinq_amnt mort_acc pub_rec_bankruptcies tot_hi_cred_lim
    total_bc_limit
""".split()
MONTH_FIELDS = ["issue_d", "earliest_cr_line"]
CODE_FIELDS = (
    "grade sub_grade zip_code addr_state hardship_flag debt_settlement_flag".split()
)
CATEGORY_FIELDS = [
    "home_ownership",
    "verification_status",
    "purpose",
    "application_type",
]
FREE_TEXT_FIELDS = ["emp_title", "title"]

# Unit suffixes stripped before parsing a number.
UNIT_SUFFIXES = {"term": " months", "int_rate": "%", "revol_util": "%", "all_util": "%"}

# Fill values for missing or unparseable fields.
FILL_VALUES = {
    "emp_length": "Unknown",
    "dti": 0,
    "tot_coll_amt": 0,
    "delinq_amnt": 0,
    "mort_acc": 0,
    "pub_rec_bankruptcies": 0,
}

# Bronze fields that are renamed in Silver.
COLUMN_RENAMES = {
    "id": "loan_id",
    "term": "term_months",
    "issue_d": "issue_date",
    "earliest_cr_line": "earliest_cr_line_date",
    "out_prncp": "outstanding_principal",
}

# Composite dimension keys and their component columns. A key is null if any component is null.
COMPOSITE_KEYS = {
    "borrower_key": (
        "home_ownership",
        "verification_status",
        "emp_length_bucket",
        "income_band",
    ),
    "credit_profile_key": ("grade", "risk_segment"),
    "loan_terms_key": ("term_months", "int_rate_band", "application_type"),
}

_PARSERS = {
    **dict.fromkeys(NUMBER_FIELDS, parsing.whole_number),
    **dict.fromkeys(MONTH_FIELDS, parsing.month_start),
    **dict.fromkeys(CODE_FIELDS, parsing.code),
    **dict.fromkeys(CATEGORY_FIELDS, parsing.category),
    **dict.fromkeys(FREE_TEXT_FIELDS, parsing.free_text),
}


def silver_name(field: str) -> str:
    return COLUMN_RENAMES.get(field, field)


def strip_unit(field: str) -> str:
    """Return a SQL expression for a Bronze field with its unit suffix, if any, removed."""
    return (
        f"replace({field}, {literal(UNIT_SUFFIXES[field])}, '')"
        if field in UNIT_SUFFIXES
        else field
    )


def standardise_loans(raw_loans: DataFrame) -> DataFrame:
    """Parse the available Bronze fields into numbers, dates and normalised strings."""

    def parse_field(field: str) -> str:
        parsed = _PARSERS[field](strip_unit(field)) if field in _PARSERS else field
        fill_value = FILL_VALUES.get(field)
        return (
            parsed
            if fill_value is None
            else f"coalesce({parsed}, {literal(fill_value)})"
        )

    columns = {silver_name(field): parse_field(field) for field in raw_loans.columns}
    return raw_loans.selectExpr(*to_select_exprs(columns))


def enrich_loans(loans: DataFrame, as_of: date | None) -> DataFrame:
    """Add scores, ages, bands, segments and the composite dimension keys to standardised loans."""
    fico_avg = rounded_half("fico_range_low + fico_range_high")
    emp_length = "if(startswith(emp_length, '<'), '0 years', emp_length)"
    derived_exprs = {
        "fico_avg": fico_avg,
        "risk_segment": map_to_band(fico_avg, ">=", domain.RISK_SEGMENTS),
        "credit_history_years": "year(issue_date) - year(earliest_cr_line_date)",
        "vintage_year": "year(issue_date)",
        "vintage_quarter": "trunc(issue_date, 'QUARTER')",
        "loan_age_months": month_diff("issue_date", literal(as_of)),
        "is_default": f"if({is_in('loan_status', domain.DEFAULT_STATUSES)}, 1, 0)",
        "income_band": map_to_band("annual_inc", "<", domain.INCOME_BANDS),
        "int_rate_band": map_to_band("int_rate", "<", domain.RATE_BANDS),
        "revol_util_band": map_to_band("revol_util", "<", domain.UTILISATION_BANDS),
        "emp_length_bucket": map_to_group(
            emp_length, domain.EMP_LENGTHS_BY_BUCKET, "Unknown"
        ),
        "us_region": map_to_group("addr_state", domain.STATES_BY_REGION, "Other"),
        "purpose_category": map_to_group(
            "purpose", domain.PURPOSES_BY_CATEGORY, "Other"
        ),
    }
    separator = f", {literal(KEY_SEPARATOR)}, "
    key_exprs = {
        key: f"concat({separator.join(f'CAST({column} AS STRING)' for column in columns)})"
        for key, columns in COMPOSITE_KEYS.items()
    }
    return loans.selectExpr("*", *to_select_exprs(derived_exprs)).selectExpr(
        "*", *to_select_exprs(key_exprs)
    )


def build_silver(deduplicated: DataFrame, run_time: datetime) -> DataFrame:
    """Build all 84 Silver columns from Bronze records that are already deduplicated."""
    as_of = run_time.date()
    loans = enrich_loans(validate_loans(standardise_loans(deduplicated), as_of), as_of)
    return loans.selectExpr("*", f"{literal(run_time)} AS _silver_processed_at")


def silver_loans(bronze: DataFrame, run_time: datetime) -> DataFrame:
    """Build a Silver row for every Bronze loan. Bad values never fail the job or drop a loan."""
    return build_silver(deduplicate_loans(bronze), run_time)


def passed(silver: DataFrame) -> DataFrame:
    """Return the loans that passed validation, which are the only input to Gold."""
    return silver.filter("is_dq_passed")


def rejected(silver: DataFrame) -> DataFrame:
    """Return the loans quarantined by validation, with their values and failure reasons."""
    return silver.filter("NOT is_dq_passed")


def clean_loans(
    bronze: DataFrame, as_of: date, fields: Sequence[str] = CORE_FIELDS
) -> DataFrame:
    """Compute valid loans directly from Bronze, for queries without a materialised warehouse.

    Rows and values match the materialised model; only ``fields`` are read and shuffled.
    """
    loans = validate_loans(standardise_loans(deduplicate_loans(bronze, fields)), as_of)
    return enrich_loans(passed(loans), as_of)
