"""Queries that return the Silver stages and warehouse models for a data directory.

Stages are computed on the fly. Models go through the full build: each is written, tested, logged
and published in shared scratch space, and the stored table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanmill.models import star
from loanmill.models.deliveries import CORE_FIELDS, deduplicate_loans
from loanmill.models.rules import FLAG_COLUMNS
from loanmill.models.silver import (
    COMPOSITE_KEYS,
    MONTH_FIELDS,
    NUMBER_FIELDS,
    enrich_loans,
    silver_name,
    standardise_loans,
)
from loanmill.plans.data_folder import (
    build_scratch_models,
    draft_scratch_models,
    read_bronze,
    read_validated_loans,
)
from loanmill.sources.tables import SNAPSHOT_DATE

_TEXT_COLUMNS = """
    member_id grade sub_grade emp_title emp_length home_ownership verification_status loan_status
    purpose title zip_code addr_state application_type hardship_flag debt_settlement_flag
""".split()

_RISK_COLUMNS = """
    fico_avg risk_segment credit_history_years vintage_year vintage_quarter loan_age_months
    is_default income_band int_rate_band revol_util_band
""".split()

# The analyst-facing subset of Silver columns; the stored models have all 84.
SILVER_OVERVIEW = """
    loan_id loan_amnt funded_amnt term_months int_rate installment grade sub_grade emp_title
    emp_length emp_length_bucket home_ownership annual_inc income_band verification_status
    issue_date vintage_year vintage_quarter loan_status purpose purpose_category dti delinq_2yrs
    credit_history_years fico_range_low fico_range_high fico_avg risk_segment inq_last_6mths
    open_acc pub_rec revol_bal revol_util total_acc outstanding_principal total_pymnt recoveries
    application_type mort_acc pub_rec_bankruptcies addr_state us_region is_default int_rate_band
    borrower_key credit_profile_key loan_terms_key is_dq_passed dq_fail_reasons _source_file
    _loaded_at
""".split()


def _build_and_read_model(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    return build_scratch_models(spark, data_dir, model)[model]


def _enriched_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    latest_records = deduplicate_loans(read_bronze(spark, data_dir), CORE_FIELDS)
    return enrich_loans(standardise_loans(latest_records), SNAPSHOT_DATE)


def loans_deduped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's most recently loaded record as raw strings, with lineage columns."""
    return deduplicate_loans(read_bronze(spark, data_dir))


def loans_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's amounts, percentages and months parsed to integers and dates."""
    loans = standardise_loans(loans_deduped(spark, data_dir))
    return loans.selectExpr("loan_id", *map(silver_name, NUMBER_FIELDS + MONTH_FIELDS))


def loans_text_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's codes, categories and free text with case and padding normalised."""
    return standardise_loans(loans_deduped(spark, data_dir)).selectExpr(
        "loan_id", *_TEXT_COLUMNS
    )


def loans_risk_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's FICO score, risk segment, vintage, age, default flag and bands."""
    return _enriched_loans(spark, data_dir).selectExpr("loan_id", *_RISK_COLUMNS)


def loans_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's employment bucket, region, purpose category and composite dimension keys."""
    segment_columns = ["emp_length_bucket", "us_region", "purpose_category"]
    return _enriched_loans(spark, data_dir).selectExpr(
        "loan_id", *segment_columns, *COMPOSITE_KEYS
    )


def dq_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's flags for the fourteen data quality rules and its overall result."""
    return read_validated_loans(spark, data_dir).selectExpr(
        "loan_id", *FLAG_COLUMNS, "is_dq_passed"
    )


def silver_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans deduplicated, typed, enriched and validated, with readable failure reasons."""
    return _build_and_read_model(spark, data_dir, "silver_loans").selectExpr(
        *SILVER_OVERVIEW
    )


def stg_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis-ready loans, whose latest record passes every data quality rule."""
    return _build_and_read_model(spark, data_dir, "stg_loans").selectExpr(
        *SILVER_OVERVIEW
    )


def stg_loans_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantined loans, whose latest record fails a rule, with the failure reasons."""
    return _build_and_read_model(spark, data_dir, "stg_loans_rejected").selectExpr(
        *SILVER_OVERVIEW
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension for the months in which valid loans were issued."""
    return _build_and_read_model(spark, data_dir, "dim_date")


def dim_borrower(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return borrower profiles with housing, verification, employment and income tier."""
    return _build_and_read_model(spark, data_dir, "dim_borrower")


def dim_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return states with region, market size, regulation, cost of living and risk zone."""
    return _build_and_read_model(spark, data_dir, "dim_geography")


def dim_purpose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan purposes with risk expectation, intent, strategy bucket and ticket size."""
    return _build_and_read_model(spark, data_dir, "dim_purpose")


def dim_loan_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan statuses with performance category, delinquency stage, severity and IFRS 9 stage."""
    return _build_and_read_model(spark, data_dir, "dim_loan_status")


def dim_credit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return combinations of grade and risk segment with tier, pricing and allocation labels."""
    return _build_and_read_model(spark, data_dir, "dim_credit_profile")


def dim_loan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products by term, rate band and application type, with margin and duration labels."""
    return _build_and_read_model(spark, data_dir, "dim_loan_terms")


def dim_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return origination quarters with era, seasoning, economic phase and maturity."""
    return _build_and_read_model(spark, data_dir, "dim_vintage")


def fct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per valid loan with dimension keys and interest, loss and repayment measures."""
    return _build_and_read_model(spark, data_dir, "fct_loans")


def mart_vintage_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return volume, defaults, pricing and loss per origination quarter."""
    return _build_and_read_model(spark, data_dir, "mart_vintage_performance")


def mart_slicer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the star schema's additive totals per combination of slicer values."""
    return _build_and_read_model(spark, data_dir, "mart_slicer_totals")


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored fact table to the seven stored dimensions that every report reads."""
    gold_models = draft_scratch_models(
        spark, data_dir, "fct_loans", *star.STAR_DIMENSIONS
    )
    return star.star_join(gold_models).selectExpr(*star.STAR_COLUMNS)
