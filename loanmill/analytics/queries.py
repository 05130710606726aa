"""Entry points that run the risk analyses against a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanmill.analytics import cohorts, exposure, replay, segments, transitions
from loanmill.plans.data_folder import read_bronze, read_valid_loans
from loanmill.sources.tables import SNAPSHOT_DATE


def seasonality_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly originations with season, annual share and a year-over-year comparison."""
    return cohorts.compute_seasonality(read_valid_loans(spark, data_dir))


def vintage_seasoning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each origination quarter's cumulative default rate by month on book."""
    return cohorts.compute_seasoning_curves(read_bronze(spark, data_dir), SNAPSHOT_DATE)


def borrower_default_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate and lift for each level of four borrower attributes."""
    return segments.compute_borrower_default_drivers(read_valid_loans(spark, data_dir))


def regional_risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return grade-adjusted default risk by regulation, market size, cost of living and zone."""
    return segments.compute_regional_risk_factors(read_valid_loans(spark, data_dir))


def purpose_repayment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repayment metrics by stated loan purpose."""
    return segments.compute_purpose_repayment(read_valid_loans(spark, data_dir))


def grade_fico_default_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return realised default rates by grade and FICO band, with subtotals."""
    return segments.compute_grade_fico_default_matrix(read_valid_loans(spark, data_dir))


def score_discrimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AUC and KS of grade, FICO score and interest rate per vintage year."""
    return segments.compute_score_discrimination(read_valid_loans(spark, data_dir))


def loan_terms_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default rate, net loss and expected interest per product."""
    return segments.compute_loan_terms_risk(read_valid_loans(spark, data_dir))


def delinquency_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan count and exposure by grade and stage, from performing to charged off."""
    return exposure.compute_delinquency_funnel(read_valid_loans(spark, data_dir))


def expected_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected loss on active loans by grade and IFRS 9 stage."""
    return exposure.compute_expected_loss(read_valid_loans(spark, data_dir))


def loan_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's status history with validity intervals."""
    return transitions.build_status_history(read_bronze(spark, data_dir))


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return status roll rates between consecutive deliveries."""
    return transitions.compute_roll_rates(read_bronze(spark, data_dir))


def lifetime_default_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lifetime default probability by grade and active status."""
    return transitions.compute_lifetime_default_probability(
        read_bronze(spark, data_dir)
    )


def portfolio_by_load_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return point-in-time portfolio totals at the end of each load month."""
    return replay.compute_portfolio_by_load_month(
        read_bronze(spark, data_dir), SNAPSHOT_DATE
    )


def fct_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact table insert, update and delete counts per load month."""
    return replay.count_fact_changes(read_bronze(spark, data_dir), SNAPSHOT_DATE)
