"""Approximate statistics and risk model queries over a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanmill.plans.data_folder import read_bronze, read_valid_loans
from loanmill.scoring import default_risk, drift, loss_severity, sketches
from loanmill.session import create_scratch_folder
from loanmill.sources.releases import ReleaseStore

# The risk models are trained on loans issued before this date.
NEWER_FROM = date(2017, 1, 1)


def approx_distinct_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct loan counts per state and load month, without deduplicating."""
    return sketches.distinct_loans(read_bronze(spark, data_dir))


def approx_grade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of loan amount, income and DTI per grade."""
    return sketches.grade_quantiles(read_valid_loans(spark, data_dir))


def frequent_job_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job titles held by at least 0.5% of borrowers with a non-null title."""
    return sketches.frequent_job_titles(read_valid_loans(spark, data_dir))


def default_odds_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the odds ratios of default for grade, FICO score, DTI and term."""
    return default_risk.odds_ratios(read_valid_loans(spark, data_dir))


def default_risk_scores(
    spark: SparkSession, data_dir: str, split_date: date = NEWER_FROM
) -> DataFrame:
    """Predict each newer loan's default probability with a model trained on older closed loans."""
    store = ReleaseStore(spark, create_scratch_folder(spark, "default-model"))
    return default_risk.train_and_score(
        read_valid_loans(spark, data_dir), store, split_date
    )


def loss_given_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active loan's loss given default with a model trained on defaulted loans."""
    return loss_severity.predict_active_loan_losses(read_valid_loans(spark, data_dir))


def population_stability(
    spark: SparkSession, data_dir: str, split_date: date = NEWER_FROM
) -> DataFrame:
    """Measure each newer vintage's drift (PSI) from the models' training population."""
    return drift.population_stability(read_valid_loans(spark, data_dir), split_date)
