"""Data tests, profiles and reconciliations over a data folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from loanmill.models import bronze
from loanmill.models.catalog import SILVER_MODELS, STAR_MODELS
from loanmill.plans.data_folder import (
    draft_scratch_models,
    read_bronze,
    read_validated_loans,
)
from loanmill.quality import checks, landing, profiles, quarantine, reconciliation
from loanmill.session import checkpoint_df, create_scratch_folder
from loanmill.sources.releases import ReleaseStore
from loanmill.sources.tables import SNAPSHOT_DATE, read_table

log = logging.getLogger(__name__)


def schema_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and the star schema, and run the not-null, uniqueness and accepted-value tests."""
    return checks.run_schema_tests(
        draft_scratch_models(spark, data_dir, *SILVER_MODELS, *STAR_MODELS)
    )


def assertion_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and the vintage mart, and run their four assertion tests."""
    models = draft_scratch_models(
        spark, data_dir, *SILVER_MODELS, "mart_vintage_performance"
    )
    return checks.run_assertion_tests(models)


def silver_test_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans that would fail the staging tests if they were not quarantined."""
    return checks.find_silver_violations(read_validated_loans(spark, data_dir))


def dq_failure_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality failures per rule and source file."""
    return profiles.failure_summary(read_validated_loans(spark, data_dir))


def parse_failure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the values that number and date parsing converts to null, per Bronze column."""
    return profiles.parse_failures(read_bronze(spark, data_dir))


def duplicate_loan_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate loan ids, distinguishing exact duplicates from conflicting records."""
    return profiles.duplicate_loan_ids(read_bronze(spark, data_dir))


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze and Silver row counts for each source file."""
    return reconciliation.reconcile_row_counts(
        read_bronze(spark, data_dir), read_validated_loans(spark, data_dir)
    )


def rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each file's loaded row count with the manifest and log the totals."""
    file_counts = checkpoint_df(_rows_per_file(spark, data_dir))
    totals = reconciliation.load_totals(file_counts).first()
    log.info("Loaded %d rows of %d expected", totals.rows_loaded, totals.expected_rows)
    return file_counts


def load_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the total loaded and expected row counts across all files."""
    return reconciliation.load_totals(_rows_per_file(spark, data_dir))


def star_join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the fact rows and funded amount that each dimension join drops from the reports."""
    return reconciliation.star_join_losses(
        draft_scratch_models(spark, data_dir, *STAR_MODELS)
    )


def bronze_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the landing lines with malformed quoting or the wrong number of fields."""
    draft = ReleaseStore(spark, create_scratch_folder(spark, "quarantine")).draft()
    draft.replace(
        "problem_lines",
        bronze.problem_lines(read_table(spark, data_dir, "landing_lines")),
    )
    return draft.publish().table("problem_lines")


def first_load_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landing file's load status and the location and cause of its first error."""
    return landing.first_load_errors(read_table(spark, data_dir, "landing_lines"))


def landing_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each landing file for a missing, reordered or changed header."""
    return landing.check_headers(read_table(spark, data_dir, "landing_lines"))


def quarantine_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined loan's time in quarantine and the exposure it removed from Gold."""
    return quarantine.aging(read_bronze(spark, data_dir), SNAPSHOT_DATE)


def _rows_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    manifest = read_table(spark, data_dir, "split_manifest")
    return reconciliation.rows_per_file(read_bronze(spark, data_dir), manifest)
