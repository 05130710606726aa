"""Query helpers that read loans from a data folder or build a scratch warehouse from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanmill.models.catalog import ALL_MODELS, StoredModels
from loanmill.models.deliveries import CORE_FIELDS, deduplicate_loans
from loanmill.models.rules import validate_loans
from loanmill.models.silver import clean_loans, standardise_loans
from loanmill.plans.build import build, write_draft_models
from loanmill.plans.warehouse import Warehouse
from loanmill.session import create_scratch_folder
from loanmill.sources.tables import SNAPSHOT_DATE, SNAPSHOT_TIME, read_table, table_path


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loans_raw")


def read_validated_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each loan's latest record with core columns and validation flags, status and reasons."""
    latest_df = deduplicate_loans(read_bronze(spark, data_dir), CORE_FIELDS)
    return validate_loans(standardise_loans(latest_df), SNAPSHOT_DATE)


def read_valid_loans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loans that pass all validation rules, with core and derived columns."""
    return clean_loans(read_bronze(spark, data_dir), SNAPSHOT_DATE)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *inherited_tables: str
) -> Warehouse:
    """Create a warehouse in shared scratch space that inherits the given tables from ``data_dir``."""
    history = {name: table_path(data_dir, name) for name in inherited_tables}
    return Warehouse(spark, create_scratch_folder(spark, "warehouse"), history)


def build_scratch_models(
    spark: SparkSession, data_dir: str, *select: str
) -> StoredModels:
    """Write, test, log and publish the selected models (default: all) in a scratch warehouse."""
    warehouse = create_scratch_warehouse(spark, data_dir, "loans_raw")
    return build(warehouse, SNAPSHOT_TIME, select or ALL_MODELS)


def draft_scratch_models(
    spark: SparkSession, data_dir: str, *select: str
) -> StoredModels:
    """Write the selected models to an unpublished draft for the caller to read or test."""
    warehouse = create_scratch_warehouse(spark, data_dir, "loans_raw")
    return StoredModels(write_draft_models(warehouse, SNAPSHOT_TIME, select))
