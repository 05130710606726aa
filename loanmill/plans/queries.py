"""Queries that run warehouse jobs on a data folder, writing output to shared scratch space."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanmill.functions.expressions import literal
from loanmill.models.catalog import STAR_MODELS
from loanmill.models.dimensions import DIMENSIONS
from loanmill.models.fact import FACT_COLUMNS
from loanmill.operators.frames import create_empty_df, union_all
from loanmill.plans.build import build
from loanmill.plans.data_folder import (
    build_scratch_models,
    draft_scratch_models,
    create_scratch_warehouse,
)
from loanmill.plans.export import EXPORTS, ExportSpec, ExportFolder
from loanmill.plans.inventory import gold_changes, model_inventory
from loanmill.reports.dashboard import dashboard
from loanmill.session import create_scratch_folder
from loanmill.sources.tables import SNAPSHOT_TIME

# Cutoffs for an initial run, a catch-up a quarter later, a run for the remainder, and a no-op run.
QUARTERLY_RUNS = (datetime(2021, 1, 1), datetime(2021, 4, 1), None, None)

_EXPORTED_LINE_SCHEMA = {
    "file_name": "string",
    "row_no": "int",
    "label_1": "string",
    "label_2": "string",
    "loans": "bigint",
    "avg_fico": "bigint",
}


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, test and log the full warehouse, and return the Silver and star schema inventory."""
    return model_inventory(build_scratch_models(spark, data_dir))


def build_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full build and return its audit entries, one per model."""
    warehouse = create_scratch_warehouse(spark, data_dir, "loans_raw")
    build(warehouse, SNAPSHOT_TIME)
    output_columns = ["layer", "table_name", "rows_loaded", "rows_rejected", "status"]
    return warehouse.audit_log().select(*output_columns)


def export_reports_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the status, geographic and borrower reports to CSV and return the rows read back."""
    export_folder = ExportFolder(spark, create_scratch_folder(spark, "exports"))
    exported_paths = export_folder.write(
        dashboard(draft_scratch_models(spark, data_dir, *STAR_MODELS))
    )

    def read_export(spec: ExportSpec) -> DataFrame:
        label_1_column, label_2_column, loans_column, *_ = spec.columns
        return export_folder.read(spec).selectExpr(
            f"{literal(spec.file_name)} AS file_name",
            "row_no",
            f"`{label_1_column}` AS label_1",
            f"`{label_2_column}` AS label_2",
            f"bigint(`{loans_column}`) AS loans",
            "bigint(`Avg FICO`) AS avg_fico",
        )

    export_dfs = [
        read_export(spec) for spec in EXPORTS if spec.file_name in exported_paths
    ]
    return union_all([create_empty_df(spark, _EXPORTED_LINE_SCHEMA), *export_dfs])
