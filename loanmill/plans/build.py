"""Full build of Silver and Gold from Bronze, using the write-audit-publish pattern."""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping
from datetime import date, datetime

from pyspark.sql import DataFrame

from loanmill.models.catalog import (
    ALL_MODELS,
    SILVER_MODELS,
    SILVER_PARTITIONING,
    StoredModels,
)
from loanmill.models.deliveries import CORE_FIELDS, fields_through
from loanmill.models.dimensions import DIMENSIONS
from loanmill.models.fact import FACT_COLUMNS, NATURAL_KEYS, fct_loans
from loanmill.models.silver import clean_loans, passed, silver_loans
from loanmill.plans.audit import AuditStep
from loanmill.plans.progress import Backlog, reset_progress
from loanmill.plans.summaries import plan_summary_writes, drop_summaries
from loanmill.plans.warehouse import Warehouse
from loanmill.quality.checks import get_checks, enforce_checks
from loanmill.session import (
    WIDE_ROW_SETTINGS,
    default_settings,
    run_concurrently,
    stage_as_parquet,
)
from loanmill.sources.releases import Draft, Release

log = logging.getLogger(__name__)

# Silver columns required to build Gold.
GOLD_INPUT_COLUMNS = {
    *FACT_COLUMNS,
    *NATURAL_KEYS.values(),
    *(column for dimension in DIMENSIONS.values() for column in dimension.columns),
}

_FACT_FIELDS = fields_through("pub_rec_bankruptcies")


def build(
    warehouse: Warehouse,
    run_time: datetime,
    select: Collection[str] = ALL_MODELS,
    started_at: datetime | None = None,
) -> StoredModels:
    """Rebuild the selected models and return the published models.

    Published models must always cover the same loans. Gold selected without Silver is therefore
    built from the stored Silver, and a build that reads Bronze also rebuilds all stored Gold.

    If a data test fails, ``DataTestError`` is raised and readers still see the previous build.
    ``started_at`` sets the start time of the audit entries and defaults to ``run_time``.
    """
    step = AuditStep(warehouse, started_at or run_time)
    models = StoredModels(write_draft_models(warehouse, run_time, select))
    return StoredModels(
        publish_models(step, models.release, enforce_checks(models, models.rebuilt()))
    )


def write_draft_models(
    warehouse: Warehouse, run_time: datetime, select: Collection[str]
) -> Draft:
    """Write a build's models to a draft release. Bronze is cleaned at most once."""
    if unknown := set(select) - set(ALL_MODELS):
        raise ValueError(f"Unknown models: {', '.join(sorted(unknown))}")
    draft, writes = warehouse.model_store.draft(), []
    builds_silver = not set(select).isdisjoint(SILVER_MODELS)
    if builds_silver or "silver_loans" not in draft.tables:
        select = {*select, *StoredModels(draft).available()}
        drop_summaries(draft)

    with default_settings(warehouse.spark, WIDE_ROW_SETTINGS):
        if builds_silver:
            reset_progress(draft)
            full_backlog = Backlog(warehouse, draft)
            silver_df = silver_loans(full_backlog.rows, run_time)
            draft.replace("silver_loans", silver_df, SILVER_PARTITIONING)
            writes.append(full_backlog.record)
        if "silver_loans" in draft.tables:
            loans_df = passed(draft.table("silver_loans"))
        else:
            loans_df = _valid_loans_from_bronze(
                warehouse.bronze(), run_time.date(), select
            )

        writes += plan_summary_writes(draft, loans_df, run_time.date(), select)
        if "fct_loans" in select:
            # Sorting each file by date enables Parquet page skipping on date filters without a shuffle.
            fact_df = fct_loans(loans_df, run_time).sortWithinPartitions("date_key")
            writes.append(lambda: draft.replace("fct_loans", fact_df))
        run_concurrently(warehouse.spark, writes)
    return draft


def publish_models(
    step: AuditStep, draft: Draft, row_counts: Mapping[str, int]
) -> Release:
    """Log the current row counts and publish models that have passed their data tests."""
    step.log_models(draft, row_counts)
    release = draft.publish(
        row_counts={**draft.bookmarks.get("row_counts", {}), **row_counts},
        tests_passed={name: len(get_checks([name])) for name in row_counts},
    )
    log.info("Published release %d of the models: %s", release.number, row_counts)
    return release


def _valid_loans_from_bronze(
    bronze_df: DataFrame, as_of: date, gold_models: Collection[str]
) -> DataFrame:
    """Derive valid loans directly from Bronze when Silver is not materialised."""
    loans_df = clean_loans(
        bronze_df, as_of, _FACT_FIELDS if "fct_loans" in gold_models else CORE_FIELDS
    )
    consumers = {"dimensions" if name in DIMENSIONS else name for name in gold_models}
    if len(consumers) == 1:
        return loans_df
    return stage_as_parquet(
        loans_df.selectExpr(
            *(column for column in loans_df.columns if column in GOLD_INPUT_COLUMNS)
        )
    )
