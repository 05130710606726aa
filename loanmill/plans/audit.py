"""Append-only audit log entries, published atomically with the data they describe."""

from __future__ import annotations

import time
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from loanmill.functions.expressions import to_select_exprs, literal
from loanmill.models.catalog import get_layer, get_audit_name
from loanmill.operators.frames import create_literal_df
from loanmill.plans.warehouse import Warehouse
from loanmill.sources.releases import Draft
from loanmill.sources.schemas import AUDIT_LOG

# Size of the ID range reserved per release, so writers need not coordinate or read the log.
MAX_ENTRIES_PER_RELEASE = 100_000

# Identifies an audited table as (layer, table name).
Table = tuple[str, str]
BRONZE = ("BRONZE", "LOANS_RAW")
DASHBOARD_TABLE = ("GOLD", "DASHBOARD")

_ENTRY_SCHEMA = {
    name: AUDIT_LOG[name]
    for name in (
        "layer",
        "table_name",
        "source_file",
        "rows_loaded",
        "rows_rejected",
        "status",
    )
}


class AuditStep:
    """Audit logger for a step starting at ``started_at``. Duration is measured from construction."""

    def __init__(self, warehouse: Warehouse, started_at: datetime):
        self._warehouse = warehouse
        self._started_at = started_at
        self._began = time.monotonic()

    def log_files(self, draft: Draft, file_counts_df: DataFrame) -> None:
        """Log one entry per file, with status 'PARTIAL' if any of its lines were rejected."""
        entries_df = file_counts_df.selectExpr(
            *map(literal, BRONZE),
            "file_name",
            "rows_loaded",
            "rows_rejected",
            "if(rows_rejected = 0, 'SUCCESS', 'PARTIAL')",
        )
        self._log(draft, entries_df.toDF(*_ENTRY_SCHEMA))

    def log_models(self, draft: Draft, row_counts: Mapping[str, int]) -> None:
        """Log one entry per model. The staging entry includes the quarantined loan count."""
        rejected_counts = {"stg_loans": row_counts.get("stg_loans_rejected", 0)}
        entries = [
            (
                *get_audit_table(name),
                None,
                row_count,
                rejected_counts.get(name, 0),
                "SUCCESS",
            )
            for name, row_count in row_counts.items()
        ]
        self._log(
            draft, create_literal_df(self._warehouse.spark, _ENTRY_SCHEMA, entries)
        )

    def log_failure(self, tables: Iterable[Table]) -> None:
        """Publish a 'FAILED' entry for each of ``tables``."""
        entries = [(*table, None, None, None, "FAILED") for table in tables]
        draft = self._warehouse.failure_store.draft()
        self._log(
            draft, create_literal_df(self._warehouse.spark, _ENTRY_SCHEMA, entries)
        )
        draft.publish()

    def _log(self, draft: Draft, entries_df: DataFrame) -> None:
        duration_seconds = round(time.monotonic() - self._began, 3)
        columns = {
            "audit_id": f"{self._id_block(draft)}L + 1 + monotonically_increasing_id()",
            **{name: name for name in _ENTRY_SCHEMA},
            "started_at": literal(self._started_at),
            "completed_at": literal(
                self._started_at + timedelta(seconds=duration_seconds)
            ),
            "duration_seconds": literal(duration_seconds),
        }
        draft.append(
            "audit_log", entries_df.coalesce(1).selectExpr(*to_select_exprs(columns))
        )

    def _id_block(self, draft: Draft) -> int:
        """Return the offset of this release's ID range, which starts above all inherited audit IDs."""
        if "last_inherited_audit_id" not in draft.bookmarks:
            inherited_df = self._warehouse.inherited("audit_log")
            last_entry = (
                inherited_df.select("audit_id")
                .orderBy("audit_id", ascending=False)
                .first()
            )
            draft.bookmarks["last_inherited_audit_id"] = (
                last_entry.audit_id if last_entry else 0
            )
        stores = self._warehouse.stores
        block_index = (draft.number - 1) * len(stores) + stores.index(draft.store)
        return (
            draft.bookmarks["last_inherited_audit_id"]
            + block_index * MAX_ENTRIES_PER_RELEASE
        )


def get_audit_table(model: str) -> Table:
    return get_layer(model), get_audit_name(model)
