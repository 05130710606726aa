"""Track which Bronze data has already been merged into Silver."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from loanmill.functions.expressions import literal, to_named_columns, is_in
from loanmill.operators.frames import create_empty_df
from loanmill.plans.warehouse import Warehouse
from loanmill.sources.releases import Draft

# Earliest unmerged load timestamp per Bronze file; null if the file is fully merged.
_MERGED_FILES_TABLE = "merged_files"
_FILE_METADATA_COLUMNS = {
    "path": "_metadata.file_path",
    "size_bytes": "_metadata.file_size",
}
# High-water mark: the last fully merged load release. Its folder and all earlier ones are skipped.
_MERGED_LOADS_BOOKMARK = "merged_loads"


def reset_progress(draft: Draft) -> None:
    """Clear the merge progress so that all of Bronze is reprocessed."""
    draft.withdraw([_MERGED_FILES_TABLE])
    draft.bookmarks.pop(_MERGED_LOADS_BOOKMARK, None)


class Backlog:
    """Bronze ``rows`` not yet merged into a draft, with an optional ``loaded_before`` cutoff.

    Progress is tracked per file rather than by load time, so backfilled files are picked up too.
    Finding the backlog opens no Bronze files, and reading it opens only those with unmerged rows.
    """

    def __init__(
        self, warehouse: Warehouse, draft: Draft, loaded_before: datetime | None = None
    ):
        self._draft = draft
        self._loaded_before = loaded_before
        self._last_load = warehouse.load_store.current().number
        first_load = draft.bookmarks.get(_MERGED_LOADS_BOOKMARK, 0) + 1
        folders = warehouse.bronze_folders(range(first_load, self._last_load + 1))

        # List before reading, so a file that arrives in between is merged twice rather than missed.
        self._files = _list_files(warehouse, folders)
        self._unseen = warehouse.read("loans_raw", folders)
        self.has_files = bool(folders)
        if folders and _MERGED_FILES_TABLE in draft.tables:
            self._skip_merged(draft.table(_MERGED_FILES_TABLE))
        self.rows = self._unseen.filter(self._is_due("_loaded_at"))

    def record(self) -> None:
        """Mark the backlog rows as merged in the draft."""
        files_df = self._files
        if self._loaded_before is None:
            self._draft.bookmarks[_MERGED_LOADS_BOOKMARK] = self._last_load
        elif self.has_files:
            deferred_df = self._unseen.filter(f"NOT {self._is_due('_loaded_at')}")
            files_df = (
                files_df.union(
                    deferred_df.select(
                        *to_named_columns(**_FILE_METADATA_COLUMNS), "_loaded_at"
                    )
                )
                .groupBy(*_FILE_METADATA_COLUMNS)
                .agg(*to_named_columns(next_load="min(next_load)"))
            )
        self._draft.replace(_MERGED_FILES_TABLE, files_df)

    def _skip_merged(self, progress_df: DataFrame) -> None:
        files_df = self._files.select(*_FILE_METADATA_COLUMNS).join(
            progress_df.selectExpr("*", "true AS is_known"),
            list(_FILE_METADATA_COLUMNS),
            "left",
        )
        is_due = f"is_known IS NULL OR {self._is_due('next_load')}"
        agg_exprs = ["collect_list(path)", "collect_list(if(is_known, path, NULL))"]
        due_paths, resumed_paths, resume_at = (
            files_df.filter(is_due)
            .selectExpr(*agg_exprs, "string(min(next_load))")
            .first()
        )
        self._files = files_df.selectExpr(
            *_FILE_METADATA_COLUMNS, f"if({is_due}, NULL, next_load) AS next_load"
        )
        self.has_files = bool(due_paths)
        self._unseen = self._unseen.filter(
            is_in(_FILE_METADATA_COLUMNS["path"], due_paths) if due_paths else "false"
        )
        if resumed_paths:
            is_before_resume = f"_loaded_at < TIMESTAMP_NTZ {literal(resume_at)}"
            self._unseen = self._unseen.filter(
                f"NOT ({is_before_resume} AND {is_in(_FILE_METADATA_COLUMNS['path'], resumed_paths)})"
            )

    def _is_due(self, timestamp_column: str) -> str:
        if self._loaded_before is None:
            return f"{timestamp_column} IS NOT NULL"
        return f"{timestamp_column} < {literal(self._loaded_before)}"


def _list_files(warehouse: Warehouse, folders: list[str]) -> DataFrame:
    """List the files in ``folders`` as progress records marked fully merged (null ``next_load``)."""
    if not folders:
        files_df = create_empty_df(
            warehouse.spark, {"path": "string", "size_bytes": "bigint"}
        )
    else:
        reader = warehouse.spark.read.format("binaryFile").option(
            "recursiveFileLookup", "true"
        )
        files_df = reader.load(folders).select(
            *to_named_columns(**_FILE_METADATA_COLUMNS)
        )
    return files_df.selectExpr("*", "CAST(NULL AS TIMESTAMP_NTZ) AS next_load")
