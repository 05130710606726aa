"""Bronze ingestion: load each landing file atomically and exactly once.

The raw text is parsed once and never shuffled. Row counts and problem lines are derived from a few
narrow columns written alongside the Bronze rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from datetime import datetime
from itertools import islice

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from loanmill.functions.expressions import to_named_columns, is_in
from loanmill.models import bronze
from loanmill.operators.frames import create_literal_df
from loanmill.plans.audit import MAX_ENTRIES_PER_RELEASE, AuditStep
from loanmill.plans.warehouse import Warehouse
from loanmill.session import checkpoint_df, run_concurrently
from loanmill.sources.landing import LandingFolder, with_positions
from loanmill.sources.releases import Draft

log = logging.getLogger(__name__)

# Maximum number of files published together. A larger backlog is split into multiple loads.
FILES_PER_LOAD = 10_000

_FILE_SCHEMA = {"file_name": "string", "size_bytes": "bigint"}


def load_new_files(
    landing: LandingFolder,
    warehouse: Warehouse,
    run_time: datetime,
    files_per_load: int = FILES_PER_LOAD,
    started_at: datetime | None = None,
    file_filter: str = "true",
) -> int:
    """Load all CSV files not yet in Bronze and return the number of files read.

    ``file_filter`` is a SQL predicate on ``landing.csv_files()``. Rows are timestamped with
    ``run_time``. ``started_at`` sets the audit start time and defaults to ``run_time``.
    """
    validate_load_size(files_per_load)
    files_read = 0
    for files in _iter_pending_batches(
        landing.csv_files().filter(file_filter), warehouse, files_per_load
    ):
        lines_df = with_positions(landing.lines(files))
        parsed_df = bronze.parse_lines(lines_df, run_time, landing.exact_width)
        _publish_load(
            warehouse, AuditStep(warehouse, started_at or run_time), files, parsed_df
        )
        files_read += len(files)
    log.info("Loaded %d new files from %s", files_read, landing.path)
    return files_read


def load_stream_batch(
    lines_df: DataFrame,
    warehouse: Warehouse,
    run_time: datetime,
    exact_width: bool = False,
    files_per_load: int = FILES_PER_LOAD,
) -> None:
    """Load a streaming micro-batch of lines from complete files, skipping files already loaded."""
    validate_load_size(files_per_load)
    for files in _iter_pending_batches(
        lines_df.select(*_FILE_SCHEMA).distinct(), warehouse, files_per_load
    ):
        new_lines_df = lines_df.filter(
            is_in("file_name", (file.file_name for file in files))
        )
        parsed_df = bronze.parse_lines(
            with_positions(new_lines_df), run_time, exact_width
        )
        _publish_load(warehouse, AuditStep(warehouse, run_time), files, parsed_df)


def validate_load_size(files_per_load: int) -> None:
    """Check that the batch size is positive and fits a release's audit ID range (one ID per file)."""
    if not 0 < files_per_load <= MAX_ENTRIES_PER_RELEASE:
        raise ValueError(
            f"A load takes 1 to {MAX_ENTRIES_PER_RELEASE} files, not {files_per_load}"
        )


def _iter_pending_batches(
    files_df: DataFrame, warehouse: Warehouse, files_per_load: int
) -> Iterator[list[Row]]:
    """Compute the pending files once and yield them in batches of up to ``files_per_load``.

    A file that loaded any rows is never reprocessed, even if its content changes. A file that
    loaded none is retried when its size changes.
    """
    release = warehouse.load_store.current()
    processed_df = (
        release.table("loaded_files") if release.tables else _inherited_files(warehouse)
    )
    processed_df = processed_df.selectExpr(
        "file_name AS known_name", "size_bytes AS known_size", "rows_loaded"
    )
    is_processed = expr(
        "file_name = known_name AND (rows_loaded > 0 OR size_bytes = known_size)"
    )
    pending_files = (
        files_df.join(processed_df, is_processed, "left_anti")
        .orderBy("file_name")
        .toLocalIterator()
    )
    while batch := list(islice(pending_files, files_per_load)):
        yield batch


def _publish_load(
    warehouse: Warehouse, step: AuditStep, files: list[Row], parsed_df: DataFrame
) -> None:
    """Atomically publish a load's rows, problem lines, file list and audit entries."""
    draft = warehouse.load_store.draft()
    line_summary_df = _write_bronze(draft, parsed_df)
    if empty_files := [(file.file_name, 0) for file in files if not file.size_bytes]:
        empty_files_df = create_literal_df(warehouse.spark, _FILE_SCHEMA, empty_files)
        line_summary_df = line_summary_df.unionByName(
            empty_files_df, allowMissingColumns=True
        )
    file_counts_df = bronze.count_rows_by_file(line_summary_df)
    processed_df = file_counts_df.drop("rows_rejected")
    if not draft.tables:
        processed_df = processed_df.unionByName(_inherited_files(warehouse))
    writes = [
        lambda: draft.append(
            "problem_lines", bronze.get_problem_lines(line_summary_df)
        ),
        lambda: draft.upsert("loaded_files", processed_df, "file_name"),
        lambda: step.log_files(draft, file_counts_df),
    ]
    run_concurrently(warehouse.spark, writes)
    draft.publish()
    warehouse.load_store.compact()


def _write_bronze(draft: Draft, parsed_df: DataFrame) -> DataFrame:
    """Append accepted lines to the draft's Bronze table and return a summary of all lines."""
    spark = parsed_df.sparkSession
    staging_folder = f"{draft.folder}/lines"
    parsed_df.write.partitionBy("is_loaded").parquet(staging_folder)
    line_summary_df = checkpoint_df(
        bronze.summarize_lines(
            spark.read.schema(parsed_df.schema).parquet(staging_folder)
        )
    )
    loaded_partition = f"{staging_folder}/is_loaded=true"
    draft.store.files.make_folder(loaded_partition)
    draft.store.files.rename(loaded_partition, f"{draft.folder}/loans_raw")
    return line_summary_df


def _inherited_files(warehouse: Warehouse) -> DataFrame:
    """Return the inherited Bronze table's source files, which the first load records for reuse."""
    by_file = warehouse.inherited("loans_raw").groupBy(
        *to_named_columns(file_name="_source_file")
    )
    return by_file.agg(
        *to_named_columns(size_bytes="bigint(NULL)", rows_loaded="count(*)")
    )
