"""Load and build metrics, derived from Bronze lineage columns and the audit log."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from loanmill.functions.expressions import literal, to_named_columns
from loanmill.operators.frames import union_all
from loanmill.operators.running import with_running_aggregate
from loanmill.session import checkpoint_df
from loanmill.sources.schemas import LOAN_FIELDS


def load_history(
    audit_log: DataFrame,
    end: datetime | None = None,
    period: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return the Bronze loads started between ``end - period`` and ``end``, inclusive.

    ``end`` defaults to the start time of the latest load.
    """
    loads = audit_log.filter("layer = 'BRONZE' AND table_name = 'LOANS_RAW'")
    end_time = (
        loads.agg(F.max("started_at")).scalar() if end is None else expr(literal(end))
    )
    return loads.filter(
        col("started_at").between(end_time - lit(period), end_time)
    ).selectExpr(
        "audit_id",
        "source_file AS file_name",
        "rows_loaded AS row_count",
        "rows_loaded + rows_rejected AS row_parsed",
        "status",
        "started_at AS last_load_time",
    )


def file_growth(bronze_before: DataFrame, bronze_after: DataFrame) -> DataFrame:
    """Return each file's row count before and after loading, and its final distinct loan count."""
    previous_counts = bronze_before.groupBy("_source_file").agg(
        *to_named_columns(rows_before="count(*)")
    )
    return (
        bronze_after.groupBy("_source_file")
        .agg(*to_named_columns(rows_after="count(*)", loan_ids="count(DISTINCT id)"))
        .join(previous_counts, "_source_file", "left")
        .fillna(0)
        .selectExpr(
            "_source_file",
            "rows_before",
            "rows_after - rows_before AS rows_added",
            "rows_after",
            "loan_ids",
        )
    )


def file_statistics(bronze: DataFrame) -> DataFrame:
    """Count the rows, distinct loans, non-null fields and characters per source file."""
    row_stats = bronze.selectExpr(
        "_source_file",
        "id",
        f"size(array_compact(array({', '.join(LOAN_FIELDS)}))) AS filled_fields",
        f"length(concat_ws('', {', '.join(LOAN_FIELDS)})) AS characters",
    )
    metrics = to_named_columns(
        row_count="count(*)",
        loan_ids="count(DISTINCT id)",
        filled_fields="sum(filled_fields)",
        characters="sum(characters)",
    )
    return row_stats.groupBy("_source_file").agg(*metrics)


def load_delta(bronze: DataFrame) -> DataFrame:
    """Return Bronze row counts before and after each load, with new and redelivered loan counts."""
    file_counts = bronze.groupBy("_loaded_at", "_source_file").agg(
        *to_named_columns(files="1", rows_added="count(*)")
    )
    deliveries = bronze.filter("id IS NOT NULL").select("id", "_loaded_at").distinct()
    first_deliveries = deliveries.groupBy("id").agg(
        *to_named_columns(_loaded_at="min(_loaded_at)", new_loans="1")
    )
    counters = union_all(
        [
            file_counts,
            deliveries.selectExpr("_loaded_at", "1 AS loans"),
            first_deliveries,
        ],
        allow_missing_columns=True,
    )
    sum_exprs = {
        name: f"coalesce(sum({name}), 0)"
        for name in ("files", "rows_added", "loans", "new_loans")
    }
    loads = counters.groupBy("_loaded_at").agg(*to_named_columns(**sum_exprs))
    return with_running_aggregate(
        loads, "rows_after", "sum", "rows_added", "_loaded_at"
    ).selectExpr(
        "_loaded_at",
        "files",
        "rows_after - rows_added AS rows_before",
        "rows_added",
        "rows_after",
        "new_loans",
        "loans - new_loans AS redelivered_loans",
    )


def layer_changes(audit_log: DataFrame) -> DataFrame:
    """Compare each successful build of a Silver or Gold model with its previous successful build.

    The log is range-partitioned evenly, and entries are linked within each partition first. A
    build with both a predecessor and a successor is then final, so at most three entries per model
    and partition need to be linked across partitions.
    """
    entries = audit_log.filter(
        "layer IN ('SILVER', 'GOLD') AND status IN ('SUCCESS', 'FAILED')"
    ).selectExpr(
        "audit_id",
        "layer",
        "table_name",
        "started_at",
        "rows_loaded",
        "status = 'SUCCESS' AS is_success",
        "if(status = 'FAILED', 1L, 0L) AS failures",
        "if(false, struct(rows_loaded), NULL) AS previous",
        "false AS has_next",
    )
    partitioned = entries.repartitionByRange(
        "layer", "table_name", "started_at", "audit_id"
    )
    partitioned = checkpoint_df(
        partitioned.selectExpr("*", "spark_partition_id() AS range_no")
    )
    locally_linked = _link_previous_builds(partitioned, lane="range_no")
    is_final = "previous IS NOT NULL AND has_next"
    builds = _link_previous_builds(
        locally_linked, lane=f"if({is_final}, audit_id, NULL)"
    )
    return builds.filter("is_success").selectExpr(
        "audit_id",
        "layer",
        "table_name",
        "started_at",
        "rows_loaded",
        "previous.rows_loaded AS previous_rows",
        "rows_loaded - previous.rows_loaded AS row_change",
        "failures AS failures_since",
        "NOT has_next AS is_latest",
    )


def _link_previous_builds(entries: DataFrame, lane: str) -> DataFrame:
    """Link each successful build to the previous one and count the failures in between.

    Windows are partitioned by model and the SQL expression ``lane``. Failures after a partition's
    last success are collapsed into one entry that holds their count.
    """
    partition_spec = "PARTITION BY layer, table_name, lane"
    ordered_window = f"{partition_spec} ORDER BY started_at, audit_id"
    preceding_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    numbered = entries.selectExpr("*", f"{lane} AS lane").selectExpr(
        "*",
        f"sum(failures) OVER ({ordered_window} ROWS UNBOUNDED PRECEDING) AS failures_so_far",
        f"row_number() OVER ({ordered_window}) AS position",
    )

    def previous_success_expr(value_expr: str) -> str:
        return (
            f"last(if(is_success, {value_expr}, NULL), true) OVER ({preceding_window})"
        )

    linked = numbered.selectExpr(
        "* EXCEPT (failures, previous, has_next)",
        f"failures_so_far - coalesce({previous_success_expr('failures_so_far')}, 0) AS failures",
        f"coalesce(previous, {previous_success_expr('struct(rows_loaded)')}) AS previous",
        f"has_next OR position < max(if(is_success, position, 0)) OVER ({partition_spec}) AS has_next",
        f"position = max(position) OVER ({partition_spec}) AS is_last",
    )
    return linked.filter("is_success OR is_last").selectExpr(*entries.columns)
