"""Streaming queries that maintain live metrics in a release store, readable between batches."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from loanmill.functions.arithmetic import ratio
from loanmill.functions.dates import truncate_to_day
from loanmill.functions.expressions import to_named_columns
from loanmill.models.deliveries import (
    CORE_FIELDS,
    LINEAGE_COLUMNS,
    fields_through,
    deduplicate_loans,
    get_dedup_order,
)
from loanmill.models.rules import FLAG_COLUMNS, validate_loans
from loanmill.models.silver import enrich_loans, standardise_loans
from loanmill.models.star import LOAN_TOTALS, sum_expressions
from loanmill.sources.releases import ReleaseStore
from loanmill.streaming.runner import StreamOptions, start
from loanmill.streaming.succession import build_changelog

_GROUP_COLUMNS = ("addr_state", "risk_segment")
_TOTAL_COLUMNS = ("loans", "funded", "outstanding", "defaults")


def start_latest_loans(
    bronze_df: DataFrame, store: ReleaseStore, options: StreamOptions
) -> StreamingQuery:
    """Maintain ``latest_loans``: each loan's raw status and balances, and its delivery count."""
    value_columns = ["loan_status", "out_prncp", "total_pymnt"]
    history_aggs = {"deliveries": "count(*)", "first_loaded_at": "min(_loaded_at)"}
    loans_df = deduplicate_loans(
        bronze_df, fields_through(value_columns[-1]), **history_aggs
    )

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        draft = store.draft()
        draft.upsert("latest_loans", batch_df, "id")
        draft.publish()
        store.compact()

    return start(
        loans_df.selectExpr("id", *value_columns, *LINEAGE_COLUMNS, *history_aggs),
        "update",
        upsert_batch,
        options,
    )


def daily_quality(bronze_df: DataFrame, as_of: date | None) -> DataFrame:
    """Count failed records and rule violations per load date, without deduplicating."""
    validated_df = validate_loans(
        standardise_loans(bronze_df.selectExpr("id", *CORE_FIELDS, *LINEAGE_COLUMNS)),
        as_of,
    )
    violation_count = " + ".join(f"int(NOT {flag})" for flag in FLAG_COLUMNS)
    failed_count = "count_if(loan_id IS NOT NULL AND NOT is_dq_passed)"
    metrics = to_named_columns(
        deliveries="count(*)",
        null_id_rows="count(*) - count(loan_id)",
        failed_rows=failed_count,
        broken_rules=f"sum(if(loan_id IS NULL, 0, {violation_count}))",
        failure_rate=ratio(failed_count, "count(loan_id)"),
    )
    return validated_df.groupBy(
        *to_named_columns(load_day=truncate_to_day("_loaded_at"))
    ).agg(*metrics)


def start_quality_monitor(
    bronze_df: DataFrame,
    store: ReleaseStore,
    options: StreamOptions,
    as_of: date | None = None,
) -> StreamingQuery:
    """Maintain ``daily_quality``. Without ``as_of``, each batch is validated as of its run date."""

    def overwrite_table(batch_df: DataFrame, _: int) -> None:
        draft = store.draft()
        draft.replace("daily_quality", batch_df)
        draft.publish()

    return start(daily_quality(bronze_df, as_of), "complete", overwrite_table, options)


def start_portfolio_totals(
    bronze_df: DataFrame,
    store: ReleaseStore,
    options: StreamOptions,
    as_of: date | None = None,
) -> StreamingQuery:
    """Maintain ``portfolio_totals``: loans, volume and defaults per state and risk segment.

    The state store tracks each loan's contribution. When a loan's record is superseded, the batch
    retracts the old contribution and adds the new one, so only the totals table has to be read.
    Without ``as_of``, each batch is validated as of its run date.
    """
    fields = ["id", *CORE_FIELDS, *LINEAGE_COLUMNS]
    raw_struct = f"struct({', '.join(fields)}) AS raw"
    standardised_df = standardise_loans(
        bronze_df.filter("id IS NOT NULL").selectExpr(*fields, raw_struct)
    )
    value_exprs = {
        **{name: name for name in _GROUP_COLUMNS},
        **{name: LOAN_TOTALS[name] for name in _TOTAL_COLUMNS},
    }
    changelog_df = build_changelog(
        enrich_loans(validate_loans(standardised_df, as_of), as_of),
        "loan_id",
        [f"raw.{name}" for name in get_dedup_order(CORE_FIELDS)],
        {name: f"if(is_dq_passed, {expr}, NULL)" for name, expr in value_exprs.items()},
    )
    deltas_df = changelog_df.selectExpr(
        *_GROUP_COLUMNS, *(f"sign * {name} AS {name}" for name in _TOTAL_COLUMNS)
    )
    return start(deltas_df, "append", partial(_apply_deltas_to_totals, store), options)


def _apply_deltas_to_totals(
    store: ReleaseStore, deltas_df: DataFrame, batch_no: int
) -> None:
    """Add deltas to the totals. Replays reuse their original base release; batch 0 starts empty."""
    draft = store.draft()
    is_replay = draft.bookmarks.get("batch_no") == batch_no
    base_version = draft.bookmarks["built_on"] if is_replay else draft.base.number
    if batch_no:
        deltas_df = deltas_df.unionByName(
            store.release(base_version).table("portfolio_totals")
        )
    totals_df = deltas_df.groupBy(*_GROUP_COLUMNS).agg(
        *to_named_columns(**sum_expressions(_TOTAL_COLUMNS))
    )
    draft.replace("portfolio_totals", totals_df.filter("loans > 0"))
    draft.publish(batch_no=batch_no, built_on=base_version)
