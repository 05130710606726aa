"""Build dimensions and marts from all loans, or update them incrementally from changed loans.

Incremental updates rely on state tables stored alongside them: loan counts per dimension member
and totals per vintage. The slicer mart serves as its own state table.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from loanmill.functions.expressions import to_named_columns
from loanmill.models import marts
from loanmill.models.catalog import MARTS
from loanmill.models.dimensions import DIMENSIONS, dimension_members, build_dimension
from loanmill.models.fact import with_fact_columns
from loanmill.models.star import build_flat_star
from loanmill.operators.frames import union_all
from loanmill.operators.lookup import skew_aware_join
from loanmill.session import checkpoint_df, run_concurrently, stage_as_parquet
from loanmill.sources.releases import Draft

SUMMARIES = (*DIMENSIONS, *MARTS)

_MEMBERS = "member_tallies"
_VINTAGES = "vintage_tallies"
_STATE_TABLES = {_MEMBERS: DIMENSIONS, _VINTAGES: ["mart_vintage_performance"]}


@dataclass(frozen=True)
class ChangeSet:
    """The valid loans that a merge adds and the stored valid loans that it supersedes."""

    added: DataFrame
    removed: DataFrame


def drop_summaries(draft: Draft, keep: Collection[str] = ()) -> None:
    """Drop summaries not in ``keep`` and unused state tables from the draft, as they would go stale."""
    draft.withdraw(name for name in SUMMARIES if name not in keep)
    draft.withdraw(
        name
        for name, dependents in _STATE_TABLES.items()
        if set(dependents).isdisjoint(keep)
    )


def plan_summary_writes(
    draft: Draft,
    loans: DataFrame,
    as_of: date,
    select: Collection[str],
    changes: ChangeSet | None = None,
) -> list[Callable[[], object]]:
    """Return independent callables that write the selected summaries of all valid ``loans``.

    If the ``changes`` that produced those loans are given, existing summaries are updated
    incrementally instead of being recomputed from ``loans``.
    """
    dimensions = [name for name in DIMENSIONS if name in select]

    def refresh_state_table(
        name: str, aggregate: Callable, update: Callable
    ) -> DataFrame:
        if changes is None or name not in draft.tables:
            return draft.replace(name, aggregate(loans))
        stored = draft.table(name)
        return draft.replace(
            name, update(stored, aggregate(changes.added), aggregate(changes.removed))
        )

    def write_dimension(name: str, members_df: DataFrame) -> None:
        draft.replace(name, build_dimension(members_df, name, as_of))

    def write_dimensions() -> None:
        if len(dimensions) == 1 and "silver_loans" not in draft.tables:
            members_df = dimension_members(loans, dimensions)
        else:
            members_df = refresh_state_table(
                _MEMBERS, dimension_members, partial(_update_members, loans)
            )
        writes = [partial(write_dimension, name, members_df) for name in dimensions]
        run_concurrently(draft.store.spark, writes)

    def write_vintages() -> None:
        totals_df = refresh_state_table(
            _VINTAGES,
            lambda df: marts.vintage_totals(with_fact_columns(df)),
            partial(_update_totals, marts.VINTAGE_TOTALS),
        )
        draft.replace("mart_vintage_performance", marts.vintage_performance(totals_df))

    def write_slicer_totals() -> None:
        refresh_state_table(
            "mart_slicer_totals",
            lambda df: marts.slicer_totals(build_flat_star(df)),
            partial(_update_totals, marts.KPI_TOTALS),
        )

    mart_writes = {
        "mart_vintage_performance": write_vintages,
        "mart_slicer_totals": write_slicer_totals,
    }
    selected_writes = [write for name, write in mart_writes.items() if name in select]
    return [write_dimensions, *selected_writes] if dimensions else selected_writes


def _update_totals(
    measure_columns: Sequence[str],
    stored: DataFrame,
    added: DataFrame,
    removed: DataFrame,
) -> DataFrame:
    """Compute ``stored + added - removed`` per group, dropping groups with no remaining loans."""
    dtypes = dict(stored.dtypes)
    negated_df = removed.withColumns({name: -col(name) for name in measure_columns})
    return (
        union_all([stored, added, negated_df])
        .groupBy(*(name for name in dtypes if name not in measure_columns))
        .agg(*(F.sum(name).cast(dtypes[name]).alias(name) for name in measure_columns))
        .filter("loans > 0")
    )


def _update_members(
    loans: DataFrame, stored: DataFrame, added: DataFrame, removed: DataFrame
) -> DataFrame:
    """Update loan counts like ``_update_totals``, along with each borrower profile's maximum income.

    A maximum cannot be updated by subtraction. If it is removed and no equal or higher income is
    added, only the affected borrower keys are re-aggregated from ``loans``.
    """
    inputs = {"stored": stored, "added": added, "removed": removed}
    max_income_exprs = {
        name: f"max(if(side = '{name}', _top_income, NULL))" for name in inputs
    }
    members_df = checkpoint_df(
        union_all(df.withColumn("side", lit(name)) for name, df in inputs.items())
        .groupBy(
            *(name for name in stored.columns if name not in ("loans", "_top_income"))
        )
        .agg(
            *to_named_columns(
                loans="sum(if(side = 'removed', -loans, loans))", **max_income_exprs
            )
        )
        .filter("loans > 0")
        .withColumn("_top_income", greatest("stored", "added"))
    )
    is_max_removed = "removed >= stored AND coalesce(added < stored, true)"
    stale_keys_df = members_df.filter(
        f"borrower_key IS NOT NULL AND {is_max_removed}"
    ).select("borrower_key")
    members_df = members_df.select(*stored.columns)
    if stale_keys_df.isEmpty():
        return members_df
    stale_keys_df = stage_as_parquet(stale_keys_df.distinct())
    affected_loans_df = skew_aware_join(
        loans, stale_keys_df, ["borrower_key"], "left_semi"
    )
    return (
        members_df.join(stale_keys_df, "borrower_key", "left_anti")
        .unionByName(
            dimension_members(affected_loans_df, ["dim_borrower"]),
            allowMissingColumns=True,
        )
        .select(*stored.columns)
    )
