"""All panels for one selection, from a single pass over the Gold star."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame

from loanmill.functions.expressions import literal, to_named_columns
from loanmill.models.star import (
    with_loan_totals,
    join_dimension,
    star_join,
    sum_expressions,
)
from loanmill.operators.frames import create_literal_df, union_all
from loanmill.reports import panels
from loanmill.reports.slicers import NO_FILTERS, Slicers
from loanmill.session import checkpoint_df, run_concurrently
from loanmill.sources.releases import Release, ReleaseStore

_FREE_TEXT_GRAIN = ("purpose_name", "home_ownership")

# The grains that are added up, each with the panels that roll up from it. A grain's first column
# is never null in the star, so it tells which grain a row of totals belongs to.
_PANELS_BY_GRAIN = {
    (
        "calendar_year",
        "calendar_quarter",
        "year_quarter_label",
        "vintage_year",
        "vintage_era",
    ): (
        panels.portfolio_kpis,
        panels.lifecycle_waterfall,
        panels.volume_by_year,
        panels.volume_by_quarter,
        panels.vintage_era_cards,
        panels.vintage_curve,
    ),
    ("status_name", "performance_category"): (panels.status_analysis,),
    ("risk_segment", "fico_band"): (panels.risk_segment_cards, panels.fico_bands),
    ("state_code", "us_region"): (panels.geographic_risk,),
    _FREE_TEXT_GRAIN: (panels.borrower_risk_profile,),
}

# The figures that panels have in common, each with its type and the columns that may hold it.
_COMMON_METRICS = {
    "key_1": (
        "string",
        "stage_no year_quarter_label calendar_year status_name risk_segment fico_band state_code"
        " vintage_era vintage_year purpose_name",
    ),
    "key_2": ("string", "home_ownership"),
    "loans": ("bigint", "loans loan_count total_loans"),
    "amount": ("double", "total_funded funded funded_m amount_m"),
    "default_rate": ("double", "default_rate"),
    "avg_fico": ("bigint", "avg_fico"),
}


def dashboard(
    gold: Mapping[str, DataFrame], slicers: Slicers = NO_FILTERS
) -> dict[str, DataFrame]:
    """Every panel by name.

    The fact is read once, here, into a few hundred rows of totals; using a panel only reads those.
    """
    star = join_dimension(slicers.apply(star_join(gold)), gold, "dim_borrower", "left")
    grains = [list(grain) for grain in _PANELS_BY_GRAIN]
    columns = [column for grain in grains for column in grain]
    totals = (
        with_loan_totals(star)
        .groupingSets(grains, *columns)
        .agg(*to_named_columns(**sum_expressions()))
    )
    totals = checkpoint_df(totals)

    def totals_at(grain: tuple[str, ...]) -> DataFrame:
        rows = totals.filter(f"{grain[0]} IS NOT NULL")
        # Validation limits the other grains; in one partition, their panels need no shuffle.
        return rows if grain == _FREE_TEXT_GRAIN else rows.coalesce(1)

    return {
        panel.__name__: panel(totals_at(grain))
        for grain, grain_panels in _PANELS_BY_GRAIN.items()
        for panel in grain_panels
    }


def publish_panels(
    panels_by_name: Mapping[str, DataFrame], store: ReleaseStore
) -> Release:
    """Store all panels as one release, so that a front end reads small tables that fit together."""
    draft = store.draft()
    writes = [
        partial(draft.replace, name, panel) for name, panel in panels_by_name.items()
    ]
    run_concurrently(store.spark, writes)
    return draft.publish()


def panel_summary(published: Release) -> DataFrame:
    """One row per published panel: its rows, the loans it covers and its highest default rate."""
    panel_rows, if_empty = [], []
    for name, table in published.tables.items():
        loans, rate = (
            _column_for(figure, table.columns) for figure in ("loans", "default_rate")
        )
        counted = to_named_columns(
            panel=literal(name),
            row_count="1",
            loans=loans or "NULL",
            rate=rate or "NULL",
        )
        panel_rows.append(published.table(name).select(*counted))
        if_empty.append((name, 0, 0 if loans else None, None))

    types = {"panel": "string", "row_count": "int", "loans": "bigint", "rate": "double"}
    rows = union_all(
        [create_literal_df(published.store.spark, types, if_empty), *panel_rows]
    )
    figures = to_named_columns(
        row_count="sum(row_count)", loans="sum(loans)", max_default_rate="max(rate)"
    )
    return rows.groupBy("panel").agg(*figures)


def panel_metrics(published: Release) -> DataFrame:
    """The rows of all published panels in one table: up to two keys, and the common figures."""

    def figures(panel: str, columns: Collection[str]) -> DataFrame:
        values = {
            figure: f"CAST({_column_for(figure, columns) or 'NULL'} AS {type_})"
            for figure, (type_, _) in _COMMON_METRICS.items()
        }
        return published.table(panel).select(
            *to_named_columns(panel=literal(panel), **values)
        )

    rows = union_all(
        figures(name, table.columns) for name, table in published.tables.items()
    )
    return rows.fillna("")


def _column_for(figure: str, columns: Collection[str]) -> str | None:
    return next(
        (name for name in _COMMON_METRICS[figure][1].split() if name in columns), None
    )
