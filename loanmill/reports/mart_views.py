"""The dashboard's main breakdowns, computed from ``mart_slicer_totals`` without loan-level rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanmill.functions.expressions import to_named_columns
from loanmill.models.dimensions import with_dimension_attributes
from loanmill.reports.panels import KPIS
from loanmill.reports.slicers import NO_FILTERS, Slicers, totals_per_filter

# Maps each breakdown to the SQL expression that labels a mart row.
BREAKDOWNS = {
    "portfolio": "'All'",
    "year": "string(vintage_year)",
    "quarter": "year_quarter_label",
    "status": "status_name",
    "segment": "risk_segment",
    "era": "vintage_era",
}


def compute_breakdowns(
    slicer_totals: DataFrame, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Compute one selection's KPIs for every ``breakdown`` and ``label`` with at least one loan."""
    single_selection = slicer_totals.sparkSession.range(1).drop("id")
    return _aggregate_breakdowns(
        slicers.apply(_with_labels(slicer_totals)), single_selection
    )


def compute_breakdowns_per_filter(
    slicer_totals: DataFrame, filters: DataFrame
) -> DataFrame:
    """Return the ``compute_breakdowns`` result for every saved filter, in one pass over the mart."""
    filtered_totals = totals_per_filter(_with_labels(slicer_totals), filters)
    return _aggregate_breakdowns(filtered_totals, filters.select("filter_id"))


def _with_labels(slicer_totals: DataFrame) -> DataFrame:
    with_vintage_year = slicer_totals.selectExpr("*", "year(date_key) AS vintage_year")
    return with_dimension_attributes(
        with_vintage_year, "year_quarter_label", "vintage_era"
    )


def _aggregate_breakdowns(totals: DataFrame, selections: DataFrame) -> DataFrame:
    """Aggregate KPIs per breakdown. Every selection gets a 'portfolio' row, even with no loans."""
    stack_args = ", ".join(f"'{name}', {label}" for name, label in BREAKDOWNS.items())
    placeholder_rows = selections.select(
        *selections.columns,
        *to_named_columns(breakdown="'portfolio'", label=BREAKDOWNS["portfolio"]),
    )
    return (
        totals.selectExpr(
            "*", f"stack({len(BREAKDOWNS)}, {stack_args}) AS (breakdown, label)"
        )
        .unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy(*selections.columns, "breakdown", "label")
        .agg(*to_named_columns(**KPIS))
    )
