"""Dashboard report queries over a data folder, filtered by any slicer selection.

Each individual report is computed in a single pass over Bronze, with no writes or joins.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from loanmill.models.catalog import STAR_MODELS
from loanmill.models.dimensions import aggregate_by_borrower, dimension_members
from loanmill.models.marts import slicer_totals
from loanmill.models.star import (
    HAS_STAR_KEYS,
    STAR_COLUMNS,
    STAR_DIMENSIONS,
    with_loan_totals,
    build_flat_star,
    sum_expressions,
    with_star_columns,
)
from loanmill.plans.data_folder import (
    build_scratch_models,
    draft_scratch_models,
    read_valid_loans,
)
from loanmill.reports import mart_views, panels
from loanmill.reports import slicers as slicing
from loanmill.reports.dashboard import dashboard, panel_summary, publish_panels
from loanmill.reports.slicers import NO_FILTERS, Slicers
from loanmill.session import create_scratch_folder
from loanmill.sources.releases import ReleaseStore
from loanmill.sources.tables import read_table

# Preset selections: the core refinancing business, and the two largest regions.
CORE_REFINANCING = Slicers(
    end_date=date(2019, 6, 1),
    grades=("B", "C", "D"),
    risk_segments=("Prime", "Near-Prime"),
    regions=("South", "West"),
    vintage_years=range(2014, 2020),
    purposes=("Debt_consolidation", "Credit_card"),
    statuses=("Current", "Fully Paid", "Charged Off"),
    terms=(36,),
    rate_bands=("Medium (10-20%)",),
)
SOUTH_AND_WEST = Slicers(end_date=date(2019, 12, 31), regions=("South", "West"))


def _read_star(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    return slicers.apply(build_flat_star(read_valid_loans(spark, data_dir)))


def _read_totals(spark: SparkSession, data_dir: str, slicers: Slicers) -> DataFrame:
    return with_loan_totals(_read_star(spark, data_dir, slicers))


def sliced_loans(
    spark: SparkSession, data_dir: str, slicers: Slicers = CORE_REFINANCING
) -> DataFrame:
    """Return the star schema rows that match the slicer selection."""
    return _read_star(spark, data_dir, slicers).selectExpr(*STAR_COLUMNS)


def slicer_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date range and the available options for each slicer."""
    return slicing.slicer_options(
        dimension_members(read_valid_loans(spark, data_dir), STAR_DIMENSIONS)
    )


def kpis_per_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten portfolio KPIs for each saved filter."""
    filters = read_table(spark, data_dir, "dashboard_filters")
    return slicing.kpis_per_filter(slicer_totals(_read_star(spark, data_dir)), filters)


def dashboard_from_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the slicer mart and compute each saved filter's main views from it alone."""
    mart = build_scratch_models(spark, data_dir, "mart_slicer_totals")[
        "mart_slicer_totals"
    ]
    return mart_views.compute_breakdowns_per_filter(
        mart, read_table(spark, data_dir, "dashboard_filters")
    )


def dashboard_refresh(
    spark: SparkSession, data_dir: str, slicers: Slicers = SOUTH_AND_WEST
) -> DataFrame:
    """Build the Gold star schema, publish all eleven panels and return a summary row for each."""
    dashboard_panels = dashboard(
        draft_scratch_models(spark, data_dir, *STAR_MODELS), slicers
    )
    store = ReleaseStore(spark, create_scratch_folder(spark, "dashboard"))
    return panel_summary(publish_panels(dashboard_panels, store))


def portfolio_kpis(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Compute the ten portfolio KPIs."""
    return panels.portfolio_kpis(_read_totals(spark, data_dir, slicers))


def lifecycle_waterfall(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Break down the funded amount into paid, outstanding and lost amounts."""
    return panels.lifecycle_waterfall(_read_totals(spark, data_dir, slicers))


def volume_by_year(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Compute funded volume and default rate per issue year."""
    return panels.volume_by_year(_read_totals(spark, data_dir, slicers))


def volume_by_quarter(
    spark: SparkSession,
    data_dir: str,
    slicers: Slicers = NO_FILTERS,
    year: int | None = None,
) -> DataFrame:
    """Compute funded volume and default rate per issue quarter, optionally for a single year."""
    return panels.volume_by_quarter(_read_totals(spark, data_dir, slicers), year)


def status_analysis(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Compute volume, pricing, exposure and loss per loan status."""
    return panels.status_analysis(_read_totals(spark, data_dir, slicers))


def risk_segment_cards(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Compute default rate, score, pricing and loss per risk segment."""
    return panels.risk_segment_cards(_read_totals(spark, data_dir, slicers))


def fico_bands(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Compute loan count and default rate per 20-point FICO band."""
    return panels.fico_bands(_read_totals(spark, data_dir, slicers))


def geographic_risk(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Rank states with at least 100 loans by default rate."""
    return panels.geographic_risk(_read_totals(spark, data_dir, slicers))


def vintage_era_cards(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Return the five vintage eras with the highest default rates."""
    return panels.vintage_era_cards(_read_totals(spark, data_dir, slicers))


def vintage_curve(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Compute funded volume, default rate and pricing per vintage year."""
    return panels.vintage_curve(_read_totals(spark, data_dir, slicers))


def borrower_risk_profile(
    spark: SparkSession, data_dir: str, slicers: Slicers = NO_FILTERS
) -> DataFrame:
    """Rank (purpose, home ownership) pairs with at least 100 loans by default rate."""
    # Null out the purpose of unselected loans instead of filtering them out. The panel skips them,
    # but they still count when resolving the representative profile for each borrower key.
    is_selected = expr(HAS_STAR_KEYS) & slicers.condition()
    loans = with_star_columns(read_valid_loans(spark, data_dir))
    loans = loans.withColumn("purpose_name", when(is_selected, col("purpose_name")))
    return panels.borrower_risk_profile(
        aggregate_by_borrower(
            with_loan_totals(loans), ["purpose_name"], **sum_expressions()
        )
    )
