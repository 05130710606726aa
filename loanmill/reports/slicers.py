"""Dashboard slicers: filter selections, available options and saved filters."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, year

from loanmill import domain
from loanmill.functions.expressions import array_literal, to_named_columns
from loanmill.models.dimensions import DIMENSIONS
from loanmill.models.star import STAR_DIMENSIONS
from loanmill.operators.frames import create_literal_df, union_all
from loanmill.operators.running import with_row_number
from loanmill.reports.panels import KPIS

# Maps each multi-select slicer to the star schema column it filters.
SLICER_COLUMNS = {
    "grades": "grade",
    "risk_segments": "risk_segment",
    "regions": "us_region",
    "vintage_years": "vintage_year",
    "purposes": "purpose_name",
    "statuses": "status_name",
    "terms": "term_months",
    "rate_bands": "int_rate_band",
}

# Slicers whose values are restricted to a fixed set by validation.
_FIXED_DOMAIN_SLICERS = {
    "grades": domain.GRADES,
    "risk_segments": domain.RISK_SEGMENTS,
    "regions": domain.STATES_BY_REGION,
}


@dataclass(frozen=True)
class Slicers:
    """A slicer selection. A loan must match every non-empty slicer; date bounds are inclusive."""

    end_date: date | None = None
    start_date: date | None = None
    grades: Collection[str] = ()
    risk_segments: Collection[str] = ()
    regions: Collection[str] = ()
    vintage_years: Collection[int] = ()
    purposes: Collection[str] = ()
    statuses: Collection[str] = ()
    terms: Collection[int] = ()
    rate_bands: Collection[str] = ()

    def __post_init__(self):
        for slicer in SLICER_COLUMNS:
            if isinstance(getattr(self, slicer), str):
                raise TypeError(f"{slicer} takes a list of values, not a single string")

    def condition(self) -> Column:
        """Build the predicate for star schema rows. Values are literals, never parsed as SQL."""
        condition = lit(True)
        if self.start_date is not None:
            condition &= col("date_key") >= self.start_date
        if self.end_date is not None:
            condition &= col("date_key") <= self.end_date
        for slicer, column in SLICER_COLUMNS.items():
            if values := getattr(self, slicer):
                condition &= col(column).isin(list(values))
        return condition

    def apply(self, star: DataFrame) -> DataFrame:
        return star.filter(self.condition())


NO_FILTERS = Slicers()


def read_dimension_members(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Union the stored star dimensions into the schema expected by ``slicer_options``."""
    members = (gold[name].select(*DIMENSIONS[name].columns) for name in STAR_DIMENSIONS)
    return union_all(members, allow_missing_columns=True)


def slicer_options(members: DataFrame) -> DataFrame:
    """Return each slicer's numbered options, with the min and max issue date as slicer 'date'.

    ``members`` holds dimension members, with nulls in the columns of other dimensions. Numbers are
    sorted by value and strings by code point. All rate bands are always included.
    """
    string_columns = [
        "grade",
        "risk_segment",
        "us_region",
        "purpose_name",
        "status_name",
    ]
    numeric_exprs = {
        "vintage_year": "vintage_year",
        "term_months": "if(loan_terms_key IS NULL, NULL, term_months)",
    }
    stack_rows = [f"'{column}', {column}, 0L" for column in string_columns]
    stack_rows += [
        f"'{name}', string({expr}), bigint({expr})"
        for name, expr in numeric_exprs.items()
    ]
    stack_rows.append("'date', string(date_key), 0L")
    stack_expr = (
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (slicer, choice, number)"
    )
    choices = members.selectExpr(stack_expr).filter("choice IS NOT NULL").distinct()
    choices = with_row_number(choices, "place", "slicer", "number", "choice")

    row_bounds = choices.groupBy("slicer").agg(
        *to_named_columns(first="min(place)", last="max(place)")
    )
    date_bounds = "array(if(place = first, 1, NULL), if(place = last, 2, NULL))"
    choice_no = f"explode(if(slicer = 'date', {date_bounds}, array(place - first + 1)))"
    numbered_choices = choices.join(row_bounds, "slicer").selectExpr(
        "slicer", f"{choice_no} AS choice_no", "choice"
    )
    rate_bands = create_literal_df(
        members.sparkSession,
        {"slicer": "string", "choice_no": "int", "choice": "string"},
        [
            ("int_rate_band", number, band)
            for number, band in enumerate(domain.RATE_BANDS, 1)
        ],
    )
    return numbered_choices.filter("choice_no IS NOT NULL").unionByName(rate_bands)


def kpis_per_filter(slicer_totals: DataFrame, filters: DataFrame) -> DataFrame:
    """Compute the KPIs for each saved filter in a single pass over the slicer-grain mart."""
    kpis = (
        totals_per_filter(slicer_totals, filters)
        .groupBy("filter_id")
        .agg(*to_named_columns(**KPIS))
    )
    return (
        filters.select("filter_id")
        .join(kpis, "filter_id", "left")
        .fillna({"total_loans": 0})
    )


def totals_per_filter(slicer_totals: DataFrame, filters: DataFrame) -> DataFrame:
    """Join each mart row to every saved filter it matches, adding that filter's ``filter_id``.

    Each filter is exploded over its allowed grades, segments and regions (at most 112 rows), so
    that it can be equi-joined to the mart. A null or empty list applies no restriction; a null
    element matches nothing.
    """
    exploded_filters = filters
    for slicer, values in _FIXED_DOMAIN_SLICERS.items():
        all_values = array_literal(values)
        allowed = f"if(size({slicer}) > 0, array_intersect({all_values}, {slicer}), {all_values})"
        exploded_filters = exploded_filters.selectExpr(
            "*", f"explode({allowed}) AS {SLICER_COLUMNS[slicer]}"
        )

    predicates = ["coalesce(date_key <= end_date, true)"] + [
        f"if(size({slicer}) > 0, array_contains({slicer}, {column}), true)"
        for slicer, column in SLICER_COLUMNS.items()
        if slicer not in _FIXED_DOMAIN_SLICERS
    ]
    return (
        slicer_totals.withColumn("vintage_year", year("date_key"))
        .join(
            exploded_filters,
            [SLICER_COLUMNS[slicer] for slicer in _FIXED_DOMAIN_SLICERS],
        )
        .filter(" AND ".join(predicates))
    )
