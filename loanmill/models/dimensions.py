"""The eight dimensions of the star schema.

A single pass over the valid loans finds the members of all dimensions; each dimension is then a
projection of that small result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from loanmill.functions.expressions import to_select_exprs, to_named_columns
from loanmill.models import attributes
from loanmill.models.fact import with_fact_columns


@dataclass(frozen=True)
class Dimension:
    """A dimension definition. ``columns`` lists its source loan columns, key first.

    ``is_bounded`` is true if validation limits the dimension's cardinality regardless of portfolio
    size. The keys of unbounded dimensions contain unvalidated text.
    """

    columns: tuple[str, ...]
    is_bounded: bool

    @property
    def key(self) -> str:
        return self.columns[0]


def _dimension(columns: str, is_bounded: bool) -> Dimension:
    return Dimension(tuple(columns.split()), is_bounded)


DIMENSIONS = {
    "dim_date": _dimension("date_key", is_bounded=True),
    "dim_borrower": _dimension(
        "borrower_key home_ownership verification_status emp_length emp_length_bucket income_band",
        is_bounded=False,
    ),
    "dim_geography": _dimension("state_code us_region", is_bounded=True),
    "dim_purpose": _dimension("purpose_name purpose_category", is_bounded=False),
    "dim_loan_status": _dimension("status_name", is_bounded=True),
    "dim_credit_profile": _dimension(
        "credit_profile_key grade sub_grade risk_segment", is_bounded=True
    ),
    "dim_loan_terms": _dimension(
        "loan_terms_key term_months int_rate_band application_type", is_bounded=False
    ),
    "dim_vintage": _dimension("vintage_date_key vintage_year", is_bounded=True),
}

# Each borrower member takes its values from its highest-income loan, with null income ranked
# highest; ties go to the smallest emp_length, then loan_id. The id only matters when a '|' in the
# text can cause a key collision between profiles, so only those loans include it as a tie-breaker.
_BORROWER = DIMENSIONS["dim_borrower"]
_MAY_COLLIDE = "contains(concat(home_ownership, verification_status), '|')"
_TIE_BREAK = f"if({_MAY_COLLIDE}, loan_id, NULL) AS _tie_break"
_MAX_INCOME = f"max(coalesce(annual_inc, {2**63 - 1}L))"
_REPRESENTATIVE = (
    "min(struct(-_top_income, emp_length, _tie_break,"
    f" struct({', '.join(_BORROWER.columns)}) AS member))"
)


def attribute_expressions(as_of: date | None) -> dict[str, dict[str, str]]:
    """Return the SQL expressions for each dimension's descriptive attributes."""
    return {
        "dim_date": attributes.date_attributes(as_of),
        "dim_borrower": attributes.borrower_attributes(),
        "dim_geography": attributes.geography_attributes(),
        "dim_purpose": attributes.purpose_attributes(),
        "dim_loan_status": attributes.status_attributes(),
        "dim_credit_profile": attributes.credit_profile_attributes(),
        "dim_loan_terms": attributes.loan_terms_attributes(),
        "dim_vintage": attributes.vintage_attributes(as_of),
    }


def with_dimension_attributes(
    df: DataFrame, *attribute_names: str, as_of: date | None = None
) -> DataFrame:
    """Add dimension attributes without a join, deriving them from the source columns in ``df``.

    ``as_of`` is required only for age-dependent attributes.
    """
    attribute_exprs = {
        name: expression
        for expressions in attribute_expressions(as_of).values()
        for name, expression in expressions.items()
    }
    return df.selectExpr(
        "*", *to_select_exprs({name: attribute_exprs[name] for name in attribute_names})
    )


def dimension_members(
    loans: DataFrame, dimension_names: Iterable[str] = DIMENSIONS
) -> DataFrame:
    """Return the members of the given dimensions, each with a ``loans`` count.

    Each row belongs to one dimension; the columns of the other dimensions are null.
    """
    grouping_sets = [
        [*DIMENSIONS[name].columns, *(["_tie_break"] if name == "dim_borrower" else [])]
        for name in dimension_names
    ]
    df = with_fact_columns(loans).selectExpr("*", _TIE_BREAK)
    columns = [column for grouping_set in grouping_sets for column in grouping_set]
    return df.groupingSets(grouping_sets, *columns).agg(
        *to_named_columns(loans="count(*)", _top_income=_MAX_INCOME)
    )


def build_dimension(members: DataFrame, name: str, as_of: date) -> DataFrame:
    """Build a dimension with one row per non-null key from ``dimension_members`` output."""
    dimension = DIMENSIONS[name]
    df = members.filter(f"{dimension.key} IS NOT NULL")
    if name == "dim_borrower":
        df = (
            df.groupBy(dimension.key)
            .agg(*to_named_columns(top=_REPRESENTATIVE))
            .select("top.member.*")
        )
    elif name == "dim_credit_profile":
        profiles = df.groupBy(dimension.key, "grade", "risk_segment")
        df = profiles.agg(*to_named_columns(sub_grade="min(sub_grade)"))
    return df.selectExpr(
        *dimension.columns, *to_select_exprs(attribute_expressions(as_of)[name])
    )


def aggregate_by_borrower(
    loans: DataFrame, keys: Sequence[str] = (), /, **aggregates: str
) -> DataFrame:
    """Compute partial ``aggregates`` by ``keys``, with the borrower dimension's columns attached.

    Equivalent to building the borrower dimension and joining it, but scans the loans only once:
    they are pre-aggregated per profile, and each key's representative is chosen from those rows.
    """
    profiles = (
        loans.filter("borrower_key IS NOT NULL")
        .selectExpr("*", _TIE_BREAK)
        .groupBy(*_BORROWER.columns, "_tie_break", *keys)
        .agg(*to_named_columns(_top_income=_MAX_INCOME, **aggregates))
    )
    with_representative = profiles.selectExpr(
        *keys, *aggregates, f"{_REPRESENTATIVE} OVER (PARTITION BY borrower_key) AS top"
    )
    return with_representative.selectExpr("top.member.*", *keys, *aggregates)
