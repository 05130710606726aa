"""Star schema views: fact rows with the dimension columns that reports group and filter by."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from loanmill.domain import FICO_BAND_WIDTH
from loanmill.functions.arithmetic import floor_to
from loanmill.functions.expressions import to_select_exprs
from loanmill.models.dimensions import DIMENSIONS, with_dimension_attributes
from loanmill.models.fact import with_fact_columns

# Every report reads these seven dimensions; only the borrower report also needs dim_borrower.
STAR_DIMENSIONS = [name for name in DIMENSIONS if name != "dim_borrower"]
HAS_STAR_KEYS = " AND ".join(
    f"{DIMENSIONS[name].key} IS NOT NULL" for name in STAR_DIMENSIONS
)

STAR_COLUMNS = """
    loan_id date_key calendar_year year_quarter_label vintage_year vintage_era grade risk_segment
    state_code us_region purpose_name status_name performance_category term_months int_rate_band
    borrower_key loan_amnt funded_amnt int_rate annual_inc dti fico_avg outstanding_principal
    total_pymnt net_loss_amount is_default
""".split()

FICO_BAND = floor_to("fico_avg", FICO_BAND_WIDTH)

# Additive measures per loan. Validation puts no upper bound on payments, losses or incomes, so
# these are summed as decimals to keep a few extreme outliers from causing an overflow.
LOAN_TOTALS = {
    "loans": "1L",
    "defaults": "is_default",
    "funded": "funded_amnt",
    "requested": "loan_amnt",
    "outstanding": "outstanding_principal",
    "payments": "CAST(total_pymnt AS DECIMAL(18, 0))",
    "net_loss": "CAST(net_loss_amount AS DECIMAL(19, 0))",
    "fico_sum": "fico_avg",
    "dti_sum": "dti",
    "rate_funded_sum": "int_rate * funded_amnt",
    "rate_sum": "int_rate",
    "income_sum": "CAST(annual_inc AS DECIMAL(18, 0))",
    "incomes": "if(annual_inc IS NULL, 0, 1)",
}


def join_dimension(
    df: DataFrame, gold: Mapping[str, DataFrame], name: str, how: str = "inner"
) -> DataFrame:
    """Join a dimension table on its key.

    Only bounded dimensions get a broadcast hint. For the others, Spark compares the table size
    with its broadcast threshold and uses a shuffle join if the table is larger.
    """
    dimension = DIMENSIONS[name]
    dimension_df = broadcast(gold[name]) if dimension.is_bounded else gold[name]
    return df.join(dimension_df, dimension.key, how)


def star_join(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to the seven dimensions. Loans with a null join key are dropped."""
    star = gold["fct_loans"]
    for name in STAR_DIMENSIONS:
        star = join_dimension(star, gold, name)
    return star


def with_star_columns(loans: DataFrame) -> DataFrame:
    """Add the reporting columns to valid loans, deriving them from each loan's own values."""
    return with_dimension_attributes(
        with_fact_columns(loans),
        "calendar_year",
        "calendar_quarter",
        "year_quarter_label",
        "vintage_era",
        "performance_category",
    )


def build_flat_star(loans: DataFrame) -> DataFrame:
    """Build the rows of ``star_join`` from valid loans, without materialised tables or joins."""
    return with_star_columns(loans).filter(HAS_STAR_KEYS)


def with_loan_totals(star: DataFrame) -> DataFrame:
    """Add the FICO band and the additive per-loan measures to each row.

    Reports only sum these measures, so they run unchanged on loan-level and pre-aggregated rows.
    """
    return star.selectExpr(
        "*", f"{FICO_BAND} AS fico_band", *to_select_exprs(LOAN_TOTALS)
    )


def sum_expressions(measures: Iterable[str] = LOAN_TOTALS) -> dict[str, str]:
    """Map each measure name to the SQL expression that sums it."""
    return {name: f"sum({name})" for name in measures}
