"""Origination seasonality and cumulative default curves by cohort."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from loanmill.functions.arithmetic import ratio
from loanmill.functions.dates import month_diff
from loanmill.functions.expressions import to_named_columns
from loanmill.functions.parsing import month_start
from loanmill.models.deliveries import SILVER_FIELDS
from loanmill.models.dimensions import with_dimension_attributes
from loanmill.models.silver import clean_loans


def compute_seasonality(loans_df: DataFrame) -> DataFrame:
    """Compute monthly originations with their annual share and a year-over-year comparison."""
    monthly_df = loans_df.groupBy(*to_named_columns(date_key="issue_date")).agg(
        *to_named_columns(
            loans="count(*)",
            funded="sum(funded_amnt)",
            default_rate=ratio("sum(is_default)", "count(*)"),
        )
    )
    annual_funded = "sum(funded) OVER (PARTITION BY year(date_key))"
    prior_year_funded = (
        "sum(funded) OVER (PARTITION BY month(date_key) ORDER BY year(date_key)"
        " RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"
    )
    return (
        with_dimension_attributes(monthly_df, "season")
        .selectExpr(
            "date_key",
            "season",
            "loans",
            "funded",
            "default_rate",
            f"{ratio('funded', annual_funded)} AS share_of_year",
            f"{prior_year_funded} AS funded_prior_year",
        )
        .selectExpr(
            "*", f"{ratio('funded', 'funded_prior_year')} AS ratio_to_prior_year"
        )
    )


def compute_seasoning_curves(bronze_df: DataFrame, as_of: date) -> DataFrame:
    """Compute each origination quarter's cumulative default rate for every month on book.

    A default is dated to the loan's last payment, or to month 0 if that is unknown or before issue.
    Reads from Bronze because Silver does not store the last payment date.
    """
    loans_df = clean_loans(bronze_df, as_of, [*SILVER_FIELDS, "last_pymnt_d"])
    default_month = f"greatest({month_diff('issue_date', 'last_payment')}, 0)"
    monthly_defaults_df = (
        loans_df.selectExpr(
            "*",
            f"if(is_default = 1, {month_start('last_pymnt_d')}, NULL) AS last_payment",
        )
        .groupBy(
            *to_named_columns(
                vintage_date_key="vintage_quarter", stop_month=default_month
            )
        )
        .agg(*to_named_columns(loans="count(*)", defaults="sum(is_default)"))
    )
    cohorts_df = monthly_defaults_df.groupBy("vintage_date_key").agg(
        *to_named_columns(
            cohort_loans="sum(loans)",
            defaults_by_month="map_from_entries(collect_list(struct(stop_month, defaults)))",
        )
    )
    cumulative_defaults = (
        "sum(new_defaults) OVER (PARTITION BY vintage_date_key ORDER BY month_no)"
    )
    return (
        with_dimension_attributes(cohorts_df, "months_on_book", as_of=as_of)
        .selectExpr("*", "explode(sequence(0, months_on_book)) AS month_no")
        .selectExpr(
            "vintage_date_key",
            "month_no",
            "cohort_loans",
            "coalesce(try_element_at(defaults_by_month, month_no), 0) AS new_defaults",
        )
        .selectExpr("*", f"{cumulative_defaults} AS cumulative_defaults")
        .selectExpr(
            "*",
            f"{ratio('cumulative_defaults', 'cohort_loans')} AS cumulative_default_rate",
        )
    )
