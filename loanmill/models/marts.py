"""Pre-aggregated marts for the most expensive dashboard views."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanmill.functions.arithmetic import ratio
from loanmill.functions.expressions import to_named_columns
from loanmill.models.star import with_loan_totals, sum_expressions

SLICER_GRAIN = """
    date_key grade risk_segment us_region purpose_name status_name term_months int_rate_band
""".split()

# Additive measures used to compute the ten headline KPIs.
KPI_TOTALS = """
    loans defaults funded requested outstanding payments net_loss fico_sum dti_sum rate_funded_sum
""".split()

_VINTAGE_KEYS = ["vintage_date_key", "vintage_year"]
VINTAGE_TOTALS = "loans funded defaults fico_sum rate_funded_sum net_loss".split()


def vintage_totals(fact: DataFrame) -> DataFrame:
    """Sum the additive measures by origination quarter."""
    return (
        with_loan_totals(fact)
        .groupBy(*_VINTAGE_KEYS)
        .agg(*to_named_columns(**sum_expressions(VINTAGE_TOTALS)))
    )


def vintage_performance(totals: DataFrame) -> DataFrame:
    """Compute unrounded metrics from ``vintage_totals`` output; ``default_rate`` is a fraction."""
    metrics = to_named_columns(
        default_rate=ratio("defaults", "loans"),
        avg_fico=ratio("fico_sum", "loans"),
        wavg_rate=ratio("rate_funded_sum", "funded"),
        net_loss="CAST(net_loss AS BIGINT)",
    )
    return totals.select(*_VINTAGE_KEYS, "loans", "funded", "defaults", *metrics)


def slicer_totals(star: DataFrame) -> DataFrame:
    """Sum the additive measures at slicer grain, so KPIs can be rolled up for any selection."""
    totals = {name: f"CAST(sum({name}) AS BIGINT)" for name in KPI_TOTALS}
    return (
        with_loan_totals(star).groupBy(*SLICER_GRAIN).agg(*to_named_columns(**totals))
    )
