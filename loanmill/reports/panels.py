"""The dashboard's eleven panels.

Each takes additive totals (see ``loanmill.models.star.with_loan_totals``), per loan or
pre-aggregated at any grain that includes the panel's keys, and shuffles one row per group and task.
Metrics are rounded exactly; default rates are percentages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from loanmill.functions.arithmetic import millions, percentage, ratio, rounded_ratio
from loanmill.functions.expressions import to_named_columns
from loanmill.operators.running import with_row_number

# Smaller groups are excluded from the rankings because their default rates would be mostly noise.
MIN_LOANS = 100
MAX_ERA_CARDS = 5

_LOANS = "sum(loans)"
_DEFAULT_RATE = percentage("sum(defaults)", _LOANS, 2)
_AVG_FICO = rounded_ratio("sum(fico_sum)", _LOANS)
_AVG_RATE = rounded_ratio("sum(rate_sum)", _LOANS, 2)
_FUNDED_M = millions("sum(funded)", 1)
_NET_LOSS_M = millions("sum(net_loss)", 2)
_VOLUME_METRICS = {
    "loan_count": _LOANS,
    "funded": "sum(funded)",
    "default_rate": _DEFAULT_RATE,
}

KPIS = {
    "total_loans": f"coalesce({_LOANS}, 0)",
    "total_funded": "sum(funded)",
    "default_rate": _DEFAULT_RATE,
    "wavg_rate": rounded_ratio("sum(rate_funded_sum)", "sum(funded)", 2),
    "avg_fico": _AVG_FICO,
    "avg_dti": rounded_ratio("sum(dti_sum)", _LOANS, 2),
    "outstanding": "sum(outstanding)",
    "avg_loan": rounded_ratio("sum(requested)", _LOANS),
    "total_payments": "CAST(sum(payments) AS BIGINT)",
    "total_loss": "CAST(sum(net_loss) AS BIGINT)",
}


def _with_rank(panel: DataFrame, rank_column: str, order_by: str) -> DataFrame:
    """Rank rows with an unpartitioned window, for panels that validation limits to a few dozen rows."""
    return panel.selectExpr(
        "*", f"row_number() OVER (ORDER BY {order_by}) AS {rank_column}"
    ).orderBy(rank_column)


def portfolio_kpis(totals: DataFrame) -> DataFrame:
    """Return the ten portfolio KPIs in one row; with no loans, the count is 0 and the rest null."""
    return totals.agg(*to_named_columns(**KPIS))


def lifecycle_waterfall(totals: DataFrame) -> DataFrame:
    """Compare the funded amount with payments, outstanding principal and net losses.

    The last two stages use a denominator of at least one million, however small the selection.
    """
    stages = """
        1, 'Total Funded',   'Originated', total_funded,    total_funded,
        2, 'Total Payments', 'Recovered',  total_payments,  total_funded,
        3, 'Outstanding',    'At Risk',    outstanding,     greatest(total_funded, 1000000L),
        4, 'Net Losses',     'Lost',       abs(total_loss), greatest(total_funded, 1000000L)
    """
    return (
        portfolio_kpis(totals)
        .selectExpr(f"stack(4, {stages}) AS (stage_no, stage, status, amount, base)")
        .selectExpr(
            "stage_no",
            "stage",
            "status",
            f"{ratio('amount', '1000000')} AS amount_m",
            f"{percentage('amount', 'base', 1)} AS pct_of_funded",
        )
    )


def volume_by_year(totals: DataFrame) -> DataFrame:
    """Return funded volume and default rate per issue year."""
    return (
        totals.groupBy("calendar_year")
        .agg(*to_named_columns(**_VOLUME_METRICS))
        .orderBy("calendar_year")
    )


def volume_by_quarter(totals: DataFrame, year: int | None = None) -> DataFrame:
    """Return funded volume and default rate per issue quarter, optionally filtered to ``year``."""
    if year is not None:
        totals = totals.filter(col("calendar_year") == year)
    return (
        totals.groupBy("year_quarter_label", "calendar_year", "calendar_quarter")
        .agg(*to_named_columns(**_VOLUME_METRICS))
        .orderBy("calendar_year", "calendar_quarter")
    )


def status_analysis(totals: DataFrame) -> DataFrame:
    """Return volume, pricing, exposure and loss per loan status, largest volume first."""
    aggregates = to_named_columns(
        loans=_LOANS,
        funded_m=_FUNDED_M,
        avg_rate=_AVG_RATE,
        avg_fico=_AVG_FICO,
        outstanding_m=millions("sum(outstanding)", 1),
        net_loss_m=millions("sum(net_loss)", 1),
    )
    statuses = totals.groupBy("status_name", "performance_category").agg(*aggregates)
    return _with_rank(statuses, "row_no", "funded_m DESC, status_name")


def risk_segment_cards(totals: DataFrame) -> DataFrame:
    """Return default rate, FICO score, pricing and loss per risk segment.

    ``card_no`` ranks segments by ascending default rate, ``bar_no`` by descending.
    """
    aggregates = to_named_columns(
        loans=_LOANS,
        default_rate=_DEFAULT_RATE,
        avg_fico=_AVG_FICO,
        avg_rate=_AVG_RATE,
        net_loss_m=_NET_LOSS_M,
    )
    segments = totals.groupBy("risk_segment").agg(*aggregates)
    cards = _with_rank(segments, "card_no", "default_rate, risk_segment")
    return _with_rank(cards, "bar_no", "default_rate DESC, risk_segment").orderBy(
        "card_no"
    )


def fico_bands(totals: DataFrame) -> DataFrame:
    """Return loan count and default rate per 20-point FICO band."""
    aggregates = to_named_columns(loans=_LOANS, default_rate=_DEFAULT_RATE)
    return totals.groupBy("fico_band").agg(*aggregates).orderBy("fico_band")


def geographic_risk(totals: DataFrame, min_loans: int = MIN_LOANS) -> DataFrame:
    """Return the states with at least ``min_loans`` loans, highest default rate first."""
    aggregates = to_named_columns(
        loans=_LOANS,
        funded_m=_FUNDED_M,
        default_rate=_DEFAULT_RATE,
        avg_fico=_AVG_FICO,
        avg_rate=_AVG_RATE,
        net_loss_m=_NET_LOSS_M,
    )
    states = totals.groupBy("us_region", "state_code").agg(*aggregates)
    return _with_rank(
        states.filter(col("loans") >= min_loans),
        "row_no",
        "default_rate DESC, state_code",
    )


def vintage_era_cards(totals: DataFrame, max_cards: int = MAX_ERA_CARDS) -> DataFrame:
    """Return up to ``max_cards`` vintage eras with the highest default rates."""
    aggregates = to_named_columns(
        loans=_LOANS, default_rate=_DEFAULT_RATE, avg_fico=_AVG_FICO, avg_rate=_AVG_RATE
    )
    eras = totals.groupBy("vintage_era").agg(*aggregates)
    ranked = _with_rank(eras, "card_no", "default_rate DESC, vintage_era")
    return ranked.filter(col("card_no") <= max_cards)


def vintage_curve(totals: DataFrame) -> DataFrame:
    """Return funded volume, default rate and pricing per vintage year."""
    aggregates = to_named_columns(
        loans=_LOANS, default_rate=_DEFAULT_RATE, avg_rate=_AVG_RATE, funded_m=_FUNDED_M
    )
    return totals.groupBy("vintage_year").agg(*aggregates).orderBy("vintage_year")


def borrower_risk_profile(totals: DataFrame, min_loans: int = MIN_LOANS) -> DataFrame:
    """Rank purpose and home ownership pairs with at least ``min_loans`` loans, riskiest first.

    ``home_ownership`` comes from the borrower dimension and is null for unmatched loans.
    Both columns are unvalidated free text, so the number of groups to rank is unbounded.
    """
    aggregates = to_named_columns(
        loans=_LOANS,
        default_rate=_DEFAULT_RATE,
        avg_fico=_AVG_FICO,
        avg_income=rounded_ratio("sum(income_sum)", "sum(incomes)"),
    )
    profiles = (
        totals.filter("purpose_name IS NOT NULL AND home_ownership IS NOT NULL")
        .groupBy("purpose_name", "home_ownership")
        .agg(*aggregates)
        .filter(col("loans") >= min_loans)
    )
    order_by = [desc("default_rate"), "purpose_name", "home_ownership"]
    return with_row_number(profiles, "row_no", *order_by).orderBy("row_no")
