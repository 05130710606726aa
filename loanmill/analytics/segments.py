"""Default and repayment metrics by segment: borrower, region, purpose, credit profile and product.

Every analysis takes valid Silver loans, either persisted or derived directly from Bronze, and
pre-aggregates them before further processing. Rates are unrounded fractions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanmill.domain import CLOSED_STATUSES
from loanmill.functions.arithmetic import ratio
from loanmill.functions.expressions import to_named_columns, is_in
from loanmill.models.dimensions import aggregate_by_borrower, with_dimension_attributes
from loanmill.models.fact import with_fact_columns
from loanmill.models.star import FICO_BAND, with_loan_totals
from loanmill.operators.median import exact_median
from loanmill.operators.separation import compute_auc_ks
from loanmill.session import checkpoint_df

IS_CLOSED = is_in("loan_status", CLOSED_STATUSES)
DEFAULTED_LGD = "if(is_default = 1, loss_given_default, NULL)"

_COUNT_AGGS = {"loans": "count(*)", "defaults": "sum(is_default)"}
_DEFAULT_RATE = ratio("sum(defaults)", "sum(loans)")


def _unpivot_attributes(df: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Unpivot the attribute columns into ``attribute`` and ``level``, keeping all input columns."""
    stack_args = ", ".join(f"'{name}', {name}" for name in attributes)
    return df.selectExpr(
        "*", f"stack({len(attributes)}, {stack_args}) AS (attribute, level)"
    )


def compute_borrower_default_drivers(loans_df: DataFrame) -> DataFrame:
    """Compute the default rate and lift for each level of four borrower attributes."""
    profiles_df = with_dimension_attributes(
        aggregate_by_borrower(loans_df, **_COUNT_AGGS),
        "borrower_trust_level",
        "housing_stability",
    )
    attributes = [
        "income_band",
        "emp_length_bucket",
        "borrower_trust_level",
        "housing_stability",
    ]
    overall_default_rate = ratio(
        *(
            f"sum({column}) OVER (PARTITION BY attribute)"
            for column in ("defaults", "loans")
        )
    )
    return (
        _unpivot_attributes(profiles_df, attributes)
        .groupBy("attribute", "level")
        .agg(
            *to_named_columns(
                loans="sum(loans)", defaults="sum(defaults)", default_rate=_DEFAULT_RATE
            )
        )
        .selectExpr("*", f"{ratio('default_rate', overall_default_rate)} AS lift")
    )


def compute_regional_risk_factors(loans_df: DataFrame) -> DataFrame:
    """Compare each regional segment's actual defaults with those expected from its grade mix."""
    attributes = [
        "market_size_tier",
        "regulatory_environment",
        "cost_of_living_tier",
        "geographic_risk_zone",
    ]
    grade_default_rate = ratio(
        *(
            f"sum({column}) OVER (PARTITION BY grade)"
            for column in ("defaults", "loans")
        )
    )
    totals_df = (
        loans_df.groupBy(
            *to_named_columns(state_code="addr_state"), "us_region", "grade"
        )
        .agg(*to_named_columns(**_COUNT_AGGS))
        .selectExpr("*", f"loans * {grade_default_rate} AS expected")
    )
    metrics = to_named_columns(
        states="count(DISTINCT state_code)",
        loans="sum(loans)",
        defaults="sum(defaults)",
        expected_defaults="sum(expected)",
        actual_to_expected=ratio("sum(defaults)", "sum(expected)"),
    )
    segments_df = _unpivot_attributes(
        with_dimension_attributes(totals_df, *attributes), attributes
    )
    return segments_df.groupBy("attribute", "level").agg(*metrics)


def compute_purpose_repayment(loans_df: DataFrame) -> DataFrame:
    """Summarise closed-loan repayment by purpose, by category and overall, with exact medians."""
    closed_df = with_fact_columns(loans_df).filter(
        f"{IS_CLOSED} AND purpose_name IS NOT NULL"
    )
    agg_columns = to_named_columns(
        **_COUNT_AGGS, lgd_sum=f"sum({DEFAULTED_LGD})", lgds=f"count({DEFAULTED_LGD})"
    )
    totals_df = closed_df.groupBy(
        "purpose_name", "purpose_category", "repayment_ratio"
    ).agg(*agg_columns)
    grains_expr = (
        "stack(3, 'purpose', purpose_name, 'category', purpose_category, 'all', 'All')"
    )
    segments_df = checkpoint_df(totals_df).selectExpr(
        "*", f"{grains_expr} AS (grain, label)"
    )

    metrics = to_named_columns(
        loans="sum(loans)",
        default_rate=_DEFAULT_RATE,
        mean_repayment=ratio("sum(repayment_ratio * loans)", "sum(loans)"),
        mean_lgd=ratio("sum(lgd_sum)", "sum(lgds)"),
    )
    group_keys = ["grain", "label"]
    return (
        segments_df.groupBy(*group_keys)
        .agg(*metrics)
        .join(
            exact_median(segments_df, group_keys, "repayment_ratio", "loans"),
            group_keys,
        )
        .selectExpr(
            *group_keys,
            "loans",
            "default_rate",
            "mean_repayment",
            "median AS median_repayment",
            "mean_lgd",
        )
    )


def compute_grade_fico_default_matrix(loans_df: DataFrame) -> DataFrame:
    """Compute realised default rates by grade and FICO band, with subtotals labelled 'All'."""
    totals_df = loans_df.groupBy("grade", *to_named_columns(band=FICO_BAND)).agg(
        *to_named_columns(**_COUNT_AGGS, rates="sum(int_rate)")
    )
    metrics = {
        "loans": "sum(loans)",
        "defaults": "sum(defaults)",
        "default_rate": _DEFAULT_RATE,
        "avg_rate": ratio("sum(rates)", "sum(loans)"),
    }
    return (
        totals_df.cube("grade", "band")
        .agg(*to_named_columns(**metrics))
        .filter("loans > 0")
        .selectExpr(
            "coalesce(grade, 'All') AS grade",
            "coalesce(string(band), 'All') AS fico_band",
            *metrics,
        )
    )


def compute_score_discrimination(loans_df: DataFrame) -> DataFrame:
    """Compute AUC and KS (defaulted vs. repaid) of grade, FICO and rate per vintage year."""
    scores_expr = "stack(3, 'grade', bigint(ascii(grade)), 'fico_avg', -fico_avg, 'int_rate', int_rate)"
    scored_df = loans_df.filter(IS_CLOSED).selectExpr(
        "vintage_year", "is_default", f"{scores_expr} AS (score, risk)"
    )
    auc_ks_df = compute_auc_ks(
        scored_df, ["vintage_year", "score"], "risk", "is_default = 1"
    )
    return auc_ks_df.withColumnsRenamed(
        {"positives": "defaulted", "negatives": "repaid"}
    )


def compute_loan_terms_risk(loans_df: DataFrame) -> DataFrame:
    """Compute the default rate, net loss and expected annual interest per product."""
    products_df = with_fact_columns(loans_df).filter("loan_terms_key IS NOT NULL")
    metrics = to_named_columns(
        loans="sum(loans)",
        funded="sum(funded)",
        default_rate=_DEFAULT_RATE,
        expected_interest="sum(loan_amnt * int_rate) / 100D",
        net_loss="CAST(sum(net_loss) AS BIGINT)",
        loss_rate=ratio("sum(net_loss)", "sum(funded)"),
    )
    return (
        with_loan_totals(
            with_dimension_attributes(products_df, "application_complexity")
        )
        .groupBy("term_months", "int_rate_band", "application_complexity")
        .agg(*metrics)
    )
