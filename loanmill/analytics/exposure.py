"""Portfolio exposure by delinquency stage and expected loss on active loans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanmill.analytics.segments import DEFAULTED_LGD
from loanmill.functions.arithmetic import ratio
from loanmill.functions.expressions import array_literal, to_named_columns
from loanmill.models.attributes import DELINQUENCY_STAGES
from loanmill.models.dimensions import with_dimension_attributes
from loanmill.models.fact import with_fact_columns

_EXPOSURE_AGGS = {"loans": "count(*)", "outstanding": "sum(outstanding_principal)"}


def compute_delinquency_funnel(loans_df: DataFrame) -> DataFrame:
    """Compute loan count and exposure by grade and stage, performing (0) to charged off (4)."""
    totals_df = (
        with_fact_columns(loans_df)
        .groupBy("grade", "status_name")
        .agg(*to_named_columns(**_EXPOSURE_AGGS))
    )
    loans_at_or_beyond = "sum(if(reached >= delinquency_stage, loans, 0))"
    metrics = to_named_columns(
        loans="sum(if(reached = delinquency_stage, loans, 0))",
        outstanding="sum(if(reached = delinquency_stage, outstanding, 0))",
        loans_at_or_beyond=loans_at_or_beyond,
        share_at_or_beyond=ratio(loans_at_or_beyond, "sum(loans)"),
    )
    return (
        with_dimension_attributes(totals_df, "delinquency_stage")
        .withColumnRenamed("delinquency_stage", "reached")
        .selectExpr(
            "*", f"explode({array_literal(DELINQUENCY_STAGES)}) AS delinquency_stage"
        )
        .groupBy("grade", "delinquency_stage")
        .agg(*metrics)
    )


def compute_expected_loss(loans_df: DataFrame) -> DataFrame:
    """Compute expected loss (exposure x PD x LGD) on active loans by grade and IFRS 9 stage.

    Default probability (PD) and loss severity (LGD) are estimated from each grade's closed loans.
    """
    agg_columns = to_named_columns(
        **_EXPOSURE_AGGS,
        defaults="sum(is_default)",
        lgd_sum=f"sum({DEFAULTED_LGD})",
        lgds=f"count({DEFAULTED_LGD})",
    )
    totals_df = (
        with_fact_columns(loans_df).groupBy("grade", "status_name").agg(*agg_columns)
    )

    def grade_ratio(numerator: str, denominator: str) -> str:
        return ratio(
            *(
                f"sum({expr}) OVER (PARTITION BY grade)"
                for expr in (numerator, denominator)
            )
        )

    metrics = to_named_columns(
        loans="sum(loans)",
        exposure="sum(outstanding)",
        default_probability="max(probability)",
        loss_severity="max(severity)",
        expected_loss="sum(outstanding) * max(probability) * max(severity)",
    )
    return (
        with_dimension_attributes(totals_df, "is_active", "ifrs9_stage")
        .selectExpr(
            "*",
            f"{grade_ratio('defaults', 'if(is_active, 0, loans)')} AS probability",
            f"{grade_ratio('lgd_sum', 'lgds')} AS severity",
        )
        .filter("is_active")
        .groupBy("grade", "ifrs9_stage")
        .agg(*metrics)
    )
