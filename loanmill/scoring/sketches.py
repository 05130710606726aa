"""Distribution statistics that are cheap to compute at scale."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanmill.functions.dates import truncate_to_month
from loanmill.functions.expressions import array_literal, to_named_columns
from loanmill.functions.parsing import code

PERCENTILES = (10, 25, 50, 75, 90, 99)

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
_SKETCH_BITS = 14
# A quantile's rank error is at most 1/2000 of the group size.
_QUANTILE_ACCURACY = 2000


def distinct_loans(bronze: DataFrame) -> DataFrame:
    """Count rows and estimate distinct loans per state and load month, with an 'All' state total.

    Only the monthly HLL sketches are shuffled, never the IDs. Merging them gives the 'All' rows.
    """
    # HLL sketches ignore empty strings, so hash the IDs to integers first.
    sketch = f"hll_sketch_agg(xxhash64(id), {_SKETCH_BITS})"
    monthly_sketches = (
        bronze.filter("id IS NOT NULL AND addr_state IS NOT NULL")
        .groupBy(
            *to_named_columns(
                state=code("addr_state"), month=truncate_to_month("_loaded_at")
            )
        )
        .agg(*to_named_columns(deliveries="count(*)", ids=sketch))
    )
    estimate = "least(hll_sketch_estimate(hll_union_agg(ids)), sum(deliveries))"
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(left(string(month), 7), 'All')) AS load_month"
        )
        .groupBy("state", "load_month")
        .agg(*to_named_columns(deliveries="sum(deliveries)", approx_loans=estimate))
    )


def grade_quantiles(loans: DataFrame) -> DataFrame:
    """Estimate percentiles of loan amount, income and DTI per grade, without interpolation."""
    measures = "stack(3, 'loan_amnt', loan_amnt, 'annual_inc', annual_inc, 'dti', dti)"
    probabilities = array_literal(percentile / 100 for percentile in PERCENTILES)
    aggregates = to_named_columns(
        loans="count(*)",
        largest="max(value)",
        quantiles=f"percentile_approx(value, {probabilities}, {_QUANTILE_ACCURACY})",
    )
    return (
        loans.selectExpr("grade", f"{measures} AS (measure, value)")
        .filter("value IS NOT NULL")
        .groupBy("grade", "measure")
        .agg(*aggregates)
        .selectExpr(
            "*",
            f"inline(arrays_zip({array_literal(PERCENTILES)}, quantiles)) AS (pct, value)",
        )
        # Cap at the true maximum: the sketch stores doubles, which can round up an 18-digit outlier.
        .selectExpr(
            "grade",
            "measure",
            "pct",
            "loans",
            "least(value, largest) AS quantile_value",
        )
    )


def frequent_job_titles(loans: DataFrame, support_denominator: int = 200) -> DataFrame:
    """Return lowercased job titles making up at least ``1 / support_denominator`` of non-null ones.

    Exact counts are as cheap as a sketch here: partial aggregation combines common titles before
    the shuffle.
    """
    title_counts = (
        loans.filter("emp_title IS NOT NULL")
        .groupBy(*to_named_columns(job_title="lower(emp_title)"))
        .agg(*to_named_columns(approx_loans="count(*)"))
    )
    total_count = title_counts.agg(F.sum("approx_loans")).scalar()
    return title_counts.withColumn("titled_loans", total_count).filter(
        f"approx_loans * {support_denominator} >= titled_loans"
    )
