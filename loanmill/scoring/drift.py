"""Population drift between new borrowers and the models' training population."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from loanmill.functions.expressions import literal, to_named_columns

# After validation and banding, these columns are low-cardinality and non-null.
ATTRIBUTES = "grade risk_segment income_band emp_length_bucket purpose_category us_region".split()


def population_stability(loans: DataFrame, split_date: date) -> DataFrame:
    """Compute the population stability index (PSI) per attribute and quarter from ``split_date``.

    The baseline is the loans issued before that date; PSI is null if there are none. Counts on both
    sides are smoothed by adding 0.5, so a category missing from one side contributes without
    division by zero. PSI below 0.1 is commonly read as stable and above 0.25 as drifted. Loans are
    aggregated to counts in a single pass.
    """
    quarter = f"if(issue_date < {literal(split_date)}, NULL, vintage_quarter) AS vintage_quarter"
    stack_args = ", ".join(f"'{name}', {name}" for name in ATTRIBUTES)
    distributions = (
        loans.selectExpr(
            quarter, f"stack({len(ATTRIBUTES)}, {stack_args}) AS (attribute, value)"
        )
        .groupBy("vintage_quarter", "attribute", "value")
        .count()
        .groupBy("vintage_quarter", "attribute")
        .agg(
            *to_named_columns(
                loans="sum(count)", mix="sort_array(collect_list(struct(value, count)))"
            )
        )
    )

    def baseline_expr(column: str) -> str:
        baseline_value = f"if(vintage_quarter IS NULL, {column}, NULL)"
        return f"max({baseline_value}) OVER (PARTITION BY attribute) AS base_{column}"

    def smoothed_share(count: str, total: str) -> str:
        return f"((coalesce({count}, 0) + 0.5D) / ({total} + 0.5D * size(pairs)))"

    count_maps = "map_from_entries(mix), map_from_entries(coalesce(base_mix, mix))"
    pairs = f"map_values(map_zip_with({count_maps}, (value, own, base) -> array(own, base))) AS pairs"
    actual = smoothed_share("pair[0]", "loans")
    expected = smoothed_share("pair[1]", "base_loans")
    psi = f"aggregate(pairs, 0D, (sum, pair) -> sum + ({actual} - {expected}) * ln({actual} / {expected}))"
    return (
        distributions.selectExpr("*", baseline_expr("loans"), baseline_expr("mix"))
        .filter("vintage_quarter IS NOT NULL")
        .selectExpr("*", pairs)
        .selectExpr("*", "size(pairs) AS levels", f"{psi} AS psi")
        .select("vintage_quarter", "attribute", "loans", "base_loans", "levels", "psi")
        .fillna({"base_loans": 0})
    )
