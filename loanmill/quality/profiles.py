"""Input data profiling: rule failures, parse failures and duplicate loans."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanmill.functions import parsing
from loanmill.functions.arithmetic import ratio
from loanmill.functions.expressions import array_literal, to_named_columns
from loanmill.models.deliveries import SILVER_FIELDS
from loanmill.models.rules import REASON_SEPARATOR
from loanmill.models.silver import MONTH_FIELDS, NUMBER_FIELDS, strip_unit
from loanmill.operators.frames import union_all


def failure_summary(silver: DataFrame) -> DataFrame:
    """Count failures per rule and source file among the deduplicated loans.

    Loans are pre-aggregated by file and set of reasons, so later steps do not scale with file size.
    """
    reason_counts = (
        silver.groupBy("_source_file", "dq_fail_reasons")
        .agg(*to_named_columns(loans="count(*)"))
        .selectExpr("*", "sum(loans) OVER (PARTITION BY _source_file) AS file_loans")
    )
    aggregates = to_named_columns(
        failed_loans="sum(loans)",
        only_reason_loans="sum(if(reason = dq_fail_reasons, loans, 0))",
        file_loans="max(file_loans)",
        failure_rate=ratio("sum(loans)", "max(file_loans)"),
    )
    return (
        reason_counts.filter("dq_fail_reasons <> ''")
        .selectExpr(
            "*", f"explode(split(dq_fail_reasons, '{REASON_SEPARATOR}')) AS reason"
        )
        .groupBy("_source_file", "reason")
        .agg(*aggregates)
    )


def parse_failures(bronze: DataFrame) -> DataFrame:
    """Count missing, parsed and unparsable values per converted column and find the top bad value.

    Only unparsable values are shuffled individually; all others are aggregated into two counts.
    """
    fields = NUMBER_FIELDS + MONTH_FIELDS

    def unpivot_and_parse(columns: list[str], parse_expr: str) -> DataFrame:
        stack_args = ", ".join(
            f"{fields.index(f)}, {f}, {strip_unit(f)}" for f in columns
        )
        unpivoted = bronze.selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (field, raw, text)"
        )
        return unpivoted.selectExpr(
            "field",
            "raw IS NULL AS is_missing",
            f"if({parse_expr} IS NULL, raw, NULL) AS bad_value",
        )

    parse_results = union_all(
        [
            unpivot_and_parse(NUMBER_FIELDS, parsing.whole_number("text")),
            unpivot_and_parse(MONTH_FIELDS, parsing.month_start("text")),
        ]
    )
    aggregates = to_named_columns(
        missing="sum(if(is_missing, count, 0))",
        parsed="sum(if(NOT is_missing AND bad_value IS NULL, count, 0))",
        unparsable="sum(if(bad_value IS NULL, 0, count))",
        top_bad_value="min(if(bad_value IS NULL, NULL, struct(-count, bad_value))).bad_value",
    )
    frequencies = parse_results.groupBy("field", "is_missing", "bad_value").count()
    profile = frequencies.groupBy("field").agg(*aggregates)
    column_names = bronze.sparkSession.sql(
        f"SELECT posexplode({array_literal(fields)}) AS (field, column_name)"
    )
    return column_names.join(profile, "field", "left").drop("field").fillna(0)


def duplicate_loan_ids(bronze: DataFrame) -> DataFrame:
    """Return the duplicate ids in Bronze and whether their rows are identical or conflicting.

    ``variants`` counts distinct row contents. ``latest_is_contested`` means the latest load has
    several variants, so deduplication depends on a tie-breaker. Contents are compared by SHA-256
    hash to avoid shuffling the full text.
    """
    row_hash = f"unhex(sha2(to_json(array({', '.join(SILVER_FIELDS)})), 256))"
    rows_with_id = bronze.filter("id IS NOT NULL")
    lineage_aggregates = to_named_columns(
        deliveries="count(*)",
        files="count(DISTINCT _source_file)",
        loads="count(DISTINCT _loaded_at)",
        first_loaded_at="min(_loaded_at)",
        last_loaded_at="max(_loaded_at)",
    )
    duplicates = (
        rows_with_id.groupBy("id").agg(*lineage_aggregates).filter("deliveries > 1")
    )
    variant_stats = (
        rows_with_id.groupBy("id", *to_named_columns(digest=row_hash))
        .agg(*to_named_columns(last_seen_at="max(_loaded_at)"))
        .groupBy("id", "last_seen_at")
        .count()
        .groupBy("id")
        .agg(
            *to_named_columns(
                variants="sum(count)",
                latest_is_contested="max_by(count, last_seen_at) > 1",
            )
        )
    )
    return duplicates.join(variant_stats, "id")
