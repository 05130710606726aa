"""Row count reconciliation between the extract, Bronze, Silver and the star schema."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from loanmill.functions.expressions import literal, to_named_columns
from loanmill.functions.labels import case_when
from loanmill.models.dimensions import DIMENSIONS
from loanmill.models.star import STAR_DIMENSIONS, join_dimension
from loanmill.operators.latest import max_row_per_key


def rows_per_file(bronze: DataFrame, manifest: DataFrame) -> DataFrame:
    """Compare each file's Bronze row count with its latest manifest entry."""
    loaded = bronze.groupBy(*to_named_columns(file_name="_source_file")).agg(
        *to_named_columns(rows_loaded="count(*)")
    )
    expected = max_row_per_key(manifest, ["file_name"], ["written_at", "expected_rows"])
    verdict_conditions = {
        "not_loaded": "rows_loaded = 0 AND NOT expected_rows <=> 0",
        "match": "rows_loaded = expected_rows",
        "short": "rows_loaded < expected_rows",
        "over": "rows_loaded > expected_rows",
    }
    return (
        loaded.join(expected, "file_name", "full")
        .fillna({"rows_loaded": 0})
        .selectExpr(
            "file_name",
            "rows_loaded",
            "expected_rows",
            "rows_loaded - expected_rows AS difference",
            f"{case_when(verdict_conditions, 'unknown')} AS verdict",
        )
    )


def load_totals(file_counts: DataFrame) -> DataFrame:
    """Aggregate the output of ``rows_per_file`` into one row of loaded and expected totals."""
    loaded = "coalesce(sum(rows_loaded), 0)"
    expected = "coalesce(sum(expected_rows), 0)"
    aggregates = to_named_columns(
        files="count(*)",
        mismatched_files="count_if(verdict <> 'match')",
        rows_loaded=loaded,
        expected_rows=expected,
        difference=f"{loaded} - {expected}",
    )
    return file_counts.agg(*aggregates)


def reconcile_row_counts(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Count each file's Bronze rows by outcome: null id, superseded, quarantined or passed."""
    bronze_counts = bronze.groupBy("_source_file").agg(
        *to_named_columns(bronze_rows="count(*)", null_id_rows="count(*) - count(id)")
    )
    silver_counts = silver.groupBy("_source_file").agg(
        *to_named_columns(
            rejected_rows="count_if(NOT is_dq_passed)",
            passed_rows="count_if(is_dq_passed)",
        )
    )
    return (
        bronze_counts.join(silver_counts, "_source_file", "left")
        .fillna(0)
        .selectExpr(
            "_source_file",
            "bronze_rows",
            "null_id_rows",
            "bronze_rows - null_id_rows - rejected_rows - passed_rows AS superseded_rows",
            "rejected_rows",
            "passed_rows",
        )
    )


def star_join_losses(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Total the fact rows and funded amount dropped by each dimension inner join and the star join."""
    dimension_keys = {
        name: gold[name].selectExpr(dimension.key, f"true AS in_{name}")
        for name, dimension in DIMENSIONS.items()
    }
    facts = gold["fct_loans"]
    for name in DIMENSIONS:
        facts = join_dimension(facts, dimension_keys, name, "left")

    unmatched_conditions = {name: f"in_{name} IS NULL" for name in DIMENSIONS}
    unmatched_conditions["star_join"] = " OR ".join(
        unmatched_conditions[name] for name in STAR_DIMENSIONS
    )
    metric_structs = ", ".join(
        f"struct({literal(name)} AS dimension, count(*) AS fact_rows,"
        f" count_if({condition}) AS unmatched_rows,"
        f" coalesce(sum(if({condition}, funded_amnt, 0)), 0) AS unmatched_funded)"
        for name, condition in unmatched_conditions.items()
    )
    return facts.agg(*to_named_columns(losses=f"array({metric_structs})")).selectExpr(
        "inline(losses)"
    )
