"""Per-table statistics and change counts, computed from the stored warehouse data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from loanmill.functions.expressions import literal, to_named_columns
from loanmill.models.catalog import (
    GOLD_KEYS,
    SILVER_MODELS,
    STAR_MODELS,
    StoredModels,
    get_layer,
    get_audit_name,
)
from loanmill.operators.frames import create_literal_df, union_all
from loanmill.sources.releases import Release

_LOAN_LEVEL_MODELS = (*SILVER_MODELS, "fct_loans")
_CHANGE_COUNTS = {
    "rows_added": "count_if(before IS NULL AND after IS NOT NULL)",
    "rows_removed": "count_if(before IS NOT NULL AND after IS NULL)",
    "rows_changed": "count_if(before <> after)",
}


def model_inventory(
    models: Mapping[str, DataFrame], bronze_df: DataFrame | None = None
) -> DataFrame:
    """Return row counts for each Silver and star schema model, and for ``bronze_df`` if given.

    Loan-level models also report their total ``funded`` amount and number of ``defaults``.
    """
    tables = {
        name: (get_layer(name), models[name]) for name in (*SILVER_MODELS, *STAR_MODELS)
    }
    if bronze_df is not None:
        tables["loans_raw"] = ("BRONZE", bronze_df)

    def select_measures(name: str, df: DataFrame) -> DataFrame:
        if name not in _LOAN_LEVEL_MODELS:
            df = df.selectExpr("NULL AS funded_amnt", "NULL AS is_default")
        return df.selectExpr(
            f"{literal(name)} AS table_name", "funded_amnt", "is_default"
        )

    stats_df = (
        union_all(select_measures(name, df) for name, (_, df) in tables.items())
        .groupBy("table_name")
        .agg(
            *to_named_columns(
                row_count="count(*)",
                funded="sum(funded_amnt)",
                defaults="sum(is_default)",
            )
        )
    )
    tables_df = create_literal_df(
        stats_df.sparkSession,
        {"layer": "string", "table_name": "string", "empty_sum": "bigint"},
        [
            (layer, name, 0 if name in _LOAN_LEVEL_MODELS else None)
            for name, (layer, _) in tables.items()
        ],
    )
    return tables_df.join(stats_df, "table_name", "left").selectExpr(
        "layer",
        "table_name",
        "coalesce(row_count, 0) AS row_count",
        "coalesce(funded, empty_sum) AS funded",
        "coalesce(defaults, empty_sum) AS defaults",
    )


def gold_changes(runs: Sequence[Release]) -> DataFrame:
    """Return logged row counts, change counts and tests passed for each run and Gold model.

    ``runs`` are releases containing all Gold models, numbered from 1. Each is compared with the
    previous one by key and row hash. The hash excludes the processing timestamp.
    """

    def hash_rows(run_no: int, name: str, df: DataFrame) -> DataFrame:
        hash_columns = ", ".join(
            column for column in df.columns if column != "_gold_processed_at"
        )
        return df.selectExpr(
            f"{run_no} AS stored_in",
            f"{literal(get_audit_name(name))} AS table_name",
            f"to_json(struct({', '.join(GOLD_KEYS[name])})) AS key",
            f"unhex(sha2(to_json(struct({hash_columns})), 256)) AS digest",
        )

    numbered_runs = list(enumerate(runs, 1))
    changes_df = (
        union_all(
            hash_rows(run_no, name, StoredModels(run)[name])
            for run_no, run in numbered_runs
            for name in GOLD_KEYS
        )
        .groupBy("table_name", "key")
        .agg(
            *to_named_columns(
                digests="map_from_entries(collect_list(struct(stored_in, digest)))"
            )
        )
        .selectExpr("*", f"explode(sequence(1, {len(runs)})) AS run_no")
        .selectExpr("*", "digests[run_no - 1] AS before", "digests[run_no] AS after")
        .groupBy("run_no", "table_name")
        .agg(*to_named_columns(**_CHANGE_COUNTS))
    )
    audit_df = union_all(
        run.appended("audit_log").selectExpr(
            f"{run_no} AS run_no", "table_name", "rows_loaded"
        )
        for run_no, run in numbered_runs
    )
    test_counts_df = create_literal_df(
        audit_df.sparkSession,
        {"run_no": "int", "table_name": "string", "tests_passed": "int"},
        [
            (run_no, get_audit_name(name), run.bookmarks["tests_passed"][name])
            for run_no, run in numbered_runs
            for name in GOLD_KEYS
        ],
    )
    join_keys = ["run_no", "table_name"]
    report_df = (
        audit_df.join(test_counts_df, join_keys)
        .join(changes_df, join_keys, "left")
        .fillna(0)
    )
    return report_df.select(*join_keys, "rows_loaded", *_CHANGE_COUNTS, "tests_passed")
