"""Tests that data quality checks detect deliberately corrupted models."""

import pytest

from loanmill.models.catalog import ALL_MODELS
from loanmill.plans.build import build
from loanmill.plans.warehouse import Warehouse
from loanmill.quality import checks, reconciliation
from tests.support import (
    NOW,
    collect_by_key,
    column,
    make_loan,
    collect_records,
    write_parquet,
)


@pytest.fixture(scope="module")
def broken(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("checks")
    rows = [
        make_loan(1),
        make_loan(2, addr_state="TX"),
        make_loan(3, purpose=None),
        make_loan(4, grade="Z"),
    ]
    history = {
        "loans_raw": write_parquet(base_dir / "bronze.parquet", "loans_raw", rows)
    }
    built_models = build(Warehouse(spark, base_dir / "warehouse", history), NOW)
    models = {name: built_models[name] for name in ALL_MODELS}

    rejected_df = models["stg_loans_rejected"]
    mart_df = models["mart_vintage_performance"]
    return models | {
        "stg_loans": models["stg_loans"]
        .union(rejected_df)
        .union(rejected_df)
        .replace(704, 900, "fico_range_high"),
        "fct_loans": models["fct_loans"].replace(10000, None, "loan_amnt"),
        "dim_geography": models["dim_geography"].filter("state_code = 'CA'"),
        "mart_vintage_performance": mart_df.replace(0, 12, "default_rate"),
    }


def test_schema_tests_count_nulls_duplicates_and_invalid_values(broken):
    results = collect_records(checks.run_schema_tests(broken))
    assert len(results) == 31
    failed = [row for row in results if row["failures"]]
    assert {
        (r["model"], r["column_name"], r["test"]): r["failures"] for r in failed
    } == {
        ("stg_loans", "loan_id", "unique"): 1,
        ("stg_loans", "grade", "accepted_values"): 1,
        ("fct_loans", "loan_amnt", "not_null"): 3,
    }


def test_assertion_tests_count_failing_rows(broken):
    results = collect_by_key(checks.run_assertion_tests(broken), "test")
    assert {
        name: (row["failures"], row["passed"]) for name, row in results.items()
    } == {
        "fico_range_valid": (5, False),
        "stg_loans_dq_passed": (2, False),
        "rate_between_0_and_1": (1, False),
        "row_count_reconciliation": (1, False),
    }


def test_enforce_checks_raises_with_violating_rows(broken):
    with pytest.raises(checks.DataTestError) as exc_info:
        checks.enforce_checks(broken, ALL_MODELS)
    violations = exc_info.value.violations
    assert len(violations) == 8
    assert column(violations["foreign_key on fct_loans.state_code"], "loan_id") == ["2"]
    assert column(violations["accepted_values on stg_loans.grade"], "grade") == [
        "Z",
        "Z",
    ]
    assert collect_records(violations["row_count_reconciliation"]) == [
        {"loan_id": "4", "balance": -2}
    ]


def test_join_losses_include_orphaned_and_null_foreign_keys(broken):
    losses = collect_by_key(reconciliation.star_join_losses(broken), "dimension")
    nonzero_losses = {
        name: row for name, row in losses.items() if row["unmatched_rows"]
    }
    assert {name: row["unmatched_funded"] for name, row in nonzero_losses.items()} == {
        "dim_geography": 10_000,
        "dim_purpose": 10_000,
        "star_join": 20_000,
    }
