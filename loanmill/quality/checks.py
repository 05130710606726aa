"""The data tests that every build must pass before it is published."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from loanmill.domain import FICO_MAX, FICO_MIN, GRADES, LOAN_STATUSES, RISK_SEGMENTS
from loanmill.functions.expressions import literal, to_named_columns, is_in
from loanmill.models.catalog import SILVER_MODELS
from loanmill.models.dimensions import DIMENSIONS
from loanmill.operators.frames import create_literal_df, union_all
from loanmill.session import run_concurrently

Models = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A data quality check on one model.

    For 'not_null', 'unique' and 'accepted_values', ``subject`` is a column. Any other name is an
    assertion, whose ``subject`` is a SQL predicate that matches invalid rows.
    """

    model: str
    name: str
    subject: str
    accepted: tuple = ()

    def __str__(self) -> str:
        column = f".{self.subject}" if self.name in _FAILURE_COLUMNS else ""
        return f"{self.name} on {self.model}{column}"

    def violation(self) -> str:
        """Return the row-level SQL predicate for a violation; always false for uniqueness."""
        conditions = {
            "not_null": f"{self.subject} IS NULL",
            "accepted_values": f"NOT {is_in(self.subject, self.accepted)}",
            "unique": "false",
        }
        return conditions.get(self.name, self.subject)

    def violating_rows(self, models: Models) -> DataFrame:
        """Return the model's rows that fail this check."""
        df = models[self.model]
        if self.name != "unique":
            return df.filter(self.violation())
        duplicate_keys = df.groupBy(self.subject).count().filter("count > 1")
        return df.join(duplicate_keys, self.subject, "left_semi")


# For each type of column check, the statistic that ``run_checks`` reports as its failure count.
_FAILURE_COLUMNS = {
    "not_null": "null_rows",
    "unique": "repeated_values",
    "accepted_values": "bad_values",
}

_KEYS = {
    **{name: dimension.key for name, dimension in DIMENSIONS.items()},
    "stg_loans": "loan_id",
    "fct_loans": "loan_id",
}

ACCEPTED_GRADE = Check("stg_loans", "accepted_values", "grade", GRADES)
ACCEPTED_STATUS = Check("stg_loans", "accepted_values", "loan_status", LOAN_STATUSES)
AMOUNT_NOT_NULL = Check("stg_loans", "not_null", "loan_amnt")
FICO_RANGE = Check(
    "stg_loans",
    "fico_range_valid",
    f"least(fico_range_low, fico_range_high) < {FICO_MIN}"
    f" OR greatest(fico_range_low, fico_range_high) > {FICO_MAX}"
    " OR fico_range_low > fico_range_high",
)

SCHEMA_CHECKS = (
    *(
        Check(model, name, key)
        for model, key in _KEYS.items()
        for name in ("not_null", "unique")
    ),
    Check("silver_loans", "not_null", "loan_id"),
    AMOUNT_NOT_NULL,
    ACCEPTED_GRADE,
    ACCEPTED_STATUS,
    Check("stg_loans", "accepted_values", "risk_segment", tuple(RISK_SEGMENTS)),
    Check("stg_loans", "accepted_values", "is_default", (0, 1)),
    Check("stg_loans_rejected", "not_null", "loan_id"),
    Check("stg_loans_rejected", "not_null", "dq_fail_reasons"),
    Check("dim_credit_profile", "accepted_values", "grade", GRADES),
    Check("fct_loans", "not_null", "loan_amnt"),
    Check("fct_loans", "accepted_values", "is_default", (0, 1)),
)

ASSERTIONS = (
    FICO_RANGE,
    Check("stg_loans", "stg_loans_dq_passed", "NOT is_dq_passed"),
    Check(
        "mart_vintage_performance",
        "rate_between_0_and_1",
        "default_rate NOT BETWEEN 0 AND 1",
    ),
)

RECONCILIATION = "row_count_reconciliation"


class DataTestError(Exception):
    """Raised when models fail data tests. ``violations`` maps each failed test to its rows."""

    def __init__(self, violations: Mapping[str, DataFrame]):
        super().__init__(f"Data tests failed: {'; '.join(violations)}")
        self.violations = dict(violations)


def run_checks(models: Models, checks: Sequence[Check]) -> DataFrame:
    """Return one result row per check, computed in a single job that scans each model once."""
    checks_by_subject = defaultdict(list)
    for check in checks:
        checks_by_subject[check.model, check.subject].append(check)
    groups = list(checks_by_subject.values())

    statistics = _subject_statistics(models, groups)
    schema = {"subject_no": "int"} | dict.fromkeys(
        ["model", "column_name", "test"], "string"
    )
    check_rows = [
        (subject_no, check.model, check.subject, check.name)
        for subject_no, group in enumerate(groups)
        for check in group
    ]
    when_clauses = " ".join(
        f"WHEN {literal(name)} THEN {column}"
        for name, column in _FAILURE_COLUMNS.items()
    )
    return (
        create_literal_df(statistics.sparkSession, schema, check_rows)
        .join(statistics, "subject_no", "left")
        .fillna(0)
        .selectExpr(
            "model",
            "column_name",
            "test",
            "rows_checked",
            "distinct_values",
            f"CASE test {when_clauses} ELSE bad_rows END AS failures",
        )
    )


def _subject_statistics(models: Models, groups: Sequence[Sequence[Check]]) -> DataFrame:
    """Compute row, value and failure counts for each group of checks that share a subject."""
    exprs_by_model = defaultdict(list)
    for subject_no, group in enumerate(groups):
        model, subject = group[0].model, group[0].subject
        violations = [check.violation() for check in group if check.name != "not_null"]
        any_violation = " OR ".join(violations) or "false"
        exprs_by_model[model].append(
            f"{subject_no}, string({subject}), {any_violation}"
        )

    unpivoted = union_all(
        models[model].selectExpr(
            f"stack({len(exprs)}, {', '.join(exprs)}) AS (subject_no, value, bad)"
        )
        for model, exprs in exprs_by_model.items()
    )
    aggregates = to_named_columns(
        rows_checked="sum(count)",
        distinct_values="count(value)",
        null_rows="sum(if(value IS NULL, count, 0))",
        repeated_values="count_if(value IS NOT NULL AND count > 1)",
        bad_values="count_if(bad)",
        bad_rows="sum(if(bad, count, 0))",
    )
    frequencies = unpivoted.groupBy("subject_no", "value", "bad").count()
    return frequencies.groupBy("subject_no").agg(*aggregates)


def run_schema_tests(models: Models) -> DataFrame:
    """Run the 31 not-null, uniqueness and accepted-value tests."""
    return run_checks(models, SCHEMA_CHECKS)


def run_assertion_tests(models: Models) -> DataFrame:
    """Run the three row assertions and reconcile staging and quarantine row counts with Silver."""
    assertion_results = run_checks(models, ASSERTIONS).select(
        "test", "rows_checked", "failures"
    )
    reconciliation_result = _silver_balance(models).agg(
        *to_named_columns(
            test=literal(RECONCILIATION),
            rows_checked="count_if(balance > 0)",
            failures="if(sum(balance) <> 0, 1L, 0L)",
        )
    )
    return assertion_results.unionByName(reconciliation_result).selectExpr(
        "*", "failures = 0 AS passed"
    )


def find_unreconciled_loans(models: Models) -> DataFrame:
    """Return loans with a nonzero ``balance``: Silver rows minus staging and quarantine rows."""
    balances = (
        _silver_balance(models)
        .groupBy("loan_id")
        .agg(*to_named_columns(balance="sum(balance)"))
    )
    return balances.filter("balance <> 0")


def find_dimensions_missing_keys(
    models: Models, model_names: Collection[str]
) -> list[str]:
    """Return the named dimensions missing a key the fact references, if the fact is also named."""
    keys = {
        name: dimension.key
        for name, dimension in DIMENSIONS.items()
        if name in model_names
    }
    if not keys or "fct_loans" not in model_names:
        return []
    key_exprs = {name: (literal(name), f"string({key})") for name, key in keys.items()}
    stack_args = ", ".join(expr for exprs in key_exprs.values() for expr in exprs)
    key_dfs = [
        models["fct_loans"].selectExpr(
            f"stack({len(key_exprs)}, {stack_args})", "false"
        )
    ]
    key_dfs += [
        models[name].selectExpr(*exprs, "true") for name, exprs in key_exprs.items()
    ]
    orphan_keys = (
        union_all(df.toDF("dimension", "key", "is_member") for df in key_dfs)
        .groupBy("dimension", "key")
        .agg(*to_named_columns(is_member="bool_or(is_member)"))
        .filter("key IS NOT NULL AND NOT is_member")
    )
    return orphan_keys.selectExpr("collect_set(dimension)").first()[0]


def get_checks(model_names: Collection[str]) -> list[Check]:
    """Return the schema tests and assertions for the named models."""
    return [
        check for check in (*SCHEMA_CHECKS, *ASSERTIONS) if check.model in model_names
    ]


def enforce_checks(models: Models, model_names: Collection[str]) -> dict[str, int]:
    """Run all tests and foreign key checks on the named models and return their row counts.

    Raises ``DataTestError`` if a test fails.
    """
    results_df = _evaluate_checks(models, model_names)
    results, incomplete_dimensions = run_concurrently(
        results_df.sparkSession,
        [results_df.collect, lambda: find_dimensions_missing_keys(models, model_names)],
    )

    row_counts = dict.fromkeys(model_names, 0) | {
        result.model: result.row_count for result in results
    }
    violations = {
        str(check): check.violating_rows(models)
        for result in sorted(results)
        for bit, check in enumerate(get_checks([result.model]))
        if (result.key_repeats if check.name == "unique" else result.broken >> bit & 1)
    }
    for name in incomplete_dimensions:
        key = DIMENSIONS[name].key
        facts = models["fct_loans"].dropna(subset=[key])
        violations[f"foreign_key on fct_loans.{key}"] = facts.join(
            models[name], key, "left_anti"
        )
    if row_counts.keys() >= set(SILVER_MODELS):
        silver_count, *split_counts = (row_counts[name] for name in SILVER_MODELS)
        if silver_count != sum(split_counts):
            violations[RECONCILIATION] = find_unreconciled_loans(models)
    if violations:
        raise DataTestError(violations)
    return row_counts


def _evaluate_checks(models: Models, model_names: Collection[str]) -> DataFrame:
    """Return each non-empty model's row count, duplicate key flag and bitmask of failed checks.

    All checks on a row are evaluated in one pass, and rows are grouped only by model and unique key.
    """

    def flag_violations(name: str) -> DataFrame:
        checks = enumerate(get_checks([name]))
        bitmask = " + ".join(
            f"if({check.violation()}, {1 << bit}, 0)" for bit, check in checks
        )
        key = f"string({_KEYS.get(name, 'NULL')})"
        return models[name].select(
            *to_named_columns(model=literal(name), key=key, broken=bitmask or "0")
        )

    aggregates = to_named_columns(
        row_count="sum(holders)",
        key_repeats="bool_or(key IS NOT NULL AND holders > 1)",
        broken="bit_or(broken)",
    )
    return (
        union_all(map(flag_violations, model_names))
        .groupBy("model", "key")
        .agg(*to_named_columns(holders="count(*)", broken="bit_or(broken)"))
        .groupBy("model")
        .agg(*aggregates)
    )


def find_silver_violations(silver: DataFrame) -> DataFrame:
    """Return one row per loan and staging test that it would fail if it were not quarantined."""
    bounds = (
        f"coalesce(string({bound}), '')"
        for bound in ("fico_range_low", "fico_range_high")
    )
    tests = {
        "accepted_grade": (ACCEPTED_GRADE, "grade"),
        "accepted_loan_status": (ACCEPTED_STATUS, "loan_status"),
        "not_null_loan_amnt": (AMOUNT_NOT_NULL, "string(loan_amnt)"),
        "fico_range": (FICO_RANGE, f"concat_ws('/', {', '.join(bounds)})"),
    }
    stack_args = ", ".join(
        f"{literal(name)}, {value}, {check.violation()}"
        for name, (check, value) in tests.items()
    )
    stack_expr = f"stack({len(tests)}, {stack_args}) AS (test, bad_value, broken)"
    return silver.selectExpr("loan_id", stack_expr).filter("broken").drop("broken")


def _silver_balance(models: Models) -> DataFrame:
    """Assign a ``balance`` of +1 to each Silver row and -1 to each staging or quarantine row."""
    return union_all(
        models[name].selectExpr(
            "loan_id", f"{1 if name == 'silver_loans' else -1} AS balance"
        )
        for name in SILVER_MODELS
    )
