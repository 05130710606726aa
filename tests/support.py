"""Shared test data builders and assertion helpers. All loans are synthetic."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loanmill.plain_sql import PlainSql
from loanmill.sources.schemas import LOAN_FIELDS, SCHEMAS

NOW = datetime(2021, 6, 30, 6)
TODAY = NOW.date()

INPUT_TABLES = """
    loans_raw landing_lines landing_files split_manifest audit_log dashboard_filters
""".split()

VALID_LOAN = {
    "loan_amnt": "10000",
    "funded_amnt": "10000",
    "funded_amnt_inv": "10000",
    "term": " 36 months",
    "int_rate": "12.5%",
    "installment": "334.54",
    "grade": "B",
    "sub_grade": "B3",
    "emp_title": "Teacher",
    "emp_length": "5 years",
    "home_ownership": "RENT",
    "annual_inc": "60000",
    "verification_status": "Verified",
    "issue_d": "Mar-2017",
    "loan_status": "Current",
    "purpose": "credit_card",
    "addr_state": "CA",
    "dti": "15.2",
    "earliest_cr_line": "Dec-2001",
    "fico_range_low": "700",
    "fico_range_high": "704",
    "open_acc": "8",
    "pub_rec": "0",
    "revol_bal": "5000",
    "revol_util": "45%",
    "total_acc": "20",
    "out_prncp": "400",
    "total_pymnt": "7000",
    "recoveries": "0",
    "application_type": "Individual",
    "_source_file": "landing/a.csv",
    "_loaded_at": datetime(2021, 1, 1),
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<int>": pa.list_(pa.int32()),
}


def make_loan(loan_id: str | int | None, **overrides) -> dict:
    """Build a Bronze row that passes every validation rule, then apply ``overrides``."""
    return {"id": None if loan_id is None else str(loan_id), **VALID_LOAN, **overrides}


def format_csv_line(row: Mapping) -> str:
    """Format a row as a landing CSV line, without quoting or escaping its values."""
    return ",".join(row.get(field) or "" for field in LOAN_FIELDS)


def write_csv(
    path: Path, *lines: str | Mapping, header: str = ",".join(LOAN_FIELDS)
) -> None:
    csv_lines = [
        header,
        *(line if isinstance(line, str) else format_csv_line(line) for line in lines),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{text}\n" for text in csv_lines).encode())


def create_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    schema = pa.schema(
        {column: _ARROW_TYPES[type_] for column, type_ in SCHEMAS[table_name].items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_parquet(path: Path, table_name: str, rows: Iterable[Mapping]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(table_name, rows), path)
    return str(path)


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect rows into a dict indexed by the ``key`` column, asserting that it is unique."""
    rows = collect_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def column(df: DataFrame, name: str) -> list:
    return df.toArrow()[name].to_pylist()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (f.name, "ascending") for f in actual.schema if not pa.types.is_floating(f.type)
    ]
    for actual_row, expected_row in zip(
        actual.sort_by(sort_keys).to_pylist(), expected.sort_by(sort_keys).to_pylist()
    ):
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in actual_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"{mismatches} in {actual_row}"


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=1e-13)
    return actual == expected


class SqlResultCache:
    """Run plain SQL queries in DuckDB against a data directory and cache each result."""

    def __init__(self, data_dir: str, sql: PlainSql):
        self._sql = sql
        self._done = set()
        self.connection = duckdb.connect()
        for name in INPUT_TABLES:
            self.connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)

    def __getitem__(self, name: str) -> pa.Table:
        self._create(name)
        return self.connection.table(name).to_arrow_table()

    def _create(self, name: str) -> None:
        if name not in self._done:
            for dependency in self._sql.uses(name):
                self._create(dependency)
            self.connection.execute(f"CREATE TABLE {name} AS {self._sql.text(name)}")
            self._done.add(name)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply runtime settings inside a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def running(spark: SparkSession, data_dir: str, queries: Iterable[Callable]):
    """Run queries in a thread pool and yield a dict mapping each query to its result future."""
    pool = ThreadPoolExecutor(max_workers=4)

    def submit(query: Callable) -> Future:
        return pool.submit(lambda: query(spark, data_dir).toArrow())

    try:
        yield {query: submit(query) for query in queries}
    finally:
        pool.shutdown(cancel_futures=True)


def get_selected_queries(request) -> list[Callable]:
    """Return the distinct ``query`` parameters of the selected tests in the requesting module."""
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    callspecs = (getattr(item, "callspec", None) for item in module_items)
    return list(
        dict.fromkeys(
            spec.params["query"]
            for spec in callspecs
            if spec and "query" in spec.params
        )
    )
