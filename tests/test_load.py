"""Tests for the Bronze load using files on disk. The malformed lines are synthetic."""

from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from loanmill.plans.load import load_new_files, load_stream_batch
from loanmill.plans.warehouse import Warehouse
from loanmill.sources.landing import LandingFolder
from loanmill.sources.releases import Draft
from loanmill.sources.schemas import LOANS_RAW
from tests.support import (
    NOW,
    collect_by_key,
    column,
    format_csv_line,
    make_loan,
    collect_records,
    session_settings,
    write_csv,
    write_parquet,
)


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing").mkdir()
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, folder):
    return LandingFolder(spark, folder)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


def test_loads_fields_by_position_and_quarantines_malformed_lines(
    folder, landing, warehouse
):
    lines = [
        '1,"a, ""b""", x ,NA,"NA",""',
        '2,"open',
        "",
        format_csv_line(make_loan(3)) + ",extra",
        make_loan(4),
        '5,a"b\\',
    ]
    write_csv(folder / "new 100%.CSV", *lines, header="")
    write_csv(folder / "notes.txt", make_loan(6))

    assert load_new_files(landing, warehouse, NOW) == 1

    assert dict(warehouse.bronze().dtypes) == LOANS_RAW
    rows = collect_by_key(warehouse.bronze(), "id")
    assert rows.keys() == {"1", "3", "4", "5"}
    assert list(rows["1"].values()) == [
        "1",
        'a, "b"',
        " x ",
        *[None] * 148,
        "landing/new 100%.CSV",
        NOW,
    ]
    assert rows["5"]["member_id"] == 'a"b\\'
    problems = collect_by_key(warehouse.problem_lines(), "line_no")
    assert {
        line_no: (row["problem"], row["field_count"])
        for line_no, row in problems.items()
    } == {
        2: ("too_few_fields", 6),
        3: ("bad_quoting", None),
        5: ("too_many_fields", 152),
        7: ("too_few_fields", 2),
    }
    (entry,) = collect_records(warehouse.audit_log())
    assert (entry["rows_loaded"], entry["rows_rejected"], entry["status"]) == (
        4,
        1,
        "PARTIAL",
    )
    assert (
        entry["completed_at"]
        == NOW + timedelta(seconds=entry["duration_seconds"])
        > NOW
    )


def test_exact_width_rejects_short_and_long_lines(spark, folder, warehouse):
    write_csv(
        folder / "a.csv",
        make_loan(1),
        "2,short",
        format_csv_line(make_loan(3)) + ",long",
        "",
    )
    load_new_files(LandingFolder(spark, folder, exact_width=True), warehouse, NOW)
    assert column(warehouse.bronze(), "id") == ["1"]
    assert column(warehouse.problem_lines(), "is_loaded") == [False, False]
    assert column(warehouse.audit_log(), "rows_rejected") == [2]


def test_file_with_multiple_splits_skips_only_header(spark, folder, landing, warehouse):
    lines = [
        f'"{n}' if n % 97 == 0 else format_csv_line(make_loan(n))
        for n in range(2, 3000)
    ]
    write_csv(folder / "large.csv", *lines)
    write_csv(folder / "small.csv", make_loan("small"))
    settings = {
        "spark.sql.files.maxPartitionBytes": "70k",
        "spark.sql.files.openCostInBytes": "0",
    }
    with session_settings(
        spark, {**settings, "spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        splits_df = landing.lines(landing.csv_files().collect()).select("split_start")
        assert splits_df.distinct().count() > 10
        load_new_files(landing, warehouse, NOW)

    assert collect_by_key(warehouse.bronze(), "id").keys() == {
        "small",
        *(str(n) for n in range(2, 3000) if n % 97),
    }
    problems = {
        row["line_no"]: row["line_text"]
        for row in collect_records(warehouse.problem_lines())
    }
    assert problems == {n: f'"{n}' for n in range(97, 3000, 97)}


def test_each_file_loads_once_with_existing_bronze_history(
    spark, tmp_path, folder, landing
):
    history_path = write_parquet(
        tmp_path / "old.parquet",
        "loans_raw",
        [make_loan(1, _source_file="landing/a.csv")],
    )
    warehouse = Warehouse(spark, tmp_path / "warehouse", {"loans_raw": history_path})
    for name in "abcd":
        write_csv(folder / f"{name}.csv", make_loan(name))
    write_csv(folder / "unfinished.csv")

    assert load_new_files(landing, warehouse, NOW, files_per_load=3) == 4
    assert load_new_files(landing, warehouse, NOW) == 0

    write_csv(folder / "b.csv", make_loan("b"), make_loan("changed"))
    write_csv(folder / "unfinished.csv", make_loan("e"))
    assert load_new_files(landing, warehouse, NOW) == 1
    assert collect_by_key(warehouse.bronze(), "id").keys() == {"1", "b", "c", "d", "e"}
    assert len(collect_by_key(warehouse.audit_log(), "audit_id")) == 5


def test_interrupted_load_commits_nothing(folder, landing, warehouse, monkeypatch):
    def fail_publish(*_):
        raise OSError("stopped")

    write_csv(folder / "a.csv", make_loan(1))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Draft, "publish", fail_publish)
        load_new_files(landing, warehouse, NOW)
    assert warehouse.bronze().isEmpty() and warehouse.audit_log().isEmpty()

    load_new_files(landing, warehouse, NOW)
    assert column(warehouse.bronze(), "id") == ["1"]


def test_files_of_any_name_or_size_are_loaded_once_and_audited(
    folder, landing, warehouse
):
    names = [
        "_late.csv",
        ".dot.csv",
        "_fix/x.csv",
        "_metadata.csv",
        "a 6:00.csv",
        "_a/x/.b:%.csv",
    ]
    for loan_id, name in enumerate(names):
        write_csv(folder / name, make_loan(loan_id))
    (folder / "empty.csv").touch()

    assert [load_new_files(landing, warehouse, NOW) for _ in range(2)] == [7, 0]
    expected = {f"landing/{name}": 1 for name in names}
    assert (
        dict(warehouse.bronze().groupBy("_source_file").count().collect()) == expected
    )
    audit_rows = warehouse.audit_log().select("source_file", "rows_loaded").collect()
    assert sorted(audit_rows) == sorted([*expected.items(), ("landing/empty.csv", 0)])


def test_stream_batch_exceeding_files_per_load_is_fully_loaded(
    folder, landing, warehouse
):
    for name in "abc":
        write_csv(folder / f"{name}.csv", make_loan(name))
    lines_df = landing.lines(landing.csv_files().collect())
    load_stream_batch(lines_df, warehouse, NOW, files_per_load=2)
    assert sorted(column(warehouse.bronze(), "id")) == ["a", "b", "c"]


def test_load_does_not_modify_shared_session_writer_config(
    spark, folder, landing, warehouse, monkeypatch
):
    observed_settings = set()
    original_parquet = DataFrameWriter.parquet

    def spy_on_parquet(writer, path):
        observed_settings.add(
            spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None)
        )
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_on_parquet)
    write_csv(folder / "new.csv", make_loan(1))
    load_new_files(landing, warehouse, NOW)
    assert observed_settings == {None}
