"""Tests for sensor restarts, timelines that span partitions, and load history time ranges."""

from datetime import datetime, timedelta

import pytest

from loanmill.monitoring import loads, queries
from loanmill.monitoring.sensor import LandingSensor
from loanmill.plain_sql import PlainSql
from loanmill.sources.tables import read_table
from tests.support import (
    NOW,
    SqlResultCache,
    assert_same_rows,
    collect_by_key,
    column,
    collect_records,
)


def at(seconds: float) -> datetime:
    return datetime(2021, 6, 1) + timedelta(seconds=seconds)


def test_files_are_picked_up_at_first_unblocked_poll(spark, tmp_path, table):
    file_intervals = {
        "on the dot.csv": (0, None),
        "stray.txt": (10, 61),
        "overlapping.tmp": (80, 120),
        "held.CSV": (1, None),
        "also held.csv": (100, None),
        "withdrawn.csv": (40, 120),
        "between polls.xlsx": (121, 149),
        "after.csv": (122, None),
    }
    files_df = table(
        "landing_files",
        (
            {"file_name": name, "arrived_at": at(start), "removed_at": end and at(end)}
            for name, (start, end) in file_intervals.items()
        ),
    )
    sensor = LandingSensor(spark, tmp_path)
    with sensor.advance(files_df, at(300)) as report:
        blocked_polls = {
            row["file_name"]: row["blocked_polls"]
            for row in collect_records(report.blockers)
        }
        assert blocked_polls == {"stray.txt": 2, "overlapping.tmp": 1}
        assert report.alert() is None

    pickups = collect_by_key(sensor.pickups(files_df), "file_name")
    assert {
        name: (row["picked_up_at"], row["files_in_run"])
        for name, row in pickups.items()
    } == {
        "on the dot.csv": (at(0), 1),
        "held.CSV": (at(120), 2),
        "also held.csv": (at(120), 2),
        "withdrawn.csv": (None, None),
        "after.csv": (at(150), 1),
    }


def test_sensor_resumes_from_checkpoint_after_restart(spark, tmp_path, data_folder):
    files_df = read_table(spark, data_folder("awkward"), "landing_files")
    for end_time in (datetime(2021, 3, 14, 2, 4, 40), datetime(2021, 6, 28), NOW):
        sensor = LandingSensor(spark, tmp_path)
        with sensor.advance(files_df, end_time) as report:
            assert not report.picked_up.isEmpty()
    assert_same_rows(
        sensor.pickups(files_df), queries.landing_sensor(spark, data_folder("awkward"))
    )


@pytest.mark.usefixtures("one_or_many_partitions")
@pytest.mark.parametrize(
    "name", ["landing_sensor", "landing_rejects", "load_delta", "layer_audit_changes"]
)
def test_timelines_match_reference_sql_across_partitions(spark, data_folder, name):
    data_dir = data_folder("awkward")
    expected = SqlResultCache(data_dir, PlainSql())[name]
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)


def test_load_history_period_bounds_are_inclusive(table):
    entries = (
        {
            "audit_id": second,
            "layer": "BRONZE",
            "table_name": "LOANS_RAW",
            "started_at": at(second),
        }
        for second in range(6)
    )
    history_df = loads.load_history(
        table("audit_log", entries), end=at(4), period=timedelta(seconds=2)
    )
    assert sorted(column(history_df, "audit_id")) == [2, 3, 4]


def test_alert_lists_all_blocking_files(spark, tmp_path, table):
    names = [f"stray {number}.xlsx" for number in range(25)]
    files_df = table(
        "landing_files", ({"file_name": name, "arrived_at": at(0)} for name in names)
    )
    with LandingSensor(spark, tmp_path).advance(files_df, at(0)) as report:
        assert report.alert().endswith(", ".join(sorted(names)))
