"""Tests for building, merging and refreshing a warehouse, including failed runs."""

from datetime import date, datetime, timedelta

import pytest

from loanmill.models import fact
from loanmill.models.catalog import ALL_MODELS
from loanmill.models.star import star_join
from loanmill.monitoring.loads import layer_changes
from loanmill.monitoring.sensor import LandingSensor
from loanmill.plans.build import build
from loanmill.plans.load import load_new_files
from loanmill.plans.refresh import RetryPolicy, refresh, refresh_on_arrival
from loanmill.plans.warehouse import Warehouse
from loanmill.quality.checks import DataTestError
from loanmill.reports.dashboard import panel_metrics
from loanmill.sources.landing import LandingFolder
from loanmill.sources.releases import ReleaseStore
from tests.support import (
    NOW,
    collect_by_key,
    column,
    make_loan,
    write_csv,
    write_parquet,
)

FEBRUARY = datetime(2021, 2, 1)


def fail(*_, **__):
    raise OSError("storage is down")


@pytest.fixture
def deliver(tmp_path):
    return lambda name, *rows: write_parquet(
        tmp_path / "bronze" / f"{name}.parquet", "loans_raw", rows
    )


@pytest.fixture
def warehouse(spark, tmp_path, deliver):
    deliver(
        "first", make_loan(1), make_loan(2, purpose="wedding"), make_loan(3, grade="Z")
    )
    return Warehouse(spark, tmp_path / "warehouse", {"loans_raw": tmp_path / "bronze"})


@pytest.fixture
def landing(spark, tmp_path):
    write_csv(
        tmp_path / "landing" / "b.csv",
        make_loan(1, grade="Z"),
        make_loan(3),
        make_loan(4),
    )
    return LandingFolder(spark, tmp_path / "landing")


def test_build_is_not_published_when_data_tests_fail(warehouse, deliver, monkeypatch):
    build(warehouse, NOW, ["fct_loans"])
    deliver("second", make_loan(4))
    monkeypatch.setattr(
        "loanmill.plans.build.fct_loans",
        lambda loans_df, run_time: fact.fct_loans(loans_df.union(loans_df), run_time),
    )
    with pytest.raises(DataTestError) as exc_info:
        build(warehouse, NOW, ["fct_loans"])

    duplicates_df = exc_info.value.violations["unique on fct_loans.loan_id"]
    assert sorted(column(duplicates_df, "loan_id")) == ["1", "1", "2", "2", "4", "4"]
    assert collect_by_key(warehouse.models()["fct_loans"], "loan_id").keys() == {
        "1",
        "2",
    }


def test_warehouse_persists_and_validates_history_paths(spark, tmp_path, warehouse):
    assert Warehouse(spark, warehouse.root).bronze().count() == 3
    with pytest.raises(ValueError, match="already continues"):
        Warehouse(spark, warehouse.root, {"loans_raw": tmp_path})
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, warehouse.root, {"audit_log": tmp_path / "mistyped"})


def test_build_rejects_unknown_models(warehouse):
    with pytest.raises(ValueError, match="dim_weather"):
        build(warehouse, NOW, ["dim_weather"])


def test_partial_builds_keep_loan_counts_consistent_across_models(warehouse, deliver):
    build(warehouse, NOW)
    deliver("new state", make_loan(4, addr_state="NY"))
    for selected_model, expected_count in [("fct_loans", 2), ("stg_loans", 3)]:
        models = build(warehouse, NOW, [selected_model])
        tables = (models["stg_loans"], models["fct_loans"], star_join(models))
        assert [df.count() for df in tables] == [expected_count] * 3


def test_retry_is_logged_after_failure_and_panels_update_only_on_success(
    spark, tmp_path, warehouse, landing, monkeypatch
):
    panel_store = ReleaseStore(spark, tmp_path / "panels")
    no_delay_policy = RetryPolicy(delay=timedelta(0))
    attempts = iter([fail, build, fail, fail, fail])
    monkeypatch.setattr(
        "loanmill.plans.refresh.build",
        lambda *args, **kwargs: next(attempts)(*args, **kwargs),
    )
    refresh(landing, warehouse, NOW, no_delay_policy, panel_store)
    assert set(column(layer_changes(warehouse.audit_log()), "failures_since")) == {1}

    write_csv(tmp_path / "landing" / "c.csv", make_loan(5))
    with pytest.raises(OSError):
        refresh(landing, warehouse, NOW, no_delay_policy, panel_store)
    kpis_df = panel_metrics(panel_store.current()).filter("panel = 'portfolio_kpis'")
    assert column(kpis_df, "loans") == [3]


def test_refresh_adds_and_removes_gold_loans_and_logs_every_step(warehouse, landing):
    for _ in range(2):
        models = refresh(landing, warehouse, NOW)
        assert warehouse.bronze().count() == 6
        assert collect_by_key(models["fct_loans"], "loan_id").keys() == {"2", "3", "4"}
        assert column(models["stg_loans_rejected"], "loan_id") == ["1"]

    entries = collect_by_key(warehouse.audit_log(), "audit_id").values()
    assert len(entries) == 1 + 2 * len(ALL_MODELS)
    counts = {
        entry["table_name"]: (entry["rows_loaded"], entry["rows_rejected"])
        for entry in entries
    }
    assert (
        counts["LOANS_RAW"],
        counts["SILVER.STG_LOANS"],
        counts["GOLD.DIM_PURPOSE"],
    ) == (
        (3, 0),
        (3, 1),
        (2, 0),
    )


def test_failed_load_retries_twice_then_alerts_and_skips_build(
    warehouse, landing, monkeypatch
):
    alerts = []
    monkeypatch.setattr("loanmill.plans.refresh.load_new_files", fail)
    with pytest.raises(OSError):
        refresh(
            landing,
            warehouse,
            NOW,
            RetryPolicy(delay=timedelta(0), alert=alerts.append),
        )

    assert column(warehouse.audit_log(), "status") == ["FAILED"] * 3
    assert len(alerts) == 1 and "storage is down" in alerts[0]
    assert warehouse.models().available() == []


def test_sensor_blocks_on_non_csv_files_and_retriggers_after_failure(
    spark, tmp_path, warehouse, landing, monkeypatch
):
    alerts, refresh_calls = [], []

    def poll(minute: int) -> bool:
        sensor = LandingSensor(spark, tmp_path / "sensor")
        now = NOW + timedelta(minutes=minute, seconds=7)
        return refresh_on_arrival(
            sensor, landing, warehouse, now, RetryPolicy(alert=alerts.append)
        )

    upload_path = tmp_path / "landing" / "c.csv.tmp"
    upload_path.touch()
    notes_path = tmp_path / "landing" / "_notes.xlsx"
    notes_path.touch()
    monkeypatch.setattr("loanmill.plans.refresh.refresh", fail)
    assert not poll(0)
    assert "landing/_notes.xlsx, landing/c.csv.tmp" in alerts.pop()

    upload_path.rename(upload_path.with_suffix(""))
    notes_path.rename(notes_path.with_suffix(".csv"))
    with pytest.raises(OSError):
        poll(1)
    monkeypatch.setattr(
        "loanmill.plans.refresh.refresh", lambda *args: refresh_calls.append(args)
    )
    assert poll(2)
    assert not poll(3)
    assert (len(refresh_calls), alerts) == (1, [])
