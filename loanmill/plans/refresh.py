"""Scheduled entry point: ingest new landing files, then rebuild, test and publish the warehouse."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial
from typing import TypeVar

from loanmill.models.catalog import ALL_MODELS, StoredModels
from loanmill.monitoring.sensor import LandingSensor, get_latest_poll_time
from loanmill.plans.audit import (
    BRONZE,
    DASHBOARD_TABLE,
    AuditStep,
    Table,
    get_audit_table,
)
from loanmill.plans.build import build
from loanmill.plans.load import load_new_files
from loanmill.plans.warehouse import Warehouse
from loanmill.reports.dashboard import dashboard, publish_panels
from loanmill.sources.landing import LandingFolder
from loanmill.sources.releases import ReleaseStore

log = logging.getLogger(__name__)

T = TypeVar("T")


@dataclass(frozen=True)
class RetryPolicy:
    """Retry limit and delay for a failed step, and the alert callback used once retries run out."""

    retries: int = 2
    delay: timedelta = timedelta(seconds=30)
    alert: Callable[[str], None] = log.error


def refresh(
    landing: LandingFolder,
    warehouse: Warehouse,
    run_time: datetime,
    retry_policy: RetryPolicy = RetryPolicy(),
    panels: ReleaseStore | None = None,
) -> StoredModels:
    """Load the new landing files and, if that succeeds, rebuild Silver and Gold.

    If a ``panels`` store is given, the full dashboard is then published to it from the new Gold.
    Each step publishes atomically, so an interrupted run leaves the previously published models
    and panels in place and is safe to rerun.
    """
    timer_start = time.monotonic()

    def run_with_retries(
        step_name: str, action: Callable[[datetime], T], tables: Collection[Table]
    ) -> T:
        failures = 0
        while True:
            # Give each attempt its own start time so the audit log shows attempts in order.
            started_at = run_time + timedelta(
                seconds=round(time.monotonic() - timer_start, 3)
            )
            step = AuditStep(warehouse, started_at)
            try:
                return action(started_at)
            except Exception as error:
                failures += 1
                log.warning(
                    "Attempt %d of the %s failed", failures, step_name, exc_info=True
                )
                _record_failure(step, tables)
                if failures > retry_policy.retries:
                    retry_policy.alert(
                        f"The {step_name} of the refresh at {run_time} failed: {error}"
                    )
                    raise
                time.sleep(retry_policy.delay.total_seconds())

    load_files = partial(load_new_files, landing, warehouse, run_time)
    run_with_retries(
        "load", lambda started_at: load_files(started_at=started_at), [BRONZE]
    )
    model_tables = [get_audit_table(name) for name in ALL_MODELS]
    models = run_with_retries(
        "build",
        lambda started_at: build(warehouse, run_time, started_at=started_at),
        model_tables,
    )
    if panels is not None:
        run_with_retries(
            "publication",
            lambda _: publish_panels(dashboard(models), panels),
            [DASHBOARD_TABLE],
        )
    return models


def refresh_on_arrival(
    sensor: LandingSensor,
    landing: LandingFolder,
    warehouse: Warehouse,
    now: datetime,
    retry_policy: RetryPolicy = RetryPolicy(),
    panels: ReleaseStore | None = None,
) -> bool:
    """Poll the landing folder once and refresh if files are picked up. Return whether a refresh ran.

    While any non-CSV file is present, nothing is picked up and an alert lists the offending files.
    """
    poll_time = get_latest_poll_time(now)
    with sensor.advance(landing.listing(poll_time), poll_time) as report:
        if alert := report.alert():
            retry_policy.alert(alert)
        if report.picked_up.isEmpty():
            return False
        refresh(landing, warehouse, now, retry_policy, panels)
        return True


def _record_failure(step: AuditStep, tables: Collection[Table]) -> None:
    """Audit a failure on a best-effort basis, so a write error cannot mask the original exception."""
    try:
        step.log_failure(tables)
    except Exception:
        log.exception("The failure could not be written to the audit log")
