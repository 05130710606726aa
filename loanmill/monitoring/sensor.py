"""File sensor that polls the landing folder and requests runs for new files.

The folder is polled every 30 seconds. A poll that lists any non-CSV file is blocked. Any other
poll picks up, as one run, all listed files that no earlier poll picked up.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from loanmill.functions.dates import to_epoch_seconds, from_epoch_seconds
from loanmill.functions.expressions import literal, to_named_columns
from loanmill.monitoring.landing import IS_CSV
from loanmill.operators.lookup import skew_aware_join
from loanmill.operators.running import with_running_aggregate
from loanmill.session import run_concurrently
from loanmill.sources.releases import ReleaseStore

POLL_SECONDS = 30

_EPOCH = datetime(1970, 1, 1)
_POLL_INTERVAL = timedelta(seconds=POLL_SECONDS)


@dataclass(frozen=True)
class SensorReport:
    """The result of evaluating a range of polls.

    ``picked_up`` has ``file_name`` and ``picked_up_at``. ``blockers`` has ``file_name``,
    ``first_blocked_at``, ``blocked_polls`` and ``is_blocking`` (true if present at the last poll).
    """

    picked_up: DataFrame
    blockers: DataFrame

    def alert(self) -> str | None:
        """Return a message listing the files currently blocking runs, or None if there are none."""
        active_blockers = (
            self.blockers.filter("is_blocking").orderBy("file_name").toLocalIterator()
        )
        names = ", ".join(row.file_name for row in active_blockers)
        return f"Runs are held back by these non-CSV files: {names}" if names else None


class LandingSensor:
    """A sensor that persists its last poll and seen files in ``state_folder`` across restarts."""

    def __init__(self, spark: SparkSession, state_folder: str):
        self._store = ReleaseStore(spark, state_folder)

    @contextmanager
    def advance(self, files: DataFrame, until: datetime) -> Iterator[SensorReport]:
        """Evaluate every poll after the last committed one, up to and including ``until``.

        ``files`` is the folder's history or just its current listing. Polls are not iterated one
        by one: only those at which a file is added or removed are examined.

        Files are marked as seen only when the ``with`` block exits without an error, so a failed
        run is requested again.
        """
        draft = self._store.draft()
        previous_poll = draft.bookmarks.get("last_poll")
        last_poll = (until - _EPOCH) // _POLL_INTERVAL
        poll_ranges = _get_poll_ranges(files, previous_poll, last_poll)
        if "seen_files" in draft.tables:
            poll_ranges = poll_ranges.join(
                draft.table("seen_files"), "file_name", "left_anti"
            )

        run_concurrently(
            files.sparkSession,
            [
                lambda: draft.upsert(
                    "seen_files", _get_pickups(poll_ranges), "file_name"
                ),
                lambda: draft.replace(
                    "blockers", _get_blockers(poll_ranges, last_poll)
                ),
            ],
        )
        yield SensorReport(draft.written("seen_files"), draft.table("blockers"))
        draft.publish(
            last_poll=(
                last_poll if previous_poll is None else max(last_poll, previous_poll)
            )
        )
        self._store.compact()

    def pickups(self, files: DataFrame) -> DataFrame:
        """Return each CSV file's pickup time and batch size, both null if it was not picked up."""
        seen_files = self._store.current().table("seen_files")
        batch_sizes = seen_files.groupBy("picked_up_at").agg(
            *to_named_columns(files_in_run="count(*)")
        )
        csv_files = files.filter(IS_CSV).select("file_name")
        return csv_files.join(
            skew_aware_join(seen_files, batch_sizes, ["picked_up_at"]),
            "file_name",
            "left",
        )


def get_blocking_files(files: DataFrame, until: datetime) -> DataFrame:
    """Return the ``blockers`` that a sensor would report for all polls up to ``until``."""
    last_poll = (until - _EPOCH) // _POLL_INTERVAL
    return _get_blockers(_get_poll_ranges(files, None, last_poll), last_poll)


def get_latest_poll_time(now: datetime) -> datetime:
    """Return the time of the latest poll at or before ``now``."""
    return now - (now - _EPOCH) % _POLL_INTERVAL


def _poll_time(poll_col: str) -> str:
    return from_epoch_seconds(f"{poll_col} * {POLL_SECONDS}")


def _get_poll_ranges(
    files: DataFrame, previous_poll: int | None, last_poll: int
) -> DataFrame:
    """Return the polls ``[first_poll, end_poll)`` that list each file, numbered from the epoch."""

    def ceil_to_poll(timestamp_col: str) -> str:
        return (
            f"CAST(ceil({to_epoch_seconds(timestamp_col)} / {POLL_SECONDS}) AS BIGINT)"
        )

    return files.selectExpr(
        "file_name",
        f"{IS_CSV} AS is_csv",
        f"greatest({ceil_to_poll('arrived_at')}, {literal(previous_poll)} + 1) AS first_poll",
        f"least({ceil_to_poll('removed_at')}, {last_poll + 1}) AS end_poll",
    ).filter("first_poll < end_poll")


def _get_pickups(poll_ranges: DataFrame) -> DataFrame:
    """Return each CSV file with the first unblocked poll that lists it, if there is one."""
    blocker_deltas = (
        poll_ranges.selectExpr(
            "stack(2, first_poll, 1, end_poll, -1) AS (poll, change)", "is_csv"
        )
        .filter("change = 1 OR NOT is_csv")
        .groupBy("poll")
        .agg(*to_named_columns(change="sum(if(is_csv, 0, change))"))
    )
    polls = with_running_aggregate(blocker_deltas, "blockers", "sum", "change", "poll")
    polls = with_running_aggregate(
        polls, "next_free", "min", "if(blockers = 0, poll, NULL)", desc("poll")
    )
    return (
        poll_ranges.filter("is_csv")
        .join(polls.selectExpr("poll AS first_poll", "next_free"), "first_poll")
        .filter("next_free < end_poll")
        .selectExpr("file_name", f"{_poll_time('next_free')} AS picked_up_at")
    )


def _get_blockers(poll_ranges: DataFrame, last_poll: int) -> DataFrame:
    return poll_ranges.filter("NOT is_csv").selectExpr(
        "file_name",
        f"{_poll_time('first_poll')} AS first_blocked_at",
        "end_poll - first_poll AS blocked_polls",
        f"end_poll > {last_poll} AS is_blocking",
    )
