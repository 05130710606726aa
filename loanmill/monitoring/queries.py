"""Monitoring queries for the landing files, loads and builds recorded in a data directory."""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from loanmill.monitoring import landing, loads
from loanmill.monitoring.sensor import LandingSensor, get_blocking_files
from loanmill.session import create_scratch_folder
from loanmill.sources.tables import SNAPSHOT_TIME, read_table

log = logging.getLogger(__name__)


def landing_sensor(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each CSV file's pickup time and batch size, and log any blocking files."""
    files = read_table(spark, data_dir, "landing_files")
    sensor = LandingSensor(spark, create_scratch_folder(spark, "sensor"))
    with sensor.advance(files, now) as report:
        for blocker in report.blockers.toLocalIterator():
            level = logging.WARNING if blocker.is_blocking else logging.INFO
            log.log(
                level,
                "%s has blocked %d polls",
                blocker.file_name,
                blocker.blocked_polls,
            )
    return sensor.pickups(files)


def landing_blockers(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return each non-CSV file that has blocked polls, with start time, poll count and status."""
    return get_blocking_files(read_table(spark, data_dir, "landing_files"), now)


def new_files(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the CSV files in the landing folder that are not yet loaded into Bronze."""
    files = read_table(spark, data_dir, "landing_files")
    return landing.get_new_files(files, read_table(spark, data_dir, "loans_raw"), now)


def landing_readiness(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Report whether the landing folder is ready for a run and when its oldest blocker arrived."""
    return landing.check_readiness(read_table(spark, data_dir, "landing_files"), now)


def landing_rejects(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the non-CSV files with the CSV arrivals they blocked, and log folder readiness."""
    is_ready = landing_readiness(spark, data_dir, now).first().is_fit_for_run
    log.info("The landing folder is %s for a run", "fit" if is_ready else "not fit")
    return landing.landing_rejects(read_table(spark, data_dir, "landing_files"), now)


def load_history(
    spark: SparkSession,
    data_dir: str,
    end: datetime | None = None,
    period: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return the Bronze loads in a period, by default the loader's last hour of activity."""
    return loads.load_history(read_table(spark, data_dir, "audit_log"), end, period)


def load_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze row counts before and after each load, with the number of new loans."""
    return loads.load_delta(read_table(spark, data_dir, "loans_raw"))


def layer_audit_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's logged row count change and failure count between successful builds."""
    return loads.layer_changes(read_table(spark, data_dir, "audit_log"))
