"""The command line: one command per job, for a scheduler or a person to call."""

from __future__ import annotations

import argparse
import csv
import logging
import re
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from loanmill.models.catalog import ALL_MODELS
from loanmill.monitoring.sensor import LandingSensor
from loanmill.plans.build import build
from loanmill.plans.export import ExportFolder
from loanmill.plans.inventory import model_inventory
from loanmill.plans.load import load_new_files
from loanmill.plans.merge import merge_new_loads
from loanmill.plans.refresh import refresh, refresh_on_arrival
from loanmill.plans.warehouse import Warehouse
from loanmill.quality.checks import DataTestError, enforce_checks
from loanmill.reports.dashboard import dashboard, publish_panels
from loanmill.reports.mart_views import compute_breakdowns
from loanmill.reports.slicers import (
    SLICER_COLUMNS,
    Slicers,
    slicer_options,
    read_dimension_members,
)
from loanmill.session import build_session
from loanmill.sources.landing import LandingFolder
from loanmill.sources.releases import ReleaseStore
from loanmill.streaming.ingest import start_bronze_load, start_fact_upsert
from loanmill.streaming.runner import StreamOptions, read_bronze_stream, utc_now

log = logging.getLogger("loanmill")


class Job:
    """The commands, over the warehouse and options of one invocation."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self.spark = spark
        self.options = options
        self.run_time = options.run_time or utc_now()
        history = {
            "loans_raw": options.bronze_history,
            "audit_log": options.audit_history,
        }
        self.warehouse = Warehouse(
            spark,
            options.warehouse,
            {name: path for name, path in history.items() if path},
        )

    def refresh(self) -> None:
        """Load new landing files, rebuild and test Silver and Gold, and publish the panels."""
        models = refresh(
            self._landing(), self.warehouse, self.run_time, panels=self._panels()
        )
        _print_rows(model_inventory(models, self.warehouse.bronze()))

    def sense(self) -> None:
        """Poll the landing folder once; refresh if it has new files and all are CSV."""
        sensor = LandingSensor(self.spark, f"{self.warehouse.root}/sensor")
        refresh_on_arrival(
            sensor,
            self._landing(),
            self.warehouse,
            self.run_time,
            panels=self._panels(),
        )

    def load(self) -> None:
        """Load new landing files into Bronze."""
        load_new_files(self._landing(), self.warehouse, self.run_time)

    def build(self) -> None:
        """Rebuild and test Silver and Gold from all of Bronze."""
        build(self.warehouse, self.run_time, self.options.select)

    def merge(self) -> None:
        """Merge only the newly loaded Bronze rows into Silver and Gold."""
        merge_new_loads(self.warehouse, self.run_time)

    def test(self) -> None:
        """Run the data tests on the published models."""
        models = self.warehouse.models()
        log.info(
            "All data tests passed: %s",
            enforce_checks(models, models.available() or ALL_MODELS),
        )

    def dashboard(self) -> None:
        """Print the slicers' choices and every panel of a selection, or publish them."""
        gold = self.warehouse.models()
        panels = {"slicer_options": slicer_options(read_dimension_members(gold))}
        panels |= dashboard(gold, self._slicers())
        if self.options.to:
            print(
                publish_panels(panels, ReleaseStore(self.spark, self.options.to)).folder
            )
            return
        for name, panel in panels.items():
            print(name)
            _print_rows(panel)

    def kpis(self) -> None:
        """Print a selection's headline figures and their breakdowns, from the slicer mart alone."""
        mart = self.warehouse.models()["mart_slicer_totals"]
        _print_rows(
            compute_breakdowns(mart, self._slicers()).orderBy("breakdown", "label")
        )

    def export(self) -> None:
        """Export the status, geographic and borrower reports of a selection as CSV."""
        panels = dashboard(self.warehouse.models(), self._slicers())
        for path in ExportFolder(self.spark, self.options.to).write(panels).values():
            print(path)

    def stream_load(self) -> None:
        """Load landing files into Bronze as they arrive."""
        start_bronze_load(
            self._landing(), self.warehouse, self._stream("load")
        ).awaitTermination()

    def stream_merge(self) -> None:
        """Merge Bronze rows into Silver and Gold as they are loaded."""
        rows = read_bronze_stream(self.spark, *self.warehouse.bronze_paths())
        start_fact_upsert(
            rows, self.warehouse, self._stream("merge")
        ).awaitTermination()

    def superseded(self) -> None:
        """List the model folders that are no longer in use and may be expired."""
        for folder in self.warehouse.model_store.superseded_folders():
            print(folder)

    def report(self, error: DataTestError) -> None:
        """Store all rows that made data tests fail, and print where, with the first few."""
        draft = ReleaseStore(self.spark, f"{self.warehouse.root}/violations").draft()
        tables = {test: re.sub(r"\W+", "_", test) for test in error.violations}
        for test, rows in error.violations.items():
            draft.append(tables[test], rows)
        release = draft.publish()
        for test, table in tables.items():
            print(f"{test}: {release.folder}/{table}")
            release.appended(table).show(truncate=False)

    def _panels(self) -> ReleaseStore | None:
        return (
            ReleaseStore(self.spark, self.options.panels)
            if self.options.panels
            else None
        )

    def _landing(self) -> LandingFolder:
        return LandingFolder(
            self.spark, self.options.landing, exact_width=self.options.exact_width
        )

    def _slicers(self) -> Slicers:
        return Slicers(
            **{
                field.name: getattr(self.options, field.name)
                for field in fields(Slicers)
            }
        )

    def _stream(self, name: str) -> StreamOptions:
        checkpoint = f"{self.warehouse.root}/checkpoints/{name}"
        return StreamOptions(
            checkpoint, self.options.every, lambda: self.options.run_time or utc_now()
        )


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data test failed."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    job = Job(build_session(f"loanmill {options.command}"), options)
    try:
        options.run(job)
    except DataTestError as error:
        log.error("%s", error)
        job.report(error)
        return 1
    return 0


def _print_rows(rows: DataFrame) -> None:
    """Print every row, separated by tabs, fetching one partition at a time."""
    output = csv.writer(sys.stdout, "excel-tab", lineterminator="\n")
    output.writerow(rows.columns)
    output.writerows(rows.toLocalIterator())


def _build_parser() -> argparse.ArgumentParser:
    common, landing, slicers, stream = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    common.add_argument(
        "--run-time", type=datetime.fromisoformat, help="default: now, in UTC"
    )
    common.add_argument("--bronze-history", help="an existing Bronze table to continue")
    common.add_argument("--audit-history", help="an existing audit log to continue")
    landing.add_argument(
        "--landing", required=True, help="folder into which CSV files are dropped"
    )
    landing.add_argument(
        "--exact-width", action="store_true", help="reject short and long lines"
    )
    stream.add_argument(
        "--every", help="such as '30 seconds'; default: catch up, then stop"
    )
    slicers.add_argument("--start-date", type=date.fromisoformat)
    slicers.add_argument("--end-date", type=date.fromisoformat)
    for slicer in SLICER_COLUMNS:
        kind = int if slicer in ("vintage_years", "terms") else str
        slicers.add_argument(
            f"--{slicer.replace('_', '-')}", nargs="+", type=kind, default=()
        )

    parser = argparse.ArgumentParser(prog="loanmill", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        own = commands.add_parser(name, help=run.__doc__, parents=[common, *parents])
        own.set_defaults(run=run)
        return own

    for scheduled in (Job.refresh, Job.sense):
        command(scheduled, landing).add_argument(
            "--panels", help="folder to publish the panels in"
        )
    command(Job.load, landing)
    command(Job.build).add_argument(
        "--select", nargs="+", choices=ALL_MODELS, default=ALL_MODELS
    )
    command(Job.merge)
    command(Job.test)
    command(Job.dashboard, slicers).add_argument(
        "--to", help="folder to publish the panels in"
    )
    command(Job.kpis, slicers)
    command(Job.export, slicers).add_argument(
        "--to", required=True, help="folder of the exports"
    )
    command(Job.stream_load, landing, stream)
    command(Job.stream_merge, stream)
    command(Job.superseded)
    return parser
