"""Warehouse storage layout and table access."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from loanmill.models.catalog import StoredModels
from loanmill.operators.frames import create_empty_df
from loanmill.sources.filesystem import FileSystem, resolve_existing_path
from loanmill.sources.releases import ReleaseStore
from loanmill.sources.schemas import SCHEMAS, to_ddl

_INHERITABLE_TABLES = ("loans_raw", "audit_log")


class Warehouse:
    """All pipeline tables stored under one root folder.

    ``loads/`` holds the data appended by each load, ``models/`` the Silver and Gold tables, and
    ``failures/`` the audit entries of failed steps. At most one load and one build may run at a time.

    ``history`` maps ``loans_raw`` or ``audit_log`` to the path of an existing Parquet table to
    inherit. These tables are read in place and never modified; their paths persist across runs.
    """

    def __init__(
        self, spark: SparkSession, root: str, history: Mapping[str, str] | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.history = self._remembered(history or {})
        self.load_store = ReleaseStore(spark, f"{self.root}/loads")
        self.model_store = ReleaseStore(spark, f"{self.root}/models")
        self.failure_store = ReleaseStore(spark, f"{self.root}/failures")
        self.stores = (self.load_store, self.model_store, self.failure_store)

    def bronze(self) -> DataFrame:
        """Return all Bronze records loaded so far."""
        return self._appended("loans_raw", self.load_store)

    def bronze_paths(self) -> list[str]:
        """Return streaming source paths that cover all current and future published Bronze files."""
        return [*self._history_paths("loans_raw"), self.load_store.pattern("loans_raw")]

    def bronze_folders(self, release_numbers: Iterable[int]) -> list[str]:
        """Return the inherited Bronze path, if any, and the Bronze folders of the given load releases."""
        folders = (
            f"{self.load_store.folder(number)}/loans_raw" for number in release_numbers
        )
        return [
            *self._history_paths("loans_raw"),
            *filter(self.load_store.files.exists, folders),
        ]

    def problem_lines(self) -> DataFrame:
        """Return the quarantined landing lines that were rejected or had the wrong field count."""
        return self._appended("problem_lines", self.load_store)

    def audit_log(self) -> DataFrame:
        """Return the audit log, with one entry per loaded file, built model and failed step."""
        return self._appended("audit_log", *self.stores)

    def models(self) -> StoredModels:
        """Return the latest published Silver and Gold models."""
        return StoredModels(self.model_store.current())

    def inherited(self, name: str) -> DataFrame:
        """Return a table's rows that predate the warehouse, or an empty DataFrame if it has no history."""
        return self.read(name, self._history_paths(name))

    def read(self, name: str, paths: list[str]) -> DataFrame:
        """Read an append-only table from the given files and folders."""
        if not paths:
            return create_empty_df(self.spark, SCHEMAS[name])
        reader = self.spark.read.schema(to_ddl(SCHEMAS[name]))
        return reader.option("recursiveFileLookup", "true").parquet(*paths)

    def _remembered(self, requested_history: Mapping[str, str]) -> dict[str, str]:
        """Return all history paths, persisting new ones so later rebuilds cannot accidentally omit them."""
        if unknown := set(requested_history) - set(_INHERITABLE_TABLES):
            raise ValueError(
                f"Only {_INHERITABLE_TABLES} can have a history, not {sorted(unknown)}"
            )
        fs = FileSystem(self.spark, self.root)
        history = {}
        for name in _INHERITABLE_TABLES:
            pointer_file = f"{self.root}/history/{name}"
            path = (
                resolve_existing_path(self.spark, requested_history[name])
                if name in requested_history
                else None
            )
            if fs.exists(pointer_file):
                history[name] = fs.read_text(pointer_file)
                if path not in (None, history[name]):
                    raise ValueError(
                        f"{name} already continues {history[name]}, not {path}"
                    )
            elif path is not None:
                fs.write_text(pointer_file, path)
                history[name] = path
        return history

    def _history_paths(self, name: str) -> list[str]:
        return [str(self.history[name])] if name in self.history else []

    def _appended(self, name: str, *stores: ReleaseStore) -> DataFrame:
        release_globs = [
            store.pattern(name) for store in stores if store.current().number
        ]
        return self.read(name, self._history_paths(name) + release_globs)
