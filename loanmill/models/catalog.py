"""Catalog for looking up warehouse models by name."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from loanmill.models.dimensions import DIMENSIONS
from loanmill.models.marts import SLICER_GRAIN
from loanmill.models.silver import passed, rejected
from loanmill.sources.releases import Release

SILVER_MODELS = ("silver_loans", "stg_loans", "stg_loans_rejected")
STAR_MODELS = (*DIMENSIONS, "fct_loans")
MARTS = ("mart_vintage_performance", "mart_slicer_totals")
ALL_MODELS = (*SILVER_MODELS, *STAR_MODELS, *MARTS)

GOLD_KEYS = {
    **{name: [dimension.key] for name, dimension in DIMENSIONS.items()},
    "fct_loans": ["loan_id"],
    "mart_vintage_performance": ["vintage_date_key"],
    "mart_slicer_totals": SLICER_GRAIN,
}

# Silver is stored once, partitioned by DQ result; staging and quarantine are its two partitions.
SILVER_PARTITIONING = ("is_dq_passed",)
_SILVER_PARTITIONS = {"stg_loans": passed, "stg_loans_rejected": rejected}


def get_layer(model: str) -> str:
    return "SILVER" if model in SILVER_MODELS else "GOLD"


def get_audit_name(model: str) -> str:
    """Return the model's name in the audit log, e.g. ``GOLD.FCT_LOANS``."""
    return f"{get_layer(model)}.{model.upper()}"


def _available_models(tables: Collection[str]) -> list[str]:
    silver_models = SILVER_MODELS if "silver_loans" in tables else ()
    return [name for name in ALL_MODELS if name in tables or name in silver_models]


class StoredModels(dict):
    """A lazily loaded ``name -> DataFrame`` mapping of the models in one release."""

    def __init__(self, release: Release):
        super().__init__()
        self.release = release

    def __missing__(self, name: str) -> DataFrame:
        if name in _SILVER_PARTITIONS:
            self[name] = _SILVER_PARTITIONS[name](self["silver_loans"])
        else:
            self[name] = self.release.table(name)
        return self[name]

    def available(self) -> list[str]:
        """Return the names of the models in the release."""
        return _available_models(self.release.tables)

    def rebuilt(self) -> list[str]:
        """Return the names of the models that this release fully rebuilt."""
        tables = self.release.tables
        current_release_only = [self.release.number]
        return _available_models(
            [name for name in tables if tables[name].releases == current_release_only]
        )

    def row_count(self, name: str) -> int:
        """Return the row count recorded at publish time, falling back to counting the rows."""
        recorded_counts = self.release.bookmarks.get("row_counts", {})
        return recorded_counts[name] if name in recorded_counts else self[name].count()

    def register_views(self) -> None:
        """Register each available model as a temp view under its own name."""
        for name in self.available():
            self[name].createOrReplaceTempView(name)
