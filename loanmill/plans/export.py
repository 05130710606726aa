"""CSV export of the dashboard's three downloadable reports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from loanmill.functions.expressions import to_select_exprs
from loanmill.session import run_concurrently
from loanmill.sources.releases import ReleaseStore
from loanmill.sources.schemas import to_ddl


@dataclass(frozen=True)
class ExportSpec:
    """Output file name and column mapping (``CSV header -> panel column``) for a panel."""

    file_name: str
    panel: str
    columns: dict[str, str]


EXPORTS = (
    ExportSpec(
        "portfolio_status_analysis.csv",
        "status_analysis",
        {
            "Loan Status": "status_name",
            "Performance": "performance_category",
            "Total Loans": "loans",
            "Funded ($M)": "funded_m",
            "Avg Rate (%)": "avg_rate",
            "Avg FICO": "avg_fico",
            "Outstanding ($M)": "outstanding_m",
            "Net Loss ($M)": "net_loss_m",
        },
    ),
    ExportSpec(
        "geographic_risk_summary.csv",
        "geographic_risk",
        {
            "Region": "us_region",
            "State": "state_code",
            "Loans": "loans",
            "Funded ($M)": "funded_m",
            "Default Rate (%)": "default_rate",
            "Avg FICO": "avg_fico",
            "Avg Rate (%)": "avg_rate",
            "Net Loss ($M)": "net_loss_m",
        },
    ),
    ExportSpec(
        "borrower_risk_profile.csv",
        "borrower_risk_profile",
        {
            "Loan Purpose": "purpose_name",
            "Home Ownership": "home_ownership",
            "Loans": "loans",
            "Default Rate (%)": "default_rate",
            "Avg FICO": "avg_fico",
            "Avg Income ($)": "avg_income",
        },
    ),
)

# RFC 4180 quoting and no trimming, so strings round-trip. Empty strings are "", nulls are empty fields.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class ExportFolder:
    """Versioned exports under one root. Each gets a new folder and fully replaces the previous one."""

    def __init__(self, spark: SparkSession, root: str):
        self._store = ReleaseStore(spark, root)

    def write(self, panels: Mapping[str, DataFrame]) -> dict[str, str]:
        """Write one CSV per non-empty report, sorted by ``row_no``. Return ``file name -> path``."""
        draft = self._store.draft()
        fs = self._store.files

        def write_csv(spec: ExportSpec) -> None:
            parts_folder = f"{draft.folder}/_parts/{spec.panel}"
            sorted_df = panels[spec.panel].coalesce(1).sortWithinPartitions("row_no")
            if sorted_df.isEmpty():
                return
            sorted_df.selectExpr(*to_select_exprs(spec.columns)).write.options(
                **_CSV_OPTIONS
            ).csv(parts_folder)
            (part_file,) = fs.matches(f"{parts_folder}/part-*")
            fs.rename(part_file, f"{draft.folder}/{spec.file_name}")

        run_concurrently(
            self._store.spark, [partial(write_csv, spec) for spec in EXPORTS]
        )
        draft.publish()
        return self.paths()

    def paths(self) -> dict[str, str]:
        """Return ``file name -> path`` for the current export."""
        folder = self._store.current().folder
        paths = {spec.file_name: f"{folder}/{spec.file_name}" for spec in EXPORTS}
        return {
            name: path for name, path in paths.items() if self._store.files.exists(path)
        }

    def read(self, spec: ExportSpec) -> DataFrame:
        """Read an exported CSV as string columns named after its headers, adding ``row_no``."""
        schema = to_ddl(dict.fromkeys(spec.columns, "string"))
        # Use a null sentinel that cannot occur in the data, to distinguish "" from null.
        reader = self._store.spark.read.options(
            **_CSV_OPTIONS, multiLine="true", nullValue=" \0"
        )
        df = reader.schema(schema).csv(self.paths()[spec.file_name])
        return df.selectExpr("int(monotonically_increasing_id()) + 1 AS row_no", "*")
