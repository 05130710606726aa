"""Tests for slicers, the single-pass dashboard and CSV exports."""

import csv
from datetime import date

import pytest

from loanmill.models.catalog import STAR_MODELS
from loanmill.models.star import STAR_COLUMNS, build_flat_star, star_join
from loanmill.plans.data_folder import build_scratch_models, read_valid_loans
from loanmill.plans.export import EXPORTS, ExportFolder
from loanmill.reports import panels, queries
from loanmill.reports.dashboard import dashboard, panel_summary, publish_panels
from loanmill.reports.slicers import Slicers, slicer_options, read_dimension_members
from loanmill.sources.releases import ReleaseStore
from tests.support import assert_same_rows, collect_by_key, column, collect_records

SAMPLE_SLICERS = Slicers(
    start_date=date(2006, 1, 1), end_date=date(2021, 3, 1), grades=list("ABCDEF")
)
NO_MATCH_SLICERS = Slicers(regions=["Atlantis"])


@pytest.fixture(scope="module")
def data_dir(data_folder):
    return data_folder("awkward")


@pytest.fixture(scope="module")
def gold(spark, data_dir):
    return build_scratch_models(spark, data_dir, *STAR_MODELS, "mart_slicer_totals")


def test_flat_star_matches_star_join(spark, data_dir, gold):
    flat_df = build_flat_star(read_valid_loans(spark, data_dir))
    assert_same_rows(flat_df.select(STAR_COLUMNS), star_join(gold).select(STAR_COLUMNS))


def test_dashboard_panels_match_standalone_reports(spark, data_dir, gold):
    panel_dfs = dashboard(gold, SAMPLE_SLICERS)
    assert len(panel_dfs) == 11
    for name, panel_df in panel_dfs.items():
        assert (
            collect_records(panel_df)
            == collect_records(getattr(queries, name)(spark, data_dir, SAMPLE_SLICERS))
            != []
        )


def test_filtered_mart_kpis_match_standalone_report(spark, data_dir, gold):
    mart_kpis_df = panels.portfolio_kpis(
        SAMPLE_SLICERS.apply(gold["mart_slicer_totals"])
    )
    assert_same_rows(
        mart_kpis_df, queries.portfolio_kpis(spark, data_dir, SAMPLE_SLICERS)
    )


def test_slicer_options_from_stored_dimensions_match_query(spark, data_dir, gold):
    assert_same_rows(
        slicer_options(read_dimension_members(gold)),
        queries.slicer_options(spark, data_dir),
    )


def test_empty_selection_returns_kpi_row_and_waterfall(spark, tmp_path, gold):
    published = publish_panels(
        dashboard(gold, NO_MATCH_SLICERS), ReleaseStore(spark, tmp_path)
    )
    summary = collect_by_key(panel_summary(published), "panel")
    non_empty_panels = {name: row for name, row in summary.items() if row["row_count"]}
    assert {
        name: (row["row_count"], row["loans"]) for name, row in non_empty_panels.items()
    } == {
        "portfolio_kpis": (1, 0),
        "lifecycle_waterfall": (4, None),
    }


def test_slicer_values_are_treated_as_literals(gold):
    quoted_purpose = 'It\'s "été", No\\'
    filtered_df = Slicers(
        purposes=[quoted_purpose, quoted_purpose, "x') OR ('1' = '1"]
    ).apply(star_join(gold))
    assert set(column(filtered_df, "purpose_name")) == {quoted_purpose}
    with pytest.raises(TypeError):
        Slicers(regions="West")


def test_volume_by_quarter_filters_by_year(spark, data_dir):
    quarters_df = queries.volume_by_quarter(spark, data_dir, year=2015)
    assert column(quarters_df, "year_quarter_label") == [
        "2015-Q1",
        "2015-Q2",
        "2015-Q3",
        "2015-Q4",
    ]


def test_exports_are_standard_csv_and_replace_previous_exports(spark, tmp_path, gold):
    exports = ExportFolder(spark, tmp_path)
    reports = dashboard(gold)
    paths = exports.write(reports)
    for export in EXPORTS:
        with open(paths[export.file_name], newline="", encoding="utf-8") as file:
            header, *csv_rows = csv.reader(file)
        assert header == list(export.columns)
        assert csv_rows == [
            [
                "" if row[name] is None else str(row[name])
                for name in export.columns.values()
            ]
            for row in collect_records(reports[export.panel])
        ]
    assert {"", 'It\'s "été", No\\'} <= set(
        column(exports.read(EXPORTS[-1]), "Loan Purpose")
    )

    filtered_paths = exports.write(dashboard(gold, Slicers(vintage_years=[2010])))
    assert (
        filtered_paths.keys()
        == exports.paths().keys()
        == {"portfolio_status_analysis.csv"}
    )
