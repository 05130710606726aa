"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from datetime import date, datetime

import pytest

from loanmill.analytics import queries as analytics
from loanmill.models import queries as models
from loanmill.models.catalog import STAR_MODELS
from loanmill.models.deliveries import deduplicate_loans
from loanmill.models.silver import silver_loans
from loanmill.models.star import join_dimension, star_join
from loanmill.operators.lookup import skew_aware_join
from loanmill.plans.build import build
from loanmill.plans.data_folder import draft_scratch_models
from loanmill.plans.progress import Backlog
from loanmill.plans.warehouse import Warehouse
from loanmill.quality import queries as quality
from loanmill.reports import queries as reports
from loanmill.reports.slicers import Slicers
from loanmill.session import stage_as_parquet
from loanmill.sources.landing import LandingFolder
from tests.support import (
    NOW,
    column,
    make_loan,
    session_settings,
    write_csv,
    write_parquet,
)

SMALL_PARTITION_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.shuffle.partitions": "32",
}


@pytest.fixture(autouse=True)
def as_if_every_table_were_huge(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.maxMetadataStringLength": "5000",
    }
    with session_settings(spark, settings):
        yield


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def execute_and_get_plan(df) -> str:
    df.collect()
    return get_physical_plan(df)


def get_plan_metric(df, node_name: str, metric_name: str) -> int:
    """Execute a plan with no joins and return a metric from its topmost matching node."""
    df.collect()
    node = df._jdf.queryExecution().executedPlan()
    while not node.nodeName().startswith(node_name):
        node = node.children().head()
    return node.metrics().apply(metric_name).value()


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (models.loans_typed, 1),
        (models.dq_flags, 1),
        (reports.sliced_loans, 1),
        (reports.portfolio_kpis, 2),
        (reports.geographic_risk, 3),
        (quality.dq_failure_summary, 3),
        (analytics.expected_loss, 3),
        (analytics.score_discrimination, 3),
        (analytics.vintage_seasoning_curves, 3),
        (analytics.portfolio_by_load_month, 4),
    ],
)
def test_query_scans_bronze_once_without_python_udfs(
    spark, data_folder, query, shuffles
):
    plan = get_physical_plan(query(spark, data_folder("sf0.001")))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, shuffles)
    assert not re.search("Join|Cartesian|Python|loan_desc", plan)


def test_filters_do_not_duplicate_parsing_expressions(spark, data_folder):
    plan = get_physical_plan(reports.sliced_loans(spark, data_folder("sf0.001")))
    assert "RLIKE" in plan and not re.search("Filter .*RLIKE", plan)


def test_kpis_per_filter_uses_equi_join(spark, data_folder):
    plan = get_physical_plan(reports.kpis_per_filter(spark, data_folder("sf0.001")))
    assert not re.search("NestedLoop|Cartesian|Broadcast", plan)


def test_only_bounded_dimensions_are_broadcast_and_slicers_are_pushed_down(
    spark, data_folder
):
    gold = draft_scratch_models(spark, data_folder("sf0.001"), *STAR_MODELS)
    plan = get_physical_plan(
        Slicers(end_date=date(2019, 1, 1), regions=["West"]).apply(star_join(gold))
    )
    assert set(re.findall(r"SortMergeJoin \[(\w+)#", plan)) == {
        "purpose_name",
        "loan_terms_key",
    }
    assert plan.count("LessThanOrEqual(date_key,2019-01-01)") == 2
    assert "EqualTo(us_region,West)" in plan


def test_deduplication_shuffles_one_row_per_task_for_skewed_id(bronze):
    bronze_df = bronze(make_loan(0, total_pymnt=str(i)) for i in range(2000))
    assert (
        get_plan_metric(
            deduplicate_loans(bronze_df), "Exchange", "shuffleRecordsWritten"
        )
        == 1
    )


def test_backlog_resumes_mid_file_and_skips_other_files(spark, tmp_path):
    for name, months in {"old": [1], "both": [2, 3], "later": [5]}.items():
        rows = [
            make_loan(month, _loaded_at=datetime(2021, month, 1)) for month in months
        ]
        write_parquet(tmp_path / "bronze" / f"{name} rows.parquet", "loans_raw", rows)
    warehouse = Warehouse(
        spark, tmp_path / "warehouse", {"loans_raw": tmp_path / "bronze"}
    )
    draft = warehouse.model_store.draft()
    Backlog(warehouse, draft, loaded_before=datetime(2021, 3, 1)).record()

    rows = Backlog(warehouse, draft, loaded_before=datetime(2021, 4, 1)).rows.select(
        "id"
    )
    assert get_plan_metric(rows, "Scan", "numOutputRows") == 2
    assert column(rows, "id") == ["3"]


def test_purpose_dimension_uses_skew_join_when_not_broadcast(spark, data_folder):
    gold = draft_scratch_models(
        spark, data_folder("sf0.001"), "fct_loans", "dim_purpose"
    )
    fact_df = stage_as_parquet(gold["fct_loans"].repartition(8))
    with session_settings(spark, SMALL_PARTITION_CONFIG):
        assert "skew=true" in execute_and_get_plan(
            join_dimension(fact_df, gold, "dim_purpose")
        )


def test_join_between_aggregations_splits_skewed_partition(spark):
    skewed_df = spark.range(0, 30_000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 500) AS key"
    )
    joined_df = skew_aware_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    with session_settings(spark, SMALL_PARTITION_CONFIG):
        assert "skew=true" in execute_and_get_plan(
            joined_df.groupBy("key").sum("id", "count")
        )


def test_load_scans_only_selected_landing_files(spark, tmp_path):
    for name in "abc":
        write_csv(tmp_path / f"{name}.csv", make_loan(name))
    landing = LandingFolder(spark, tmp_path)
    assert (
        get_plan_metric(
            landing.lines(landing.csv_files().take(1)), "Scan", "numOutputRows"
        )
        == 2
    )


def test_build_uses_small_bronze_input_splits_in_any_session(
    spark, tmp_path, monkeypatch
):
    session, max_split_sizes = spark.newSession(), []
    # Count each file as 8 MB and prevent Spark from shrinking splits to increase parallelism.
    session.conf.set("spark.sql.files.openCostInBytes", "8m")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    for i in range(12):
        write_parquet(tmp_path / "bronze" / f"{i}.parquet", "loans_raw", [make_loan(i)])

    def silver_loans_spy(bronze_df, run_time):
        split_sizes_df = (
            bronze_df.selectExpr("spark_partition_id() AS split")
            .groupBy("split")
            .count()
        )
        max_split_sizes.append(max(column(split_sizes_df, "count")))
        return silver_loans(bronze_df, run_time)

    monkeypatch.setattr("loanmill.plans.build.silver_loans", silver_loans_spy)
    warehouse = Warehouse(
        session, tmp_path / "warehouse", {"loans_raw": str(tmp_path / "bronze")}
    )
    assert build(warehouse, NOW, ["silver_loans"])["silver_loans"].count() == 12
    assert max_split_sizes == [4]
