from __future__ import annotations

import itertools
import os
from pathlib import Path

import pytest

from loanmill.session import build_session
from loanmill.sources.schemas import SCHEMAS, to_ddl
from tests.awkward_data import write_edge_case_dataset
from tests.support import INPUT_TABLES, session_settings, write_parquet


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        # Compilation dominates run time on tiny tables; these two settings reuse generated code.
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # A time zone with daylight saving exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("loanmill-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(params=["true", "false"], ids=["one partition", "many partitions"])
def one_or_many_partitions(request, spark):
    """Small shuffles normally end up in one partition, which would hide mistakes at the seams."""
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": request.param}
    ):
        yield


@pytest.fixture(scope="session")
def data_folder(tmp_path_factory):
    """Resolve ``name -> path`` for supplied datasets and the synthetic 'awkward' and 'empty' ones."""
    synthetic_root = tmp_path_factory.mktemp("data")
    write_edge_case_dataset(synthetic_root / "awkward")
    for table_name in INPUT_TABLES:
        write_parquet(
            synthetic_root / "empty" / f"{table_name}.parquet", table_name, []
        )

    def get_dataset_path(name: str) -> str:
        root = (
            synthetic_root
            if name in ("awkward", "empty")
            else Path(os.environ["TEST_DATA_DIR"])
        )
        return str(root / name)

    return get_dataset_path


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory that builds a DataFrame with an input table's schema from dictionaries."""
    folder = tmp_path_factory.mktemp("tables")
    file_counter = itertools.count()

    def create_table_df(name: str, rows):
        path = write_parquet(folder / f"{next(file_counter)}.parquet", name, rows)
        return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)

    return create_table_df


@pytest.fixture(scope="session")
def bronze(table):
    return lambda rows: table("loans_raw", rows)
