"""Input tables of a data folder, each stored as ``<name>.parquet``."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loanmill.sources.schemas import SCHEMAS, to_ddl

# Default as-of time for queries over a data folder. Ages and date rules never read the system
# clock, so query results are reproducible.
SNAPSHOT_TIME = datetime(2021, 6, 30, 6, 0, 0)
SNAPSHOT_DATE = SNAPSHOT_TIME.date()


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path in the data folder, either a single file or a folder of files."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(table_path(data_dir, name))
