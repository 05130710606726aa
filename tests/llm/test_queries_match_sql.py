"""Test corpus queries against reference SQL for the columns that plain SQL can compute."""

import duckdb
import pytest

from loanmill.llm import queries
from loanmill.plain_sql import PlainSql
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.embedding_neighbours, "embedding_neighbours"),
        (queries.quality_verdicts, "word_and_repeat_counts"),
    ],
)
def test_query_matches_reference_sql(spark, data_folder, query, statement):
    data_dir = data_folder("sf0.01")
    connection = duckdb.connect()
    for table in ("documents", "embeddings"):
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(PlainSql().statement(statement)).to_arrow_table()
    assert_same_rows(query(spark, data_dir).select(*expected.column_names), expected)
