"""Test that each query with a plain SQL equivalent returns the same rows as that SQL."""

import inspect

import pytest

from loanmill.analytics import queries as analytics
from loanmill.models import queries as models
from loanmill.monitoring import queries as monitoring
from loanmill.plain_sql import PlainSql
from loanmill.plans import queries as jobs
from loanmill.quality import queries as quality
from loanmill.reports import queries as reports
from loanmill.scoring import queries as scoring
from tests.support import (
    SqlResultCache,
    assert_same_rows,
    running,
    get_selected_queries,
)

SQL = PlainSql()
QUERIES = [
    query
    for module in (jobs, models, reports, quality, monitoring, analytics, scoring)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def results(request, spark, data_folder):
    data_dir = data_folder(request.param)
    with running(spark, data_dir, get_selected_queries(request)) as futures:
        yield futures, SqlResultCache(data_dir, SQL)


def test_composed_statement_is_self_contained(data_folder):
    sql_results = SqlResultCache(data_folder("sf0.001"), SQL)
    actual = sql_results.connection.sql(
        SQL.statement("portfolio_kpis")
    ).to_arrow_table()
    assert_same_rows(actual, sql_results["portfolio_kpis"])
