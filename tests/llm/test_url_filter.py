"""Tests for URL rules and the blocklist. All URLs are synthetic."""

import re

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count_if

from loanmill.llm.bloom import BlockedBloomFilter
from loanmill.llm.url_filter import UrlRule, canonicalise_url, apply_url_rules
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    create_df,
    with_colliding_columns,
)
from tests.support import collect_by_key, column, collect_records

RULES = [
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("allow", "org", "/fr/"),
]


def create_urls_df(spark, urls):
    return create_df(
        spark, {"page_id": pa.int64(), "url": pa.string()}, enumerate(urls)
    )


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    long_path = "/" + "x" * 200_000
    expected = {
        "http://a.b.NET/x": ("a.b.net", "/x", "net/", "block"),
        "ftp://net/": ("net", "/", "net/", "block"),
        "http://a.net": ("a.net", "", None, "allow"),
        "http://a.net?q=/x": ("a.net", "", None, "allow"),
        "http://planet/x": ("planet", "/x", None, "allow"),
        "http://www.example.net/en/1#/x": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://myexample.net/en/1": ("myexample.net", "/en/1", "net/", "block"),
        "http://bad.org/fr/1": ("bad.org", "/fr/1", "org/fr/", "allow"),
        "https://WWW.bad.org:443/1/?ref=x": ("www.bad.org:443", "/1/", None, "block"),
        "http://bad.org/1?page=2": ("bad.org", "/1", None, "allow"),
        "x://É.com/a\nb://c.net/": ("É.com", "/a\nb://c.net/", None, "allow"),
        f"http://bad.org{long_path}": ("bad.org", long_path, None, "block"),
        "bad.org/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    entries = ["http://bad.org/1"] * 2 + [
        "http://bad.org/fr/1",
        f"http://bad.org{long_path}",
    ]
    blocklist_df = with_colliding_columns(
        create_urls_df(spark, [*entries, "bad.org/1", "", None])
    )
    pages_df = with_colliding_columns(
        create_urls_df(spark, [*expected] * 2), "HOST", "verdict"
    )
    results = list(
        collect_by_key(
            apply_url_rules(pages_df, blocklist_df, RULES), "page_id"
        ).values()
    )
    assert len(results) == 2 * len(expected)
    for row in results:
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == expected[
            row["url"]
        ]
    assert_colliding_columns_preserved(results)


def test_equivalent_urls_share_canonical_form(spark):
    equivalent_urls = [
        "http://a.com/P?a=1&b=2",
        "https://user@WWW.A.com.:443/P//?b=2&&utm_source=x&a=1#part",
    ]
    other_urls = [
        "http://a.com:8080/?referrer=1",
        "http://www2.a.com/?gclid",
        "file:///x",
    ]
    canonical_df = create_urls_df(spark, equivalent_urls + other_urls).select(
        canonicalise_url(col("url")).alias("form")
    )
    assert column(canonical_df, "form") == [
        *["a.com/P?a=1&b=2"] * 2,
        "a.com:8080?referrer=1",
        "www2.a.com",
        None,
    ]


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(40_000).selectExpr(
        "id < 3200 AS is_entry", "'a.com/' || id AS canonical"
    )
    probed_df = BlockedBloomFilter.of(urls_df.where("is_entry"), "canonical").probe(
        urls_df
    )
    hits = dict(probed_df.groupBy("is_entry").agg(count_if("possible_hit")).collect())
    assert hits[True] == 3200 and hits[False] < 120


def test_saturated_bloom_filter_preserves_verdicts_without_python_udfs(spark):
    pages_df = spark.range(6000).selectExpr(
        "id", "'http://a.com/' || if(id < 2000, 0, id) AS url"
    )
    result_df = apply_url_rules(pages_df, pages_df.where("id % 2 = 0"), max_blocks=1)
    blocked_ids = column(result_df.where("verdict = 'block'"), "id")
    assert sorted(blocked_ids) == [*range(2000), *range(2000, 6000, 2)]
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and not re.search(
        "Python|Arrow|Pandas|NestedLoop", plan
    )


@pytest.mark.parametrize(
    ("pages", "listed"), [([], ["http://a.com"]), (["http://a.com"], [])]
)
def test_empty_tables(spark, pages, listed):
    result_df = apply_url_rules(
        create_urls_df(spark, pages), create_urls_df(spark, listed), RULES
    )
    assert column(result_df, "verdict") == ["allow"] * len(pages)
