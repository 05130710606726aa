"""Filter pages by URL using a small set of rules, falling back to a blocklist of any size.

The blocklist is loaded into a blocked Bloom filter. Most pages miss the filter and need no shuffle;
only possible hits are shuffled to an exact join that removes the false positives. Everything is
implemented with Spark expressions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    isnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from loanmill.llm.bloom import MAX_BLOCKS, BlockedBloomFilter
from loanmill.llm.rows import nest_row, unnest_row
from loanmill.operators.lookup import skew_aware_join
from loanmill.session import stage_as_parquet

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_HOST_STRIP_PATTERN = r"^(?s:.*@)?(?:www\.)?|\.?(?::(?:80|443)?)?\z"
# Tracking query parameters, which do not identify the page.
_TRACKING_PARAM_PATTERN = r"^(?:utm_\w+|ref|fbclid|gclid)(?:=|\z)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Return the host with ASCII letters lowercased, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the path after the host, up to ``?`` or ``#``, or an empty string if there is none."""
    return _extract_url_part(url, 2)


def canonicalise_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Drops the scheme, user info, ``www.``, default port, trailing slashes, tracking parameters and
    fragment, and sorts the remaining query parameters.
    """
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    canonical_url = concat(
        nullif(regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, ""), lit("")),
        rtrim(extract_path(url), lit("/")),
        lit("?"),
        array_join(sort_array(query_params), "&"),
    )
    return rtrim(canonical_url, lit("?"))


def apply_url_rules(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` columns based on each page's ``url``.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is
    null and the page is blocked if and only if its canonical URL matches that of a ``url`` in
    ``blocklist``. A null URL, or one without ``://``, has an empty host and path and is allowed.
    Such blocklist entries are ignored. The blocklist is deduplicated; pages are not.

    The broadcast Bloom filter is capped at ``max_blocks`` blocks of 64 bytes. A blocklist that
    exceeds this capacity sends more pages to the exact join but does not change the results.
    """
    blocked_urls = (
        blocklist.select(canonicalise_url(col("url")).alias("canonical"))
        .dropna()
        .distinct()
    )
    blocked_urls = stage_as_parquet(blocked_urls)
    bloom = BlockedBloomFilter.of(blocked_urls, "canonical", max_blocks)

    url = col("url").cast("string")
    parsed = nest_row(
        pages,
        host=extract_host(url),
        path=extract_path(url),
        canonical=canonicalise_url(url),
    )
    probed = bloom.probe(parsed).withColumn("ruling", _match_rules(rules))
    needs_lookup = col("possible_hit") & isnull("ruling")
    blocklist_lookup = blocked_urls.withColumn("listed", lit("block")).hint(
        "shuffle_hash"
    )
    classified = skew_aware_join(
        probed.filter(needs_lookup), blocklist_lookup, ["canonical"], "left"
    ).unionByName(probed.filter(~needs_lookup), allowMissingColumns=True)
    verdict_columns = {
        "rule": col("ruling.rule"),
        "verdict": coalesce("ruling.verdict", "listed", lit("allow")),
    }
    return unnest_row(
        classified.withColumns(verdict_columns), "host", "path", "rule", "verdict"
    )


def _match_rules(rules: Sequence[UrlRule]) -> Column:
    dot_prefixed_host = concat(lit("."), "host")
    rule_matches = (
        when(
            dot_prefixed_host.endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )


def _extract_url_part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)
