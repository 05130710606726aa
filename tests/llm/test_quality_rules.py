"""Test base counts and likelihood ratios against pure-Python reference implementations."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanmill.llm.measures import compute_base_counts
from loanmill.llm.quality_rules import LikelihoodRatios, apply_quality_rules
from loanmill.llm.texts import TextBatch
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_edge_case_rows,
    create_documents_df,
    junk,
    prose,
    with_colliding_columns,
)
from tests.support import collect_by_key, column, collect_records

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> dict:
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[pos : pos + 5]) for pos in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def extract_ngrams(text: str) -> list:
    words = WORD_PATTERN.findall(text)
    return [*words, *zip(words, words[1:])]


@pytest.fixture(scope="module")
def corpus():
    return [(n, (junk if n % 5 == 0 else prose)(n)) for n in range(600)]


@pytest.fixture(scope="module")
def trusted(corpus):
    return [(n, text) for n, text in corpus if n % 5 in (1, 2)]


@pytest.fixture(scope="module")
def ratios(spark, corpus, trusted):
    return LikelihoodRatios.fit(
        create_documents_df(spark, trusted), create_documents_df(spark, corpus), bits=22
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é#", "\n", " ", "\r"])).map("".join)
    )
)
def test_base_counts_match_plain_python(batch):
    counts = compute_base_counts(TextBatch.of(pa.array(batch, pa.string())).words())
    assert pa.table(counts).to_pylist() == list(map(plain_counts, batch))


def test_scores_match_unhashed_ngrams_and_flag_low_quality_text(
    spark, corpus, trusted, ratios
):
    trusted_counts, raw_counts = (
        Counter(g for _, text in rows for g in extract_ngrams(text))
        for rows in (trusted, corpus)
    )
    size_ratio = trusted_counts.total() / raw_counts.total()
    actual = collect_by_key(
        apply_quality_rules(create_documents_df(spark, corpus), ratios), "doc_id"
    )
    for doc_id, text in corpus:
        log_ratios = [
            math.log(
                (trusted_counts[ngram] + 10) / (raw_counts[ngram] * size_ratio + 10)
            )
            for ngram in extract_ngrams(text)
        ]
        assert actual[doc_id]["log_ratio"] == pytest.approx(
            sum(log_ratios) / len(log_ratios), abs=0.04
        )
        assert actual[doc_id]["kept"] == (doc_id % 5 > 0)


def test_handles_edge_case_rows(spark, ratios):
    input_df = with_colliding_columns(
        create_documents_df(spark, generate_edge_case_rows()), "kept", "n_words"
    )
    actual = collect_records(apply_quality_rules(input_df, ratios))
    assert len(actual) == len(generate_edge_case_rows())
    for row in actual:
        assert row.items() >= plain_counts(row["text"]).items()
        assert math.isfinite(row["log_ratio"]) and not (
            row["kept"] and row["base_failed"]
        )
    assert_colliding_columns_preserved(actual)


def test_applies_only_base_rules_with_inclusive_thresholds_without_trusted_text(spark):
    def generate_text(num_repeats: int, num_unique_words: int) -> str:
        return " ".join(
            ["a b c d e"] * num_repeats + [f"w{n}" for n in range(num_unique_words)]
        )

    input_df = create_documents_df(
        spark,
        enumerate(
            [
                generate_text(0, 9),
                generate_text(0, 10),
                generate_text(2, 39),
                generate_text(2, 40),
            ]
        ),
    )
    neutral_ratios = LikelihoodRatios.fit(create_documents_df(spark, []), input_df)
    assert column(apply_quality_rules(input_df, neutral_ratios), "kept") == [
        False,
        True,
        False,
        True,
    ]


def test_handles_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    assert (
        collect_records(
            apply_quality_rules(empty_df, LikelihoodRatios.fit(empty_df, empty_df))
        )
        == []
    )
