"""Test passage deduplication against brute-force sliding-window counts."""

import hashlib
import random
import re
from collections import Counter

import pytest

from loanmill.llm import suffix_dedup
from loanmill.llm.queries import read_corpus_table, repeated_passages
from loanmill.llm.suffix_dedup import PartitionLimits, find_repeats, remove_repeats
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_edge_case_rows,
    create_documents_df,
    prose,
    with_colliding_columns,
)
from tests.support import collect_by_key, collect_records


def brute_force_dedup(
    texts: list[str | None], window: int
) -> list[tuple[list[dict], bytes]]:
    encoded = [(text or "").encode() for text in texts]
    window_counts = Counter(
        t[pos : pos + window] for t in encoded for pos in range(len(t) - window + 1)
    )
    results = []
    for text in encoded:
        duplicate_mask = bytearray(len(text))
        for pos in range(len(text) - window + 1):
            if window_counts[text[pos : pos + window]] > 1:
                duplicate_mask[pos : pos + window] = b"x" * window
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"x+", duplicate_mask)
        ]
        results.append(
            (
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(text, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return results


def assert_matches_brute_force(actual: list[dict], window: int) -> None:
    expected = brute_force_dedup([row["text"] for row in actual], window)
    assert [(row["removed"], row["kept"]) for row in actual] == expected


def test_handles_edge_case_rows_and_injected_duplicates(spark):
    passage = prose(1, 80)
    at_threshold, below_threshold = (
        "".join(random.Random(n).choices("abcdef", k=n)) for n in (200, 199)
    )
    injected_texts = [
        f"{prose(2)}{passage}{prose(3)}",
        f"{passage}{prose(4)}",
        f"{prose(5, 60)}|{prose(6)}|{prose(5, 60)}",
        f"<{at_threshold}>{below_threshold}!",
        f"[{at_threshold}]{below_threshold}?",
        at_threshold[:100],
        at_threshold[100:],
        "q" * 200,
        "r" * 201,
        "0123456789" * 21,
        f"{prose(7)}{'=' * 300_000}{prose(8)}",
        prose(9, 50) * 9,
        *(prose(10, 6000).replace(" the ", f" {n} ", 40 * n) for n in range(3)),
        prose(9100, 60_000)[240_000:250_000],
    ]
    rows = [*enumerate(injected_texts), *generate_edge_case_rows()]
    actual = collect_records(
        find_repeats(with_colliding_columns(create_documents_df(spark, rows), "kept"))
    )
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert_matches_brute_force(actual, 200)
    assert_colliding_columns_preserved(actual)


@pytest.mark.parametrize(("window", "letters"), [(1, 3000), (9, 3), (16, 2)])
def test_dense_repeats_across_many_small_shards(spark, window, letters):
    rng = random.Random(window)
    alphabet = [chr(ord("a") + offset) for offset in range(letters)]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(40)]
    limits = PartitionLimits(shard_bytes=1000, memory_bytes=40_000)
    actual = collect_records(
        find_repeats(create_documents_df(spark, enumerate(texts)), window, limits)
    )
    assert any(row["removed"] for row in actual)
    assert_matches_brute_force(actual, window)


def test_hot_key_from_shared_phrase_is_split_by_longer_anchors(spark):
    rng, phrase = random.Random(1), prose(1, 60)[:175]

    def generate_noise() -> str:
        return "".join(rng.choices("ab", [9, 1], k=40))

    texts = [generate_noise() + phrase + generate_noise() for _ in range(150)]
    limits = PartitionLimits(passages_per_route=5)
    actual = collect_records(
        find_repeats(create_documents_df(spark, enumerate(texts)), 200, limits)
    )
    assert_matches_brute_force(actual, 200)


def test_avoids_redundant_sorting_of_passages_shared_by_near_duplicates(
    spark, monkeypatch
):
    sorted_bytes = spark.sparkContext.accumulator(0)
    original_repeats_in_shard = suffix_dedup._repeats_in_shard

    def repeats_in_shard_spy(spill, window, batches):
        batches = list(batches)
        sorted_bytes.add(
            sum(len(text) for batch in batches for text in batch["text"].to_pylist())
        )
        return original_repeats_in_shard(spill, window, batches)

    monkeypatch.setattr(suffix_dedup, "_repeats_in_shard", repeats_in_shard_spy)
    shared_passages = [prose(seed, 80)[:230] for seed in range(4)]
    code_points = random.Random(1).sample(range(0x4E00, 0x9FFF), 1000)
    texts = [chr(code_point).join(shared_passages) for code_point in code_points]
    actual = collect_records(find_repeats(create_documents_df(spark, enumerate(texts))))
    assert_matches_brute_force(actual, 200)
    assert 0 < sorted_bytes.value < sum(map(len, texts)) / 2


def test_removal_preserves_valid_utf8_and_drops_fully_duplicated_documents(spark):
    passage = prose(1, 80)
    texts = [f"aé{passage}éa", f"bũ{passage}èb", passage, None, "", prose(2)]
    input_df = with_colliding_columns(
        create_documents_df(spark, enumerate(texts)), "removed", "kept"
    )
    deduplicated_df = remove_repeats(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert {
        key: row["text"]
        for key, row in collect_by_key(deduplicated_df, "doc_id").items()
    } == {0: "aa", 1: "bb", 3: None, 4: "", 5: prose(2)}


def test_handles_empty_input(spark):
    assert collect_records(find_repeats(create_documents_df(spark, []))) == []


def test_query_returns_dedup_stats_and_checksums_for_sample_corpus(spark, data_folder):
    documents = collect_records(
        read_corpus_table(spark, data_folder("sf0.001"), "documents")
    )
    actual = collect_by_key(repeated_passages(spark, data_folder("sf0.001")), "doc_id")
    for row, (spans, deduplicated) in zip(
        documents, brute_force_dedup([row["text"] for row in documents], 200)
    ):
        num_bytes = len((row["text"] or "").encode())
        assert list(actual[row["doc_id"]].values())[1:] == [
            num_bytes,
            num_bytes - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        ]
