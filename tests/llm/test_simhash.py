"""Test SimHash near-duplicate grouping against brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh64_intdigest

from loanmill.llm import bk_tree
from loanmill.llm.components import find_component_roots
from loanmill.llm.queries import read_corpus_table, simhash_groups
from loanmill.llm.simhash import (
    build_bucket_masks,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_edge_case_rows,
    create_documents_df,
    create_df,
    prose,
    with_colliding_columns,
)
from tests.support import collect_records, session_settings

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def compute_reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxh64_intdigest(" ".join(words[pos : pos + 3]).encode(), 42) for pos in starts
    ]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_near_duplicates(rows: list[tuple], max_distance: int) -> Counter:
    fingerprints = [compute_reference_simhash(text) for _, text in rows]
    groups = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            g
            for g in groups
            if any((fingerprint ^ other).bit_count() <= max_distance for other in g)
        ]
        groups = [g for g in groups if g not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    expected = Counter()
    for group in groups:
        members = [
            (row[0], fingerprint)
            for row, fingerprint in zip(rows, fingerprints)
            if fingerprint in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update((*member, min_doc_id) for member in members)
    return expected


def generate_near_duplicate_chain(seed: int, count: int) -> list[str]:
    """Generate texts by successive one-word edits, so the first and last match only transitively."""
    rng = random.Random(seed)
    words = prose(seed, 300).split()
    texts = []
    for i in range(count):
        words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("max_distance", "broadcast_limit"), [(3, "10m"), (5, "-1")])
def test_groups_match_brute_force_with_and_without_broadcast(
    spark, max_distance, broadcast_limit
):
    texts = [
        *generate_near_duplicate_chain(1, 120),
        *generate_near_duplicate_chain(2, 30),
        *[prose(3).upper()] * 60,
    ]
    random.Random(1).shuffle(texts)
    rows = [*enumerate(texts), *generate_edge_case_rows(40_000)]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        actual = find_near_duplicate_groups(
            with_colliding_columns(create_documents_df(spark, rows)),
            3,
            max_distance,
            shard_size=8,
        ).collect()
    actual_unsigned = Counter(
        (doc_id, fingerprint % 2**64, min_doc_id)
        for doc_id, fingerprint, min_doc_id in actual
    )
    assert actual_unsigned == brute_force_near_duplicates(rows, max_distance)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (5, prose(1)),
        (2, prose(1)),
        (2, prose(1)),
        (5, prose(2)),
        (None, prose(3)),
    ]
    rows += [(None, prose(1)), (7, None), (8, " ")]
    input_df = with_colliding_columns(create_documents_df(spark, rows))
    deduplicated = drop_near_duplicates(input_df)
    assert deduplicated.dtypes == input_df.dtypes
    deduplicated = collect_records(deduplicated)
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        [(2, prose(1)), (5, prose(2)), (None, prose(3)), (7, None)]
    )
    assert_colliding_columns_preserved(deduplicated)


def test_handles_empty_input(spark):
    assert (
        collect_records(find_near_duplicate_groups(create_documents_df(spark, [])))
        == []
    )


def test_query_matches_brute_force_on_sample_corpus(spark, data_folder):
    input_df = read_corpus_table(spark, data_folder("sf0.001"), "documents").select(
        "doc_id", "text"
    )
    actual = simhash_groups(spark, data_folder("sf0.001")).collect()
    assert sorted(actual) == sorted(
        (doc_id, f"{fingerprint:016x}", min_doc_id)
        for doc_id, fingerprint, min_doc_id in brute_force_near_duplicates(
            input_df.collect(), 3
        )
    )


def test_bk_tree_finds_all_matches_and_prunes_most_nodes(monkeypatch):
    rng = np.random.default_rng(1)
    fingerprints = rng.integers(-(2**63), 2**63, 3000)
    probes = fingerprints[:100] ^ (rng.integers(0, 32, 100) << rng.integers(0, 59, 100))
    forest = bk_tree.BKForest.build(np.zeros(3000, int), fingerprints)
    expected = np.argwhere(bk_tree.distances(probes[:, None], forest.fingerprints) <= 3)

    visit_counts = []
    original_distances = bk_tree.distances
    monkeypatch.setattr(
        bk_tree,
        "distances",
        lambda a, b: visit_counts.append(len(a)) or original_distances(a, b),
    )
    actual = [
        pair
        for batch in forest.search(np.zeros(100, int), probes, 3)
        for pair in zip(*batch)
    ]
    assert sorted(actual) == list(map(tuple, expected))
    assert sum(visit_counts) < 0.3 * 100 * 3000


@pytest.mark.parametrize("fingerprints", [0, 10**8, 10**11])
def test_similar_fingerprints_share_a_small_bucket_at_any_corpus_size(fingerprints):
    rng = random.Random(1)
    masks = [mask % 2**64 for mask in build_bucket_masks(fingerprints, 3)]
    assert all(fingerprints / 2 ** mask.bit_count() <= 128 for mask in masks)
    for _ in range(500):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 3))
        assert any(mask & flipped_bits == 0 for mask in masks)


def test_finds_connected_components_of_long_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((5000, leaf) for leaf in range(1000, 2000))]
    edges_df = create_df(
        spark, dict.fromkeys(["parent", "node"], pa.int64()), map(sorted, edges)
    )
    assert dict(find_component_roots(edges_df).select("node", "root").collect()) == {
        **dict.fromkeys(range(1, 100), 0),
        **dict.fromkeys([*range(1001, 2000), 5000], 1000),
    }
