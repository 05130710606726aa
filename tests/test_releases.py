"""Tests for releases, which publish a set of tables atomically."""

import random
from pathlib import Path

import pytest

from loanmill.operators.frames import create_literal_df
from loanmill.sources.releases import ReleaseStore


@pytest.fixture
def store(spark, tmp_path):
    return ReleaseStore(spark, tmp_path / "store")


@pytest.fixture
def rows(spark):
    return lambda values: create_literal_df(
        spark, {"k": "int", "v": "int"}, values.items()
    )


def read_store_contents(store: ReleaseStore) -> dict:
    records = store.current().table("t").collect()
    assert len(dict(records)) == len(records)
    return dict(records)


def test_draft_is_not_visible_until_published(store, rows):
    draft = store.draft()
    draft.replace("t", rows({1: 1}))
    with pytest.raises(LookupError):
        read_store_contents(store)
    draft.publish(mark=7)
    assert read_store_contents(store) == {1: 1}
    assert store.draft().publish().bookmarks == {"mark": 7}
    assert read_store_contents(store) == {1: 1}


def test_second_concurrent_draft_fails_to_publish(store, rows):
    first, second = store.draft(), store.draft()
    first.replace("t", rows({1: 1}))
    second.replace("t", rows({2: 2}))
    first.publish()
    with pytest.raises(FileExistsError):
        second.publish()
    assert read_store_contents(store) == {1: 1}


def test_upserts_deletes_and_compaction_match_dict_semantics(store, rows):
    rng, expected = random.Random(1), {}
    for step in range(7):
        *upserted_keys, deleted_key = rng.sample(range(6), 3)
        draft = store.draft()
        draft.upsert(
            "t",
            rows(dict.fromkeys(upserted_keys, step)),
            "k",
            rows({deleted_key: None}),
        )
        draft.publish()
        store.compact(max_pending_changes=3)
        expected |= dict.fromkeys(upserted_keys, step)
        expected.pop(deleted_key, None)
        assert read_store_contents(store) == expected
        assert len(store.current().tables["t"].releases) <= 4


def test_small_changes_are_compacted_without_rewriting_large_table(spark, store, rows):
    draft = store.draft()
    draft.replace("t", spark.range(50_000).selectExpr("int(id) AS k", "hash(id) AS v"))
    draft.publish()
    expected = read_store_contents(store) | {1: -1, 2: -3}
    del expected[3]

    for upserts, deleted_key in [
        ({1: -1}, 2),
        ({3: -2}, 4),
        ({2: -3, 4: expected[4]}, 3),
    ]:
        draft = store.draft()
        draft.upsert("t", rows(upserts), "k", rows({deleted_key: None}))
        draft.publish()
    store.compact(max_pending_changes=2)
    assert store.current().tables["t"].releases == [1, 5]
    assert read_store_contents(store) == expected


def test_upsert_to_new_partition_leaves_no_stale_row(store, rows):
    for values in ({1: 0, 2: 0}, {1: 1}, {3: 1}):
        draft = store.draft()
        draft.upsert("t", rows(values), "k", partition_by=["v"])
        draft.publish()
    for _ in range(2):
        assert dict(store.current().table("t").filter("v = 0").collect()) == {2: 0}
        assert read_store_contents(store) == {1: 1, 2: 0, 3: 1}
        store.compact(max_pending_changes=1)


def test_replaced_tables_stay_readable_and_are_listed_as_superseded(store, rows):
    releases = []
    for value in (1, 2):
        draft = store.draft()
        draft.replace("t", rows({0: value}))
        draft.append("log", rows({0: value}))
        releases.append(draft.publish())
    assert [release.table("t").first().v for release in releases] == [1, 2]
    assert [Path(folder).parts[-2:] for folder in store.superseded_folders()] == [
        ("00000001", "t")
    ]


def test_changes_too_large_to_broadcast_trigger_full_compaction(
    store, rows, monkeypatch
):
    monkeypatch.setattr("loanmill.sources.releases.MAX_KEY_BYTES", 150)
    release_counts = []
    for key in range(4):
        draft = store.draft()
        draft.upsert("t", rows({key: key}), "k")
        draft.publish()
        store.compact()
        release_counts.append(len(store.current().tables["t"].releases))
    assert release_counts == [1, 2, 3, 1]
    assert read_store_contents(store) == {0: 0, 1: 1, 2: 2, 3: 3}


def test_current_release_is_resolved_for_any_release_count(store):
    assert [store.draft().publish().number for _ in range(40)] == list(range(1, 41))
