"""Test data skew from one heavily duplicated row (same ID and text). All texts are synthetic."""

from collections import Counter

import pytest

from loanmill.llm.packing import pack_documents
from loanmill.llm.queries import get_tokenizer_path
from loanmill.llm.rows import ROW_KEY, alias_columns, row_key, with_unique_row_keys
from loanmill.llm.sharding import shuffle_into_shards
from tests.llm.corpus import create_documents_df, prose
from tests.support import collect_records

HOT_KEY_ROW = (None, prose(0, 20))
ROWS = [
    HOT_KEY_ROW if doc_id % 3 == 0 else (doc_id, prose(doc_id, 20))
    for doc_id in range(900)
]


@pytest.fixture(scope="module")
def corpus(spark):
    return create_documents_df(spark, ROWS)


def test_row_keys_are_unique_and_independent_of_partitioning(corpus):
    keyed_rows = with_unique_row_keys(corpus).collect()
    keys = {(row.row_id, row.row_hash) for row in keyed_rows}
    assert Counter(tuple(row.row) for row in keyed_rows) == Counter(ROWS) and len(
        keys
    ) == len(ROWS)
    assert keys == set(
        map(
            tuple,
            with_unique_row_keys(corpus.repartition(7)).select(*ROW_KEY).collect(),
        )
    )
    assert keys > set(map(tuple, corpus.select(*alias_columns(**row_key())).collect()))


def test_avoids_shuffling_text_when_ids_are_unique(spark):
    keyed_df = with_unique_row_keys(
        spark.range(50).selectExpr("id AS doc_id", "'same' AS text")
    )
    assert "Exchange" not in keyed_df._jdf.queryExecution().executedPlan().toString()


def test_shuffle_distributes_duplicates_evenly_across_shards(corpus):
    sharded_rows = collect_records(shuffle_into_shards(corpus, 6, bucket_bytes=20_000))
    duplicates_per_shard = Counter(
        row["shard"] for row in sharded_rows if row["doc_id"] is None
    )
    assert duplicates_per_shard.total() == 300 and all(
        30 < duplicates_per_shard[shard] < 70 for shard in range(6)
    )


def test_packing_distributes_duplicates_across_shards(corpus):
    packed_df = pack_documents(
        corpus, get_tokenizer_path("byte_bpe_50k.json"), 1, shard_bytes=30_000
    )
    first_segments = collect_records(packed_df.filter("doc_id IS NULL AND start = 0"))
    duplicates_per_shard = Counter(
        segment["sequence_id"] >> 32 for segment in first_segments
    )
    assert (
        duplicates_per_shard.total() == 300 and max(duplicates_per_shard.values()) < 75
    )
