"""Test the external shuffle for Fisher-Yates correctness, shard balance and determinism."""

import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, sequence, transform

from loanmill.llm.queries import shuffled_shards
from loanmill.llm.sharding import (
    fisher_yates,
    shuffle_into_shards,
    swap_target,
    write_shards,
)
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_edge_case_rows,
    create_documents_df,
    with_colliding_columns,
)
from tests.support import column, collect_records


def create_numbered_documents_df(spark, count: int):
    return spark.range(count).selectExpr(
        "id AS doc_id", "if(id % 3 = 0, 'same', string(id)) text"
    )


def test_fisher_yates_matches_in_place_swaps(spark):
    size, seed = col("size"), col("id")
    cases_df = (
        spark.range(40)
        .selectExpr("id", "int(1 + id * id) AS size")
        .select(
            fisher_yates(size, seed),
            transform(sequence(lit(0), size - 1), lambda step: swap_target(seed, step)),
        )
    )
    for permutation, targets in cases_df.collect():
        expected = list(range(len(targets)))
        for step, target in reversed(list(enumerate(targets))):
            expected[step], expected[target] = expected[target], expected[step]
        assert permutation == expected


def test_permutations_are_uniformly_distributed(spark):
    permutations_df = (
        spark.range(24_000)
        .groupBy(fisher_yates(lit(4), col("id")).alias("order"))
        .count()
    )
    counts = column(permutations_df, "count")
    assert len(counts) == 24 and 880 < min(counts) <= max(counts) < 1120


@pytest.mark.parametrize("shards", [1, 7, 400])
def test_assigns_each_row_a_unique_slot_in_balanced_shards(spark, shards):
    rows = [*generate_edge_case_rows(), *((doc_id, "same") for doc_id in range(200))]
    input_df = with_colliding_columns(create_documents_df(spark, rows)).withColumn(
        "tags", expr("map(1, 2)")
    )
    actual = collect_records(shuffle_into_shards(input_df, shards, bucket_bytes=20_000))
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)
    assert_colliding_columns_preserved(actual, "shard")

    slots = [
        sorted(row["slot"] for row in actual if row["shard"] == n)
        for n in range(shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert (
        sum(map(len, slots)) == len(rows)
        and max(map(len, slots)) - min(map(len, slots)) <= 1
    )


def test_order_is_random_and_depends_on_seed_but_not_partitioning(spark):
    def get_shuffled_ids(df, seed: int) -> list[int]:
        sharded_df = shuffle_into_shards(df, 4, seed, bucket_bytes=100_000)
        return [
            row.doc_id
            for row in sorted(sharded_df.collect(), key=lambda r: (r.shard, r.slot))
        ]

    input_df = create_numbered_documents_df(spark, 3000)
    shuffled_ids = get_shuffled_ids(input_df, 1)
    assert (
        shuffled_ids
        == get_shuffled_ids(input_df.repartition(7), 1)
        != get_shuffled_ids(input_df, 2)
    )
    assert abs(np.corrcoef(shuffled_ids, range(3000))[0, 1]) < 0.06
    assert abs(np.corrcoef(shuffled_ids[1:], shuffled_ids[:-1])[0, 1]) < 0.06


def test_shards_are_written_in_slot_order_without_python_udfs(spark, tmp_path):
    sharded_df = shuffle_into_shards(
        create_numbered_documents_df(spark, 500), 3, bucket_bytes=20_000
    )
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|NestedLoop", plan)

    write_shards(sharded_df, str(tmp_path / "shards"))
    slots = [
        pq.read_table(file)["slot"].to_pylist() for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(map(len, slots)) == 500 and all(
        file_slots == sorted(file_slots) for file_slots in slots
    )
    assert len(list((tmp_path / "shards").glob("shard=*"))) == 3


def test_handles_empty_input(spark, tmp_path):
    sharded_df = shuffle_into_shards(create_documents_df(spark, []), 40)
    assert collect_records(write_shards(sharded_df, str(tmp_path / "shards"))) == []


def test_query_returns_metadata_for_every_stored_document(spark, tmp_path):
    create_documents_df(spark, generate_edge_case_rows()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = shuffled_shards(spark, str(tmp_path)).collect()
    encoded_docs = [
        (doc_id, (text or "").encode()) for doc_id, text in generate_edge_case_rows()
    ]
    assert Counter(row[:4] for row in actual) == Counter(
        (doc_id, len(text) + 16, zlib.crc32(text), "rows")
        for doc_id, text in encoded_docs
    )
    assert len({row.shard for row in actual}) == len(actual)
