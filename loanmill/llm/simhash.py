"""Near-duplicate detection using SimHash fingerprints and sharded BK-trees.

Fingerprints are deduplicated and then split into blocks of bits. Two fingerprints within Hamming
distance ``d`` differ in at most ``d`` blocks, so they share a *bucket* for some combination of
blocks (Manku, Jain and Das Sarma, 2007). Buckets are hash-partitioned into shards and indexed as
BK-trees, and each shard's trees are sent to every task that probes that shard.
The search is exact, and no fingerprint is compared against the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    length,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from loanmill.llm.bk_tree import BKForest
from loanmill.llm.components import find_component_roots
from loanmill.llm.rows import (
    ROW_KEY,
    alias_columns,
    row_key,
    with_unique_row_keys,
    unnest_row,
)
from loanmill.llm.texts import TextBatch
from loanmill.llm.workers import apply_text_udf
from loanmill.operators.lookup import skew_aware_join
from loanmill.session import broadcast_limit, stage_as_parquet

HASH_SEED = 42

_BUCKET_SIZE = 64
_SHINGLES_PER_BATCH = 1 << 15


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 4096,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's minimum id).

    Groups are connected components of fingerprints within Hamming distance ``max_distance``.
    Text is split on ASCII whitespace, and only A-Z are lowercased. A text shorter than a shingle
    forms a single shingle; a null text or one with no words has fingerprint zero and is matched like
    any other. Tied bits are set to zero. Duplicate rows are preserved. Null ids sort last, so
    ``component_id`` is null only if every id in the group is null.
    """
    fingerprints = _fingerprint_documents(documents, shingle_words)
    representatives = _select_representatives(fingerprints, max_distance, shard_size)
    return skew_aware_join(fingerprints, representatives, ["fingerprint"]).select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = 4096,
) -> DataFrame:
    """Keep the minimum-id row of each ``find_near_duplicate_groups`` group, with all its columns.

    Ties on id are broken by a hash of the text; if both match, one arbitrary row is kept.
    """
    representatives = _select_representatives(
        _fingerprint_documents(documents, shingle_words), max_distance, shard_size
    )
    retained_keys = (
        representatives.filter("fingerprint = leader.fingerprint")
        .select("leader.*")
        .select(*ROW_KEY)
    )
    return unnest_row(
        with_unique_row_keys(documents).join(retained_keys, ROW_KEY, "left_semi")
    )


def compute_fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the signed 64-bit SimHash: each bit is set if over half the shingle hashes set it."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def build_bucket_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Build bit masks so any two fingerprints within ``max_distance`` match under at least one.

    More blocks give more masks with more bits each; use the fewest blocks that keep buckets small.
    """
    num_blocks = max_distance + 1
    while (
        num_fingerprints >> (64 * (num_blocks - max_distance) // num_blocks)
        > _BUCKET_SIZE
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, 64, num_blocks))
        for block in range(num_blocks)
    ]
    unsigned_masks = map(sum, combinations(block_masks, num_blocks - max_distance))
    return np.fromiter(unsigned_masks, np.uint64).view(np.int64).tolist()


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_batch(texts: TextBatch) -> pa.Array:
        fingerprints = [
            compute_fingerprint(text, shingle_words)
            for text in texts.to_arrow().to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    column = apply_text_udf(documents.sparkSession, fingerprint_batch, "long")
    return stage_as_parquet(
        documents.select("doc_id", *alias_columns(**row_key(), fingerprint=column))
    )


def _select_representatives(
    fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Map each distinct ``fingerprint`` to its group's representative row, ``leader``."""
    sort_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", *ROW_KEY, "fingerprint"
    )
    unique_fingerprints = stage_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = find_component_roots(
        _find_edges(unique_fingerprints, max_distance, shard_size)
    )
    members = unique_fingerprints.join(
        roots, col("fingerprint") == col("node"), "left"
    ).select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    representatives = members.groupBy("root").agg(F.min("first").alias("leader"))
    return skew_aware_join(members, representatives, ["root"]).select(
        "fingerprint", "leader"
    )


def _find_edges(
    unique_fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return enough ``(node, parent)`` edges to connect all fingerprints within ``max_distance``."""
    count = unique_fingerprints.count()
    masks = build_bucket_masks(count, max_distance)
    forests = stage_as_parquet(
        _build_forests(
            unique_fingerprints, masks, 1 + count * len(masks) // shard_size, shard_size
        )
    )

    def build_join_side(tree_part: Column, probe_part: Column, alias: str) -> DataFrame:
        return forests.select(
            "shard",
            *alias_columns(
                tree_part=tree_part, probe_part=probe_part, **{alias: col("forest")}
            ),
        )

    part = col("part")
    trees = build_join_side(part, explode(sequence(part, col("parts") - 1)), "trees")
    probes = build_join_side(explode(sequence(lit(0), part)), part, "probes")
    tree_bytes = trees.agg(F.sum(length("trees"))).first()[0] or 0
    can_broadcast = tree_bytes <= broadcast_limit(unique_fingerprints.sparkSession)
    return probes.join(
        trees.hint("broadcast" if can_broadcast else "merge"),
        ["shard", "tree_part", "probe_part"],
    ).mapInArrow(partial(_probe_forests, max_distance), "node long, parent long")


def _build_forests(
    unique_fingerprints: DataFrame, masks: list[int], num_shards: int, shard_size: int
) -> DataFrame:
    """Build each shard's BK-trees, splitting shards skewed by near-duplicates into ``parts``."""
    buckets = [
        xxhash64(lit(mask), col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = unique_fingerprints.select(
        "fingerprint", explode(array(*buckets)).alias("bucket")
    )
    entries = entries.withColumn("shard", pmod("bucket", num_shards))
    part_counts = entries.groupBy("shard").agg(
        ceil(F.count("*") / (2 * shard_size)).alias("parts")
    )

    def build_forest(key: tuple, table: pa.Table) -> pa.Table:
        forest = BKForest.build(
            table["bucket"].to_numpy(), table["fingerprint"].to_numpy()
        )
        values = [*(field.as_py() for field in key), forest.to_bytes()]
        return pa.table(
            [[value] for value in values], ["shard", "part", "parts", "forest"]
        )

    return (
        skew_aware_join(entries, part_counts, ["shard"])
        .withColumn("part", pmod(xxhash64("fingerprint"), "parts"))
        .groupBy("shard", "part", "parts")
        .applyInArrow(build_forest, "shard long, part long, parts long, forest binary")
    )


def _probe_forests(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search the trees for each block of probes, merging matches eagerly to avoid listing pairs."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        trees = BKForest.from_bytes(row["trees"])
        probes = BKForest.from_bytes(row["probes"])
        fingerprints, inverse = np.unique(
            np.concatenate([trees.fingerprints, probes.fingerprints]),
            return_inverse=True,
        )
        roots = np.arange(len(fingerprints))
        for probe, node in trees.search(probes.buckets, probes.fingerprints, radius):
            roots = _union_sets(
                roots, inverse[len(trees.fingerprints) + probe], inverse[node]
            )
        has_parent = roots != np.arange(len(fingerprints))
        yield pa.record_batch(
            {
                "node": fingerprints[has_parent],
                "parent": fingerprints[roots[has_parent]],
            }
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union each ``(left, right)`` pair and return every element's root, the minimum of its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
