"""Exact k-nearest-neighbour search using a block matrix join on 8-bit quantised vectors.

Each pair of a query block and a candidate block forms a *tile*. Within a tile, the product of the
quantised codes estimates each distance to within the two vectors' quantisation errors. A pair is
pruned only if its lower bound exceeds the query's k-th smallest upper bound, so no true neighbour
is lost. Only the remaining pairs are rescored in double precision, and a per-query heap merges the
results across tiles.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dense_rank,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
)

from loanmill.llm.arrays import from_list_array
from loanmill.llm.workers import prepare_session
from loanmill.session import stage_as_parquet

_PAIR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "score": pa.float64(), "vec_id": pa.int64()}
)
_RANKED_SCHEMA = _PAIR_SCHEMA.insert(1, pa.field("rank", pa.int32()))

_VALUES_PER_BATCH = 1 << 20
# Allows for floating-point error in the bounds themselves, relative to the vector's norm.
_ROUNDING_TOLERANCE = 1e-6


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    values_per_block: int = 1 << 20,
) -> DataFrame:
    """Return the k nearest candidates for each query by Euclidean distance.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output columns are
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the distance).

    A query is compared with candidates that have the same dimension and a different id. If there
    are fewer than k, all are returned. Ties are broken by smallest id. Rows with a null id are
    dropped, as are vectors that are null, empty or all zero, or contain a null or non-finite value.
    Rows are deduplicated, and different vectors with the same query id share one result list. Each
    block holds about ``values_per_block`` vector elements.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    prepare_session(queries.sparkSession)
    queries = stage_as_parquet(_filter_valid_vectors(queries).distinct())
    # Among duplicate vectors, only the k + 1 with the smallest ids can appear in a top-k result.
    rank = dense_rank().over(Window.partitionBy("embedding").orderBy("vec_id"))
    pruned = (
        _filter_valid_vectors(candidates)
        .withColumn("twin", rank)
        .filter(col("twin") <= k + 1)
    )
    candidates = stage_as_parquet(pruned.drop("twin").distinct())

    block_counts = {
        name: 1 + (df.agg(F.sum(size("embedding"))).first()[0] or 0) // values_per_block
        for name, df in (("query_block", queries), ("candidate_block", candidates))
    }

    def group_by_tile(df: DataFrame, block_col: str, other_col: str):
        return df.select(
            "*",
            size("embedding").alias("length"),
            pmod(F.hash("vec_id"), block_counts[block_col]).alias(block_col),
            explode(sequence(lit(0), lit(block_counts[other_col] - 1))).alias(
                other_col
            ),
        ).groupBy("length", *block_counts)

    def search(query_rows: pa.Table, candidate_rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_tile(k, query_rows, candidate_rows), _PAIR_SCHEMA
        )

    return (
        group_by_tile(queries, "query_block", "candidate_block")
        .cogroup(group_by_tile(candidates, "candidate_block", "query_block"))
        .applyInArrow(search, "query_id long, score double, vec_id long")
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            partial(_merge_top_k, k),
            "query_id long, rank int, score double, vec_id long",
        )
        .select("query_id", "rank", "vec_id", "score")
    )


@dataclass(frozen=True)
class QuantisedVectors:
    """Vectors approximated as ``scales * codes``; ``errors`` bounds each reconstruction error."""

    codes: np.ndarray
    scales: np.ndarray
    squared_lengths: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        scales = np.abs(vectors).max(axis=1) / 127
        codes = np.rint(vectors / scales[:, None]).astype(np.int8)
        decoded = codes * scales[:, None]
        sq_norms = np.einsum("ij,ij->i", decoded, decoded)
        errors = np.linalg.norm(
            vectors - decoded, axis=1
        ) + _ROUNDING_TOLERANCE * np.sqrt(sq_norms)
        # Use floats for fast BLAS products; int8 dot products stay exact in a wide enough type.
        exact_dtype = np.float32 if codes.shape[1] * 127**2 < 1 << 24 else np.float64
        return cls(codes.astype(exact_dtype), scales, sq_norms, errors)

    def distance_bounds(self, other: QuantisedVectors) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise distances between the original vectors."""
        dot_products = (
            (self.codes @ other.codes.T) * self.scales[:, None] * other.scales
        )
        sq_distances = (
            self.squared_lengths[:, None] + other.squared_lengths - 2 * dot_products
        )
        estimates = np.sqrt(np.maximum(sq_distances, 0))
        errors = self.errors[:, None] + other.errors
        return estimates - errors, estimates + errors


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    valid_df = df.filter(isnotnull("vec_id") & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("long"), "embedding")


def _search_tile(
    k: int, queries: pa.Table, candidates: pa.Table
) -> Iterator[pa.RecordBatch]:
    if not (queries.num_rows and candidates.num_rows):
        return
    ids, vectors = _to_ids_and_matrix(candidates)
    quantised = QuantisedVectors.of(vectors)
    for batch in queries.to_batches(max(_VALUES_PER_BATCH // len(ids), 1)):
        query_ids, query_vectors = _to_ids_and_matrix(batch)
        lower, upper = QuantisedVectors.of(query_vectors).distance_bounds(quantised)
        is_self_match = query_ids[:, None] == ids
        upper[is_self_match] = np.inf
        kth = min(k, len(ids)) - 1
        rows, cols = np.nonzero(
            ~(is_self_match | (lower > np.partition(upper, kth)[:, [kth]]))
        )

        n_chunks = 1 + len(rows) * vectors.shape[1] // _VALUES_PER_BATCH
        scores = np.concatenate(
            [
                np.linalg.norm(query_vectors[i] - vectors[j], axis=1)
                for i, j in zip(
                    np.array_split(rows, n_chunks), np.array_split(cols, n_chunks)
                )
            ]
        )
        order = np.lexsort((ids[cols], scores, rows))
        top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        yield pa.record_batch(
            [query_ids[rows[top_k]], scores[top_k], ids[cols[top_k]]], _PAIR_SCHEMA
        )


def _to_ids_and_matrix(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    values = from_list_array(rows["embedding"])[1].astype(np.float64)
    return rows["vec_id"].to_numpy(), values.reshape(rows.num_rows, -1)


def _merge_top_k(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge per-tile results into each query's top k by streaming them through a bounded heap."""
    pairs = (pair for batch in batches for pair in zip(*batch.to_pydict().values()))
    ranked = (
        (query_id, rank, score, vec_id)
        for _, query_pairs in groupby(pairs, itemgetter(0))
        for rank, (query_id, score, vec_id) in enumerate(
            heapq.nsmallest(k, query_pairs), 1
        )
    )
    while rows := list(islice(ranked, 10_000)):
        yield pa.record_batch(list(zip(*rows)), _RANKED_SCHEMA)
