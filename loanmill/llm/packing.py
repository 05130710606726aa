"""Pack related documents into fixed-length training sequences.

Based on Zhao et al., "Analysing the Impact of Sequence Composition on Language Model Pre-Training"
(2024). Each sequence starts with a seed document and is filled, in rank order, with the seed's top
unused BM25 neighbours from the whole corpus. The document that overflows is split and its
remainder seeds another sequence, so only the final sequence can be partially filled.

Seeds are queried in batches against all index shards, then claim their hits sequentially. A seed
whose hits were claimed by earlier seeds is retried. Once the unused documents fit in one shard,
they are packed with any pending remainders from a single index. The cost is O(seeds * documents).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, isnull, lit, octet_length, pmod

from loanmill.llm.arrays import (
    to_list_array,
    run_start_mask,
    from_list_array,
    lengths_to_offsets,
)
from loanmill.llm.bm25 import TERM_BITS, CorpusStatistics, InvertedIndex, count_terms
from loanmill.llm.corpus_index import CorpusIndex, write_shard
from loanmill.llm.rows import ROW_KEY, alias_columns, text_bytes, with_unique_row_keys
from loanmill.llm.texts import TextBatch
from loanmill.llm.token_ids import WordwiseTokenizer
from loanmill.llm.workers import make_arrow_udf, aggregate_corpus_counts
from loanmill.session import create_scratch_folder, stage_as_parquet

_NUM_TERM_BUCKETS = 1 << TERM_BITS
# Estimated bytes per document on top of its text, so empty documents count towards shard size.
_DOCUMENT_OVERHEAD = 512
_SAMPLES_PER_SHARD = 32
# Approximate total hits per search batch: a greater search depth means fewer seeds per batch.
_HITS_PER_BATCH = 1 << 20
_MIN_SEARCH_DEPTH = 256
# Maximum fraction of all sequences started at once, so few remainders are pending at the end.
_OPEN_FRACTION = 1 / 16
_CHUNKS_PER_BATCH = 1 << 16

_PLAN_COLUMNS = ["shard", "place", "start", "length", "sequence_id", "offset"]
_SHARD_SCHEMA = (
    "shard long, file string, ids_file string, tokens array<long>, weights array<long>"
)
_CHUNK_SCHEMA = """
    doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary
"""

Chunk = tuple[int, int, int]


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | Path,
    eos_token_id: int,
    seq_length: int = 2048,
    shard_bytes: int = 6 << 20,
) -> DataFrame:
    """Pack documents into sequences and return one row per document chunk.

    Only ``doc_id`` and ``text`` are read. Each document is encoded as its token ids followed by
    ``eos_token_id``, ``doc_tokens`` in total; a null or empty text encodes to just ``eos_token_id``.
    A chunk covers ``length`` tokens from ``start``, stored in ``ids`` as little-endian uint32, and
    begins at ``offset`` in sequence ``sequence_id``. Sequence ids are unique but not consecutive.
    Ties, including when a seed has no related neighbour, are broken by ascending id, nulls last.
    Duplicate rows are all packed, and are distributed like any other copies of a text.

    ``shard_bytes`` is the amount of text a task indexes at once; it does not limit the search scope.
    The output is also split into shards of about that size, identified by ``sequence_id >> 32``.
    """
    if seq_length < 1:
        raise ValueError("A sequence must hold at least one token.")
    spark = documents.sparkSession
    doc_freqs, totals = np.split(
        aggregate_corpus_counts(
            documents, _update_corpus_counts, _NUM_TERM_BUCKETS + 2
        ),
        [_NUM_TERM_BUCKETS],
    )
    if not totals[0]:
        return spark.createDataFrame([], _CHUNK_SCHEMA)
    statistics = spark.sparkContext.broadcast(CorpusStatistics.of(*totals, doc_freqs))
    tokenizer = spark.sparkContext.broadcast(WordwiseTokenizer(tokenizer_path))
    index_folder = create_scratch_folder(spark, "index")
    ids_folder = create_scratch_folder(spark, "ids")
    plan_file = f"{create_scratch_folder(spark, 'plan')}/pieces.parquet"
    sort_keys = [("doc_id", "ascending"), ("row_hash", "ascending")]

    def index_shard(shard_key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by(sort_keys)
        texts = TextBatch.of(table["text"])
        lengths, token_ids = from_list_array(tokenizer.value.encode(texts))
        ids_file = _write_token_ids(table["doc_id"], lengths, token_ids, ids_folder)
        index_file = write_shard(InvertedIndex(texts, statistics.value), index_folder)
        # Return unused memory to the OS, since this worker stays alive while others run searches.
        pa.default_memory_pool().release_unused()
        return pa.table(
            {
                "shard": [shard_key[0].as_py()],
                "file": [index_file],
                "ids_file": [ids_file],
                "tokens": [lengths + 1],
                "weights": [texts.lengths + _DOCUMENT_OVERHEAD],
            }
        )

    def extract_chunks(shard_key: tuple, chunks: pa.Table) -> pa.Table:
        table = _read_token_ids(ids_files[shard_key[0].as_py()])
        lengths, token_ids = from_list_array(table["ids"])
        token_ids, lengths = (
            np.insert(token_ids.astype("<u4"), np.cumsum(lengths), eos_token_id),
            lengths + 1,
        )

        doc_indices, starts, sizes = (
            chunks[name].to_numpy() for name in ("place", "start", "length")
        )
        token_offsets = lengths_to_offsets(lengths)[doc_indices] + starts
        return pa.table(
            {
                "doc_id": table["doc_id"].take(doc_indices),
                "start": starts,
                "length": sizes,
                "doc_tokens": lengths[doc_indices],
                "sequence_id": chunks["sequence_id"],
                "offset": chunks["offset"],
                "ids": [
                    token_ids[offset : offset + size].tobytes()
                    for offset, size in zip(token_offsets, sizes)
                ],
            }
        )

    by_shard = _assign_shards(documents, shard_bytes).groupBy("shard")
    shards = (
        stage_as_parquet(by_shard.applyInArrow(index_shard, _SHARD_SCHEMA))
        .toArrow()
        .sort_by("shard")
    )
    (shard_sizes, token_counts), (_, doc_bytes) = from_list_array(
        shards["tokens"]
    ), from_list_array(shards["weights"])
    index = CorpusIndex(spark.sparkContext, shards["file"].to_pylist(), shard_sizes)
    sequences = _plan_sequences(index, token_counts, doc_bytes, seq_length, shard_bytes)
    _write_plan(
        plan_file, _assign_chunk_positions(sequences, doc_bytes, shard_bytes), index
    )
    filesystem, path = fs.FileSystem.from_uri(index_folder)
    filesystem.delete_dir(path)

    ids_files = shards["ids_file"].to_pylist()
    plan = spark.read.parquet(plan_file).repartition(len(ids_files), "shard")
    return plan.groupBy("shard").applyInArrow(extract_chunks, _CHUNK_SCHEMA)


def fill_windows(
    lengths: np.ndarray, seq_length: int, score_fn: Callable[[int], np.ndarray]
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(doc_index, start, length)`` chunks that fill consecutive sequences without gaps."""
    used = np.zeros(len(lengths), bool)
    doc_index, capacity = 0, seq_length
    for _ in lengths:
        used[doc_index], start = True, 0
        while start < lengths[doc_index]:
            if capacity == seq_length:
                seed, scores = doc_index, None
            size = min(lengths[doc_index] - start, capacity)
            yield doc_index, start, size
            start = start + size
            capacity = capacity - size or seq_length
        if scores is None:
            scores = score_fn(seed)
        scores[used] = -1
        doc_index = scores.argmax()


def _plan_sequences(
    index: CorpusIndex,
    token_counts: np.ndarray,
    doc_bytes: np.ndarray,
    seq_length: int,
    shard_bytes: int,
) -> Iterator[list[Chunk]]:
    """Yield each sequence as a list of ``(doc_index, start, length)`` chunks in selection order."""
    remaining = token_counts.copy()
    unused = np.ones(len(token_counts), bool)
    pending = []
    depth = _MIN_SEARCH_DEPTH
    max_seeds = int(_OPEN_FRACTION * token_counts.sum() / seq_length)

    def take_chunk(doc_index: int, capacity: int) -> Chunk:
        start = token_counts[doc_index] - remaining[doc_index]
        length = min(remaining[doc_index], capacity)
        remaining[doc_index] -= length
        unused[doc_index] = False
        return doc_index, start, length

    while (
        doc_bytes.sum(where=unused) > shard_bytes
        and remaining.sum(where=unused) >= seq_length
    ):
        batch_size = max(min(max_seeds, _HITS_PER_BATCH // depth), 1)
        seeds = np.array([*pending, *np.flatnonzero(unused)[:batch_size]][:batch_size])
        pending = pending[batch_size:]
        num_underfilled = 0
        for seed, is_new, hits in zip(
            seeds, unused[seeds], index.search(seeds, unused, depth)
        ):
            if is_new and not unused[seed]:
                continue
            members = np.append(seed, hits[unused[hits] & (hits != seed)])
            offsets = lengths_to_offsets(remaining[members])
            if offsets[-1] < seq_length:
                num_underfilled += 1
                pending += [] if is_new else [seed]
                continue
            members = members[: np.searchsorted(offsets, seq_length)]
            yield [
                take_chunk(member, seq_length - offset)
                for member, offset in zip(members, offsets)
            ]
            while remaining[members[-1]] >= seq_length:
                yield [take_chunk(members[-1], seq_length)]
            if remaining[members[-1]]:
                pending.append(members[-1])
        if num_underfilled > len(seeds) / 4:
            depth *= 2
        elif not num_underfilled:
            depth = max(depth // 2, _MIN_SEARCH_DEPTH)

    remaining_docs = np.flatnonzero(remaining)
    if len(remaining_docs):
        chunks, capacity = [], seq_length
        for local_index, _, length in fill_windows(
            remaining[remaining_docs], seq_length, index.gather(remaining > 0).scores
        ):
            if not capacity:
                yield chunks
                chunks, capacity = [], seq_length
            chunks.append(take_chunk(remaining_docs[local_index], length))
            capacity -= length
        yield chunks


def _assign_chunk_positions(
    sequences: Iterable[list[Chunk]], doc_bytes: np.ndarray, shard_bytes: int
) -> Iterator[tuple[int, ...]]:
    """Yield each chunk with its sequence id and its offset within that sequence."""
    shard = seq_index = used_bytes = 0
    for chunks in sequences:
        seq_bytes = sum(
            doc_bytes[doc_index] for doc_index, start, _ in chunks if not start
        )
        if seq_index and seq_bytes and used_bytes + seq_bytes > shard_bytes:
            shard, seq_index, used_bytes = shard + 1, 0, 0
        offset = 0
        for doc_index, start, length in chunks:
            yield doc_index, start, length, shard << 32 | seq_index, offset
            offset += length
        seq_index = seq_index + 1
        used_bytes = used_bytes + seq_bytes


def _write_plan(
    uri: str, chunks: Iterator[tuple[int, ...]], index: CorpusIndex
) -> None:
    filesystem, path = fs.FileSystem.from_uri(uri)
    schema = pa.schema(dict.fromkeys(_PLAN_COLUMNS, pa.int64()))
    with pq.ParquetWriter(path, schema, filesystem) as writer:
        while batch := list(islice(chunks, _CHUNKS_PER_BATCH)):
            doc_indices, *columns = np.array(batch, np.int64).T
            writer.write_table(
                pa.table([*index.locate(doc_indices), *columns], _PLAN_COLUMNS)
            )


def _write_token_ids(
    doc_ids: pa.ChunkedArray, lengths: np.ndarray, token_ids: np.ndarray, folder: str
) -> str:
    """Write token ids to a new file to avoid tokenizing twice, and return its URI."""
    downcast_ids = token_ids.astype(np.min_scalar_type(token_ids.max(initial=0)))
    table = pa.table({"doc_id": doc_ids, "ids": to_list_array(lengths, downcast_ids)})
    uri = f"{folder}/{uuid.uuid4().hex}"
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_output_stream(path) as stream:
        with pa.ipc.new_stream(stream, table.schema, options=options) as writer:
            writer.write_table(table)
    return uri


def _read_token_ids(uri: str) -> pa.Table:
    filesystem, path = fs.FileSystem.from_uri(uri)
    with filesystem.open_input_stream(path) as stream:
        return pa.ipc.open_stream(stream).read_all()


def _assign_shards(documents: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign documents to shards of about ``shard_bytes`` by id range, nulls last.

    Range boundaries are estimated from a hash-based sample of rows, weighted by size.
    """
    columns = alias_columns(
        doc_id=col("row.doc_id").cast("long"), text=text_bytes("row.text")
    )
    keyed = with_unique_row_keys(documents.select("doc_id", "text")).select(
        *ROW_KEY, *columns
    )
    key_columns = [isnull("doc_id").cast("long"), *ROW_KEY]

    def to_sort_keys(key_arrays: Iterable[pa.Array]) -> np.ndarray:
        return np.rec.fromarrays([array.to_numpy() for array in key_arrays])

    sample_interval = max(shard_bytes // _SAMPLES_PER_SHARD, 1)
    doc_bytes = octet_length("text").cast("long") + _DOCUMENT_OVERHEAD
    sample = keyed.filter(pmod("row_hash", lit(sample_interval)) < doc_bytes)
    *key_arrays, weights = (
        sample.select(*key_columns, greatest(doc_bytes, lit(sample_interval)))
        .toArrow()
        .columns
    )
    keys = to_sort_keys(key_arrays)
    order = np.argsort(keys)
    boundaries = keys[order][
        run_start_mask(
            lengths_to_offsets(weights.to_numpy()[order])[:-1] // shard_bytes
        )
    ][1:]

    def find_shard(*key_arrays: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(boundaries, to_sort_keys(key_arrays), "right"))

    shard = make_arrow_udf(documents.sparkSession, find_shard, "long")(*key_columns)
    return keyed.select("row_hash", "doc_id", "text", shard.alias("shard"))


def _update_corpus_counts(counters: np.ndarray, texts: TextBatch) -> None:
    """Accumulate per-term document frequencies, the document count and the total term count."""
    _, terms, term_freqs = count_terms(texts)
    np.add.at(counters, terms, 1)
    counters[-2:] += len(texts), term_freqs.sum()
