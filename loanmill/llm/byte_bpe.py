"""Byte-level BPE encoding and decoding.

A regex pre-tokenises each text into *pieces*, and the bytes of each piece are merged by rank. Long
texts are split into overlapping chunks that tasks pre-tokenise in parallel, each treating its chunk
as the start of the text. This affects at most the first two pieces, after which the boundaries
match those of the previous chunk. The chunks are then reassembled at a shared boundary.
"""

from __future__ import annotations

import base64
from collections.abc import Iterable, Sequence
from functools import cached_property, partial
from heapq import heapify, heappop, heappush
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    count,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from loanmill.llm.arrays import to_list_array, run_start_mask, concat_lists
from loanmill.llm.rows import ROW_KEY, alias_columns, row_key, text_bytes
from loanmill.llm.texts import TextBatch
from loanmill.llm.workers import make_arrow_udf

# Pre-tokenisation pattern of the public 50k byte-level vocabularies. Its matches cover any text
# without gaps, it has no lookbehind, and appending text can only change the last two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_PIECE = regex.compile(SPLIT_PATTERN)
_HOLDBACK_PIECES = 2

_NO_MERGE = (1 << 31) - 1
_LONG_PIECE_THRESHOLD = 64


class Vocabulary:
    """BPE tokens ordered by rank, which is also the token id. Must include all 256 single bytes."""

    def __init__(self, tokens: Sequence[bytes]):
        self.tokens = list(tokens)
        if len({token for token in self.tokens if len(token) == 1}) < 256:
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Read a vocabulary file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls([tokens_by_rank[rank] for rank in range(len(tokens_by_rank))])

    def encode(self, texts: Iterable[list[str]]) -> pa.ListArray:
        """Encode one or more pre-tokenised texts as token ids, merging each distinct piece once."""
        piece_lists = pa.concat_arrays(
            [pa.array([pieces], pa.list_(pa.string())) for pieces in texts]
        )
        dict_encoded = piece_lists.flatten().dictionary_encode()
        pieces = TextBatch.of(dict_encoded.dictionary)
        is_long = pieces.lengths > _LONG_PIECE_THRESHOLD
        merged = [
            *map(
                self._merge_together,
                TextBatch.of(pieces.to_arrow().filter(~is_long)).slices(),
            ),
            pa.array(
                map(self._merge_alone, pieces.to_arrow().filter(is_long).to_pylist()),
                pa.list_(pa.int32()),
            ),
        ]
        inverse_order = np.argsort(np.argsort(is_long, kind="stable"))
        ids = pa.concat_arrays(merged).take(
            inverse_order[dict_encoded.indices.to_numpy()]
        )
        return concat_lists(ids, piece_lists.offsets.to_numpy())

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode token ids to bytes. Null lists return empty bytes; unknown ids raise an error."""
        tokens = TextBatch.of(self._column.take(ids.flatten()))
        list_offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
        return (
            TextBatch(tokens.data, tokens.offsets[list_offsets])
            .to_arrow()
            .cast(pa.binary())
        )

    def _merge_together(self, pieces: TextBatch) -> pa.ListArray:
        """Apply vectorised BPE merges to a batch of short pieces.

        Each iteration merges the lowest-ranked pair in every piece, choosing the leftmost on ties.
        """
        ids = self._byte_ids[pieces.data]
        piece_indices = np.repeat(np.arange(len(pieces)), pieces.lengths)
        ranks = self._ranks_at(ids, piece_indices, np.arange(len(ids)))
        finished_ids, finished_piece_indices = [], []
        while len(ids):
            starts = np.flatnonzero(run_start_mask(piece_indices))
            best_pairs = np.minimum.reduceat(ranks << 32 | np.arange(len(ids)), starts)
            can_merge = best_pairs >> 32 != _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(starts, append=len(ids)))
            finished_ids.append(ids[~is_active])
            finished_piece_indices.append(piece_indices[~is_active])

            positions = best_pairs[can_merge] & 0xFFFFFFFF
            ids[positions], is_active[positions + 1] = ranks[positions], False
            ranks[positions] = ranks[positions - 1] = -1
            ids = ids[is_active]
            piece_indices = piece_indices[is_active]
            ranks = ranks[is_active]
            stale = np.flatnonzero(ranks < 0)
            ranks[stale] = self._ranks_at(ids, piece_indices, stale)
        piece_indices = np.concatenate(finished_piece_indices)
        ids = np.concatenate(finished_ids)[np.argsort(piece_indices, kind="stable")]
        return to_list_array(np.bincount(piece_indices), ids.astype(np.int32))

    def _ranks_at(
        self, ids: np.ndarray, piece_indices: np.ndarray, at: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of each token indexed by ``at`` and the next token in its piece."""
        pairs, ranks = self._merges
        next_positions = np.minimum(at + 1, len(ids) - 1)
        pair_indices = pairs.get_indexer(
            ids[at] * len(self.tokens) + ids[next_positions]
        )
        has_next = (next_positions > at) & (
            piece_indices[at] == piece_indices[next_positions]
        )
        return np.where(has_next, ranks[pair_indices], _NO_MERGE)

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Merge one piece of any length using a heap, in the same order as ``_merge_together``."""
        ends = list(range(1, len(piece) + 1))
        starts = list(range(-1, len(piece)))

        def get_pair(start: int) -> tuple[int, int, int]:
            if start < 0 or ends[start] == len(piece):
                return _NO_MERGE, start, start
            end = ends[ends[start]]
            return self._ids.get(piece[start:end], _NO_MERGE), start, end

        heap = [get_pair(start) for start in range(len(piece))]
        heapify(heap)
        while heap[0][0] != _NO_MERGE:
            pair = _, start, end = heappop(heap)
            if ends[start] and pair == get_pair(start):
                ends[ends[start]] = 0
                ends[start], starts[end] = end, start
                heappush(heap, get_pair(start))
                heappush(heap, get_pair(starts[start]))
        return [self._ids[piece[start:end]] for start, end in enumerate(ends) if end]

    @cached_property
    def _ids(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self.tokens)}

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self._ids[bytes([byte])] for byte in range(256)])

    @cached_property
    def _column(self) -> pa.Array:
        return pa.array(self.tokens, pa.large_binary())

    @cached_property
    def _merges(self) -> tuple[pd.Index, np.ndarray]:
        """All mergeable token pairs and their ranks, with a trailing sentinel for other pairs."""
        ids = self._ids
        merges = {
            ids[token[:split_index]] * len(self.tokens) + ids[token[split_index:]]: rank
            for token, rank in ids.items()
            for split_index in range(1, len(token))
            if token[:split_index] in ids and token[split_index:] in ids
        }
        return pd.Index(list(merges), np.int64), np.array([*merges.values(), _NO_MERGE])


def encode(
    documents_df: DataFrame,
    vocabulary: Vocabulary,
    chunk_chars: int = 1 << 15,
    overlap: int = 256,
) -> DataFrame:
    """Tokenise every row, returning only the ``doc_id`` and ``ids`` columns.

    Token ids do not depend on chunking. Null and empty texts produce an empty array, special-token
    strings are treated as plain text, and duplicate rows and rows with a null id are encoded
    normally. Texts that fit in one chunk are encoded map-side; only longer texts are shuffled.
    """
    spark = documents_df.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def encode_texts(texts: pa.Array) -> pa.Array:
        return broadcast_vocab.value.encode(map(_PIECE.findall, texts.to_pylist()))

    def chunk_texts(texts: pa.Array) -> pa.Array:
        chunks = map(
            partial(overlapping_chunks, chunk_chars, overlap), texts.to_pylist()
        )
        return pa.array(chunks, pa.list_(pa.string()))

    def pretokenise_chunks(chunks: pa.Array) -> pa.Array:
        return pa.array(map(piece_lengths, chunks.to_pylist()), pa.list_(pa.int32()))

    def encode_chunks(chunks: pa.Array, lengths: pa.Array) -> pa.Array:
        length_lists = (
            [part.values.to_numpy().tolist() for part in parts] for parts in lengths
        )
        pieces = map(partial(stitched, chunk_chars), chunks.to_pylist(), length_lists)
        return broadcast_vocab.value.encode(pieces)

    text = text_bytes().cast("string")
    is_long = (octet_length("text") > chunk_chars).eqNullSafe(True)
    short_docs_df = documents_df.where(~is_long).select(
        "doc_id", make_arrow_udf(spark, encode_texts, "array<int>")(text).alias("ids")
    )
    chunks = posexplode(make_arrow_udf(spark, chunk_texts, "array<string>")(text))
    ids = make_arrow_udf(spark, encode_chunks, "array<int>")(
        "parts.chunk", "parts.lengths"
    )
    long_docs_df = (
        documents_df.where(is_long)
        .select("doc_id", *alias_columns(**row_key()), chunks.alias("number", "chunk"))
        .groupBy("doc_id", *ROW_KEY, "number", "chunk")
        .agg(count("*").cast("int").alias("copies"))
        .withColumn(
            "lengths", make_arrow_udf(spark, pretokenise_chunks, "array<int>")("chunk")
        )
        .repartition(*ROW_KEY)
        .groupBy("doc_id", *ROW_KEY, "copies")
        .agg(
            sort_array(collect_list(struct("number", "chunk", "lengths"))).alias(
                "parts"
            )
        )
        .withColumn("ids", ids)
        .select("doc_id", "ids", explode(sequence(lit(1), "copies")))
    )
    return short_docs_df.union(long_docs_df.select("doc_id", "ids"))


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add a ``decoded`` column with the raw bytes of ``ids``, which may end mid-character."""
    spark = encoded_df.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    decode_udf = make_arrow_udf(
        spark, lambda ids: broadcast_vocab.value.decode(ids), "binary"
    )
    return encoded_df.withColumn("decoded", decode_udf("ids"))


def overlapping_chunks(chunk_chars: int, overlap: int, text: str) -> list[str]:
    return [
        text[i : i + chunk_chars + overlap] for i in range(0, len(text), chunk_chars)
    ]


def piece_lengths(chunk: str) -> list[int]:
    return list(map(len, _PIECE.findall(chunk)))


def stitched(
    chunk_chars: int, chunks: Sequence[str], lengths: Sequence[list[int]]
) -> list[str]:
    """Reassemble the pieces of a full text from its chunks and their piece lengths.

    A chunk's boundaries are valid from the first one that matches a confirmed boundary. If none
    matches yet, e.g. when a piece is longer than the overlap, pre-tokenisation resumes from the
    last confirmed boundary until one does.
    """
    text = "".join(chunk[:chunk_chars] for chunk in chunks)
    boundaries = [0]
    for chunk_index, piece_sizes in enumerate(lengths):
        if chunk_index < len(chunks) - 1:
            piece_sizes = piece_sizes[:-_HOLDBACK_PIECES]
        candidates = list(accumulate(piece_sizes, initial=chunk_index * chunk_chars))
        candidate_indices = {boundary: i for i, boundary in enumerate(candidates)}
        while (
            boundaries[-1] < candidates[-1] and boundaries[-1] not in candidate_indices
        ):
            boundaries.append(_PIECE.match(text, boundaries[-1]).end())
        if boundaries[-1] in candidate_indices:
            boundaries += candidates[candidate_indices[boundaries[-1]] + 1 :]
    return [text[start:end] for start, end in pairwise(boundaries)]
