"""A corpus-wide BM25 index, stored as files in a shared folder and scanned on every search.

Documents are indexed consecutively across shards, and each shard stores its documents' terms.
A run (a sequence of consecutive shards) is inverted into segments, which cluster documents by
their frequent terms. Seed documents, used as queries, are clustered the same way. Clustering makes
scoring cheaper without affecting scores: every query group is scored against every segment.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterable, Iterator
from itertools import pairwise, product, starmap

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import SparkContext

from loanmill.llm.arrays import lengths_to_offsets, concat_ranges
from loanmill.llm.bm25 import InvertedIndex, Postings, QueryBatch
from loanmill.llm.term_groups import cluster_texts

# Maximum number of tasks the runs are split across per seed. Extra parallelism splits the seeds.
_RUN_GROUPS = 8
_MIN_RUNS = 4
_SHARDS_PER_RUN = 32
# Maximum segment weight. A document's weight is its posting count plus a fixed overhead.
_SEGMENT_WEIGHT = 3 << 20
_DOCUMENT_OVERHEAD = 192
_SEEDS_AT_ONCE = 1536
# A hit packs the score into the high 32 bits and the complement of the document index into the
# low 32 bits, so larger values rank higher.
_DOC_INDEX_MASK = (1 << 32) - 1

# (file, first document index, exclusive end document index)
Shard = tuple[str, int, int]


def write_shard(index: InvertedIndex, folder: str) -> str:
    """Write document offsets, terms and weighting to a new shard file and return its path."""
    (offsets, terms), file = index.queries, f"{folder}/{uuid.uuid4().hex}"
    with _create(file) as stream:
        stream.write((offsets.nbytes + terms.itemsize * offsets).tobytes())
        stream.write(terms.tobytes())
        with pa.CompressedOutputStream(stream, "zstd") as compressed:
            compressed.write(pickle.dumps(index.weighting()))
    return file


class CorpusIndex:
    """A distributed index over shard ``files``, whose document counts are given by ``sizes``.

    Segment files are written alongside the shards.
    """

    def __init__(self, sc: SparkContext, files: list[str], sizes: np.ndarray):
        self._context = sc
        self._firsts = lengths_to_offsets(sizes)
        self._shards = list(
            zip(files, self._firsts.tolist(), self._firsts[1:].tolist())
        )
        n_tasks = max(sc.defaultParallelism, _MIN_RUNS)
        n_groups = n_tasks // -(-n_tasks // _RUN_GROUPS)
        n_runs = min(
            n_groups * -(-len(files) // (n_groups * _SHARDS_PER_RUN)), len(files)
        )
        run_bounds = np.arange(n_runs + 1) * len(files) // n_runs
        runs = [self._shards[start:stop] for start, stop in pairwise(run_bounds)]
        self._segments = sc.parallelize(runs, n_runs).map(_write_segments).collect()
        self._run_firsts = self._firsts[run_bounds]

    def locate(self, doc_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's shard index and its position within that shard."""
        shard_indices = np.searchsorted(self._firsts, doc_indices, "right") - 1
        return shard_indices, doc_indices - self._firsts[shard_indices]

    def search(self, seeds: np.ndarray, doc_mask: np.ndarray, k: int) -> np.ndarray:
        """Return each seed's top ``k`` documents among those in ``doc_mask``, in rank order.

        Ties are broken by lowest document index. Executors load the seed terms and merge the hits,
        so only the final document indices are collected to the driver.
        """
        run_masks = np.split(doc_mask, self._run_firsts[1:-1])
        runs = [
            run
            for run in zip(self._segments, self._run_firsts, run_masks)
            if run[-1].any()
        ]
        k, n_tasks = min(k, doc_mask.sum()), self._context.defaultParallelism
        max_groups = min(len(runs), _RUN_GROUPS)
        seed_blocks = np.array_split(seeds, min(-(-n_tasks // max_groups), len(seeds)))
        n_groups = min(n_tasks // len(seed_blocks), max_groups)
        broadcast = self._context.broadcast((runs, self._shards, seed_blocks))

        def search_group(task: tuple[int, int]) -> Iterator[tuple[int, np.ndarray]]:
            (block_idx, group_idx), (runs, shards, seed_blocks) = task, broadcast.value
            query_groups = _group_queries(
                _load_seed_terms(shards, seed_blocks[block_idx])
            )
            hits = _search_top_hits(runs[group_idx::n_groups], query_groups, k)
            return enumerate(np.array_split(hits, n_groups), block_idx * n_groups)

        def merge_hits(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return _take_top_hits(np.hstack([left, right]), k)

        tasks = list(product(range(len(seed_blocks)), range(n_groups)))
        hits_rdd = self._context.parallelize(tasks, len(tasks)).flatMap(search_group)
        ranked_rdd = hits_rdd.reduceByKey(merge_hits, len(tasks)).mapValues(
            _get_ranked_doc_indices
        )
        results = ranked_rdd.collectAsMap()
        ranked_rdd.cleanShuffleDependencies()
        broadcast.destroy()
        return np.vstack([results[key] for key in range(len(tasks))])

    def gather(self, doc_mask: np.ndarray) -> InvertedIndex:
        """Collect the selected documents into one in-memory index. The selection must be small."""
        shards = _select_shards(self._shards, doc_mask)
        rdd = self._context.parallelize(shards, min(len(shards), _RUN_GROUPS))
        return InvertedIndex.joined(
            rdd.map(lambda shard: _load_shard_index(*shard)).collect()
        )


def _select_shards(
    run: list[Shard], doc_mask: np.ndarray
) -> list[tuple[str, np.ndarray]]:
    """Return ``(file, mask)`` for each shard in the run that contains selected documents."""
    shard_masks = np.split(doc_mask, np.cumsum([end - first for _, first, end in run]))
    return [(file, mask) for (file, _, _), mask in zip(run, shard_masks) if mask.any()]


def _write_segments(run: list[Shard]) -> list[str]:
    """Write one file per segment, containing its run-relative document indices and postings.

    Segments with longer documents come first, because their hits prune most candidates in later
    segments.
    """

    def iter_shard_terms() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for file, first, end in run:
            with _open_input_file(file) as stream:
                yield _read_terms(stream, end - first)

    def fits(lengths: np.ndarray) -> bool:
        return lengths.sum() + _DOCUMENT_OVERHEAD * len(lengths) <= _SEGMENT_WEIGHT

    def write_segment(local_indices: np.ndarray) -> str:
        mask = np.zeros(len(lengths), bool)
        file = f"{run[0][0]}-{uuid.uuid4().hex}"
        mask[local_indices] = True
        postings = InvertedIndex.joined(
            starmap(_load_shard_index, _select_shards(run, mask))
        ).postings
        with _create(file) as stream:
            stream.write(
                pickle.dumps((local_indices, postings), pickle.HIGHEST_PROTOCOL)
            )
        return file

    lengths = np.concatenate([np.diff(offsets) for offsets, _ in iter_shard_terms()])
    clusters = sorted(
        cluster_texts(iter_shard_terms, fits), key=lambda idx: -lengths[idx].mean()
    )
    return list(map(write_segment, clusters))


def _load_seed_terms(shards: list[Shard], seeds: np.ndarray) -> list[np.ndarray]:
    shard_ids = np.searchsorted([end for *_, end in shards], seeds, "right")
    terms = [None] * len(seeds)
    for shard_id in np.unique(shard_ids):
        file, first, end = shards[shard_id]
        with _open_input_file(file) as stream:
            offsets = _read_term_offsets(stream, end - first)
            for seed_idx in np.flatnonzero(shard_ids == shard_id):
                start, stop = offsets[seeds[seed_idx] - first :][:2]
                terms[seed_idx] = np.frombuffer(
                    stream.read_at(stop - start, start), np.int32
                )
    return terms


def _group_queries(terms: list[np.ndarray]) -> list[tuple[np.ndarray, QueryBatch]]:
    """Cluster similar seeds and return each cluster's seed indices and query batch."""

    def concat_terms(seed_indices: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
        seed_terms = [terms[seed_idx] for seed_idx in seed_indices]
        return lengths_to_offsets(list(map(len, seed_terms))), np.concatenate(
            seed_terms
        )

    chunks = np.array_split(np.arange(len(terms)), -(-len(terms) // _SEEDS_AT_ONCE))
    clusters = cluster_texts(
        lambda: map(concat_terms, chunks), lambda x: len(x) <= _SEEDS_AT_ONCE
    )
    return [
        (seed_indices, QueryBatch(*concat_terms(seed_indices)))
        for seed_indices in clusters
    ]


def _search_top_hits(
    runs: list[tuple[list[str], int, np.ndarray]],
    query_groups: list[tuple[np.ndarray, QueryBatch]],
    k: int,
) -> np.ndarray:
    """Return each seed's top ``k`` hits among the runs' selected documents, padded with zeros."""
    hits = np.zeros(
        (sum(len(seed_indices) for seed_indices, _ in query_groups), k), np.int64
    )
    for doc_indices, postings in (
        segment for run in runs for segment in _segments(*run)
    ):
        for seed_indices, queries in query_groups:
            for scores in postings.score_blocks(queries):
                rows, seed_indices = np.split(seed_indices, [len(scores)])
                hits[rows] = _merge_top_hits(hits[rows], scores, doc_indices)
    return hits


def _segments(
    files: list[str], first: int, doc_mask: np.ndarray
) -> Iterator[tuple[np.ndarray, Postings]]:
    """Yield the global indices and postings of the selected documents in each segment of a run."""
    for file in files:
        with _open_input_file(file) as stream:
            local_indices, postings = pickle.loads(stream.read())
        if doc_mask[local_indices].any():
            postings = postings.only(doc_mask[local_indices])
            yield first + local_indices[doc_mask[local_indices]], postings


def _merge_top_hits(
    hits: np.ndarray, scores: np.ndarray, doc_indices: np.ndarray
) -> np.ndarray:
    """Merge newly scored documents into ``hits``, pruning scores that cannot reach the top k."""
    bits, k = scores.view(np.int32), hits.shape[1]
    thresholds = (hits.min(axis=1, keepdims=True) >> 32).astype(np.int32)
    is_candidate = bits >= thresholds
    if np.count_nonzero(is_candidate) > 2 * hits.size:
        is_candidate = bits >= np.maximum(thresholds, np.partition(bits, -k)[:, [-k]])
    candidates = np.flatnonzero(is_candidate)
    row_starts = np.arange(len(hits) + 1) * len(doc_indices)
    counts = np.diff(np.searchsorted(candidates, row_starts))
    docs = doc_indices.take(candidates - np.repeat(row_starts[:-1], counts))
    merged = np.zeros((len(hits), k + counts.max()), np.int64)
    merged[:, :k] = hits
    slots = concat_ranges(np.arange(len(hits)) * merged.shape[1] + k, counts)
    merged.ravel()[slots] = (
        bits.take(candidates).astype(np.int64) << 32 | ~docs & _DOC_INDEX_MASK
    )
    return _take_top_hits(merged, k)


def _take_top_hits(hits: np.ndarray, k: int) -> np.ndarray:
    if hits.shape[1] <= k:
        return hits
    hits.partition(-k)
    return hits[:, -k:].copy()


def _get_ranked_doc_indices(hits: np.ndarray) -> np.ndarray:
    return (~np.sort(hits)[:, ::-1] & _DOC_INDEX_MASK).astype(np.uint32)


def _load_shard_index(file: str, doc_mask: np.ndarray) -> InvertedIndex:
    """Load a shard's index, filtered to the documents in ``doc_mask``."""
    with _open_input_file(file) as stream:
        queries = _read_terms(stream, len(doc_mask))
        weighting = pickle.loads(pa.CompressedInputStream(stream, "zstd").read())
    return InvertedIndex.restored(*queries, weighting).only(doc_mask)


def _read_terms(stream: pa.NativeFile, n_docs: int) -> tuple[np.ndarray, np.ndarray]:
    offsets = _read_term_offsets(stream, n_docs)
    terms = np.frombuffer(stream.read(offsets[-1] - offsets[0]), np.int32)
    return (offsets - offsets[0]) // terms.itemsize, terms


def _read_term_offsets(stream: pa.NativeFile, n_docs: int) -> np.ndarray:
    return np.frombuffer(stream.read(8 * (n_docs + 1)), np.int64)


def _open_input_file(file: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(file)
    return filesystem.open_input_file(path)


def _create(file: str) -> pa.NativeFile:
    filesystem, path = fs.FileSystem.from_uri(file)
    return filesystem.open_output_stream(path)
