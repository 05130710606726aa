"""Exact substring deduplication across a corpus, using suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of one text. If a window occurs at more than one
position, every occurrence is removed in full.

A single suffix array over the corpus is infeasible, so windows are partitioned such that identical
ones land in the same shard:

1. A window's *anchor* is its minimizer: the minimum hash of its fixed-length substrings, which
   depends only on its content. Consecutive windows with the same anchor form a *segment*. A segment
   with a unique anchor has no duplicates elsewhere, so its text is not shuffled.
2. Each remaining anchor is assigned a *route*, its partition key. Anchors that occur close together
   in a few texts share a route, so adjacent segments are shuffled as a single *passage*.
3. Passages are counted and deduplicated by route and 64-bit digest. Each distinct passage is
   shuffled once, or not at all if every passage on its route has an exact duplicate.
4. Passages are trimmed to *candidate spans* by dropping windows with a unique hash. This removes
   the differences between near-duplicates, so candidate spans are deduplicated in the same way.
5. Routes are hash-partitioned into shards. Each shard's candidate spans are suffix-sorted, and the
   longest common prefix (LCP) of adjacent suffixes identifies the repeated windows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from loanmill.functions.expressions import to_named_columns
from loanmill.llm.arrays import (
    to_list_array,
    to_struct_array,
    run_start_mask,
    from_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from loanmill.llm.induced_sort import iter_suffix_array
from loanmill.llm.rows import ROW_KEY, text_bytes, with_unique_row_keys, unnest_row
from loanmill.llm.spill import RadixQueue, SpillStore, PagedArray
from loanmill.llm.texts import SLICE_BYTES, STARTS_CHARACTER, RollingHash, TextBatch
from loanmill.llm.workers import make_arrow_udf
from loanmill.operators.lookup import skew_aware_join
from loanmill.session import create_scratch_folder, stage_as_parquet
from loanmill.sources.filesystem import to_arrow_uri

_VARIANT_KEY = ["route", "digest"]
_SEGMENT_SCHEMA = """
    row_id long, row_hash long, start int, length int, anchor long, digest long, echo boolean
"""
_EXCERPT_SCHEMA = (
    "route long, digest long, start int, end int, copied boolean, text binary"
)
_TRIM_BATCH_SIZE = 1 << 19
_SHARDS_PER_TASK = 16
_REGION_BYTES = 1 << 14
_RARE_ANCHOR_THRESHOLD = 16
_SEPARATOR = 0xFF  # UTF-8 has no byte above 0xF4, so bytes shifted by one never collide with this.


@dataclass(frozen=True)
class PartitionLimits:
    """Partitioning and memory limits. These affect performance only, never results."""

    shard_bytes: int = 1 << 20
    # Per-task memory budget for a shard's tuples; the rest spills to the shared checkpoint folder.
    memory_bytes: int = 160 << 20
    # A route with more distinct passages than this is split using longer anchors.
    passages_per_route: int = 5_000


def find_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    limits: PartitionLimits = PartitionLimits(),
) -> DataFrame:
    """Add ``removed`` (maximal repeated byte spans) and ``kept`` (the remaining bytes).

    Matches never cross document boundaries, but may occur within one document and overlap. All
    occurrences are removed, so no tie-breaking is needed, and a duplicate row loses its whole text
    unless it is shorter than ``min_bytes``. Null and empty texts produce no spans and no bytes.
    A span may end inside a multi-byte character; use ``remove_repeats`` to get valid UTF-8.
    """
    return unnest_row(
        _with_removed_spans(documents, min_bytes, False, limits), "removed", "kept"
    )


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    limits: PartitionLimits = PartitionLimits(),
) -> DataFrame:
    """Remove repeated spans from each document, dropping documents that become empty.

    A character is removed entirely if any of its bytes is. Texts without repeats, including null
    and empty ones, are returned unchanged.
    """
    is_unchanged = size("removed") == 0
    text = when(is_unchanged, col("row.text")).otherwise(col("kept").cast("string"))
    remaining = _with_removed_spans(documents, min_bytes, True, limits).filter(
        is_unchanged | (F.length("kept") > 0)
    )
    return unnest_row(remaining.select(col("row").withField("text", text).alias("row")))


def _with_removed_spans(
    documents: DataFrame, window: int, align_to_chars: bool, limits: PartitionLimits
) -> DataFrame:
    if window < 1:
        raise ValueError("min_bytes must be at least 1.")
    remove_spans_udf = make_arrow_udf(
        documents.sparkSession,
        partial(_remove_spans, align_to_chars),
        "removed array<struct<start: int, end: int>>, kept binary",
    )
    rows = with_unique_row_keys(documents)
    texts = rows.select(*ROW_KEY, text_bytes("row.text").alias("text"))
    spans = (
        _find_repeated_spans(texts, window, -(-window // 3), limits)
        .groupBy(*ROW_KEY)
        .agg(flatten(collect_set(array("start", "end"))).alias("spans"))
    )
    return (
        rows.join(spans.hint("shuffle_hash"), ROW_KEY, "left")
        .select("row", remove_spans_udf(text_bytes("row.text"), "spans").alias("cut"))
        .select("row", "cut.*")
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, anchor_bytes: int, limits: PartitionLimits
) -> DataFrame:
    """Return byte spans (``start``, ``end``) per row key that cover all repeated windows."""
    segments = stage_as_parquet(
        texts.mapInArrow(partial(_segments, window, anchor_bytes), _SEGMENT_SCHEMA)
    )
    passages = stage_as_parquet(
        _merge_segments(
            skew_aware_join(segments, _assign_routes(segments), ["anchor"]), window
        )
    )
    variants = stage_as_parquet(
        passages.groupBy(*_VARIANT_KEY).agg(
            count("*").alias("copies"),
            F.min(struct(*ROW_KEY, "start", "length")).alias("place"),
        )
    )
    route_stats = variants.groupBy("route").agg(
        *to_named_columns(crowd="count(*)", fewest="min(copies)")
    )
    candidates = stage_as_parquet(
        _with_passage_text(
            skew_aware_join(variants, route_stats.filter("fewest = 1"), ["route"]),
            texts,
        )
    )

    exact_duplicates = variants.filter("copies > 1").selectExpr(
        *_VARIANT_KEY, "0 AS start", "place.length AS end"
    )
    repeated = _find_cross_passage_spans(
        candidates, window, anchor_bytes, limits
    ).unionByName(exact_duplicates)
    return skew_aware_join(
        passages.withColumnRenamed("start", "shift"), repeated, _VARIANT_KEY
    ).selectExpr(*ROW_KEY, "shift + start AS start", "shift + end AS end")


def _assign_routes(segments: DataFrame) -> DataFrame:
    """Assign a ``route`` to each anchor that may have duplicate windows.

    A rare anchor is routed by one of the text regions that contain it, which bounds the size of a
    route. A frequent anchor, or one from periodic text, gets its own route.
    """
    anchor_stats = segments.groupBy("anchor").agg(
        *to_named_columns(
            holders="count(*)",
            echo="bool_or(echo)",
            region=f"min(xxhash64(row_hash, start DIV {_REGION_BYTES}))",
        )
    )
    route_expr = (
        f"if(holders > {_RARE_ANCHOR_THRESHOLD} OR echo, anchor, region) AS route"
    )
    return anchor_stats.filter("holders > 1 OR echo").selectExpr("anchor", route_expr)


def _merge_segments(segments: DataFrame, window: int) -> DataFrame:
    """Merge consecutive segments that share a route into passages."""
    over_clause = "OVER (PARTITION BY row_id, row_hash ORDER BY start)"
    is_contiguous = (
        f"route <> anchor AND route = lag(route) {over_clause}"
        f" AND start = lag(start + length - {window - 1}) {over_clause}"
    )
    aggregations = to_named_columns(
        length="max(start + length - first)",
        digest="bit_xor(xxhash64(digest, start - first))",
    )
    return (
        segments.selectExpr("*", f"{is_contiguous} AS follows")
        .selectExpr("*", f"max(if(follows, NULL, start)) {over_clause} AS first")
        .groupBy(*ROW_KEY, "route", "first")
        .agg(*aggregations)
        .withColumnRenamed("first", "start")
    )


def _with_passage_text(variants: DataFrame, texts: DataFrame) -> DataFrame:
    """Fetch each passage's bytes from the source location in its ``place`` column."""
    passages_by_row = variants.groupBy("place.row_id", "place.row_hash").agg(
        collect_list(
            struct(*_VARIANT_KEY, "crowd", "place.start", "place.length")
        ).alias("wanted")
    )
    return (
        texts.join(passages_by_row.hint("shuffle_hash"), ROW_KEY)
        .select("text", "wanted")
        .mapInArrow(
            _extract_excerpts, "route long, digest long, crowd long, text binary"
        )
    )


def _find_cross_passage_spans(
    candidates: DataFrame, window: int, anchor_bytes: int, limits: PartitionLimits
) -> DataFrame:
    """Find repeated byte spans among distinct passages that share a route.

    A very common phrase, such as one in a third of all texts, must not skew a single shard. The
    passages of a skewed route contain every occurrence of their windows, so they are searched
    recursively as a separate corpus with longer anchors. Recursion stops at the latest when the
    anchor length reaches the window length.
    """
    spark = candidates.sparkSession
    is_skewed = (col("crowd") > limits.passages_per_route) & lit(anchor_bytes < window)
    total_bytes, has_skew = candidates.agg(
        F.sum(F.length("text")), bool_or(is_skewed)
    ).first()
    spill_dir = to_arrow_uri(spark, create_scratch_folder(spark, "suffixes"))

    def sort_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with SpillStore(spill_dir, limits.memory_bytes) as spill:
            yield from _repeats_in_shard(spill, window, batches)

    def trim_passages(passages: pa.Table) -> pa.Table:
        return _stretches(window, passages)

    passages = candidates.filter(~is_skewed).select(*_VARIANT_KEY, "text")
    candidate_spans = stage_as_parquet(
        _group_into_shards(passages, total_bytes, _TRIM_BATCH_SIZE).applyInArrow(
            trim_passages, _EXCERPT_SCHEMA
        )
    )
    distinct_spans = candidate_spans.filter("text IS NOT NULL").select(
        *_VARIANT_KEY, "start", "text"
    )
    (distinct_bytes,) = distinct_spans.agg(F.sum(F.length("text"))).first()
    spans = (
        _group_into_shards(distinct_spans, distinct_bytes, limits.shard_bytes)
        .applyInArrow(sort_shard, "route long, digest long, start int, end int")
        .union(candidate_spans.filter("copied").select(*_VARIANT_KEY, "start", "end"))
    )
    if not has_skew:
        return spans
    skewed_texts = (
        candidates.filter(is_skewed)
        .select(*_VARIANT_KEY, "text")
        .toDF(*ROW_KEY, "text")
    )
    next_anchor_bytes = window - (window - anchor_bytes) // 12
    return spans.union(
        _find_repeated_spans(skewed_texts, window, next_anchor_bytes, limits)
    )


def _group_into_shards(
    rows: DataFrame, total_bytes: int | None, shard_bytes: int
) -> GroupedData:
    """Hash-partition rows by route into shards of about ``shard_bytes``, a few shards per task.

    The partition count is explicit because Spark would size tasks by compressed bytes, which is a
    poor estimate of the cost of this work.
    """
    num_shards = 1 + (total_bytes or 0) // shard_bytes
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(min(num_shards, 2 * num_cores), num_shards // _SHARDS_PER_TASK)
    sharded = rows.withColumn("shard", pmod(xxhash64("route"), num_shards))
    return sharded.repartition(num_partitions, "shard").groupBy("shard")


def _stretches(window: int, passages: pa.Table) -> pa.Table:
    """Trim the passages of a group of routes to candidate spans that may be repeated.

    Identical spans are flagged as ``copied`` and only one of them keeps its ``text``. None does if
    every span on their route is ``copied``.
    """
    texts = TextBatch.of(passages["text"])
    counts = texts.lengths - window + 1
    starts, text_indices = concat_ranges(texts.offsets[:-1], counts), np.repeat(
        np.arange(len(texts)), counts
    )
    hashes = RollingHash(texts.data).between(starts, starts + window)
    order = np.argsort(hashes)
    is_run_start = run_start_mask(hashes[order])
    candidates = order[~(is_run_start & np.roll(is_run_start, -1))]

    text_indices, starts, ends = _merge_intervals_by_text(
        texts, text_indices[candidates], starts[candidates], starts[candidates] + window
    )
    content = texts.data.tobytes()
    span_texts = [
        content[start:end] for start, end in zip(starts.tolist(), ends.tolist())
    ]
    occurrences = Counter(span_texts)
    last_index = {text: i for i, text in enumerate(span_texts)}
    is_duplicate = np.array([occurrences[text] > 1 for text in span_texts], bool)
    routes = passages["route"].to_numpy()[text_indices]
    needs_sort = np.isin(routes, routes[~is_duplicate])
    deduped_texts = [
        text if needs_sort[i] and last_index[text] == i else None
        for i, text in enumerate(span_texts)
    ]
    return pa.table(
        {
            **{name: passages[name].take(text_indices) for name in _VARIANT_KEY},
            "start": (starts - texts.offsets[text_indices]).astype(np.int32),
            "end": (ends - texts.offsets[text_indices]).astype(np.int32),
            "copied": is_duplicate,
            "text": pa.array(deduped_texts, pa.binary()),
        }
    )


def _repeats_in_shard(
    spill: SpillStore, window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Suffix-sort a shard's concatenated candidate spans and yield the repeated byte spans."""
    metadata_blocks, batch_ends = [], [0]

    def iter_symbols() -> Iterator[np.ndarray]:
        for batch in batches:
            texts = TextBatch.of(batch["text"])
            ends = batch_ends[-1] + np.cumsum(texts.lengths + 1) - 1
            span_offsets = batch["start"].to_numpy()
            metadata = [
                batch["route"],
                batch["digest"],
                ends - texts.lengths - span_offsets,
                ends,
            ]
            metadata_blocks.append(spill.put(np.column_stack(metadata)))
            batch_ends.append(ends[-1] + 1)
            yield np.insert(texts.data + 1, texts.offsets[1:], _SEPARATOR)
        yield np.zeros(1)

    text = PagedArray(spill, np.uint8, iter_symbols())
    repeats_by_batch = RadixQueue(
        spill, range(len(metadata_blocks)), bins=len(metadata_blocks)
    )
    positions = np.zeros(1, np.int32)
    for block, lcp in iter_suffix_array(spill, text, window):
        positions = np.append(positions[-1], block)
        is_match = np.concatenate([[False], lcp >= window, [False]])
        repeated = positions[is_match[:-1] | is_match[1:]]
        batch_indices = np.searchsorted(batch_ends, repeated, "right") - 1
        repeats_by_batch.push(np.column_stack([batch_indices, repeated]))

    for block in repeats_by_batch:
        metadata = metadata_blocks[block[0, 0]]
        routes, digests, starts, ends = spill.read(metadata, 0, len(metadata)).T
        repeated = np.sort(block[:, 1])
        repeated = repeated[repeated + window <= ends[np.searchsorted(ends, repeated)]]
        span_starts, span_ends = _merge_intervals(repeated, repeated + window)
        text_indices = np.searchsorted(ends, span_starts)
        yield pa.record_batch(
            {
                "route": routes[text_indices],
                "digest": digests[text_indices],
                "start": (span_starts - starts[text_indices]).astype(np.int32),
                "end": (span_ends - starts[text_indices]).astype(np.int32),
            }
        )


def _segments(
    window: int, anchor_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield segment metadata without the text. ``echo`` flags possible repeats within a segment."""
    for batch in batches:
        row_offset = 0
        for texts in TextBatch.of(batch["text"]).slices():
            for slice_start in range(0, len(texts.data) - window + 1, SLICE_BYTES):
                text_indices, columns = _extract_segments(
                    texts, slice_start, window, anchor_bytes
                )
                keys = {
                    name: batch[name].take(row_offset + text_indices)
                    for name in ROW_KEY
                }
                yield pa.record_batch(keys | columns)
            row_offset += len(texts)


def _extract_segments(
    texts: TextBatch, slice_start: int, window: int, anchor_bytes: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Segment the windows that start in one byte slice; return text indices and segment columns."""
    data = texts.data[slice_start : slice_start + SLICE_BYTES + window - 1]
    hashes = RollingHash(data).between(
        slice(len(data) - anchor_bytes + 1), slice(anchor_bytes, None)
    )
    hashes_per_window = window - anchor_bytes + 1
    anchors = _sliding_minimum(hashes, hashes_per_window)

    is_start = run_start_mask(anchors)
    boundaries = (
        np.concatenate([texts.offsets, texts.offsets - window + 1]) - slice_start
    )
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(is_start))]] = True
    # Periodic text never changes anchor, so cap each segment at hashes_per_window windows.
    run_offsets = np.append(np.flatnonzero(is_start), len(is_start))
    for i in np.flatnonzero(np.diff(run_offsets) > hashes_per_window):
        is_start[run_offsets[i] : run_offsets[i + 1] : hashes_per_window] = True
    starts = np.flatnonzero(is_start)
    window_counts = np.diff(starts, append=len(is_start))

    # With that cap, every window in a segment contains the last substring of the first window,
    # so that substring recurs if any two of the windows are equal.
    tail_hashes = hashes[hashes_per_window - 1 :]
    may_self_repeat = np.logical_or.reduceat(
        (tail_hashes == np.repeat(tail_hashes[starts], window_counts)) & ~is_start,
        starts,
    )

    text_indices = np.searchsorted(texts.offsets, slice_start + starts, "right") - 1
    in_bounds = slice_start + starts + window <= texts.offsets[text_indices + 1]
    text_indices, starts, lengths = (
        text_indices[in_bounds],
        starts[in_bounds],
        window_counts[in_bounds] + window - 1,
    )
    content = data.tobytes()
    digests = [
        xxh3_64_intdigest(content[start:end])
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    return text_indices, {
        "start": (slice_start + starts - texts.offsets[text_indices]).astype(np.int32),
        "length": lengths.astype(np.int32),
        "anchor": anchors[starts].view(np.int64),
        "digest": np.array(digests, np.uint64).view(np.int64),
        "echo": may_self_repeat[in_bounds],
    }


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def _extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, text_indices = (
            batch["text"].to_pylist(),
            batch["wanted"].value_parent_indices(),
        )
        passages = pa.RecordBatch.from_struct_array(batch["wanted"].flatten())
        locations = np.column_stack(
            [text_indices, passages["start"], passages["length"]]
        ).tolist()
        excerpts = [texts[i][start : start + length] for i, start, length in locations]
        yield passages.drop_columns(["start", "length"]).append_column(
            "text", pa.array(excerpts)
        )


def _remove_spans(
    align_to_chars: bool, text: pa.Array, spans: pa.Array
) -> pa.StructArray:
    texts = TextBatch.of(text)
    counts, bounds = from_list_array(spans)
    text_indices = np.repeat(np.arange(len(texts)), counts // 2)
    starts, ends = (bounds[side::2] + texts.offsets[text_indices] for side in (0, 1))
    if align_to_chars:
        data = np.append(texts.data, np.uint8(0))
        for _ in range(3):
            starts -= ~STARTS_CHARACTER[data[starts]]
            ends += ~STARTS_CHARACTER[data[ends]]

    text_indices, starts, ends = _merge_intervals_by_text(
        texts, text_indices, starts, ends
    )

    run_lengths = np.diff(
        np.column_stack([starts, ends]).ravel(), prepend=0, append=len(texts.data)
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    removed_bytes = np.bincount(text_indices, ends - starts, len(texts)).astype(
        np.int64
    )
    removed_spans = to_struct_array(
        start=(starts - texts.offsets[text_indices]).astype(np.int32),
        end=(ends - texts.offsets[text_indices]).astype(np.int32),
    )
    remaining = TextBatch(
        texts.data[keep_mask], lengths_to_offsets(texts.lengths - removed_bytes)
    )
    return to_struct_array(
        removed=to_list_array(
            np.bincount(text_indices, minlength=len(texts)), removed_spans
        ),
        kept=remaining.to_arrow().cast(pa.binary()),
    )


def _merge_intervals_by_text(
    texts: TextBatch, text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals per text; return text indices, starts and ends."""
    # Offset each text by its index so that intervals from adjacent texts are never merged.
    starts, ends = _merge_intervals(starts + text_indices, ends + text_indices)
    text_indices = (
        np.searchsorted(texts.offsets + np.arange(len(texts) + 1), starts, "right") - 1
    )
    return text_indices, starts - text_indices, ends - text_indices


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_run_start = np.ones(len(starts), bool)
    is_run_start[1:] = starts[1:] > ends[:-1]
    return starts[is_run_start], ends[np.roll(is_run_start, -1)]
