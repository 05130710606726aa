"""Randomly order a corpus and split it into shards using a two-pass external shuffle.

The first pass partitions rows by a seeded hash into buckets that fit in memory. The second shuffles
each bucket with Fisher-Yates. Concatenating the buckets gives a uniformly random permutation.
Texts cross the network once, there is no global sort, and only native Spark expressions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    floor,
    get,
    lit,
    log2,
    octet_length,
    pmod,
    posexplode_outer,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from loanmill.llm.rows import alias_columns, with_unique_row_keys, unnest_row
from loanmill.operators.running import with_running_aggregate

# Estimated in-memory bytes per row, excluding its text.
_ROW_OVERHEAD = 256


def shuffle_into_shards(
    documents: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = 2 << 20
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive index within that shard.

    Shard row counts differ by at most one; with fewer rows than shards, some shards are empty.
    The order depends only on the seed, the bucket size and the ids and texts (including nulls), so
    tasks are safe to retry. Rows with the same id and text are distributed like any other rows.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    num_rows, text_bytes = documents.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    num_buckets = 1 + ((text_bytes or 0) + num_rows * _ROW_OVERHEAD) // bucket_bytes
    shuffle_key = xxhash64(lit(seed), "row_hash")
    bucketed = with_unique_row_keys(documents).select(
        "row", *alias_columns(lot=shuffle_key, bucket=pmod(shuffle_key, num_buckets))
    )

    bucket_counts = with_running_aggregate(
        bucketed.groupBy("bucket").count(), "through", "sum", "count", "bucket"
    )
    bucket_offsets = bucket_counts.selectExpr(
        "bucket", "through - count AS earlier"
    ).hint("shuffle_hash")
    grouped = (
        bucketed.repartition("bucket")
        .join(bucket_offsets, "bucket")
        .groupBy("bucket", "earlier")
        .agg(collect_list(struct("lot", "row")).alias("pile"))
    )
    shuffled = _shuffle_bucket(col("pile"), xxhash64(lit(seed), "bucket"))
    sharded = (
        grouped.select("earlier", posexplode_outer(shuffled).alias("place", "row"))
        .selectExpr("row", "earlier + place AS position")
        .withColumn(
            "shard", expr(f"int(position * {num_shards} DIV {max(num_rows, 1)})")
        )
        .withColumn(
            "slot",
            expr(
                f"position - (shard * {num_rows}L + {num_shards - 1}) DIV {num_shards}"
            ),
        )
    )
    return unnest_row(sharded, "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by ``shard``, without another shuffle, and read it back.

    Each file is sorted by ``slot``. ``path`` must not already exist.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)


def swap_target(seed: Column, step: Column) -> Column:
    """Return the index in ``[0, step]`` that a Fisher-Yates shuffle swaps with index ``step``."""
    return pmod(xxhash64(seed, step), step + 1).cast("int")


def fisher_yates(size: Column, seed: Column) -> Column:
    """Return a Fisher-Yates permutation of ``range(size)``, swapping from last index to first.

    Spark arrays are immutable, so applying the swaps would take quadratic time. Instead, each value
    is traced to its origin. A step reads from its target the value written by the most recent step
    with the same target, which is the value at that step's own index when it ran. Sorting all
    accesses by index gives these links, and pointer doubling resolves them to the initial values.
    """
    steps = sequence(lit(0), size - 1)

    def build_accesses(
        index_fn: Callable[[Column], Column], is_own_index: bool
    ) -> Column:
        return transform(
            steps,
            lambda step: _named_struct(
                place=index_fn(step), step=step, own_turn=lit(is_own_index)
            ),
        )

    def link_accesses(by_index: Column) -> Column:
        def add_source(access: Column, i: Column) -> Column:
            previous = get(by_index, i + 1)
            fields = {name: access[name] for name in ("own_turn", "step", "place")}
            return _named_struct(
                **fields, source=when(previous.place == access.place, previous.step)
            )

        return sort_array(transform(by_index, add_source))

    def resolve_sources(by_step: Column) -> Column:
        target_accesses = F.slice(by_step, 1, size)
        own_accesses = F.slice(by_step, size + 1, size)
        return aggregate(
            sequence(lit(0), floor(log2(size))),
            transform(
                own_accesses, lambda access: coalesce(access.source, access.place)
            ),
            lambda pointers, _: transform(pointers, lambda source: pointers[source]),
            lambda pointers: transform(
                target_accesses,
                lambda access: coalesce(pointers[access.source], access.place),
            ),
        )

    target_accesses = build_accesses(
        lambda step: swap_target(seed, step), is_own_index=False
    )
    by_index = sort_array(
        concat(target_accesses, build_accesses(lambda step: step, is_own_index=True))
    )
    return _evaluate_once(_evaluate_once(by_index, link_accesses), resolve_sources)


def _shuffle_bucket(entries: Column, seed: Column) -> Column:
    """Shuffle a bucket's rows, sorting by shuffle key (``lot``) first so input order is irrelevant."""
    sorted_keys = sort_array(
        transform(entries, lambda entry, i: _named_struct(lot=entry.lot, at=i))
    )
    permutation = fisher_yates(F.size(entries), seed)
    return _evaluate_once(
        sorted_keys,
        lambda keys: transform(permutation, lambda rank: entries[keys[rank].at].row),
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once instead of once per array element."""
    return transform(array(value), func)[0]


def _named_struct(**fields: Column) -> Column:
    return struct(*alias_columns(**fields))
