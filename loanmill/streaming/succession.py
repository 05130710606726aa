"""Streaming changelog of additions and retractions for the latest row per key."""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, expr, from_json, struct, to_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from loanmill.functions.expressions import to_named_columns

# Part of the checkpoint format: changing it would remap keys away from their existing state.
_NUM_BUCKETS = 1 << 14


def build_changelog(
    df: DataFrame, key: str, order_by: Sequence[str], value_exprs: Mapping[str, str]
) -> DataFrame:
    """Per batch, emit each changed key's new values with ``sign`` 1 and any old values with -1.

    A key's latest row is its maximum so far by ``order_by``, as in ``max_row_per_key``. Summing the
    signed values maintains totals over the latest rows incrementally. A streaming aggregation
    cannot do this, because it does not emit retractions.

    Each task first pre-aggregates to one row per key, so hot keys are not shuffled in full. One
    Python call costs as much as processing hundreds of keys, so keys are hashed into a fixed number
    of buckets, each stored as one compressed state entry. A batch reads and writes only the buckets
    that contain its keys.
    """

    def preaggregate_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_entries = pa.table(batch).group_by("key").aggregate([("entry", "max")])
            yield from pa.table(
                {"key": max_entries["key"], "entry": max_entries["entry_max"]}
            ).to_batches()

    def update_bucket_state(
        _, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        latest_by_key = (
            pickle.loads(pa.decompress(*state.get, "zstd")) if state.exists else {}
        )
        previous_by_key = {}
        for batch in batches:
            for row_key, entry in zip(batch["key"].tolist(), batch["entry"].tolist()):
                if entry > (current_entry := latest_by_key.get(row_key, "")):
                    previous_by_key.setdefault(row_key, current_entry)
                    latest_by_key[row_key] = entry
        if previous_by_key:
            state_bytes = pickle.dumps(latest_by_key)
            state.update(
                (pa.compress(state_bytes, "zstd", asbytes=True), len(state_bytes))
            )
            additions = [latest_by_key[row_key] for row_key in previous_by_key]
            retractions = list(filter(None, previous_by_key.values()))
            payloads = [entry.rpartition("\0")[2] for entry in additions + retractions]
            yield pd.DataFrame(
                {
                    "sign": [1] * len(additions) + [-1] * len(retractions),
                    "payload": payloads,
                }
            )

    # An entry is an order-preserving sort key followed by a JSON payload, which never contains NUL.
    payload = struct(*to_named_columns(**value_exprs))
    entry = concat(*map(expr, map(_encode_sort_key, order_by)), to_json(payload))
    parsed_payload = from_json("payload", df.select(payload).schema[0].dataType)
    return (
        df.select(col(key).alias("key"), entry.alias("entry"))
        .mapInArrow(preaggregate_by_key, "key string, entry string")
        .selectExpr("*", f"pmod(xxhash64(key), {_NUM_BUCKETS}) AS bucket")
        .groupBy("bucket")
        .applyInPandasWithState(
            update_bucket_state,
            "sign long, payload string",
            "winners binary, size long",
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .select("sign", parsed_payload.alias("values"))
        .select("sign", "values.*")
    )


def _encode_sort_key(column: str) -> str:
    """Build SQL that encodes a column as a NUL-terminated, prefix-free string, with nulls first."""
    escaped = rf"replace(string({column}), '\u0000', '\u0000\u0001')"
    return rf"coalesce(concat('\u0001', {escaped}, '\u0000\u0000'), '\u0000')"
