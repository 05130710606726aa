"""Helpers for keying documents and passing input columns through operators without collisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
)

from loanmill.llm.bloom import BlockedBloomFilter
from loanmill.session import stage_as_parquet

ROW_KEY = ["row_id", "row_hash"]


def text_bytes(column: Column | str = "text") -> Column:
    """Convert a text column to valid UTF-8 bytes, treating null as empty."""
    column = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(column.cast("string"), lit(""))).cast("binary")


def row_key() -> dict[str, Column]:
    """Return a non-null composite key that distinguishes documents with null or duplicate ids."""
    doc_id = col("doc_id").cast("long")
    return {"row_id": coalesce(doc_id, lit(0)), "row_hash": xxhash64(doc_id, "text")}


def alias_columns(**columns: Column) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def nest_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return df.select(F.struct("*").alias("row"), *alias_columns(**columns))


def unnest_row(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten ``row`` and append ``extra_columns``, which replace fields of the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(*(col("row")[name].alias(name) for name in names), *extra_columns)


def with_unique_row_keys(documents: DataFrame) -> DataFrame:
    """Nest each document in a ``row`` struct and assign a unique row key to prevent key skew.

    Among rows with the same id and text, one keeps its ``row_key`` and the rest are rehashed with
    their duplicate index. Duplicate detection reads only ids, and few other rows are shuffled.
    """
    keyed = nest_row(documents, **row_key())
    duplicate_ids = keyed.groupBy("row_id").count().filter("count > 1").select("row_id")
    if duplicate_ids.isEmpty():
        return keyed
    probed = BlockedBloomFilter.of(duplicate_ids, "row_id").probe(keyed)
    candidates = probed.filter("possible_hit").select(*keyed.columns)
    return (
        probed.filter("NOT possible_hit")
        .select(*keyed.columns)
        .union(_rekey_duplicates(candidates))
    )


def _rekey_duplicates(df: DataFrame) -> DataFrame:
    """Salt duplicate keys with a per-partition row number, offset by earlier partitions' counts.

    Partition ids and the resulting keys are both materialized, so task retries see the same values.
    """
    df = stage_as_parquet(df.withColumn("part", spark_partition_id()))
    group_keys = [*ROW_KEY, "part"]
    running_count = F.sum("count").over(Window.partitionBy(*ROW_KEY).orderBy("part"))
    totals = (
        df.groupBy(*group_keys)
        .count()
        .select(*group_keys, running_count.alias("through"))
    )
    salt = col("through") - row_number().over(
        Window.partitionBy(*group_keys).orderBy("part")
    )
    salted_hash = when(salt > 0, xxhash64("row_hash", salt)).otherwise(col("row_hash"))
    return stage_as_parquet(
        df.join(totals, group_keys).select(
            "row", "row_id", salted_hash.alias("row_hash")
        )
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, evaluating the struct only once."""
    temp_name = "_" * (1 + max(map(len, df.columns)))
    df = df.withColumn(temp_name, struct)
    fields = {
        name: col(temp_name)[name] for name in df.schema[temp_name].dataType.names
    }
    return df.withColumns(fields).drop(temp_name)


def filter_texts_by_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``text`` for the documents in ``ids``, which may be any size.

    A Bloom filter drops nearly all non-matching documents before the shuffle.
    """
    doc_id = col("doc_id").cast("long")
    ids = ids.select(doc_id)
    probed = BlockedBloomFilter.of(ids, "doc_id").probe(
        documents.select(doc_id, "text")
    )
    return (
        probed.filter("possible_hit")
        .drop("possible_hit")
        .join(ids, "doc_id", "left_semi")
    )


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents as ``doc_id``, ``text`` and a ``labels`` struct.

    Taking the ids with the smallest hashes makes the sample uniform and deterministic. Only those
    ids are broadcast, and only their texts are shuffled. Duplicate ids are resolved by taking the
    maximum of each label and of the text. Null ids are never sampled.
    """
    label_names = [name for name in labels.columns if name != "doc_id"]
    # Prefilter to about twice the requested number of ids to keep the final sort small.
    (num_ids,) = labels.agg(approx_count_distinct("doc_id")).first()
    hash_threshold = 2.0**64 * ((2 * max_rows + 100) / max(num_ids, 1) - 0.5)
    sampled_labels = (
        labels.filter(col("doc_id").isNotNull() & (xxhash64("doc_id") < hash_threshold))
        .groupBy("doc_id")
        .agg(
            F.struct(*(F.max(name).alias(name) for name in label_names)).alias("labels")
        )
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "labels")
        .agg(F.max("text").alias("text"))
    )
