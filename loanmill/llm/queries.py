"""Queries that run each corpus operator on a full table with its standard settings.

The data directory contains ``documents``, ``labels`` (``quality`` and ``toxic`` for a subset of
documents) and ``embeddings``. Queries return checksums in place of full texts or token ids.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr

from loanmill.llm import byte_bpe
from loanmill.llm.neighbours import find_nearest_neighbours
from loanmill.llm.packing import pack_documents
from loanmill.llm.quality_classifier import fit_quality_model, score_quality
from loanmill.llm.quality_rules import LikelihoodRatios, apply_quality_rules
from loanmill.llm.rows import filter_texts_by_ids
from loanmill.llm.sharding import shuffle_into_shards, write_shards
from loanmill.llm.simhash import find_near_duplicate_groups
from loanmill.llm.suffix_dedup import find_repeats
from loanmill.llm.toxicity import fit_toxicity_model, score_toxicity
from loanmill.session import create_scratch_folder
from loanmill.sources.tables import table_path

END_OF_DOCUMENT = 1
TRAINING_SHARDS = 40


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the third of documents reserved for evaluation."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category and overall toxicity probability and predicted label."""
    documents = _read_texts(spark, data_dir)
    model = fit_toxicity_model(documents, read_corpus_table(spark, data_dir, "labels"))
    return score_toxicity(documents, model).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    return find_near_duplicate_groups(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "lpad(lower(hex(fingerprint)), 16, '0') AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's duplicate spans of 200 bytes or more, and hash the remaining text."""
    return find_repeats(_read_texts(spark, data_dir)).selectExpr(
        "doc_id",
        "aggregate(removed, bigint(length(kept)), (n, run) -> n + run.end - run.start) AS n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours among all vectors for every hundredth id."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality probability from a model trained without the holdout set."""
    documents = _read_texts(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    return score_quality(documents, fit_quality_model(documents, labels)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        col("quality_score").alias("score"),
        expr("int(quality_score >= 0.5) AS predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition counts and whether it passes the quality rules.

    Documents labelled high quality form the trusted corpus; all documents form the raw corpus.
    """
    documents = _read_texts(spark, data_dir)
    positive_labels = read_corpus_table(spark, data_dir, "labels").filter("quality = 1")
    ratios = LikelihoodRatios.fit(
        filter_texts_by_ids(documents, positive_labels), documents
    )
    return apply_quality_rules(documents, ratios).drop("text")


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with checksums of its token ids and decoded text."""
    vocabulary = byte_bpe.Vocabulary.read(
        get_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    encoded = byte_bpe.encode(_read_texts(spark, data_dir), vocabulary)
    return byte_bpe.decode(encoded, vocabulary).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the training sequences and a checksum of its token ids."""
    tokenizer_path = get_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    checksum = crc32("ids").alias("ids_crc32")
    return pack_documents(
        _read_texts(spark, data_dir), tokenizer_path, END_OF_DOCUMENT
    ).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the shuffled shards and return each stored document's position, size and checksum.

    Shards are balanced by row count, so assignments are not stable when the shard count changes.
    """
    sharded = shuffle_into_shards(_read_texts(spark, data_dir), TRAINING_SHARDS)
    return write_shards(
        sharded, f"{create_scratch_folder(spark, 'corpus')}/shards"
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 16L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
