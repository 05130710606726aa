"""Build training sequences from raw documents: filter, deduplicate and pack.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the data folder with the labelled documents used to train the two classifiers. All
stages except the last preserve their input columns. See each stage's operator for how it handles
nulls, empty texts, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from loanmill.llm.packing import pack_documents
from loanmill.llm.quality_classifier import drop_low_quality, fit_quality_model
from loanmill.llm.queries import END_OF_DOCUMENT, read_corpus_table, get_tokenizer_path
from loanmill.llm.simhash import drop_near_duplicates
from loanmill.llm.suffix_dedup import remove_repeats
from loanmill.llm.toxicity import drop_toxic, fit_toxicity_model
from loanmill.session import stage_as_parquet


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is treated as empty."""
    return drop_low_quality(
        docs, fit_quality_model(*_load_training_tables(spark, sf_dir))
    )


def keep_civil(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the toxicity classifier. Null text is treated as empty."""
    return drop_toxic(docs, fit_toxicity_model(*_load_training_tables(spark, sf_dir)))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. Texts without words form one cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of 200+ bytes, drop emptied documents and recompute ``n_chars``."""
    deduped_df = remove_repeats(docs, min_bytes=200)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack related documents into 2048-token sequences and return the chunks with token ids."""
    chunks_df = pack_documents(
        docs, get_tokenizer_path("byte_bpe_50k.json"), END_OF_DOCUMENT
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good),
    ("toxicity", keep_civil),
    ("simhash_near_dedup", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, staging intermediates as Parquet in the shared folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, stage_as_parquet(docs) if stage_index else docs, sf_dir)
    return docs


def _load_training_tables(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_corpus_table(spark, sf_dir, "documents"), read_corpus_table(
        spark, sf_dir, "labels"
    )
