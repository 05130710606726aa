"""Filter documents by similarity to trusted text, using an n-gram likelihood ratio.

Based on Xie et al., "Data Selection for Language Models via Importance Resampling" (2023), but
uses a threshold instead of sampling, so each decision depends only on the document's text. Word
unigrams and bigrams are hashed into buckets. One multinomial over the buckets is fit to the trusted
texts and another to the raw corpus; a document's score is its log-likelihood ratio per n-gram.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loanmill.llm.arrays import to_struct_array, hash_to_buckets, mix64
from loanmill.llm.measures import compute_base_counts
from loanmill.llm.rows import with_struct_fields
from loanmill.llm.texts import Runs, TextBatch
from loanmill.llm.workers import aggregate_corpus_counts, apply_text_udf

_VERDICT_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    base_failed boolean, kept boolean, log_ratio double
"""


@dataclass(frozen=True)
class QualityThresholds:
    """Inclusive thresholds that a document must meet to pass the quality filter."""

    min_words: int = 10
    max_repeated_percent: int = 20
    # In a mostly clean corpus, high-quality text scores near zero and low-quality text far below.
    min_log_ratio: float = -0.12


@dataclass(frozen=True)
class LikelihoodRatios:
    """Log ratio of trusted to raw probability for each of ``2 ** bits`` hash buckets."""

    bits: int
    log_ratios: np.ndarray

    @classmethod
    def fit(
        cls, trusted: DataFrame, raw: DataFrame, bits: int = 20, smoothing: float = 10.0
    ) -> LikelihoodRatios:
        """Estimate the log ratios from the full n-gram counts of both corpora.

        ``smoothing`` is added to each trusted count, and a proportional amount to each raw count,
        so unseen buckets have a log ratio of zero. If either corpus has no words, all are zero.
        """

        def update_counts(counters: np.ndarray, texts: TextBatch) -> None:
            np.add.at(counters, hash_ngrams(texts.words(), bits)[1], 1)

        trusted_counts, raw_counts = (
            aggregate_corpus_counts(df, update_counts, 1 << bits)
            for df in (trusted, raw)
        )
        expected = (
            raw_counts * (trusted_counts.sum() / raw_counts.sum())
            if raw_counts.any()
            else trusted_counts
        )
        return cls(
            bits,
            np.log((trusted_counts + smoothing) / (expected + smoothing)).astype(
                np.float32
            ),
        )

    def per_ngram(self, words: Runs) -> np.ndarray:
        """Return the mean log ratio of each text's n-grams, or zero if it has none."""
        text_indices, buckets = hash_ngrams(words, self.bits)
        totals = np.bincount(text_indices, self.log_ratios[buckets], len(words.texts))
        return totals / np.maximum(2 * words.per_text - 1, 1)


def hash_ngrams(words: Runs, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every word unigram and bigram."""
    hashes = words.hashes()
    text_indices = words.owners
    bigram_starts = np.flatnonzero(text_indices[:-1] == text_indices[1:])
    bigram_hashes = mix64(hashes[bigram_starts]) + hashes[bigram_starts + 1]
    return np.append(text_indices, text_indices[bigram_starts]), hash_to_buckets(
        np.append(hashes, bigram_hashes), bits
    )


def apply_quality_rules(
    documents: DataFrame,
    ratios: LikelihoodRatios,
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``compute_base_counts`` columns, ``base_failed``, ``kept`` and ``log_ratio``.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones,
    whose counts and ratio are zero. Other texts are ``kept`` if their ratio meets the threshold.
    Identical texts get identical results. No shuffle is required.
    """
    spark = documents.sparkSession
    broadcast_ratios = spark.sparkContext.broadcast(ratios)

    def evaluate_rules(texts: TextBatch) -> pa.Array:
        words = texts.words()
        counts = compute_base_counts(words)
        log_ratio = broadcast_ratios.value.per_ngram(words)
        base_failed = (counts["n_words"] < thresholds.min_words) | (
            100 * counts["n_repeat_words"]
            > thresholds.max_repeated_percent * counts["n_words"]
        )
        passed = ~base_failed & (log_ratio >= thresholds.min_log_ratio)
        return to_struct_array(
            **counts, base_failed=base_failed, kept=passed, log_ratio=log_ratio
        )

    return with_struct_fields(
        documents, apply_text_udf(spark, evaluate_rules, _VERDICT_SCHEMA)
    )
