"""Train a multi-label toxicity classifier on labelled documents and apply it to a corpus."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, pmod, xxhash64

from loanmill.llm.arrays import (
    to_list_array,
    to_struct_array,
    hash_to_buckets,
    from_list_array,
    count_pairs,
)
from loanmill.llm.classifier_chain import ClassifierChain, TermMatrix
from loanmill.llm.rows import sample_labelled_documents, with_struct_fields
from loanmill.llm.texts import TextBatch
from loanmill.llm.workers import apply_text_udf

# Common English words that indicate the abuse category of a text already labelled toxic.
SEED_KEYWORDS = {
    "threat": "beat destroy die hurt kill murder shoot stab",
    "insult": "clown dumb fool idiot ignorant imbecile loser moron stupid",
    "contempt": "disgusting filth garbage pathetic scum trash vermin vile worthless",
}

_TERM_BITS = 22
# Word prefixes also count as terms, so rare forms of a word share features with common ones.
_STEM_BYTES = (5, 7)
# Term frequencies are capped at this value, so further repetition has no effect.
_MAX_TERM_FREQUENCY = 3


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    seed_keywords: Mapping[str, str] = SEED_KEYWORDS,
    num_folds: int = 3,
    max_rows: int = 10_000,
) -> ClassifierChain:
    """Fit a classifier chain on the binary ``categories`` columns of ``labels``.

    The last category is the overall toxicity label. Often it is the only one available, so each
    ``seed_keywords`` entry prepends a weakly labelled category to the chain, whose positives are
    the toxic texts containing one of its keywords. The keyword lists are not used for scoring.

    The terms of at most ``max_rows`` documents are collected to the driver, and duplicate texts
    share a fold. A null label excludes a row from training for that category, and a document with
    conflicting labels counts as toxic. With no toxic examples, the model flags nothing.
    """
    numeric_labels = labels.select(
        "doc_id", *(col(name).cast("double") for name in categories)
    )
    terms = apply_text_udf(
        documents.sparkSession,
        _build_term_lists,
        "terms array<int>, uses array<tinyint>",
    )
    sample = (
        sample_labelled_documents(
            documents, numeric_labels.dropna("all", subset=list(categories)), max_rows
        )
        .orderBy("doc_id")
        .select(
            "labels",
            pmod(xxhash64("text"), num_folds).alias("fold"),
            terms.alias("text"),
        )
        .toArrow()
        .flatten()
    )
    (lengths, terms), (_, term_counts) = from_list_array(
        sample["text.terms"]
    ), from_list_array(sample["text.uses"])
    rows = np.repeat(np.arange(len(sample), dtype=np.int32), lengths)

    gold_labels = {name: sample[f"labels.{name}"].to_numpy() for name in categories}
    weak_labels = {}
    for name, keywords in seed_keywords.items():
        matching_rows = rows[
            np.isin(terms, build_term_matrix(TextBatch.of(pa.array([keywords]))).terms)
        ]
        weak_labels[name] = gold_labels[categories[-1]] * np.isin(
            np.arange(len(sample)), matching_rows
        )
    matrix = TermMatrix(len(sample), rows, terms, term_counts)
    return ClassifierChain.fit(
        matrix, weak_labels | gold_labels, sample["fold"].to_numpy()
    )


def score_toxicity(
    documents: DataFrame, model: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Add a ``<category>_score`` probability per category and ``flagged``, without a shuffle.

    A text is flagged if the last category's score is at least ``threshold``. Identical texts get
    identical scores; null and empty texts are scored as having no terms.
    """
    return with_struct_fields(
        documents, _prediction_column(documents, model, threshold)
    )


def drop_toxic(
    documents: DataFrame, model: ClassifierChain, threshold: float = 0.5
) -> DataFrame:
    """Filter out the rows that ``score_toxicity`` would flag, leaving the rest unchanged."""
    return documents.filter(~_prediction_column(documents, model, threshold).flagged)


def build_term_matrix(texts: TextBatch) -> TermMatrix:
    """Build a document-term matrix of capped counts of hashed words and stems."""
    words = texts.terms()
    terms = [(words.owners, words.hashes()), *map(words.stems, _STEM_BYTES)]
    text_indices, hashes = map(np.concatenate, zip(*terms))
    rows, buckets, term_counts = count_pairs(
        text_indices, hash_to_buckets(hashes, _TERM_BITS)
    )
    return TermMatrix(
        len(texts), rows, buckets, np.minimum(term_counts, _MAX_TERM_FREQUENCY)
    )


def _build_term_lists(texts: TextBatch) -> pa.Array:
    matrix = build_term_matrix(texts)
    lengths = np.bincount(matrix.rows, minlength=matrix.height)
    return to_struct_array(
        terms=to_list_array(lengths, matrix.terms.astype(np.int32)),
        uses=to_list_array(lengths, matrix.values.astype(np.int8)),
    )


def _prediction_column(
    documents: DataFrame, model: ClassifierChain, threshold: float
) -> Column:
    score_columns = [f"{category}_score" for category in model.links]

    def predict(texts: TextBatch) -> pa.Array:
        scores = list(model.probabilities(build_term_matrix(texts)).values())
        return to_struct_array(
            **dict(zip(score_columns, scores)), flagged=scores[-1] >= threshold
        )

    fields = ", ".join(f"`{name}` double" for name in score_columns)
    return apply_text_udf(documents.sparkSession, predict, f"{fields}, flagged boolean")
