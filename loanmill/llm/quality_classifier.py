"""Train a text quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from loanmill.llm.additive_model import AdditiveModel, BoostingParams
from loanmill.llm.arrays import to_struct_array
from loanmill.llm.measures import extract_text_features
from loanmill.llm.rows import sample_labelled_documents
from loanmill.llm.texts import TextBatch
from loanmill.llm.workers import apply_text_udf

FEATURES = list(extract_text_features(TextBatch.of(pa.array([""]))))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 50_000,
    params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model of ``labels.quality`` (0 or 1) on text features of up to ``max_rows`` documents.

    Null labels are ignored, and a document with conflicting labels is treated as high quality.
    Only a few numeric values per sampled document are collected to the driver.
    """
    valid_labels = labels.select("doc_id", col("quality").cast("double")).dropna()
    features = apply_text_udf(
        documents.sparkSession,
        lambda texts: to_struct_array(**extract_text_features(texts)),
        ", ".join(f"{name} double" for name in FEATURES),
    )
    sample = (
        sample_labelled_documents(documents, valid_labels, max_rows)
        .select("doc_id", "labels.quality", features.alias("features"))
        .select("doc_id", "quality", "features.*")
        .toArrow()
        .sort_by("doc_id")
    )
    columns = {name: sample[name].to_numpy() for name in FEATURES}
    return AdditiveModel.fit(columns, sample["quality"].to_numpy(), params)


def score_quality(documents: DataFrame, model: AdditiveModel) -> DataFrame:
    """Add ``quality_score``, the probability that the text is high quality, without a shuffle.

    Identical texts get identical scores. Null and empty texts are scored as texts with no words.
    """
    return documents.withColumn("quality_score", _score(documents, model))


def drop_low_quality(
    documents: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Return rows scoring at least ``threshold``, unchanged. A model fit on no labels keeps all."""
    return documents.filter(_score(documents, model) >= threshold)


def _score(documents: DataFrame, model: AdditiveModel) -> Column:
    def score_batch(texts: TextBatch) -> pa.Array:
        return pa.array(model.probabilities(extract_text_features(texts)))

    return apply_text_udf(documents.sparkSession, score_batch, "double")
