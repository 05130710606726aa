"""Test the additive quality model on held-out rows."""

import zlib

import numpy as np
import pytest

from loanmill.llm.additive_model import AdditiveModel, BoostingParams
from loanmill.llm.quality_classifier import (
    drop_low_quality,
    fit_quality_model,
    score_quality,
)
from loanmill.llm.queries import read_corpus_table, quality_scores
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_edge_case_rows,
    create_documents_df,
    junk,
    create_labels_df,
    prose,
    with_colliding_columns,
)
from tests.support import collect_by_key, column, collect_records


@pytest.fixture(scope="module")
def model(spark):
    texts = [(n, (junk if n % 4 == 0 else prose)(n, 30 + n)) for n in range(300)]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (9000, None),
        (None, 1),
        (1, 1),
        (777, 0),
    ]
    train_df = with_colliding_columns(
        create_documents_df(spark, texts + generate_edge_case_rows()), "quality"
    )
    return fit_quality_model(
        train_df, with_colliding_columns(create_labels_df(spark, labels, "quality"))
    )


def test_drops_only_low_quality_documents(spark, model):
    held_out_rows = [(n, (junk if n % 2 else prose)(n)) for n in range(1000, 1200)]
    input_df = with_colliding_columns(
        create_documents_df(spark, held_out_rows), "quality_score"
    )
    filtered_df = drop_low_quality(input_df, model)
    assert filtered_df.dtypes == input_df.dtypes
    assert sorted(column(filtered_df, "doc_id")) == list(range(1000, 1200, 2))


def test_scores_edge_case_rows_using_only_text(spark, model):
    input_df = with_colliding_columns(
        create_documents_df(spark, generate_edge_case_rows()), "quality_score"
    )
    actual = collect_records(score_quality(input_df, model))
    assert len(actual) == len(generate_edge_case_rows())
    assert all(0 <= row["quality_score"] <= 1 for row in actual)
    text_scores = {(row["text"] or "", row["quality_score"]) for row in actual}
    assert len(text_scores) == len(dict(text_scores))
    assert_colliding_columns_preserved(actual)


def test_handles_empty_documents_and_labels(spark, model):
    assert collect_records(score_quality(create_documents_df(spark, []), model)) == []
    input_df = create_documents_df(spark, [(1, junk(1))])
    untrained_model = fit_quality_model(
        input_df, create_labels_df(spark, [], "quality")
    )
    assert column(score_quality(input_df, untrained_model), "quality_score") == [0.5]


def test_learning_an_interaction_requires_pairwise_terms():
    features = dict(zip("abcd", np.random.default_rng(1).random((4, 6000))))
    labels = (features["b"] > 0.4) ^ (features["d"] > 0.5)
    train_features = {name: values[:4000] for name, values in features.items()}

    def evaluate_accuracy(pairs: int) -> float:
        fitted_model = AdditiveModel.fit(
            train_features, labels[:4000], BoostingParams(pairs=pairs)
        )
        assert list(fitted_model.tables)[4:] == [("b", "d")] * pairs
        return ((fitted_model.probabilities(features) >= 0.5) == labels)[4000:].mean()

    assert evaluate_accuracy(pairs=0) < 0.65 and evaluate_accuracy(pairs=1) > 0.95


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, data_folder, tmp_path
):
    data_dir = data_folder("sf0.01")
    predictions = collect_by_key(quality_scores(spark, data_dir), "doc_id")
    assert all(
        row["held_out"] == (zlib.crc32(b"%d" % n) % 3 == 1)
        for n, row in predictions.items()
    )
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .select("doc_id", "quality")
        .collect()
    )
    is_correct = [
        predictions[n]["predicted"] == quality
        for n, quality in labels
        if predictions[n]["held_out"]
    ]
    assert len(is_correct) > 100 and np.mean(is_correct) > 0.97

    flipped_labels = [
        (n, quality ^ predictions[n]["held_out"]) for n, quality in labels
    ]
    create_labels_df(spark, flipped_labels, "quality").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    read_corpus_table(spark, data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert collect_by_key(quality_scores(spark, str(tmp_path)), "doc_id") == predictions
