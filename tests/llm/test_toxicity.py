"""Tests for the toxicity classifier chain on held-out rows. The toxic texts are synthetic."""

import random
from dataclasses import replace

import numpy as np
import pytest

from loanmill.llm.classifier_chain import ClassifierChain, TermMatrix
from loanmill.llm.queries import read_corpus_table, is_held_out
from loanmill.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from tests.llm.corpus import (
    generate_toxic_text,
    assert_colliding_columns_preserved,
    generate_edge_case_rows,
    create_documents_df,
    create_labels_df,
    prose,
    with_colliding_columns,
)
from tests.support import collect_by_key, column, collect_records

# The last two are not in any keyword list, so the model must learn them from the labels alone.
TOXIC_WORDS = ["idiot", "moron", "scum", "trash", "grobnak", "zülf"]


@pytest.fixture(scope="module")
def chain(spark):
    rng = random.Random(1)
    documents = [
        (n, generate_toxic_text(n, rng.choices(TOXIC_WORDS, k=2 * (n % 4 == 0))))
        for n in range(600)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(600)] + [
        (9000, None),
        (None, 1),
        (0, 1),
    ]
    training_df = with_colliding_columns(
        create_documents_df(spark, documents + generate_edge_case_rows()), "toxic"
    )
    return fit_toxicity_model(
        training_df, with_colliding_columns(create_labels_df(spark, labels, "toxic"))
    )


def test_drops_only_toxic_text_regardless_of_position_case_or_punctuation(spark, chain):
    toxic_texts = [
        generate_toxic_text(1001, ["grobnak", "ZÜLF!"]),
        f"{prose(1002, 60_000)} «Idiot», (scum)",
        "moron moron",
    ]
    rows = [
        *enumerate(toxic_texts),
        *((n, prose(n)) for n in range(2000, 2100)),
        *generate_edge_case_rows(),
    ]
    input_df = with_colliding_columns(create_documents_df(spark, rows), "flagged")
    filtered_df = drop_toxic(input_df, chain)
    assert filtered_df.dtypes == input_df.dtypes
    assert [
        (row["doc_id"], row["text"]) for row in collect_records(filtered_df)
    ] == rows[len(toxic_texts) :]


def test_scores_distinguish_toxicity_categories(spark, chain):
    texts = [
        generate_toxic_text(1001, ["idiot", "moron"]),
        generate_toxic_text(1002, ["scum", "trash"]),
        None,
        "",
    ]
    input_df = with_colliding_columns(
        create_documents_df(spark, enumerate(texts)), "flagged", "toxic_score"
    )
    scores = collect_by_key(score_toxicity(input_df, chain), "doc_id")
    assert {
        doc_id: [c for c in chain.links if row[f"{c}_score"] > 0.5]
        for doc_id, row in scores.items()
    } == {0: ["insult", "toxic"], 1: ["contempt", "toxic"], 2: [], 3: []}
    assert scores[2]["toxic_score"] == scores[3]["toxic_score"]
    assert_colliding_columns_preserved(list(scores.values()))


def test_chain_weights_upstream_classifier_by_how_well_it_generalises():
    row_indices = np.arange(600)
    labels = np.random.default_rng(1).integers(0, 2, 600).astype(float)

    def fit_upstream_weight(terms: np.ndarray) -> float:
        matrix = TermMatrix(600, row_indices, terms, np.ones(600))
        model = ClassifierChain.fit(
            matrix, {"first": labels, "second": labels}, row_indices % 3, 0.05
        )
        return model.links["second"].earlier_weights[0]

    # With a unique term per row, the first classifier can only overfit its training labels.
    assert (
        fit_upstream_weight(row_indices) < 1
        and fit_upstream_weight(row_indices % 20 + 20 * labels.astype(int)) > 5
    )


def test_probabilities_propagate_to_downstream_classifiers(chain):
    empty = np.zeros(0, int)
    *_, last_classifier = chain.links.values()
    insult_weighted = replace(
        last_classifier, intercept=0, earlier_weights=np.array([0, 3, 0])
    )
    probabilities = ClassifierChain(
        chain.links | {"toxic": insult_weighted}
    ).probabilities(TermMatrix(1, empty, empty, empty))
    assert probabilities["toxic"] == pytest.approx(
        1 / (1 + np.exp(-3 * probabilities["insult"]))
    )


def test_held_out_accuracy_on_sample_corpus(spark, data_folder):
    documents_df, labels_df = (
        read_corpus_table(spark, data_folder("sf0.1"), t)
        for t in ("documents", "labels")
    )
    scores_df = score_toxicity(
        documents_df, fit_toxicity_model(documents_df, labels_df.where(~is_held_out()))
    )
    held_out = (
        scores_df.join(labels_df.where(is_held_out()), "doc_id").drop("text").toPandas()
    )
    toxic = held_out[held_out.toxic == 1]
    non_toxic = held_out[held_out.toxic == 0]
    assert (
        toxic[toxic.quality == 1].flagged.mean() > 0.97
        and non_toxic.flagged.mean() < 0.005
    )
    # Some low-quality documents are labelled toxic but no longer contain any toxic words.
    assert toxic.flagged.mean() > 0.9


def test_empty_tables(spark, chain):
    assert collect_records(score_toxicity(create_documents_df(spark, []), chain)) == []
    input_df = create_documents_df(spark, [(1, "idiot")])
    untrained_model = fit_toxicity_model(input_df, create_labels_df(spark, [], "toxic"))
    assert column(score_toxicity(input_df, untrained_model), "flagged") == [False]
