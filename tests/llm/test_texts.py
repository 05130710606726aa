"""Tests for vectorised text operations against plain Python, and for related helpers."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from loanmill.llm.rows import sample_labelled_documents, filter_texts_by_ids
from loanmill.llm.texts import SLICE_BYTES, Runs, TextBatch
from loanmill.llm.workers import aggregate_corpus_counts
from tests.llm.corpus import (
    generate_edge_case_rows,
    create_documents_df,
    create_labels_df,
)
from tests.support import collect_by_key, column

TEXT_BATCH_STRATEGY = st.lists(
    st.none() | st.text("ab É\t\n\r\x1c\xa0🙂,", max_size=20), max_size=6
)


def runs_to_bytes(runs: Runs) -> list[list[bytes]]:
    runs_by_text = [[] for _ in range(len(runs.texts))]
    for text_index, start, end in zip(runs.owners, runs.starts, runs.ends):
        runs_by_text[text_index].append(runs.texts.data[start:end].tobytes())
    return runs_by_text


@settings(deadline=None, database=None)
@given(TEXT_BATCH_STRATEGY)
def test_words_and_lines_respect_text_boundaries(batch):
    texts = TextBatch.of(pa.array(["before", *batch], pa.string()).slice(1))
    encoded = [(text or "").encode() for text in batch]
    assert runs_to_bytes(texts.words()) == [text.split() for text in encoded]
    assert runs_to_bytes(texts.lines()) == [
        list(filter(None, text.split(b"\n"))) for text in encoded
    ]

    words = [word for text in encoded for word in text.split()]
    for word_keys in (texts.words().ids, texts.words().hashes()):
        assert len(set(zip(words, word_keys))) == len(set(words)) == len(set(word_keys))


def test_terms_ignore_case_and_punctuation():
    terms = TextBatch.of(pa.array(["«ÉTÉ», l’été… Été-2!"])).terms()
    assert [term.decode() for term in runs_to_bytes(terms)[0]] == [
        "été",
        "l",
        "été",
        "été",
        "2",
    ]
    assert len(set(terms.hashes())) == 3


def test_slices_do_not_split_texts():
    batch = ["a" * size for size in (0, SLICE_BYTES, 1, 3 * SLICE_BYTES, 0, 5)]
    slice_lengths = [
        chunk.lengths.tolist() for chunk in TextBatch.of(pa.array(batch)).slices()
    ]
    assert slice_lengths == [[0, SLICE_BYTES], [1], [3 * SLICE_BYTES], [0, 5]]


def test_corpus_counts_cover_every_byte(spark):
    rows = generate_edge_case_rows()
    counts = aggregate_corpus_counts(
        create_documents_df(spark, rows),
        lambda counters, texts: np.add.at(counters, texts.data, 1),
        256,
    )
    corpus_bytes = "".join(text or "" for _, text in rows).encode()
    assert counts.tolist() == [corpus_bytes.count(byte) for byte in range(256)]


def test_labelled_sample_is_bounded_and_deterministic(spark):
    documents_df = create_documents_df(
        spark, [(n % 40, f"text {n}") for n in range(80)] + [(None, "no id")]
    )
    labels_df = create_labels_df(
        spark, [(n % 30, n % 2) for n in range(61)] + [(None, 1)], "quality"
    )
    sample = collect_by_key(
        sample_labelled_documents(documents_df, labels_df, 10), "doc_id"
    )
    assert len(sample) == 10 and max(sample) < 30
    assert (
        set(
            column(
                sample_labelled_documents(documents_df.repartition(5), labels_df, 10),
                "doc_id",
            )
        )
        == sample.keys()
    )


def test_filter_texts_by_ids_returns_only_matching_rows(spark):
    documents_df = create_documents_df(
        spark, [(None, "no id"), *((n, "text") for n in range(20_000))]
    )
    ids_df = spark.range(3000).selectExpr(
        "if(id = 0, NULL, int(id % 1000 * 7)) AS doc_id"
    )
    assert sorted(column(filter_texts_by_ids(documents_df, ids_df), "doc_id")) == list(
        range(0, 7000, 7)
    )
