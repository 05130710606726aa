"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import random
import sys
import unicodedata
from collections import Counter

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from loanmill.llm import byte_bpe
from loanmill.llm.queries import (
    read_corpus_table,
    token_round_trips,
    get_tokenizer_path,
)
from tests.llm.corpus import (
    generate_edge_case_rows,
    create_documents_df,
    prose,
    with_colliding_columns,
)
from tests.support import collect_by_key, collect_records

PRETOKEN_PATTERN = regex.compile(byte_bpe.SPLIT_PATTERN)
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"'''srel  \n\t1.é🙂\xa0\x1c", "'re", "'ll", "aaaa", " the"]),
    max_size=60,
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return byte_bpe.Vocabulary.read(get_tokenizer_path("byte_bpe_50k.tiktoken"))


@pytest.fixture(scope="module")
def library_ids(vocabulary):
    ranks = {token: rank for rank, token in enumerate(vocabulary.tokens)}
    return tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, database=None, max_examples=400)
@given(EDGE_CASE_TEXT_STRATEGY, st.integers(1, 12), st.integers(0, 8))
def test_chunked_pretokens_match_full_text_pretokens(text, chunk_chars, overlap):
    chunks = byte_bpe.overlapping_chunks(chunk_chars, overlap, text)
    lengths = list(map(byte_bpe.piece_lengths, chunks))
    assert byte_bpe.stitched(chunk_chars, chunks, lengths) == PRETOKEN_PATTERN.findall(
        text
    )


def test_prose_chunks_resynchronise_within_overlap(monkeypatch):
    text = prose(1, 5000)
    chunks = byte_bpe.overlapping_chunks(301, 64, text)
    lengths = list(map(byte_bpe.piece_lengths, chunks))
    monkeypatch.setattr(byte_bpe, "_PIECE", None)
    assert byte_bpe.stitched(301, chunks, lengths) == PRETOKEN_PATTERN.findall(text)


@settings(deadline=None, database=None)
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY | st.text("aeht", max_size=150), min_size=1, max_size=4
    )
)
def test_merges_match_tiktoken_for_short_and_long_pretokens(
    vocabulary, library_ids, texts
):
    assert vocabulary.encode(map(PRETOKEN_PATTERN.findall, texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_encoding_matches_tiktoken_for_unicode_3_2_characters(vocabulary, library_ids):
    characters = map(chr, range(sys.maxunicode + 1))
    assigned_chars = [
        c
        for c in characters
        if unicodedata.ucd_3_2_0.category(c) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(f" {character}{character}'s" for character in assigned_chars)
    token_ids = vocabulary.encode([PRETOKEN_PATTERN.findall(text)]).flatten()
    assert token_ids.to_numpy().tolist() == library_ids(text)


def test_edge_case_rows_match_tiktoken_and_round_trip(spark, vocabulary, library_ids):
    long_pretoken = "".join(random.Random(1).choices("etaoinü", k=20_000))
    rows = [
        *generate_edge_case_rows(),
        (1, long_pretoken),
        (2, " " * 3000 + "x" + "\n" * 900),
        (3, "🙂" * 700),
    ]
    input_df = with_colliding_columns(create_documents_df(spark, rows))
    encoded_df = byte_bpe.encode(input_df, vocabulary, chunk_chars=500, overlap=20)
    actual = collect_records(byte_bpe.decode(encoded_df, vocabulary))
    assert Counter(
        (row["doc_id"], row["decoded"], *row["ids"]) for row in actual
    ) == Counter(
        (doc_id, (text or "").encode(), *library_ids(text or ""))
        for doc_id, text in rows
    )


def test_decode_concatenates_raw_bytes_and_rejects_unknown_ids(vocabulary, library_ids):
    first_id, *remaining_ids = library_ids("🙂")
    decoded_parts = vocabulary.decode(
        pa.array([[first_id], None, remaining_ids])
    ).to_pylist()
    assert (
        remaining_ids
        and decoded_parts[1] == b""
        and b"".join(decoded_parts) == "🙂".encode()
    )
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[len(vocabulary.tokens)]]))


def test_empty_input_returns_no_rows(spark, vocabulary):
    encoded_df = byte_bpe.encode(create_documents_df(spark, []), vocabulary)
    assert collect_records(byte_bpe.decode(encoded_df, vocabulary)) == []


def test_round_trip_query_returns_token_counts_and_hashes(
    spark, data_folder, library_ids
):
    actual = collect_by_key(token_round_trips(spark, data_folder("sf0.001")), "doc_id")
    for row in collect_records(
        read_corpus_table(spark, data_folder("sf0.001"), "documents")
    ):
        token_ids = library_ids(row["text"])
        hash_inputs = (" ".join(map(str, token_ids)), row["text"])
        assert list(actual[row["doc_id"]].values())[1:] == [
            len(token_ids),
            *(hashlib.sha256(text.encode()).hexdigest() for text in hash_inputs),
        ]
