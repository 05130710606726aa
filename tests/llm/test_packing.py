"""Test sequence packing: exact token coverage, full windows, document grouping and BM25 scoring."""

import math
import pickle
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import RDD, SparkContext
from tokenizers import Tokenizer

from loanmill.llm import corpus_index
from loanmill.llm.bm25 import TERM_BITS, CorpusStatistics, InvertedIndex, count_terms
from loanmill.llm.corpus_index import CorpusIndex, write_shard
from loanmill.llm.packing import fill_windows, pack_documents
from loanmill.llm.queries import read_corpus_table, packed_sequences, get_tokenizer_path
from loanmill.llm.texts import TextBatch
from loanmill.llm.token_ids import WordwiseTokenizer
from loanmill.llm.workers import prepare_session
from tests.llm.corpus import (
    generate_edge_case_rows,
    create_documents_df,
    prose,
    with_colliding_columns,
)
from tests.support import collect_records

TOKENIZER_FILE = "byte_bpe_50k.json"
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from([*"'srel   \n\t1.,é🙂\xa0\u2003\x85\x1c", "'re", " the"])
).map("".join)


def load_reference_tokenizer(name: str = TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def group_segments(segments: list[dict], group_key: str, sort_key: str) -> dict:
    groups = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment[sort_key]):
        assert segment[sort_key] == sum(
            previous["length"] for previous in groups[segment[group_key]]
        )
        groups[segment[group_key]].append(segment)
    return groups


def extract_token_ids(segments: list[dict]) -> list[int]:
    return np.frombuffer(
        b"".join(segment["ids"] for segment in segments), "<u4"
    ).tolist()


@pytest.fixture(scope="module", params=[TOKENIZER_FILE, "word_bpe_49k.json"])
def tokenizers(request):
    return WordwiseTokenizer(
        get_tokenizer_path(request.param)
    ), load_reference_tokenizer(request.param)


@settings(deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY, min_size=1, max_size=5))
def test_wordwise_tokenizer_matches_reference(tokenizers, texts):
    wordwise, reference = tokenizers
    assert wordwise.encode(TextBatch.of(pa.array(texts))).to_pylist() == list(
        map(reference, texts)
    )


def test_uncached_words_are_tokenized_in_batches(monkeypatch):
    text_counts = []
    original_ask = WordwiseTokenizer._ask

    def ask_spy(tokenizer, texts):
        text_counts.append(len(texts))
        return original_ask(tokenizer, texts)

    monkeypatch.setattr(WordwiseTokenizer, "_ask", ask_spy)
    texts = ["a ", " ", "b", "it", "'", "s", "'ll", *map(prose, range(100))]
    wordwise = WordwiseTokenizer(get_tokenizer_path(TOKENIZER_FILE))
    reference = load_reference_tokenizer()
    for batch in (texts[:50], texts):
        assert wordwise.encode(TextBatch.of(pa.array(batch))).to_pylist() == list(
            map(reference, batch)
        )
    assert 0 < sum(text_counts) < len(set(re.findall(r"\w+", " ".join(texts)))) / 4


def test_packs_each_token_exactly_once_into_full_windows(spark):
    texts = (
        [text for _, text in generate_edge_case_rows()]
        + [prose(1)] * 200
        + list(map(prose, range(200)))
    )
    rows = [(None, "no id"), *enumerate(texts)]
    input_df = with_colliding_columns(create_documents_df(spark, rows))
    segments = collect_records(
        pack_documents(input_df, get_tokenizer_path(TOKENIZER_FILE), 1, 512, 100_000)
    )

    tokenize = load_reference_tokenizer()
    by_document = group_segments(segments, "doc_id", "start")
    for doc_id, text in rows:
        assert extract_token_ids(by_document[doc_id]) == [*tokenize(text), 1]
        assert {segment["doc_tokens"] for segment in by_document[doc_id]} == {
            len(tokenize(text)) + 1
        }

    length_counts = Counter(
        len(extract_token_ids(seq))
        for seq in group_segments(segments, "sequence_id", "offset").values()
    )
    shards = {segment["sequence_id"] >> 32 for segment in segments}
    assert max(length_counts) == 512 and length_counts.total() - length_counts[
        512
    ] <= len(shards)
    duplicates = (by_document[doc_id][0] for doc_id, text in rows if text == prose(1))
    assert len({segment["sequence_id"] >> 32 for segment in duplicates}) > 1


def test_related_documents_share_sequences_regardless_of_row_order(spark):
    def generate_topic_text(topic: int, seed: int) -> str:
        return " ".join(
            f"{word}{'xyz'[topic]}" for word in re.findall(r"\w+", prose(seed, 25))
        )

    def pack_sequences(df) -> dict:
        segments = collect_records(
            pack_documents(df, get_tokenizer_path(TOKENIZER_FILE), 1, 400)
        )
        return group_segments(segments, "sequence_id", "offset")

    input_df = create_documents_df(
        spark, [(n, generate_topic_text(n % 3, n)) for n in range(150)]
    )
    sequences = pack_sequences(input_df)
    repartitioned = pack_sequences(input_df.repartition(5))
    mixed_sequences = [
        seq
        for seq in sequences.values()
        if len({segment["doc_id"] % 3 for segment in seq}) > 1
    ]
    assert (
        sequences == repartitioned and len(sequences) > 25 and len(mixed_sequences) <= 3
    )


def brute_force_bm25_scores(corpus: list[str]) -> np.ndarray:
    """Compute pairwise BM25 scores over hashed terms by brute force, with one row per query text."""
    doc_indices, terms, term_freqs = count_terms(TextBatch.of(pa.array(corpus)))
    vocabulary, term_indices = np.unique(terms, return_inverse=True)
    counts = np.zeros((len(corpus), len(vocabulary)))
    counts[doc_indices, term_indices] = term_freqs
    doc_freqs = (counts > 0).sum(axis=0)
    lengths = counts.sum(axis=1, keepdims=True)
    idf = np.log(1 + (len(corpus) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    length_norm = 1.2 * (0.25 + 0.75 * lengths / lengths.mean())
    return (counts > 0) @ (idf * counts * 2.2 / (counts + length_norm)).T


@pytest.mark.parametrize(
    "copies", [0, 700], ids=["distinct", "more copies than one search finds"]
)
def test_selects_top_scoring_unused_neighbour_across_shards(spark, copies):
    corpus = ["a"] * copies + [prose(seed, 20 + seed % 50) for seed in range(300)]
    input_df = create_documents_df(spark, list(enumerate(corpus)))
    segments = collect_records(
        pack_documents(input_df, get_tokenizer_path(TOKENIZER_FILE), 1, 600, 15_000)
    )
    sequences = [
        seq
        for _, seq in sorted(group_segments(segments, "sequence_id", "offset").items())
    ]

    scores = brute_force_bm25_scores(corpus)
    unused = np.ones(len(corpus), bool)
    is_best = []
    for seed, *neighbours in sequences:
        seed_scores, unused[seed["doc_id"]] = scores[seed["doc_id"]], False
        for doc_id in (segment["doc_id"] for segment in neighbours):
            is_best.append(
                seed_scores[doc_id] >= seed_scores[unused].max(initial=0) * (1 - 1e-6)
            )
            unused[doc_id] = False
    assert np.mean(is_best) == 1 and not unused.any()
    assert {len(extract_token_ids(seq)) for seq in sequences[:-1]} == {600}
    packed_doc_ids = [
        segment["doc_id"]
        for seq in sequences
        for segment in seq
        if not segment["start"]
    ]
    assert sorted(packed_doc_ids) == list(range(len(corpus)))


@pytest.fixture(scope="module")
def stored_index(spark, tmp_path_factory):
    """Return a 12-shard index of 480 texts and each text's top 40 hits from an unsharded index."""
    corpus = pa.array([prose(seed, 20 + seed % 50) for seed in range(480)])
    _, terms, term_freqs = count_terms(TextBatch.of(corpus))
    statistics = CorpusStatistics.of(
        480, term_freqs.sum(), np.bincount(terms, minlength=1 << TERM_BITS)
    )
    shards = (
        InvertedIndex(TextBatch.of(corpus.slice(start, 40)), statistics)
        for start in range(0, 480, 40)
    )
    index_uri = tmp_path_factory.mktemp("index").as_uri()
    files = [write_shard(shard, index_uri) for shard in shards]
    full_index = InvertedIndex(TextBatch.of(corpus), statistics)
    top_hits = np.argsort(-full_index.score_table(*full_index.queries), kind="stable")[
        :, :40
    ]
    prepare_session(spark)
    return CorpusIndex(spark.sparkContext, files, np.full(12, 40)), top_hits


def test_search_collects_only_top_hit_indices(stored_index, monkeypatch):
    (index, top_hits), result_sizes, original_collect = stored_index, [], RDD.collect

    def collect_spy(rdd):
        rows = original_collect(rdd)
        result_sizes.append(len(pickle.dumps(rows)))
        return rows

    monkeypatch.setattr(RDD, "collect", collect_spy)
    assert (
        index.search(np.arange(480), np.ones(480, bool), 40).tolist()
        == top_hits.tolist()
    )
    assert 0 < sum(result_sizes) < 5 * top_hits.size


def test_search_task_count_matches_default_parallelism(stored_index, monkeypatch):
    (index, top_hits), task_counts, original_parallelize = (
        stored_index,
        [],
        SparkContext.parallelize,
    )

    def parallelize_spy(sc, data, num_slices):
        task_counts.append(num_slices)
        return original_parallelize(sc, data, num_slices)

    monkeypatch.setattr(SparkContext, "defaultParallelism", 12)
    monkeypatch.setattr(SparkContext, "parallelize", parallelize_spy)
    assert (
        index.search(np.arange(5), np.ones(480, bool), 40).tolist()
        == top_hits[:5].tolist()
    )
    assert task_counts == [12]


def test_builds_segments_without_rescanning_input(spark):
    rows_read = spark.sparkContext.accumulator(0)
    tokenize = load_reference_tokenizer()

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    input_df = create_documents_df(spark, [(n, prose(n)) for n in range(40)])
    packed_df = pack_documents(
        input_df.mapInArrow(count_rows, input_df.schema),
        get_tokenizer_path(TOKENIZER_FILE),
        70000,
    )
    rows_read_before = rows_read.value
    actual = {
        n: extract_token_ids(segments)
        for n, segments in group_segments(
            collect_records(packed_df), "doc_id", "start"
        ).items()
    }
    assert actual == {n: [*tokenize(prose(n)), 70000] for n in range(40)}
    assert rows_read.value == rows_read_before > 0


def test_index_segments_partition_by_vocabulary_without_losing_hits(
    tmp_path, monkeypatch
):
    # Alternate two synthetic languages, then add mixed-language, duplicate and empty texts.
    corpus = [
        re.sub(r"\w+", rf"\g<0>{'xy'[n % 2]}", prose(n, 40 + n % 50))
        for n in range(400)
    ]
    corpus += (
        [corpus[n] + corpus[n + 1] for n in range(10)] + corpus[:1] * 40 + [""] * 30
    )
    _, terms, term_freqs = count_terms(TextBatch.of(pa.array(corpus)))
    statistics = CorpusStatistics.of(
        480, term_freqs.sum(), np.bincount(terms, minlength=1 << TERM_BITS)
    )

    def build_index(texts: list[str]) -> InvertedIndex:
        return InvertedIndex(TextBatch.of(pa.array(texts)), statistics)

    monkeypatch.setattr(corpus_index, "_SEGMENT_WEIGHT", 80_000)
    monkeypatch.setattr(corpus_index, "_SEEDS_AT_ONCE", 100)
    index_uri = tmp_path.as_uri()
    candidate_mask = np.arange(480) % 7 > 0
    shards = [
        (write_shard(build_index(corpus[n : n + 20]), index_uri), n, n + 20)
        for n in range(0, 480, 20)
    ]
    segments = (corpus_index._write_segments(shards), 0, candidate_mask)
    languages = [
        set(doc_indices[doc_indices < 400] % 2)
        for doc_indices, _ in corpus_index._segments(*segments)
    ]
    assert languages in ([{0}, {1}], [{1}, {0}])

    queries = corpus_index._group_queries(
        corpus_index._load_seed_terms(shards, np.arange(480))
    )
    full_index = build_index(corpus)
    scores = np.where(
        candidate_mask, [full_index.scores(seed) for seed in range(480)], -1
    )
    for top_k in (1, 25, 300):
        actual = corpus_index._get_ranked_doc_indices(
            corpus_index._search_top_hits([segments], queries, top_k)
        )
        assert actual.tolist() == np.argsort(-scores, kind="stable")[:, :top_k].tolist()


def test_texts_without_terms_are_packed_in_id_order(spark):
    input_df = create_documents_df(spark, [(n, None) for n in range(12)])
    segments = collect_records(
        pack_documents(input_df, get_tokenizer_path(TOKENIZER_FILE), 1, 4, 2_500)
    )
    segments.sort(key=lambda segment: (segment["sequence_id"], segment["offset"]))
    assert [(segment["doc_id"], segment["offset"]) for segment in segments] == [
        (n, n % 4) for n in range(12)
    ]


def test_preserves_duplicate_rows_and_handles_empty_input(spark):
    segments = collect_records(
        pack_documents(
            create_documents_df(spark, [(1, "a")] * 2),
            get_tokenizer_path(TOKENIZER_FILE),
            1,
        )
    )
    assert [(segment["offset"], segment["length"]) for segment in segments] == [
        (0, 2),
        (2, 2),
    ]
    assert (
        collect_records(
            pack_documents(
                create_documents_df(spark, []), get_tokenizer_path(TOKENIZER_FILE), 1
            )
        )
        == []
    )


def test_query_returns_segment_checksums_for_sample_corpus(spark, data_folder):
    tokenize = load_reference_tokenizer()
    data_dir = data_folder("sf0.001")
    by_document = group_segments(
        collect_records(packed_sequences(spark, data_dir)), "doc_id", "start"
    )
    for row in collect_records(read_corpus_table(spark, data_dir, "documents")):
        ids, segments = (
            np.array([*tokenize(row["text"]), 1], "<u4"),
            by_document[row["doc_id"]],
        )
        chunks = np.split(ids, [segment["start"] for segment in segments[1:]])
        assert [segment["ids_crc32"] for segment in segments] == list(
            map(zlib.crc32, chunks)
        )


def test_fill_windows_picks_top_unused_neighbours_and_seeds_next_window_with_overflow():
    scores = {0: [9, 1, 1, 5, 0], 1: [9, 9, 0, 9, 2], 2: [0] * 5}
    segments = fill_windows(
        np.array([3, 16, 4, 3, 6]), 10, lambda seed: np.array(scores[seed])
    )
    assert list(segments) == [
        (0, 0, 3),
        (3, 0, 3),
        (1, 0, 4),
        (1, 4, 10),
        (1, 14, 2),
        (4, 0, 6),
        (2, 0, 2),
        (2, 2, 2),
    ]


def test_index_scores_match_reference_bm25():
    corpus = [prose(seed, 10 + seed) for seed in range(50)] + [""]
    term_counts = [Counter(re.findall(r"\w+", text)) for text in corpus]
    doc_freqs = Counter(term for counts in term_counts for term in counts)
    total_terms = sum(map(Counter.total, term_counts))

    def score_term(term: str, counts: Counter) -> float:
        idf = math.log(
            1 + (len(term_counts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
        )
        length_norm = 1.2 * (
            0.25 + 0.75 * counts.total() * len(term_counts) / total_terms
        )
        return idf * counts[term] * 2.2 / (counts[term] + length_norm)

    texts = TextBatch.of(pa.array(corpus))
    hashed_doc_freqs = np.bincount(count_terms(texts)[1], minlength=1 << TERM_BITS)
    index = InvertedIndex(
        texts, CorpusStatistics.of(len(corpus), total_terms, hashed_doc_freqs)
    )
    for seed in (0, 17, 50):
        expected = [
            sum(score_term(term, counts) for term in term_counts[seed])
            for counts in term_counts
        ]
        assert index.scores(seed) == pytest.approx(expected, rel=1e-5)
