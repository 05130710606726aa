"""Text quality metrics based on symbols, capitalisation, duplicate lines and repeated words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from loanmill.llm.arrays import run_start_mask, count_pairs
from loanmill.llm.texts import STARTS_CHARACTER, Runs, TextBatch, byte_class

REPEAT_WINDOW = 5

_IS_SYMBOL = byte_class("#*$%&|<>")
_CHAR_RATIO_CLASSES = {
    "capitals": byte_class(string.ascii_uppercase),
    "digits": byte_class(string.digits),
    "punctuation": byte_class(string.punctuation),
    "exclamations": byte_class("!?"),
}
_ENDS_SENTENCE = byte_class(".!?\"'")


def compute_base_counts(words: Runs) -> dict[str, np.ndarray]:
    """Compute exact per-text counts from tokenised words.

    ``word_chars`` counts the code points in words, and ``n_symbols`` counts those in ``#*$%&|<>``.
    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a repeated 5-gram, including its first occurrence.
    """
    texts = words.texts
    return {
        "n_words": words.per_text,
        "word_chars": texts.count(words.inside & STARTS_CHARACTER.take(texts.data)),
        "n_symbols": texts.count(_IS_SYMBOL.take(texts.data)),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def extract_text_features(texts: TextBatch) -> dict[str, np.ndarray]:
    """Compute language-agnostic features for each text. All are zero for a text with no words."""
    words, lines = texts.words(), texts.lines()
    counts = compute_base_counts(words)
    n_words = np.maximum(counts["n_words"], 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = np.maximum(lines.per_text, 1)

    text_ids, _, word_freqs = count_pairs(words.owners, words.ids)
    max_word_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freqs, text_ids, word_freqs)
    return {
        "log_words": np.log1p(counts["n_words"]),
        "word_length": counts["word_chars"] / n_words,
        "words_per_line": counts["n_words"] / n_lines,
        "short_words": words.count(words.ends - words.starts <= 3) / n_words,
        "distinct_words": np.bincount(text_ids, minlength=len(texts)) / n_words,
        "commonest_word": max_word_freqs / n_words,
        "stutters": words.count(
            ~(run_start_mask(words.ids) | run_start_mask(words.owners))
        )
        / n_words,
        "repeated_words": counts["n_repeat_words"] / n_words,
        "duplicate_lines": counts["n_dup_lines"] / n_lines,
        "finished_lines": lines.count(_ENDS_SENTENCE[texts.data[lines.ends - 1]])
        / n_lines,
        "symbols": counts["n_symbols"] / n_chars,
        **{
            name: texts.count(char_class.take(texts.data)) / n_chars
            for name, char_class in _CHAR_RATIO_CLASSES.items()
        },
    }


def _count_duplicate_lines(words: Runs) -> np.ndarray:
    lines = words.texts.lines()
    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    text_ids, _, _ = count_pairs(lines.owners[has_word], lines.ids[has_word])
    return lines.count(has_word) - np.bincount(text_ids, minlength=len(words.texts))


def _count_repeated_words(words: Runs) -> np.ndarray:
    is_repeated = np.zeros(len(words.ids), bool)
    if len(is_repeated) >= REPEAT_WINDOW:
        text_ids = sliding_window_view(words.owners.astype(np.int32), REPEAT_WINDOW)
        ngrams = np.column_stack(
            [text_ids[:, 0], sliding_window_view(words.ids, REPEAT_WINDOW)]
        )
        starts = np.flatnonzero(text_ids[:, 0] == text_ids[:, -1])
        ngram_ids = _factorize_rows(np.ascontiguousarray(ngrams).take(starts, axis=0))
        repeat_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return words.count(is_repeated)


def _factorize_rows(rows: np.ndarray) -> np.ndarray:
    """Dictionary-encode rows so that two rows share an id if and only if they are equal."""
    row_type = pa.binary(rows.shape[1] * rows.itemsize)
    column = pa.Array.from_buffers(row_type, len(rows), [None, pa.py_buffer(rows)])
    return column.dictionary_encode().indices.to_numpy()
