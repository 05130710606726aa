"""Encode texts with a ``tokenizers`` file, caching token ids so only new words are tokenized."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from loanmill.llm.arrays import to_list_array, concat_lists, lengths_to_offsets
from loanmill.llm.texts import TextBatch

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_MAX_CACHE_BYTES = 24 << 20
_WORDS_PER_BATCH = 4096
_WORDS_PER_PHRASE = 64


class WordwiseTokenizer:
    """A caching tokenizer whose ids match encoding whole texts without special tokens.

    A plain byte-level tokenizer always starts a new token at a space before a word, and at an ASCII
    non-letter that follows an ASCII letter. Texts can therefore be split at those boundaries and
    the ids cached per word. Any other kind of tokenizer receives whole texts.
    """

    def __init__(self, path: str | Path):
        self._definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._cuts_at_words = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer.get("add_prefix_space")
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )
        self._token_bytes = (
            _token_bytes(config["model"]) if self._cuts_at_words else None
        )
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: TextBatch) -> pa.ListArray:
        """Return the token ids of each text."""
        is_boundary = (
            _find_token_boundaries(texts.data)
            if self._cuts_at_words
            else np.zeros(len(texts.data) + 1, bool)
        )
        is_boundary[texts.offsets] = True
        words = TextBatch(texts.data, np.flatnonzero(is_boundary))
        dict_encoded = words.to_arrow(pa.large_string()).dictionary_encode()
        ids_per_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return concat_lists(ids_per_word, np.searchsorted(words.offsets, texts.offsets))

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        """Return the token ids of each word, caching new words if they fit the size limit."""
        # Looking up in this direction builds the hash table from the small batch, not the large cache.
        matches = pc.index_in(self._words, value_set=distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid()
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))

        new_words = distinct_words.take(cache_misses)
        batches = (
            new_words.slice(i, _WORDS_PER_BATCH)
            for i in range(0, len(new_words), _WORDS_PER_BATCH)
        )
        ids = pa.concat_arrays([self._ids, *map(self._ask_in_phrases, batches)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _ask_in_phrases(self, words: pa.Array) -> pa.ListArray:
        """Tokenize each word, concatenating words that no token can span to reduce overhead."""
        if self._token_bytes is None:
            return self._ask(words)
        batch = TextBatch.of(words)
        # A boundary before a space depends on the next byte, which must belong to the same word.
        joins_previous = _find_token_boundaries(batch.data)[batch.offsets] & np.append(
            batch.lengths > 1, False
        )
        joins_previous[::_WORDS_PER_PHRASE] = False
        phrases = TextBatch(batch.data, batch.offsets[~joins_previous])
        ids = self._ask(phrases.to_arrow(pa.large_string())).values
        token_offsets = lengths_to_offsets(self._token_bytes.take(ids.to_numpy()))
        return to_list_array(
            np.diff(np.searchsorted(token_offsets, batch.offsets)), ids
        )

    def _ask(self, texts: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_numpy(zero_copy_only=False).tolist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _find_token_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where a plain byte-level tokenizer always starts a token."""
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    # Matches the lead byte of every whitespace character, with some false positives.
    may_start_space = (data <= 0x20) | (data == 0xC2) | (data >= 0xE1) & (data <= 0xE3)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & ~may_start_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_boundary


def _token_bytes(model: dict) -> np.ndarray | None:
    """Return the byte length of each token id, or None unless the model is lossless byte-level BPE."""
    has_affix = model.get("continuing_subword_prefix") or model.get(
        "end_of_word_suffix"
    )
    if (
        model.get("type") != "BPE"
        or has_affix
        or set(ByteLevel.alphabet()) - set(model["vocab"])
    ):
        return None
    sizes = np.zeros(max(model["vocab"].values()) + 1, np.int32)
    sizes[list(model["vocab"].values())] = list(map(len, model["vocab"]))
    return sizes
