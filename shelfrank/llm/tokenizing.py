"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library.

Ids are serialized as four little-endian bytes each, since Spark transfers binary values much faster
than arrays.
"""

import json
import struct
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfrank.functions.arrays import to_values
from shelfrank.llm.batches import as_bytes, get_byte_buffer, hash_words, split_words
from shelfrank.llm.corpus import broadcast_model

ID_TYPE = np.dtype("<u4")
# Approximate capacity, in words, of each worker's token id cache.
REMEMBERED_WORDS = 1_300_000
# Words cached in a dict, at about 130 bytes each. The rest move to compact ``_Shelf`` segments.
DICTIONARY_WORDS = 100_000

# Words made of these letters are neither changed nor split before reaching the tokenizer's model.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
_STOPS = b".,"
_PROBE = "It's 42  WORDS,\tsaid Émile. größer\n\n(No., yes...) 'S a.b, İ 漢字 x\u0301 \u0301y \r\n"


class _Shelf(NamedTuple):
    """Immutable cache segment that maps words to token ids, sorted by word hash."""

    hashes: np.ndarray
    words: pa.Array
    ids: pa.Array

    @classmethod
    def of(cls, entries: list[tuple[bytes, bytes]]) -> "_Shelf":
        words, ids = (
            pa.array(column, pa.binary()) for column in zip(*entries, strict=True)
        )
        hashes = hash_words(words)
        order = np.argsort(hashes)
        return cls(hashes[order], words.take(order), ids.take(order))

    def ids_of(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Look up each word's token ids, returning null for words not in this segment."""
        indices = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        indices = pa.array(indices, mask=self.hashes[indices] != hashes)
        return self.ids.take(
            pc.if_else(pc.equal(self.words.take(indices), words), indices, None)
        )


class TextEncoder:
    """Encodes text exactly as ``tokenizers`` does without special tokens, then appends ``end_id``.

    If the tokenizer uses an end-of-word suffix and ignores case and whitespace, a word's ids do not
    depend on its context. Words are then encoded once and cached, which is several times faster.
    Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([end_id], ID_TYPE).tobytes()
        self._known: dict[bytes, bytes] = {}
        self._shelves: list[_Shelf] = []
        config = json.loads(tokenizer_json)
        self._special = [
            token["content"].encode().lower() for token in config["added_tokens"]
        ]
        pre_tokenizer = self._tokenizer.pre_tokenizer
        self._by_word = bool(
            pre_tokenizer and config["model"].get("end_of_word_suffix")
        )
        if self._by_word:
            self._spelling = {
                ord(char): pre_tokenizer.pre_tokenize_str(char)[0][0]
                for char in _PLAIN_LETTERS
            }
            self._by_word = self._word_by_word(pa.array([_PROBE])) == [
                self._whole(_PROBE.encode())
            ]

    @classmethod
    def broadcast(
        cls, spark: SparkSession, tokenizer_file: str, end_id: int
    ) -> Broadcast:
        """Load an encoder and broadcast it, so executors do not need the tokenizer file."""
        tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
        return broadcast_model(spark, cls(tokenizer_json, end_id))

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self._by_word:
            return [self._whole(text) + self._end for text in as_bytes(texts)]
        return [
            (self._whole(text) if self._may_be_special(text) else ids) + self._end
            for text, ids in zip(
                as_bytes(texts), self._word_by_word(texts), strict=True
            )
        ]

    def _may_be_special(self, text: bytes) -> bool:
        """Check for possible special tokens, which, unlike regular words, are case-sensitive."""
        return any(map(text.lower().__contains__, self._special))

    def _whole(self, text: bytes) -> bytes:
        encoding = self._tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        )
        return np.array(encoding.ids, ID_TYPE).tobytes()

    def _word_by_word(self, texts: pa.Array) -> list[bytes]:
        if len(self._known) > min(2 * DICTIONARY_WORDS, REMEMBERED_WORDS):
            self._shelve()
        words = split_words(texts, lower=True)
        word_ids, punctuation_ids = (
            self._ids_of(parts)
            for parts in _split_trailing_punctuation(words.vocabulary)
        )
        data, offsets = get_byte_buffer(
            pc.binary_join_element_wise(word_ids, punctuation_ids, b"").take(
                words.codes
            )
        )
        return [
            data[start:end].tobytes() for start, end in pairwise(offsets[words.bounds])
        ]

    def _shelve(self) -> None:
        # Evict the newest entries: words first seen late are the least likely to recur.
        num_retained = min(DICTIONARY_WORDS, REMEMBERED_WORDS)
        evicted = [
            self._known.popitem() for _ in range(len(self._known) - num_retained)
        ]
        free_capacity = (
            REMEMBERED_WORDS
            - num_retained
            - sum(len(segment.words) for segment in self._shelves)
        )
        if free_capacity > 0:
            self._shelves.append(_Shelf.of(evicted[-free_capacity:]))

    def _shelved(self, words: pa.Array) -> pa.Array:
        # Look up hashes in ascending order to keep each segment's pages in the CPU cache.
        hashes = hash_words(words)
        order = np.argsort(hashes)
        lookup_keys = words.take(order), hashes[order]
        ids = pc.coalesce(*(segment.ids_of(*lookup_keys) for segment in self._shelves))
        return ids.take(np.argsort(order))

    def _ids_of(self, words: pa.Array) -> pa.Array:
        encoded = words.dictionary_encode()
        distinct_words = as_bytes(encoded.dictionary)
        ids = pa.array(list(map(self._known.get, distinct_words)), pa.binary())
        if self._shelves and ids.null_count:
            cached_ids = self._shelved(encoded.dictionary.filter(ids.is_null()))
            ids = pc.replace_with_mask(ids, ids.is_null(), cached_ids)
        uncached_words = distinct_words[to_values(ids.is_null())]
        new_ids = list(map(self._word, uncached_words))
        self._known.update(zip(uncached_words, new_ids, strict=True))
        ids = pc.replace_with_mask(ids, ids.is_null(), pa.array(new_ids, pa.binary()))
        return ids.take(encoded.indices)

    def _word(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if suffix := text.lstrip(_PLAIN_LETTERS):
            split_offset = len(text[: -len(suffix)].encode())
            if split_offset and suffix[0].isascii():
                return self._remembered(word[:split_offset]) + self._remembered(
                    word[split_offset:]
                )
            return self._whole(word)
        ids = [
            token.id
            for token in self._tokenizer.model.tokenize(text.translate(self._spelling))
        ]
        return struct.pack(f"<{len(ids)}I", *ids)

    def _remembered(self, word: bytes) -> bytes:
        if word not in self._known:
            self._known[word] = self._word(word)
        return self._known[word]


def _split_trailing_punctuation(words: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Split off a trailing period or comma that follows a letter, as the tokenizer would."""
    data, bounds = get_byte_buffer(words)
    last_byte = data[bounds[1:] - 1]
    prev_byte = data[np.maximum(bounds[1:] - 2, bounds[:-1])]
    has_punctuation = (
        np.isin(last_byte, list(_STOPS))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    offsets = np.repeat(bounds, 2)[1:].astype(np.int32)
    offsets[1::2] -= has_punctuation
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    parts = pa.Array.from_buffers(pa.binary(), 2 * len(words), buffers)
    return tuple(parts.take(np.arange(start, len(parts), 2)) for start in (0, 1))
