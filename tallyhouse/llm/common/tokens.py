"""Batch tokenization of texts.

Token ids are passed between operators *packed*: one binary value of little-endian uint32s per text.
Spark shuffles and hashes it as a single value, and ``numpy.frombuffer`` decodes it.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tallyhouse.llm.common.arrays import (
    binary_array,
    lengths_to_offsets,
    flatten_bytes,
    concatenate_runs,
    split_byte_runs,
)

ID_TYPE = np.dtype("<u4")

# Every word cache call rebuilds the lookup index, so use large batches to amortize the cost.
TOKENIZE_BATCH_BYTES = 8 << 20

# Arrow's hash table quadruples in size just above a million entries.
_MAX_CACHED_WORDS = 1_000_000

_USAGE_DECAY = 0.8
_WORDS_PER_CALL = 256

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\r", b"   ")
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def pack_ids(ids, offsets: np.ndarray) -> pa.Array:
    return binary_array(np.ascontiguousarray(ids, ID_TYPE), offsets)


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = flatten_bytes(packed)
    return data.view(ID_TYPE), byte_offsets // ID_TYPE.itemsize


class WordCache:
    """Caches the token ids of each distinct word. Evicts the least frequently used quarter when full."""

    def __init__(
        self,
        encode_fn: Callable[[list[str]], pa.Array],
        capacity: int = _MAX_CACHED_WORDS,
    ):
        self._encode, self._capacity = encode_fn, capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.binary())
        self._uses = np.zeros(0, np.float32)

    def encode(self, words: pa.Array, offsets: np.ndarray) -> pa.Array:
        """Return the packed token ids for each run of ``words`` delimited by ``offsets``."""
        words = words.cast(pa.string())
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        misses = np.flatnonzero(cache_indices < 0)
        new_words = words.take(misses).dictionary_encode()
        cache_indices[misses] = len(self._words) + new_words.indices.to_numpy()
        self._ids = pa.concat_arrays(
            [self._ids, self._encode(new_words.dictionary.to_pylist())]
        )
        self._words = pa.concat_arrays([self._words, new_words.dictionary])
        encoded = concatenate_runs(self._ids.take(cache_indices), offsets)
        self._uses = np.pad(self._uses, (0, len(new_words.dictionary)))
        self._uses[cache_indices] += 1
        if len(self._words) > self._capacity:
            retained_indices = np.argsort(-self._uses)[: self._capacity * 3 // 4]
            self._words, self._ids = self._words.take(retained_indices), self._ids.take(
                retained_indices
            )
            # Decay the usage counts so the cache adapts when the language of the corpus changes.
            self._uses = self._uses[retained_indices] * _USAGE_DECAY
        return encoded


@lru_cache(maxsize=2)
def _load_tokenizer(path: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_texts(path: str, texts: list[str]) -> pa.Array:
    ids_per_text = (
        _load_tokenizer(path).encode(text, add_special_tokens=False).ids
        for text in texts
    )
    return pa.array(
        [np.array(ids, ID_TYPE).tobytes() for ids in ids_per_text], pa.binary()
    )


def _encode_words(path: str, words: list[str]) -> pa.Array:
    ids, token_counts = [], []
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = [word.lstrip(" ") for word in words[start : start + _WORDS_PER_CALL]]
        encoding = _load_tokenizer(path).encode(
            chunk, is_pretokenized=True, add_special_tokens=False
        )
        ids += encoding.ids
        token_counts += np.bincount(
            np.array(encoding.word_ids, int), minlength=len(chunk)
        ).tolist()
    return pack_ids(ids, lengths_to_offsets(token_counts))


def _pretokenize(path: str, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts before whitespace, and between a letter and punctuation not used in special tokens."""
    special_chars = "".join(
        token.content
        for token in _load_tokenizer(path).get_added_tokens_decoder().values()
    )
    is_punct = bytes(
        chr(byte) in string.punctuation and chr(byte) not in special_chars
        for byte in range(256)
    )
    data, offsets = flatten_bytes(texts)
    normalized = data.tobytes().translate(_WHITESPACE_TO_SPACE)
    data = np.frombuffer(normalized, np.uint8)
    punct_indices = np.flatnonzero(np.frombuffer(normalized.translate(is_punct), bool))
    is_word_start = data == ord(" ")
    is_word_start[punct_indices] = _IS_LETTER[data[punct_indices - 1]]
    return split_byte_runs(data, offsets, is_word_start)


@lru_cache(maxsize=2)
def _get_word_cache(path: str) -> WordCache:
    cache = WordCache(partial(_encode_words, path))
    probe_text = " It's  one\tword,\r\n2 words... " + "a".join(string.punctuation)
    if cache.encode(*_pretokenize(path, pa.array([probe_text]))) != _encode_texts(
        path, [probe_text]
    ):
        raise ValueError(
            f"{path} lets a word depend on its surroundings, so it cannot encode word by word"
        )
    return cache


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes documents with a ``tokenizers`` file, appending ``end_id`` but no other special tokens.

    ``path`` must be readable on every executor. Set ``by_word`` for tokenizers that drop whitespace
    and split letters from punctuation: the ids are the same, but each word is tokenized once and cached.
    """

    path: str
    end_id: int
    by_word: bool = False

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets. Nulls are encoded as empty strings."""
        if self.by_word:
            packed = _get_word_cache(self.path).encode(*_pretokenize(self.path, texts))
        else:
            packed = _encode_texts(self.path, texts.fill_null("").to_pylist())
        ids, offsets = unpack_ids(packed)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )
