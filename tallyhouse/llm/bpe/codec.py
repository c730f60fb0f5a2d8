"""Encode text columns to packed token ids and back, using a byte-level BPE ``tokenizers`` file.

Merging and decoding are implemented here. Only pre-tokenization is delegated to ``tokenizers``,
because it depends on the Unicode version of that library's regex engine.
"""

from __future__ import annotations

import json
import re
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.bpe.merges import MergeRules
from tallyhouse.llm.common.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    concatenate_runs,
    split_byte_runs,
)
from tallyhouse.llm.common.documents import sanitize_text, select_texts
from tallyhouse.llm.common.tasks import Batches, map_batches, map_column, rebatch
from tallyhouse.llm.common.tokens import (
    TOKENIZE_BATCH_BYTES,
    WordCache,
    pack_ids,
    unpack_ids,
)

# Possible first bytes of a UTF-8 encoded whitespace character.
_WHITESPACE_LEAD_BYTES = b"\t\n\v\f\r \xc2\xe1\xe2\xe3"

# The vocabulary maps these bytes to their own code points, and the rest to code points from 256 up.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = {
    **{byte: byte for byte in _PRINTABLE_BYTES},
    **dict(enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), 256)),
}
_CODE_POINT_LIMIT = max(_CODE_POINT_TO_BYTE) + 1


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token[flag]
            for token in config["added_tokens"]
            for flag in unsupported_flags
        )
        and not any(" " in token["content"] for token in config["added_tokens"])
        and all(chr(code_point) in model["vocab"] for code_point in _CODE_POINT_TO_BYTE)
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE with all 256 bytes and no normalizer is supported"
        )


def _token_to_bytes(token: str) -> bytes:
    byte_values = [_CODE_POINT_TO_BYTE.get(ord(char)) for char in token]
    return token.encode() if None in byte_values else bytes(byte_values)


class ByteLevelBpe:
    """Byte-level BPE codec for Arrow arrays that caches encoded words."""

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _check_supported(config)
        vocab = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        self._merges = MergeRules(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._ids = {**vocab, **added_tokens}
        # Map each added token to one placeholder character, so it forms a piece that is never merged.
        self._added_letters = {
            token: chr(code_point)
            for code_point, token in enumerate(added_tokens, _CODE_POINT_LIMIT)
        }
        byte_ids = [
            vocab.get(chr(code_point), 0) for code_point in range(_CODE_POINT_LIMIT)
        ]
        self._id_of_letter = np.array([*byte_ids, *added_tokens.values()])
        longest_first = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self._added_pattern = re.compile(f"({longest_first or '(?!)'})")
        self._starts_word = np.ones(256, bool)
        self._starts_word[
            [*_WHITESPACE_LEAD_BYTES, *(token.encode()[0] for token in added_tokens)]
        ] = False
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str
        self._cache = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode texts to packed ids, splitting before spaces that start a word. No piece spans a split."""
        data, offsets = flatten_bytes(texts)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        return self._cache.encode(
            *split_byte_runs(data, offsets, spaces[self._starts_word[data[spaces + 1]]])
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = unpack_ids(packed_ids)
        token_bytes = self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        texts = concatenate_runs(token_bytes, offsets).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to bytes, with a trailing empty entry for unknown ids."""
        id_to_bytes = {
            token_id: _token_to_bytes(token) for token, token_id in self._ids.items()
        }
        return pa.array(
            [
                id_to_bytes.get(token_id, b"")
                for token_id in range(max(id_to_bytes) + 2)
            ],
            pa.binary(),
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        pieces, word_offsets = [], [0]
        for word in words:
            for part in self._added_pattern.split(word):
                if part in self._added_letters:
                    pieces.append(self._added_letters[part])
                else:
                    pieces += [piece for piece, _ in self._split(part)]
            word_offsets.append(len(pieces))
        code_points = np.frombuffer(
            "".join(pieces).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        ids, offsets = self._merges.apply(
            self._id_of_letter[code_points], lengths_to_offsets(list(map(len, pieces)))
        )
        return pack_ids(ids, offsets[word_offsets])


@lru_cache(maxsize=2)
def _load_codec(path: str) -> ByteLevelBpe:
    return ByteLevelBpe(path)


def encode(text: ColumnOrName, path: str) -> Column:
    """Encode text to packed token ids. The tokenizer at ``path`` must be readable on every executor.

    Null and empty texts produce no ids. Special tokens are not added, but any that appear in the text
    are encoded as special tokens. Each row is encoded independently of other rows and columns.
    """
    return map_column(
        sanitize_text(text),
        lambda texts: _load_codec(path).encode(texts),
        "binary",
        TOKENIZE_BATCH_BYTES,
    )


def decode(ids: ColumnOrName, path: str) -> Column:
    """Decode packed token ids to text, including special tokens.

    Null decodes to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    return map_column(
        ids, lambda packed_ids: _load_codec(path).decode(packed_ids), "string"
    )


def encode_and_decode(documents_df: DataFrame, path: str) -> DataFrame:
    """Return ``doc_id``, token ``ids`` and ``decoded`` text per row, using one Python worker per task."""

    def round_trip(batches: Batches) -> Batches:
        for batch in rebatch(batches, "text", TOKENIZE_BATCH_BYTES):
            ids = _load_codec(path).encode(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "decoded": _load_codec(path).decode(ids),
                }
            )

    return map_batches(
        select_texts(documents_df),
        round_trip,
        "doc_id long, ids binary, decoded string",
    )
