"""Language-independent statistics that separate prose from low-quality text. Each is a count and a total."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.common.arrays import (
    flatten_bytes,
    find_run_offsets,
    offsets_to_parent_indices,
)
from tallyhouse.llm.common.words import split_words

CHARACTER_KINDS = (
    "small_letters",
    "capitals",
    "digits",
    "white_space",
    "punctuation",
    "symbols",
)
WORD_KINDS = (
    "short_words",
    "long_words",
    "commonest_word",
    "doubled_words",
    "repeated_phrases",
)
STATISTIC_NAMES = (*CHARACTER_KINDS, *WORD_KINDS)

# Punctuation used in ordinary prose. Any other punctuation counts as a symbol.
_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿、。，"

_SHORT_LETTERS, _LONG_LETTERS = 3, 12
_PHRASE_WORDS = 3
_PHRASE_BITS = 40


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "capitals" if category == "Lu" else "small_letters"
    if category[0] == "N":
        return "digits"
    if character.isspace():
        return "white_space"
    return "punctuation" if character in _PUNCTUATION else "symbols"


@cache
def _kinds_by_code_point() -> np.ndarray:
    kinds = (
        CHARACTER_KINDS.index(_classify_character(chr(code_point)))
        for code_point in range(sys.maxunicode + 1)
    )
    return np.fromiter(kinds, np.uint8)


def _character_counts(texts: pa.Array) -> np.ndarray:
    code_points = np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    n_kinds = len(CHARACTER_KINDS)
    bin_indices = np.repeat(
        np.arange(len(texts)) * n_kinds, pc.utf8_length(texts).to_numpy()
    )
    bin_indices += _kinds_by_code_point()[code_points]
    return np.bincount(bin_indices, minlength=len(texts) * n_kinds).reshape(-1, n_kinds)


def _count_occurrences(
    text_indices: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and occurrence count of each distinct (text, value) pair."""
    keys = np.sort(text_indices << _PHRASE_BITS | values)
    run_offsets = find_run_offsets(keys)
    return keys[run_offsets[:-1]] >> _PHRASE_BITS, np.diff(run_offsets)


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    text_indices = offsets_to_parent_indices(words.bounds)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]

    def count_per_text(indices: np.ndarray) -> np.ndarray:
        return np.bincount(indices, minlength=len(texts))

    max_word_counts = np.ones(len(texts), np.int64)
    np.maximum.at(max_word_counts, *_count_occurrences(text_indices, words.codes))
    shingle_hashes, offsets = words.shingles(_PHRASE_WORDS)
    distinct_shingle_text_indices, _ = _count_occurrences(
        offsets_to_parent_indices(offsets),
        (shingle_hashes >> np.uint64(64 - _PHRASE_BITS)).view(np.int64),
    )
    counts = [
        count_per_text(text_indices[word_lengths <= _SHORT_LETTERS]),
        count_per_text(text_indices[word_lengths >= _LONG_LETTERS]),
        max_word_counts - 1,
        count_per_text(
            text_indices[1:][(np.diff(words.codes) == 0) & (np.diff(text_indices) == 0)]
        ),
        np.diff(offsets) - count_per_text(distinct_shingle_text_indices),
    ]
    return np.column_stack(counts), np.diff(words.bounds)


def measure(texts: pa.Array) -> np.ndarray:
    """Return one row per text: the counts in ``STATISTIC_NAMES`` order, followed by their denominators."""
    texts = texts.fill_null("")
    character_counts, (word_counts, word_total) = _character_counts(
        texts
    ), _word_counts(texts)
    totals = [character_counts.sum(axis=1)] * len(CHARACTER_KINDS) + [word_total] * len(
        WORD_KINDS
    )
    return np.column_stack([character_counts, word_counts, *totals])
