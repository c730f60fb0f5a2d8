"""Word splitting and shingling for batches of texts, using flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tallyhouse.llm.common.arrays import (
    lengths_to_offsets,
    splitmix64,
    positions_in_runs,
)

_SHINGLE_BASE = np.uint64(0x9FB21C651E98DF25)


class Words(NamedTuple):
    """Dictionary-encoded words: word ``i`` is ``vocabulary[codes[i]]``; ``bounds`` are per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of every shingle of ``size`` consecutive words, and per-text offsets.

        A text with fewer words, including an empty one, yields a single shingle of all its words.
        """
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        word_counts = np.diff(self.bounds)
        # Zero-pad each text so that the shingle of a short text doesn't overlap the next text.
        pad_offsets = size * np.arange(len(word_counts))
        padded = np.zeros(len(self.codes) + size * (len(word_counts) + 1), np.uint64)
        padded[np.arange(len(self.codes)) + np.repeat(pad_offsets, word_counts)] = (
            word_hashes[self.codes]
        )
        window_hashes = padded[:-size].copy()
        for shift in range(1, size):
            window_hashes *= _SHINGLE_BASE
            window_hashes += padded[shift : shift - size]
        shingle_counts = np.maximum(word_counts - size + 1, 1)
        starts = np.repeat(
            self.bounds[:-1] + pad_offsets, shingle_counts
        ) + positions_in_runs(shingle_counts)
        return splitmix64(window_hashes[starts]), lengths_to_offsets(shingle_counts)


def split_words(texts: pa.Array) -> Words:
    """Lowercase each text and split it on whitespace. Nulls yield no words."""
    # Arrow decodes one extra character after trailing whitespace, so append a sentinel value.
    with_sentinel = pa.concat_arrays([texts.fill_null(""), pa.array(["."], texts.type)])
    word_lists = pc.utf8_split_whitespace(pc.utf8_lower(with_sentinel))[:-1]
    words = word_lists.flatten().dictionary_encode()
    codes = words.indices.to_numpy()
    offsets = lengths_to_offsets(word_lists.value_lengths().to_numpy())
    # Drop the empty words produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == pc.index(words.dictionary, "").as_py())
    return Words(
        words.dictionary,
        np.delete(codes, empty_indices),
        offsets - np.searchsorted(empty_indices, offsets),
    )
