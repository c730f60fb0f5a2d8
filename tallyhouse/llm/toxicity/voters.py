"""Labelling functions (LFs): cheap, noisy heuristics that each count one kind of evidence of abuse in a text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.common.arrays import binary_array, flatten_bytes
from tallyhouse.llm.common.words import Words, split_words

# Common abusive words, grouped by category and language.
LEXICONS = {
    "insults": "clown clowns cretin dimwit dumbass idiot idiots imbecile loser losers moron morons".split(),
    "contempt": "brainless despicable disgusting dumb idiotic moronic pathetic stupid vile worthless".split(),
    "dehumanising": "filth lowlife scum scumbag subhuman trash vermin".split(),
    "profanity": "asshole bastard bitch bullshit dickhead fuck fucked fucking motherfucker shit".split(),
    "german": "abschaum arschloch drecksau dummkopf hurensohn mistkerl trottel vollidiot wichser".split(),
    "french": "abruti connard connasse crétin enculé imbécile ordure salaud salope".split(),
    "spanish": "cabrón escoria estúpida estúpido gilipollas idiota imbécil pendejo puta".split(),
}
# The union of all lexicons, so that what is learned for one category generalises to the rarer ones.
LEXICONS["any_abuse"] = [word for words in LEXICONS.values() for word in words]

# Abusive phrases, as RE2 regular expressions.
PATTERNS = {
    "name_calling": r"(?i)\byou('re| are)? (such |just )?(an? )?(idiot|fool|joke|disgrace|waste of)\b",
    "threat": r"(?i)\b(i('ll| will)|gonna|going to) (kill|hurt|beat|destroy) you\b",
    "dismissal": r"(?i)\b(shut up|go to hell|drop dead|kill yourself|nobody (likes|wants) you)\b",
    "masked_profanity": r"(?i)\b(f[*#@]{1,2}c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)",
}

# LFs based on how lexicon and stem matches are distributed across a text.
DISPERSION_RULES = ("several_words", "close_together", "dense")

STEM_LENGTHS = (4, 5, 6, 7)

_PROXIMITY_WORDS = 50
_DENSITY_THRESHOLD = 0.01

_NON_LETTERS_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)], np.uint8
)


def split_alphabetic_words(texts: pa.Array) -> Words:
    """Split texts into lower-case words, treating every non-letter as a separator."""
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pM]+", " ")
    )
    return split_words(
        binary_array(_NON_LETTERS_TO_SPACE[data], offsets).view(pa.string())
    )


def _is_in(values: pa.Array, terms: Sequence[str]) -> np.ndarray:
    return pc.is_in(values, pa.array(terms, pa.string())).to_numpy(zero_copy_only=False)


@dataclass(frozen=True)
class LabellingFunctions:
    """A set of named LFs: lower-case lexicons, lists of stems (word prefixes), and regular expressions."""

    lexicons: Mapping[str, Sequence[str]] = field(default_factory=LEXICONS.copy)
    stems: Mapping[str, Sequence[str]] = field(default_factory=dict)
    patterns: Mapping[str, str] = field(default_factory=PATTERNS.copy)

    @property
    def names(self) -> list[str]:
        return [*self.lexicons, *self.stems, *DISPERSION_RULES, *self.patterns]

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text: each LF's count in ``names`` order, followed by the word count.

        An LF votes toxic if its count is non-zero and abstains otherwise.
        """
        texts = texts.fill_null("")
        words = split_alphabetic_words(texts)
        word_counts = np.diff(words.bounds)
        vocabulary_masks = self._listed(words.vocabulary)
        positions = np.flatnonzero(vocabulary_masks.any(axis=0)[words.codes])
        codes = words.codes[positions]
        text_indices = np.searchsorted(words.bounds, positions, "right") - 1

        def count_per_text(indices: np.ndarray) -> np.ndarray:
            return np.bincount(indices, minlength=len(texts))

        distinct_counts = count_per_text(np.unique(text_indices << 32 | codes) >> 32)
        is_close_pair = (
            (np.diff(text_indices) == 0)
            & (np.diff(codes) != 0)
            & (np.diff(positions) <= _PROXIMITY_WORDS)
        )
        match_counts = count_per_text(text_indices)
        return np.column_stack(
            [
                *(
                    count_per_text(text_indices[mask[codes]])
                    for mask in vocabulary_masks
                ),
                np.maximum(distinct_counts - 1, 0),
                count_per_text(text_indices[1:][is_close_pair]),
                (match_counts > 1) & (match_counts >= _DENSITY_THRESHOLD * word_counts),
                *(
                    pc.match_substring_regex(texts, pattern)
                    for pattern in self.patterns.values()
                ),
                word_counts,
            ]
        )

    def _listed(self, vocabulary: pa.Array) -> np.ndarray:
        """Return one boolean mask per lexicon and stem list, marking the ``vocabulary`` words it matches."""
        masks = np.zeros((len(self.lexicons) + len(self.stems), len(vocabulary)), bool)
        for row, terms in enumerate(self.lexicons.values()):
            masks[row] = _is_in(vocabulary, terms)
        for stem_length in {
            len(stem) for stems in self.stems.values() for stem in stems
        }:
            prefixes = pc.utf8_slice_codeunits(vocabulary, 0, stem_length)
            for row, stems in enumerate(self.stems.values(), len(self.lexicons)):
                masks[row] |= _is_in(prefixes, stems)
        return masks
