"""Mine extra labelling functions from labelled examples: words and stems (prefixes) that predict toxicity.

This detects abuse in languages or jargon that have no hand-written lexicon.
"""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.common.arrays import find_run_offsets, offsets_to_parent_indices
from tallyhouse.llm.common.tasks import Batches, map_batches, map_column, rebatch
from tallyhouse.llm.common.words import split_words
from tallyhouse.llm.toxicity.voters import (
    STEM_LENGTHS,
    LabellingFunctions,
    split_alphabetic_words,
)
from tallyhouse.sources.scratch import materialize

# Minimum fraction of toxic uses for each confidence tier. A mined term goes to the first tier it meets.
_CONFIDENCE_THRESHOLDS = {"sure": 0.97, "likely": 0.9, "possible": 0.75}

_MIN_TOXIC_TEXTS = 3
_COUNT_COLUMNS = ("uses", "toxic_uses", "toxic_texts")


def _min_shingle_hash(texts: pa.Array) -> pa.Array:
    hashes, offsets = split_words(texts).shingles(3)
    return pa.array(np.minimum.reduceat(hashes, offsets[:-1]).view(np.int64))


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one example per MinHash value and label.

    Near duplicates of a toxic text would otherwise make every rare word in it look abusive.
    """
    hashed_df = examples.withColumn(
        "family", map_column("text", _min_shingle_hash, "long")
    )
    row_number = F.row_number().over(
        Window.partitionBy("family", "label").orderBy("doc_id", F.xxhash64("text"))
    )
    return (
        hashed_df.withColumn("turn", row_number)
        .where(F.col("turn") == 1)
        .select("text", "label")
    )


def _distinct_pairs(
    texts: np.ndarray, term_codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    keys = np.sort(texts << 32 | term_codes)
    return np.divmod(keys[find_run_offsets(keys)[:-1]], 1 << 32)


def _count_terms(batches: Batches) -> Batches:
    """Count the uses, toxic uses and toxic texts of each word and stem in each batch.

    A *use* is a distinct (text, word) pair, so a stem counts once per distinct matching word in a text.
    """
    for batch in rebatch(batches, "text"):
        words = split_alphabetic_words(batch["text"])
        text_indices, word_codes = _distinct_pairs(
            offsets_to_parent_indices(words.bounds), words.codes
        )
        is_toxic = batch["label"].to_numpy()[text_indices] == 1
        for stem_length in (None, *STEM_LENGTHS):
            terms = pc.utf8_slice_codeunits(
                words.vocabulary, 0, stem_length
            ).dictionary_encode()
            term_codes, n_terms = terms.indices.to_numpy()[word_codes], len(
                terms.dictionary
            )
            occurrences = (
                term_codes,
                term_codes[is_toxic],
                _distinct_pairs(text_indices[is_toxic], term_codes[is_toxic])[1],
            )
            counts = {
                name: np.bincount(codes, minlength=n_terms)
                for name, codes in zip(_COUNT_COLUMNS, occurrences)
            }
            is_stem = np.full(n_terms, stem_length is not None)
            counts_batch = pa.record_batch(
                {"term": terms.dictionary, "is_stem": is_stem, **counts}
            )
            yield counts_batch.filter(
                pc.greater_equal(pc.utf8_length(terms.dictionary), stem_length or 1)
            )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of a term's toxic rate against the base rate across all terms."""
    toxic_uses = F.col("toxic_uses")
    uses = F.col("uses")
    outcomes = ((toxic_uses, base_rate), (uses - toxic_uses, 1 - base_rate))
    return sum(
        F.zeroifnull(observed * F.log(observed / (uses * rate)))
        for observed, rate in outcomes
    )


def mine_labelling_functions(
    examples: DataFrame, lfs: LabellingFunctions, max_terms: int
) -> LabellingFunctions:
    """Return ``lfs`` plus up to six labelling functions built from the top ``max_terms`` terms in ``examples``.

    To correct for multiple comparisons, a term's likelihood ratio must exceed the number of terms tested.
    """
    schema = "term string, is_stem boolean, " + ", ".join(
        f"{name} long" for name in _COUNT_COLUMNS
    )
    partial_counts_df = map_batches(
        _deduplicate_examples(examples), _count_terms, schema
    )
    aggregations = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    terms_df = materialize(
        partial_counts_df.groupBy("term", "is_stem").agg(*aggregations)
    )
    n_terms, uses, toxic_uses = terms_df.agg(
        F.count("*"), F.sum("uses"), F.sum("toxic_uses")
    ).first()
    if not toxic_uses or toxic_uses == uses:
        return lfs
    base_rate = toxic_uses / uses
    toxic_rate_col = F.col("toxic_uses") / (F.col("uses") + 1)
    significant_df = terms_df.where(
        (F.col("toxic_texts") >= _MIN_TOXIC_TEXTS)
        & (toxic_rate_col >= max(min(_CONFIDENCE_THRESHOLDS.values()), base_rate))
        & (_log_likelihood_ratio(base_rate) > math.log(n_terms))
    )
    top_terms_df = significant_df.orderBy(
        _log_likelihood_ratio(base_rate).desc(), "term", "is_stem"
    ).limit(max_terms)
    lexicons: dict[str, list[str]] = {}
    stems: dict[str, list[str]] = {}
    for term, is_stem, toxic_rate in top_terms_df.select(
        "term", "is_stem", toxic_rate_col
    ).collect():
        tier = next(
            name
            for name, threshold in _CONFIDENCE_THRESHOLDS.items()
            if toxic_rate >= threshold
        )
        term_lists, kind = (stems, "stems") if is_stem else (lexicons, "words")
        term_lists.setdefault(f"{tier}_{kind}", []).append(term)
    return replace(
        lfs, lexicons={**lfs.lexicons, **lexicons}, stems={**lfs.stems, **stems}
    )
