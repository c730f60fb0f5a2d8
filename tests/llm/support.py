"""Test data helpers and reference implementations. All words, texts and pages here are synthetic."""

from __future__ import annotations

import random
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import END_ID, create_training_encoder
from tests.support import to_arrow_table, create_df

DOCUMENTS_SCHEMA = "doc_id long, text string"
LABELS_SCHEMA = "doc_id long, label int"
PAGES_SCHEMA = "page_id long, url string, html string"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, label int"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "block content count draw ids kept party row score shard signature size start turn".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "a",
    "It's  they'RE   we'll\n\n\ttabs \n end ",
    "no break  em 　wide \u0085next\x1c\x00",
    "é ́ İSTANBUL ΟΔΟΣ ß ﬁ 漢字かな 😀👍🏽 ½ ٣ \U000323b0x",
    "a  <|endoftext|> b<|endoftext|><|startoftext|>< <|endoftext",
    "=" * 700 + " " * 300 + "ab" * 400 + "1234567890" * 40,
]

_COMMON_WORDS = "the of and to in a is that it for".split()
_SYLLABLES = "ba den fi gor hu lem mi nor pa ri sel tu ven wo".split()


def generate_text(rng: random.Random, num_words: int) -> str:
    def generate_word() -> str:
        use_common_word = rng.random() < 0.35
        return (
            rng.choice(_COMMON_WORDS)
            if use_common_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4)))
        )

    text = " ".join(
        generate_word() + rng.choices(["", ",", "."], [12, 1, 1])[0]
        for _ in range(num_words)
    )
    return ". ".join(sentence.capitalize() for sentence in text.split(". "))


def table(spark, rows, schema: str, num_partitions: int = 3) -> DataFrame:
    """Create a repartitioned DataFrame with extra columns to expose column name collisions in operators."""
    extra_columns = {name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    return (
        create_df(spark, list(rows), schema)
        .withColumns(extra_columns)
        .repartition(num_partitions)
    )


def write_table(folder: Path, name: str, rows, schema: str) -> str:
    pq.write_table(
        to_arrow_table(list(rows), StructType.fromDDL(schema)),
        folder / f"{name}.parquet",
    )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@cache
def _load_reference_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(create_training_encoder().path)


def reference_token_ids(texts) -> list[list[int]]:
    """Encode each full text with the ``tokenizers`` library and append ``END_ID``."""
    encodings = _load_reference_tokenizer().encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, END_ID] for encoding in encodings]


def reference_connected_components(nodes, edges) -> dict:
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}
