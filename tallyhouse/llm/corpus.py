"""Corpus settings shared by the queries and the pipeline.

A corpus is a directory with the Parquet tables ``documents``, ``labels``, ``pages`` and ``embeddings``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.common.tokens import DocumentEncoder, resolve_tokenizer_path
from tallyhouse.sources.snapshot import table_path

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"
END_ID = 2


def read_corpus(spark: SparkSession, corpus_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(corpus_dir, table))


def create_training_encoder(tokenizer_dir: str | None = None) -> DocumentEncoder:
    return DocumentEncoder(
        resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir), END_ID, by_word=True
    )


@dataclass(frozen=True)
class LabelTarget:
    """A classification target: its column in ``labels``, held-out fold and decision threshold."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % self.folds
        return fold.eqNullSafe(self.held_out_fold)

    def training_labels(self, spark: SparkSession, corpus_dir: str) -> DataFrame:
        labels_df = read_corpus(spark, corpus_dir, "labels").where(~self.held_out())
        return labels_df.select("doc_id", F.col(self.column).alias("label"))

    def report(self, scores_df: DataFrame) -> DataFrame:
        predicted = (F.col("score") >= self.threshold).cast("int").alias("predicted")
        return scores_df.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted
        )


TOXICITY_TARGET = LabelTarget("toxic", folds=3, held_out_fold=1, threshold=0.7)
QUALITY_TARGET = LabelTarget("quality", folds=5, held_out_fold=0, threshold=0.3)
