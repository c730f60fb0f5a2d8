"""Pipeline from raw documents to training sequences: toxicity and quality filters, dedup, packing.

Each stage takes a session, the previous stage's output and the corpus directory that holds the
training labels. The first three stages filter rows and preserve all columns. Every stage accepts
empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.corpus import (
    QUALITY_TARGET,
    TOXICITY_TARGET,
    read_corpus,
    create_training_encoder,
)
from tallyhouse.llm.minhash.dedup import drop_near_duplicates
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality.discriminant import train_quality
from tallyhouse.llm.toxicity.classifier import train_toxicity
from tallyhouse.sources.scratch import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text is scored as an empty string."""
    model, _ = train_toxicity(docs, TOXICITY_TARGET.training_labels(spark, sf_dir))
    return docs.where(model.score("text") < TOXICITY_TARGET.threshold)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null, empty and blank texts are always dropped."""
    model = train_quality(docs, QUALITY_TARGET.training_labels(spark, sf_dir))
    return docs.where(model.score("text") >= QUALITY_TARGET.threshold)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack their chunks, with ids, into sequences of up to 4,096 tokens."""
    return pack_documents(docs, create_training_encoder())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each output as Parquet in shared scratch space."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
