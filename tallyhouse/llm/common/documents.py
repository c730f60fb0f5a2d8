"""Helpers for the text operators' inputs: documents (``doc_id``, ``text``) and labels (``label``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName
from tallyhouse.llm.common.joins import bounded_sample


def sanitize_text(text: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode the text."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and the sanitized ``text`` to avoid column name collisions."""
    return documents_df.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )


def clean_labels(labels_df: DataFrame) -> DataFrame:
    """Return one binary ``label`` per ``doc_id``, dropping invalid values and conflicting labels."""
    label = F.col("label").cast("int")
    valid_df = labels_df.where(F.isnotnull("doc_id") & label.isin(0, 1))
    min_max_df = valid_df.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    return min_max_df.where(F.col("label") == F.col("highest")).select(
        "doc_id", "label"
    )


def sample_labelled_documents(
    documents_df: DataFrame, labels_df: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labels and broadcast join them to their texts, so no text is shuffled."""
    return select_texts(documents_df).join(
        F.broadcast(bounded_sample(labels_df, "doc_id", max_rows)), "doc_id"
    )
