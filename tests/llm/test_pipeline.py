"""Tests for the corpus pipeline. The toxic and corrupted documents are synthetic test data."""

from __future__ import annotations

import corpus_pipeline
from tallyhouse.sources.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    generate_text,
    table,
    reference_token_ids,
    write_table,
)
from tests.support import count_rows_by_value, collect_rows

QUALITY_TOXICITY_LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def test_stages_remove_toxic_low_quality_and_duplicate_documents(
    spark, chance, tmp_path
):
    clean = {n: generate_text(chance, chance.randint(60, 300)) for n in range(200)} | {
        200: generate_text(chance, 15_000)
    }
    toxic = {
        n: f"{generate_text(chance, 40)} stupid idiot {generate_text(chance, 20)} scum"
        for n in range(300, 340)
    }
    low_quality = {
        n: generate_text(chance, 100).upper().replace(" ", "!! ")
        for n in range(400, 440)
    } | {440: None, 441: ""}
    duplicates = {500: clean[1], 501: f"{clean[2]} The end."}
    labels = [
        (n, int(n not in low_quality), int(n in toxic))
        for n in [*clean, *toxic, *low_quality][::2]
    ]
    snapshot_dir = write_table(
        tmp_path, "labels", [*labels, (3, None, None)], QUALITY_TOXICITY_LABELS_SCHEMA
    )
    documents_df = table(
        spark,
        [*(clean | toxic | low_quality | duplicates).items(), (5, clean[5])],
        DOCUMENTS_SCHEMA,
    )

    expected_ids_per_stage = [
        [*clean, 5, *low_quality, *duplicates],
        [*clean, 5, *duplicates],
        [*clean],
    ]
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_ids in zip(
        filter_stages, expected_ids_per_stage, strict=True
    ):
        input_columns = documents_df.columns
        documents_df = materialize(stage(spark, documents_df, snapshot_dir))
        assert documents_df.columns == input_columns
        assert count_rows_by_value(
            documents_df.select("doc_id")
        ) == count_rows_by_value((doc_id,) for doc_id in expected_ids)
    token_counts = dict(
        collect_rows(
            pack(spark, documents_df, snapshot_dir).groupBy("doc_id").sum("length")
        )
    )
    assert token_counts == dict(
        zip(clean, map(len, reference_token_ids(clean.values())))
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    write_table(tmp_path, "labels", [], QUALITY_TOXICITY_LABELS_SCHEMA)
    assert not collect_rows(
        corpus_pipeline.run(
            spark, write_table(tmp_path, "documents", [], DOCUMENTS_SCHEMA)
        )
    )


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    documents_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(X'61FF20C3') AS text"
    )
    _, pack = corpus_pipeline.STAGES[-1]
    assert pack(spark, documents_df, "").first().doc_tokens == len(
        reference_token_ids(["a\ufffd \ufffd"])[0]
    )
