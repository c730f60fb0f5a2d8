"""Tests for toxicity scoring. The abusive texts and the jargon word "zorg" are synthetic test data."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.toxicity.classifier import train_toxicity
from tallyhouse.llm.toxicity.label_model import fit_label_model
from tallyhouse.llm.toxicity.voters import LabellingFunctions
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    table,
    write_table,
)
from tests.support import count_rows_by_value, collect_rows


def generate_text_with_words(rng, words) -> str:
    return " ".join(f"{generate_text(rng, 20)} {word}" for word in words)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        (None, {}),
        ("An idiom in Scunthorpe.", {}),
        ("«IDIOT»!", {"insults": 1, "any_abuse": 1}),
        (
            "Shut up or I will hurt you, f*ck",
            {"dismissal": 1, "threat": 1, "masked_profanity": 1},
        ),
        (
            "zorgle zorgs azorg",
            {"jargon": 2, "several_words": 1, "close_together": 1, "dense": 1},
        ),
        ("zorg" + " word" * 300 + " zorg", {"jargon": 2}),
    ],
)
def test_labelling_functions_count_matches(text, expected):
    labelling_functions = LabellingFunctions(stems={"jargon": ["zorg"]})
    counts = labelling_functions.evidence(pa.array(["moron", text, "scum"]))[1]
    assert {
        name: count for name, count in zip(labelling_functions.names, counts) if count
    } == expected


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(200_000) < 0.2
    vote_rates = np.array(
        [[0.02, 0.05, 0.01, 0.03, 0.3, 0.1], [0.7, 0.6, 0.5, 0.8, 0.3, 0.5]]
    )
    votes = rng.random((len(is_toxic), 6)) < vote_rates[is_toxic.astype(int)]
    votes = np.column_stack([votes, votes[:, 5] ^ (rng.random(len(is_toxic)) < 0.02)])
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, np.full(len(vote_patterns), np.nan), counts)

    assert model.balance[1] == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [is_toxic[voted].mean() for voted in votes.T], abs=0.02
    )
    assert model.correlations[5, 6] > 0.8 > 0.05 > abs(model.correlations[0, 1])
    # The correlated vote adds no evidence; two independent votes of this accuracy would make the text likely toxic.
    correlated_mask = (votes == [0, 1, 0, 0, 0, 1, 1]).all(axis=1)
    assert model.posterior(votes[correlated_mask][:1])[0] == pytest.approx(
        is_toxic[correlated_mask].mean(), abs=0.05
    )


def test_learns_unknown_jargon_without_overfitting_to_duplicate_text(spark, chance):
    rare_words = "quux quuux quuuux"
    jargon = [f"zorg{suffix}" for suffix in "abcdefgh"]
    texts = [
        generate_text_with_words(
            chance, chance.choices(jargon if n % 5 == 0 else [""], k=3)
        )
        for n in range(500)
    ]
    duplicate_text = generate_text_with_words(chance, ["zorga", "zorgb", rare_words])
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (n, 1) for n in range(500, 560)
    ]
    rows = [*enumerate(texts), *((n, duplicate_text) for n in range(500, 560))]
    rows += [
        (600, generate_text_with_words(chance, ["zorgnew", "zorgnever"])),
        (601, generate_text_with_words(chance, [rare_words])),
    ]
    _, scores_df = train_toxicity(
        table(spark, rows, DOCUMENTS_SCHEMA), table(spark, labels, LABELS_SCHEMA)
    )
    flagged_ids = {doc_id for doc_id, score in collect_rows(scores_df) if score >= 0.7}
    assert flagged_ids == {*range(0, 500, 5), *range(500, 560), 600}


@pytest.mark.usefixtures("as_at_scale")
def test_scores_edge_case_rows_without_labels(spark, chance):
    insults = ["idiot", "stupid", "scum", "loser", "worthless"]
    rows = [
        (
            n,
            generate_text_with_words(
                chance, chance.sample(insults, 3) if n < 30 else ["", ""]
            ),
        )
        for n in range(200)
    ]
    rows += [*enumerate(EDGE_CASE_TEXTS, 200), (None, rows[0][1]), rows[1], (2, "fine")]
    rows.append(
        (
            300,
            generate_text(chance, 200_000)
            + " you stupid idiot, worthless scum, pathetic loser",
        )
    )
    documents_df = table(spark, rows, DOCUMENTS_SCHEMA)
    model, scores_df = train_toxicity(
        documents_df, table(spark, [(1, None), (None, 1)], LABELS_SCHEMA)
    )
    assert count_rows_by_value(scores_df) == count_rows_by_value(
        documents_df.select("doc_id", model.score("text"))
    )
    assert count_rows_by_value(
        scores_df.where("score >= 0.7").select("doc_id")
    ) == count_rows_by_value((n,) for n in [*range(30), None, 1, 300])
    assert scores_df.where("score BETWEEN 0 AND 1").count() == len(rows)


def test_empty_input_returns_no_scores(spark):
    assert not collect_rows(
        train_toxicity(
            table(spark, [], DOCUMENTS_SCHEMA), table(spark, [], LABELS_SCHEMA)
        )[1]
    )


def test_held_out_accuracy(spark, data_root):
    snapshot_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_rows(snapshot_dir, "labels")
    }
    rows = collect_rows(queries.toxicity_scores(spark, snapshot_dir))
    confusion_matrix = count_rows_by_value(
        (true_labels[doc_id], prediction)
        for doc_id, held_out, _, prediction in rows
        if held_out and doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_snapshot, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 3 == 1

    flipped_labels = [
        (row["doc_id"], row["toxic"] ^ is_held_out(row["doc_id"]))
        for row in read_rows(small_snapshot, "labels")
    ]
    documents = [
        (row["doc_id"], row["text"]) for row in read_rows(small_snapshot, "documents")
    ]
    write_table(tmp_path, "documents", documents, DOCUMENTS_SCHEMA)
    flipped_snapshot = write_table(
        tmp_path, "labels", flipped_labels, "doc_id long, toxic int"
    )
    baseline_scores, flipped_scores = (
        sorted(collect_rows(queries.toxicity_scores(spark, snapshot_dir)))
        for snapshot_dir in (small_snapshot, flipped_snapshot)
    )
    assert np.allclose(baseline_scores, flipped_scores)
    assert all(
        held_out == is_held_out(doc_id) and prediction == (score >= 0.7)
        for doc_id, held_out, score, prediction in baseline_scores
    )
