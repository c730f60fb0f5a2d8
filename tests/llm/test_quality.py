"""Tests for quality scoring. The low-quality samples are deliberately corrupted prose."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality.discriminant import (
    QualityModel,
    Shrinkage,
    fit_gaussians,
    train_quality,
)
from tallyhouse.llm.quality.statistics import STATISTIC_NAMES, measure
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    generate_text,
    read_rows,
    table,
)
from tests.support import count_rows_by_value, collect_rows

CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " ### "),
    lambda text: " ".join(word for word in text.split()[:8] for _ in range(12)),
]


def test_computes_statistics_for_short_text():
    counts, totals = np.split(
        measure(pa.array([None, "Öl öl öl öl 12, extraordinarily $", "x"]))[1], 2
    )
    assert dict(zip(STATISTIC_NAMES, counts)) == {
        "small_letters": 22,
        "capitals": 1,
        "digits": 2,
        "white_space": 6,
        "punctuation": 1,
        "symbols": 1,
        "short_words": 6,
        "long_words": 1,
        "commonest_word": 3,
        "doubled_words": 3,
        "repeated_phrases": 1,
    }
    assert totals.tolist() == [33] * 6 + [7] * 5


def test_log_density_from_cached_factors_matches_closed_form():
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1], [100, 300])
    points = np.vstack(
        [rng.standard_normal((n, 3)) @ rng.standard_normal((3, 3)) for n in (100, 300)]
    )
    class_covs = [np.cov(points[labels == label].T, bias=True) for label in (0, 1)]
    for label, gaussian in enumerate(
        fit_gaussians(points, labels, Shrinkage(pooled=0.4, spherical=0.1))
    ):
        blended_cov = 0.6 * class_covs[label] + 0.4 * (
            0.25 * class_covs[0] + 0.75 * class_covs[1]
        )
        covariance = 0.9 * blended_cov + 0.1 * np.trace(blended_cov) / 3 * np.eye(3)
        centered = points - points[labels == label].mean(axis=0)
        mahalanobis_sq = (centered @ np.linalg.inv(covariance) * centered).sum(axis=1)
        expected = (
            np.log([101 / 402, 301 / 402][label])
            - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )
        assert gaussian.log_density(points) == pytest.approx(expected, rel=1e-3)


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([1] * 8, 0.9), ([0] * 8, 0.1)]
)
def test_falls_back_to_prior_when_a_class_is_missing(chance, labels, score):
    statistics = measure(pa.array([generate_text(chance, 40) for _ in range(9)]))
    model = QualityModel.fit(statistics[: len(labels)], np.array(labels))
    assert model.score_statistics(statistics) == pytest.approx([score] * 9)


def test_scores_edge_case_rows_without_truncating_text(spark, chance):
    texts = [generate_text(chance, chance.randint(20, 300)) for _ in range(400)]
    rows = [
        (n, CORRUPTIONS[n % 3](text) if n % 4 == 0 else text)
        for n, text in enumerate(texts)
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(300)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (500, 1),
    ]
    rows += [
        (400, texts[1] + " ### spam" * 100_000),
        (401, "Short one."),
        (None, texts[1]),
        rows[1],
    ]
    documents_df = table(
        spark, [*rows, *enumerate(EDGE_CASE_TEXTS, 500)], DOCUMENTS_SCHEMA
    )
    model = train_quality(
        documents_df, table(spark, labels, LABELS_SCHEMA), max_examples=250
    )
    scores = dict(collect_rows(documents_df.select("doc_id", model.score("text"))))
    assert [n for n in range(402) if scores[n] < 0.3] == list(range(0, 402, 4))
    assert scores[None] == scores[1] and scores[500] == scores[501] == scores[502] == 0
    assert all(0 <= score <= 1 for score in scores.values())


def test_empty_input_returns_no_scores(spark):
    documents_df = table(spark, [], DOCUMENTS_SCHEMA)
    assert not collect_rows(
        documents_df.select(
            train_quality(documents_df, table(spark, [], LABELS_SCHEMA)).score("text")
        )
    )


def test_held_out_accuracy(spark, data_root):
    snapshot_dir = str(data_root / "sf0.1")
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_rows(snapshot_dir, "labels")
    }
    rows = collect_rows(queries.quality_scores(spark, snapshot_dir))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _, _ in rows
    )
    confusion_matrix = count_rows_by_value(
        (true_labels[doc_id], prediction)
        for doc_id, held_out, _, prediction in rows
        if held_out and doc_id in true_labels
    )
    assert (
        confusion_matrix[1, 1] > 99 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 19 * confusion_matrix[0, 1]
    )
