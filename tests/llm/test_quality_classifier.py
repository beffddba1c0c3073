"""Tests for the discriminant classifier against the textbook formula and held-out labels."""

import numpy as np
import pytest

from screentide.llm.quality_classifier import (
    FEATURE_NAMES,
    attach_labels,
    fit_discriminant,
    keep_good_documents,
    extract_text_features,
)
from screentide.llm.queries import quality_scores
from tests.comparing import make_df
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    generate_text,
    read_table_rows,
)

EXAMPLES_SCHEMA = "statistics array<double>, label int"
LABELS_SCHEMA = "doc_id long, quality int"


def test_scores_match_regularized_gaussian_posteriors(spark):
    rng = np.random.default_rng(0)
    dim = len(FEATURE_NAMES)
    class_samples = [
        rng.standard_normal((n, dim)) @ rng.random((dim, dim)) for n in (99, 299)
    ]
    rows = [
        (point.tolist(), label)
        for label, samples in enumerate(class_samples)
        for point in samples
    ]
    model = fit_discriminant(
        make_df(spark, rows, EXAMPLES_SCHEMA), pooling=0.3, shrinkage=0.2
    )

    points = np.concatenate(class_samples)
    covariances = [np.cov(samples.T, bias=True) for samples in class_samples]
    pooled_cov = 0.25 * covariances[0] + 0.75 * covariances[1]
    densities = []
    for prior, samples, covariance in zip((0.25, 0.75), class_samples, covariances):
        shrunk_cov = 0.8 * (0.7 * covariance + 0.3 * pooled_cov) + 0.2 * np.diag(
            points.var(axis=0)
        )
        deviations = points - samples.mean(axis=0)
        mahalanobis_sq = np.einsum(
            "ij,jk,ik->i", deviations, np.linalg.inv(shrunk_cov), deviations
        )
        densities.append(
            prior * np.exp(-mahalanobis_sq / 2) / np.sqrt(np.linalg.det(shrunk_cov))
        )
    assert model.probabilities(points) == pytest.approx(
        densities[1] / sum(densities), abs=1e-4
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    scores = {row.doc_id: row for row in quality_scores(spark, medium_dir).collect()}
    labels = read_table_rows(medium_dir, "labels", "doc_id", "quality")
    for label in (0, 1):
        held_out_rows = [
            scores[i]
            for i, quality in labels
            if quality == label and scores[i].held_out
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.9

    flipped_labels = [
        (i, 1 - quality if scores[i].held_out else quality) for i, quality in labels
    ]
    make_df(spark, flipped_labels, LABELS_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    for row in quality_scores(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(scores[row.doc_id].score, abs=1e-9)


@pytest.mark.parametrize(
    ("labels", "constant"),
    [
        ([], 1 / 2),
        ([(4, 1), (5, 1), (None, 0), (6, None)], 3 / 4),
        ([(2, 0), (9, 1)], None),
    ],
)
def test_scores_edge_case_documents_with_few_or_no_labels(spark, labels, constant):
    features_df = documents(spark, EDGE_CASE_DOCUMENTS).withColumn(
        "statistics", extract_text_features()
    )
    model = fit_discriminant(
        attach_labels(features_df, make_df(spark, labels, LABELS_SCHEMA))
    )
    scores = [score for (score,) in features_df.select(model.score_text()).collect()]
    assert len(scores) == len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= score <= 1 for score in scores)
    assert constant is None or scores == pytest.approx([constant] * len(scores))


def test_drops_low_quality_documents_and_preserves_other_rows(spark):
    good_rows = [(seed, generate_text(50 + 3 * seed, seed)) for seed in range(60)]
    # Synthetic test data: deliberately corrupted text.
    bad_rows = [
        (100 + i, text.replace(" ", "### ").upper()) for i, text in good_rows[:30]
    ]
    unlabelled_rows = [(None, generate_text(90, 200)), good_rows[1]]
    labels = [
        (doc_id, int(doc_id < 100)) for doc_id, _ in (good_rows + bad_rows)[::2]
    ] * 2
    result_df = keep_good_documents(
        documents(spark, good_rows + bad_rows + unlabelled_rows),
        make_df(spark, labels, LABELS_SCHEMA),
    )
    assert to_multiset(result_df) == to_multiset(
        documents(spark, good_rows + unlabelled_rows)
    )


def test_empty_input_returns_no_rows(spark):
    assert keep_good_documents(
        documents(spark, []), make_df(spark, [], LABELS_SCHEMA)
    ).isEmpty()
