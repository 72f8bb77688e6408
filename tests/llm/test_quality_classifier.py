"""Tests for the line-level conditional random field (CRF) and its quality scores."""

import zlib
from itertools import product

import numpy as np
import pytest

from flowlens.llm import jobs, quality_classifier
from flowlens.llm.line_crf import (
    LineModel,
    document_quality,
    fit_line_model,
    forward_backward,
    loss_gradient,
)
from flowlens.llm.line_features import FEATURES, Lines
from tests.llm.samples import DOCUMENT_SCHEMA, prose, read_pairs, write_corpus
from tests.support import assert_rows_equal


def junk(words: int, seed: int) -> str:
    """Generate low-quality text by inserting symbols into synthetic prose."""
    return prose(words, seed).replace(" ", "### ")


def make_lines(*texts: str) -> Lines:
    return Lines.of(text.encode() for text in texts)


def held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_forward_backward_matches_exhaustive_enumeration():
    lines = make_lines("\n" * 8, "", "\n", "\n" * 4)
    unary_scores = np.random.default_rng(0).normal(0, 2, lines.counts.sum())
    coupling = 0.9
    marginals, expected_agreements = [], 0.0
    for doc_scores in np.split(unary_scores, np.cumsum(lines.counts)[:-1]):
        label_sequences = np.array(list(product([0, 1], repeat=len(doc_scores))))
        agreements = (label_sequences[:, 1:] == label_sequences[:, :-1]).sum(axis=1)
        weights = np.exp(label_sequences @ doc_scores + coupling * agreements)
        marginals.extend(weights @ label_sequences / weights.sum())
        expected_agreements += weights @ agreements / weights.sum()
    actual = forward_backward(unary_scores, coupling, lines.before, lines.after)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        expected_agreements
    )


def test_forward_backward_is_numerically_stable_on_long_chain_with_extreme_scores():
    positions = np.arange(200_000)
    marginals, agreements = forward_backward(
        np.where(positions % 1_000 < 500, 1e6, -1e6), 5.0, positions, positions[::-1]
    )
    assert marginals.mean() == pytest.approx(0.5) and agreements == pytest.approx(
        199_600
    )


def test_loss_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    lines = make_lines("a\nlonger line\nb", "", "x\nyy")
    labels = np.array([1, 0, 0.5])
    design_matrix = rng.normal(size=(6, 3))
    parameters = rng.normal(size=4)

    def compute_loss(weights: np.ndarray) -> float:
        marginals, _ = forward_backward(
            design_matrix @ weights[:-1], weights[-1], lines.before, lines.after
        )
        predicted = 0.005 + 0.99 * document_quality(lines, marginals)
        return -np.sum(
            labels * np.log(predicted) + (1 - labels) * np.log(1 - predicted)
        )

    numerical_gradient = [
        (compute_loss(parameters + step) - compute_loss(parameters - step)) / 2e-5
        for step in np.eye(4) * 1e-5
    ]
    assert loss_gradient(parameters, design_matrix, lines, labels) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_adjacent_line_features_do_not_cross_document_boundaries():
    features = make_lines("abc\n###", "abc").features()
    columns = [
        FEATURES.index(name)
        for name in ("previous_symbols", "symbols", "next_symbols", "first_line")
    ]
    assert features[:, columns].tolist() == [
        [0, 0, 0.75, 1],
        [0, 0.75, 0.75, 0],
        [0, 0, 0, 1],
    ]


def test_line_scores_are_learned_from_document_labels_and_weighted_by_length():
    texts = [
        "\n".join(make_text(10 + 9 * i, seed + i) for i in range(seed % 5 + 1))
        for seed in range(40)
        for make_text in (prose, junk)
    ]
    prefixed_texts = [
        f"{(junk, prose)[i % 2](8, i)}\n{text}" for i, text in enumerate(texts)
    ]
    model = fit_line_model(make_lines(*texts, *prefixed_texts), np.array([1, 0] * 80))
    mixed_lines = make_lines(
        "\n".join(
            [
                prose(90, 1),
                prose(90, 2),
                prose(90, 3),
                junk(20, 4),
                junk(20, 5),
                junk(20, 6),
            ]
        )
    )
    line_scores = model.line_quality(mixed_lines)
    assert line_scores[:2].min() > 0.9 and line_scores[-2:].max() < 0.1
    assert document_quality(mixed_lines, line_scores) == pytest.approx(
        [np.average(line_scores, weights=mixed_lines.lengths)]
    )
    assert document_quality(mixed_lines, line_scores) > line_scores.mean()


def test_every_row_gets_a_score(corpus):
    rows = jobs.quality_scores(*corpus).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, held_out(doc_id)) for doc_id, _ in read_pairs(corpus[1])],
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_held_out_recall_is_at_least_90_percent_per_class(spark, medium_dir):
    labels = dict(read_pairs(medium_dir, "labels"))
    held_out_rows = [
        row
        for row in jobs.quality_scores(spark, medium_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in held_out_rows
                    if labels[row.doc_id] == label
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    documents = [
        (doc_id, (junk, prose)[doc_id % 2](30, doc_id)) for doc_id in range(60)
    ]
    results = [
        jobs.quality_scores(
            spark, write_corpus(tmp_path / name, documents, labels=labels)
        ).collect()
        for name, labels in (
            ("true", [(doc_id, doc_id % 2) for doc_id in range(60)]),
            (
                "flipped",
                [(doc_id, (doc_id + held_out(doc_id)) % 2) for doc_id in range(60)],
            ),
        )
    ]
    assert_rows_equal(*results)


def test_training_respects_sample_limits_and_defaults_to_neutral_score_without_labels(
    frame, monkeypatch
):
    documents_df = frame(
        [(0, "\n" * 500), *((doc_id, "a\nb") for doc_id in range(1, 40))] * 2,
        DOCUMENT_SCHEMA,
    )
    labels_df = frame([(doc_id, 1) for doc_id in range(40)], "doc_id long, quality int")
    monkeypatch.setattr(
        quality_classifier,
        "fit_line_model",
        lambda lines, labels: lines.counts.tolist(),
    )
    assert (
        len(
            quality_classifier.train_quality_model(
                documents_df, labels_df, max_documents=7
            )
        )
        == 7
    )
    assert (
        quality_classifier.train_quality_model(documents_df, labels_df, max_lines=21)
        == [2] * 10
    )
    assert (
        quality_classifier.train_quality_model(documents_df, labels_df.limit(0))
        == LineModel()
    )
    assert_rows_equal(
        quality_classifier.score_quality(
            frame([(1, None)], DOCUMENT_SCHEMA), LineModel()
        ),
        [(1, 0.5, [0.5])],
    )
