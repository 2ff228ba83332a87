"""Test solver optimality, and the classifier on synthetic low-quality and held-out documents."""

import tracemalloc
from itertools import product
from math import log
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import classifier, queries
from kerbside.llm.classifier import (
    QualityModel,
    dual_coordinate_descent,
    score_quality,
    train_quality_model,
    with_labels,
)
from kerbside.llm.tables import load
from tests.llm.support import (
    generate_words,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows

LABELLED_SCHEMA = "text string, label int"


def generate_low_quality_text(rng: Random, variant: int) -> str:
    """Generate synthetic spam, all-caps or repetitive text."""
    words = generate_words(rng, 40)
    variants = (
        words + "buy cheap pills now".split(),
        [f"{w.upper()}!" for w in words],
        words[:4] * 9,
    )
    return " ".join(sorted(variants[variant % 3]))


def generate_examples(seed: int, count: int) -> list[tuple[str, int]]:
    rng = Random(seed)
    return [
        (
            (generate_low_quality_text(rng, n), 0)
            if n % 4 == 0
            else (generate_text(rng, 40), 1)
        )
        for n in range(count)
    ]


def test_solver_minimises_regularised_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(80, 3))
    signs = np.sign(points @ [1, -2, 0] + 0.5 + rng.normal(size=80))

    def objective(params):
        return (
            params @ params / 2
            + np.maximum(1 - signs * (points @ params[:3] + params[3]), 0).sum()
        )

    sparse_vectors = [(np.arange(3), point) for point in points]
    solution = np.append(
        *dual_coordinate_descent(sparse_vectors, signs, 3, 1.0, 1e-7, max_passes=5000)
    )

    perturbed = solution + rng.normal(scale=0.01, size=(2000, 4))
    assert objective(solution) <= min(map(objective, perturbed))


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    texts, labels = zip(*generate_examples(1, 200))
    edge_cases = (None, "x"), (900, None), (901, "y")
    documents_df = with_conflicting_columns(
        table(spark, [*enumerate(texts), *edge_cases])
    )
    quality_labels = [
        *enumerate(labels),
        (0, 0),
        (None, 1),
        (900, 1),
        (901, None),
        (999, 0),
    ]
    quality_labels = with_conflicting_columns(
        table(spark, quality_labels, "doc_id long, quality int")
    )
    model = train_quality_model(with_labels(documents_df, quality_labels))
    test_examples = [*generate_examples(2, 60), (generate_text(Random(3), 200_000), 1)]
    rows = [
        *enumerate(text for text, _ in test_examples),
        (None, None),
        (None, ""),
        (None, ""),
    ]

    scored_df = score_quality(with_conflicting_columns(table(spark, rows)), model)

    actual = collect_rows(scored_df, "doc_id", "score", "predicted")
    assert actual[0] == actual[1] == actual[2] and 0 <= actual[0][1] <= 1
    assert [predicted for *_, predicted in actual[3:]] == [
        label for _, label in test_examples
    ]
    assert all(predicted == (score >= 0.7) for _, score, predicted in actual)


@pytest.mark.parametrize("bias", [-0.3, np.inf])
def test_model_save_load_round_trip(spark, tmp_path, bias):
    weights = np.zeros(classifier.FEATURES, np.float32)
    weights[[0, 77, -1]] = 0.1, -2, 3
    QualityModel(weights, bias).save(spark, str(tmp_path / "model"))
    loaded = QualityModel.load(spark, str(tmp_path / "model"))
    assert np.array_equal(loaded.weights, weights) and loaded.bias == bias


def test_sample_is_bounded_and_independent_of_order_and_partitioning(spark):
    rows = [(f"text {n:05}", n % 2) for n in range(500)] * 2
    row_limited, _ = classifier._sample_examples(
        table(spark, rows, LABELLED_SCHEMA), 30, 10_000
    )
    byte_limited, _ = classifier._sample_examples(
        table(spark, rows[::-1], LABELLED_SCHEMA).repartition(5), 400, 300
    )
    assert len(row_limited) == len(byte_limited) == 30
    assert all(map(np.array_equal, row_limited, byte_limited))


@pytest.mark.parametrize("labels, score", [([], 1), ([1, 1], 1), ([0], 0)])
def test_score_is_constant_when_a_class_is_missing(spark, labels, score):
    model = train_quality_model(
        table(spark, [("text", label) for label in labels], LABELLED_SCHEMA)
    )
    assert collect_rows(score_quality(table(spark, [(1, "any")]), model), "score") == [
        (score,)
    ]
    assert score_quality(table(spark, []), model).isEmpty()


def test_classifies_held_out_documents(spark, samples):
    scored_rows = queries.quality_scores(spark, samples / "sf0.01").collect()
    true_labels = {
        row.doc_id: row.quality
        for row in load(spark, samples / "sf0.01", "labels").collect()
    }

    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95


def test_solver_matches_brute_force_support_vector_search():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(7, 2))
    signs = np.array([1, 1, 1, 1, -1, -1, -1])
    signed_points = signs[:, None] * np.column_stack([points, np.ones(7)])
    candidates = []
    for margin_states in map(np.array, product(["beyond", "on", "inside"], repeat=7)):
        on_margin = signed_points[margin_states == "on"]
        violator_sum = signed_points[margin_states == "inside"].sum(axis=0)
        candidates.append(
            violator_sum + np.linalg.pinv(on_margin) @ (1 - on_margin @ violator_sum)
        )
    expected = min(
        candidates,
        key=lambda params: params @ params / 2
        + np.maximum(1 - signed_points @ params, 0).sum(),
    )

    sparse_vectors = [(np.arange(2), point) for point in points]
    actual = dual_coordinate_descent(
        sparse_vectors, signs, 2, 1.0, 1e-10, max_passes=5000
    )

    assert np.append(*actual) == pytest.approx(expected, abs=1e-6)


def test_solver_logs_when_max_passes_is_reached(caplog):
    identical_vectors = [(np.arange(1), np.ones(1))] * 2
    dual_coordinate_descent(
        identical_vectors, np.array([1, -1]), 1, 100.0, max_passes=2
    )
    assert "stopped after 2 passes" in caplog.text


def test_log_count_ratios_match_per_class_document_counts(spark):
    rows = generate_examples(4, 40) * 2
    features = classifier.extract_feature_sets(pa.array([text for text, _ in rows]))
    features_by_class = [
        [set(indices) for indices, row in zip(features, rows) if row[1] == label]
        for label in (0, 1)
    ]
    class_totals = [
        1 + sum(map(len, feature_sets)) for feature_sets in features_by_class
    ]

    def get_smoothed_frequency(feature, label):
        return sum(
            feature in feature_set for feature_set in features_by_class[label]
        ) / class_totals[label] + 1 / min(class_totals)

    expected = np.zeros(classifier.FEATURES)
    for feature in set().union(*features_by_class[0], *features_by_class[1]):
        expected[feature] = log(
            get_smoothed_frequency(feature, 1) / get_smoothed_frequency(feature, 0)
        )

    counts = classifier._class_counts(table(spark, rows, LABELLED_SCHEMA))
    assert np.allclose(classifier.log_count_ratios(counts), expected)


@pytest.mark.parametrize("good", [1, 40])
def test_separates_classes_with_single_negative_example(spark, good):
    rng = Random(good)
    rows = [
        (generate_low_quality_text(rng, 0), 0),
        *((generate_text(rng, 40), 1) for _ in range(good)),
    ]
    labelled_df = table(spark, rows, LABELLED_SCHEMA)
    scored_df = score_quality(labelled_df, train_quality_model(labelled_df))
    assert collect_rows(scored_df, "label", "predicted") == [(0, 0)] + [(1, 1)] * good


def test_score_threshold_is_inclusive(spark):
    zero_model = QualityModel(np.zeros(classifier.FEATURES, np.float32), 0.0)
    scored_df = score_quality(table(spark, [(1, "any")]), zero_model, threshold=0.5)
    assert collect_rows(scored_df, "score", "predicted") == [(0.5, 1)]


def test_training_peak_memory_is_bounded_by_sample_plus_dense_vectors(spark):
    rng = Random(5)
    rows = [
        (generate_text(rng, 1500, ("south", "north")[n % 2]), n % 2)
        for n in range(1000)
    ]
    labelled_df = table(spark, rows, LABELLED_SCHEMA)
    sample_bytes = sum(
        indices.nbytes
        for indices in classifier._sample_examples(labelled_df, len(rows), 1 << 30)[0]
    )
    vector_bytes = 8 * classifier.FEATURES

    tracemalloc.start()
    try:
        train_quality_model(labelled_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert sample_bytes < peak_bytes < sample_bytes + 3 * vector_bytes


def test_fit_matches_solver_on_precomputed_features(spark):
    labelled_df = table(spark, [*generate_examples(6, 40), ("", 1)], LABELLED_SCHEMA)
    counts = classifier._class_counts(labelled_df)
    features, labels = classifier._sample_examples(labelled_df, 100, 1 << 20)
    ratios = classifier.log_count_ratios(counts.astype(float))
    sparse_vectors = [
        (indices, ratios[indices] * classifier._normalised_indicators(indices))
        for indices in features
    ]
    weights, bias = dual_coordinate_descent(
        sparse_vectors, 2 * labels - 1, classifier.FEATURES, 1.0
    )

    model = classifier._fit(counts, features, labels, 1.0)

    assert np.array_equal(model.weights, weights * ratios) and model.bias == bias


@pytest.mark.parametrize("copies", [255, 256, 65_536])
def test_class_counts_include_all_duplicates_in_large_groups(spark, copies):
    labelled_df = table(spark, [("word", 0), *[("word", 1)] * copies], LABELLED_SCHEMA)
    assert classifier._class_counts(labelled_df).max(axis=1).tolist() == [1, copies]
