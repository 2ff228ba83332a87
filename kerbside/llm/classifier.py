"""A quality classifier: a linear SVM on naive Bayes features (Wang and Manning, 2012).

Each text is represented by its set of word unigrams, bigrams and word-shape n-grams. Each
indicator is scaled by the log-count ratio of the two classes, a hinge-loss model is fitted by dual
coordinate descent (Hsieh et al., 2008), and Platt scaling converts its margins to probabilities.
"""

import ctypes
import logging
import platform
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from math import inf, tanh

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.batches import annotate, split_text_batches
from kerbside.llm.columns import sanitise_text
from kerbside.llm.words import TokenisedTexts, string_hashes
from kerbside.operators.skew import Lookup
from kerbside.scratch import staging

log = logging.getLogger(__name__)

# N-grams are hashed into a fixed number of features, so a model takes 4 MB on any corpus.
WORD_FEATURES, SHAPE_FEATURES = 1 << 20, 1 << 16
FEATURES = WORD_FEATURES + SHAPE_FEATURES
WORD_WIDTHS, SHAPE_WIDTHS = (1, 2), (1, 2, 4)

# A word shape keeps punctuation and collapses each run of these character classes to one symbol.
_SHAPE_SYMBOLS = {r"[\p{Ll}\p{Lo}\p{M}]+": "a", r"\p{Lu}+": "A", r"\p{N}+": "0"}

_CALIBRATION_FOLDS = 3


@dataclass
class QualityModel:
    """A linear model: per-feature weights, premultiplied by their log-count ratios, and a bias."""

    weights: np.ndarray
    bias: float

    def margin(self, features: np.ndarray) -> float:
        """Return a text's signed margin (positive is good). Once calibrated, it is the log-odds."""
        return (
            float(self.weights[features] @ _normalised_indicators(features)) + self.bias
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table of ``feature`` and ``weight``, with the bias as feature -1."""
        ids = np.flatnonzero(self.weights)
        data = {
            "feature": np.append(ids, -1),
            "weight": np.append(self.weights[ids], self.bias),
        }
        spark.createDataFrame(pa.table(data)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow()
        weights = np.zeros(FEATURES + 1)
        weights[table["feature"].to_numpy()] = table["weight"].to_numpy()
        return cls(weights[:-1].astype(np.float32), float(weights[-1]))


def with_labels(
    documents: DataFrame, labels: DataFrame, column: str = "quality"
) -> DataFrame:
    """Join the non-null labels in ``column`` on ``doc_id``, returning ``text`` and ``label``."""
    valid_labels = (
        labels.select("doc_id", F.col(column).alias("label")).dropna().distinct()
    )
    return (
        Lookup(valid_labels, ["doc_id"])
        .join(documents.select("doc_id", "text"))
        .drop("doc_id")
    )


def train_quality_model(
    labelled: DataFrame,
    cost: float = 1.0,
    max_examples: int = 20_000,
    max_bytes: int = 16 << 20,
) -> QualityModel:
    """Train a model on the ``text`` of rows whose ``label`` is 1 (good) or 0 (bad).

    The log-count ratios use all such rows. The SVM, with hinge-loss penalty ``cost``, is fitted on
    a deterministic random sample of their distinct, untruncated texts. Sampling stops at
    ``max_examples`` texts or after the text that reaches ``max_bytes``.

    Unless the sample has both classes, the score is constant: 0 if it has only bad texts, and 1
    otherwise, so that nothing is rejected without evidence. If the sample is too small for
    calibration, because a class has fewer than three texts or held-out margins do not increase with
    the label, the training margins are rescaled so that the mean bad margin scores 0.12 and the
    mean good margin 0.88.
    """
    label = F.col("label").cast("int")
    examples = labelled.filter(label.isin(0, 1)).select(
        sanitise_text().alias("text"), label
    )
    with staging(examples) as examples:
        model = _train(
            _class_counts(examples),
            *_sample_examples(examples, max_examples, max_bytes),
            cost,
        )
    _release_freed_memory()
    return model


def _release_freed_memory() -> None:
    """Return freed heap memory to the OS, since glibc would retain it through subsequent jobs."""
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _train(
    counts: np.ndarray, features: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    """Fit and calibrate a model on a sample, using the feature ``counts`` of all examples."""
    if len(set(labels)) < 2:
        return QualityModel(
            np.zeros(FEATURES, np.float32), inf if labels.all() else -inf
        )

    slope, intercept = 0.0, 0.0
    if np.bincount(labels).min() >= _CALIBRATION_FOLDS:
        slope, intercept = _calibrate(
            _held_out_margins(counts, features, labels, cost), labels
        )
    model = _fit(counts, features, labels, cost)
    if slope <= 0:
        log.warning("the labelled texts do not suffice to calibrate the quality scores")
        margins = np.array([model.margin(feature_ids) for feature_ids in features])
        neg_mean, pos_mean = (margins[labels == label].mean() for label in (0, 1))
        slope = 4 / (pos_mean - neg_mean) if pos_mean > neg_mean else 1.0
        intercept = -slope * (pos_mean + neg_mean) / 2
    model.weights *= slope
    return QualityModel(
        model.weights.astype(np.float32), slope * model.bias + intercept
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability of being good, and ``predicted``, 1 if ``score >= threshold``.

    A score depends only on the row's full text, so duplicates score the same and nulls in other
    columns have no effect. A null or blank text has no features and is scored by the bias alone.
    Existing columns with these names are replaced, and empty input gives empty output.
    """

    def score_batch(texts: pa.Array) -> Iterator[tuple]:
        for features in extract_feature_sets(texts):
            probability = (1 + tanh(model.margin(features) / 2)) / 2
            yield probability, int(probability >= threshold)

    return annotate(documents, score_batch, "score double, predicted int")


def extract_feature_sets(texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct feature ids of each text."""
    tokens = TokenisedTexts(texts)
    shapes = tokens.vocabulary
    for pattern, symbol in _SHAPE_SYMBOLS.items():
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    shapes = shapes.dictionary_encode()
    # The shape also encodes whether a word repeats the previous word.
    is_repeat = (np.diff(tokens.codes, prepend=-1) == 0) & (tokens.positions > 0)
    hashes = (
        string_hashes(shapes.dictionary)[shapes.indices.to_numpy()][tokens.codes]
        + is_repeat
    )
    columns = [tokens.ngrams(width) & (WORD_FEATURES - 1) for width in WORD_WIDTHS]
    for width in SHAPE_WIDTHS:
        columns.append(
            tokens.ngrams(width, hashes) & (SHAPE_FEATURES - 1) | WORD_FEATURES
        )
    return tokens.sets(np.stack(columns, axis=1, dtype=np.int32))


def dual_coordinate_descent(
    examples: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    width: int,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 100,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias minimising half their squared norm plus ``cost`` * hinge loss.

    Each example is a sparse vector of feature ids and values, and its sign is 1 or -1. Each step
    solves the dual problem exactly for one example's Lagrange multiplier.
    """
    weights, bias = np.zeros(width), 0.0
    alphas = np.zeros(len(examples))
    hessian_diag = [values @ values + 1 for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(max_passes):
        max_grad = 0.0
        for i in rng.permutation(len(examples)):
            features, values = examples[i]
            gradient = signs[i] * (weights[features] @ values + bias) - 1
            new_alpha = min(max(alphas[i] - gradient / hessian_diag[i], 0), cost)
            if step := (new_alpha - alphas[i]) * signs[i]:
                weights[features] += step * values
                bias += step
                alphas[i], max_grad = new_alpha, max(max_grad, abs(gradient))
        if max_grad < tolerance:
            break
    else:
        log.warning(
            "the solver stopped after %d passes with a gradient of %.3g",
            max_passes,
            max_grad,
        )
    return weights, float(bias)


def _normalised_indicators(features: np.ndarray) -> np.ndarray:
    """Return a text's feature values, L2-normalised separately for word and shape features."""
    return np.repeat(*_indicator_runs(features))


def _indicator_runs(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalised values and run lengths of a text's word and shape features."""
    num_word_features = int(np.searchsorted(features, WORD_FEATURES))
    run_lengths = np.array([num_word_features, len(features) - num_word_features])
    return np.maximum(run_lengths, 1) ** -0.5, run_lengths


class _ScaledExamples(Sequence):
    """A lazy sequence of each text's feature ids and indicator values scaled by ``ratios``.

    Values are recomputed on each access, since storing them would take twice the sample's memory.
    """

    def __init__(self, features: Sequence[np.ndarray], ratios: np.ndarray):
        self._features, self._ratios = features, ratios
        self._values, self._sizes = np.zeros((len(self), 2)), np.zeros(
            (len(self), 2), int
        )
        for i, feature_ids in enumerate(features):
            self._values[i], self._sizes[i] = _indicator_runs(feature_ids)

    def __len__(self) -> int:
        return len(self._features)

    def __getitem__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        feature_ids = self._features[n].astype(np.intp)
        return feature_ids, self._ratios[feature_ids] * self._values[n].repeat(
            self._sizes[n]
        )


def log_count_ratios(counts: np.ndarray) -> np.ndarray:
    """Return each feature's good-to-bad log-count ratio from its per-class ``counts``."""
    # Smooth in proportion to class size so that a feature seen in neither class has log ratio 0.
    totals = counts.sum(axis=1, dtype=float) + 1
    neg_freq, pos_freq = (
        row / total + 1 / totals.min() for row, total in zip(counts, totals)
    )
    pos_freq /= neg_freq
    return np.log(pos_freq, out=pos_freq)


def _fit(
    counts: np.ndarray, features: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> QualityModel:
    ratios = log_count_ratios(counts)
    examples = _ScaledExamples(features, ratios)
    weights, bias = dual_coordinate_descent(examples, 2 * labels - 1, FEATURES, cost)
    weights *= ratios
    return QualityModel(weights, bias)


def _held_out_margins(
    counts: np.ndarray, features: Sequence[np.ndarray], labels: np.ndarray, cost: float
) -> np.ndarray:
    """Return each example's out-of-fold margin, since in-sample margins are overconfident."""
    folds = np.argsort(np.argsort(labels, kind="stable")) % _CALIBRATION_FOLDS
    margins = np.zeros(len(labels))
    for fold in range(_CALIBRATION_FOLDS):
        val_idx, train_idx = np.flatnonzero(folds == fold), np.flatnonzero(
            folds != fold
        )
        with _exclude_from_counts(
            counts, [features[i] for i in val_idx], labels[val_idx]
        ):
            fold_model = _fit(
                counts, [features[i] for i in train_idx], labels[train_idx], cost
            )
        margins[val_idx] = [fold_model.margin(features[i]) for i in val_idx]
        del fold_model
    return margins


@contextmanager
def _exclude_from_counts(
    counts: np.ndarray, features: Sequence[np.ndarray], labels: np.ndarray
) -> Iterator[None]:
    """Temporarily subtract these examples from ``counts``, in place to avoid a copy."""
    for feature_ids, label in zip(features, labels):
        counts[label, feature_ids] -= 1
    try:
        yield
    finally:
        for feature_ids, label in zip(features, labels):
            counts[label, feature_ids] += 1


def _calibrate(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept mapping margins to log-odds by Newton's method (Platt, 1999)."""
    num_pos = labels.sum()
    num_neg = (1 - labels).sum()
    targets = np.where(labels == 1, (num_pos + 1) / (num_pos + 2), 1 / (num_neg + 2))
    inputs = np.stack([margins, np.ones(len(margins))], axis=1)
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = (1 + np.tanh(inputs @ coefficients / 2)) / 2
        hessian = (inputs.T * fitted * (1 - fitted)) @ inputs + 1e-6 * np.eye(2)
        coefficients += np.linalg.solve(hessian, inputs.T @ (targets - fitted))
    return float(coefficients[0]), float(coefficients[1])


def _class_counts(examples: DataFrame) -> np.ndarray:
    """Return the document frequency of each feature for label 0 and label 1."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        freqs = np.zeros((2, FEATURES), np.int32)
        for batch in split_text_batches(batches):
            for label, features in zip(
                batch["label"].to_pylist(), extract_feature_sets(batch["text"])
            ):
                freqs[label, features] += 1
        seen = np.flatnonzero(freqs.any(axis=0)).astype(np.int32)
        yield pa.record_batch(
            {"feature": seen, "bad": freqs[0, seen], "good": freqs[1, seen]}
        )

    totals = (
        examples.mapInArrow(count_features, "feature int, bad int, good int")
        .groupBy("feature")
        .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
        .toArrow()
    )
    max_count = max(pc.max(totals[name]).as_py() or 0 for name in ("bad", "good"))
    counts = np.zeros((2, FEATURES), np.min_scalar_type(max_count))
    for batch in totals.to_batches():
        counts[:, batch["feature"].to_numpy()] = (
            batch["bad"].to_numpy(),
            batch["good"].to_numpy(),
        )
    return counts


def _sample_examples(
    examples: DataFrame, max_examples: int, max_bytes: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Sample the distinct examples with the lowest hashes and return their features and labels."""
    hashed_df = examples.withColumn("draw", F.xxhash64("text", "label"))
    sorted_df = (
        hashed_df.select("draw", F.octet_length("text")).distinct().orderBy("draw")
    )
    hashes, sizes = np.array(sorted_df.take(max_examples), np.int64).reshape(-1, 2).T
    if not len(hashes):
        return [], np.zeros(0, int)
    max_hash = int(hashes[np.cumsum(sizes) - sizes < max_bytes][-1])
    sampled_df = hashed_df.filter(F.col("draw") <= max_hash).distinct()
    sample = (
        annotate(
            sampled_df,
            lambda texts: zip(extract_feature_sets(texts)),
            "features array<int>",
        )
        .drop("text")
        .toArrow()
    )
    # Sorting the table would copy it twice, so sort zero-copy views of its rows instead.
    features = []
    for chunk in sample["features"].chunks:
        values = chunk.values.to_numpy()
        features += [
            values[start:end] for start, end in pairwise(chunk.offsets.to_pylist())
        ]
    order = np.argsort(sample["draw"].to_numpy(), kind="stable")
    return [features[i] for i in order], sample["label"].to_numpy()[order]
