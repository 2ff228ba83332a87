"""Language identification with support for multilingual texts (based on Lui et al., 2014).

A text is modelled as a mixture in which each word comes from one language, with a likelihood given
by its character n-grams. Expectation-maximisation estimates the proportions, and a language is
included only if it improves the log-likelihood by more than a penalty.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.batches import annotate, split_text_batches
from kerbside.llm.columns import sanitise_text
from kerbside.llm.words import TokenisedTexts, code_points, mix64, window_hashes
from kerbside.scratch import staging

UNDETERMINED = "und"

# N-grams are hashed into 2**18 buckets, so a model takes 1 MB per language on any corpus.
NGRAM_WIDTHS = (1, 2, 3, 4)
BUCKET_BITS = 18
MAX_LANGUAGES = 256

# Fraction of each language's probability mass that is spread uniformly to cover unseen n-grams.
_SMOOTHING = 0.01

# Floor on a word's likelihood relative to its best language, since the word may be a name.
_OUTLIER_WORD_PROBABILITY = 1e-4


@dataclass
class LanguageModel:
    """An n-gram model with one row of bucket log-likelihoods per language, most common first."""

    languages: list[str]
    log_likelihoods: np.ndarray

    def word_likelihoods(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's relative likelihood per language, and whether it contains a letter."""
        word_ids, buckets = _hash_char_ngrams(vocabulary)
        log_probs = [
            np.bincount(word_ids, row[buckets], len(vocabulary))
            for row in self.log_likelihoods
        ]
        # Average over the n-gram widths to avoid counting the same characters once per width.
        log_probs = np.stack(log_probs, axis=1) / len(NGRAM_WIDTHS)
        likelihoods = (
            np.exp(log_probs - log_probs.max(axis=1, keepdims=True))
            + _OUTLIER_WORD_PROBABILITY
        )
        return likelihoods, np.bincount(word_ids, minlength=len(vocabulary)) > 0

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a new Parquet table with each language's ``rank``, ``lang`` and ``logs``."""
        columns = {
            "rank": np.arange(len(self.languages)),
            "lang": pa.array(self.languages, pa.string()),
            "logs": pa.array(list(self.log_likelihoods), pa.list_(pa.float32())),
        }
        spark.createDataFrame(pa.table(columns)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        table = spark.read.parquet(path).toArrow().sort_by("rank")
        log_likelihoods = (
            pc.list_flatten(table["logs"]).to_numpy().reshape(-1, 1 << BUCKET_BITS)
        )
        return cls(table["lang"].to_pylist(), log_likelihoods)


def train_language_model(labelled: DataFrame) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang``, including duplicates."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts_by_lang = defaultdict(lambda: np.zeros(1 << BUCKET_BITS))
        for batch in split_text_batches(batch.sort_by("lang") for batch in batches):
            for lang in batch["lang"].unique().to_pylist():
                words = TokenisedTexts(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                )
                word_ids, buckets = _hash_char_ngrams(words.vocabulary)
                ngram_counts = np.bincount(words.codes)[word_ids]
                counts_by_lang[lang] += np.bincount(
                    buckets, ngram_counts, 1 << BUCKET_BITS
                )
        for lang, bucket_counts in counts_by_lang.items():
            seen_buckets = np.flatnonzero(bucket_counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(seen_buckets)),
                    "bucket": seen_buckets,
                    "uses": bucket_counts[seen_buckets],
                }
            )

    counts = (
        labelled.filter(F.col("lang").isNotNull())
        .select(sanitise_text("lang").alias("lang"), sanitise_text().alias("text"))
        .mapInArrow(count_ngrams, "lang string, bucket long, uses double")
        .groupBy("lang", "bucket")
        .agg(F.sum("uses").alias("uses"))
    )
    with staging(counts) as counts:
        totals = counts.groupBy("lang").agg(F.sum("uses").alias("total"))
        totals = dict(totals.orderBy(F.desc("total"), "lang").take(MAX_LANGUAGES + 1))
        if len(totals) > MAX_LANGUAGES:
            raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
        probs = np.full(
            (len(totals), 1 << BUCKET_BITS), _SMOOTHING / 2**BUCKET_BITS, np.float32
        )
        for row, (lang, total) in zip(probs, totals.items()):
            lang_counts = (
                counts.filter(F.col("lang") == lang).select("bucket", "uses").toArrow()
            )
            row[lang_counts["bucket"].to_numpy()] += (
                (1 - _SMOOTHING) * lang_counts["uses"].to_numpy() / total
            )
    return LanguageModel(list(totals), np.log(probs))


def identify_languages(
    documents: DataFrame,
    model: LanguageModel,
    penalty: float = 10,
    penalty_per_word: float = 0.05,
) -> DataFrame:
    """Add ``lang_pred``, its ``score``, and all ``languages`` with their proportions, largest first.

    Each additional language must improve the log-likelihood by more than ``penalty`` plus
    ``penalty_per_word`` times the word count. The score is the main language's proportion times its
    probability relative to the unselected languages. Ties go to the more common language.

    Each row's result depends only on its full text, so duplicate rows get the same result and other
    columns may be null. A text that is null or has no letters gets ``und`` with score 0, as does
    every text if the model is empty. Existing output columns are replaced, and empty input gives
    an empty result.
    """
    unknown = UNDETERMINED, 0.0, []

    def identify(texts: pa.Array) -> Iterator[tuple]:
        if not model.languages:
            yield from [unknown] * len(texts)
            return
        words = TokenisedTexts(texts)
        likelihoods, has_letter = model.word_likelihoods(words.vocabulary)
        for codes in np.split(words.codes, np.cumsum(words.counts))[:-1]:
            codes, word_counts = np.unique(codes[has_letter[codes]], return_counts=True)
            if not len(codes):
                yield unknown
                continue
            text_likelihoods = likelihoods[codes]
            word_counts = word_counts.astype(float)
            selected, proportions = select_mixture(
                text_likelihoods,
                word_counts,
                penalty + penalty_per_word * word_counts.sum(),
            )
            languages = [model.languages[i] for i in selected]
            score = proportions[0] * _language_confidence(
                text_likelihoods, word_counts, selected
            )
            yield languages[0], min(score, 1.0), list(zip(languages, proportions))

    schema = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    return annotate(documents, identify, schema)


def fit_proportions(
    likelihoods: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit language proportions by expectation-maximisation; return them and the log-likelihood.

    ``likelihoods`` has one row per distinct word, and ``word_counts`` has its count in the text.
    """
    weights = word_counts / word_counts.sum()
    proportions = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1])
    while True:
        # EM step: compute each word's posterior over languages, then take the weighted sum.
        previous = proportions
        proportions = proportions * (
            (weights / (likelihoods @ proportions)) @ likelihoods
        )
        if np.abs(proportions - previous).max() < 1e-3:
            return proportions, float(word_counts @ np.log(likelihoods @ proportions))


def select_mixture(
    likelihoods: np.ndarray, word_counts: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Greedily add languages that each improve the log-likelihood by more than ``penalty``.

    Return the selected language indices and their proportions, largest first.
    """
    all_proportions, max_loglik = fit_proportions(likelihoods, word_counts)
    top_language, *candidates = np.argsort(-all_proportions, kind="stable")
    selected = [top_language]
    proportions = np.ones(1)
    loglik = word_counts @ np.log(likelihoods[:, top_language])
    for language in candidates:
        if max_loglik - loglik <= penalty:
            break
        new_proportions, new_loglik = fit_proportions(
            likelihoods[:, [*selected, language]], word_counts
        )
        if new_loglik - loglik > penalty:
            selected = [*selected, language]
            proportions = new_proportions
            loglik = new_loglik
    order = np.argsort(-proportions, kind="stable")
    return np.array(selected)[order], proportions[order]


def _language_confidence(
    likelihoods: np.ndarray, word_counts: np.ndarray, selected: np.ndarray
) -> float:
    """Return the main language's probability against unselected ones, on the words it fits best."""
    is_main_language = likelihoods[:, selected].argmax(axis=1) == 0
    log_probs = (word_counts * is_main_language) @ np.log(likelihoods)
    log_probs[selected[1:]] = -np.inf
    odds = np.exp(log_probs - log_probs.max())
    return odds[selected[0]] / odds.sum()


def _hash_char_ngrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash bucket of each character n-gram in words containing a letter.

    Words are lowercased and padded with a space at both ends. ASCII digits and punctuation are
    replaced with spaces.
    """
    lowercased = pc.utf8_lower(vocabulary)
    characters = code_points(
        "".join(f" {word} " for word in lowercased.to_numpy(False))
    )
    char_word_ids = np.repeat(
        np.arange(len(lowercased)), pc.utf8_length(lowercased).to_numpy() + 2
    )
    is_letter = np.strings.isalpha(characters.view("<U1"))
    has_letter = (
        np.bincount(char_word_ids[is_letter], minlength=len(lowercased))[char_word_ids]
        > 0
    )
    char_hashes = mix64(
        np.where(is_letter | (characters > 127), characters, 32).astype(np.uint64)
    )
    word_ids, buckets = [], []
    for width in NGRAM_WIDTHS:
        hashes = window_hashes(char_hashes, width)
        start_word_ids = char_word_ids[: len(hashes)]
        is_valid = (start_word_ids == char_word_ids[width - 1 :]) & has_letter[
            : len(hashes)
        ]
        word_ids.append(start_word_ids[is_valid])
        buckets.append((hashes[is_valid] >> (64 - BUCKET_BITS)).view(np.int64))
    return np.concatenate(word_ids), np.concatenate(buckets)
