"""Test mixture estimation on synthetic languages and accuracy on held-out sample documents."""

from itertools import combinations
from random import Random

import numpy as np
import pytest

from kerbside.llm import queries
from kerbside.llm.language import (
    LanguageModel,
    fit_proportions,
    identify_languages,
    select_mixture,
    train_language_model,
)
from kerbside.llm.tables import load
from tests.llm.support import SYLLABLES, generate_text, table, with_conflicting_columns
from tests.support import collect_rows

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(0)
    rows = [
        (generate_text(rng, 300, language), language) for language in [*SYLLABLES] * 5
    ]
    rows += [(None, "north"), ("123", "digits"), (generate_text(rng, 50), None)]
    return train_language_model(
        with_conflicting_columns(table(spark, rows, LABELLED_SCHEMA))
    )


def test_proportions_maximise_the_likelihood():
    rng = np.random.default_rng(0)
    likelihoods = rng.random((200, 2)) ** 6
    counts = rng.integers(1, 5, 200).astype(float)
    grid = np.linspace(0, 1, 1001)
    best = max(
        grid,
        key=lambda proportion: counts
        @ np.log(likelihoods @ [proportion, 1 - proportion]),
    )
    assert fit_proportions(likelihoods, counts)[0] == pytest.approx(
        [best, 1 - best], abs=0.005
    )


def test_recovers_mixtures_and_ignores_single_foreign_word(spark, model):
    rng = Random(1)
    mixtures = [
        {"south": 20},
        {"north": 140, "south": 60},
        {"east": 50, "south": 30, "north": 20},
    ]
    texts = [
        " ".join(generate_text(rng, n, lang) for lang, n in word_counts.items())
        for word_counts in mixtures
    ]
    texts.append(f"{generate_text(rng, 200)} {generate_text(rng, 1, 'east')}")

    predictions_df = identify_languages(
        table(spark, list(enumerate(texts))), model
    ).orderBy("doc_id")

    for row, word_counts in zip(
        predictions_df.collect(), [*mixtures, {"north": 1}], strict=True
    ):
        proportions = {
            lang: count / sum(word_counts.values())
            for lang, count in word_counts.items()
        }
        assert [lang for lang, _ in row.languages] == list(proportions)
        assert dict(row.languages) == pytest.approx(proportions, abs=0.01)
        assert (row.lang_pred, row.score) == pytest.approx(row.languages[0], abs=0.01)


def test_handles_edge_case_rows(spark, model):
    rng = Random(2)
    long_text = f"{generate_text(rng, 50_000)} {generate_text(rng, 150_000, 'east')}"
    rows = [
        (None, None),
        (1, ""),
        (2, "12 — 3² …"),
        (3, long_text),
        (4, "Mariña!"),
        (4, "Mariña!"),
    ]

    predictions_df = identify_languages(
        with_conflicting_columns(table(spark, [*rows, (5, "中")])), model
    )

    *known, unseen = collect_rows(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in known] == [
        "und",
        "und",
        "und",
        "east",
        "south",
        "south",
    ]
    assert [score for *_, score in known] == pytest.approx(
        [0, 0, 0, 0.75, 1, 1], abs=0.01
    )
    assert unseen[1] in SYLLABLES and unseen[2] < 0.5
    assert sorted(model.languages) == sorted(SYLLABLES)


def test_model_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = LanguageModel.load(spark, str(tmp_path / "model"))
    assert loaded.languages == model.languages
    assert np.array_equal(loaded.log_likelihoods, model.log_likelihoods)


def test_empty_tables(spark, model):
    assert identify_languages(table(spark, []), model).isEmpty()
    empty_model = train_language_model(table(spark, [], LABELLED_SCHEMA))
    predictions_df = identify_languages(table(spark, [(1, "text")]), empty_model)
    assert collect_rows(predictions_df, "lang_pred", "score") == [("und", 0)]


def test_accuracy_on_held_out_documents(spark, samples):
    labels_df = load(spark, samples / "sf0.01", "documents").select("doc_id", "lang")
    predictions_df = (
        queries.language_id(spark, samples / "sf0.01")
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert (
        np.mean([row.lang == row.lang_pred for row in predictions_df.collect()]) >= 0.98
    )


@pytest.mark.parametrize("seed", range(12))
def test_selected_languages_match_exhaustive_subset_search(seed):
    rng, penalty = np.random.default_rng(seed), 15
    true_languages = rng.choice(5, 120, p=rng.dirichlet(np.full(5, 0.4)))
    likelihoods = np.where(
        np.eye(5)[true_languages], 1, 0.05 * rng.random((120, 5)) ** 4 + 1e-4
    )

    def penalised_log_likelihood(subset):
        subset_likelihoods = likelihoods[:, subset]
        proportions = np.ones(len(subset)) / len(subset)
        for _ in range(300):
            proportions = np.mean(
                subset_likelihoods
                * proportions
                / (subset_likelihoods @ proportions)[:, None],
                axis=0,
            )
        return np.log(subset_likelihoods @ proportions).sum() - penalty * len(subset)

    subsets = [
        list(subset) for size in range(1, 6) for subset in combinations(range(5), size)
    ]
    selected, _ = select_mixture(likelihoods, np.ones(120), penalty)
    assert sorted(selected) == max(subsets, key=penalised_log_likelihood)


@pytest.mark.parametrize("common, rare", ["ab", "ba"])
def test_breaks_ties_by_language_frequency(spark, common, rare):
    rows = [("same words", common), ("same words", common), ("same words", rare)]
    model = train_language_model(table(spark, rows, LABELLED_SCHEMA))
    predictions_df = identify_languages(table(spark, [(1, "same words")]), model)
    assert collect_rows(predictions_df, "lang_pred", "score") == [(common, 0.5)]
