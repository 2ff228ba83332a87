"""Compare spelling variants with a brute-force all-pairs reference on synthetic words."""

from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm.automata import Acceptor
from kerbside.llm.spelling import (
    _assign_frames,
    count_words,
    group_variants,
    find_single_edit_pairs,
    word_occurrences,
)
from tests.llm.support import table, with_conflicting_columns
from tests.support import sort_rows, collect_rows


def is_within_one_edit(word: str, other: str) -> bool:
    word, other = sorted((word, other), key=len)
    if len(word) == len(other):
        return sum(a != b for a, b in zip(word, other)) == 1
    return any(other[:n] + other[n + 1 :] == word for n in range(len(other)))


def brute_force_spelling_groups(counts: dict[str, int], ratio: int) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    corrections = {}
    for word, candidates in neighbours.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        corrections[word] = (
            best if counts.get(best, 0) >= ratio * counts[word] else None
        )

    def find_root(word):
        return find_root(corrections[word]) if corrections[word] else word

    return sort_rows(
        (
            word,
            correction,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(correction),
        )
        for word, correction in corrections.items()
    )


def vocabulary(spark, rows):
    return with_conflicting_columns(table(spark, list(rows), "word string, n long"))


def generate_similar_words(seed: int) -> list[str]:
    rng = Random(seed)
    return sorted(
        {"".join(rng.choices("aaab ÿ𝔞", k=rng.randint(1, 9))) for _ in range(999)}
    )


@pytest.mark.parametrize("task_words", [50_000, 12])
def test_finds_each_single_edit_pair_exactly_once(spark, task_words):
    words = generate_similar_words(task_words)
    pairs = find_single_edit_pairs(
        vocabulary(spark, ((word, 1) for word in words)), task_words
    )
    expected = [
        pair
        for pair in combinations(sorted(words, key=len), 2)
        if is_within_one_edit(*pair)
    ]
    assert collect_rows(pairs) == sort_rows(expected) and len(expected) > 1000


@pytest.mark.parametrize("ratio", [2, 10])
def test_variant_groups_match_brute_force(spark, ratio):
    rng = Random(ratio)
    counts = {
        word: rng.choice([2, 2, 2, 3, 19, 20, 20, 200])
        for word in generate_similar_words(ratio)
    }
    counts |= {"z" * (7 + n): 2 * ratio**n for n in range(7)}
    variants = group_variants(vocabulary(spark, counts.items()), ratio)
    assert collect_rows(variants) == brute_force_spelling_groups(counts, ratio)


@given(st.sets(st.text("abc", min_size=4, max_size=4), min_size=1))
def test_acceptor_has_one_state_per_distinct_suffix_set(words):
    code_points = np.array([list(map(ord, word)) for word in sorted(words)])
    prefixes = {word[:n] for word in words for n in range(5)}
    suffix_sets = {
        frozenset(w[len(p) :] for w in words if w.startswith(p)) for p in prefixes
    }
    assert Acceptor(code_points, np.arange(len(words)) == 0).states == len(suffix_sets)


def test_common_prefix_does_not_cause_task_skew(spark):
    words = ["sharedstart" + "".join(suffix) for suffix in product("abcd", repeat=5)]
    vocab_df = vocabulary(spark, ((word, 2) for word in words))

    frame_sizes = (
        _assign_frames(vocab_df.select("word", "n"), task_words=100)
        .groupBy("frame_id")
        .count()
    )

    assert max(size for _, size in frame_sizes.collect()) <= 100
    assert collect_rows(group_variants(vocab_df, task_words=100), "n_near") == [
        (15,)
    ] * len(words)


def test_tokenization_splits_on_non_letters_and_lowercases_only_ascii(spark):
    texts = [
        "ÉLÉPHANT1éléphant-ÉlÉphant",
        "sixish sevenish Āsevenish",
        None,
        "",
        "éléphant",
    ]
    documents = with_conflicting_columns(
        table(spark, [(None, texts[-1]), *enumerate(texts)])
    )
    counts = Counter(dict(count_words(word_occurrences(documents)).collect()))
    assert counts == {"ÉlÉphant": 2, "éléphant": 3, "sevenish": 2}


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 20_000
    typo = long_word[:777] + long_word[778:]
    rows = [
        (None, 5),
        ("", 5),
        ("none", None),
        ("none", 0),
        (long_word, 30),
        (long_word, 30),
        (typo, 6),
    ]

    variants = group_variants(vocabulary(spark, [*rows, ("c" * 500_000, 2)]))

    assert set(collect_rows(variants)) == {
        (long_word, None, long_word, 60, 1, None),
        (typo, long_word, long_word, 6, 1, 60),
        ("c" * 500_000, None, "c" * 500_000, 2, 0, None),
    }
    assert group_variants(count_words(word_occurrences(table(spark, [])))).isEmpty()
