"""Test substring deduplication against a brute-force index of all word n-grams."""

import re
from math import inf
from random import Random

import pytest

from kerbside.llm import passages
from kerbside.llm.blocks import TextBlocks
from kerbside.llm.passages import remove_repeated_passages
from tests.llm.support import (
    apply_random_edits,
    generate_words,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import sort_rows, collect_rows


def brute_force(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]

    min_id_by_ngram, results = {}, []
    for doc_id, text in rows:
        for ngram in get_ngrams(text):
            min_id_by_ngram[ngram] = min(
                min_id_by_ngram.get(ngram, inf), inf if doc_id is None else doc_id
            )
    for doc_id, text in rows:
        sort_key = inf if doc_id is None else doc_id
        starts = [
            n
            for n, ngram in enumerate(get_ngrams(text))
            if min_id_by_ngram[ngram] < sort_key
        ]
        removed = {n + offset for n in starts for offset in range(window)}
        remaining_words = [
            word for n, word in enumerate(split_words(text)) if n not in removed
        ]
        results.append(
            (
                doc_id,
                len(split_words(text)),
                len(removed),
                sorted(removed),
                remaining_words,
            )
        )
    return sort_rows(results)


def outcome(cleaned_df):
    return sort_rows(
        (
            doc_id,
            n_words,
            n_removed,
            [n for span in spans for n in range(*span)],
            split_words(text),
        )
        for doc_id, n_words, n_removed, spans, text in cleaned_df.collect()
    )


@pytest.mark.parametrize("window", [1, 4, 13])
def test_removes_all_but_first_occurrence(spark, monkeypatch, window):
    monkeypatch.setattr(passages, "AUTOMATON_CHARS", 500)
    monkeypatch.setattr(passages, "PASSAGE_WINDOWS", 30)
    rng = Random(window)
    shared_passages = [generate_words(rng, size) for size in (12, 13, 14, 40, 90)]
    word_lists = [rng.choices(["a", "b", "ab"], k=60) for _ in range(30)]
    word_lists += [["la"] * size for size in (5, 13, 14, 40)] + [
        ["x", "y"] * 20,
        ["y", "x"] * 9,
    ]
    for _ in range(150):
        parts = [
            apply_random_edits(rng, part, rng.randrange(2), "xy")
            for part in shared_passages
        ]
        parts = rng.choices(parts, k=3) + [
            generate_words(rng, 10),
            rng.choice(word_lists)[5:30],
        ]
        word_lists.append(sum(rng.sample(parts, len(parts)), []))
    texts = [
        "".join(word + rng.choice([" ", "\n", "\t "]) for word in words)
        for words in word_lists
    ]
    texts += texts[::20]
    rows = list(zip(rng.sample(range(-999, 999), len(texts)), texts))

    cleaned_df = remove_repeated_passages(
        table(spark, rows), window, block_bytes=10_000
    )

    assert outcome(cleaned_df) == brute_force(rows, window)


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(0), 120_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (5, "a b"),
        (6, "p q r p q r"),
        (7, long_text),
    ]
    rows += [
        (8, f"new {long_text} new"),
        (9, "s t u"),
        (9, "s t u"),
        (9, "s t u v"),
        (None, "s t u"),
    ]
    rows += [(None, "w x y"), (None, "w x y z"), (None, "p q r s"), (10, "p q r p")]

    cleaned_df = remove_repeated_passages(
        with_conflicting_columns(table(spark, rows)), window=3
    )

    assert outcome(cleaned_df) == brute_force(rows, 3)


def test_large_duplicate_groups_are_collapsed_in_blocks_but_preserved_in_output(spark):
    rng = Random(1)
    frequent_text, repeated_text, pair_text = (generate_text(rng, 20) for _ in range(3))
    rows = [(n, frequent_text) for n in (*range(5, 60), None)] + [
        (3, repeated_text),
        (4, repeated_text),
    ] * 30
    rows += [(n, "too short") for n in range(100, 200)] + [
        (1, pair_text),
        (2, pair_text),
        (70, f"a {frequent_text}"),
    ]
    documents = table(spark, rows)

    block_rows = collect_rows(TextBlocks(documents, 10_000).texts, "id", "rows")
    cleaned_df = remove_repeated_passages(documents, window=4, block_bytes=10_000)

    assert block_rows == [(1, 1), (2, 1), (3, 30), (5, 1), (70, 1), (100, 1)]
    assert outcome(cleaned_df) == brute_force(rows, 4)


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [(1, "one two three"), (2, "Title\n\none two\nthree\nLast  line.")]
    cleaned_df = remove_repeated_passages(table(spark, rows), window=3)
    assert collect_rows(cleaned_df, "doc_id", "text") == [
        rows[0],
        (2, "Title\n\nLast  line."),
    ]


def test_texts_and_ngrams_are_each_shuffled_once(spark):
    cleaned_df = remove_repeated_passages(
        table(spark, [(1, "a b c d"), (2, "a b c e")]), window=3
    )
    cleaned_df.collect()
    final_plan = get_physical_plan(cleaned_df).partition("Initial Plan")[0]
    shuffles = re.findall(r"- Exchange hashpartitioning\((.*)\n(.*)", final_plan)
    assert sum("phrase" in keys for keys, _ in shuffles) == 1
    assert (
        sum(
            keys.startswith("block") and "text#" in child_node
            for keys, child_node in shuffles
        )
        == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).isEmpty()
