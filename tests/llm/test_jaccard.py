"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm import jaccard
from kerbside.llm.jaccard import JaccardJoin, drop_near_duplicates, suffix_bound
from tests.llm.support import (
    apply_random_edits,
    generate_words,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def shingles(text, width):
    words = [word.encode().lower() for word in split_words(text)]
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_clusters(rows, width, threshold):
    """Return connected components, edges between distinct texts' minimum ids, and each id's degree."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in rows}
    canonical_ids = {
        text: doc_id for doc_id, text in sorted(rows, reverse=True)
    }.values()
    component_by_id, edges, endpoints = (
        {doc_id: {doc_id} for doc_id in shingle_sets},
        [],
        [],
    )
    for left, right in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        union_size = len(shingle_sets[left] | shingle_sets[right])
        if overlap and overlap >= Fraction(str(threshold)) * union_size:
            merged = component_by_id[left] | component_by_id[right]
            component_by_id |= dict.fromkeys(merged, merged)
            endpoints += left, right
            if left in canonical_ids and right in canonical_ids:
                edges.append((left, right, overlap / union_size))
    components = [
        (n, len(shingle_sets[n]), min(component_by_id[n])) for n in shingle_sets
    ]
    return components, edges, [(n, endpoints.count(n)) for n in shingle_sets]


def generate_near_duplicates(rng):
    """Generate star- and chain-shaped clusters near the similarity threshold, many sharing a header."""
    header, texts = generate_words(rng, 25), []
    for size in (12, 30, 60, 60, 100, 100, 200):
        original = latest = header * (size >= 60) + generate_words(rng, size)
        for _ in range(12):
            latest = apply_random_edits(rng, latest, 1, header)
            texts += latest, apply_random_edits(rng, original, rng.randrange(4), header)
    texts = [" ".join(words) for words in texts] + [
        None,
        "",
        " \n",
        "a b",
        "A\tB",
        "É",
        "é",
    ]
    return list(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize("width, threshold, few", [(4, 0.85, 4), (2, 0.6, 0)])
def test_pairs_and_components_match_brute_force(
    spark, monkeypatch, width, threshold, few
):
    monkeypatch.setattr(jaccard, "TILE_TEXTS", 5)
    monkeypatch.setattr(jaccard, "CANDIDATES_PER_TEXT", few)
    rows = generate_near_duplicates(Random(width))
    components, edges, link_counts = brute_force_clusters(rows, width, threshold)

    similarity_join = JaccardJoin(
        table(spark, rows), width, threshold, block_bytes=4096
    )

    assert_same_rows(collect_rows(similarity_join.components()), components)
    assert_same_rows(collect_rows(similarity_join.pairs()), edges)
    assert_same_rows(
        collect_rows(similarity_join.link_counts(), "doc_id", "n_links"), link_counts
    )


def test_handles_edge_case_rows(spark):
    rng = Random(1)
    long_text = generate_text(rng, 150_000)
    words = generate_words(rng, 9)
    unrelated = generate_text(rng, 30)
    on_threshold = " ".join(words[:8])
    longer = " ".join(words)
    rows = [
        (1, long_text),
        (2, long_text + " end"),
        (3, on_threshold),
        (4, longer),
        (4, longer),
        (5, None),
    ]
    rows += [(6, None), (None, longer), (7, unrelated), (8, unrelated), (8, longer)]

    components_df = JaccardJoin(
        with_conflicting_columns(table(spark, rows))
    ).components()

    assert collect_rows(components_df, "doc_id", "component_id") == [
        (None, None),
        *zip([1, 2, 3, 4, 4, 5, 6, 7, 8, 8], [1, 1, 3, 3, 3, 5, 6, 3, 3, 3]),
    ]


def test_large_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    original = generate_text(Random(2), 120)
    rows = [(n, f"{original} page {n // 2} of {n % 3}") for n in range(3000)]
    original_verify = JaccardJoin._verify
    verified_pairs = []

    def spy(self, candidates):
        verified_pairs.extend(
            map(frozenset, collect_rows(candidates, "left_id", "right_id"))
        )
        return original_verify(self, candidates)

    monkeypatch.setattr(JaccardJoin, "_verify", spy)
    documents = with_conflicting_columns(
        table(spark, [*rows, (None, original), (-1, "")])
    )
    deduplicated_df = drop_near_duplicates(documents)

    assert deduplicated_df.columns == documents.columns
    assert collect_rows(deduplicated_df, "doc_id", "label") == [
        (None, "extra"),
        (-1, "extra"),
        (0, "extra"),
    ]
    assert len(verified_pairs) == len(set(verified_pairs)) < 4 * len(rows)


def test_shared_template_generates_no_candidate_pairs(spark, monkeypatch):
    # Every prefix contains template shingles, but any two pages are only 75% similar.
    rng = Random(3)
    template = generate_text(rng, 94)
    rows = [
        (n, " ".join([template, *(f"{n}-{i}" for i in range(15))])) for n in range(2000)
    ]
    monkeypatch.setattr(
        JaccardJoin, "_filtered", lambda *_: pytest.fail("pairs were formed")
    )

    components_df = JaccardJoin(table(spark, rows)).components()

    assert collect_rows(components_df) == [(n, 105, n) for n in range(2000)]


def test_empty_input_returns_no_rows(spark):
    similarity_join = JaccardJoin(table(spark, []))
    assert similarity_join.components().isEmpty() and similarity_join.pairs().isEmpty()


@given(*[st.sets(st.integers(0, 150), min_size=1)] * 2)
def test_suffix_bound_never_underestimates_overlap(left, right):
    assert suffix_bound(np.array(sorted(left)), np.array(sorted(right))) >= len(
        left & right
    )


def test_suffix_bound_is_tighter_than_size_bound():
    assert suffix_bound(np.arange(160), np.arange(80, 240)) <= 90
