"""Test hard negative mining against a brute-force pairwise search. All vectors are synthetic."""

import math
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.llm import negatives
from kerbside.llm.negatives import AnchorTree, mine_hard_negatives
from tests.llm.support import get_physical_plan, table, with_conflicting_columns
from tests.support import collect_rows

SCHEMA = "vec_id long, embedding array<double>, label string"


def brute_force_triples(rows, anchor_stride):
    vectors = {n: [math.floor(256 * x) for x in vector] for n, vector, _ in rows}
    triples = []
    for anchor, _, anchor_label in (row for row in rows if row[0] % anchor_stride == 0):
        scores = {
            n: sum(a * b for a, b in zip(vectors[anchor], vector))
            for n, vector in vectors.items()
        }
        ranked = sorted(rows, key=lambda row: (-scores[row[0]], row[0]))
        for positive in [
            n for n, _, label in ranked if label == anchor_label and n != anchor
        ][:5]:
            low, high = 50 * scores[positive], 95 * scores[positive]
            hard_negatives = [
                n
                for n, _, label in ranked
                if label != anchor_label and low <= 100 * scores[n] <= high
            ]
            for rank, negative in enumerate(hard_negatives[:3], 1):
                triples.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triples)


def run_negative_mining(spark, rows, anchor_stride, **options):
    embeddings = with_conflicting_columns(table(spark, rows, SCHEMA))
    return mine_hard_negatives(
        embeddings, F.col("vec_id") % anchor_stride == 0, **options
    )


@pytest.mark.parametrize(
    "size, tile", [(1, (2048, 16_384)), (0.01, (7, 30)), (400_000, (16, 99))]
)
def test_tiled_search_matches_brute_force(spark, size, tile):
    rng = Random(size)
    centres = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(5)]
    rows = [
        (
            n,
            [size * rng.gauss(x, 0.3) for x in rng.choice(centres)],
            rng.choice("aaabcde"),
        )
        for n in range(-20, 200)
    ]
    rows += [(n, rows[0][1], rng.choice("ab")) for n in range(200, 310)]

    triples = run_negative_mining(spark, rows, 4, tile=tile)

    assert collect_rows(triples) == brute_force_triples(rows, 4) != []
    assert "Cartesian" not in get_physical_plan(
        triples
    ) and "NestedLoop" not in get_physical_plan(triples)


def test_high_dimensional_vectors_use_smaller_tiles_with_multiple_trees(
    spark, monkeypatch
):
    rng = Random(5)
    original_as_arrays = negatives._as_arrays
    rows = [
        (n, [rng.gauss(0, 1) for _ in range(40)], rng.choice("abc")) for n in range(150)
    ]

    def checked_as_arrays(anchors, candidates):
        assert len(anchors) <= 20 or "place" not in anchors.column_names
        return original_as_arrays(anchors, candidates)

    for name, value in {
        "TILE_COMPONENTS": 800,
        "_TREE_ANCHORS": 7,
        "_as_arrays": checked_as_arrays,
    }.items():
        monkeypatch.setattr(negatives, name, value)

    assert (
        collect_rows(run_negative_mining(spark, rows, 3))
        == brute_force_triples(rows, 3)
        != []
    )


def test_breaks_ties_by_smallest_id_when_score_windows_narrow_between_traversals(spark):
    rng = Random(4)
    cores = spark.sparkContext.defaultParallelism
    rows = [
        (n, [rng.randrange(-9, 10) / 256 for _ in range(3)], rng.choice("abc"))
        for n in range(9000 * cores)
    ]
    assert (
        collect_rows(run_negative_mining(spark, rows, 1501 * cores))
        == brute_force_triples(rows, 1501 * cores)
        != []
    )


def test_clustered_anchors_rescore_few_candidates_with_full_recall():
    rng = np.random.default_rng(0)
    anchors = np.rint(
        rng.normal(0, 40, (4, 16)).repeat(50, 0) + rng.normal(0, 1, (200, 16))
    )
    candidates = np.rint(rng.normal(0, 40, (2000, 16)))
    tree = AnchorTree(anchors)

    results = list(tree.search(candidates, [[(12_000, 15_000), (9, 3)]] * len(anchors)))

    assert sorted(anchor for anchor, _, _ in results) == list(range(200))
    assert (tree.parents // 50 != np.arange(200) // 50).sum() == 3
    for anchor, rescored, scores in results:
        exact_scores = candidates @ anchors[anchor]
        assert set(
            np.flatnonzero((exact_scores >= 12_000) & (exact_scores <= 15_000))
        ) <= set(rescored)
        assert (scores == exact_scores[rescored]).all()
    assert sum(len(rescored) for _, rescored, _ in results) < 0.15 * len(anchors) * len(
        candidates
    )


def test_score_window_bounds_are_inclusive(spark):
    scores = [100, 96, 95, 50, 49]
    rows = [
        (0, [1 / 256], "a"),
        *((n, [n / 256], "a" if n == 100 else "b") for n in scores),
    ]
    assert collect_rows(run_negative_mining(spark, rows, 1000)) == [
        (0, 100, 1, 95, 100, 95),
        (0, 100, 2, 50, 100, 50),
    ]


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1, 1], "a"),
        (1, [1, 0.5], "a"),
        (2, [], "a"),
        (3, [1], "b"),
        (4, [-1, -1], "b"),
    ]
    valid_rows += [(5, [0.5, 0.5, 9], ""), (6, [1, 1], "alone")]
    invalid_vectors = None, [1, None], [1, math.nan], [-math.inf, 1], [1e30, 0]
    invalid_rows = [(10 + n, vector, "b") for n, vector in enumerate(invalid_vectors)]
    invalid_rows += [(None, [1, 0], "b"), (20, [1, 0], None), (3, [0.9], "b")]

    assert (
        collect_rows(run_negative_mining(spark, valid_rows * 2 + invalid_rows, 2))
        == brute_force_triples(valid_rows, 2)
        != []
    )
    assert (
        run_negative_mining(spark, [], 2).isEmpty()
        and run_negative_mining(spark, valid_rows[1:2], 2).isEmpty()
    )
