"""Test the q-gram filter and banded alignment against a full alignment. All items are synthetic."""

import re
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from kerbside.llm import queries, quotations
from kerbside.llm.decontamination import (
    BROADCAST_CHARS,
    drop_contaminated,
    flag_contaminated,
    unsearchable_items,
)
from kerbside.llm.quotations import PassageMatcher, MatchTolerance
from kerbside.llm.tables import load
from tests.llm.support import (
    apply_random_edits,
    generate_text,
    table,
    with_conflicting_columns,
)
from tests.support import collect_rows

ITEMS_SCHEMA = "item_id long, text string"


def min_edit_distances(passages: list[str], text: str) -> np.ndarray:
    """Return each equal-length passage's minimum edit distance to any substring of the text."""
    text_chars = np.array(list(text))
    offsets = np.arange(len(text) + 1, dtype=np.int16)
    costs = np.zeros((len(passages), len(offsets)), np.int16)
    for passage_chars in np.array([list(passage) for passage in passages]).T:
        next_costs = costs + 1
        next_costs[:, 1:] = np.minimum(
            next_costs[:, 1:], costs[:, :-1] + (text_chars != passage_chars[:, None])
        )
        costs = np.minimum.accumulate(next_costs - offsets, axis=1) + offsets
    return costs.min(axis=1)


def brute_force_matches(texts, items, span, error_rate, exact_below) -> list[tuple]:
    matches = []
    for doc_id, text in enumerate(
        re.sub(r"[\W_]+", " ", f" {text} ".lower()) for text in texts
    ):
        for item_id, item in enumerate(items):
            if len(item) < exact_below:
                matches += [(doc_id, item_id, 1.0, 0)] * (f" {item} " in text)
                continue
            passages = [item[n : n + span] for n in range(max(len(item) - span, 0) + 1)]
            edits = min_edit_distances(passages, text)
            if (within_tolerance := edits <= len(passages[0]) * error_rate).any():
                matches.append((doc_id, item_id, within_tolerance.mean(), edits.min()))
    return matches


def generate_contaminated_corpus(seed: int, copies: int) -> tuple[list[str], list[str]]:
    rng = Random(seed)
    items = [generate_text(rng, size, "south") for size in (2, 4, 8, 12, 30)] + [
        "la " * 40 + "la"
    ]
    texts = ["", "la", "la " * 300]
    for item in items * copies:
        edited = apply_random_edits(
            rng, item, rng.randrange(len(item) // 4), "marilo 𝔞"
        )
        prefix, suffix = (
            generate_text(rng, rng.choice([0, 9]), "south") for _ in range(2)
        )
        texts.append(prefix + "".join(edited) + suffix)
    return texts, items


@pytest.mark.parametrize(
    "limits", [(80, 0.1, 24), (30, 0.2, 10), (40, 0, 8), (128, 0.25, 40)]
)
def test_qgram_filter_matches_brute_force_alignment(monkeypatch, limits):
    monkeypatch.setattr(quotations, "_STRETCH_HITS", 2000)
    texts, items = generate_contaminated_corpus(limits[0], copies=15)
    expected = brute_force_matches(texts, items, *limits)

    matches = PassageMatcher(list(enumerate(items)), MatchTolerance(*limits)).match(
        pa.array(texts)
    )

    assert (
        sorted((n, *hit[:3]) for n, hits in enumerate(matches) for hit in hits)
        == expected
    )
    assert 15 < len(expected) < len(texts)


@pytest.mark.parametrize("edits", [0, 4, 8])
def test_matches_every_span_within_edit_budget(edits):
    rng = Random(edits)
    item = generate_text(rng, 60)
    texts = []
    for start in range(len(item) - 79):
        excerpt = list(item[start : start + 80])
        for position in rng.sample([n for n in range(80) if excerpt[n] != " "], edits):
            excerpt[position] = rng.choice(["", "x", f"x{excerpt[position]}"])
        texts.append(
            generate_text(rng, 5, "east")
            + "".join(excerpt)
            + generate_text(rng, 5, "east")
        )
    assert all(PassageMatcher([(1, item)], MatchTolerance()).match(pa.array(texts)))


def test_oversized_benchmark_matches_broadcast_result_in_two_scans(spark):
    texts, items = generate_contaminated_corpus(1, copies=8)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    documents = table(spark, list(enumerate(texts))).mapInArrow(
        count_rows, "doc_id long, text string"
    )
    benchmark = table(spark, list(enumerate(items)), ITEMS_SCHEMA)
    broadcast_rows = collect_rows(flag_contaminated(documents, benchmark))
    assert rows_read.value == len(texts)

    joined_df = flag_contaminated(
        documents, benchmark, broadcast_chars=sum(map(len, items)) // 10
    )

    assert collect_rows(joined_df) == broadcast_rows and rows_read.value == 3 * len(
        texts
    )


def test_short_items_require_exact_match_and_unsearchable_items_are_reported(
    spark, caplog
):
    items = table(spark, [(1, "What is 17 times 243?"), (2, "Yes.")], ITEMS_SCHEMA)
    texts = [
        "what is 17 times 243",
        "Yes. So WHAT is 17 times 243, then?",
        "what is 17 times 2431",
    ]

    flagged_df = flag_contaminated(
        table(spark, list(enumerate([*texts, "what is 18 times 243"]))), items
    )

    assert collect_rows(flagged_df.filter("contaminated"), "doc_id", "matches") == [
        (0, [(1, 1.0, 0, 0, 20)]),
        (1, [(1, 1.0, 0, 7, 29)]),
    ]
    assert (
        collect_rows(unsearchable_items(items)) == [(2, "Yes.")]
        and "1 benchmark item" in caplog.text
    )


@pytest.mark.parametrize("broadcast_chars", [BROADCAST_CHARS, 200])
def test_handles_edge_case_rows_with_and_without_broadcast(spark, broadcast_chars):
    rng = Random(0)
    first = generate_text(rng, 30)
    second = generate_text(rng, 30, "east")
    long_text = generate_text(rng, 200_000, "south")
    items = table(
        spark,
        [(1, first), (1, first), (None, second), (3, None), (4, "yes")],
        ITEMS_SCHEMA,
    )
    rows = [(None, second.upper().replace(" ", ",\n")), (1, None), (2, "")]
    rows += [(3, f"yes {first[:60]}"), (4, first[60:120]), (5, f"{long_text} {first}")]
    rows += [(6, f"... {first}")] * 2
    documents = with_conflicting_columns(table(spark, rows))

    flagged_df = flag_contaminated(
        documents, with_conflicting_columns(items), broadcast_chars=broadcast_chars
    )

    full_match = (1, 1.0, 0, 4, 4 + len(first))
    assert collect_rows(flagged_df, "doc_id", "contaminated", "matches", "digest") == [
        (None, True, [(None, 1.0, 0, 0, len(rows[0][1]))], "extra"),
        *((doc_id, False, [], "extra") for doc_id in (1, 2, 3, 4)),
        (5, True, [(1, 1.0, 0, len(long_text) + 1, len(rows[5][1]))], "extra"),
        *[(6, True, [full_match], "extra")] * 2,
    ]
    clean_df = drop_contaminated(documents, items)
    assert clean_df.columns == documents.columns and collect_rows(
        clean_df, "doc_id"
    ) == [(1,), (2,), (3,), (4,)]


def test_empty_tables(spark):
    text = generate_text(Random(1), 30)
    assert flag_contaminated(
        table(spark, []), table(spark, [(1, text)], ITEMS_SCHEMA)
    ).isEmpty()
    flagged_df = flag_contaminated(
        table(spark, [(1, text)]), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_rows(flagged_df, "contaminated") == [(False,)]


def test_sample_documents_are_flagged_iff_they_contain_a_benchmark_item(spark, samples):
    data_dir = samples / "sf0.01"
    items = [item.text.lower() for item in load(spark, data_dir, "benchmark").collect()]
    expected = [
        (doc_id, any(item in text.lower() for item in items))
        for doc_id, text in collect_rows(
            load(spark, data_dir, "documents"), "doc_id", "text"
        )
    ]
    assert (
        collect_rows(queries.benchmark_leaks(spark, data_dir), "doc_id", "contaminated")
        == expected
    )
