"""Test source mixing against hand-computed targets and the specified ordering and cutoff."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from kerbside.llm.mixing import SourceMix
from kerbside.llm.queries import training_mix
from tests.llm.support import get_physical_plan, table, with_conflicting_columns
from tests.support import collect_rows

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"

# Sorted by code point, nulls last, the sources have weights 5, 2, 1, 5 and a 15,000-word budget.
# "B" and null are capped at 2,000 each. "a" would then get 7,333, so it also hits its cap of 6,000.
SOURCE_SIZES = {"B": 1000, "a": 3000, "é": 5000, None: 1000}
TARGETS = {"B": 2000, "a": 6000, "é": 5000, None: 2000}
MAX_DOC_LENGTH = 19


@pytest.fixture(scope="module")
def rows():
    rng, records = Random(0), []
    for source, size in SOURCE_SIZES.items():
        for _ in range(size // (MAX_DOC_LENGTH + 1)):
            n_words = rng.randint(1, MAX_DOC_LENGTH)
            records += (source, "w " * n_words), (
                source,
                "w\n" * (MAX_DOC_LENGTH + 1 - n_words),
            )
    return [(doc_id, *row) for doc_id, row in enumerate(records)]


@pytest.fixture(scope="module")
def mix(spark, rows):
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield training_mix(table(spark, rows, DOCUMENTS_SCHEMA))
    spark.conf.unset(config_key)


def test_source_totals_are_within_one_document_of_capped_targets(mix, rows):
    shares = mix.shares().collect()
    sampled_words = Counter()
    for row in shares:
        assert (row.source_size, row.target) == (
            SOURCE_SIZES[row.source],
            TARGETS[row.source],
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_words[row.source] += row.taken

    assert len(shares) == len(rows)
    assert sampled_words == pytest.approx(TARGETS, abs=MAX_DOC_LENGTH)
    assert 15_000 - MAX_DOC_LENGTH < sampled_words.total() <= 15_000


def test_documents_are_scheduled_by_virtual_finish_time(mix):
    schedule = mix.schedule()
    ordered_rows = schedule.orderBy("mix_offset").collect()
    cumulative_words = defaultdict(int)
    for row in ordered_rows:
        cumulative_words[row.source] += row.size
        assert row.finish_time == pytest.approx(
            cumulative_words[row.source] * 15_000 / TARGETS[row.source]
        )
        assert row.epoch == (cumulative_words[row.source] > SOURCE_SIZES[row.source])

    assert [row.finish_time for row in ordered_rows] == sorted(
        row.finish_time for row in ordered_rows
    )
    assert [row.mix_offset + row.size for row in ordered_rows] == [
        *accumulate(r.size for r in ordered_rows)
    ]
    assert "Python" not in get_physical_plan(
        schedule
    ) and "SinglePartition" not in get_physical_plan(schedule)
    assert get_physical_plan(schedule).count("Exchange") == 1


def test_document_text_is_shuffled_once(mix, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    # One exchange shuffles the text; the other shuffles the schedule.
    assert get_physical_plan(mix.rows()).count("Exchange hashpartitioning") == 2


def test_small_budget_sample_depends_on_seed_but_not_partitioning(spark, rows):
    def collect_schedule(documents, seed):
        weight = F.when(F.col("source") == "a", 3).when(F.col("source") == "B", 1)
        return collect_rows(
            SourceMix(documents, weight, budget=0.1, seed=seed).schedule()
        )

    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    baseline = collect_schedule(documents, 0)

    assert (
        baseline
        == collect_schedule(documents.repartition(5), 0)
        != collect_schedule(documents, 1)
    )
    word_counts = {
        source: sum(row[2] for row in baseline if row[1] == source)
        for source in SOURCE_SIZES
    }
    assert word_counts == pytest.approx(
        {"B": 250, "a": 750, "é": 0, None: 0}, abs=MAX_DOC_LENGTH
    )


def test_handles_edge_case_rows(spark):
    rows = [
        (1, "s", None),
        (1, "s", None),
        (2, "blank", " "),
        (None, None, "x"),
        (3, "s", "a b"),
    ]
    rows += [(3, "s", "a b"), (4, "s", "long " * 300_000)]
    documents = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA))

    mix = SourceMix(documents, F.lit(1), budget=5, max_epochs=2)

    expected = [(None, 2), (1, 0), (1, 0), (2, 0), (3, 4), (3, 4), (4, 600_000)]
    assert collect_rows(mix.shares(), "doc_id", "taken") == expected
    assert Counter(collect_rows(mix.rows(), "doc_id", "size")) == {
        (None, "extra"): 2,
        (3, "extra"): 4,
        (4, "extra"): 2,
    }


@pytest.mark.parametrize("rows", [[], [(1, "s", "")]], ids=["no rows", "no words"])
def test_empty_input_returns_empty_mix(spark, rows):
    mix = training_mix(table(spark, rows, DOCUMENTS_SCHEMA))
    assert mix.rows().isEmpty() and mix.shares().count() == len(rows)


def test_schedule_matches_sequential_weighted_fair_queueing(spark):
    rng = Random(1)
    weights = {"a": 4, "b": 2, "c": 1, None: 1}
    sizes = [size for _ in range(64) for size in rng.choice([(1, 3), (2, 2), (3, 1)])]
    rows = [(n, list(weights)[n // 32], "w " * size) for n, size in enumerate(sizes)]
    documents = table(spark, rows, DOCUMENTS_SCHEMA)
    shuffled = documents.orderBy(
        F.xxhash64(F.lit(0), "doc_id", "source", "text")
    ).collect()
    queues = {
        source: [row.doc_id for row in shuffled if row.source == source] * 3
        for source in weights
    }
    cumulative_words, expected = Counter(), []

    def finish_time(source):
        return Fraction(
            cumulative_words[source] + sizes[queues[source][0]], weights[source]
        )

    while True:
        below_target = [
            source
            for source in weights
            if cumulative_words[source] < 32 * weights[source]
        ]
        source = min(below_target or weights, key=finish_time)
        if cumulative_words.total() + sizes[doc_id := queues[source][0]] > 256:
            break
        expected.append(
            (cumulative_words.total(), doc_id, float(8 * finish_time(source)))
        )
        cumulative_words[source] += sizes[queues[source].pop(0)]

    weight = (
        F.when(F.col("source") == "a", 4).when(F.col("source") == "b", 2).otherwise(1)
    )
    schedule = SourceMix(documents, weight, budget=1, max_epochs=3).schedule()

    assert collect_rows(schedule, "mix_offset", "doc_id", "finish_time") == expected
    assert len({time for *_, time in expected}) < 0.9 * len(expected)


def test_preserves_rows_that_differ_only_in_extra_columns(spark):
    rows = [(None, "s", "a b", "en", None), (None, "s", "a b", "fr", None)]
    rows.append((None, "s", "a b", None, "en"))
    documents = table(spark, rows, f"{DOCUMENTS_SCHEMA}, lang string, rest string")
    mixed_df = SourceMix(documents, F.lit(1)).rows()
    assert collect_rows(mixed_df, *documents.columns) == collect_rows(documents)
