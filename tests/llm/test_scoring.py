"""Compare language-model scores with pure-Python reference implementations on synthetic texts."""

import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside.llm.context_tree import ContextTree
from kerbside.llm.queries import text_likelihoods
from kerbside.llm.scoring import WordCounts, count_events, score_texts
from tests.llm.support import (
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def tokenize(text) -> list[str]:
    return split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))


def extract_bit_contexts(text, depth):
    """Yield (bit prefix of the current byte, preceding bytes in reverse, bit) for each bit."""
    content = (
        b"\xfe" * depth
        + "".join(f"{word} " for word in tokenize(text)).encode()
        + b"\xff"
    )
    for offset in range(depth, len(content)):
        bits = f"{content[offset]:08b}"
        yield from (
            (bits[:n], content[offset - depth : offset][::-1], bits[n])
            for n in range(8)
        )


def weighted(seen: list[tuple[bytes, str]]) -> Fraction:
    """Recursively compute the context-tree weighted probability of a (context, bit) sequence."""
    counts = Counter()
    estimate = Fraction(1)
    children = defaultdict(list)
    for context, bit in seen:
        estimate *= Fraction(2 * counts[bit] + 1, 2 * counts.total() + 2)
        counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted, children.values()))) / 2
        if children
        else estimate
    )


def exact_score(text, training_texts, depth) -> float:
    trees = defaultdict(list)
    for training_text in training_texts:
        for prefix, context, bit in extract_bit_contexts(training_text, depth):
            trees[prefix].append((context, bit))
    training_probs = {prefix: weighted(seen) for prefix, seen in trees.items()}
    return sum(
        math.log10(
            weighted([*trees[prefix], (context, bit)]) / training_probs.get(prefix, 1)
        )
        for prefix, context, bit in extract_bit_contexts(text, depth)
    )


@pytest.mark.parametrize("depth", [2, 4, 7])
def test_scores_match_weighted_probability_ratios(spark, depth):
    texts = [
        "abab abab ABAB abba",
        "\tbaña  ñaña\n",
        None,
        "abab baña",
        "ab zq",
        " ",
        "Ñ 中 abab",
    ]
    documents = table(spark, list(enumerate(texts)))

    scored_df = score_texts(documents, F.col("doc_id") < 4, [ContextTree(depth)])

    expected = [
        (n, n >= 4, exact_score(text, texts[:4], depth)) for n, text in enumerate(texts)
    ]
    assert_same_rows(collect_rows(scored_df, "doc_id", "held_out", "score"), expected)


def test_text_likelihoods_match_unigram_reference_and_compress_held_out_texts(
    spark, samples
):
    documents = pq.read_table(samples / "sf0.01" / "documents.parquet").to_pylist()
    tokens = {row["doc_id"]: [*tokenize(row["text"]), None] for row in documents}
    held_out = {doc_id for doc_id in tokens if crc32(str(doc_id).encode()) % 7 == 2}
    counts = Counter(
        token
        for n, doc_tokens in tokens.items()
        if n not in held_out
        for token in doc_tokens
    )
    smoothed_total = counts.total() + len(counts) + 1

    scored_df = text_likelihoods(spark, samples / "sf0.01")
    rows = scored_df.collect()

    expected = [
        (
            n,
            n in held_out,
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
            counts.total(),
        )
        + (
            sum(
                math.log10((counts[token] + 1) / smoothed_total) for token in doc_tokens
            ),
        )
        for n, doc_tokens in tokens.items()
    ]
    assert_same_rows([row[:6] for row in rows], expected)
    held_out_bpb = sorted(row.bits_per_byte for row in rows if row.held_out)
    assert held_out_bpb[len(held_out_bpb) // 2] < 3
    assert "Broadcast" not in get_physical_plan(scored_df)


def test_scores_are_independent_of_batching_and_fan_in(spark, setting):
    rng = Random(1)
    rows = [(n, generate_text(rng, 30)) for n in range(20)] + [
        (7, "the same row again")
    ] * 10
    documents = table(spark, rows)
    is_training = F.col("doc_id") % 3 > 0
    expected = collect_rows(
        score_texts(documents.coalesce(1), is_training, [WordCounts(), ContextTree()])
    )

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    batched_df = score_texts(
        documents, is_training, [WordCounts(), ContextTree()], 1, fan_in=3
    )

    assert_same_rows(collect_rows(batched_df), expected)


def test_incremental_counts_match_full_retraining(spark, tmp_path):
    rng = Random(4)
    models = [WordCounts(), ContextTree()]
    first_batch, second_batch, new_batch = (
        [(n, generate_text(rng, 30, language)) for n in range(start_id, start_id + 9)]
        + [(start_id + 9, None)]
        for start_id, language in ((0, "north"), (10, "south"), (20, "north"))
    )
    for batch in (first_batch, first_batch, second_batch):
        count_events(table(spark, batch), models).write.parquet(
            str(tmp_path), mode="append"
        )
    stored_counts = spark.read.parquet(str(tmp_path))
    is_training = F.col("doc_id") < 22

    scored_df = score_texts(
        table(spark, new_batch), is_training, models, learnt=stored_counts
    )

    retrained_df = score_texts(
        table(spark, first_batch * 2 + second_batch + new_batch), is_training, models
    )
    assert_same_rows(
        collect_rows(scored_df), collect_rows(retrained_df.filter("doc_id >= 20"))
    )
    assert count_events(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="depth=3"):
        score_texts(
            table(spark, new_batch), models=[ContextTree(depth=3)], learnt=stored_counts
        )


def test_training_language_compresses_better_and_probabilities_sum_below_one(spark):
    rng = Random(2)
    training_texts = [generate_text(rng, 200) for _ in range(30)]
    in_domain = generate_text(rng, 200)
    out_of_domain = [
        "".join(rng.sample(in_domain, len(in_domain))),
        generate_text(rng, 200, "south"),
    ]
    short_texts = [
        "".join(letters) for n in range(4) for letters in product("skul", repeat=n)
    ]
    documents = table(
        spark,
        list(enumerate([*training_texts, in_domain, *out_of_domain, *short_texts])),
    )

    scored_rows = collect_rows(score_texts(documents, F.col("doc_id") < 30))[30:]

    assert all(2 * scored_rows[0][4] < other[4] for other in scored_rows[1:3])
    assert sum(10 ** row[3] for row in scored_rows[3:]) < 1


def test_handles_edge_case_rows(spark):
    long_text = generate_text(Random(3), 300_000)
    rows = [
        (None, "Sk ul"),
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, long_text),
        (4, long_text),
        (5, "sk\tUL "),
    ]
    documents = with_conflicting_columns(table(spark, rows))

    null_id_row, *blank_rows, long_row, duplicate_row, last_row = (
        row[2:] for row in collect_rows(score_texts(documents))
    )

    assert (
        blank_rows == [blank_rows[0]] * 3
        and blank_rows[0][0] == 1
        and null_id_row == last_row
    )
    assert long_row == duplicate_row and long_row[0] == len(long_text.encode()) + 2
    untrained_df = score_texts(
        documents, F.lit(None).cast("boolean"), [WordCounts(), ContextTree()]
    )
    metrics = collect_rows(
        untrained_df, "held_out", "n_known", "base_score", "bits_per_byte"
    )
    assert_same_rows(metrics, [(True, 0, 0.0, 8.0)] * len(rows))
    assert score_texts(table(spark, []), models=[WordCounts(), ContextTree()]).isEmpty()
