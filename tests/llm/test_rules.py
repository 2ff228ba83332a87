"""Test the quality rules on hand-checked texts, and the rule order in the cascade."""

import re
from random import Random

import pytest

from kerbside.llm.rules import (
    STANDARD_RULES,
    TextMetrics,
    Rule,
    apply_rules,
    blocklist,
    plan_cascade,
)
from tests.llm.support import (
    generate_words,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_rows

WORDS = generate_words(Random(0), 60, "south")
LINES = [" ".join(WORDS[n : n + 6]) for n in range(0, 60, 6)]

# Each text is built to violate exactly one rule.
FAILING_TEXTS = {
    "too_few_words": " ".join(WORDS[:49]),
    "repeated_phrases": " ".join(WORDS + WORDS[:21]),
    "repeated_lines": "\n".join(
        f"menu\nhome\n{word} {word}s {word}o" for word in WORDS
    ),
    "word_length": " ".join(word * 3 for word in WORDS),
    "symbols": " ".join(WORDS) + " <###|###>",
    "few_letters": " ".join(
        f"{w}:0123456789" if n % 2 else str(n) for n, w in enumerate(WORDS)
    ),
    "shouting": " ".join(WORDS).upper(),
    "bullets": "\n".join(f" • {line}" for line in LINES),
    "teasers": "\n".join(f"{line}…" for line in LINES),
}


def test_text_metrics_match_hand_computed_values():
    metrics = TextMetrics("a b c é\n \na b c é\n \n#x y|\x0bz\na b c é\r")
    assert (metrics.n_words, metrics.word_chars, metrics.n_symbols) == (14, 18, 2)
    assert (metrics.n_dup_lines, metrics.n_repeat_words) == (1, 12)
    assert [TextMetrics("a " * size).n_repeat_words for size in (3, 4)] == [0, 4]


@pytest.mark.parametrize("name", FAILING_TEXTS)
def test_failing_text_violates_only_its_target_rule(name):
    assert [
        rule.name
        for rule in STANDARD_RULES
        if rule.rejects(TextMetrics(FAILING_TEXTS[name]))
    ] == [name]


def test_apply_rules_labels_failing_clean_and_edge_case_rows(spark):
    boundary_texts = [
        " ".join(WORDS[:50]),
        " ".join(WORDS + WORDS[:20]),
        " ".join(WORDS) + "######",
    ]
    clean_texts = [*boundary_texts, generate_text(Random(1), 300_000)]
    rows = [
        *enumerate([*FAILING_TEXTS.values(), *clean_texts]),
        (None, None),
        (20, ""),
        (20, ""),
    ]

    labeled_df = apply_rules(
        with_conflicting_columns(table(spark, rows)), report=["n_words"]
    )

    assert collect_rows(labeled_df, "doc_id", "kept", "failed_rule", "annotation") == [
        (None, False, "too_few_words", "extra"),
        *(
            (n, name is None, name, "extra")
            for n, name in enumerate([*FAILING_TEXTS, *[None] * 4])
        ),
        *[(20, False, "too_few_words", "extra")] * 2,
    ]
    assert max(collect_rows(labeled_df, "n_words")) == (300_000,)
    assert get_physical_plan(labeled_df.filter("kept")).count("EvalPython") == 1


def test_cascade_orders_rules_by_rejection_rate_per_cost_and_short_circuits(spark):
    def with_cpu_cost(result, iterations):
        return sum(range(iterations)) >= 0 and result

    rules = [
        Rule("never", lambda metrics: False),
        Rule("dear", lambda metrics: with_cpu_cost(int(metrics.text) < 80, 200_000)),
        Rule("redundant", lambda metrics: with_cpu_cost(int(metrics.text) < 10, 5_000)),
        Rule("cheap", lambda metrics: int(metrics.text) < 50),
    ]
    documents = table(spark, [(n, str(n)) for n in range(100)])

    steps = [
        (step.rule.name, step.selectivity) for step in plan_cascade(documents, rules)
    ]

    assert steps == [("cheap", 0.5), ("dear", 0.6), ("never", 0), ("redundant", 0)]
    failure_counts = apply_rules(documents, rules).groupBy("failed_rule").count()
    assert collect_rows(failure_counts) == [(None, 20), ("cheap", 50), ("dear", 30)]


def test_blocklist_matches_whole_words_case_insensitively():
    rule = blocklist(["Dolt"], allowed=1)
    assert [
        rule.rejects(TextMetrics(text)) for text in ("dolt dolts", "DOLT! dolt,")
    ] == [False, True]


def test_empty_input_returns_no_rows(spark):
    assert apply_rules(table(spark, [])).isEmpty()


def find_violated_rules(text: str) -> set[str]:
    """Return the violated standard rules, evaluating each independently from its definition."""
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    word_chars = len("".join(words))
    trigrams = [words[n : n + 3] for n in range(len(words) - 2)]
    repeated = {
        n + k
        for n, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for k in range(3)
    }
    bullet_lines = [line for line in lines if split_words(line)[0][0] in "-*•‣◦"]
    ellipsis_lines = [
        line for line in lines if split_words(line)[-1].endswith(("...", "…"))
    ]

    def count_chars(char_class):
        return len(re.findall(f"[{char_class}]", text))

    checks = {
        "too_few_words": len(words) < 50,
        "repeated_phrases": len(repeated) > len(words) / 2,
        "repeated_lines": sum(line in lines[:n] for n, line in enumerate(lines))
        > len(lines) / 2,
        "word_length": word_chars < 3 * len(words) or word_chars > 10 * len(words),
        "symbols": count_chars("#*$%&|<>") > len(words) / 10,
        "few_letters": count_chars(r"!-@\[-`{-~") > word_chars / 2,
        "shouting": count_chars("A-Z") > count_chars("a-z")
        and count_chars("A-Z") > len(text) / 4,
        "bullets": 10 * len(bullet_lines) > 9 * len(lines),
        "teasers": 10 * len(ellipsis_lines) > 3 * len(lines),
    }
    return {name for name, violated in checks.items() if violated}


def test_cascade_matches_exhaustive_rule_evaluation(spark):
    rng = Random(2)
    parts = [*FAILING_TEXTS.values(), *[" ".join(WORDS[::-1])] * 2]
    texts = [
        rng.choice(" \n\t").join(part[rng.randrange(99) :] for part in sampled_parts)
        for sampled_parts in (rng.sample(parts, rng.randint(1, 3)) for _ in range(300))
    ]

    labeled_rows = collect_rows(
        apply_rules(table(spark, list(enumerate(texts))), sample_rows=30)
    )

    for _, text, kept, failed_rule in labeled_rows:
        assert failed_rule in (find_violated_rules(text) or {None}) and kept == (
            failed_rule is None
        )
    assert len({failed_rule for *_, failed_rule in labeled_rows}) > 6
