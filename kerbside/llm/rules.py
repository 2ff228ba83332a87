"""Heuristic quality rules, run as a short-circuit cascade.

Each rule's cost and rejection rate are estimated from a sample. The rules then run in order of
rejections per second, and evaluation of a text stops at the first rule it fails. The order affects
the cost and which failed rule is reported, but never whether the text passes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from copy import copy
from dataclasses import dataclass
from functools import cached_property
from string import ascii_lowercase, ascii_uppercase, digits, punctuation
from time import thread_time

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.batches import annotate


@dataclass
class TextMetrics:
    """Lazily computed metrics for one text, used by the quality rules."""

    text: str

    @cached_property
    def encoded(self) -> bytes:
        """The text as UTF-8 bytes, whose methods recognise only ASCII whitespace."""
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        """The words, split on ASCII whitespace."""
        return self.encoded.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.encoded.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        """The number of words."""
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.text) - self.count_of(" \t\n\v\f\r")

    @cached_property
    def n_symbols(self) -> int:
        """The number of symbols typical of markup and tables."""
        return self.count_of("#*$%&|<>")

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by repeated trigrams, including their first occurrences."""
        first_seen, covered = {}, set()
        for index, trigram in enumerate(
            zip(self.words, self.words[1:], self.words[2:])
        ):
            if (first := first_seen.setdefault(trigram, index)) != index:
                covered.update(
                    (first, first + 1, first + 2, index, index + 1, index + 2)
                )
        return len(covered)

    def count_of(self, chars: str) -> int:
        """Count occurrences of any of the given ASCII characters."""
        return len(self.encoded) - len(self.encoded.translate(None, chars.encode()))


@dataclass(frozen=True)
class Rule:
    """A named predicate for rejecting a text."""

    name: str
    rejects: Callable[[TextMetrics], bool]


@dataclass(frozen=True)
class CascadeStep:
    """A rule, its CPU seconds per text, and its rejection rate on texts that pass earlier steps."""

    rule: Rule
    seconds: float
    selectivity: float


def _line_fraction(text: TextMetrics, predicate: Callable[[bytes], bool]) -> float:
    return sum(predicate(line.strip()) for line in text.lines) / max(len(text.lines), 1)


_BULLETS = tuple(bullet.encode() for bullet in "-*•‣◦")
_ELLIPSES = b"...", "…".encode()

# Adapted from the filters of Rae et al. (2021), excluding the English-specific ones.
STANDARD_RULES = (
    Rule("too_few_words", lambda text: text.n_words < 50),
    Rule("repeated_phrases", lambda text: 2 * text.n_repeat_words > text.n_words),
    Rule("repeated_lines", lambda text: 2 * text.n_dup_lines > len(text.lines)),
    Rule(
        "word_length",
        lambda text: not 3 * text.n_words <= text.word_chars <= 10 * text.n_words,
    ),
    Rule("symbols", lambda text: 10 * text.n_symbols > text.n_words),
    Rule(
        "few_letters",
        lambda text: 2 * text.count_of(digits + punctuation) > text.word_chars,
    ),
    Rule(
        "shouting",
        lambda text: (
            text.count_of(ascii_uppercase)
            > max(text.count_of(ascii_lowercase), len(text.text) / 4)
        ),
    ),
    Rule(
        "bullets",
        lambda text: _line_fraction(text, lambda line: line.startswith(_BULLETS)) > 0.9,
    ),
    Rule(
        "teasers",
        lambda text: _line_fraction(text, lambda line: line.endswith(_ELLIPSES)) > 0.3,
    ),
)


def blocklist(words: Iterable[str], allowed: int = 0) -> Rule:
    """Build a rule that rejects texts with more than ``allowed`` blocked words, such as insults."""
    blocked_words = {word.casefold() for word in words}

    def exceeds_limit(text: TextMetrics) -> bool:
        normalised_words = (
            word.strip(punctuation) for word in text.text.casefold().split()
        )
        return sum(word in blocked_words for word in normalised_words) > allowed

    return Rule("blocklist", exceeds_limit)


def plan_cascade(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> list[CascadeStep]:
    """Order ``rules`` by profiling them on a random sample of about ``sample_rows`` documents.

    Each step greedily selects the rule that rejects the most remaining texts per second, so
    redundant rules run later. Ties preserve the input order. Metrics in ``report`` are always
    computed, so they do not count towards a rule's cost.
    """

    def profile_rules(texts: pa.Array) -> Iterator[tuple]:
        for text in texts.to_pylist():
            base_metrics = TextMetrics(text)
            for name in report:
                getattr(base_metrics, name)
            verdicts, seconds = [], []
            for rule in rules:
                metrics = copy(base_metrics)
                start = thread_time()
                verdicts.append(bool(rule.rejects(metrics)))
                seconds.append(thread_time() - start)
            yield verdicts, seconds

    fraction = min(1.0, sample_rows / max(documents.count(), 1))
    sample_df = documents.select("text").sample(fraction, seed=0)
    outcomes = (
        annotate(
            sample_df, profile_rules, "verdicts array<boolean>, seconds array<double>"
        )
        .groupBy("verdicts")
        .agg(
            F.count("*").alias("texts"),
            F.array(*(F.sum(F.col("seconds")[i]) for i in range(len(rules)))).alias(
                "seconds"
            ),
        )
        .collect()
    )
    n_sampled = max(sum(outcome.texts for outcome in outcomes), 1)
    costs = {
        i: max(sum(outcome.seconds[i] for outcome in outcomes) / n_sampled, 1e-9)
        for i in range(len(rules))
    }
    steps = []
    while costs:
        n_remaining = max(sum(outcome.texts for outcome in outcomes), 1)
        rejection_rates = {
            i: sum(o.texts for o in outcomes if o.verdicts[i]) / n_remaining
            for i in costs
        }
        best = max(costs, key=lambda i: rejection_rates[i] / costs[i])
        steps.append(CascadeStep(rules[best], costs.pop(best), rejection_rates[best]))
        outcomes = [outcome for outcome in outcomes if not outcome.verdicts[best]]
    return steps


def apply_rules(
    documents: DataFrame,
    rules: Sequence[Rule] = STANDARD_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Add ``kept``, ``failed_rule`` (null if all rules pass) and the metrics named in ``report``.

    Each row is evaluated only on its full text, so duplicate rows get the same result and nulls in
    other columns have no effect. Null text is treated as empty. A value exactly at a rule's
    threshold passes. Existing columns with the same names are overwritten, and empty input
    produces empty output.
    """
    cascade = [
        step.rule for step in plan_cascade(documents, rules, report, sample_rows)
    ]

    def evaluate_batch(texts: pa.Array) -> Iterator[tuple]:
        for text in map(TextMetrics, texts.to_pylist()):
            failed_rule = next(
                (rule.name for rule in cascade if rule.rejects(text)), None
            )
            yield *(
                getattr(text, name) for name in report
            ), failed_rule is None, failed_rule

    fields = [
        *(f"{name} long" for name in report),
        "kept boolean",
        "failed_rule string",
    ]
    return annotate(documents, evaluate_batch, ", ".join(fields))
