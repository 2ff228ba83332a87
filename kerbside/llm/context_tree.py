"""A byte-level context-tree weighting model (Willems, Shtarkov and Tjalkens, 1995; Volf, 2002).

A byte is decomposed into eight binary decisions, and each of the 255 possible decisions has a tree
of its observed contexts: the previous byte, the previous two, and so on. Every node mixes the
Krichevsky-Trofimov (KT) estimate of its own bits with the product of its children's probabilities.
The probability of a bit is therefore a mixture over all depths, in which a long context gains
weight only to the extent that it fits the training texts better than a short one.

Subtrees are partitioned by their two-byte context and weighted by the task that owns them. Only the
top two levels, at most 65,535 nodes regardless of corpus size, are collected to the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import lgamma, log, log2, pi
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.llm.relay import Entries, Solver
from kerbside.llm.words import run_starts

# Start-of-text and end-of-text sentinels. Neither byte occurs in valid UTF-8.
START, END = b"\xfe", b"\xff"

_WHITESPACE_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")

_BRANCH_SCHEMA = "node long, zeros double, ones double, log_weighted double"


@dataclass(frozen=True)
class ContextTree:
    """A model for ``score_texts`` that predicts each byte from up to ``depth`` preceding bytes.

    A text is encoded as its UTF-8 words, each followed by one space, plus an end sentinel. This
    gives ``n_bytes`` symbols, whose log10 probability is ``score`` and whose mean code length is
    ``bits_per_byte``. The model is not updated during scoring. Untrained, it uses 8 bits per byte.

    A two-byte context has at most 256 ** (depth - 1) distinct events. This bounds the work per task
    at the default depth; at greater depths, the most frequent context must still fit in one task.
    """

    depth: int = 4

    columns = "n_bytes long, score double, bits_per_byte double"

    def __post_init__(self):
        if not 2 <= self.depth <= 7:
            raise ValueError("depth must be from 2 to 7")

    def events(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return an event key for each byte and the number of events in each text.

        A key packs the byte into its high bits and the context into its low bits.
        """
        padding = START * self.depth
        encoded = texts.cast(pa.large_binary()).to_pylist()
        content = (
            padding + (b" " + END + padding).join(encoded) + b" " + END + START * 8
        )
        octets = np.frombuffer(content.translate(_WHITESPACE_TO_SPACE), np.uint8)
        is_space = octets == ord(" ")
        octets = octets[~(is_space & np.roll(is_space | (octets == ord(START)), 1))]
        windows = np.ndarray(len(octets) - 7, "<u8", octets, strides=1)
        symbols = octets[self.depth :][: len(windows)]
        is_coded = symbols != ord(START)
        lengths = np.diff(np.flatnonzero(symbols[is_coded] == ord(END)), prepend=-1)
        return windows[is_coded] & np.uint64(256 ** (self.depth + 1) - 1), lengths

    def route(self, keys: np.ndarray) -> np.ndarray:
        """Return each event's partition key: the two preceding bytes that identify its subtree."""
        return keys >> 8 * (self.depth - 2) & 0xFFFF

    def fit(self, totals: DataFrame) -> Solver:
        """Fit the top two levels and return a solver for a partition's log10 event probabilities."""
        stats_df = totals.groupBy("owner").applyInArrow(
            lambda t: self._report(t), _BRANCH_SCHEMA
        )
        summed = stats_df.groupBy("node").sum("zeros", "ones", "log_weighted").toArrow()
        nodes, *counts, log_children = (
            col.to_numpy() for col in summed.sort_by("node").columns
        )
        depth_one = _Level.weighed(
            nodes.astype(np.uint64), np.stack(counts, axis=1), log_children
        )
        roots = _Level.weighed(*depth_one.by_parent())

        def compute_log_probabilities(events: Entries) -> np.ndarray:
            total = np.zeros(len(events.keys))
            for levels, leaves, bits in self._subtrees(events):
                total += np.log10(
                    _mixture_probabilities([*levels, depth_one, roots])[leaves, bits]
                )
            return total

        return compute_log_probabilities

    def describe(self, log_probs: np.ndarray, lengths: np.ndarray) -> list[np.ndarray]:
        """Aggregate per-event ``log_probs`` into ``columns`` for texts of the given ``lengths``."""
        score = np.add.reduceat(log_probs, np.cumsum(lengths) - lengths)
        return [lengths, score, -score * log2(10) / lengths]

    def _report(self, totals: pa.Table) -> pa.Table:
        """Compute partial aggregates for the depth-1 parents of one partition's subtrees."""
        [events] = Entries.unpacked(totals)
        partials = (levels[-1].by_parent() for levels, _, _ in self._subtrees(events))
        nodes, counts, log_children = map(np.concatenate, zip(*partials))
        names = ["node", "zeros", "ones", "log_weighted"]
        return pa.table(
            [nodes.astype(np.int64), counts[:, 0], counts[:, 1], log_children], names
        )

    def _subtrees(
        self, events: Entries
    ) -> Iterator[tuple[list["_Level"], np.ndarray, np.ndarray]]:
        """Yield, per bit position, the levels (leaves first) and each event's leaf and bit."""
        symbols, contexts = np.divmod(events.keys, np.uint64(256**self.depth))
        for bit_index in range(8):
            decisions = (256 | symbols) >> bit_index + 1
            bits = (symbols >> bit_index & 1).astype(np.intp)
            nodes, leaves = np.unique(
                decisions << 8 * self.depth | contexts, return_inverse=True
            )
            counts = np.bincount(
                2 * leaves + bits, events.values, 2 * len(nodes)
            ).reshape(-1, 2)
            levels = [
                _Level(nodes, counts, _log_kt_estimate(counts), np.ones(len(nodes)))
            ]
            for _ in range(self.depth - 2):
                levels.append(_Level.weighed(*levels[-1].by_parent()))
            yield levels, leaves, bits


class _Level(NamedTuple):
    """The sorted nodes at one tree depth.

    A node key packs the decision into its high bits, followed by the context, oldest byte lowest.
    ``trust`` is the fraction of a node's weighted probability that comes from its own KT estimate.
    """

    nodes: np.ndarray
    counts: np.ndarray
    log_weighted: np.ndarray
    trust: np.ndarray

    @classmethod
    def weighed(
        cls, nodes: np.ndarray, counts: np.ndarray, log_children: np.ndarray
    ) -> "_Level":
        log_kt = _log_kt_estimate(counts)
        log_total = np.logaddexp(log_kt, log_children)
        return cls(nodes, counts, log_total - log(2), np.exp(log_kt - log_total))

    def by_parent(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the parent nodes and the sums of their children's counts and log probabilities."""
        starts = run_starts(parents := self.nodes >> 8)
        sums = (
            np.add.reduceat(values, starts)
            for values in (self.counts, self.log_weighted)
        )
        return parents[starts], *sums


def _mixture_probabilities(levels: list[_Level]) -> np.ndarray:
    """Return the probabilities of a 0 and a 1 at each leaf, given all levels, leaves first."""
    mixture = 0
    for height, level in enumerate(levels):
        ancestor_idx = np.searchsorted(level.nodes, levels[0].nodes >> 8 * height)
        counts = level.counts[ancestor_idx]
        weight = level.trust[ancestor_idx, None]
        estimate = (counts + 0.5) / (counts[:, :1] + counts[:, 1:] + 1)
        mixture = weight * estimate + (1 - weight) * mixture
    return mixture


def _log_kt_estimate(counts: np.ndarray) -> np.ndarray:
    """Return the log Krichevsky-Trofimov probability of a sequence with the given bit counts."""
    zeros, ones = counts.T
    gamma_args = np.stack([zeros + 0.5, ones + 0.5, zeros + ones + 1])
    unique_args, inverse = np.unique(gamma_args, return_inverse=True)
    lgamma_zeros, lgamma_ones, lgamma_total = np.fromiter(
        map(lgamma, unique_args), float
    )[inverse]
    return lgamma_zeros + lgamma_ones - lgamma_total - log(pi)
