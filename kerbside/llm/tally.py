"""Count hashed n-grams across all blocks of a corpus and return the totals to each block.

One row per n-gram would shuffle many times the size of the corpus. Instead, each block
pre-aggregates its n-grams and sends them in packed messages, at about four bytes per n-gram. Only
those that occur more than once are sent back. Even a very common n-gram costs one entry per block.
"""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbside.llm.words import run_starts

# Maximum number of messages per block, chosen so that each holds dozens of entries.
# With more blocks than this, aggregation takes two shuffles, or three beyond 1,000 TB.
FAN_OUT = 1 << 14

# Message schema: 32 bits per entry in each binary column. Heads and counts vary little, so they
# compress well.
PARCELS = "sender int, receiver int, heads binary, tails binary, counts binary"

# Size of the membership prefilter. Most n-grams are unique and can be ruled out without a search.
_SIEVE = 1 << 22


class NgramCounter:
    """Count n-grams over ``n_blocks``: ``report`` emits local counts, ``answers`` returns totals.

    Each n-gram is identified by a fingerprint whose head (the high 32 bits) is its final
    aggregation group. Larger corpora use more groups, not larger ones. About one n-gram in several
    thousand has a fingerprint collision and gets the combined count, so frequencies are never
    underestimated and are consistent across blocks.
    """

    def __init__(self, n_blocks: int):
        n_shuffles = max(ceil(log(n_blocks, FAN_OUT)), 1)
        fan_out = ceil(n_blocks ** (1 / n_shuffles))
        self._groups, *self._salts = (fan_out**n for n in range(n_shuffles, -1, -1))

    def report(self, block: int, hashes: np.ndarray) -> pa.Table:
        """Pre-aggregate a block's 64-bit n-gram hashes into messages in the ``PARCELS`` schema."""
        local_counts = _Counts(
            *np.unique(self._fingerprints(hashes), return_counts=True)
        )
        return local_counts.sent(block, self._salts[0])

    def answers(self, messages_df: DataFrame, level: int = 1) -> DataFrame:
        """Return the messages with global totals, dropping entries that occur only once."""
        by_receiver = messages_df.groupBy("receiver")
        if level == len(self._salts):
            return by_receiver.applyInArrow(
                lambda group: _Counts.sum_of(group).answer(group), PARCELS
            )

        def merge_and_forward(group: pa.Table) -> pa.Table:
            return _Counts.sum_of(group).sent(
                group["receiver"][0].as_py(), self._salts[level]
            )

        totals_df = self.answers(
            by_receiver.applyInArrow(merge_and_forward, PARCELS), level + 1
        )
        return by_receiver.cogroup(totals_df.groupBy("sender")).applyInArrow(
            lambda group, responses: _Counts.sum_of(responses).answer(group), PARCELS
        )

    def frequencies(self, responses: pa.Table, hashes: np.ndarray) -> np.ndarray:
        """Look up the global counts of a block's ``hashes`` in the responses to its messages."""
        return _Counts.sum_of(responses).of(self._fingerprints(hashes))

    def _fingerprints(self, hashes: np.ndarray) -> np.ndarray:
        heads = (hashes >> 32) * np.uint64(self._groups) >> 32
        return (heads << 32 | hashes & 0xFFFFFFFF).view(np.int64)


@dataclass
class _Counts:
    """Sorted distinct fingerprints and their counts."""

    fingerprints: np.ndarray
    counts: np.ndarray

    @classmethod
    def sum_of(cls, messages: pa.Table) -> "_Counts":
        _, fingerprints, counts = _unpack_counts(messages)
        fingerprints, inverse = np.unique(fingerprints, return_inverse=True)
        return cls(fingerprints, np.bincount(inverse, counts).clip(max=2**32 - 1))

    def of(self, queries: np.ndarray) -> np.ndarray:
        """Look up the count of each fingerprint, defaulting to 1 if it is absent."""
        repeated = self.fingerprints[self.counts > 1]
        counts = self.counts[self.counts > 1]
        prefilter = np.zeros(_SIEVE, bool)
        prefilter[repeated & (_SIEVE - 1)] = True
        candidates = np.flatnonzero(prefilter[queries & (_SIEVE - 1)])
        indices = np.searchsorted(repeated[:-1], queries[candidates])
        result = np.ones(len(queries), np.uint32)
        result[candidates] = np.where(
            repeated[indices] == queries[candidates], counts[indices], 1
        )
        return result

    def sent(self, sender: int, n_salts: int) -> pa.Table:
        """Pack counts into messages routed by ranges of ``n_salts`` heads and salted by sender."""
        receivers = (self.fingerprints >> 32) // n_salts * n_salts + sender % n_salts
        return _pack_counts(sender << 32 | receivers, self.fingerprints, self.counts)

    def answer(self, messages: pa.Table) -> pa.Table:
        routes, fingerprints, _ = _unpack_counts(messages)
        totals = self.of(fingerprints)
        return _pack_counts(
            *(entries[totals > 1] for entries in (routes, fingerprints, totals))
        )


def _pack_counts(
    routes: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack one message per run of entries with the same route (``sender << 32 | receiver``)."""
    starts = run_starts(routes)
    offsets = pa.py_buffer((4 * np.append(starts, len(routes))).astype(np.int32))

    def to_binary_column(values: np.ndarray) -> pa.Array:
        data_buffer = pa.py_buffer(values.astype(np.uint32))
        return pa.Array.from_buffers(
            pa.binary(), len(starts), [None, offsets, data_buffer]
        )

    return pa.table(
        {
            "sender": (routes[starts] >> 32).astype(np.int32),
            "receiver": routes[starts].astype(np.int32),
            "heads": to_binary_column(fingerprints >> 32),
            "tails": to_binary_column(fingerprints),
            "counts": to_binary_column(counts),
        }
    )


def _unpack_counts(messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack messages into the route, fingerprint and count of every entry."""
    packed = [messages[name].to_pylist() for name in ("heads", "tails", "counts")]
    heads, tails, counts = (
        np.frombuffer(b"".join(column), np.uint32) for column in packed
    )
    routes = (
        messages["sender"].to_numpy().astype(np.int64) << 32
        | messages["receiver"].to_numpy()
    )
    sizes = np.array([len(entries) // 4 for entries in packed[0]], int)
    return np.repeat(routes, sizes), heads.astype(np.int64) << 32 | tails, counts
