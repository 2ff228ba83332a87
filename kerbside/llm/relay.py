"""Tree aggregation of 64-bit key counts across blocks, with per-key results sent back to each block.

Keys are sent in serialised messages from a ``sender`` to their ``owner`` partition. Each key takes
one entry per block regardless of its frequency, and no task receives from more than ``FAN_IN``
senders: above that limit, intermediate relays merge the messages and route the responses back.
"""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.words import run_starts, mix64
from kerbside.scratch import staged

FAN_IN = 512

# With more owners than this, messages would hold too few keys to justify the per-row overhead.
MAX_OWNERS = 1 << 14

MESSAGE_SCHEMA = "sender long, owner long, keys binary, values binary"

# Maps an owner's keys and their total counts to one value per key.
Solver = Callable[["Entries"], np.ndarray]


class Entries(NamedTuple):
    """Sorted, distinct 64-bit keys and their numeric values."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def sum_of(cls, parts: Sequence["Entries"]) -> "Entries":
        """Merge ``parts``, summing values by key."""
        keys, values = map(np.concatenate, zip(*parts))
        order = np.argsort(keys, kind="stable")
        starts = run_starts(keys := keys[order])
        return cls(keys[starts], np.add.reduceat(values[order], starts))

    @classmethod
    def unpacked(cls, rows: pa.Table | pa.RecordBatch) -> list["Entries"]:
        """Deserialise each row's entries from the columns produced by ``packed``."""
        return [
            cls(
                np.frombuffer(keys.as_buffer(), np.uint64),
                np.frombuffer(values.as_buffer()),
            )
            for keys, values in zip(rows["keys"], rows["values"])
        ]

    def packed(self) -> dict[str, bytes]:
        """Serialise to one row with binary ``keys`` and ``values`` columns."""
        return {
            "keys": self.keys.tobytes(),
            "values": self.values.astype(float).tobytes(),
        }


class BlockExchange:
    """Aggregates key counts across blocks. Each row of ``counts`` holds a ``block`` and its entries.

    Keys with the same ``partition_key`` get the same owner. ``totals`` is a materialised table with
    one row of entries per owner, and grows with the number of distinct keys.
    """

    def __init__(
        self,
        counts: DataFrame,
        n_blocks: int,
        partition_key: Callable[[np.ndarray], np.ndarray],
        fan_in: int = FAN_IN,
    ):
        n_owners = min(max(n_blocks, 1), MAX_OWNERS)

        def build_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, entries in zip(
                    batch["block"].to_pylist(), Entries.unpacked(batch)
                ):
                    yield from _partition_by_owner(
                        block, entries, mix64(partition_key(entries.keys)) % n_owners
                    )

        self._levels = []
        messages_df = counts.mapInArrow(build_messages, MESSAGE_SCHEMA)
        n_relays = max(n_blocks, 2)
        while n_relays > 1:
            n_relays = -(-n_relays // fan_in)
            self._levels.append(
                messages_df.withColumn("relay", F.pmod(F.xxhash64("sender"), n_relays))
            )
            merged_df = (
                self._levels[-1]
                .groupBy("owner", "relay")
                .applyInArrow(_merge_messages, MESSAGE_SCHEMA)
            )
            messages_df = staged(merged_df)
        self.totals = messages_df

    def answers(self, solver: Solver) -> DataFrame:
        """Return the blocks' ``MESSAGE_SCHEMA`` rows with counts replaced by ``solver`` results."""

        def apply_solver(totals: pa.Table) -> pa.Table:
            [entries] = Entries.unpacked(totals)
            return _with_values(totals, [solver(entries)])

        responses_df = self.totals.groupBy("owner").applyInArrow(
            apply_solver, MESSAGE_SCHEMA
        )
        for messages_df in reversed(self._levels):
            requests = messages_df.groupBy("owner", "relay")
            responses_df = requests.cogroup(
                responses_df.groupBy("owner", "sender")
            ).applyInArrow(_build_responses, MESSAGE_SCHEMA)
        return responses_df


def _partition_by_owner(
    sender: int, entries: Entries, owners: np.ndarray
) -> list[pa.RecordBatch]:
    order = np.argsort(owners, kind="stable")
    messages = [
        {"sender": sender, "owner": int(owners[indices[0]])}
        | Entries(entries.keys[indices], entries.values[indices]).packed()
        for indices in np.split(order, run_starts(owners[order]))[1:]
    ]
    return pa.Table.from_pylist(messages).to_batches()


def _merge_messages(parcels: pa.Table) -> pa.Table:
    header = {
        "sender": parcels["relay"][0].as_py(),
        "owner": parcels["owner"][0].as_py(),
    }
    return pa.Table.from_pylist(
        [header | Entries.sum_of(Entries.unpacked(parcels)).packed()]
    )


def _build_responses(parcels: pa.Table, answer: pa.Table) -> pa.Table:
    [lookup] = Entries.unpacked(answer)
    request_indices = (
        np.searchsorted(lookup.keys, request.keys)
        for request in Entries.unpacked(parcels)
    )
    return _with_values(
        parcels, [lookup.values[indices] for indices in request_indices]
    )


def _with_values(parcels: pa.Table, values: list[np.ndarray]) -> pa.Table:
    serialised = pa.array([array.tobytes() for array in values], pa.binary())
    return parcels.select(["sender", "owner", "keys"]).append_column(
        "values", serialised
    )
