"""Placing documents in shards through a permutation-filled lookup table.

This is Maglev hashing (Eisenbud et al., 2016). Every shard gets an equal share of the table to
within one slot, a document's place depends on nothing but its key, and adding or removing a shard
moves few documents between the others. Rows meet built-in functions only.
"""

import json
from collections.abc import Sequence
from hashlib import blake2b
from itertools import cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.columns import word_count

# The table is built in one place and broadcast, so its size is limited: some tens of megabytes.
MAX_SLOTS = 2_000_000


def build_slot_table(shards: Sequence[int], slots: int) -> list[int]:
    """The shard that owns each slot of a table whose size is the prime ``slots``.

    A shard's order of preference begins at a slot of its own and moves on by a step of its own,
    which visits every slot because their number is prime. The shards take turns, each claiming the
    free slot that it prefers most.
    """
    if not 2 <= slots <= MAX_SLOTS or any(
        slots % n == 0 for n in range(2, isqrt(slots) + 1)
    ):
        raise ValueError(f"slots must be a prime of at most {MAX_SLOTS}")
    if not 0 < len(shards) == len(set(shards)) <= slots:
        raise ValueError(
            "give at least one shard, none twice, and no more than there are slots"
        )
    wishes = {shard: _draw("start", shard) % slots for shard in shards}
    steps = {shard: _draw("step", shard) % (slots - 1) + 1 for shard in shards}
    table = [None] * slots
    for shard in islice(cycle(sorted(shards)), slots):
        while table[wishes[shard]] is not None:
            wishes[shard] = (wishes[shard] + steps[shard]) % slots
        table[wishes[shard]] = shard
    return table


def _draw(purpose: str, shard: int) -> int:
    return int.from_bytes(
        blake2b(f"{purpose} {shard}".encode(), digest_size=8).digest()
    )


def assign_shards(
    documents: DataFrame,
    shards: int | Sequence[int] = 64,
    key: Sequence[str] = ("doc_id",),
    slots: int = 65_537,
) -> DataFrame:
    """Add each row's ``slot`` and ``shard``, replacing columns of those names, without a shuffle.

    ``shards`` is their number, or their ids if some have been retired. Allow a hundred ``slots``
    or more for each shard, and keep their number the same when the shards change.

    Every row is placed, whatever its text. Rows with equal ``key`` columns share a shard, and null
    is a value like any other. An empty table stays empty.
    """
    table = build_slot_table(
        range(shards) if isinstance(shards, int) else shards, slots
    )
    owners = F.from_json(F.lit(json.dumps(table)), "array<int>")
    lookup = documents.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(owners).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(*key), F.lit(slots)).cast("int")
    placed = documents.withColumn("slot", slot).drop("shard")
    return placed.join(F.broadcast(lookup), placed["slot"] == lookup["slot"]).drop(
        lookup["slot"]
    )


def write_shards(placed: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet folder with a subfolder for each ``shard``, and describe what it holds.

    A large shard is written by several tasks, as several files. Returns ``shard``, ``n_files``,
    ``n_documents`` and ``n_words`` as read back, for each shard that has rows.
    """
    placed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written = placed.sparkSession.read.schema(placed.schema).parquet(path)
    files = written.groupBy(
        "shard", written.metadataColumn("_metadata")["file_path"]
    ).agg(F.count("*").alias("n_documents"), F.sum(word_count()).alias("n_words"))
    return files.groupBy("shard").agg(
        F.count("*").alias("n_files"),
        F.sum("n_documents").alias("n_documents"),
        F.sum("n_words").alias("n_words"),
    )
