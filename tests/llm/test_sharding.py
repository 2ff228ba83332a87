"""Test slot table balance and stability, and the assignment of documents to shards."""

from collections import Counter
from hashlib import blake2b

import pytest
from xxhash import xxh64_digest

from kerbside.llm import sharding
from kerbside.llm.sharding import assign_shards, build_slot_table, write_shards
from tests.llm.support import get_physical_plan, table, with_conflicting_columns
from tests.support import collect_rows


def test_slots_are_assigned_round_robin_in_preference_order(monkeypatch):
    # Maglev example from Eisenbud et al.: offsets 3, 0, 3 and skips 4, 2, 1 with seven slots.
    stub_hashes = {"start": [3, 0, 3], "step": [3, 1, 0]}
    monkeypatch.setattr(
        sharding, "_draw", lambda purpose, shard: stub_hashes[purpose][shard]
    )
    assert build_slot_table([0, 1, 2], 7) == [1, 0, 1, 0, 2, 2, 0]
    assert build_slot_table([0, 2], 7) == [0, 0, 0, 0, 2, 2, 2]


def test_slot_table_is_balanced_and_stable_under_shard_removal():
    before = build_slot_table(range(50), 65_537)
    after = build_slot_table(range(1, 50), 65_537)
    assert set(Counter(before).values()) == {1310, 1311}
    assert sum(old not in (0, new) for old, new in zip(before, after)) < 0.01 * len(
        before
    )


@pytest.mark.parametrize(
    "shards, slots", [([0], 9), ([], 7), ([1, 1], 7), (range(8), 7)]
)
def test_build_slot_table_rejects_invalid_arguments(shards, slots):
    with pytest.raises(ValueError):
        build_slot_table(shards, slots)


def test_assigns_every_row_by_slot_table_without_shuffle(spark):
    rows = [(n, "text") for n in range(4000)] + [
        (None, None),
        (None, ""),
        (7, "long " * 500_000),
    ]

    sharded_df = assign_shards(
        with_conflicting_columns(table(spark, rows)), shards=4, slots=503
    )

    actual = collect_rows(sharded_df, "doc_id", "slot", "shard")
    slot_table = build_slot_table(range(4), 503)
    assert len(actual) == len(rows) and len(set(actual)) == 4001
    assert all(slot_table[slot] == shard for _, slot, shard in actual)
    assert all(
        900 < size < 1100 for size in Counter(shard for *_, shard in actual).values()
    )
    plan = get_physical_plan(sharded_df)
    assert (
        "BroadcastHashJoin" in plan
        and "hashpartitioning" not in plan
        and "Python" not in plan
    )


def test_written_shards_and_manifest_match_assignments(spark, tmp_path):
    sharded_df = assign_shards(
        table(spark, [(n, "two words") for n in range(99)] + [(0, None)]), 3
    )
    manifest = write_shards(sharded_df, str(tmp_path / "shards"))

    assert collect_rows(spark.read.parquet(str(tmp_path / "shards"))) == collect_rows(
        sharded_df
    )
    assert collect_rows(manifest, "shard", "n_documents") == collect_rows(
        sharded_df.groupBy("shard").count()
    )
    assert sum(row.n_words for row in manifest.collect()) == 198
    assert write_shards(
        assign_shards(table(spark, [])), str(tmp_path / "none")
    ).isEmpty()


def test_assignments_match_reference_using_full_preference_lists(spark):
    shards = [2, 3, 5, 8, 13]
    slots = 101
    slot_table = {}

    def build_preference_list(shard):
        start, step = (
            int(blake2b(f"{purpose} {shard}".encode(), digest_size=8).hexdigest(), 16)
            for purpose in ("start", "step")
        )
        return [(start + n * (step % (slots - 1) + 1)) % slots for n in range(slots)]

    for shard in (shards * slots)[:slots]:
        slot_table[
            next(
                slot for slot in build_preference_list(shard) if slot not in slot_table
            )
        ] = shard
    hashes = {
        n: xxh64_digest(n.to_bytes(8, "little", signed=True), 42)
        for n in range(-500, 500)
    }
    expected = [
        (n, slot_table[int.from_bytes(digest, signed=True) % slots])
        for n, digest in hashes.items()
    ]

    sharded_df = assign_shards(
        table(spark, [(n, "") for n in hashes]), shards, slots=slots
    )

    assert collect_rows(sharded_df, "doc_id", "shard") == expected
