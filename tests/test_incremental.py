"""Tests for incremental runs: rows written to disk and output visible to plain Parquet readers."""

import re
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbside import schemas
from kerbside.files import RunOwnedDirectory
from kerbside.plans import maintenance
from kerbside.plans.capture import run_capture
from kerbside.plans.dashboard import DashboardView, publish_plain_parquet
from kerbside.plans.history import publish_history, update_history
from kerbside.plans.home import Home
from kerbside.queries.stores import POLL_CUTS, incremental_history_runs
from kerbside.queries.stores_sql import history_as_of_sql
from kerbside.sources.plain import list_superseded_folders
from kerbside.sources.stores import (
    open_history_store,
    scan_metrics,
    upsert_metrics,
    write_metrics,
)
from tests import awkward
from tests.support import (
    NOON,
    at,
    connect_duckdb,
    frame,
    sort_rows,
    make_metric,
    make_poll,
    collect_rows,
    write_parquet,
)

POLLS = [
    make_poll(capture_id, at(10 * capture_id), {}, {"service": "7"})
    for capture_id in range(1, 4)
]


def count_rows_on_disk(*folders) -> int:
    """Count the rows in all Parquet files under the folders, counting hard-linked files once."""
    files_by_inode = {
        file.stat().st_ino: file
        for folder in folders
        for file in Path(folder).rglob("*.parquet")
    }
    return sum(pq.read_metadata(file).num_rows for file in files_by_inode.values())


def read_plain_parquet(folder) -> list[tuple]:
    return sort_rows(tuple(row.values()) for row in pq.read_table(folder).to_pylist())


@pytest.fixture
def history(spark, tmp_path) -> str:
    rows = [
        make_metric(at(days=-day), operator_id, 5, 1)
        for day in (1, 2)
        for operator_id in range(20)
    ]
    store = maintenance.import_history(
        frame(spark, rows, schemas.METRICS), tmp_path / "history"
    )
    publish_history(store)
    return store.path


def test_rerunning_capture_and_publish_writes_no_new_store_rows(spark, tmp_path):
    home = Home.under(tmp_path)
    feed_path = write_parquet(tmp_path / "feed", POLLS, schemas.CAPTURES)
    store_paths = (home.positions, home.history)
    results = []
    for _ in range(2):
        run_capture(spark, feed_path, *store_paths)
        folders = publish_plain_parquet(
            spark, *store_paths, home.names, home.published, DashboardView(NOON)
        )
        row_count = count_rows_on_disk(
            *store_paths, f"{home.published}/positions", f"{home.published}/history"
        )
        results.append((row_count, folders["positions"], folders["history"]))

    assert results[0] == results[1] and row_count == 2 * (6 + 9)


def test_recapture_rewrites_only_changed_segments(spark, tmp_path):
    store = open_history_store(spark, tmp_path)

    def write_rows(*rows):
        write_metrics(frame(spark, rows, schemas.STORED_METRICS), store)

    rows = [make_metric(at(10 * n), 2, 5, 1, capture_id=n) for n in range(3)]
    for row in rows:
        write_rows(row)
    segments_before = list(store.segments)

    write_rows(*rows, *(row | {"capture_id": 9} for row in rows[::2]))

    assert set(segments_before) & set(store.segments) == {segments_before[1]}
    assert (
        collect_rows(store.read(), "capture_id") == [(1,), (9,), (9,)]
        and count_rows_on_disk(tmp_path) == 5
    )


def test_upsert_uses_broadcast_join_to_avoid_shuffling_segment(
    spark, history, monkeypatch, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    store = open_history_store(spark, history)
    join_strategies = []
    original_rewrite = store.rewrite

    def spy(outdated, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        join_strategies.extend(re.findall(r"(\w+Join) .*LeftAnti", plan))
        return original_rewrite(outdated, df)

    monkeypatch.setattr(store, "rewrite", spy)
    rows = [
        make_metric(at(days=-1), operator_id, 7, 1, capture_id=1)
        for operator_id in (3, 99)
    ]

    assert upsert_metrics(frame(spark, rows, schemas.STORED_METRICS), store) == (
        1,
        1,
        21,
    )
    assert collect_rows(store.read().groupBy("total_buses").count()) == [
        (5, 39),
        (7, 2),
    ]
    assert join_strategies == ["BroadcastHashJoin"]


def test_update_writes_incrementally_and_publishes_full_history(spark, history):
    duplicate_poll = POLLS[0] | {"capture_id": 8}
    corrected_poll = make_poll(9, at(20), {"speeds": [0]})
    batches = (
        POLLS[:1],
        POLLS,
        POLLS,
        [*POLLS, duplicate_poll],
        [*POLLS, corrected_poll],
        [corrected_poll],
    )
    run_stats, folders = [], []
    for batch in batches:
        row_count_before = count_rows_on_disk(history)

        run = update_history(frame(spark, batch, schemas.CAPTURES), history)

        assert run.written_rows == count_rows_on_disk(history) - row_count_before
        assert read_plain_parquet(run.folder) == collect_rows(
            scan_metrics(spark, history)
        )
        run_stats.append(run[1:])
        folders.append(run.folder)

    assert run_stats == [
        (3, 0, 6),
        (6, 0, 12),
        (0, 0, 0),
        (0, 0, 0),
        (0, 2, 12),
        (0, 0, 0),
    ]
    assert (
        list_superseded_folders(spark, f"{history}/plain")
        == folders[:1]
        != folders[-1:]
    )
    assert len(read_plain_parquet(folders[0])) == 49


def test_next_run_recovers_from_crash_during_publish(spark, history, monkeypatch):
    captures_df = frame(spark, POLLS, schemas.CAPTURES)
    original_hand_over = RunOwnedDirectory.hand_over

    def crash_after_hand_over(*args):
        original_hand_over(*args)
        raise RuntimeError("killed")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="killed"):
        patch.setattr(RunOwnedDirectory, "hand_over", crash_after_hand_over)
        update_history(captures_df, history)

    published_rows = read_plain_parquet(update_history(captures_df, history).folder)
    assert (
        published_rows == collect_rows(scan_metrics(spark, history))
        and len(published_rows) == 49
    )


def test_only_corrections_trigger_full_copy_without_hard_links(
    spark, history, tmp_path
):
    # Simulate cluster storage with ViewFs, Hadoop's client-side mount table.
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.remote.link./fleet", tmp_path.as_uri())
    written_counts = []
    for batch in (POLLS, POLLS, [make_poll(9, at(20), {"speeds": [0]})]):
        run = update_history(
            frame(spark, batch, schemas.CAPTURES), "viewfs://remote/fleet/history"
        )
        assert collect_rows(spark.read.parquet(run.folder)) == collect_rows(
            scan_metrics(spark, history)
        )
        written_counts.append(run.written_rows)

    assert written_counts == [18, 0, 9 + 49]


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_run_stats_match_diff_of_consecutive_history_snapshots(
    spark, samples, tmp_path, dataset
):
    data_dir = (
        samples / "sf0.01" if dataset == "sample" else awkward.write_dataset(tmp_path)
    )
    snapshots = [
        {
            row[:4]: row
            for row in connect_duckdb(data_dir)
            .execute(history_as_of_sql(cutoff))
            .fetchall()
        }
        for cutoff in ("-infinity", *POLL_CUTS, "infinity", "infinity")
    ]

    runs = collect_rows(incremental_history_runs(spark, data_dir))

    for (_, *stats, written_count), previous, current in zip(
        runs, snapshots[:-1], snapshots[1:], strict=True
    ):
        upserted_keys = [key for key in current if current[key] != previous.get(key)]
        inserted_count = len(current) - len(previous)
        rows_per_day = Counter(key[0].date() for key in current)
        assert stats == [
            len(current),
            sum(r[4] for r in current.values()),
            inserted_count,
            len(upserted_keys) - inserted_count,
        ]
        assert (
            len(upserted_keys)
            <= written_count
            <= 2 * sum(map(rows_per_day.get, {k[0].date() for k in upserted_keys}))
        )
