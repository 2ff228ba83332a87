"""Tests for the stores and their writer jobs: retention, upserts, idempotency and crash recovery."""

from collections import Counter
from datetime import timedelta
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kerbside import schemas
from kerbside.operators.responses import classify_responses
from kerbside.plans import capture, maintenance
from kerbside.plans.home import Home
from kerbside.plans.naming import name_operators
from kerbside.sources import legacy, stores, table
from kerbside.sources.dataset import load
from kerbside.sources.names import scan_operator_names
from kerbside.sources.table import Table
from tests import support
from tests.support import (
    NOON,
    at,
    frame,
    make_metric,
    make_poll,
    position,
    positions,
    collect_rows,
    write_parquet,
)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_):
    raise SimulatedCrash


def list_files(directory) -> set[Path]:
    return {path for path in Path(directory).rglob("*") if path.is_file()}


@pytest.fixture
def home(tmp_path):
    return Home.under(tmp_path / "home")


@pytest.fixture
def feed(tmp_path):
    captures = [
        make_poll(1, at(-10), {"plate": "A"}, {"plate": "B", "speeds": [0]}),
        make_poll(2, NOON, {"plate": "A", "speeds": [0]}),
    ]
    return write_parquet(tmp_path / "feed.parquet", captures, schemas.CAPTURES)


def test_missing_store_scans_as_empty_with_expected_schema(spark, home):
    for scan, schema in (
        (stores.scan_positions, schemas.POSITIONS),
        (stores.scan_metrics, schemas.METRICS),
    ):
        assert scan(spark, home.positions).schema == schema
        assert scan(spark, home.positions, since=NOON).isEmpty()


def test_retention_cutoff_is_relative_to_latest_row(spark, home):
    store = stores.open_position_store(spark, home.positions)
    ts_by_plate = {
        "edge": at(hours=-168),
        "over": at(hours=-168, seconds=-1),
        "old": at(days=-9),
    }
    stores.write_positions(
        positions(spark, [position(*row[::-1]) for row in ts_by_plate.items()]), store
    )
    assert store.row_count == 3

    assert stores.write_positions(positions(spark, [position(NOON, "new")]), store) == 2
    assert collect_rows(stores.scan_positions(spark, home.positions), "plate") == [
        ("edge",),
        ("new",),
    ]


def test_new_snapshot_does_not_rewrite_existing_segments(spark, home, feed, tmp_path):
    capture.run_capture(spark, feed, home.positions, home.history)
    segments_before = [
        Table(spark, path).segments for path in (home.positions, home.history)
    ]
    next_feed = write_parquet(
        tmp_path / "later.parquet", [make_poll(3, at(10), {})], schemas.CAPTURES
    )

    capture.run_capture(spark, next_feed, home.positions, home.history)

    assert [
        Table(spark, path).segments[:-1] for path in (home.positions, home.history)
    ] == segments_before


def test_write_to_compacted_store_rewrites_at_most_one_hour(spark, home, monkeypatch):
    day_rows = [position(at(-10 * step), capture_id=-step) for step in range(145)]
    stores.open_position_store(spark, home.positions).append(positions(spark, day_rows))
    store = maintenance.compact_positions(spark, home.positions)
    original_read, scanned = Table.read, []
    monkeypatch.setattr(
        Table,
        "read",
        lambda self, segments: scanned.extend(segments)
        or original_read(self, segments),
    )

    for step in range(1, 9):
        segments_before, manifests_before = set(store.segments), list_files(
            f"{home.positions}/manifests"
        )
        incoming = [
            position(ts, capture_id=step) for ts in (at(10 * step), at(days=-2))
        ]
        scanned.clear()

        assert (
            stores.write_positions(positions(spark, incoming), store, hours=24) == 145
        )

        assert (
            sum(segment.rows for segment in set(store.segments) - segments_before) <= 6
        )
        assert sum(segment.rows for segment in scanned) <= 6
        assert len(list_files(f"{home.positions}/manifests") - manifests_before) == 1


def test_reclaim_keeps_only_live_rows_and_other_writers_files(spark, home):
    maintenance.import_positions(
        positions(spark, [position(at(days=-9))]), home.positions
    )
    existing_files = list_files(home.positions)
    store = stores.open_position_store(spark, home.positions)
    batch_times = [
        (at(days=-7), at(20, days=-7), at(days=-6)),
        (at(10),),
        (),
        (at(days=2),),
    ]
    batches = [
        frame(
            spark,
            [make_poll(10 * n + k, ts, {}) for k, ts in enumerate(timestamps)],
            schemas.CAPTURES,
        )
        for n, timestamps in enumerate(batch_times, 1)
    ]

    sizes = list(capture.ingest_and_reclaim(store, batches))

    # The imported row is within a week of the first batch's latest row and expires in the second batch.
    assert [(size.live_rows, size.disk_rows) for size in sizes] == [
        (4, 4),
        (3, 4),
        (3, 4),
        (2, 3),
    ]
    assert existing_files <= list_files(home.positions)
    assert (
        sum(
            pq.read_metadata(f).num_rows
            for f in Path(home.positions).rglob("*.parquet")
        )
        == 3
    )


def test_open_table_resolves_latest_manifest_from_pointer(spark, home, monkeypatch):
    monkeypatch.setattr(table, "_POINTER_INTERVAL", 2)
    for size in range(1, 6):
        Table(spark, home.report).replace(spark.range(size))
    monkeypatch.setattr(table.Location, "last_name", stop)
    assert Table(spark, home.report).row_count == 5


def test_counts_all_landed_json_files_by_status(spark, samples, home, tmp_path):
    landed_df = (
        load(spark, samples / "sf0.01", "feed_files")
        .where("http_status < 400")
        .dropna()
    )
    responses = (
        classify_responses(landed_df).select("capture_id", "body", "status").collect()
    )
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for capture_id, body, _ in responses:
        (landing_dir / f"{capture_id}.json").write_text(body)
    (landing_dir / "zone1_2.json").write_text(
        next(row.body for row in responses if row.status == "ok")
    )
    (landing_dir / "3.json").touch()
    expected = Counter([row.status for row in responses] + ["bad_name", "bad_json"])

    assert (
        capture.backfill_history(spark, landing_dir, home.history, "json")[1]
        == expected
    )
    run = capture.run_capture(spark, landing_dir, home.positions, home.history, "json")
    assert run.files == expected


def test_upsert_keeps_highest_capture_id_per_key_regardless_of_order(spark, home):
    first = [
        make_metric(NOON, 2, 4, 1),
        make_metric(NOON, 2, 3, 1, "101"),
        make_metric(NOON, 2, 1, 0, ""),
    ]
    second = [make_metric(NOON, 2, 5, 2), make_metric(NOON, 2, 5, 2, "101")]
    history = stores.open_history_store(spark, home.history)
    for capture_id, rows in ((2, second), (1, first), (2, second)):
        incoming = [row | {"capture_id": capture_id} for row in rows]
        stores.write_metrics(frame(spark, incoming, schemas.STORED_METRICS), history)

    assert collect_rows(history.read(), "service_id", "total_buses") == [
        (None, 5),
        ("", 1),
        ("101", 5),
    ]


def test_capture_is_idempotent(spark, home, feed):
    for _ in range(2):
        run = capture.run_capture(spark, feed, home.positions, home.history)
        assert collect_rows(run.report) == [(2, 3, 4, 2, 1, 1, 0, 0.0)]
        assert run.coverage.first()[:4] == (3, 4, at(-10), NOON)


def test_feed_without_accepted_records_writes_nothing(spark, home, tmp_path):
    stale_record = support.record(gps=at(-11))
    captures = [support.capture(1, ["", None, stale_record]), support.capture(2, None)]
    feed = write_parquet(tmp_path / "feed.parquet", captures, schemas.CAPTURES)
    run = capture.run_capture(spark, feed, home.positions, home.history)
    assert run.accepted == 0 and run.report.isEmpty()
    assert run.skipped == {"stale": 1, "too_short": 2}
    with pytest.raises(FileNotFoundError):
        capture.run_capture(spark, tmp_path / "landing", home.positions, home.history)
    (tmp_path / "landing").mkdir()
    empty_run = capture.run_capture(
        spark, tmp_path / "landing", home.positions, home.history
    )
    assert empty_run.accepted == 0 and empty_run.skipped == {}
    assert not (tmp_path / "home").exists()


def test_rerun_recovers_from_crash_between_position_and_metric_writes(
    spark, home, feed, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(capture, "write_metrics", stop)
        capture.run_capture(spark, feed, home.positions, home.history)
    assert stores.scan_positions(spark, home.positions).count() == 3
    assert stores.scan_metrics(spark, home.history).isEmpty()

    run = capture.run_capture(spark, feed, home.positions, home.history)
    assert collect_rows(run.report, "position_rows", "history_rows") == [(3, 4)]


def test_repair_backfills_history_gaps_idempotently(spark, home, feed):
    capture.ingest_positions(spark, feed, home.positions)
    existing_row = make_metric(NOON, 2, 77, 7, "999")
    stores.open_history_store(spark, home.history).append(
        frame(spark, [existing_row], schemas.STORED_METRICS)
    )

    backfilled_df = maintenance.repair_history_gaps(spark, home.positions, home.history)

    assert (
        collect_rows(backfilled_df, "snapshot_ts", "total_buses") == [(at(-10), 2)] * 2
    )
    assert collect_rows(stores.scan_metrics(spark, home.history), "total_buses") == [
        (2,),
        (2,),
        (77,),
    ]
    assert maintenance.repair_history_gaps(
        spark, home.positions, home.history
    ).isEmpty()


def test_rebuild_overwrites_rows_with_higher_capture_id(spark, home, feed):
    capture.ingest_positions(spark, feed, home.positions)
    incorrect_row = make_metric(NOON, 2, 77, 7, capture_id=999)
    stores.open_history_store(spark, home.history).append(
        frame(spark, [incorrect_row], schemas.STORED_METRICS)
    )

    history = maintenance.rebuild_history(spark, home.positions, home.history)

    assert collect_rows(history.read(), "total_buses") == [(1,), (1,), (2,), (2,)]


def test_crash_during_compaction_loses_no_rows(spark, home, monkeypatch):
    duplicates = [position()] * 2
    stores.open_position_store(spark, home.positions).append(
        positions(spark, duplicates)
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_commit", stop)
        maintenance.compact_positions(spark, home.positions)
    assert stores.scan_positions(spark, home.positions).count() == 2

    assert maintenance.compact_positions(spark, home.positions).read().count() == 1


def test_unused_files_from_previous_runs_are_listed_but_not_deleted(spark, home):
    rows = [position(NOON), position(at(days=-9))]
    stores.open_position_store(spark, home.positions).append(positions(spark, rows))
    existing_files = list_files(home.positions)

    report_df = maintenance.expire_positions(spark, home.positions)

    assert collect_rows(report_df, "kept_rows", "expired_rows") == [(0, 1), (1, 0)]
    assert existing_files <= list_files(home.positions)
    unused = Table(spark, home.positions).unused_folders()
    assert [Path(folder).name for folder in unused] == ["period=2026-04-29"]
    assert collect_rows(
        maintenance.expire_positions(spark, home.positions), "expired_rows"
    ) == [(0,)]


def test_long_running_writer_deletes_only_its_own_obsolete_files(
    spark, home, monkeypatch
):
    monkeypatch.setattr(table, "READER_GRACE", timedelta(0))
    Table(spark, home.report).replace(spark.range(1))
    existing_files = list_files(home.report)

    report_table = Table(spark, home.report)
    for size in range(2, 7):
        report_table.replace(spark.range(size))

    assert existing_files <= list_files(home.report)
    assert [
        list_files(folder) <= existing_files for folder in report_table.unused_folders()
    ] == [True]
    assert Table(spark, home.report).read().count() == 6


def test_conflicting_write_fails_and_preserves_first_commit(spark, home):
    first_writer = Table(spark, home.report)
    second_writer = Table(spark, home.report)
    first_writer.append(spark.range(3))
    with pytest.raises(FileExistsError):
        second_writer.append(spark.range(1))
    assert Table(spark, home.report).row_count == 3


def test_plain_parquet_is_not_treated_as_empty_store(spark, home, tmp_path):
    parquet_path = write_parquet(
        tmp_path / "plain" / "rows.parquet", [position()], schemas.POSITIONS
    )
    for location in (parquet_path, tmp_path / "plain"):
        with pytest.raises(ValueError, match="import"):
            stores.open_position_store(spark, location)

    positions_df = stores.scan_positions(spark, parquet_path)
    for _ in range(2):
        assert maintenance.import_positions(positions_df, home.positions).row_count == 1


def test_adopted_files_are_read_in_place_and_not_modified(spark, home, feed, tmp_path):
    rows = [make_metric(NOON, 2, 77, 7), make_metric(at(days=-3), 2, 5, 5)]
    source = Path(
        write_parquet(tmp_path / "old files" / "rows.parquet", rows, schemas.METRICS)
    )
    original_bytes = source.read_bytes()
    stores.open_history_store(spark, home.history).adopt(source.parent)
    assert stores.scan_metrics(spark, home.history).inputFiles() == [source.as_uri()]

    history = capture.ingest_metrics(spark, feed, home.history)

    assert collect_rows(history.read(), "total_buses") == [(1,), (1,), (2,), (2,), (5,)]
    assert source.read_bytes() == original_bytes
    assert history.unused_folders() == []


@pytest.mark.parametrize("unit", ["ns", "us"])
def test_legacy_import_preserves_values(spark, home, tmp_path, unit):
    def write_legacy_file(rows, name):
        legacy_names = {
            new: old for old, new in (legacy.COLUMNS | legacy.STATES).items()
        }
        legacy_names |= {new: old for old, new in legacy.LEVELS.items()}
        pdf = pd.DataFrame(rows).astype({"snapshot_ts": f"datetime64[{unit}]"})
        pdf = pdf.drop(columns=schemas.RECORD_KEY, errors="ignore")
        pdf.replace(legacy_names).rename(columns=legacy_names).to_parquet(
            tmp_path / name
        )
        return tmp_path / name

    position_rows = [
        position(at(-10), state="at_stop"),
        position(NOON),
        position(NOON, state="stopped"),
    ]
    metric_rows = [make_metric(NOON, 2, 16, 1), make_metric(NOON, 2, 16, 1, "101")]

    legacy_files = write_legacy_file(position_rows, "points"), write_legacy_file(
        metric_rows, "counts"
    )
    for files in ([tmp_path / "missing"] * 2, legacy_files, legacy_files):
        report_df = maintenance.import_legacy_stores(
            spark, *files, home.positions, home.history
        )

    positions_df, history_df = (
        Table(spark, path).read() for path in (home.positions, home.history)
    )
    assert collect_rows(report_df) == [
        (at(-10), 2, 1, 0, 0, None),
        (NOON, 2, 2, 1, 1, 16),
    ]
    assert [row[2:] for row in collect_rows(positions_df)] == [
        tuple(row.values())[2:] for row in position_rows
    ]
    earlier_key, first_key, second_key = collect_rows(positions_df, *schemas.RECORD_KEY)
    assert (
        earlier_key[0] < first_key[0] == second_key[0] < 0 and first_key != second_key
    )
    assert collect_rows(history_df.drop("capture_id")) == [
        tuple(row.values()) for row in metric_rows
    ]


def test_initial_import_aggregates_only_parquet_footers(spark, home, collected_plans):
    positions_df = positions(
        spark, [position(NOON), position(at(10)), position(at(60), capture_id=4)]
    )
    metrics_df = frame(
        spark,
        [make_metric(NOON, 2, 16, 1), make_metric(at(10), 2, 16, 1)],
        schemas.METRICS,
    )

    store = maintenance.import_positions(positions_df, home.positions)
    history = maintenance.import_history(metrics_df, home.history)

    assert ["Project [period" in plan for plan in collected_plans] == [True, True]
    assert [segment[1:] for segment in store.segments] == [
        (2, (NOON, at(10)), 1),
        (1, (at(60), at(60)), 4),
    ]
    assert [segment[1:] for segment in history.segments] == [(2, (NOON, at(10)), None)]


@pytest.mark.parametrize(
    "ids, stored", [([], 0), ([None], 0), ([None, 1], 2), ([1, 1], 2)]
)
def test_initial_import_keeps_all_rows_unless_all_capture_ids_are_null(
    spark, home, ids, stored
):
    rows = [
        position(plate=None, capture_id=capture_id, record_pos=0) for capture_id in ids
    ]

    store = maintenance.import_positions(positions(spark, rows), home.positions)

    assert store.row_count == store.read().count() == stored
    assert Path(home.positions).exists() == bool(stored)


@pytest.mark.parametrize("ids", [[], [3, 3, 1, 2], [3, None, None, 2], [None] * 4])
def test_segment_stats_from_footers_match_row_scan(
    spark, tmp_path, collected_plans, ids
):
    timestamps = [NOON, at(microseconds=1), at(days=1), at(days=-200_000)]
    rows = [
        position(ts, capture_id=capture_id) for ts, capture_id in zip(timestamps, ids)
    ]

    def write_and_get_stats(from_footers):
        store = stores.open_position_store(spark, tmp_path / str(from_footers))
        store.append(positions(spark, rows), from_footers=from_footers)
        assert store.row_count == len(rows)
        return [
            (segment.folder.partition("/")[2], *segment[1:])
            for segment in store.segments
        ]

    assert write_and_get_stats(from_footers=False) == write_and_get_stats(
        from_footers=True
    )
    assert ("BatchScan parquet" in collected_plans[-1]) == (None not in ids)


def test_uses_footer_stats_when_capture_id_is_null_literal(
    spark, home, collected_plans
):
    metrics_df = frame(
        spark,
        [make_metric(NOON, 2, 4, 1), make_metric(at(10), 2, 4, 1)],
        schemas.METRICS,
    )
    history = stores.open_history_store(spark, home.history)
    (segment,) = history.append(
        metrics_df.withColumn("capture_id", F.lit(None)), from_footers=True
    )
    assert segment[1:] == (2, (NOON, at(10)), None)
    assert ["Project [period" in plan for plan in collected_plans] == [True]


def test_segment_stats_are_correct_with_nested_column(spark, tmp_path):
    df = spark.createDataFrame(
        [((7, 8), 1, NOON)],
        "pair struct<a: long, b: long>, capture_id long, time timestamp_ntz",
    )
    (segment,) = Table(spark, tmp_path / "t", time_column="time").append(
        df, from_footers=True
    )
    assert segment[1:] == (1, (NOON, NOON), 1)


def test_completed_day_is_compacted_into_one_segment(spark, home, monkeypatch):
    monkeypatch.setattr(stores, "MAX_SEGMENTS_PER_DAY", 1)
    history = stores.open_history_store(spark, home.history)
    timestamps = [NOON, at(10), at(20), at(days=1)]
    segment_counts = []
    for ts in timestamps:
        stores.write_metrics(
            frame(spark, [make_metric(ts, 2, 4, 1)], schemas.STORED_METRICS), history
        )
        segment_counts.append(len(history.segments))

    assert segment_counts == [1, 2, 3, 2]
    assert collect_rows(history.read(), "snapshot_ts") == [(ts,) for ts in timestamps]
    assert len(stores.scan_metrics(spark, home.history, since=at(21)).inputFiles()) == 1


def test_jobs_run_on_non_local_filesystem(spark, feed, tmp_path):
    # Simulate cluster storage with ViewFs, Hadoop's client-side mount table.
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.elsewhere.link./fleet", tmp_path.as_uri())
    home = Home.under("viewfs://elsewhere/fleet/home")
    for _ in range(2):
        capture.run_capture(spark, feed, home.positions, home.history)
        name_operators(spark, home.positions, home.names)

    assert stores.scan_positions(spark, home.positions).count() == 3
    assert collect_rows(scan_operator_names(spark, home.names)) == [(2, "Operator 2")]


def test_quarantine_is_idempotent(spark, home, tmp_path):
    captures = [support.capture(1, ["", ""])]
    feed = write_parquet(tmp_path / "feed.parquet", captures, schemas.CAPTURES)
    for _ in range(2):
        quarantine = capture.quarantine_records(spark, feed, home.quarantine)
        assert collect_rows(quarantine.read()) == [
            (1, 0, "too_short", ""),
            (1, 1, "too_short", ""),
        ]
