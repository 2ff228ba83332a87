"""Tests for streaming jobs with late data, restarts and redelivered micro-batches."""

import json
from datetime import timedelta
from itertools import count
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from kerbside import schemas
from kerbside.operators import skew
from kerbside.plans.capture import run_capture
from kerbside.plans.home import Home
from kerbside.plans.maintenance import import_history, import_positions
from kerbside.sources.feed import read_response_stream
from kerbside.sources.table import Table
from kerbside.streaming import feed, fleet
from kerbside.streaming.replay import prepare_landing_folder, replay
from kerbside.streaming.sinks import start
from tests.support import (
    NOON,
    at,
    frame,
    make_metric,
    make_poll,
    position,
    record,
    collect_rows,
    write_parquet,
)


class StreamHarness:
    """Feeds a streaming job one input batch at a time, resuming from its checkpoint."""

    def __init__(self, spark, folder, monkeypatch, job, schema):
        self.spark = spark
        self.folder = folder
        self.monkeypatch = monkeypatch
        self.job, self.schema = job, schema
        self.numbers = count()

    def deliver(self, *rows, table=""):
        """Crash the job after its first commit, restart it, redeliver the batch and return the output."""
        batch_id = next(self.numbers)
        write_parquet(self.folder / "in" / f"{batch_id}.parquet", rows, self.schema)
        original_commit = Table._commit

        def commit_then_crash(*args):
            original_commit(*args)
            raise RuntimeError("killed")

        with self.monkeypatch.context() as patch:
            patch.setattr(Table, "_commit", commit_then_crash)
            with pytest.raises(StreamingQueryException, match="killed"):
                self._run()
        self._run()
        # Delete the commit marker so Spark treats the batch as incomplete and reprocesses it.
        for marker in (str(batch_id), f".{batch_id}.crc"):
            (self.folder / "checkpoint" / "commits" / marker).unlink()
        assert self._run().lastProgress["numInputRows"] > 0
        return Table(self.spark, self.folder / "out" / table).read()

    def _run(self):
        source_df = self.spark.readStream.schema(self.schema).parquet(
            str(self.folder / "in")
        )
        query = self.job(source_df, self.folder / "out", self.folder / "checkpoint")
        query.awaitTermination()
        return query


@pytest.fixture
def stream(spark, tmp_path, monkeypatch):
    return lambda job, schema: StreamHarness(spark, tmp_path, monkeypatch, job, schema)


def test_capture_stream_matches_batch_job(spark, tmp_path, stream):
    stream_home = Home.under(tmp_path / "live")
    batch_home = Home.under(tmp_path / "batch")

    def start_job(_, report_path, checkpoint):
        store_paths = stream_home.positions, stream_home.history
        return feed.stream_capture_run(
            spark, tmp_path / "in", *store_paths, report_path, checkpoint
        )

    harness = stream(start_job, schemas.CAPTURES)
    harness.deliver(
        make_poll(5, NOON, {"plate": "A"}), make_poll(6, at(-70), {"plate": "C"})
    )
    late_poll = make_poll(4, NOON, {"plate": "A"}, {"plate": "B", "service": "7"})
    report_df = harness.deliver(late_poll, make_poll(7, at(days=-8), {"operator": "3"}))

    expected_df = run_capture(
        spark, tmp_path / "in", batch_home.positions, batch_home.history
    ).report
    assert collect_rows(report_df) == collect_rows(expected_df)
    assert collect_rows(report_df) == [
        (2, 4, 5, 2, 2, 1, 1, 100.0),
        (3, 0, 2, 0, 0, None, None, None),
    ]
    for stream_path, batch_path in (
        (stream_home.positions, batch_home.positions),
        (stream_home.history, batch_home.history),
    ):
        assert collect_rows(Table(spark, stream_path).read()) == collect_rows(
            Table(spark, batch_path).read()
        )


def test_report_does_not_rescan_unchanged_days(spark, tmp_path):
    home = Home.under(tmp_path)
    timestamps = [at(days=-3), at(days=-2), at(days=-1)]
    import_positions(
        frame(spark, map(position, timestamps), schemas.POSITIONS), home.positions
    )
    import_history(
        frame(spark, [make_metric(ts, 2, 1, 1) for ts in timestamps], schemas.METRICS),
        home.history,
    )
    old_files = list(tmp_path.rglob("*.parquet"))
    locations = home.positions, home.history, home.report, home.checkpoint

    for poll_count in (1, 2, 3):
        captures = [make_poll(poll_count + 1, at(10 * poll_count), {})]
        write_parquet(
            tmp_path / "in" / f"{poll_count}.parquet", captures, schemas.CAPTURES
        )
        feed.stream_capture_run(spark, tmp_path / "in", *locations).awaitTermination()

        report = collect_rows(Table(spark, home.report).read())
        assert report == [(2, 3 + poll_count, 3 + 2 * poll_count, 1, 1, 1, 1, 100.0)]
        # Corrupt the old files once they have been counted, so any further read would fail.
        for file in old_files:
            file.write_text("no longer Parquet")


def test_positions_expire_despite_crash_after_append(stream):
    harness = stream(feed.stream_positions, schemas.CAPTURES)
    harness.deliver(make_poll(1, at(days=-8), {}), make_poll(2, at(days=-7), {}))
    assert collect_rows(harness.deliver(make_poll(3, NOON, {})), "capture_id") == [
        (2,),
        (3,),
    ]


def test_late_capture_with_lower_id_only_inserts_missing_keys(stream):
    harness = stream(feed.stream_metrics, schemas.CAPTURES)
    harness.deliver(make_poll(9, NOON, {}))
    history_df = harness.deliver(make_poll(8, NOON, {}, {"service": "7"}))
    assert collect_rows(history_df, "service_id", "capture_id") == [
        (None, 9),
        ("101", 9),
        ("7", 8),
    ]


def test_window_activity_drops_operators_not_seen_in_trailing_hour(stream):
    harness = stream(feed.stream_window_activity, schemas.CAPTURES)
    assert collect_rows(harness.deliver(make_poll(1, NOON, {}, {"operator": "3"}))) == [
        (2, 1, 1),
        (3, 1, 1),
    ]
    new_poll = make_poll(2, at(61), {"speeds": [0]})
    late_poll = make_poll(3, at(1), {"plate": "LATE"})
    assert collect_rows(harness.deliver(new_poll, late_poll)) == [(2, 2, 1)]


def test_late_rows_update_only_affected_windows(stream):
    harness = stream(fleet.stream_sliding_activity, schemas.POSITIONS)
    harness.deliver(
        position(NOON, state="stopped"), position(at(1, days=2), operator_id=3)
    )
    windows_df = harness.deliver(position(at(35)), position(at(55), "B", "stopped"))

    expected_counts = [(1, 0)] * 4 + [(1, 1)] * 2 + [(2, 1)] * 4 + [(1, 0)] * 2
    assert collect_rows(windows_df) == [
        *((at(10 * step), 2, *counts) for step, counts in enumerate(expected_counts)),
        *((at(10 * step, days=2), 3, 1, 1) for step in range(1, 7)),
    ]


@pytest.mark.parametrize(
    "job, time, revised",
    [
        (
            fleet.stream_sliding_activity,
            "window_end",
            [*range(10, 70, 10), *range(550, 610, 10)],
        ),
        (fleet.stream_stall_alerts, "start_ts", [10, 490, 550]),
    ],
)
def test_late_rows_recompute_only_affected_hours(
    stream, monkeypatch, job, time, revised
):
    harness = stream(job, schemas.POSITIONS)
    states = ["moving", *["stopped"] * 5] * 11
    buses = [{"plate": "A"}, {"plate": "B", "operator_id": 3}]
    harness.deliver(
        *(
            position(at(10 * n), state=s, **b)
            for n, s in enumerate(states)
            for b in buses
        )
    )
    original_revise, recomputed = fleet.revise, set()

    def spy(table, spans, keep, recomputed_df):
        recomputed.update(collect_rows(recomputed_df, "operator_id", time))
        original_revise(table, spans, keep, recomputed_df)

    monkeypatch.setattr(fleet, "revise", spy)
    harness.deliver(position(at(5), "A"), position(at(545), "A"))

    assert recomputed == {(2, at(minute)) for minute in revised}


def test_late_rows_update_and_retract_alerts(stream):
    harness = stream(fleet.stream_stall_alerts, schemas.POSITIONS)
    stopped_rows = [
        position(at(minute), bus, "stopped") for bus in "ABC" for minute in (0, 20, 40)
    ]
    columns = ("plate", "start_ts", "alert_ts")
    assert collect_rows(harness.deliver(*stopped_rows), *columns) == [
        (bus, NOON, at(40)) for bus in "ABC"
    ]

    alerts_df = harness.deliver(
        position(at(10), "A", "moving"), position(at(-30), "B", "at_stop")
    )

    assert collect_rows(alerts_df, *columns) == [
        ("B", at(-30), NOON),
        ("C", NOON, at(40)),
    ]


@pytest.mark.parametrize("broadcast_rows", [0, 20])
def test_stall_detection_avoids_shuffle_join_on_log(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    rng = Random(5)
    states = ["moving", "at_stop", "stopped", "stopped", "stopped"]
    rows = [
        position(at(10 * n), bus, rng.choice(states))
        for n in range(500)
        for bus in "AB"
    ]
    rows += [position(at(10 * n), "A", rng.choice(states)) for n in range(0, 500, 23)]
    for batch_id, batch in enumerate(
        (rows[:1000:3] + rows[1:1000:3], rows[2:1000:3], rows[1000:])
    ):
        write_parquet(tmp_path / "in" / f"{batch_id}.parquet", batch, schemas.POSITIONS)
    original_stall_alerts = fleet.stall_alerts
    plans = []
    expected = collect_rows(
        original_stall_alerts(frame(spark, rows, schemas.POSITIONS))
    )

    def spy(positions_df):
        plans.append(positions_df._jdf.queryExecution().executedPlan().toString())
        return original_stall_alerts(positions_df)

    monkeypatch.setattr(fleet, "stall_alerts", spy)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    source_df = replay(spark, tmp_path / "in", schemas.POSITIONS)
    fleet.stream_stall_alerts(
        source_df, tmp_path / "out", tmp_path / "checkpoint"
    ).awaitTermination()

    assert expected and collect_rows(Table(spark, tmp_path / "out").read()) == expected
    assert len(plans) > 3 and not any(
        "Exchange hashpartitioning" in plan for plan in plans
    )


def test_late_row_does_not_overwrite_latest_vehicle_state(stream):
    harness = stream(fleet.stream_vehicle_state, schemas.POSITIONS)
    harness.deliver(position(NOON, "A", "stopped", lat=None), position(NOON, "B"))
    vehicles_df = harness.deliver(position(at(-20), "A"), position(NOON, ""))
    assert collect_rows(
        vehicles_df, "plate", "snapshot_ts", "lat", "first_seen_ts", "last_moving_ts"
    ) == [
        ("A", NOON, None, at(-20), at(-20)),
        ("B", NOON, -33.45, NOON, NOON),
    ]


def test_operator_board_keeps_latest_row_per_operator(spark, stream):
    names_df = frame(spark, [(2, "Alpha")], schemas.OPERATOR_NAMES)

    def start_job(source_df, *locations):
        return fleet.stream_operator_board(source_df, names_df, *locations)

    harness = stream(start_job, schemas.METRICS)
    harness.deliver(make_metric(NOON, 2, 10, 5), make_metric(NOON, 3, 4, 4))
    board_df = harness.deliver(
        make_metric(at(-10), 2, 99, 9), make_metric(at(10), 3, 6, 0)
    )
    actual = collect_rows(board_df, "operator_label", "total_buses")
    assert actual == [("2 - Alpha", 10), ("3 - Unknown", 6)]


def test_file_intake_deduplicates_files_and_outputs_captures(spark, tmp_path, stream):
    body = json.dumps(
        {"fecha_consulta": "20260508120000", "posiciones": [record(), None]}
    )
    harness = stream(feed.stream_file_intake, schemas.RESPONSES)
    harness.deliver((1, at(1), 200, body), (2, at(2), 503, "busy"), table="counts")
    counts_df = harness.deliver(
        (1, at(1), 200, body), (3, at(59), 200, body), table="counts"
    )

    assert collect_rows(counts_df) == [(NOON, "fetch_failed", 1, 0), (NOON, "ok", 2, 4)]
    quarantine_df = Table(spark, tmp_path / "out" / "quarantine").read()
    assert collect_rows(quarantine_df) == [(2, at(2), 503, "busy", "fetch_failed")]
    home = Home.under(tmp_path)
    assert (
        run_capture(
            spark, tmp_path / "out/captures", home.positions, home.history
        ).accepted
        == 2
    )


def test_running_stream_ingests_new_json_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    source_df = read_response_stream(spark, tmp_path / "in", "json")
    trigger_interval = timedelta(milliseconds=200)
    query = feed.stream_file_intake(
        source_df, tmp_path / "out", tmp_path / "checkpoint", trigger_interval
    )
    try:
        valid_body = json.dumps(
            {"fecha_consulta": "20260508120000", "posiciones": [record()]}
        )
        for file_count, (name, body) in enumerate(
            [("1", "{}"), ("north", valid_body), ("south", valid_body)], 1
        ):
            (tmp_path / "draft").write_text(body)
            (tmp_path / "draft").rename(tmp_path / "in" / f"{name}.json")
            query.processAllAvailable()
            assert Table(spark, tmp_path / "out" / "quarantine").row_count == file_count
    finally:
        query.stop()

    feed.stream_file_intake(
        source_df, tmp_path / "out", tmp_path / "anew"
    ).awaitTermination()
    counts_df = (
        Table(spark, tmp_path / "out" / "counts").read().groupBy("status").sum("files")
    )
    assert collect_rows(counts_df) == [("bad_name", 2), ("bad_time", 1)]


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_each_row_exactly_once_across_batches(spark, tmp_path, files):
    batches = []
    df = spark.range(100, numPartitions=files)
    df.write.parquet(path := str(tmp_path / "table"))
    stream_df = replay(spark, path, df.schema)

    start(
        stream_df,
        lambda batch_df: batches.append(collect_rows(batch_df)),
        tmp_path / "log",
    ).awaitTermination()

    assert len(batches) == 3
    assert sorted(sum(batches, [])) == collect_rows(df)
    assert (prepare_landing_folder(spark, path, df.schema).path == path) == (files > 1)
