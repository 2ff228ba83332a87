"""Test bounded-state streaming jobs against Python reference results, with a crash per batch.

All buses, responses and counts are synthetic.
"""

from collections import Counter, defaultdict
from contextlib import suppress
from datetime import timedelta
from functools import partial
from itertools import count, pairwise
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from kerbside import schemas
from kerbside.sources.table import Table
from kerbside.streaming.fixes import stream_gps_dedup, transmission_outcomes
from kerbside.streaming.outages import feed_outages, stream_feed_outages
from kerbside.streaming.reconciliation import mark_complete, stream_store_reconciliation
from kerbside.streaming.replay import OrderedReplay
from kerbside.streaming.silence import stream_silence_alerts
from kerbside.streaming.sinks import start
from tests.support import (
    NOON,
    at,
    capture,
    frame,
    sort_rows,
    make_metric,
    position,
    positions,
    record,
    collect_rows,
    write_parquet,
)


class LiveStreamHarness:
    """Feeds a job one batch per input, crashes it after its first commit and restarts it."""

    def __init__(self, spark, folder, monkeypatch, job, *input_schemas):
        self._spark = spark
        self._folder = folder
        self._monkeypatch = monkeypatch
        self._job = job
        self._inputs = input_schemas
        self._numbers = count()
        self.output = folder / "out"
        self.checkpoint = folder / "checkpoint"
        self.state_rows = 0

    def deliver(self, *batches):
        for index, (rows, schema) in enumerate(zip(batches, self._inputs)):
            write_parquet(
                self._folder / str(index) / f"{next(self._numbers)}.parquet",
                rows,
                schema,
            )
        original_commit = Table._commit

        def commit_then_fail(*args):
            original_commit(*args)
            raise RuntimeError("killed")

        with self._monkeypatch.context() as patch, suppress(StreamingQueryException):
            patch.setattr(Table, "_commit", commit_then_fail)
            self._run()
        self._run()

    def rows(self, *columns, table=""):
        return collect_rows(Table(self._spark, self.output / table).read(), *columns)

    def _run(self):
        sources = (
            self._spark.readStream.schema(schema).parquet(
                str(self._folder / str(index))
            )
            for index, schema in enumerate(self._inputs)
        )
        query = self._job(*sources, self.output, self.checkpoint)
        query.awaitTermination()
        if query.lastProgress and (
            state_operators := query.lastProgress.stateOperators
        ):
            self.state_rows = sum(operator.numRowsTotal for operator in state_operators)


@pytest.fixture
def live(spark, tmp_path, monkeypatch, setting):
    setting("spark.sql.shuffle.partitions", 2)
    return lambda job, *inputs: LiveStreamHarness(
        spark, tmp_path, monkeypatch, job, *inputs
    )


def test_dedup_emits_each_fix_once_counts_all_outcomes_and_bounds_state(spark, live):
    rng, ids = Random(0), count()
    stream = live(stream_gps_dedup, schemas.CAPTURES)
    seen = set()
    expected_fixes = []
    outcomes = defaultdict(Counter)
    state_sizes = []
    for batch_start in range(0, 480, 120):
        captures = []
        for minute in range(batch_start, batch_start + 121, 20):
            ages = [0, 0, 20, 60, 60, 61, 500, minute - 9000]
            fixes = [(plate, at(minute - rng.choice(ages))) for plate in "ABC" * 4]
            capture_id, records = next(ids), [
                record(plate=plate, gps=ts) for plate, ts in fixes
            ]
            captures.append(capture(capture_id, records) | {"landed_ts": at(minute)})
            for record_pos, fix in enumerate(fixes):
                outcome = (
                    "late"
                    if fix[1] < at(minute - 60)
                    else "again" if fix in seen else "new"
                )
                outcomes[capture_id][outcome] += 1
                if outcome == "new":
                    seen.add(fix)
                    expected_fixes.append((*fix, capture_id, record_pos))

        stream.deliver(rng.sample(captures, len(captures)))

        actual_fixes = stream.rows(
            "plate", "gps_ts", "capture_id", "record_pos", table="fixes"
        )
        assert actual_fixes == sort_rows(expected_fixes)
        assert stream.state_rows == 1 + sum(ts >= at(minute - 60) for _, ts in seen)
        state_sizes.append(stream.state_rows)

    assert [
        row[:6] for row in collect_rows(transmission_outcomes(spark, stream.output))
    ] == [
        (capture_id, 2, 12, counts["new"], counts["again"], counts["late"])
        for capture_id, counts in outcomes.items()
    ]
    assert (
        len(stream.rows(table="late"))
        == sum(counts["late"] for counts in outcomes.values())
        > 0
    )
    assert max(state_sizes) <= 16 < len(seen) / 3


def test_expired_fixes_in_out_of_order_captures_are_late_not_duplicates(spark, live):
    def make_capture(capture_id, landed_minute, *gps_minutes):
        records = [record(gps=at(minute)) for minute in gps_minutes]
        return capture(capture_id, records) | {"landed_ts": at(landed_minute)}

    stream = live(stream_gps_dedup, schemas.CAPTURES)
    stream.deliver([make_capture(1, 0, 0), make_capture(5, 200, 150, 200)])
    stream.deliver([make_capture(2, 10, 0, 5, -90)])
    stream.deliver([make_capture(3, 160, 139, 140, 150, 155)])

    assert stream.rows("gps_ts", table="fixes") == [
        (at(n),) for n in (0, 140, 150, 155, 200)
    ]
    assert stream.rows("gps_ts", "reason", table="late") == [
        (at(-90), "delayed"),
        *((at(n), "overtaken") for n in (0, 5, 139)),
    ]
    outcomes_df = transmission_outcomes(spark, stream.output)
    assert collect_rows(outcomes_df, "capture_id", "passed", "duplicates", "late") == [
        (1, 1, 0, 0),
        (2, 0, 0, 3),
        (3, 2, 1, 1),
        (5, 2, 0, 0),
    ]


def run_dedup_once(spark, folder, captures):
    write_parquet(folder / "landing" / "captures.parquet", captures, schemas.CAPTURES)
    captures_df = spark.readStream.schema(schemas.CAPTURES).parquet(
        str(folder / "landing")
    )
    query = stream_gps_dedup(captures_df, folder / "out", folder / "checkpoint")
    query.awaitTermination()
    return query


def test_dedup_collects_batch_stats_once_without_rereading_output(
    spark, tmp_path, setting, collected_plans
):
    setting("spark.sql.streaming.noDataMicroBatches.enabled", "false")

    query = run_dedup_once(
        spark, tmp_path, [capture(1, [record(), record(), record(gps=at(-61))])]
    )

    footer_plans = [plan for plan in collected_plans if "BatchScan parquet" in plan]
    assert len(footer_plans) == 3 and all(
        "Project [period" in plan for plan in footer_plans
    )
    assert len(collected_plans) == len(footer_plans) + 1
    assert "ReusedExchange" in query._jsq.explainInternal(False)
    outcomes_df = transmission_outcomes(spark, tmp_path / "out")
    assert collect_rows(outcomes_df) == [(1, 2, 3, 1, 1, 1, at(-1))]


def test_dedup_handles_duplicate_empty_and_null_id_captures(spark, tmp_path):
    duplicate = capture(1, [record(), None, "", record(plate="")])
    next_day_records = [record(plate="BUS2", operator="3", gps=at(days=1))]
    without_id = capture(None, next_day_records) | {"landed_ts": at(days=1)}

    run_dedup_once(
        spark,
        tmp_path,
        [duplicate, duplicate, capture(2, []), capture(3, None), without_id],
    )

    assert collect_rows(transmission_outcomes(spark, tmp_path / "out")) == [
        (None, 3, 1, 1, 0, 0, at(days=1)),
        (1, 2, 2, 1, 1, 0, at(-1)),
    ]
    assert Table(spark, tmp_path / "out" / "late").unused_folders() == []


def compute_expected_silences(rows) -> list[tuple]:
    tracks = defaultdict(dict)
    for row in sorted(rows, key=lambda row: (row["capture_id"], row["record_pos"])):
        tracks[row["plate"]][row["snapshot_ts"]] = row
    latest_ts = max(row["snapshot_ts"] for row in rows)
    alerts = []
    for plate, track in tracks.items():
        for last_seen_ts, resumed_ts in pairwise([*sorted(track), None]):
            row, gap = track[last_seen_ts], (resumed_ts or latest_ts) - last_seen_ts
            if (
                plate
                and row["service_id"]
                and row["direction"]
                and gap > timedelta(minutes=30)
            ):
                details = (
                    row[name] for name in ("operator_id", "service_id", "lat", "lon")
                )
                alerts.append((plate, last_seen_ts, *details, resumed_ts))
    return sort_rows(alerts)


def test_silence_alerts_match_reference_after_every_batch(live):
    rng, rows = Random(1), [position(NOON, "GONE")]
    for minute in range(0, 400, 10):
        for plate in [*rng.choices(["", *"ABCDEFGH"], k=4), *["FLOOD"] * 2]:
            overrides = {
                "capture_id": rng.randrange(9),
                "operator_id": 2**53 + rng.randrange(3),
                "service_id": rng.choice(["101", '"é\n', ""]),
                "direction": rng.choice(["I", "I", ""]),
                "lat": rng.choice([None, rng.random()]),
            }
            rows.append(position(at(minute), plate, **overrides))
    stream = live(stream_silence_alerts, schemas.POSITIONS)

    for offset, end in pairwise([0, 99, 101, 172, len(rows)]):
        stream.deliver(rows[offset:end] * 2)
        assert stream.rows() == compute_expected_silences(rows[:end])
        assert stream.state_rows <= 11

    assert {alert[-1] is None for alert in stream.rows()} == {True, False}


def test_rows_within_allowed_lateness_cause_no_false_alerts(live):
    rng = Random(5)
    rows = [
        position(at(10 * n), plate)
        for n in range(60)
        for plate in rng.sample("ABCDEF", 2)
    ]
    rows.sort(
        key=lambda row: row["snapshot_ts"] + timedelta(minutes=rng.choice([0, 90]))
    )
    rows.append(position(at(days=1), plate=""))
    expected = compute_expected_silences(rows)
    stream = live(
        partial(stream_silence_alerts, disorder=timedelta(minutes=90)),
        schemas.POSITIONS,
    )

    for offset, end in pairwise([0, 41, 80, len(rows)]):
        stream.deliver(rows[offset:end])
        cutoff = max(row["snapshot_ts"] for row in rows[:end]) - timedelta(
            minutes=90 + 30
        )
        assert stream.rows("plate", "last_seen_ts") == [
            row[:2] for row in expected if row[1] < cutoff
        ]

    assert stream.rows() == expected and not set(
        compute_expected_silences(rows[:41])
    ) <= set(expected)


def test_alert_opens_on_timeout_and_closes_when_reporting_resumes(live):
    stream = live(stream_silence_alerts, schemas.POSITIONS)
    stream.deliver(
        [position(NOON, "A"), position(NOON, "C", direction=""), position(at(30), "B")]
    )
    assert stream.rows() == []
    stream.deliver([position(at(30, milliseconds=1), plate="")])
    assert (
        stream.rows("plate", "resumed_ts") == [("A", None)] and stream.state_rows == 3
    )
    stream.deliver([position(at(45), "A", service_id="")])
    assert stream.rows("plate", "resumed_ts") == [("A", at(45))]


def test_late_response_merges_two_outages(spark, live):
    valid_body = '{"fecha_consulta": "20260508120000", "posiciones": [""]}'
    timestamps = at(-10), at(-10), at(5), at(35), at(50, microseconds=1)
    responses = [(n, ts, 503, "busy") for n, ts in enumerate(timestamps)]
    responses += [(7, at(0), 200, valid_body), (8, at(45), 200, "{")]
    late = [(9, at(20), None, None), (10, at(60, microseconds=1), 200, valid_body)]
    stream = live(stream_feed_outages, schemas.RESPONSES)

    stream.deliver(responses)
    assert stream.rows() == [
        ("bad_json", at(45), at(45), 1, True),
        ("fetch_failed", at(-10), at(5), 3, False),
        ("fetch_failed", at(35), at(35), 1, False),
        ("fetch_failed", timestamps[-1], timestamps[-1], 1, True),
    ]
    stream.deliver(late)
    assert stream.rows() == [
        ("bad_json", at(45), at(45), 1, False),
        ("fetch_failed", at(-10), at(35), 5, False),
        ("fetch_failed", timestamps[-1], timestamps[-1], 1, True),
    ]
    assert stream.rows() == collect_rows(
        feed_outages(frame(spark, responses + late, schemas.RESPONSES))
    )


@pytest.mark.parametrize("ahead", ["positions", "history"])
def test_reconciliation_waits_for_both_streams_and_matches_batch_result(
    spark, live, ahead
):
    rng, stored, metrics, expected = Random(2), [], [make_metric(at(-10), 2, 1, 1)], []
    for ts, operator in (
        (at(10 * step), operator) for step in range(12) for operator in (2, 3)
    ):
        problem = rng.choice([None, "no_metrics", "count_mismatch", "no_positions"])
        problem = problem if stored else None
        store_counts = (70, 1)
        metric_counts = (70, 1 + (problem == "count_mismatch"))
        if problem != "no_positions":
            ids = {"operator_id": operator, "capture_id": 2 * len(stored) + 1}
            rows = [
                position(ts, state="at_stop" if n else "moving", **ids)
                for n in range(70)
            ]
            stored += [*rows, rows[0], rows[1] | {"capture_id": ids["capture_id"] - 1}]
        metrics.append(
            make_metric(
                ts, operator, *metric_counts, "101" if problem == "no_metrics" else None
            )
        )
        one_sided_counts = {
            "no_positions": (None, None, *metric_counts),
            "no_metrics": (*store_counts, None, None),
        }
        expected += [
            (
                ts,
                operator,
                problem,
                *one_sided_counts.get(problem, store_counts + metric_counts),
            )
        ] * bool(problem)
    stream = live(stream_store_reconciliation, schemas.POSITIONS, schemas.METRICS)
    fractions = (0.9, 0.4) if ahead == "positions" else (0.4, 0.9)
    store_split, metric_split = (
        round(fraction * len(rows))
        for fraction, rows in zip(fractions, (stored, metrics))
    )

    stream.deliver(stored[:store_split], metrics[:metric_split])
    watermark = min(
        stored[store_split - 1]["snapshot_ts"], metrics[metric_split - 1]["snapshot_ts"]
    )
    assert (
        stream.rows()
        == [finding for finding in expected if finding[0] < watermark]
        != []
    )

    mark_complete(spark, stream.checkpoint, at(110))
    stream.deliver(stored[store_split:], metrics[metric_split:])
    assert stream.rows() == expected and len({finding[2] for finding in expected}) == 3
    assert stream.state_rows <= 2


def test_ordered_replay_delivers_every_row_once_in_order(spark, tmp_path):
    timestamps = [at(minute) for minute in Random(3).choices(range(30), k=90)]
    batches = []
    replay = OrderedReplay(positions(spark, map(position, timestamps)), "snapshot_ts")

    def collect_batch(batch_df):
        batches.append([ts for [ts] in collect_rows(batch_df, "snapshot_ts")])

    for _ in replay:
        start(replay.stream, collect_batch, tmp_path).awaitTermination()

    assert sum(batches, []) == sorted(timestamps) and all(
        20 < len(batch) < 40 for batch in batches
    )
