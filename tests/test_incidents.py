"""Tests for silence and stall alert classification, mostly on hand-computed synthetic cases."""

from kerbside.operators.incidents import classify_silences, silences, stall_outcomes
from kerbside.queries.streams_sql import STREAM_SILENCE_ALERTS
from kerbside.sources.dataset import load
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    position,
    positions,
    collect_rows,
)


def test_batch_silences_match_streaming_alerts(spark, samples):
    data_dir = str(samples / "sf0.001")
    silences_df = silences(load(spark, data_dir, "stored_positions")).drop("end_ts")
    assert_same_rows(
        collect_rows(silences_df),
        connect_duckdb(data_dir).execute(STREAM_SILENCE_ALERTS).fetchall(),
    )


def test_silence_is_attributed_to_feed_only_when_missed_polls_explain_it(spark):
    minutes_by_plate = {
        "STEADY": [0, 10, 20, 80, 90, 110, 120, 130],
        "EXCUSED": [0, 80, 110, 130],
        "FAULTY": [0, 90, 120],
        "GONE": [10],
    }
    rows = [
        position(at(minute), plate)
        for plate, minutes in minutes_by_plate.items()
        for minute in minutes
    ]
    rows += [
        position(at(minute), "POLLED", operator_id=3) for minute in range(0, 131, 10)
    ]
    rows += [position(at(minute), "RIVAL", operator_id=3) for minute in (20, 110)]
    rows += [position(at(0), "PARKED", service_id="")]

    causes_df = classify_silences(positions(spark, rows * 2))

    assert collect_rows(
        causes_df, "plate", "silent_min", "feed_gaps", "unpolled_min", "cause"
    ) == [
        ("EXCUSED", 80, 1, 50, "feed"),
        ("FAULTY", 90, 1, 50, "bus"),
        ("GONE", 120, 2, 60, "bus"),
        ("RIVAL", 90, 0, 0, "bus"),
        ("STEADY", 60, 1, 50, "feed"),
    ]


def test_stall_outcome_is_determined_by_next_trip_within_one_day(spark):
    def make_stall(plate, minute=0):
        return [position(at(minute + offset), plate, "stopped") for offset in (0, 30)]

    def make_trip(plate, minute, service_id):
        route = {"service_id": service_id, "direction": "R"}
        return [position(at(minute + offset), plate, **route) for offset in (0, 10)]

    rows = [
        *make_stall("BACK"),
        *make_trip("BACK", 50, "101"),
        *make_trip("BACK", 200, "202"),
    ]
    rows += [*make_stall("MOVED"), *make_trip("MOVED", 30 + 1440, "202")]
    rows += [
        *make_stall("OUT"),
        *make_trip("OUT", 31 + 1440, "101"),
        *make_stall("RECENT", 600),
    ]

    outcomes_df = stall_outcomes(positions(spark, rows))

    assert collect_rows(
        outcomes_df, "plate", "next_service_id", "wait_min", "outcome"
    ) == [
        ("BACK", "101", 20, "same_service"),
        ("MOVED", "202", 1440, "reassigned"),
        ("OUT", None, None, "withdrawn"),
        ("RECENT", None, None, "pending"),
    ]
