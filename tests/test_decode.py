"""Tests for decoding, fleet metrics and response validation against hand-computed results."""

import json
from random import Random

import pytest

from kerbside import schemas
from kerbside.operators import feed_health, metrics
from kerbside.operators.decode import decode_positions
from kerbside.operators.responses import classify_responses, extract_usable_captures
from kerbside.sources.feed import scan_responses, scan_snapshots
from tests.support import NOON, at, capture, frame, record, collect_rows

# Synthetic records, several of them intentionally malformed.
RECORDS = [
    record([30, 20, 10, 0], "A1"),
    record([5, 0, 0, 0], "A2", gps=at(-10)),
    record([40], "A3", service="102", gps=at(-10, seconds=-1)),
    record([0], "A4", "2.0", "102", gps=at(2)),
    record(["", "abc", 7, 1], "B1", "4", gps=at(seconds=-30)),
    record([0, 0, 0, 0, 90], "B2", "4", "201"),
    record(["", ""], "B3", "4", "201"),
    record([9], "B4", "4", "201").rpartition(";")[0],
    record([9], "B5", "4", "201", gps="31-02-2026 11:59:00"),
    record([9], "B6", "x", "201"),
    record([9], "B7", "4", "201", lat=""),
    record([-1], "C1", "99.9", "", gps="8-5-2026 11:55:0"),
    record([30, 20, 10, 0], "A1"),
]

GOOD_BODY = json.dumps({"fecha_consulta": "20260508120000", "posiciones": [record()]})


@pytest.fixture
def captures(spark):
    return frame(
        spark, [capture(7, RECORDS), capture(8, [record()], "noon")], schemas.CAPTURES
    )


def test_decodes_records_into_positions(captures):
    speed_columns = ["speed_now", "speed_max", "speed_min", "speed_avg"]
    columns = ["record_pos", "operator_id", "state", *speed_columns, "age_min"]
    assert collect_rows(decode_positions(captures), *columns) == [
        (0, 2, "moving", 30, 30, 0, 15.0, 1),
        (1, 2, "at_stop", 5, 5, 0, 1.2, 10),
        (3, 2, "stopped", 0, 0, 0, 0.0, -2),
        (4, 4, "moving", 7, 7, 1, 4.0, 0.5),
        (5, 4, "stopped", 0, 0, 0, 0.0, 1),
        (11, 99, "stopped", -1, -1, -1, -1.0, 5),
        (12, 2, "moving", 30, 30, 0, 15.0, 1),
    ]


def test_thresholds_are_configurable(captures):
    decoded_df = decode_positions(captures, max_age_min=11, moving_kmh=30)
    assert collect_rows(decoded_df.filter("state = 'moving'"), "plate") == [("A3",)]


def test_rejected_records_are_quarantined_with_reason(captures):
    assert collect_rows(feed_health.rejected_records(captures)) == [
        (7, 2, "stale", RECORDS[2]),
        (7, 6, "no_speed", RECORDS[6]),
        (7, 7, "too_short", RECORDS[7]),
        (7, 8, "bad_gps_time", RECORDS[8]),
        (7, 9, "bad_operator", RECORDS[9]),
        (7, 10, "bad_coordinate", RECORDS[10]),
        (8, 0, "bad_capture_time", record()),
    ]
    assert collect_rows(feed_health.capture_quality(captures)) == [
        (7, NOON, 0, 13, 7, 1, 5, 1),
        (8, None, None, 1, 0, 0, 1, 0),
    ]


def test_fleet_metrics_aggregate_by_operator_and_service(captures):
    metrics_df = metrics.fleet_metrics(decode_positions(captures)).drop(
        "capture_id", "snapshot_ts"
    )
    assert collect_rows(metrics_df) == [
        (2, "operator", None, 4, 2, 2, 50.0),
        (2, "service", "101", 3, 2, 1, 66.7),
        (2, "service", "102", 1, 0, 1, 0.0),
        (4, "operator", None, 2, 1, 1, 50.0),
        (4, "service", "101", 1, 1, 0, 100.0),
        (4, "service", "201", 1, 0, 1, 0.0),
        (99, "operator", None, 1, 0, 1, 0.0),
        (99, "service", "", 1, 0, 1, 0.0),
    ]


def test_union_of_per_level_metrics_matches_fleet_metrics(captures):
    decoded_df = decode_positions(captures)
    union_df = metrics.union_levels(
        metrics.operator_metrics(decoded_df), metrics.service_metrics(decoded_df)
    )
    assert collect_rows(metrics.derive_rates(union_df)) == collect_rows(
        metrics.fleet_metrics(decoded_df)
    )


def test_responses_get_first_matching_status(spark):
    # Synthetic response bodies, most of them intentionally malformed.
    time_field = '"fecha_consulta": "20260508120000"'
    bodies_by_status = {
        "bad_json": [
            *(
                "",
                " ",
                "null",
                "7",
                '"{}"',
                "[]",
                f"[{GOOD_BODY}]",
                "<html>down</html>",
            ),
            *(GOOD_BODY[:-1], GOOD_BODY.replace('"', "'"), '{"a": NaN}', '{"a": 1,}'),
            *(
                GOOD_BODY + suffix
                for suffix in (" x", "}", "]", ",", ",{}", ',{"body_hash":"1"}]')
            ),
            GOOD_BODY * 2,
        ],
        "bad_time": [
            "{}",
            GOOD_BODY.replace('"20260508120000"', "20260508120000"),
            GOOD_BODY.replace("20260508", "20260532"),
            GOOD_BODY.replace("fecha", "Fecha"),
            f'{{"inner": {GOOD_BODY}}}',
        ],
        "no_list": [
            f"{{{time_field}}}",
            *(
                f'{{{time_field}, "posiciones": {value}}}'
                for value in ("null", '"[1]"', "{}", "3", '""')
            ),
        ],
        "empty": [f'{{{time_field}, "posiciones": [ ]}}'],
        "ok": [
            f"\n {GOOD_BODY}\r\n",
            GOOD_BODY.replace("fecha", "\\u0066echa"),
            f'{{"posiciones": [null], "body_hash": [1], "x": {{"y": 1e999}},\n{time_field}}}',
        ],
    }
    cases = [
        (200, body, status)
        for status, bodies in bodies_by_status.items()
        for body in bodies
    ]
    cases += [(399, GOOD_BODY, "ok"), (200, None, "fetch_failed")]
    cases += [
        (http_status, GOOD_BODY, "fetch_failed") for http_status in (None, 400, 503)
    ]
    rows = [
        (index, NOON, http_status, body)
        for index, (http_status, body, _) in enumerate(cases)
    ]
    classified_df = classify_responses(frame(spark, rows, schemas.RESPONSES))
    actual = collect_rows(classified_df, "capture_id", "http_status", "body", "status")
    assert [row[1:] for row in actual] == cases


def test_corrupted_body_classification_matches_strict_json_parser(spark):
    # Fuzz a synthetic body by randomly deleting, inserting or replacing one or two characters.
    rng = Random(0)
    body = '{"fecha_consulta": "20260508120000", "posiciones": ["a", 1.5, {"k": 1, "k": [true]}]}'
    fuzzed_bodies = []
    for _ in range(5000):
        text = body
        for _ in range(rng.randint(1, 2)):
            offset = rng.randrange(len(text))
            replacement = rng.choice(["", *'{}[],:" 1e.\\\t\x00/'])
            text = text[:offset] + replacement + text[offset + rng.randint(0, 1) :]
        fuzzed_bodies.append(text)

    def get_expected_result(text):
        try:
            payload = json.loads(text)
        except ValueError:
            return True, None
        records = payload.get("posiciones")
        return False, len(records) if isinstance(records, list) else None

    rows = [(index, NOON, 200, text) for index, text in enumerate(fuzzed_bodies)]
    for row in classify_responses(frame(spark, rows, schemas.RESPONSES)).collect():
        is_malformed, record_count = get_expected_result(row.body)
        assert (row.status == "bad_json") == is_malformed, row.body
        assert row.records == record_count or row.status == "bad_time", row.body


def test_non_string_elements_are_counted_but_rejected(spark):
    elements = [[record()], {"a": record()}, 5, True, None, record()]
    body = json.dumps({"fecha_consulta": "20260508120000", "posiciones": elements})
    classified_df = classify_responses(
        frame(spark, [(1, NOON, 200, body)], schemas.RESPONSES)
    )
    assert collect_rows(classified_df, "records") == [(6,)]
    assert collect_rows(
        decode_positions(extract_usable_captures(classified_df)), "record_pos"
    ) == [(5,)]


def test_every_json_file_is_reported_with_status_and_file_name(spark, tmp_path):
    invalid_names = ["2026-05-08T12-00.json", "zone 1+2%.json", f"{10**19}.json"]
    for name in (*invalid_names, "14.partial"):
        (tmp_path / name).write_text(GOOD_BODY)
    (tmp_path / "11.json").write_text(json.dumps(json.loads(GOOD_BODY), indent=2))
    (tmp_path / "12.json").write_text(GOOD_BODY[:30])
    (tmp_path / "13.json").write_bytes(b"\xff\xfe")
    (tmp_path / "15.json").touch()
    (tmp_path / "no name ñ.json").touch()

    classified_df = classify_responses(scan_responses(spark, tmp_path, "json"))

    assert collect_rows(classified_df, "capture_id", "status", "file_name") == [
        (None, "bad_json", "no name ñ.json"),
        *((None, "bad_name", name) for name in sorted(invalid_names)),
        (11, "ok", "11.json"),
        *(
            (capture_id, "bad_json", f"{capture_id}.json")
            for capture_id in (12, 13, 15)
        ),
    ]
    decoded_df = decode_positions(scan_snapshots(spark, tmp_path, "json"))
    assert collect_rows(decoded_df, "capture_id", "plate") == [(11, "BUS1")]
