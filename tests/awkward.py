"""A small synthetic dataset of edge cases: boundary values, ties, duplicates and malformed text."""

import json
from datetime import datetime, timedelta
from random import Random

from kerbside.sources.dataset import TABLES, get_table_path
from tests.support import capture, make_metric, position, record, write_parquet

LATEST_TS = datetime(2026, 6, 16, 12, 10)

# Local times that DST transitions skip and repeat in the test session's time zone.
DST_GAP_TS = datetime(2026, 3, 8, 2, 30)
DST_OVERLAP_TS = datetime(2025, 11, 2, 1, 30)

OPERATORS = [-3, 2, 10, 99, 2**53]
SERVICES = [
    "101",
    "101",
    "101",
    "101 ",
    "\u00a0101",
    "0101",
    "b2",
    "B2",
    "",
    " ",
    "～",
    "🚌",
]
PLATES = ["A", "B", "C", "D", "E", "F", "G", "a", " A", ""]
VALID_NUMBERS = [
    "0",
    "5",
    "5.1",
    "0.15",
    "-1",
    "+8",
    ".5",
    "6.",
    " 17 ",
    "2.5e1",
    "007",
    "1e308",
]
INVALID_NUMBERS = [
    "",
    " ",
    "12,5",
    "5d",
    "nan",
    "-inf",
    "1e999",
    "0x1p3",
    "1_0",
    "٣",
    "1e",
    ".",
]
INVALID_TIMESTAMPS = [
    "",
    "31-06-2026 10:00:00",
    "16-06-2026 24:00:00",
    "16-06-2026 12:00:60",
    "2026-06-16",
]

# A city, the equator at the prime meridian, the date line and the North Pole.
BASE_COORDINATES = [(-33.45, -70.65)] * 5 + [(0.0, 0.0), (10.0, 180.0), (90.0, 0.0)]


def write_dataset(output_dir, seed: int = 1) -> str:
    """Write all input tables under ``output_dir``."""
    rng = Random(seed)
    tables = {
        "feed_snapshots": _generate_captures(rng, first_id=5000),
        "feed_files": _generate_responses(rng),
        "stored_positions": _generate_positions(rng),
        "metrics_history": _generate_history(rng),
        "operator_names": [
            (2, 'Línea "2" \\ 🚍,'),
            (10, ""),
            (99, None),
            (7, " a}\n{b "),
        ],
        "service_catalog": _generate_catalog(rng),
        "dashboard_views": _views(rng),
    }
    for table_name, schema in TABLES.items():
        write_parquet(
            get_table_path(output_dir, table_name), tables[table_name], schema
        )
    return str(output_dir)


def _generate_poll_times(rng: Random, num_polls: int) -> list[datetime]:
    """Generate poll timestamps that often fall on or near the queries' time thresholds."""
    intervals = [
        timedelta(minutes=minutes)
        for minutes in (10, 10, 10, 10, 10, 5, 15, 20, 30, 60)
    ]
    intervals += [
        timedelta(minutes=30, microseconds=1),
        timedelta(minutes=10, microseconds=-1),
    ]
    end_times = [
        LATEST_TS,
        datetime(2026, 6, 15, 1),
        DST_GAP_TS + timedelta(hours=1),
        DST_OVERLAP_TS,
    ]
    week_ago = LATEST_TS - timedelta(hours=168)
    day_ago = datetime(2026, 6, 15, 12, 5)
    timestamps = {
        week_ago,
        week_ago - timedelta(seconds=1),
        day_ago,
        day_ago - timedelta(seconds=1),
    }
    for ts in end_times:
        for _ in range(num_polls // len(end_times)):
            timestamps.add(ts)
            ts -= rng.choice(intervals)
    return sorted(timestamps)


def _generate_positions(rng: Random) -> list[dict]:
    buses = [{"plate": plate} for plate in [*PLATES, "A", ""]]
    choices = {
        "operator_id": OPERATORS,
        "service_id": SERVICES,
        "direction": ["I", "I", "I", "R", ""],
        "state": ["moving", "moving", "at_stop", "stopped", "stopped"],
        "place": BASE_COORDINATES,
    }
    timestamps = _generate_poll_times(rng, 100)
    timestamps = sorted(timestamps + rng.sample(timestamps, 10))
    rows = []
    for ts, capture_id in zip(
        timestamps, rng.sample(range(-50, 1000), len(timestamps))
    ):
        for index, bus in enumerate(rng.sample(buses, len(buses) - 1)):
            for name, values in choices.items():
                if name not in bus or rng.random() < 0.1:
                    bus[name] = rng.choice(values)
            speed = rng.choice(
                [None, -1.0, 0.0, 12.5, 30.0, 120.0, 255.0, rng.random()]
            )
            values = bus | _generate_coordinates(rng, *bus["place"])
            values |= {"speed_now": speed, "speed_avg": speed}
            rows.append(
                position(ts, capture_id=capture_id, record_pos=index * 31, **values)
            )
    rows += rng.choices(rows, k=40) + [rows[-1]] * 300
    rng.shuffle(rows)
    return rows


def _generate_coordinates(rng: Random, lat: float, lon: float) -> dict:
    if rng.random() < 0.06:
        lat, lon = rng.choice(
            [(None, lon), (lat, None), (0.0, 0.0), (91.0, lon), (lat, 1e300)]
        )
        return {"lat": lat, "lon": lon}
    jitter = rng.choice([0.0005, 0.003, 0.015])
    lon += rng.uniform(-180, 180) if lat == 90 else rng.uniform(-jitter, jitter)
    return {
        "lat": min(90.0, lat + rng.uniform(-jitter, jitter)),
        "lon": (lon + 180) % 360 - 180,
    }


def _generate_history(rng: Random) -> list[dict]:
    rows = []
    for ts in _generate_poll_times(rng, 120):
        for operator in rng.sample(OPERATORS, 4):
            services = rng.sample(sorted(set(SERVICES)), rng.choice([0, 1, 1, 3]))
            total = rng.choice([0, 4, 5, 10, 10, 10, 16, 200])
            moving = rng.choice([0, total // 4, total // 2, total])
            rows += [
                make_metric(ts, operator, total, moving, service)
                for service in services
            ]
            if rng.random() < 0.9:
                rows.append(make_metric(ts, operator, total, moving))
            if rng.random() < 0.05:
                rows.append(make_metric(ts, operator, 3, 1, level="service"))
    rng.shuffle(rows)
    return rows


def _generate_captures(rng: Random, first_id: int) -> list[dict]:
    timestamps = [
        LATEST_TS + timedelta(minutes=minutes)
        for minutes in (0, 0, 10, 10, 40, 70, 70, 71)
    ]
    timestamps += [
        LATEST_TS - timedelta(hours=168, minutes=-71),
        DST_GAP_TS,
        DST_OVERLAP_TS,
    ]
    payloads = [
        (ts, [_generate_record(rng, ts) for _ in range(40)]) for ts in timestamps
    ]
    payloads += [
        (invalid_ts, [record()])
        for invalid_ts in (None, "", "20260631120000", "2026061612000")
    ]
    payloads += [
        (LATEST_TS, None),
        (LATEST_TS, []),
        (LATEST_TS + timedelta(days=30), [None, ""]),
    ]
    rng.shuffle(payloads)
    return [
        capture(first_id + index, records, ts)
        | {"landed_ts": LATEST_TS + timedelta(seconds=rng.uniform(-9000, 9000))}
        for index, (ts, records) in enumerate(payloads)
    ]


def _generate_record(rng: Random, snapshot_ts: datetime) -> str | None:
    def choose_mostly_valid(valid, invalid):
        return rng.choice(invalid if rng.random() < 0.08 else valid)

    gps_ts = snapshot_ts - timedelta(seconds=rng.choice([-90, 0, 7, 59, 600, 600, 601]))
    unpadded_ts = f"{gps_ts.day}-{gps_ts.month}-{gps_ts.year} {gps_ts.hour}:{gps_ts.minute}:{gps_ts.second}"
    text = record(
        speeds=[
            rng.choice(VALID_NUMBERS * 2 + INVALID_NUMBERS)
            for _ in range(rng.randint(1, 5))
        ],
        plate=rng.choice(PLATES),
        operator=choose_mostly_valid(
            ["2", "2.0", "10.9", "-3.7", "9.9e1"],
            [*INVALID_NUMBERS, "1e19", str(2**63)],
        ),
        service=rng.choice(SERVICES),
        gps=choose_mostly_valid([gps_ts, unpadded_ts], INVALID_TIMESTAMPS),
        lat=choose_mostly_valid(VALID_NUMBERS, INVALID_NUMBERS),
        lon=choose_mostly_valid(VALID_NUMBERS, INVALID_NUMBERS),
    )
    return choose_mostly_valid(
        [text, text + ";"], [None, text[: rng.randrange(len(text))]]
    )


def _generate_responses(rng: Random) -> list[tuple]:
    rows = []
    for parsed_capture in _generate_captures(rng, first_id=9000):
        payload = {key: parsed_capture[key] for key in ("posiciones", "fecha_consulta")}
        body = json.dumps(payload, indent=rng.choice([None, 2]))
        rows.append(
            (
                parsed_capture["capture_id"],
                parsed_capture["landed_ts"],
                rng.choice([200, 399]),
                body,
            )
        )
    valid_body = json.dumps(
        {"fecha_consulta": "20260616120000", "posiciones": [record()]}
    )
    failures = [
        (None, None),
        (400, valid_body),
        (200, None),
        (200, ""),
        (200, valid_body[:-1]),
        (200, "[]"),
    ]
    return rows + [
        (index, DST_GAP_TS, *failure) for index, failure in enumerate(failures)
    ]


def _generate_catalog(rng: Random) -> list[tuple]:
    codes = [*SERVICES, "\t101\u3000", "never run", None]
    names = ["North", "NORTH", "South, Ltd.", "", None]
    return [(index * 3, rng.choice(codes), rng.choice(names)) for index in range(25)]


def _views(rng: Random) -> list[tuple]:
    operator_filters = [None, [], [2], [2, 2, 99], [None], [10, None], [12345]]
    view_times = [
        LATEST_TS + timedelta(hours=hours) for hours in (-2000, -30, 0, 1, 24, 500)
    ]
    return [
        (
            view_id,
            rng.choice(view_times),
            rng.choice([None, 1, 24, 168]),
            rng.choice(operator_filters),
        )
        for view_id in range(40)
    ]
