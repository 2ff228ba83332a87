"""Test route shape and headway inference on a synthetic network with known ground truth."""

from collections import defaultdict
from random import Random

import numpy as np
import pytest

from kerbside.operators import routes, shares
from kerbside.operators.routes import route_shapes, service_headways
from kerbside.operators.tracks import ROUTE
from kerbside.sources.dataset import load
from tests.support import assert_same_rows, at, position, positions, collect_rows

KM_PER_DEGREE = 111.195
RADIUS_KM = 3
KM_PER_MINUTE = 1.5 * np.pi * RADIUS_KM / 55

# Routes are complex points (east + i * north) 10 metres apart. The horseshoe bends back, so sorting
# along an axis cannot order it. The serpentine alternates left and right half turns for 60 km.
HORSESHOE = RADIUS_KM * np.exp(1j * np.arange(0, 1.5 * np.pi, 0.01 / RADIUS_KM))
SERPENTINE = np.cumsum(
    0.01 * np.exp(1j * np.arcsin(np.sin(np.arange(0, 60, 0.01) / RADIUS_KM)))
)

BUSY_LINES = {
    (2, "EVEN", "I"),
    (2, "EVEN", "R"),
    (7, "EVEN", "I"),
    (2, "BUNCHED", "I"),
    (3, "SHARED", "I"),
    (2, "LONG", "I"),
}


def simulate_bus_fixes(
    service, departures, operators=(2,), direction="I", east_deg=20.0, path=HORSESHOE
):
    """Yield noisy GPS fixes for one bus per departure, polled about every ten minutes."""
    rng = Random(service.lower() + direction)
    poll_minutes = [10 * step + Random(step).randrange(300) / 60 for step in range(300)]
    for bus_index, departure in enumerate(departures):
        for minute in poll_minutes:
            point_index = round((minute - departure) * KM_PER_MINUTE * 100)
            if not 0 <= point_index < len(path):
                continue
            point_km = path[point_index if direction == "I" else -1 - point_index]
            sigma = rng.choices([0.01, 1.5, 500], weights=[97, 2, 1])[0]
            degrees = (
                point_km + complex(rng.gauss(0, sigma), rng.gauss(0, sigma))
            ) / KM_PER_DEGREE
            yield position(
                at(minute),
                f"{service}{direction}{east_deg}-{bus_index}",
                operator_id=operators[bus_index % len(operators)],
                service_id=service,
                direction=direction,
                lat=degrees.imag,
                lon=(east_deg + degrees.real + 180) % 360 - 180,
            )


def group_rows(rows, *columns):
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[column] for column in columns)].append(row)
    return groups


@pytest.fixture(scope="module")
def network(spark):
    regular = range(0, 1440, 8)
    bunched = [start + lag for start in range(0, 1440, 16) for lag in (0, 2)]
    # Minutes are offsets from noon: no departures from 14:00 to 18:08 or from 22:00 to 06:00.
    interrupted = [
        start for start in regular if not (120 < start < 368 or 600 < start < 1080)
    ]
    # The second overnight gap is four hours longer than the first.
    late_start = [
        t for t in range(0, 2900, 8) if not (600 < t < 1080 or 2040 < t < 2760)
    ]
    rows = [
        *simulate_bus_fixes("EVEN", regular),
        *simulate_bus_fixes("EVEN", regular, direction="R"),
        *simulate_bus_fixes("EVEN", regular, operators=[7], east_deg=180.0),
        *simulate_bus_fixes("BUNCHED", bunched),
        *simulate_bus_fixes("LONG", regular, path=SERPENTINE),
        *simulate_bus_fixes("OUTAGE", interrupted),
        *simulate_bus_fixes(
            "STRIKE", [start for start in range(0, 2880, 8) if not 360 < start < 2160]
        ),
        *simulate_bus_fixes("LATE START", late_start),
        *simulate_bus_fixes("RARE", range(0, 2800, 200)),
        *simulate_bus_fixes("ONE TRIP", [0]),
        *simulate_bus_fixes("SHARED", regular, operators=[3, 3, 4]),
    ]
    misspelt = [row | {"service_id": " even"} for row in rows[:50]]
    edge_cases = [
        position(lat=None),
        position(lat=0.0, lon=0.0),
        position(plate="X", direction=""),
    ]
    edge_cases += [
        position(at(minute), "P", service_id="PARKED") for minute in (0, 10, 20)
    ]
    return positions(spark, misspelt + rows[50:] + rows[-50:] + edge_cases)


@pytest.fixture(scope="module")
def shapes(network):
    return group_rows(route_shapes(network).orderBy("point_no").collect(), *ROUTE)


@pytest.fixture(scope="module")
def headways(network):
    return group_rows(service_headways(network).collect(), *ROUTE)


@pytest.mark.parametrize("line", sorted(BUSY_LINES), ids=str)
def test_route_shapes_match_ground_truth_end_to_end(shapes, line):
    (operator, service, direction), points = line, shapes[line]
    true_path = SERPENTINE if service == "LONG" else HORSESHOE
    degrees = [
        complex(p.lon % 360 - (180 if operator == 7 else 20), p.lat) for p in points
    ]
    distances = np.abs(np.array(degrees)[:, None] * KM_PER_DEGREE - true_path)
    index_deltas = np.diff(distances.argmin(axis=1))

    assert [point.point_no for point in points] == list(range(1, len(points) + 1))
    assert distances.min(axis=1).max() < 0.06
    assert (index_deltas > 0).all() if direction == "I" else (index_deltas < 0).all()
    assert points[-1].km == pytest.approx(len(true_path) / 100, rel=0.05)


def test_every_reported_route_has_shape_or_skip_reason(shapes):
    outcomes = {route: points[0][3:6] for route, points in shapes.items()}
    irregular_services = "OUTAGE", "STRIKE", "LATE START", "RARE", "ONE TRIP"
    canonical_routes = BUSY_LINES | {
        (2, service, "I") for service in irregular_services
    }
    assert outcomes == {route: ("line", *route[:2]) for route in canonical_routes} | {
        (2, " even", "I"): ("line", 2, "EVEN"),
        (4, "SHARED", "I"): ("line", 3, "SHARED"),
        (2, "101", ""): ("not_in_service", None, None),
        (2, "101", "I"): ("no_trip", None, None),
        (2, "PARKED", "I"): ("no_movement", None, None),
    }


def test_route_shapes_cover_all_sample_routes(spark, samples):
    positions_df = load(spark, samples / "sf0.01", "stored_positions")
    actual = group_rows(route_shapes(positions_df).collect(), *ROUTE)

    row_counts = {
        row[:3]: row[3] for row in collect_rows(positions_df.groupBy(*ROUTE).count())
    }
    assert set(actual) == set(row_counts)
    active_routes = [
        route for route, count in row_counts.items() if count >= 20 and all(route[1:])
    ]
    assert {actual[route][0].status for route in active_routes if route[1].strip()} == {
        "line"
    }


@pytest.mark.parametrize("line", sorted(BUSY_LINES), ids=str)
def test_resolves_headways_shorter_than_polling_interval(headways, line):
    checkpoints = group_rows(headways[line], "checkpoint")
    assert sorted(checkpoints) == [(number,) for number in range(7)]
    for hourly_rows in checkpoints.values():
        stats = [
            (row.mean_min, row.variation, row.expected_wait_min) for row in hourly_rows
        ]
        mean, variation, wait = np.average(
            stats, 0, [row.headways for row in hourly_rows]
        )

        assert mean == pytest.approx(8, rel=0.05)
        assert variation == pytest.approx(0.75 if "BUNCHED" in line else 0, abs=0.1)
        assert wait == pytest.approx(6.25 if "BUNCHED" in line else 4, rel=0.1)


@pytest.mark.parametrize(
    "service, minutes, breaks", [("STRIKE", 1800, 0), ("LATE START", 240, 1)]
)
def test_only_regular_idle_hours_count_as_night_break(
    headways, service, minutes, breaks
):
    for hourly_rows in group_rows(headways[2, service, "I"], "checkpoint").values():
        assert max(row.longest_min or 0 for row in hourly_rows) == pytest.approx(
            minutes, abs=17
        )
        assert sum(row.outages for row in hourly_rows) == 1
        assert sum(row.night_breaks for row in hourly_rows) == breaks


def test_outage_counts_as_headway_and_overnight_gap_as_break(headways):
    midpoint = {
        row.hour_of_day: row
        for row in headways[2, "OUTAGE", "I"]
        if row.checkpoint == 3
    }
    assert midpoint[14].longest_min == pytest.approx(248, abs=9)
    assert midpoint[14].expected_wait_min > 100
    assert midpoint[22].longest_break_min == pytest.approx(480, abs=9)
    assert [hour for hour, row in midpoint.items() if row.night_breaks] == [22]


def test_computes_headways_for_low_frequency_service(headways):
    means = [row.mean_min for row in headways[2, "RARE", "I"] if row.headways]
    assert np.median(means) == pytest.approx(200, abs=3)


def test_every_gap_between_passings_is_headway_or_night_break(headways):
    for route_rows in headways.values():
        for hourly_rows in group_rows(route_rows, "checkpoint").values():
            assert (
                sum(
                    row.passings - row.headways - row.night_breaks
                    for row in hourly_rows
                )
                == 1
            )
        assert max(row.coverage for row in route_rows) == 1


def test_partition_count_scales_with_input_size(spark, network, headways, monkeypatch):
    target_rows = network.count() // (2 * spark.sparkContext.defaultParallelism)
    original_staged, rows_per_task = routes.staged, []
    # Floating-point summation order affects the last digit of a cell's mean, which can move it to
    # another route segment. Both results therefore start from the same cells.
    cells_df = routes._route_cells(original_staged(routes._extract_trip_fixes(network)))
    monkeypatch.setattr(routes, "_route_cells", lambda _: cells_df)

    def staged_spy(df):
        staged_df = original_staged(df)
        if {"snapshot_ts", "passed_ts"} & set(staged_df.columns):
            rows_per_task.append(staged_df.count() / len(staged_df.inputFiles()))
        return staged_df

    original_with_gaps = routes._with_gaps
    partition_counts = []

    def with_gaps_spy(passings, checkpoint):
        partition_counts.append(passings.rdd.getNumPartitions())
        return original_with_gaps(passings, checkpoint)

    monkeypatch.setattr(routes, "_with_gaps", with_gaps_spy)
    monkeypatch.setattr(routes, "staged", staged_spy)
    monkeypatch.setattr(shares, "TASK_ROWS", target_rows)
    result_df = service_headways(network)

    expected = [row for route_rows in headways.values() for row in route_rows]
    assert_same_rows(collect_rows(result_df), [tuple(row) for row in expected])
    assert len(rows_per_task) == 2 and max(rows_per_task) < 2 * target_rows
    assert min(partition_counts) >= sum(row.passings for row in expected) / target_rows
