"""Test query boundary conditions on small synthetic inputs with hand-computed results."""

from datetime import date
from math import radians

import pytest

from kerbside.queries.index import all_queries
from kerbside.sources.dataset import TABLES, get_table_path
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    capture,
    make_metric,
    position,
    record,
    collect_rows,
    write_parquet,
)

FRIDAY = date(2026, 5, 8)
SATURDAY = date(2026, 5, 9)
MIDNIGHT = 720

# Distance spanned by 0.01 degrees of latitude.
STEP_KM = 6371 * radians(0.01)


@pytest.fixture
def expect(spark, tmp_path):
    """Return a helper that asserts a query's output for the given tables; the rest are empty."""

    def assert_query_result(name, expected, *args, **tables):
        for table, schema in TABLES.items():
            write_parquet(
                get_table_path(tmp_path / name, table), tables.get(table, []), schema
            )
        result = all_queries()[name](spark, tmp_path / name, *args)
        assert_same_rows(collect_rows(result), expected)

    return assert_query_result


def test_history_audit(expect):
    rows = [
        make_metric(NOON, 1, 5, 2),
        make_metric(NOON, 1, 3, 2, "a"),
        make_metric(NOON, 1, 2, 0, ""),
    ]
    rows += [make_metric(NOON, 2, 5, 2), make_metric(NOON, 2, 5, 3, "a")]
    rows += [make_metric(NOON, 3, 1, 1), make_metric(NOON, 4, 2, 1, "a")]
    discrepancies = [
        (NOON, 2, "sum_mismatch", 5, 2, 5, 3),
        (NOON, 3, "no_service_rows", 1, 1, None, None),
        (NOON, 4, "no_operator_row", None, None, 2, 1),
    ]
    expect("history_audit", discrepancies, metrics_history=rows)


def test_fleet_timeline_forward_fills_for_exactly_one_day(expect):
    rows = [
        make_metric(NOON, 1, 4, 1),
        make_metric(at(1), 2, 9, 9),
        make_metric(at(9), 2, 6, 4),
    ]
    rows += [make_metric(at(1451), 3, 0, 0)]
    ticks = [
        (NOON, 1, 4, 1, 25.0),
        *((at(10 * n), 2, 10, 5, 50.0) for n in range(1, 145)),
    ]
    expect("fleet_timeline", [*ticks, (at(1460), 1, 0, 0, 0.0)], metrics_history=rows)


def test_daily_rollup_splits_days_at_midnight(expect):
    day_end = at(MIDNIGHT, seconds=-1)
    midnight = at(MIDNIGHT)
    rows = [
        make_metric(NOON, 1, 3, 1, "a"),
        make_metric(NOON, 1, 1, 1, ""),
        make_metric(NOON, 1, 99, 9),
    ]
    rows += [
        make_metric(day_end, 1, 4, 4, "a"),
        make_metric(day_end, 2, 2, 0, "a"),
        make_metric(midnight, 2, 0, 0, "a"),
    ]
    expected = [
        (FRIDAY, "service", 1, "a", 2, 4, day_end, 2.5, 500 / 7),
        (FRIDAY, "service", 1, "", 1, 1, NOON, 1.0, 100.0),
        (FRIDAY, "service", 2, "a", 1, 2, day_end, 0.0, 0.0),
        (FRIDAY, "operator", 1, None, 2, 4, NOON, 3.0, 75.0),
        (FRIDAY, "operator", 2, None, 1, 2, day_end, 0.0, 0.0),
        (FRIDAY, "fleet", None, None, 2, 6, day_end, 3.0, 60.0),
    ]
    scopes = [("service", 2, "a"), ("operator", 2, None), ("fleet", None, None)]
    expected += [(SATURDAY, *scope, 1, 0, midnight, 0.0, 0.0) for scope in scopes]
    expect("daily_fleet_rollup", expected, metrics_history=rows)


def test_reporting_gap_must_exceed_fifteen_minutes(expect):
    resumed_ts = at(MIDNIGHT + 10, seconds=30)
    latest_ts = at(MIDNIGHT + 25, seconds=30)
    rows = [
        make_metric(time, 1, 1, 1)
        for time in (at(MIDNIGHT - 20), at(MIDNIGHT - 5), resumed_ts)
    ]
    rows += [make_metric(at(MIDNIGHT), 2, 1, 1, "a"), make_metric(latest_ts, 3, 1, 1)]
    gaps = [
        (1, at(MIDNIGHT - 5), resumed_ts, 15.5, False),
        (2, at(MIDNIGHT), latest_ts, 25.5, True),
    ]
    expect("reporting_gaps", gaps, metrics_history=rows)


def test_low_activity_episodes_exclude_fifty_percent_and_span_thirty_minute_gaps(
    expect,
):
    moving = {-10: 4, 20: 1, 51: 2, 60: 5, 70: 0}
    rows = [
        make_metric(at(MIDNIGHT + minute), 1, 10, count)
        for minute, count in moving.items()
    ]
    episodes = [(-10, 20, 2, 10.0, 9), (51, 51, 1, 20.0, 8), (70, 70, 1, 0.0, 10)]
    episodes = [
        (1, at(MIDNIGHT + start), at(MIDNIGHT + end), *rest)
        for start, end, *rest in episodes
    ]
    expect("low_activity_episodes", episodes, metrics_history=rows)


def test_week_over_week(expect):
    moving = {at(days=-14): 0, at(days=-7): 2, at(59, days=-7): 6, at(30): 5, at(60): 1}
    expected = [
        (1, at(days=-14), 0.0, None, None),
        (1, at(days=-7), 4.0, 0.0, None),
        (1, NOON, 5.0, 4.0, 1.25),
        (1, at(60), 1.0, None, None),
    ]
    rows = [make_metric(time, 1, 9, count) for time, count in moving.items()]
    expect("week_over_week", expected, metrics_history=rows)


def test_anomaly_threshold_is_inclusive_and_weekends_use_separate_baseline(expect):
    rows = [
        make_metric(at(n), 1, 50, count)
        for n, count in enumerate([10, 10, 10, 10, 14, 15, 5])
    ]
    rows += [make_metric(at(days=1), 1, 50, 50), make_metric(at(60), 1, 50, 50)]
    anomalies = [(1, at(5), 15, 10.0, 1.0, 5.0), (1, at(6), 5, 10.0, 1.0, -5.0)]
    expect("activity_anomalies", anomalies, metrics_history=rows)


def test_mean_moving_excludes_window_lower_bound(expect):
    moving = {at(days=-1): 9, at(days=-1, seconds=1): 1, at(days=5): 4}
    rows = [make_metric(time, 1, 9, count) for time, count in moving.items()]
    expect(
        "mean_moving",
        [(1, 2.5)],
        NOON,
        metrics_history=[*rows, make_metric(NOON, 2, 1, 1, "a")],
    )


def test_leaderboard_breaks_ties_by_operator_id(expect):
    rows = [
        make_metric(NOON, 3, 4, 1),
        make_metric(NOON, 1, 2, 2),
        make_metric(NOON, 2, 4, 0),
    ]
    rows += [make_metric(at(seconds=1), 1, 2, 1), make_metric(NOON, 1, 9, 9, "a")]
    ranked = [
        (NOON, 2, 4, 0, 0.0, 1),
        (NOON, 3, 4, 1, 25.0, 2),
        (NOON, 1, 2, 2, 100.0, 3),
    ]
    ranked += [(at(seconds=1), 1, 2, 1, 50.0, 1)]
    expect("snapshot_leaderboard", ranked, metrics_history=rows)


def test_saved_views_include_window_lower_bound(expect):
    rows = [
        make_metric(at(-61), 1, 9, 9),
        make_metric(at(-60), 1, 4, 1),
        make_metric(at(days=-1), 2, 6, 6),
    ]
    view_filters = [
        (1, None),
        (None, []),
        (None, [2, 2, None, 77]),
        (1, [2]),
        (24, [None]),
    ]
    views = [(view_id, NOON, *filters) for view_id, filters in enumerate(view_filters)]
    expected = [
        (0, 4, 1, 3, 1, 25.0, 1),
        (1, 10, 7, 3, 2, 70.0, 3),
        (2, 6, 6, 0, 1, 100.0, 1),
    ]
    expect("saved_view_kpis", expected, metrics_history=rows, dashboard_views=views)


def test_shift_spans_midnight_and_thirty_minute_gap(expect):
    start = at(MIDNIGHT - 10)
    end = at(MIDNIGHT + 20)
    next_start = at(MIDNIGHT + 50, seconds=1)
    rows = [position(time) for time in (start, start, end, next_start)]
    rows += [position(at(MIDNIGHT + 40), state="at_stop"), position(plate="")]
    shifts = [
        (2, "BUS1", start, end, 2, 30.0),
        (2, "BUS1", next_start, next_start, 1, 0.0),
    ]
    expect("vehicle_shifts", shifts, stored_positions=rows)


def test_stopped_spell_requires_thirty_continuous_minutes(expect):
    rows = [position(NOON, bus, "stopped", lat=None) for bus in "ABCD"]
    end_times = {
        "A": at(30),
        "B": at(30, seconds=-1),
        "C": at(30, seconds=1),
        "D": at(30),
    }
    rows += [position(time, bus, "stopped") for bus, time in end_times.items()]
    rows += [
        position(at(10), "D", "at_stop"),
        position(at(30), "A", "moving", capture_id=0),
    ]
    expect(
        "stopped_spells",
        [("A", NOON, at(30), 2, 2, None, -70.65)],
        stored_positions=rows,
    )


def test_legs_count_on_end_date_unless_over_gap_or_speed_limit(expect):
    fixes = [
        (-30, 1.0, "I"),
        (0, 1.02, ""),
        (5, None, "I"),
        (15, 1.03, "I"),
        (46, 1.04, "I"),
    ]
    fixes += [(56, 2.0, "I")]
    rows = [
        position(at(MIDNIGHT + minute), lat=lat, direction=direction)
        for minute, lat, direction in fixes
    ]
    distance = [("BUS1", SATURDAY, 2, 3 * STEP_KM, 0.75)]
    expect("vehicle_daily_distance", distance, stored_positions=rows)
    utilisation = [(2, SATURDAY, 1, 2 * STEP_KM, STEP_KM, 0.5, 4 * STEP_KM)]
    expect("fleet_utilisation", utilisation, stored_positions=rows)


def test_state_transition_is_attributed_to_previous_operator(expect):
    rows = [position(at(minute)) for minute in (0, 10, 20, 30)]
    rows += [
        position(at(minute), state="stopped", operator_id=3) for minute in (60, 91)
    ]
    transitions = [(2, "moving", "moving", 3, 0.75), (2, "moving", "stopped", 1, 0.25)]
    expect("state_transitions", transitions, stored_positions=rows)


def test_direction_change_or_gap_splits_trips_but_not_assignments(expect):
    track = [
        (-61, "I"),
        (-51, "I"),
        (-20, "I"),
        (10, "I"),
        (20, "R"),
        (30, ""),
        (40, ""),
    ]
    rows = [
        position(at(MIDNIGHT + minute), direction=direction)
        for minute, direction in track
    ]
    rows += [position(at(days=2), service_id="")]
    expect(
        "service_trips", [(2, "101", "I", FRIDAY, 2, 1, 20.0)], stored_positions=rows
    )
    assignments = [
        ("BUS1", at(MIDNIGHT - 61), at(days=2), 2, "101", 7),
        ("BUS1", at(days=2), None, 2, "", 1),
    ]
    expect("vehicle_assignments", assignments, stored_positions=rows)


def test_plate_conflict_requires_duplicate_plate_in_latest_captures(expect):
    rows = [position(plate="COPIED")] * 2 + [
        position(plate=plate) for plate in ("", "", "A", "A")
    ]
    rows += [position(plate="AGAIN", capture_id=capture_id) for capture_id in (0, 1)]
    rows += [position(plate="B"), position(plate="B", operator_id=1, capture_id=0)]
    expect(
        "plate_conflicts",
        [(NOON, "A", 2, [2]), (NOON, "B", 2, [1, 2])],
        stored_positions=rows,
    )


def test_rolling_hour_window_includes_both_bounds(expect):
    after_window = at(60, seconds=1)
    rows = [
        position(NOON, "A"),
        position(at(60), "", "stopped"),
        position(after_window, operator_id=3),
    ]
    windows = [
        (NOON, 2, 1, 1),
        (at(60), 2, 2, 1),
        (after_window, 2, 1, 0),
        (after_window, 3, 1, 1),
    ]
    expect("rolling_hour_activity", windows, stored_positions=rows)


def test_turnover_and_service_span_group_by_calendar_day(expect):
    rows = [
        position(NOON, "A"),
        position(at(45), "B"),
        position(at(50), "C", "stopped"),
    ]
    rows += [position(at(MIDNIGHT), plate) for plate in "BCD"]
    expect("fleet_turnover", [(2, SATURDAY, 3, 2, 1)], stored_positions=rows)
    spans = [
        (FRIDAY, NOON, at(45), 2, 45.0),
        (SATURDAY, at(MIDNIGHT), at(MIDNIGHT), 1, None),
    ]
    expect(
        "service_span", [("101", "I", *span) for span in spans], stored_positions=rows
    )


def test_speed_queries_deduplicate_and_keep_speeds_from_0_to_120(expect):
    coords = {"lat": -0.005, "lon": 0.015}
    rows = [
        position(speed_avg=speed, **coords)
        for speed in (0.0, 10.0, 30.0, 120.0, 120.1, None)
    ]
    rows += [position(at(59, days=1), "", "at_stop", speed_avg=5.0, **coords), rows[3]]
    rows += [position(NOON, "B", "stopped", **coords)]
    expect("speed_grid", [(-1, 1, 12, 8, 2, 0.75, 33.0)], stored_positions=rows)
    expect(
        "service_speed_profile",
        [("101", "I", 12, 4, 40.0, 20.0)],
        stored_positions=rows,
    )


def test_bus_is_off_route_when_two_cells_from_nearest_bus(expect):
    def make_position_in_cell(plate, y, x, **overrides):
        return position(
            NOON, plate, lat=(y + 0.5) / 200, lon=(x + 0.5) / 200, **overrides
        )

    off_route_rows = [
        make_position_in_cell("C", 3, 1),
        make_position_in_cell("C", 4, 1),
    ]
    rows = [
        make_position_in_cell("A", 0, 0),
        make_position_in_cell("B", 1, 1),
        *off_route_rows,
    ]
    rows += [
        make_position_in_cell("A", 3, 1, service_id="few"),
        make_position_in_cell("B", 9, 9, service_id="few"),
    ]
    columns = (
        "capture_id",
        "record_pos",
        "snapshot_ts",
        "plate",
        "service_id",
        "lat",
        "lon",
    )
    expected = [tuple(row[name] for name in columns) for row in off_route_rows]
    expect("off_route_positions", expected, stored_positions=rows)


def test_interlining_groups_link_services_transitively_by_shared_buses(expect):
    assignments = [
        ("A", 2, "b"),
        ("A", 2, "a"),
        ("B", 2, "a"),
        ("B", 1, "z"),
        ("C", 3, "a"),
    ]
    assignments += [("", 3, "a"), ("", 2, "a"), ("C", 2, ""), ("A", 2, "")]
    rows = [
        position(plate=plate, operator_id=operator, service_id=service)
        for plate, operator, service in assignments
    ]
    groups = [(*line, 1, "z", 3, 2) for line in [(1, "z"), (2, "a"), (2, "b")]]
    expect(
        "interlining_groups", [*groups, (3, "a", 3, "a", 1, 1)], stored_positions=rows
    )


def test_gps_fix_exactly_ten_minutes_old_is_not_stale(expect):
    times = [at(-10), at(-10, seconds=-30), NOON, "8-5-2026 12:0:0", at(seconds=1)]
    records = [*(record(gps=time) for time in times), record(plate=""), record(lat="x")]
    health = [(2, "BUS1", 5, 1, 1, 4, 10.5, at(seconds=1))]
    expect("gps_unit_health", health, feed_snapshots=[capture(1, records)])


def test_gps_trace_uses_latest_transmission_of_last_record(expect):
    captures = [
        capture(
            1, [record([9], gps=NOON), record(["bad"], gps=at(days=-3)) + ";cut;short"]
        ),
        capture(
            2,
            [record([8], gps=NOON), record([1, 2, 3, 4, 5], gps=NOON), None],
            time=None,
        ),
    ]
    common_fields = 2, "101", "I", -33.45, -70.65
    trace = [
        ("BUS1", at(days=-3), *common_fields, None, 1),
        ("BUS1", NOON, *common_fields, 1.0, 6),
    ]
    expect("decode_gps_trace", trace, feed_snapshots=captures)


def test_votes_and_coverage_trim_service_codes_and_use_last_catalog_row(expect):
    catalog_rows = [
        ("a", "Old"),
        ("a\t", "North"),
        ("b", "South"),
        ("c", "East"),
        ("d", None),
        ("e", "Z"),
    ]
    tables = {
        "service_catalog": [(row_no, *row) for row_no, row in enumerate(catalog_rows)],
        "stored_positions": [
            position(service_id=code) for code in [*"bbbcadA", " a", " "]
        ],
    }
    votes = [(2, "North", 2, 0.5, 1), (2, "South", 1, 0.25, 2), (2, "East", 1, 0.25, 3)]
    expect("operator_name_votes", votes, **tables)
    coverage = [
        ("A", "not_in_catalog", None, 1, 1),
        ("a", "matched", "North", 1, 2),
        ("b", "matched", "South", 1, 3),
        ("c", "matched", "East", 1, 1),
        ("d", "matched", None, 1, 1),
        ("e", "not_seen", "Z", 0, 0),
    ]
    expect("catalog_coverage", coverage, **tables)
