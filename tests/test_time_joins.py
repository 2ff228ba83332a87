"""Tests for as-of and interval joins against brute-force results on synthetic data."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql.types import StructType

from kerbside import schemas
from kerbside.operators import skew
from kerbside.operators.context import episode_stopped_buses, positions_with_metrics
from kerbside.operators.time_joins import (
    _BucketGrid,
    _Intervals,
    as_of_join,
    interval_join,
)
from kerbside.operators.tracks import stopped_spells
from kerbside.operators.trends import low_activity_episodes
from tests.support import (
    NOON,
    at,
    frame,
    sort_rows,
    make_metric,
    position,
    positions,
    collect_rows,
)

KEYS = ["X100"] * 4 + ["a", "b", "", None]


def table(spark, rows, schema):
    return frame(spark, rows, StructType.fromDDL(schema))


def assert_only_equi_joins(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.fixture(params=["broadcast", "salted"])
def any_plan(request, monkeypatch):
    """Run once with a broadcast join and once salted, with broadcast disabled and X100 as a hot key."""
    if request.param == "salted":
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(skew, "_PROBE_FRACTION", 1.0)
        monkeypatch.setattr(skew, "HOT_KEY_ROWS", 40)


def test_as_of_join_matches_latest_prior_row_across_buckets(spark, any_plan):
    rng = Random(0)

    def random_ts():
        return at(
            days=rng.choice([-400, -9, 0, 0, 1, 30]), hours=6 * rng.randrange(-4, 4)
        )

    left_rows = [
        (n, rng.choice([*KEYS, "unmeasured"]), random_ts()) for n in range(400)
    ]
    left_rows += [(-1, "X100", NOON)] * 200 + [(-2, "X100", None)]
    right_rows = [(rng.choice(KEYS), random_ts(), rng.randrange(3)) for _ in range(60)]
    right_rows += [("a", at(days=-9000), 7), ("b", at(days=9000), 8), ("X100", None, 9)]

    def find_latest_match(key, ts):
        candidates = [
            row[1:]
            for row in right_rows
            if row[0] == key and None not in (key, ts, row[1])
        ]
        return max(
            (match for match in candidates if match[0] <= ts), default=(None, None)
        )

    joined_df = as_of_join(
        table(spark, left_rows, "id long, key string, time timestamp_ntz"),
        table(spark, right_rows, "key string, known_ts timestamp_ntz, value long"),
        ["key"],
        "time",
        "known_ts",
    )

    assert collect_rows(joined_df) == sort_rows(
        (*row, *find_latest_match(*row[1:])) for row in left_rows
    )
    assert_only_equi_joins(joined_df)


@pytest.mark.parametrize(
    "direction, tolerance",
    [("forward", None), ("nearest", None), ("backward", timedelta(hours=6))],
)
def test_as_of_join_respects_direction_and_tolerance(spark, direction, tolerance):
    rng = Random(2)

    def random_ts():
        return at(
            days=rng.choice([-30_000, -9, 0, 0, 1, 30]), hours=6 * rng.randrange(-4, 4)
        )

    left_rows = [(rng.choice(KEYS), random_ts()) for _ in range(300)] + [("X100", None)]
    right_rows = [(rng.choice(KEYS), random_ts(), rng.randrange(3)) for _ in range(60)]

    def find_closest_match(key, ts):
        candidates = [
            row[1:] for row in right_rows if row[0] == key and None not in (key, ts)
        ]
        candidates = [
            (t, n) for t, n in candidates if t >= ts or direction != "forward"
        ]
        candidates = [
            (t, n) for t, n in candidates if t <= ts or direction != "backward"
        ]
        candidates = [
            (t, n)
            for t, n in candidates
            if tolerance is None or abs(t - ts) <= tolerance
        ]
        return min(
            candidates,
            key=lambda m: (abs(m[0] - ts), m[0], -m[1]),
            default=(None, None),
        )

    # These column names deliberately collide with the join's internal column names.
    joined_df = as_of_join(
        table(spark, left_rows, "bucket string, moment timestamp_ntz"),
        table(spark, right_rows, "bucket string, match timestamp_ntz, distance long"),
        ["bucket"],
        "moment",
        "match",
        direction=direction,
        tolerance=tolerance,
    )

    assert collect_rows(joined_df) == sort_rows(
        (*row, *find_closest_match(*row)) for row in left_rows
    )


def test_joins_reject_ambiguous_column_names(spark):
    df = table(spark, [], "key string, a timestamp_ntz, b timestamp_ntz")
    with pytest.raises(ValueError, match="both sides"):
        as_of_join(df, df, ["key"], "a", "b")
    with pytest.raises(ValueError, match="both sides"):
        interval_join(df, df, ["key"], ("a", "b"), ("a", "b"))


def test_position_matches_metric_at_same_timestamp_but_not_later(spark):
    metric_rows = [
        make_metric(NOON, 2, 4, 1, "101"),
        make_metric(at(5), 2, 9, 9),
        make_metric(at(5), 2, 7, 7, "101 "),
    ]
    position_rows = [
        position(at(microseconds=-1)),
        position(NOON),
        position(at(days=3, seconds=30)),
    ]
    metrics_df = frame(spark, metric_rows, schemas.METRICS)
    joined_df = positions_with_metrics(positions(spark, position_rows * 2), metrics_df)
    assert collect_rows(joined_df, "total_buses", "metric_age_min") == [
        (None, None),
        (4, 0),
        (4, 4320.5),
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_interval_join_returns_each_overlap_exactly_once(spark, any_plan, how):
    rng = Random(1)

    def generate_intervals(count):
        for interval_id in range(count):
            start = at(30 * rng.randrange(-99, 99))
            duration = timedelta(minutes=rng.choice([-30, 0, 0, 30, 30, 60, 150, 6000]))
            yield rng.choice(KEYS), start, start + duration, interval_id

    def overlaps(left, right):
        if None in (*left[:3], *right[:3]) or left[0] != right[0]:
            return False
        return max(left[1], right[1]) <= min(left[2], right[2])

    left_rows = [
        *generate_intervals(70),
        ("a", None, NOON, -1),
        *[("X100", NOON, NOON, -2)] * 2,
    ]
    right_rows = [
        *generate_intervals(40),
        ("a", NOON, None, -1),
        *[("X100", at(-90), NOON, -2)] * 60,
    ]
    matched = [
        (*left, *right[1:])
        for left in left_rows
        for right in right_rows
        if overlaps(left, right)
    ]
    unmatched = [
        (*left, None, None, None)
        for left in left_rows
        if not any(overlaps(left, right) for right in right_rows)
    ]

    joined_df = interval_join(
        table(
            spark, left_rows, "key string, a timestamp_ntz, b timestamp_ntz, one long"
        ),
        table(
            spark,
            right_rows,
            "key string, c timestamp_ntz, d timestamp_ntz, other long",
        ),
        ["key"],
        ("a", "b"),
        ("c", "d"),
        how,
    )

    assert collect_rows(joined_df) == sort_rows(matched + unmatched * (how == "left"))
    assert_only_equi_joins(joined_df)


def test_interval_join_bounds_bucket_fanout_for_any_interval_length(spark):
    rng = Random(3)

    def generate_intervals():
        for interval_id in range(80):
            start = at(
                hours=rng.choice([-1, 1]) * rng.randrange(32 ** rng.randrange(4))
            )
            hours = rng.choice(
                [0, 0.5, 31, 32, 33, 1023, 1024, 1025, 40_000, 2_000_000]
            )
            yield "X100", start, start + timedelta(hours=hours), interval_id
        yield from [
            ("X100", NOON, datetime.max, -1),
            ("X100", datetime.min, datetime.max, -2),
        ]

    left_rows = list(generate_intervals())
    right_rows = list(generate_intervals())
    left_df = table(
        spark, left_rows, "key string, a timestamp_ntz, b timestamp_ntz, bucket long"
    )
    right_df = table(
        spark, right_rows, "key string, c timestamp_ntz, d timestamp_ntz, lane long"
    )

    joined_df = interval_join(left_df, right_df, ["key"], ("a", "b"), ("c", "d"))

    assert collect_rows(joined_df, "bucket", "lane") == sorted(
        (m, n)
        for _, a, b, m in left_rows
        for _, c, d, n in right_rows
        if max(a, c) <= min(b, d)
    )
    grid = _BucketGrid(timedelta(hours=1))
    exploded_df = _Intervals(left_df, ("a", "b"), grid, 1).listed_for(
        _Intervals(right_df, ("c", "d"), grid, 0)
    )
    assert (
        max(fanout for _, fanout in exploded_df.groupBy("bucket").count().collect())
        <= 33 + 2 * 5
    )


def test_stopped_spell_matches_episode_on_zero_length_overlap(spark):
    moving_by_minute = {0: 1, 10: 1, 20: 9, 30: 2, 40: 9, 300: 3}
    history_df = frame(
        spark,
        [make_metric(at(t), 2, 10, n) for t, n in moving_by_minute.items()],
        schemas.METRICS,
    )
    rows = [position(at(t), "A", "stopped") for t in (-30, 0)]
    rows += [position(at(t), "B", "stopped") for t in (5, 35)]
    rows += [position(at(t), "C", "stopped", operator_id=3) for t in (0, 30)]

    spells_df = stopped_spells(positions(spark, rows))
    joined_df = episode_stopped_buses(low_activity_episodes(history_df), spells_df)

    assert collect_rows(joined_df, "episode_start", "plate", "overlap_min") == [
        (NOON, "A", 0),
        (NOON, "B", 5),
        (at(30), "B", 0),
        (at(300), None, None),
    ]
