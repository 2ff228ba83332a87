"""Tests for moment aggregation against NumPy and level shift detection on synthetic data."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql.types import StructType

from kerbside import schemas
from kerbside.operators.moments import (
    merge_moments,
    compute_moments,
    with_running_moments,
)
from kerbside.operators.shifts import detect_fleet_level_shifts, fleet_levels
from tests.support import at, frame, make_metric, collect_rows


@pytest.mark.parametrize("level", [0, 1e9])
def test_merged_moments_match_numpy_even_with_large_mean(spark, level):
    rng = Random(0)
    rows = [
        (rng.randrange(5), rng.randrange(9), rng.gauss(level, 3)) for _ in range(300)
    ]
    values_df = frame(
        spark, [*rows, (0, 99, None)], StructType.fromDDL("day int, hour int, x double")
    )

    daily_df = merge_moments(compute_moments(values_df, ["day", "hour"], "x"), ["day"])
    running_df = with_running_moments(daily_df, Window.orderBy("day"), "so_far")

    def expected_moments(days):
        values = np.array([x for day, _, x in rows if day in days])
        return pytest.approx(
            (len(values), values.mean(), values.var() * len(values)), rel=1e-6
        )

    for day, *daily, cumulative in collect_rows(running_df):
        assert tuple(daily) == expected_moments([day]) and tuple(
            cumulative
        ) == expected_moments(range(day + 1))


def test_detects_level_shifts_despite_daily_and_weekly_seasonality(spark):
    rng = Random(1)
    injected_shifts = {1: (9, 12), 2: (19, -7), 3: (0, 0)}
    rows = []
    for hour in range(-12, 28 * 24 - 12):
        ts = at(hours=hour)
        baseline = 60 + 40 * (6 <= ts.hour < 20) - 30 * (ts.weekday() >= 5)
        for operator, (day, step) in injected_shifts.items():
            buses = (
                baseline
                + step * (ts.date() >= at(days=day).date())
                + rng.randint(-3, 3)
            )
            rows += make_metric(ts, operator, buses, 0), make_metric(
                ts, operator, hour + 99, 0, "101"
            )

    shifts_df = detect_fleet_level_shifts(frame(spark, rows, schemas.METRICS))
    *shifted, stable = shifts_df.orderBy("operator_id").collect()

    for detected, (day, step) in zip(shifted, injected_shifts.values()):
        assert (detected.shift_date, detected.rows_before) == (
            at(days=day).date(),
            24 * day,
        )
        assert (
            detected.shift == pytest.approx(step, abs=0.5)
            and detected.score > 10 * stable.score
        )
        assert detected.spread == pytest.approx(2, abs=0.2)
    assert (
        shifts_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2
    )


def test_constant_series_splits_at_earliest_date_and_short_series_is_skipped(spark):
    rows = [
        make_metric(at(days=3 * n), days, 7, 0)
        for days in (3, 4, 9)
        for n in range(days)
    ]
    assert collect_rows(
        detect_fleet_level_shifts(frame(spark, rows, schemas.METRICS))
    ) == [
        (4, at(days=6).date(), 2, 2, 0, 1, 0),
        (9, at(days=6).date(), 2, 7, 0, 1, 0),
    ]


def test_detects_all_injected_levels_and_single_level_for_stable_fleet(spark):
    rng = Random(2)
    injected_levels = {range(0, 7): 50, range(7, 28): 70, range(28, 42): 40}
    rows = [
        make_metric(at(days=day, hours=hour), operator, buses + rng.randint(-2, 2), 0)
        for days, level in injected_levels.items()
        for day in days
        for hour in range(-12, 12)
        for operator, buses in ((1, level + hour), (2, 30))
    ]

    *levels, stable = collect_rows(fleet_levels(frame(spark, rows, schemas.METRICS)))

    assert [level[1:4] for level in levels] == [
        (at(days=days[0]).date(), at(days=days[-1]).date(), 24 * len(days))
        for days in injected_levels
    ]
    assert np.diff([level[4] for level in levels]) == pytest.approx([20, -30], abs=0.5)
    assert stable[3:] == pytest.approx((24 * 42, 0, 2**0.5), abs=0.1)
