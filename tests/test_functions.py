"""Tests for column expressions against equivalent plain Python results."""

import math
from datetime import datetime, timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kerbside.functions import clock, geo, parsing, rounding


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(column_fn, *columns):
        table = pa.table(
            {f"c{index}": list(values) for index, values in enumerate(columns)}
        )
        df = spark.createDataFrame(table, _to_ntz_ddl(table))
        return [
            row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()
        ]

    return evaluate_expression


def _to_ntz_ddl(table: pa.Table) -> str:
    spark_types = {"timestamp[us]": "timestamp_ntz", "int64": "long"}
    return ", ".join(
        f"{f.name} {spark_types.get(str(f.type), f.type)}" for f in table.schema
    )


def test_parse_number_accepts_only_finite_decimals(evaluate):
    valid = ["0", "-1.5", "+8", ".5", "6.", " 17 ", "2.5e1", "1E-400", "007", "1.7e308"]
    invalid = [
        None,
        "",
        ".",
        "-",
        "12,5",
        "5d",
        "nan",
        "Infinity",
        "1e999",
        "0x1p3",
        "1_0",
        "5\n",
        "٣",
    ]
    assert evaluate(parsing.parse_number, valid + invalid) == [
        *map(float, valid),
        *[None] * len(invalid),
    ]


def test_long_input_does_not_cause_regex_backtracking(evaluate):
    assert evaluate(parsing.parse_number, ["1" * 500_000 + "x"]) == [None]
    padded = "a" + " " * 500_000 + "b"
    assert evaluate(parsing.strip_space, [padded]) == [padded]


def test_parse_id_truncates_decimals_and_rejects_overflow(evaluate):
    texts = [
        "1001.0",
        "99.9",
        "-3.7",
        "1e3",
        str(-(2**63)),
        str(2**63 - 1),
        "1e19",
        "x",
    ]
    assert evaluate(parsing.parse_id, texts) == [
        1001,
        99,
        -3,
        1000,
        -(2**63),
        None,
        None,
        None,
    ]


def test_parse_snapshot_time_requires_valid_14_digit_timestamp(evaluate):
    invalid = [
        "20260229000000",
        "20260101240000",
        "20260101000060",
        "00000101000000",
        "2026010100000",
    ]
    invalid += ["20260101000000\n", "2026-01-01", "", None]
    parsed = evaluate(
        parsing.parse_snapshot_time, ["20240229235959", "20260308023000", *invalid]
    )
    assert parsed[:2] == [
        datetime(2024, 2, 29, 23, 59, 59),
        datetime(2026, 3, 8, 2, 30),
    ]
    assert parsed[2:] == [None] * len(invalid)


def test_parse_gps_time_is_day_first_with_optional_padding(evaluate):
    texts = [
        "8-5-2026 1:5:0",
        "08-05-2026 01:05:00",
        "31-06-2026 01:05:00",
        "2026-05-08 01:05:00",
    ]
    expected_ts = datetime(2026, 5, 8, 1, 5)
    assert evaluate(parsing.parse_gps_time, texts) == [
        expected_ts,
        expected_ts,
        None,
        None,
    ]


def test_strip_space_handles_unicode_whitespace(evaluate):
    texts = ["\t 101\u00a0", "\u3000a b\u2028\n", "  ", "\u200bx"]
    assert evaluate(parsing.strip_space, texts) == [text.strip() for text in texts]


def test_round_to_tenth_matches_python(evaluate):
    rng = Random(0)
    values = [
        tenths / 10 / divisor
        for tenths in range(-500, 4001)
        for divisor in (1, 2, 3, 4)
    ]
    values += [rng.uniform(-1, 1) * 2.0 ** rng.randint(-5, 60) for _ in range(20_000)]
    values += [1e308, 5e-324, math.inf]
    assert evaluate(rounding.round_to_tenth, values) == [
        round(value, 1) for value in values
    ]


def test_rounded_percent_matches_numpy(evaluate):
    numerators, denominators = np.array(
        [(m, n) for n in range(1, 201) for m in range(n + 1)]
    ).T
    expected = (numerators / denominators * 100).round(1)
    assert (
        evaluate(rounding.rounded_percent, numerators, denominators)
        == expected.tolist()
    )


def test_timestamp_arithmetic_ignores_daylight_saving(evaluate):
    dst_gap_ts = datetime(2026, 3, 8, 2, 30)
    pre_epoch_ts = datetime(1931, 1, 1, 23, 50)
    timestamps = [
        dst_gap_ts,
        dst_gap_ts + clock.MICROSECOND,
        pre_epoch_ts + timedelta(seconds=0.5),
    ]
    interval = clock.CADENCE
    assert evaluate(lambda ts: clock.floor_time(ts, interval), timestamps) == [
        dst_gap_ts,
        dst_gap_ts,
        pre_epoch_ts,
    ]
    ceilings = evaluate(lambda ts: clock.ceil_time(ts, interval), timestamps)
    assert ceilings == [dst_gap_ts, dst_gap_ts + interval, pre_epoch_ts + interval]
    assert evaluate(
        clock.hours_between, [dst_gap_ts - clock.HOUR], [dst_gap_ts + clock.HOUR]
    ) == [2]


def test_distance_handles_antimeridian_and_antipodal_points(evaluate):
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    distances = evaluate(
        geo.distance_km, [0.0, 10.0], [179.5, 20.0], [0.0, -10.0], [-179.5, -160.0]
    )
    assert distances == pytest.approx([km_per_degree, 180 * km_per_degree])
