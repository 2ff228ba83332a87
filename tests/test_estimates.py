"""Tests for sketches against exact counts, and for models against holdout data."""

import numpy as np
import pytest

from kerbside import schemas
from kerbside.models import predictions, services
from kerbside.operators import sketches
from kerbside.queries import estimates
from kerbside.queries.vehicles_sql import (
    VALID_COORDINATES,
    build_consecutive_positions_sql,
)
from tests import awkward
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    connect_duckdb,
    frame,
    make_metric,
    position,
    positions,
    collect_rows,
)

SPLIT = f"TIMESTAMP '{estimates.SPLIT}'"


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data(request, samples, tmp_path_factory):
    """Return a dataset's directory, a SQL runner for it, and whether it has learnable patterns."""
    is_sample = request.param == "sample"
    tmp_dir = tmp_path_factory.mktemp("awkward")
    data_dir = samples / "sf0.01" if is_sample else awkward.write_dataset(tmp_dir)
    connection = connect_duckdb(data_dir)
    return data_dir, lambda sql: connection.execute(sql).fetchall(), is_sample


def test_approx_distinct_vehicles_are_within_tolerance_in_every_scope(spark, data):
    data_dir, run_sql, _ = data
    expected = run_sql("""
        SELECT ['service_day', 'service', 'day', 'all'][grouping(service_id, day) + 1],
               service_id, day, count(DISTINCT plate)
        FROM (SELECT *, snapshot_ts::DATE AS day FROM stored_positions WHERE plate <> '')
        GROUP BY CUBE (service_id, day)
    """)
    actual = {
        row[:3]: row[3]
        for row in collect_rows(estimates.approx_distinct_vehicles(spark, data_dir))
    }
    assert actual == pytest.approx(
        {row[:3]: row[3] for row in expected}, rel=0.05, abs=2
    )


def test_large_sketches_merge_without_double_counting(spark):
    positions_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS plate",
        "string(id DIV 300000) AS service_id",
        "TIMESTAMP_NTZ '2026-05-08' AS snapshot_ts",
    )
    actual = sketches.estimate_distinct_vehicles(
        sketches.build_vehicle_sketches(positions_df)
    ).collect()
    assert [row.vehicles for row in actual] == pytest.approx([200_000] * 6, rel=0.03)


def test_approx_speed_quantiles_are_within_rank_tolerance(spark, data):
    data_dir, run_sql, _ = data
    groups = run_sql("""
        SELECT operator_id, hour(snapshot_ts), list(speed_now) FROM stored_positions
        WHERE state = 'moving' AND speed_now BETWEEN 0 AND 120 GROUP BY ALL ORDER BY ALL
    """)
    actual = collect_rows(estimates.approx_speed_quantiles(spark, data_dir))
    assert [row[:3] for row in actual] == [
        (*group[:2], len(group[2])) for group in groups
    ]
    for row, (_, _, speeds) in zip(actual, groups):
        for quantile, estimate in zip((0.5, 0.85, 0.95), row[3:]):
            assert estimate in speeds
            assert np.mean(np.less(speeds, estimate)) <= quantile + 0.01
            assert np.mean(np.less_equal(speeds, estimate)) >= quantile - 0.01


def test_finds_frequent_services_when_cardinality_exceeds_sketch_capacity(spark):
    positions_df = spark.range(300_000, numPartitions=7).selectExpr("""
        CASE WHEN id % 1000 < 333 THEN '' WHEN id % 1000 < 343 THEN 'one percent'
             WHEN id % 1000 < 350 THEN 'too rare' ELSE string(id) END AS service_id
    """)
    actual = collect_rows(sketches.find_frequent_services(positions_df))
    assert {row[2] for row in actual} == {300_000}
    counts = dict(row[:2] for row in actual)
    assert counts == pytest.approx({"": 99_900, "one percent": 3000}, abs=300)


def test_fleet_forecast_beats_operator_mean_baseline(spark, data):
    data_dir, run_sql, is_learnable = data
    baseline = run_sql(f"""
        SELECT operator_id, snapshot_ts, moving_buses,
               coalesce(avg(past) OVER (PARTITION BY operator_id), avg(past) OVER ())
        FROM (SELECT *, CASE WHEN snapshot_ts < {SPLIT} THEN moving_buses END AS past
              FROM metrics_history WHERE level = 'operator')
        QUALIFY snapshot_ts >= {SPLIT}
    """)
    predicted = collect_rows(estimates.forecast_moving_buses(spark, data_dir))
    assert_same_rows([row[:3] for row in predicted], [row[:3] for row in baseline])
    assert all(0 <= row[3] < np.inf for row in predicted)
    assert not is_learnable or _mean_error(predicted, 1) <= 0.8 * _mean_error(
        baseline, 1
    )


def test_next_motion_prediction_beats_class_prior_baseline(spark, data):
    data_dir, run_sql, is_learnable = data
    baseline = run_sql(f"""
        SELECT a.plate, a.snapshot_ts, b.state = 'moving',
               avg((b.state = 'moving')::INT) FILTER (b.snapshot_ts < {SPLIT}) OVER ()
        FROM ({build_consecutive_positions_sql()}) WHERE seconds <= 1800
        QUALIFY a.snapshot_ts >= {SPLIT}
    """)
    predicted = collect_rows(estimates.predict_next_motion(spark, data_dir))
    assert_same_rows([row[:3] for row in predicted], [row[:3] for row in baseline])
    assert all(0 <= row[3] <= 1 for row in predicted)
    assert not is_learnable or _mean_error(predicted, 2) <= 0.85 * _mean_error(
        baseline, 2
    )


def test_road_speed_prediction_beats_training_mean_baseline(spark, data):
    data_dir, run_sql, is_learnable = data
    baseline = run_sql(f"""
        SELECT capture_id, record_pos, speed_avg,
               avg(speed_avg) FILTER (snapshot_ts < {SPLIT}) OVER ()
        FROM (SELECT DISTINCT * FROM stored_positions)
        WHERE state = 'moving' AND {VALID_COORDINATES} AND speed_avg BETWEEN 0 AND 120
        QUALIFY snapshot_ts >= {SPLIT}
    """)
    predicted = collect_rows(estimates.predict_road_speed(spark, data_dir))
    assert_same_rows([row[:3] for row in predicted], [row[:3] for row in baseline])
    assert all(0 <= row[3] <= 120 for row in predicted)
    assert not is_learnable or _mean_error(predicted, 2) <= 0.85 * _mean_error(
        baseline, 2
    )


def test_service_inference_beats_operator_mode_baseline(spark, data):
    data_dir, run_sql, is_learnable = data
    baseline = run_sql(f"""
        WITH fixes AS (
            SELECT operator_id, plate, snapshot_ts::DATE AS day, nullif(service_id, '') AS service
            FROM stored_positions WHERE state = 'moving' AND plate <> '' AND {VALID_COORDINATES})
        SELECT operator_id, plate, day,
               CASE WHEN count(DISTINCT service) = 1 THEN min(service) END,
               (SELECT mode(service) FROM fixes AS past
                WHERE past.operator_id = fixes.operator_id AND past.day < {SPLIT}::DATE)
        FROM fixes WHERE day >= {SPLIT}::DATE GROUP BY operator_id, plate, day
    """)
    predicted = collect_rows(estimates.infer_missing_service(spark, data_dir))

    def count_misclassified(rows):
        return sum(row[3] not in (None, row[4]) for row in rows)

    assert_same_rows([row[:4] for row in predicted], [row[:4] for row in baseline])
    assert all(row[4] for row in predicted)
    assert not is_learnable or count_misclassified(
        predicted
    ) <= 0.7 * count_misclassified(baseline)


def test_clusters_explain_service_profile_variance(spark, data):
    data_dir, run_sql, is_learnable = data
    share_sql = "sum(moving_buses) FILTER (b = {0}) / nullif(sum(total_buses) FILTER (b = {0}), 0)"
    expected = run_sql(f"""
        SELECT service_id, [{", ".join(f"coalesce({share_sql.format(bucket)}, 0)" for bucket in range(8))}]
        FROM (SELECT *, hour(snapshot_ts) // 3 AS b FROM metrics_history WHERE service_id <> '')
        GROUP BY service_id
    """)
    actual = collect_rows(estimates.cluster_service_profiles(spark, data_dir))
    assert_same_rows([row[:2] for row in actual], expected)

    profiles = np.array([row[1] for row in actual])
    labels = np.array([row[2] for row in actual])
    assert set(labels) == {0, 1, 2, 3}
    within_cluster_sse = sum(
        _sum_squared_deviations(profiles[labels == label]) for label in range(4)
    )
    assert not is_learnable or within_cluster_sse <= 0.65 * _sum_squared_deviations(
        profiles
    )


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    history_df = frame(
        spark,
        [make_metric(NOON, 2, 4, 1, service_id) for service_id in "ab"],
        schemas.METRICS,
    )
    assert collect_rows(
        services.cluster_service_profiles(history_df), "cluster_no"
    ) == [(0,), (0,)]


def test_forecast_does_not_leak_holdout_data(spark):
    train_rows = [
        make_metric(at(days=-day, hours=h), 2, 50, 40 - 3 * h)
        for day in (1, 2)
        for h in (0, 10)
    ]

    def run_forecast(moving_buses):
        holdout_rows = [
            make_metric(at(hours=h), operator_id, 50, moving_buses)
            for operator_id in (2, 9)
            for h in (0, 10)
        ]
        history_df = frame(spark, train_rows + holdout_rows, schemas.METRICS)
        return [
            row[-1]
            for row in collect_rows(predictions.forecast_moving_buses(history_df, NOON))
        ]

    noon, night, new_operator_noon, new_operator_night = run_forecast(0)
    assert (noon, night) == pytest.approx((40, 10), abs=2.5)
    assert new_operator_noon > new_operator_night > 0
    assert run_forecast(50) == pytest.approx(
        [noon, night, new_operator_noon, new_operator_night]
    )


def test_next_day_forecast_follows_daily_seasonality_of_active_operators(spark):
    def get_moving_buses(ts):
        return 40 if 6 <= ts.hour < 20 else 4

    timestamps = [at(-30 * step) for step in range(14 * 48)]
    rows = [make_metric(ts, 2, 50, get_moving_buses(ts)) for ts in timestamps]
    rows += [make_metric(at(days=-2), 3, 50, 0), make_metric(NOON, 4, 9, 9, "101")]

    forecast = collect_rows(
        predictions.next_day_forecast(frame(spark, rows, schemas.METRICS))
    )

    assert [row[:2] for row in forecast] == [
        (2, at(30 * step)) for step in range(1, 49)
    ]
    assert all(
        buses == pytest.approx(get_moving_buses(ts), abs=1.5)
        for _, ts, buses in forecast
    )


def test_congestion_is_relative_to_historical_cell_speed(spark):
    historical_speeds = {1.0: 10.0, 2.0: 40.0}
    current_speeds = {1.0: 10.0, 2.0: 10.0, None: 10.0, 3.0: 255.0}
    rows = [
        position(at(days=-day), lat=lat, speed_avg=kmh)
        for day in range(100)
        for lat, kmh in (historical_speeds if day else current_speeds).items()
    ]
    congestion_df = predictions.live_congestion(positions(spark, rows + rows[:2]))
    assert collect_rows(congestion_df, "cell_y", "observations", "speed_ratio") == [
        (200, 1, pytest.approx(1, abs=0.1)),
        (400, 1, pytest.approx(0.25, abs=0.02)),
    ]


def test_models_handle_empty_training_set(spark):
    positions_df = positions(
        spark, [position(NOON, speed_avg=None, lat=None), position(at(10))]
    )
    assert collect_rows(
        predictions.predict_next_motion(positions_df, NOON), "probability"
    ) == [(0.0,)]
    assert collect_rows(
        predictions.predict_road_speed(positions_df, NOON), "predicted"
    ) == [(0.0,)]
    assert collect_rows(
        services.infer_missing_service(positions_df, NOON), "predicted_service"
    ) == [(None,)]


def test_service_is_inferred_from_location_not_plate(spark):
    train_rows = [position(at(days=-1), "N", service_id="north", lat=10.0)]
    train_rows += [position(at(days=-1), "S", service_id="south", lat=-10.0)] * 2
    holdout_rows = [
        position(NOON, "S", service_id="south", lat=10.0),
        position(NOON, "U", service_id="", lat=50.0),
        position(NOON, "X", operator_id=77, lat=50.0),
    ]
    inferred_df = services.infer_missing_service(
        positions(spark, train_rows + holdout_rows), NOON
    )
    assert collect_rows(
        inferred_df, "plate", "reported_service", "predicted_service"
    ) == [
        ("S", "south", "north"),
        ("U", None, "south"),
        ("X", "101", "south"),
    ]


def _mean_error(rows, power: int) -> float:
    return np.mean([abs(row[-1] - row[-2]) ** power for row in rows])


def _sum_squared_deviations(points: np.ndarray) -> float:
    return ((points - points.mean(axis=0)) ** 2).sum()
