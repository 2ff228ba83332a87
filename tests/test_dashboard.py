"""Tests for the dashboard job against hand-computed results, and for live map sampling."""

import json
from collections import Counter

import pyarrow.parquet as pq
import pytest

from kerbside import schemas
from kerbside.operators.live_map import sample_positions
from kerbside.plans.capture import run_capture
from kerbside.plans.dashboard import (
    DashboardView,
    publish_plain_parquet,
    read_panel,
    refresh_dashboard,
    refresh_saved_views,
)
from kerbside.plans.home import Home
from kerbside.queries import dashboard
from kerbside.sources.stores import scan_metrics, scan_positions
from tests.support import (
    NOON,
    assert_same_rows,
    at,
    frame,
    sort_rows,
    make_metric,
    make_poll,
    position,
    positions,
    collect_rows,
    write_parquet,
)

AS_OF = at(5, seconds=30)

MEASUREMENTS = [
    (at(-20), 2, 16, 1, "101"),
    (at(-10), 2, 10, 9, "101"),
    (at(-10), 4, 6, 3, "201"),
    (NOON, 2, 4, 1, "101"),
    (NOON, 99, 2, 2, "101"),
]


def read_plain_parquet(folder) -> list[tuple]:
    """Read a Parquet directory directly with PyArrow and return its sorted rows."""
    return sort_rows(tuple(row.values()) for row in pq.read_table(folder).to_pylist())


@pytest.fixture
def refresh(spark, tmp_path):
    metric_rows = [
        make_metric(*row[:num_fields]) for row in MEASUREMENTS for num_fields in (4, 5)
    ]
    position_rows = [
        position(at(-9, seconds=-30), "edge"),
        position(at(-9, seconds=-31), "old"),
    ]
    (tmp_path / "names.json").write_text('{"2": "Alpha", "4": "Beta"}')
    paths = (
        write_parquet(tmp_path / "positions.parquet", position_rows, schemas.POSITIONS),
        write_parquet(tmp_path / "history.parquet", metric_rows, schemas.METRICS),
        tmp_path / "names.json",
        tmp_path / "panels",
    )
    return lambda view: refresh_dashboard(spark, *paths, view)


@pytest.fixture
def panel(spark, tmp_path):
    return lambda name, *columns: collect_rows(
        read_panel(spark, tmp_path / "panels", name), *columns
    )


def test_refresh_publishes_all_panels(refresh, panel):
    summary_df = refresh(DashboardView(AS_OF))

    assert set(collect_rows(summary_df, "last_update", "stale_minutes")) == {(NOON, 5)}
    assert all(
        len(panel(name)) == row_count
        for name, row_count in collect_rows(summary_df, "panel", "row_count")
    )
    assert all(
        read_plain_parquet(path) == panel(name)
        for name, path in collect_rows(summary_df, "panel", "folder")
    )
    assert panel("fleet_kpis") == [(12, 6, 6, 3, 50.0, 5)]
    assert panel("operator_table", "rank_no", "operator_label", "chart_no") == [
        (1, "4 - Beta", 3),
        (2, "2 - Alpha", 2),
        (3, "99 - Unknown", 1),
    ]
    assert panel("service_table", "service_id", "operator_name") == [
        ("101", "Op 99"),
        ("201", "Beta"),
    ]
    assert panel("top_services_by_fleet", "rank_no", "service_id") == [
        (1, "201"),
        (2, "101"),
    ]
    assert panel("top_services_by_activity", "rank_no", "moving_pct") == [
        (1, 90.0),
        (2, 50.0),
    ]
    assert panel("hourly_heatmap", "operator_id", "h11", "h12") == [
        (2, 48.1, 25.0),
        (4, 50.0, None),
        (99, None, 100.0),
    ]
    assert panel("live_map_sample", "plate", "operator_name", "color") == [
        ("edge", "Alpha", "#2ecc71")
    ]


def test_operator_filter_applies_to_all_panels_except_operator_list_and_map(
    refresh, panel
):
    refresh(DashboardView(AS_OF))
    summary_df = refresh(DashboardView(AS_OF, operator_ids=[4]))

    row_counts = dict(collect_rows(summary_df, "panel", "row_count"))
    assert row_counts.pop("available_operators") == 3
    assert set(row_counts.values()) == {1}
    assert panel("fleet_kpis") == [(6, 3, 3, 1, 50.0, 5)]


def test_empty_lookback_window_writes_nothing(refresh, tmp_path):
    assert refresh(DashboardView(at(61), lookback_hours=1)).isEmpty()
    assert not (tmp_path / "panels").exists()


def test_saved_view_panels_match_individual_refreshes(spark, refresh, panel, tmp_path):
    operator_filters = {1: None, 2: [], 3: [2, None, 2, 77], 4: [77], 5: [None]}
    view_rows = [
        (view_id, AS_OF, None, ids) for view_id, ids in operator_filters.items()
    ] + [(6, at(60), 1, None)]
    paths = (tmp_path / name for name in ("history.parquet", "names.json", "views"))

    tables = refresh_saved_views(
        frame(spark, view_rows, schemas.DASHBOARD_VIEWS), *paths
    )

    rows_by_panel = {name: collect_rows(table.read()) for name, table in tables.items()}
    assert len(rows_by_panel) == 7
    assert {row[0] for rows in rows_by_panel.values() for row in rows} == {1, 2, 3, 6}
    equivalent_views = {
        1: DashboardView(AS_OF),
        2: DashboardView(AS_OF),
        3: DashboardView(AS_OF, 24, [2]),
        6: DashboardView(at(60), 1),
    }
    for view_id, view in equivalent_views.items():
        refresh(view)
        for name, rows in rows_by_panel.items():
            assert_same_rows(
                [row[1:] for row in rows if row[0] == view_id], panel(name)
            )


def test_published_datasets_are_readable_as_plain_parquet(spark, tmp_path):
    home = Home.under(tmp_path)
    store_paths = home.positions, home.history
    first_batch = [make_poll(1, at(days=-8), {}), make_poll(2, at(days=-2), {}, {})]
    for run_index, polls in enumerate(
        [first_batch, [make_poll(3, at(days=-2), {}), make_poll(4, NOON, {})]]
    ):
        run_capture(
            spark,
            write_parquet(tmp_path / str(run_index), polls, schemas.CAPTURES),
            *store_paths
        )

        folders = publish_plain_parquet(
            spark, *store_paths, home.names, home.published, DashboardView(AS_OF)
        )

        assert (
            json.loads((tmp_path / "published" / "locations.json").read_text())
            == folders
        )
        assert read_plain_parquet(folders.pop("positions")) == collect_rows(
            scan_positions(spark, home.positions)
        )
        assert read_plain_parquet(folders.pop("history")) == collect_rows(
            scan_metrics(spark, home.history)
        )
        for name, folder in folders.items():
            panel_df = read_panel(spark, home.published, name)
            assert pq.read_table(folder).column_names == panel_df.columns
            assert read_plain_parquet(folder) == collect_rows(panel_df)
        assert len(read_plain_parquet(folders["operator_table"])) == run_index


def test_sample_returns_all_rows_of_small_population(spark):
    population_df = positions(spark, [position(lat=None)] * 3 + [position()])
    assert collect_rows(sample_positions(population_df, count=4)) == collect_rows(
        population_df
    )


def test_duplicate_rows_are_sampled_proportionally(spark):
    rows = [position(plate="copied")] * 3000 + [
        position(plate="single") for _ in range(6000)
    ]
    population_df = positions(spark, rows)

    sampled_rows = collect_rows(sample_positions(population_df))

    assert len(sampled_rows) == 1000
    assert not Counter(sampled_rows) - Counter(collect_rows(population_df))
    assert sum(row[3] == "copied" for row in sampled_rows) == pytest.approx(333, abs=50)
    assert (
        collect_rows(sample_positions(positions(spark, rows[::-1]).repartition(5)))
        == sampled_rows
    )
    assert collect_rows(sample_positions(population_df, seed=1)) != sampled_rows


def test_map_sample_matches_population_distribution(spark, samples):
    population_rows = dashboard.live_positions(spark, samples / "sf0.1").collect()
    sampled_rows = dashboard.live_map_sample(spark, samples / "sf0.1").collect()

    assert len(sampled_rows) == min(1000, len(population_rows))
    assert not Counter(sampled_rows) - Counter(population_rows)
    for column in ("state", "snapshot_ts", "operator_name"):
        sample_counts = Counter(row[column] for row in sampled_rows)
        for value, count in Counter(row[column] for row in population_rows).items():
            assert sample_counts[value] / len(sampled_rows) == pytest.approx(
                count / len(population_rows), abs=0.07
            )
