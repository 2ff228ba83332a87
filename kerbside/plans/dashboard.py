"""The dashboard jobs: publish each panel's dataset for one or more views."""

import json
import logging
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbside import schemas
from kerbside.files import Location
from kerbside.functions.literals import literal_rows
from kerbside.operators import live_map, panels
from kerbside.scratch import checkpoint_dataframe
from kerbside.session import run_concurrently
from kerbside.sources.names import scan_operator_names
from kerbside.sources.plain import update_plain_copy
from kerbside.sources.stores import scan_metrics, scan_positions
from kerbside.sources.table import Table, read_rows

log = logging.getLogger(__name__)

# Dataset builders by name. Ranking triggers Spark jobs eagerly, so each dataset is built on demand.
PanelBuilders = Mapping[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class DashboardView:
    """A viewer's filters: as-of time, lookback window and operators (empty selects all)."""

    as_of: datetime
    lookback_hours: float = panels.LOOKBACK_HOURS
    operator_ids: Collection[int] = ()

    @property
    def start(self) -> datetime:
        """The start of the lookback window."""
        return self.as_of - timedelta(hours=self.lookback_hours)


def refresh_dashboard(
    spark: SparkSession,
    positions_path: str,
    history_path: str,
    names_path: str,
    output_path: str,
    view: DashboardView,
) -> DataFrame:
    """Overwrite each panel's table at ``<output_path>/<panel>``, and return a summary row for each.

    A row's ``folder`` contains that panel as plain Parquet. The operator filter applies to all
    panels except the operator list and the map. If the lookback window has no metrics, the
    existing panels are left unchanged and no rows are returned.
    """
    builders, staleness = _all_panel_builders(
        spark, positions_path, history_path, names_path, view
    )
    if staleness.isEmpty():
        log.warning(
            "no metrics in the %g hours before %s", view.lookback_hours, view.as_of
        )
        builders = {}
    tables = _publish_panels(spark, builders, output_path)
    summary_rows = [
        (panel, table.row_count, _folder(table)) for panel, table in tables.items()
    ]
    summary_schema = "panel string, row_count long, folder string"
    summary = staleness.select("*", literal_rows(summary_rows, summary_schema))
    return summary.select(
        "panel", "row_count", "last_update", "stale_minutes", "folder"
    )


def refresh_saved_views(
    views: DataFrame, history_path: str, names_path: str, output_path: str
) -> dict[str, Table]:
    """Overwrite the seven filterable panels with results for all ``views``, keyed by ``view_id``."""
    spark = views.sparkSession
    saved_views = panels.SavedViews(views)
    history = scan_metrics(spark, history_path, saved_views.earliest_start)
    latest_metrics = checkpoint_dataframe(panels.get_latest_measurements(history))
    builders = _filtered_panel_builders(
        saved_views.filter_operators(history),
        saved_views.filter_operators(latest_metrics),
        scan_operator_names(spark, names_path),
        saved_views.staleness(latest_metrics),
        per=["view_id"],
    )
    return _publish_panels(spark, builders, output_path)


def publish_plain_parquet(
    spark: SparkSession,
    positions_path: str,
    history_path: str,
    names_path: str,
    destination: str,
    view: DashboardView,
) -> dict[str, str]:
    """Publish both stores and all panels as plain Parquet, and return their folders by name.

    Each folder contains exactly the current rows, or only the schema if there are none, and is
    listed in ``<destination>/locations.json``. Panels are fully rewritten. Stores are copied
    incrementally, covering only changes since the last run; see ``update_plain_copy``.
    """

    def publish_store(name: str, path: str, schema: StructType) -> dict[str, str]:
        if not Location(spark, f"{path}/manifests").exists():
            return overwrite_datasets({name: partial(read_rows, spark, path, schema)})
        copy = update_plain_copy(
            Table(spark, path, schema), f"{destination}/{name}", schema.names
        )
        return {name: copy.folder}

    def overwrite_datasets(builders: PanelBuilders) -> dict[str, str]:
        tables = _publish_panels(spark, builders, destination)
        return {name: _folder(table) for name, table in tables.items()}

    input_paths = positions_path, history_path, names_path
    position_folders, history_folders, panel_folders = run_concurrently(
        spark,
        partial(publish_store, "positions", positions_path, schemas.POSITIONS),
        partial(publish_store, "history", history_path, schemas.METRICS),
        lambda: overwrite_datasets(_all_panel_builders(spark, *input_paths, view)[0]),
    )
    folders = position_folders | history_folders | panel_folders
    with Location(spark, f"{destination}/locations.json").publish(
        replace=True
    ) as output:
        output.write(json.dumps(folders, indent=2).encode())
    return folders


def read_panel(spark: SparkSession, output_path: str, panel: str) -> DataFrame:
    """Read the most recently published dataset for ``panel``."""
    return Table(spark, f"{output_path}/{panel}").read()


def _all_panel_builders(
    spark: SparkSession,
    positions_path: str,
    history_path: str,
    names_path: str,
    view: DashboardView,
) -> tuple[PanelBuilders, DataFrame]:
    """Return the builders for a view's nine panels, and the data staleness.

    All datasets are empty if the lookback window has no metrics.
    """
    names = scan_operator_names(spark, names_path)
    metrics = scan_metrics(spark, history_path, view.start)
    latest_metrics = checkpoint_dataframe(panels.get_latest_measurements(metrics))
    # A non-empty lookback window always includes the latest row of the full history.
    staleness = panels.data_staleness(latest_metrics, view.as_of)
    filtered_dfs = (
        panels.filter_operators(df, view.operator_ids)
        for df in (metrics, latest_metrics)
    )
    map_start = view.as_of - timedelta(minutes=live_map.LIVE_MINUTES)
    recent_positions = scan_positions(spark, positions_path, map_start)
    points = live_map.live_positions(recent_positions, names, view.as_of)
    if latest_metrics.isEmpty():
        points = points.limit(0)
        staleness = staleness.limit(0)
    builders = {
        "available_operators": partial(
            panels.available_operators, latest_metrics, names
        ),
        **_filtered_panel_builders(*filtered_dfs, names, staleness),
        "live_map_sample": partial(live_map.sample_positions, points),
    }
    return builders, staleness


def _filtered_panel_builders(
    metrics: DataFrame,
    latest_metrics: DataFrame,
    names: DataFrame,
    staleness: DataFrame,
    per: Sequence[str] = (),
) -> PanelBuilders:
    return {
        "fleet_kpis": partial(panels.fleet_kpis, latest_metrics, staleness, per),
        "operator_series": partial(panels.operator_series, metrics, names, per),
        "hourly_heatmap": partial(panels.hourly_heatmap, metrics, names, per),
        "operator_table": partial(panels.operator_table, latest_metrics, names, per),
        "service_table": partial(panels.service_table, latest_metrics, names, per),
        "top_services_by_fleet": partial(
            panels.top_services_by_fleet, latest_metrics, per=per
        ),
        "top_services_by_activity": partial(
            panels.top_services_by_activity, latest_metrics, per=per
        ),
    }


def _publish_panels(
    spark: SparkSession, builders: PanelBuilders, output_path: str
) -> dict[str, Table]:
    def publish(name: str) -> Table:
        table = Table(spark, f"{output_path}/{name}")
        table.replace(builders[name]())
        return table

    return dict(
        zip(
            builders,
            run_concurrently(spark, *(partial(publish, name) for name in builders)),
        )
    )


def _folder(table: Table) -> str:
    [segment] = table.segments
    return table.location(segment)
