"""Dashboard queries, covering all operators with a 24-hour lookback window from ``as_of``."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import live_map, naming, panels
from kerbside.plans import cold_start, dashboard
from kerbside.plans.capture import run_capture
from kerbside.plans.dashboard import DashboardView
from kerbside.plans.home import Home
from kerbside.queries.stores import create_scratch_stores
from kerbside.schemas import OPERATOR_LEVEL
from kerbside.scratch import create_scratch_dir, staged
from kerbside.sources.dataset import load, get_table_path

# Default reference time for the dashboard, fixed so that results are reproducible.
AS_OF = datetime(2026, 6, 16, 12, 5)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish every panel's dataset and return the row counts and data staleness."""
    return dashboard.refresh_dashboard(
        spark,
        get_table_path(data_dir, "stored_positions"),
        get_table_path(data_dir, "metrics_history"),
        get_table_path(data_dir, "operator_names"),
        create_scratch_dir(spark, "dashboard"),
        DashboardView(as_of),
    ).drop("folder")


def filter_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each saved view's filtered panels and return the union of the ranked panels."""
    tables = dashboard.refresh_saved_views(
        load(spark, data_dir, "dashboard_views"),
        get_table_path(data_dir, "metrics_history"),
        get_table_path(data_dir, "operator_names"),
        create_scratch_dir(spark, "views"),
    )
    ranked_panels = (
        table.read().withColumn("panel", F.lit(panel))
        for panel, table in tables.items()
        if "rank_no" in table.schema.names
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), ranked_panels
    ).select(
        *("view_id", "panel", "rank_no", "operator_id", "service_id"),
        F.coalesce("operator_label", "operator_name").alias("label"),
        *("snapshot_ts", "total_buses", "moving_pct"),
    )


def publish_plain_parquet(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Publish stores and panels as plain Parquet before and after a capture, and summarize each."""
    stores = create_scratch_stores(spark, data_dir)
    output_dir = create_scratch_dir(spark, "published")
    paths = *stores, get_table_path(data_dir, "operator_names"), output_dir

    def publish_and_summarize(run_no: int) -> DataFrame:
        view = DashboardView(as_of + timedelta(days=run_no - 1))
        dataset_paths = dashboard.publish_plain_parquet(spark, *paths, view)
        summaries = (
            _summarize_dataset(spark.read.parquet(dataset_paths[name]), run_no, name)
            for name in dataset_paths
        )
        return reduce(DataFrame.union, summaries)

    initial_summary = staged(publish_and_summarize(1))
    run_capture(spark, get_table_path(data_dir, "feed_snapshots"), *stores)
    return initial_summary.union(publish_and_summarize(2))


def feed_to_dashboard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF + timedelta(days=1)
) -> DataFrame:
    """Build the labelled operator table end to end from only the feed and the catalog."""
    return cold_start.run_feed_to_dashboard(
        spark,
        get_table_path(data_dir, "feed_snapshots"),
        Home.under(create_scratch_dir(spark, "cold-start")),
        DashboardView(as_of),
        get_table_path(data_dir, "service_catalog"),
    )


def filter_lookback(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Filter the metrics history to the dashboard's lookback window."""
    return panels.filter_lookback(_load_history(spark, data_dir), as_of)


def filter_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the full metrics history to operator-level rows."""
    return panels.filter_level(_load_history(spark, data_dir), OPERATOR_LEVEL)


def label_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add operator labels to the full metrics history for export."""
    return naming.label_operators(
        _load_history(spark, data_dir), _load_names(spark, data_dir)
    )


def latest_by_operator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics for each operator in the full history."""
    return panels.latest_by_operator(_load_history(spark, data_dir))


def latest_by_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest metrics for each service in the full history."""
    return panels.latest_by_service(_load_history(spark, data_dir))


def data_staleness(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the history's last update time and its staleness in whole minutes."""
    return panels.data_staleness(_load_history(spark, data_dir), as_of)


def available_operators(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the operators with data in the lookback window, labelled for the selector."""
    return panels.available_operators(*_load_period_and_names(spark, data_dir, as_of))


def fleet_kpis(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute fleet KPIs from each operator's latest metrics."""
    recent_metrics = filter_lookback(spark, data_dir, as_of)
    return panels.fleet_kpis(
        recent_metrics, panels.data_staleness(recent_metrics, as_of)
    )


def operator_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the time series of moving buses and moving percentage per labelled operator."""
    return panels.operator_series(*_load_period_and_names(spark, data_dir, as_of))


def hourly_heatmap(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the mean moving percentage by operator and hour of day."""
    return panels.hourly_heatmap(*_load_period_and_names(spark, data_dir, as_of))


def operator_table(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each operator's latest metrics, ranked for the detail table and the bar chart."""
    return panels.operator_table(*_load_period_and_names(spark, data_dir, as_of))


def fleet_composition(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return moving and idle bus counts per operator for the bar chart, smallest fleet first."""
    composition = panels.fleet_composition(
        *_load_period_and_names(spark, data_dir, as_of)
    )
    return composition.select(
        "operator_id", "operator_label", "moving_buses", "idle_buses", "chart_no"
    )


def service_table(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each service's latest metrics and operator name, largest fleet first."""
    return panels.service_table(*_load_period_and_names(spark, data_dir, as_of))


def top_services_by_fleet(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 15 services by latest fleet size."""
    return panels.top_services_by_fleet(filter_lookback(spark, data_dir, as_of))


def top_services_by_activity(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 15 services by moving percentage among those with at least five buses."""
    return panels.top_services_by_activity(filter_lookback(spark, data_dir, as_of))


def live_positions(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return all positions from the last 15 minutes, with operator name and state colour."""
    positions = load(spark, data_dir, "stored_positions")
    return live_map.live_positions(positions, _load_names(spark, data_dir), as_of)


def live_map_sample(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return a reproducible random sample of at most 1,000 live positions."""
    return live_map.sample_positions(live_positions(spark, data_dir, as_of))


def sample_positions(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a seeded random sample of 1,000 rows from the full position store for spot checks."""
    return live_map.sample_positions(
        load(spark, data_dir, "stored_positions"), seed=seed
    )


def mean_moving(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compute the mean number of moving buses per operator over the last 24 hours."""
    return panels.mean_moving(_load_history(spark, data_dir), as_of)


def snapshot_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank operators by fleet size within each snapshot in the history."""
    return panels.snapshot_leaderboard(_load_history(spark, data_dir))


def saved_view_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs for each saved view using its own ``as_of`` time and filters."""
    views = load(spark, data_dir, "dashboard_views")
    return panels.saved_view_kpis(views, _load_history(spark, data_dir))


def _summarize_dataset(rows: DataFrame, run_no: int, dataset: str) -> DataFrame:
    bus_count_col = (
        F.col("total_buses")
        if "total_buses" in rows.columns
        else F.lit(None).cast("long")
    )
    timestamp_col = (
        F.col("snapshot_ts") if dataset in ("positions", "history") else F.lit(None)
    )
    return rows.agg(
        F.lit(run_no).alias("run_no"),
        F.lit(dataset).alias("dataset"),
        F.count("*").alias("row_count"),
        F.sum(bus_count_col).alias("bus_sum"),
        F.min(timestamp_col.cast("timestamp_ntz")).alias("oldest_ts"),
        F.max(timestamp_col.cast("timestamp_ntz")).alias("newest_ts"),
    )


def _load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "metrics_history")


def _load_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "operator_names")


def _load_period_and_names(
    spark: SparkSession, data_dir: str, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    return filter_lookback(spark, data_dir, as_of), _load_names(spark, data_dir)
