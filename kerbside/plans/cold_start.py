"""Bootstrap a working dashboard from only a raw feed."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import panels
from kerbside.plans.capture import run_capture
from kerbside.plans.dashboard import DashboardView, read_panel, refresh_dashboard
from kerbside.plans.home import Home
from kerbside.plans.naming import name_operators
from kerbside.sources.names import scan_operator_names
from kerbside.sources.stores import scan_metrics


def run_feed_to_dashboard(
    spark: SparkSession,
    feed_path: str,
    paths: Home,
    view: DashboardView,
    catalog_path: str | None = None,
    layout: str = "captures",
    catalog_format: str = "parquet",
) -> DataFrame:
    """Run the capture, naming and dashboard jobs in order, and return the labelled operator table.

    Each job reads the output of the previous one.
    """
    run_capture(spark, feed_path, paths.positions, paths.history, layout)
    name_operators(spark, paths.positions, paths.names, catalog_path, catalog_format)
    input_paths = paths.positions, paths.history, paths.names
    if refresh_dashboard(spark, *input_paths, paths.dashboard, view).isEmpty():
        empty_metrics = scan_metrics(spark, paths.history).limit(0)
        return panels.build_operator_board(
            empty_metrics, scan_operator_names(spark, paths.names)
        )
    return read_panel(spark, paths.dashboard, "operator_table").drop(
        "rank_no", "chart_no"
    )
