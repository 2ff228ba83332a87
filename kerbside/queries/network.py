"""Route and geospatial queries: speeds, bunching, route shapes, depots and hubs."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators import network, proximity, routes, speeds
from kerbside.sources.dataset import load


def service_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median moving speed per service, direction and hour of day."""
    return speeds.service_speed_profile(_load_positions(spark, data_dir))


def speed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bus density, moving share and mean speed per grid cell and hour of day."""
    return speeds.speed_grid(_load_positions(spark, data_dir))


def bus_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often buses on the same service and direction are within 200 m of each other."""
    return proximity.compute_bus_bunching(_load_positions(spark, data_dir))


def service_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping service pairs by the Jaccard similarity of their grid cells."""
    return proximity.compute_service_overlap(_load_positions(spark, data_dir))


def off_route_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions of moving buses in areas that no other bus on the service visits.

    These may indicate detours, incorrect service codes or bad GPS fixes.
    """
    return proximity.off_route_positions(_load_positions(spark, data_dir))


def route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an ordered polyline for each service and direction."""
    return routes.route_shapes(_load_positions(spark, data_dir))


def service_headways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headways between consecutive buses and their regularity for each service."""
    return routes.service_headways(_load_positions(spark, data_dir))


def parking_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find depots and terminals as connected grid cells with several stopped buses."""
    return network.find_parking_areas(_load_positions(spark, data_dir))


def interlining_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of routes connected by shared vehicles."""
    return network.interlining_groups(_load_positions(spark, data_dir))


def travel_time_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cells within an hour of each operator's busiest cell, using observed bus movements."""
    return network.find_reachable_cells(_load_positions(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score grid cells by their centrality in the bus flow graph."""
    return network.cell_flow_rank(_load_positions(spark, data_dir))


def _load_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "stored_positions")
