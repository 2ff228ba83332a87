"""Exact proximity queries on buses and routes that avoid all-pairs comparisons."""

from math import sin, sqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.geo import (
    CELL_COLUMNS,
    EARTH_RADIUS_KM,
    explode_neighbour_cells,
    distance_km,
    geocentric_coordinates,
    grid_cell,
    has_valid_coordinates,
)
from kerbside.operators.keyed import top_row_per_key
from kerbside.operators.positions import is_in_service, is_moving
from kerbside.operators.ranking import number_rows_within
from kerbside.operators.skew import Lookup, skew_join, with_group_totals
from kerbside.schemas import RECORD_KEY, STOPPED
from kerbside.scratch import staged

BUNCHING_KM = 0.2

# Cells of about 500 metres: wider than GPS noise, narrower than the spacing of routes.
ROUTE_CELLS_PER_DEGREE = 200

# Target number of services per salt bucket, which spreads a hot cell's self-join across tasks.
SERVICES_PER_TASK = 128


def compute_bus_bunching(
    positions: DataFrame, within_km: float = BUNCHING_KM
) -> DataFrame:
    """Compute how often a bus had a peer ``within_km``, per service, direction and day.

    Peers share a snapshot, service and direction. Positions are bucketed into cubes small enough
    that any two buses in one are within range, so only buses alone in their cube need a neighbour
    search. Few of those fit near any point, so distance calculations scale linearly with the input.
    """
    peer_key = ["snapshot_ts", "service_id", "direction"]
    chord_km = 2 * EARTH_RADIUS_KM * sin(within_km / (2 * EARTH_RADIUS_KM))
    active = positions.filter(
        has_valid_coordinates()
        & is_in_service()
        & (F.col("plate") != "")
        & (F.col("state") != STOPPED)
    ).select(*peer_key, "plate", *RECORD_KEY, "lat", "lon")
    deduplicated = top_row_per_key(active, ["snapshot_ts", "plate"], by=RECORD_KEY)
    buses = staged(deduplicated.select(*peer_key, "lat", "lon"))
    cube_key = [
        F.floor(coord / (chord_km / sqrt(3)))
        for coord in geocentric_coordinates().values()
    ]
    cubes = staged(
        buses.groupBy(*peer_key, *cube_key)
        .agg(
            F.count("*").alias("buses"),
            F.max("lat").alias("lat"),
            F.max("lon").alias("lon"),
        )
        .select(*peer_key, "buses", "lat", "lon")
    )
    is_singleton = F.col("buses") == 1
    bunched_singletons = _filter_with_nearby_peer(
        cubes.filter(is_singleton), buses, peer_key, within_km
    )
    return (
        cubes.withColumn("bunched", F.when(is_singleton, 0).otherwise(F.col("buses")))
        .unionByName(
            bunched_singletons.withColumn("bunched", F.lit(1)), allowMissingColumns=True
        )
        .groupBy(
            "service_id", "direction", F.to_date("snapshot_ts").alias("snapshot_date")
        )
        .agg(F.sum("buses").alias("observations"), F.sum("bunched").alias("bunched"))
        .withColumn("bunched_share", F.col("bunched") / F.col("observations"))
    )


def _filter_with_nearby_peer(
    singletons: DataFrame, buses: DataFrame, peer_key: list[str], km: float
) -> DataFrame:
    """Return the distinct ``singletons`` (buses alone in their cube) with a peer within ``km``."""
    # At this size most buses search only one box, and a box holds at most a few hundred singletons.
    box_size_km = 10 * km
    coords = geocentric_coordinates()
    box_columns = {
        f"box_{axis}": F.floor(coord / box_size_km) for axis, coord in coords.items()
    }
    probes = singletons.withColumns(coords).withColumnsRenamed(
        {"lat": "own_lat", "lon": "own_lon"}
    )
    for axis in coords:
        bounds = (F.floor((F.col(axis) + offset) / box_size_km) for offset in (-km, km))
        probes = probes.withColumn(f"box_{axis}", F.explode(F.sequence(*bounds)))
    lat, lon, own_lat, own_lon = map(F.col, ("lat", "lon", "own_lat", "own_lon"))
    return (
        skew_join(buses.withColumns(box_columns), probes, [*peer_key, *box_columns])
        # Exclude self-matches: no peer can have the same coordinates as a singleton.
        .filter((lat != own_lat) | (lon != own_lon))
        .filter(distance_km(lat, lon, own_lat, own_lon) <= km)
        .select(*peer_key, own_lat, own_lon)
        .distinct()
    )


def compute_service_overlap(
    positions: DataFrame, min_jaccard: float = 0.25
) -> DataFrame:
    """Return service pairs whose grid cells have a Jaccard similarity of at least ``min_jaccard``.

    Uses the exact similarity join of Xiao et al. (2008). With cells ordered by ascending frequency,
    two similar sets must share a cell in their prefixes. A hub that every route visits sorts last,
    so it generates candidate pairs only for services that visit few other cells.
    """
    if not 0 < min_jaccard <= 1:
        raise ValueError("min_jaccard must be above 0 and at most 1")
    visits = _route_cells(positions).select("service_id", *CELL_COLUMNS).distinct()
    visits = with_group_totals(
        staged(visits), CELL_COLUMNS, F.count("*").alias("services")
    )
    ranked = staged(
        number_rows_within(visits, ["service_id"], ["services", *CELL_COLUMNS], "place")
    )

    def build_join_side(alias: str) -> DataFrame:
        return ranked.select(
            *CELL_COLUMNS,
            F.col("service_id").alias(alias),
            F.col("group_rows").alias(f"{alias}_cells"),
            (F.col("group_rows") - F.col("place") + 1).alias(f"{alias}_left"),
        )

    def jaccard(overlap: Column, size_a: Column, size_b: Column) -> Column:
        return overlap / (size_a + size_b - overlap)

    # At the first shared cell, the cells remaining in each set give an upper bound on the overlap.
    small_cells = F.col("small_cells")
    large_cells = F.col("large_cells")
    small_remaining = F.col("small_left")
    large_remaining = F.col("large_left")
    pair_columns = ["small", "large", "small_cells", "large_cells"]
    small = build_join_side("small").filter(
        jaccard(small_remaining, small_cells, small_cells) >= min_jaccard
    )
    large = build_join_side("large").filter(
        large_remaining / large_cells >= min_jaccard
    )
    num_salts = F.ceil(F.count("*") / SERVICES_PER_TASK).alias("salts")
    salt_counts = Lookup(small.groupBy(*CELL_COLUMNS).agg(num_salts), CELL_COLUMNS)
    all_salts = F.explode(F.sequence(F.lit(0), F.col("salts") - 1))
    candidates = (
        salt_counts.join(small)
        .withColumn("salt", F.pmod(F.xxhash64("small"), "salts"))
        .join(
            salt_counts.join(large).withColumn("salt", all_salts),
            [*CELL_COLUMNS, "salt"],
        )
        .filter(F.struct(small_cells, "small") < F.struct(large_cells, "large"))
        .filter(
            jaccard(F.least(small_remaining, large_remaining), small_cells, large_cells)
            >= min_jaccard
        )
        .select(*pair_columns)
        .distinct()
    )
    return (
        candidates.join(
            build_join_side("small").select("small", *CELL_COLUMNS), "small"
        )
        .join(
            build_join_side("large").select("large", *CELL_COLUMNS),
            ["large", *CELL_COLUMNS],
        )
        .groupBy(*pair_columns)
        .agg(F.count("*").alias("shared_cells"))
        .select(
            F.least("small", "large").alias("service_a"),
            F.greatest("small", "large").alias("service_b"),
            "shared_cells",
            jaccard(F.col("shared_cells"), small_cells, large_cells).alias("jaccard"),
        )
        .filter(F.col("jaccard") >= min_jaccard)
    )


def off_route_positions(positions: DataFrame, min_buses: int = 3) -> DataFrame:
    """Return moving positions whose cell and adjacent cells no other bus of the service visited.

    Comparing the minimum and maximum plate around a cell detects a second bus without a self-join.
    Services with fewer than ``min_buses`` buses have no established route and are skipped.
    """
    cell_key = ["service_id", *CELL_COLUMNS]
    route_positions = _route_cells(positions).filter(F.col("plate") != "")
    visits = route_positions.select(*cell_key, "plate").distinct()
    is_own_cell = (F.col("near_y") == F.col("cell_y")) & (
        F.col("near_x") == F.col("cell_x")
    )
    eligible_services = (
        visits.groupBy("service_id")
        .agg(F.count_distinct("plate").alias("buses"))
        .filter(F.col("buses") >= min_buses)
    )
    single_bus_cells = (
        visits.groupBy(*cell_key)
        .agg(F.min("plate").alias("lowest"), F.max("plate").alias("highest"))
        .select("*", explode_neighbour_cells())
        .groupBy("service_id", "near_y", "near_x")
        .agg(
            (F.bool_or(is_own_cell) & (F.min("lowest") == F.max("highest"))).alias(
                "one_bus"
            )
        )
        .filter("one_bus")
        .join(eligible_services, "service_id", "semi")
        .withColumnsRenamed({"near_y": "cell_y", "near_x": "cell_x"})
    )
    return (
        Lookup(single_bus_cells, cell_key)
        .join(route_positions, "semi")
        .select(*RECORD_KEY, "snapshot_ts", "plate", "service_id", "lat", "lon")
        .dropDuplicates(RECORD_KEY)
    )


def _route_cells(positions: DataFrame) -> DataFrame:
    is_eligible = is_moving() & (F.col("service_id") != "") & has_valid_coordinates()
    return positions.filter(is_eligible).withColumns(grid_cell(ROUTE_CELLS_PER_DEGREE))
