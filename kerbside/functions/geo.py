"""Distances and grids on a spherical Earth. Coordinates are degrees in ``lat`` and ``lon``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

CELL_COLUMNS = ["cell_y", "cell_x"]


def has_valid_coordinates() -> Column:
    """Return whether coordinates are in range and not (0, 0), which indicates no GPS fix."""
    lat, lon = F.col("lat"), F.col("lon")
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance using the haversine formula."""
    lat_term = F.sin(F.radians(lat_b - lat_a) / 2) ** 2
    lon_term = F.sin(F.radians(lon_b - lon_a) / 2) ** 2
    haversine = lat_term + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * lon_term
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def grid_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the ``cell_y`` and ``cell_x`` grid columns for rows with valid coordinates."""
    return {
        name: F.floor(F.col(coordinate_col) * cells_per_degree).try_cast("int")
        for name, coordinate_col in zip(CELL_COLUMNS, ("lat", "lon"))
    }


def explode_neighbour_cells() -> Column:
    """Explode each row into its own cell and the eight neighbours, as ``near_y`` and ``near_x``."""
    return F.inline(
        F.array(
            *(
                F.struct(
                    (F.col("cell_y") + dy).alias("near_y"),
                    (F.col("cell_x") + dx).alias("near_x"),
                )
                for dy in (-1, 0, 1)
                for dx in (-1, 0, 1)
            )
        )
    )


def geocentric_coordinates() -> dict[str, Column]:
    """Return Cartesian ``x``, ``y`` and ``z`` columns, in kilometres from the Earth's centre.

    A grid over these has uniform cells and no discontinuity at the poles or the antimeridian.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    return {
        "x": EARTH_RADIUS_KM * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_KM * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_KM * F.sin(lat),
    }
