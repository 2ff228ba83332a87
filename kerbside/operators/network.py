"""Graph analysis of bus positions: depots, shared vehicle pools, reachability and hubs."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import HOUR, whole_seconds_between
from kerbside.functions.geo import grid_cell, has_valid_coordinates
from kerbside.operators.graphs import shortest_paths, with_component
from kerbside.operators.page_rank import page_rank
from kerbside.operators.patches import ROW_STRIDE, label_connected_cells
from kerbside.operators.positions import is_moving
from kerbside.operators.sequences import MAX_GAP, with_next
from kerbside.operators.skew import Lookup, with_group_totals
from kerbside.operators.tracks import build_tracks
from kerbside.schemas import STOPPED
from kerbside.scratch import staged

# Grid resolution: about 100 metres for parked buses and about a kilometre for bus movements.
PARKING_CELLS_PER_DEGREE = 1000
FLOW_CELLS_PER_DEGREE = 100

# Side length of a map tile in flow cells, large enough to cover a whole city.
_TILE_CELLS = 300


def find_parking_areas(positions: DataFrame, min_buses: int = 3) -> DataFrame:
    """Find depots and terminals by clustering adjacent cells of stopped buses.

    Each cell needs at least ``min_buses`` distinct buses. An area is identified by its lowest cell
    ID and returned with its distinct cell, bus and operator counts.
    """
    is_parked = (
        (F.col("state") == STOPPED) & (F.col("plate") != "") & has_valid_coordinates()
    )
    parked_buses = staged(
        positions.filter(is_parked)
        .select(
            _encode_cell_id(PARKING_CELLS_PER_DEGREE).alias("node"),
            "plate",
            "operator_id",
        )
        .distinct()
    )
    dense_cells = (
        parked_buses.groupBy("node")
        .agg(F.count_distinct("plate").alias("buses"))
        .filter(F.col("buses") >= min_buses)
        .select("node")
    )
    return (
        Lookup(label_connected_cells(dense_cells), ["node"])
        .join(parked_buses)
        .groupBy("component")
        .agg(
            *_decode_cell_id(F.min("node")),
            F.count_distinct("node").alias("cells"),
            F.count_distinct("plate").alias("vehicles"),
            F.count_distinct("operator_id").alias("operators"),
        )
        .drop("component")
    )


def interlining_groups(positions: DataFrame) -> DataFrame:
    """Group lines (operator-service pairs) that share buses, directly or transitively."""
    assignments = staged(
        positions.filter((F.col("plate") != "") & (F.col("service_id") != ""))
        .select("plate", "operator_id", "service_id")
        .distinct()
        .select("plate", F.struct("operator_id", "service_id").alias("node"))
    )
    # Link each of a bus's lines to its first line to connect them without generating all pairs.
    with_first_line = with_group_totals(
        assignments, ["plate"], F.min("node").alias("first")
    )
    edges = with_first_line.select(
        F.col("first").alias("source"), F.col("node").alias("target")
    )
    lines = with_first_line.groupBy("node").agg(
        F.count_if(F.col("node") == F.col("first")).alias("buses")
    )
    group_aggs = {
        "group_operator_id": F.min("node")["operator_id"],
        "group_service_id": F.min("node")["service_id"],
        "group_lines": F.count("*"),
        "group_vehicles": F.sum("buses"),
    }
    line_components = staged(with_component(lines, edges))
    agg_exprs = (expr.alias(name) for name, expr in group_aggs.items())
    return with_group_totals(line_components, ["component"], *agg_exprs).select(
        "node.*", *group_aggs
    )


def find_reachable_cells(
    positions: DataFrame, max_travel_time: timedelta = HOUR, min_moves: int = 2
) -> DataFrame:
    """Find the cells reachable within ``max_travel_time`` from each operator's busiest cell.

    An edge between two cells requires at least ``min_moves`` observed bus movements. Its cost is
    the fastest observed travel time.
    """
    cell_tracks = _build_cell_tracks(
        positions.withColumn("moving", is_moving()), "operator_id", "moving"
    )
    travel_seconds = whole_seconds_between(
        F.col("snapshot_ts"), F.col("next.snapshot_ts")
    )
    # Stage the aggregate so that one scan of the tracks yields both the edges and the busiest cells.
    flows = staged(
        cell_tracks.groupBy("operator_id", "source", "target").agg(
            F.count("*").alias("moves"),
            F.min(travel_seconds).alias("cost"),
            F.count_if("moving").alias("moving"),
        )
    )
    edges = staged(
        flows.filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.sum("moves").alias("moves"), F.min("cost").alias("cost"))
        .filter(F.col("moves") >= min_moves)
        .drop("moves")
    )
    origins = (
        flows.filter(F.col("moving") > 0)
        .groupBy("operator_id", "source")
        .agg(F.sum("moving").alias("moving"))
        .groupBy("operator_id")
        .agg(F.min_by("source", F.struct(-F.col("moving"), "source")).alias("origin"))
    )
    reachable = shortest_paths(
        edges, origins, budget=int(max_travel_time.total_seconds())
    )
    return origins.join(reachable, "origin").select(
        "operator_id", *_decode_cell_id(F.col("node")), F.col("total").alias("travel_s")
    )


def cell_flow_rank(positions: DataFrame) -> DataFrame:
    """Compute the PageRank of map cells from bus movements. Network hubs score highest."""
    edges = staged(
        _build_cell_tracks(positions)
        .filter(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )
    return page_rank(edges, _order_cells_by_tile(edges)).select(
        *_decode_cell_id(F.col("node")), "score"
    )


def _order_cells_by_tile(edges: DataFrame) -> DataFrame:
    """Assign each cell a ``region`` sort key that orders the map tile by tile.

    The key comes from the cell's nearest graph neighbour. This has little effect on most cells,
    but co-locates the outlier cell of a bad GPS fix with the bus's actual location.
    """
    (from_y, from_x), (to_y, to_x) = _decode_cell_id(F.col("source")), _decode_cell_id(
        F.col("target")
    )
    manhattan_distance = F.abs(to_y - from_y) + F.abs(to_x - from_x)
    neighbor = F.col("source") + F.col("target") - F.col("node")
    tile_coords = (
        F.floor(coord / _TILE_CELLS) for coord in _decode_cell_id(F.col("nearest"))
    )
    return (
        edges.withColumn("node", F.explode(F.array("source", "target")))
        .groupBy("node")
        .agg(F.min_by(neighbor, manhattan_distance).alias("nearest"))
        .select("node", F.struct(*tile_coords, "nearest").alias("region"))
    )


def _build_cell_tracks(positions: DataFrame, *columns: str) -> DataFrame:
    """Build tracks with each fix's cell as ``source`` and the next fix's cell as ``target``.

    ``target`` is null if no fix follows within ``MAX_GAP``.
    """
    cell_positions = positions.filter(has_valid_coordinates()).withColumn(
        "source", _encode_cell_id(FLOW_CELLS_PER_DEGREE)
    )
    transitions = with_next(
        build_tracks(cell_positions, "source", *columns), ["plate"], ["source"], MAX_GAP
    )
    return transitions.withColumn("target", F.col("next.source"))


def _encode_cell_id(cells_per_degree: int) -> Column:
    cell = grid_cell(cells_per_degree)
    return cell["cell_y"] * ROW_STRIDE + cell["cell_x"]


def _decode_cell_id(cell_id: Column) -> list[Column]:
    cell_y = F.shiftright(cell_id + ROW_STRIDE // 2, 32)
    return [
        cell_y.cast("int").alias("cell_y"),
        (cell_id - cell_y * ROW_STRIDE).cast("int").alias("cell_x"),
    ]
