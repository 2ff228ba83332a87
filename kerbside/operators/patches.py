"""Tiled connected-component labelling of grid cells that share a side or a corner.

Each tile is labelled in a single task, which resolves every component contained in it. Only
components that cross a tile boundary are then merged as a graph, and most maps have few of those.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.graphs import with_component
from kerbside.scratch import staged

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A cell's node id is cell_y * ROW_STRIDE + cell_x, which sorts by cell_y, then cell_x.
ROW_STRIDE = 2**32

# A tile is 2 ** TILE_BITS cells wide and high, so a task holds about a million cells at most.
TILE_BITS = 10

# Adjacency is symmetric, so only four of the eight neighbours need checking.
_FORWARD_NEIGHBOUR_OFFSETS = 1, ROW_STRIDE - 1, ROW_STRIDE, ROW_STRIDE + 1


def label_connected_cells(cells: DataFrame, tile_bits: int = TILE_BITS) -> DataFrame:
    """Label each ``node`` with its ``component``, a representative node. Nodes must be distinct."""

    def get_tile_id(node_column: str) -> Column:
        return F.col(node_column).bitwiseAND(~((2**tile_bits - 1) * (ROW_STRIDE + 1)))

    tiles = cells.select("node", get_tile_id("node").alias("tile")).groupBy("tile")
    tile_labels = staged(tiles.applyInArrow(_label_tile, "cell long, node long"))
    neighbour = F.explode(
        F.array(*(F.col("cell") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS))
    )
    boundary_edges = (
        tile_labels.select(
            "cell", F.col("node").alias("source"), neighbour.alias("neighbour")
        )
        .filter(get_tile_id("cell") != get_tile_id("neighbour"))
        .join(tile_labels.toDF("neighbour", "target"), "neighbour")
    )
    return with_component(tile_labels, boundary_edges).select(
        F.col("cell").alias("node"), "component"
    )


def _label_tile(tile: pa.Table) -> pa.Table:
    """Label each cell with the lowest node id in its component, using vectorised union-find."""
    cells = np.sort(tile["node"].to_numpy())
    neighbours = cells[:, None] + _FORWARD_NEIGHBOUR_OFFSETS
    neighbour_idx = np.searchsorted(cells, neighbours).clip(max=len(cells) - 1)
    src, offset_idx = np.nonzero(cells[neighbour_idx] == neighbours)
    dst = neighbour_idx[src, offset_idx]
    roots = np.arange(len(cells))
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (next_roots := roots[roots])).any():
            roots = next_roots
    return pa.table({"cell": cells, "node": cells[roots]})
