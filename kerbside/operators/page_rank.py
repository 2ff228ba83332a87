"""Full-precision PageRank that partitions the edges once and uses all cores at any graph size."""

import sys
from collections.abc import Callable, Iterator
from functools import partial
from itertools import count
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbside.operators.skew import with_group_totals
from kerbside.scratch import IterativeStager, cached, staged
from kerbside.sources.table import create_empty_dataframe

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of edges for one task to process in memory (about 16 MB).
BLOCK_EDGES = 500_000

# Up to this many exits in total, boundary flows are broadcast (27 MB at most) instead of joined.
MAX_BROADCAST_EXITS = 100_000

# Anderson acceleration depth: the number of recent iterations combined into the next estimate.
_MEMORY = 16

# A graph block serialized as arrays. Each edge runs from one of its ``nodes`` to another local node
# or to an exit: a node in another block, identified by the matching entry in ``owners``. Exit
# indices start after the local node indices.
_BLOCK = pa.schema(
    {"block": pa.int32()}
    | dict.fromkeys(
        ["nodes", "origins", "ends", "shares", "exits", "owners"], pa.binary()
    )
)

# The boundary flow from one block to nodes of another. ``results`` holds the flows from recent
# iterations, ``changes`` their residuals against each iteration's input estimate, and ``sums`` the
# partial aggregates used for the convergence check and the next mixing weights.
_BORDER = pa.schema(
    dict.fromkeys(["sender", "receiver"], pa.int32())
    | dict.fromkeys(["nodes", "results", "changes"], pa.binary())
    | {"sums": pa.list_(pa.float64())}
)

# Maps a block and a list of boundary flows (its own, and possibly others) to output rows.
_BlockFunc = Callable[[dict, list[dict]], pa.Table]


def page_rank(
    edges: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, with edges weighted by ``weight``.

    Teleportation, including from dangling nodes, is uniform and only scales the result, so it is
    enough to solve ``visits = 1 + damping * P' visits`` and normalise.

    Plain power iteration would shuffle all edges about 170 times. Instead, the edges are
    partitioned once into blocks, at least one per core. In each iteration, a task solves its block
    locally and only the boundary flows are exchanged. Their next estimate is the combination of
    recent iterations that minimises the residual (Anderson acceleration, 1965). ``nodes`` lists
    every node with a ``region`` that co-locates neighbours in one block. Good locality reduces the
    number of iterations but does not affect the result.
    """
    max_accelerated_iters = ceil(log(tolerance / 10) / log(damping))
    weights = np.zeros(0)
    gram_matrix = np.zeros((0, 0))
    with cached(_partition_graph(edges, nodes, damping)) as blocks:
        num_exits = blocks.agg(F.sum(F.length("exits") / 8)).first()[0] or 0
        borders = (
            _BroadcastBoundaries
            if num_exits <= MAX_BROADCAST_EXITS
            else _ShuffledBoundaries
        )(blocks)
        for iteration in count():
            total_flow, residual_norm, *inner_products = borders.exchange(weights)
            if not residual_norm or residual_norm <= tolerance * total_flow:
                break
            depth = min(len(gram_matrix) + 1, _MEMORY)
            gram_matrix = np.pad(gram_matrix[: depth - 1, : depth - 1], (1, 0))
            gram_matrix[0] = gram_matrix[:, 0] = inner_products[:depth]
            # Anderson acceleration is much faster, but only plain iteration guarantees convergence.
            weights = (
                _solve_mixing_weights(gram_matrix)
                if iteration < max_accelerated_iters
                else np.eye(depth)[0]
            )
        schema = pa.schema({"node": pa.int64(), "visits": pa.float64()})
        compute_final_visits = partial(
            _compute_visits, np.eye(min(iteration + 1, _MEMORY))[0]
        )
        visits = staged(borders.in_each_block(compute_final_visits, schema))
    score = F.col("visits") / visits.agg(F.sum("visits")).scalar()
    return visits.select("node", score.alias("score"))


def _partition_graph(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Range-partition the nodes by region into ``_BLOCK`` rows, each with its outgoing edges."""
    num_cores = edges.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(2, num_cores, ceil(edges.count() / BLOCK_EDGES))
    partitioned_nodes = nodes.repartitionByRange(num_blocks, "region", "node")
    node_blocks = staged(
        partitioned_nodes.select("node", F.spark_partition_id().alias("block"))
    )
    edge_weight = (damping * F.col("weight") / F.col("leaving")).alias("share")
    links = (
        with_group_totals(edges, ["source"], F.sum("weight").alias("leaving"))
        .join(node_blocks.toDF("source", "block"), "source")
        .join(node_blocks.toDF("target", "owner"), "target")
        .select("block", "source", "owner", "target", edge_weight)
    )
    cogrouped = node_blocks.groupBy("block").cogroup(
        links.toDF(*links.columns).groupBy("block")
    )
    return cogrouped.applyInArrow(
        _serialize_block, from_arrow_schema(_BLOCK)
    ).repartitionById(num_blocks, "block")


def _serialize_block(members: pa.Table, links: pa.Table) -> pa.Table:
    block_id = members["block"][0].as_py()
    nodes = np.sort(members["node"].to_numpy())
    source, owner, target, edge_weights = (
        column.to_numpy() for column in links.columns[1:]
    )
    is_cross_block = owner != block_id
    target_idx = np.searchsorted(nodes, target)
    exits, first_idx, exit_idx = np.unique(
        target[is_cross_block], return_index=True, return_inverse=True
    )
    target_idx[is_cross_block] = len(nodes) + exit_idx
    owners = owner[is_cross_block][first_idx].astype(np.int64)
    arrays = (
        nodes,
        np.searchsorted(nodes, source),
        target_idx,
        edge_weights,
        exits,
        owners,
    )
    return pa.table(
        [[block_id], *([values.tobytes()] for values in arrays)], schema=_BLOCK
    )


class _ShuffledBoundaries:
    """Boundary flows stored in a DataFrame and shuffled to their sender and receiver blocks.

    The blocks themselves are not reshuffled.
    """

    def __init__(self, blocks: DataFrame):
        self._blocks = blocks
        self._steps = IterativeStager()
        self._latest = create_empty_dataframe(
            blocks.sparkSession, from_arrow_schema(_BORDER)
        )

    def exchange(self, weights: np.ndarray) -> list[float]:
        """Run one iteration and return the element-wise total of ``sums`` over all boundaries."""
        observation = Observation()
        sum_exprs = (
            F.expr(f"sum(get(sums, {n})) AS sum_{n}") for n in range(_MEMORY + 2)
        )
        outflows = self.in_each_block(partial(_compute_outflows, weights), _BORDER)
        self._latest = self._steps.save(outflows.observe(observation, *sum_exprs))
        return list(observation.get.values())

    def in_each_block(self, work: _BlockFunc, schema: pa.Schema) -> DataFrame:
        """Apply ``work`` to each block and its own boundary flows."""
        borders_by_block = (
            self._latest.selectExpr(
                "explode(array(sender, receiver)) AS block", "struct(*) AS own"
            )
            .repartitionById(self._blocks.rdd.getNumPartitions(), "block")
            .groupBy("block")
            .agg(F.collect_list("own").alias("borders"))
        )
        joined = self._blocks.join(
            borders_by_block.hint("shuffle_hash"), "block", "left"
        )
        return _each_row(
            joined, lambda block: work(block, block["borders"] or []), schema
        )


class _BroadcastBoundaries:
    """Boundary flows small enough to send to every task, which avoids a shuffle per iteration."""

    def __init__(self, blocks: DataFrame):
        self._blocks, self._latest = blocks, []

    def exchange(self, weights: np.ndarray) -> list[float]:
        """Run one iteration and return the element-wise total of ``sums`` over all boundaries."""
        self._latest = self.in_each_block(
            partial(_compute_outflows, weights), _BORDER
        ).collect()
        return list(map(sum, zip(*(border.sums for border in self._latest)))) or [0, 0]

    def in_each_block(self, work: _BlockFunc, schema: pa.Schema) -> DataFrame:
        """Apply ``work`` to each block and the full list of boundary flows."""
        borders = [border.asDict() for border in self._latest]
        return _each_row(self._blocks, lambda block: work(block, borders), schema)


def _each_row(
    rows: DataFrame, work: Callable[[dict], pa.Table], schema: pa.Schema
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield from work(row).to_batches()

    return rows.mapInArrow(map_batches, from_arrow_schema(schema))


def _solve_block(
    weights: np.ndarray, block: dict, borders: list[dict]
) -> tuple[np.ndarray, np.ndarray]:
    """Solve for a block's node visits and exit flows, combining recent inflows by ``weights``."""
    nodes, source_idx, target_idx = (
        np.frombuffer(block[name], int) for name in _BLOCK.names[1:4]
    )
    edge_weights = np.frombuffer(block["shares"])
    inflow = np.ones(len(nodes))
    for border in borders:
        if border["receiver"] == block["block"]:
            inflow_idx = np.searchsorted(nodes, np.frombuffer(border["nodes"], int))
            inflow[inflow_idx] += weights @ np.frombuffer(border["results"]).reshape(
                len(weights), -1
            )
    prev_visits, visits = 0, inflow
    while np.abs(visits - prev_visits).sum() > 1e-15 * np.abs(visits).sum():
        flow = np.bincount(target_idx, edge_weights * visits[source_idx], len(nodes))
        prev_visits = visits
        visits = inflow + flow[: len(nodes)]
    return visits, flow[len(nodes) :]


def _compute_visits(weights: np.ndarray, block: dict, borders: list[dict]) -> pa.Table:
    visits, _ = _solve_block(weights, block, borders)
    return pa.table({"node": np.frombuffer(block["nodes"], int), "visits": visits})


def _compute_outflows(
    weights: np.ndarray, block: dict, borders: list[dict]
) -> pa.Table:
    """Compute a block's outgoing boundary flows, prepending this iteration to their history."""
    _, flow = _solve_block(weights, block, borders)
    exits, owners = (np.frombuffer(block[name], int) for name in ("exits", "owners"))
    prev_by_receiver = {
        border["receiver"]: border
        for border in borders
        if border["sender"] == block["block"]
    }
    rows = []
    for receiver in np.unique(owners).tolist():
        outflow, prev_border = flow[owners == receiver], prev_by_receiver.get(
            receiver, {}
        )
        prev_outflows, residuals = (
            np.frombuffer(prev_border.get(name, b"")).reshape(-1, len(outflow))
            for name in ("results", "changes")
        )
        residuals = np.vstack([outflow - weights @ prev_outflows, residuals])[:_MEMORY]
        arrays = (
            exits[owners == receiver],
            np.vstack([outflow, prev_outflows])[:_MEMORY],
            residuals,
        )
        sums = [outflow.sum(), np.abs(residuals[0]).sum(), *residuals @ residuals[0]]
        row = block["block"], receiver, *(values.tobytes() for values in arrays), sums
        rows.append(dict(zip(_BORDER.names, row)))
    return pa.Table.from_pylist(rows, _BORDER)


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Given the residuals' Gram matrix, find weights summing to 1 that minimise the combined norm."""
    scale = np.diag(gram_matrix) ** -0.5
    regularized = gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale))
    weights = scale * np.linalg.solve(regularized, scale)
    return weights / weights.sum()
