"""Tests for graph algorithms against local brute-force reference implementations."""

from collections import defaultdict
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbside.operators import graphs, page_rank
from kerbside.operators.network import find_parking_areas
from kerbside.operators.patches import ROW_STRIDE, label_connected_cells
from kerbside.queries import network, network_sql
from tests import awkward
from tests.support import connect_duckdb, position, positions, collect_rows


def exact_page_rank(edges) -> dict:
    """Compute the random walk's stationary distribution from the dense transition matrix."""
    node_index = {
        node: index
        for index, node in enumerate(
            {endpoint for edge in edges for endpoint in edge[:2]}
        )
    }
    num_nodes = len(node_index)
    weights = np.zeros((num_nodes, num_nodes))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * weights / weights.sum(axis=1, keepdims=True)
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                np.eye(num_nodes) - damped_transitions.T,
                np.full(num_nodes, 0.15 / num_nodes),
            ),
        )
    )


def test_connected_components_of_chains_stars_and_loops(spark):
    nodes = Random(0).sample(range(10_000), 700)
    chain = nodes[:500]
    star = nodes[500:698]
    pair = nodes[698:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        pair,
        pair[::-1],
        (-1, -1),
    ]

    components_df = graphs.connected_components(
        spark.createDataFrame(edges, "source long, target long")
    )

    nodes_by_component = defaultdict(set)
    for node, component in components_df.collect():
        nodes_by_component[component].add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        set(pair),
        set(star),
        set(chain),
    ]


def test_parking_area_connects_diagonal_cells_across_equator(spark):
    cells = [(step, -step) for step in range(-20, 21)] + [(22, -22)]
    rows = [
        position(
            plate=plate, state="stopped", lat=(y + 0.5) / 1000, lon=(x + 0.5) / 1000
        )
        for y, x in cells
        for plate in "ABC"
    ]
    # Two distinct buses are below the threshold, so the last cell stays disconnected.
    rows += [
        position(plate=plate, state="stopped", lat=0.0215, lon=-0.0205)
        for plate in "ABB"
    ]
    areas_df = find_parking_areas(positions(spark, rows))
    assert collect_rows(areas_df) == [(-20, 20, 41, 3, 1), (22, -22, 1, 3, 1)]


@pytest.mark.parametrize("tile_bits", [2, 10])
def test_connected_cells_match_flood_fill_regardless_of_tile_size(spark, tile_bits):
    cells = set(Random(tile_bits).sample(list(product(range(-20, 20), repeat=2)), 620))
    nodes_df = spark.createDataFrame(
        [(y * ROW_STRIDE + x,) for y, x in cells], "node long"
    )
    expected = []
    while cells:
        component_cells = [cells.pop()]
        for y, x in component_cells:
            neighbors = cells & set(product(range(y - 1, y + 2), range(x - 1, x + 2)))
            cells -= neighbors
            component_cells += neighbors
        expected.append(sorted(y * ROW_STRIDE + x for y, x in component_cells))

    nodes_by_component = defaultdict(list)
    for node, component in collect_rows(label_connected_cells(nodes_df, tile_bits)):
        nodes_by_component[component].append(node)

    assert sorted(nodes_by_component.values()) == sorted(expected)


def test_shortest_paths_have_no_hop_limit(spark):
    rng = Random(1)
    edges = [(node, node + 1, rng.choice([0, 1])) for node in range(18)]
    edges += [
        (rng.randrange(30), rng.randrange(30), rng.randint(5, 15)) for _ in range(60)
    ]
    distances = np.where(np.eye(30), 0, np.inf)
    for source, target, cost in edges:
        distances[source, target] = min(distances[source, target], cost)
    for via in range(30):
        distances = np.minimum(distances, distances[:, [via]] + distances[[via], :])

    paths_df = graphs.shortest_paths(
        spark.createDataFrame(edges, "source long, target long, cost long"),
        spark.createDataFrame([(0,), (0,), (25,)], "origin long"),
        budget=12,
    )

    assert collect_rows(paths_df) == [
        (origin, node, distances[origin, node])
        for origin in (0, 25)
        for node in range(30)
        if distances[origin, node] <= 12
    ]


@pytest.mark.parametrize("block_edges, exits", [(page_rank.BLOCK_EDGES, 0), (20, 1000)])
def test_page_rank_is_exact_regardless_of_edge_partitioning(
    spark, monkeypatch, block_edges, exits
):
    monkeypatch.setattr(page_rank, "BLOCK_EDGES", block_edges)
    monkeypatch.setattr(page_rank, "MAX_BROADCAST_EXITS", exits)
    original_each_row, plans = page_rank._each_row, []

    def spy(df, *args):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_each_row(df, *args)

    monkeypatch.setattr(page_rank, "_each_row", spy)
    rng = Random(2)
    node_pairs = {
        (node, node + rng.choice([-2, 1, 2, 3, 4])) for node in [*range(90)] * 3
    }
    edges = [
        (source, target, rng.randint(1, 9))
        for source, target in [*node_pairs, (500, 0)]
    ]
    expected = exact_page_rank(edges)
    regions = [(node, (node + 25) % 100) for node in expected]

    scores_df = page_rank.page_rank(
        spark.createDataFrame(edges, "source long, target long, weight long"),
        spark.createDataFrame(regions, "node long, region long"),
    )

    assert dict(scores_df.collect()) == pytest.approx(expected, rel=1e-8)
    counts_per_task = scores_df.groupBy(F.input_file_name()).count().collect()
    assert max(node_count for _, node_count in counts_per_task) < 0.6 * len(expected)
    assert not any(
        "Exchange" in plan[: plan.index("InMemoryTableScan")] for plan in plans
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_cell_flow_rank_matches_exact_page_rank(spark, samples, tmp_path, dataset):
    data_dir = (
        samples / "sf0.01" if dataset == "sample" else awkward.write_dataset(tmp_path)
    )
    moves = connect_duckdb(data_dir).execute(network_sql.CELL_MOVES).fetchall()
    expected = exact_page_rank([(move[:2], move[2:4], 1) for move in moves])

    scores = {
        (y, x): score
        for y, x, score in network.cell_flow_rank(spark, data_dir).collect()
    }

    assert scores == pytest.approx(expected, rel=1e-9)
