"""Graph algorithms as joins and aggregations over an edge list with ``source`` and ``target``.

Each algorithm runs to convergence and saves every iteration to the shared checkpoint directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.scratch import IterativeStager, checkpoint_dataframe, staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with its ``component``, identified by a member node.

    Uses randomised contraction (Boegeholz et al., 2020). Each iteration merges every node into the
    node with the lowest hash among itself and its neighbours. This removes a constant fraction of
    nodes on average, so even a long chain takes O(log n) iterations on shrinking tables. Alternate
    iterations exclude the node itself, which merges all the leaves of a star at once.
    """
    stager, mappings = IterativeStager(), []
    remaining_edges = stager.save(_to_undirected_edges(edges))
    while not remaining_edges.isEmpty():
        mapping = staged(_lowest_neighbours(remaining_edges, step=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            renamed = mapping.withColumnRenamed("node", endpoint)
            remaining_edges = (
                remaining_edges.join(renamed, endpoint)
                .withColumn(endpoint, F.col("component"))
                .drop("component")
            )
        remaining_edges = stager.save(_to_undirected_edges(remaining_edges))
    labels = mappings.pop() if mappings else remaining_edges.toDF("node", "component")
    for mapping in reversed(mappings):
        final_labels = labels.toDF("component", "final")
        labels = mapping.join(final_labels, "component", "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def with_component(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node is its own component."""
    labelled = df.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = ["source", "target"]
    return (
        edges.filter(F.col("source") != F.col("target"))
        .select(
            F.least(*endpoints).alias("source"), F.greatest(*endpoints).alias("target")
        )
        .distinct()
    )


def _lowest_neighbours(edges: DataFrame, step: int) -> DataFrame:
    source, target = (
        F.struct(
            F.xxhash64(F.lit(step), endpoint).alias("draw"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("source", "target")
    )
    neighbour = F.when(F.col("node") == F.col("source"), target).otherwise(source)
    return (
        edges.withColumn("node", F.explode(F.array("source", "target")))
        .groupBy("node")
        .agg(
            F.min(F.least(source, target) if step % 2 else neighbour)["node"].alias(
                "component"
            )
        )
    )


def shortest_paths(edges: DataFrame, origins: DataFrame, budget: int) -> DataFrame:
    """Find the minimum ``total`` cost from each ``origin`` to every ``node`` within ``budget``.

    All origins are searched together, and each iteration extends only the paths improved by the
    previous one. Each edge ``cost`` must be a non-negative integer.
    """
    outgoing_edges = edges.withColumnRenamed("source", "node")
    distances = checkpoint_dataframe(
        origins.select("origin")
        .distinct()
        .withColumns(
            {
                "node": F.col("origin"),
                "total": F.lit(0).cast("long"),
                "new": F.lit(True),
            }
        )
    )
    while not (frontier := distances.filter("new")).isEmpty():
        path_cost = F.col("total") + F.col("cost")
        candidates = (
            frontier.join(outgoing_edges, "node")
            .filter(path_cost <= budget)
            .select("origin", F.col("target").alias("node"), path_cost.alias("offer"))
        )
        current_cost = F.min("total")
        candidate_cost = F.min("offer")
        distances = checkpoint_dataframe(
            distances.unionByName(candidates, allowMissingColumns=True)
            .groupBy("origin", "node")
            .agg(
                F.least(current_cost, candidate_cost).alias("total"),
                F.coalesce(candidate_cost < current_cost, current_cost.isNull()).alias(
                    "new"
                ),
            )
        )
    return distances.drop("new")
