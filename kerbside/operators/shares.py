"""Partition sizing that limits the rows each task sorts or aggregates as the input grows."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame

# Target rows per task in a large shuffle. Sorting this many narrow rows takes tens of megabytes.
TASK_ROWS = 400_000


def in_shares(rows: DataFrame, key: Sequence[str], row_count: int) -> DataFrame:
    """Repartition an estimated ``row_count`` rows by ``key``, targeting ``TASK_ROWS`` per task.

    Spark sizes partitions by compressed bytes, which puts millions of narrow rows in each, and
    every sort and aggregation in a stage holds its own copy of them. This shuffle replaces the one
    that downstream per-key operations would trigger. Inputs that need no more partitions than the
    default parallelism are returned unchanged.
    """
    num_partitions = ceil(row_count / TASK_ROWS)
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows
    return rows.repartition(num_partitions, *key)
