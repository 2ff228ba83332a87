"""Spark session configuration and concurrent execution of job steps."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

# Only the legacy import requires one of these; other jobs also run in externally created sessions.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Iterative jobs checkpoint every step; let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The live vehicle table keeps state for every bus, which may not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per partition instead of four for stream-stream joins.
    "spark.sql.streaming.join.stateFormatVersion": "3",
    # Required to read the nanosecond timestamps in Parquet files written by pandas.
    "spark.sql.legacy.parquet.nanosAsLong": "true",
    # A micro-batch exceeds the default cache of 100 generated classes and would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return the active session, or start one. ``settings`` override the recommended ones."""
    builder = SparkSession.builder.appName("kerbside")
    if master:
        builder = builder.master(master)
    return builder.config(map=RECOMMENDED_SETTINGS | (settings or {})).getOrCreate()


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone ``spark`` and apply ``settings`` to the clone, leaving concurrent jobs unaffected."""
    session = spark.newSession()
    for name, value in (spark.conf.getAll | settings).items():
        if (
            name in settings
            or spark.conf.isModifiable(name)
            or not name.startswith("spark.")
        ):
            session.conf.set(name, value)
    return session


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently so their Spark jobs can use otherwise idle cores.

    Returns results in input order. If a step fails, its exception is raised after all steps finish.
    """
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
