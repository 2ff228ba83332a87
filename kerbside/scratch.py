"""Checkpoint, stage and cache intermediate results in ways that tolerate executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kerbside.files import RunOwnedDirectory


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, where all tasks share one disk, falls back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="kerbside-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new subdirectory of the shared directory, deleted when the application exits."""
    scratch_dir = RunOwnedDirectory(spark, get_shared_dir(spark), prefix)
    scratch_dir.remove_at_exit()
    return str(scratch_dir)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to truncate lineage, preserving partitioning and order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def staged(rows: DataFrame) -> DataFrame:
    """Materialise ``rows`` as a temporary Parquet table.

    Unlike a checkpoint, which inherits its plan's size estimate, the table has accurate size
    statistics. Iterative self-joins need these, or the estimate grows without bound.
    """
    return _write_and_read(rows, create_scratch_dir(rows.sparkSession, "stage"))


@contextmanager
def staging(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``staged``, but delete the table on context exit so micro-batches do not leak files."""
    spark = rows.sparkSession
    staging_dir = RunOwnedDirectory(spark, get_shared_dir(spark), "stage")
    try:
        yield _write_and_read(rows, str(staging_dir))
    finally:
        staging_dir.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until the context exits. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class IterativeStager:
    """A variant of ``staged`` for loops that retains only the latest iteration's result."""

    def __init__(self):
        self._latest: RunOwnedDirectory | None = None

    def save(self, rows: DataFrame) -> DataFrame:
        """Materialise ``rows`` and delete the previous result, which can no longer be read."""
        spark = rows.sparkSession
        staging_dir = RunOwnedDirectory(spark, get_shared_dir(spark), "step")
        staging_dir.remove_at_exit()
        staged_df = _write_and_read(rows, str(staging_dir))
        if self._latest:
            self._latest.remove()
        self._latest = staging_dir
        return staged_df


def _write_and_read(rows: DataFrame, staging_dir: str) -> DataFrame:
    rows.write.parquet(f"{staging_dir}/rows")
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{staging_dir}/rows")
