"""Replay an existing table as a stream to backfill a streaming job's outputs."""

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.scratch import create_scratch_dir
from kerbside.session import clone_session
from kerbside.sources.feed import create_stream_reader

REPLAY_BATCHES = 3

# Multiple files per batch allow even a small table to be read in parallel.
_MIN_FILES_PER_BATCH = 4

# Replay checkpoints are temporary, so skip the integrity safeguards that slow down every commit.
_TEMP_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}

# Up to this table size, state fits in the on-heap store, which restarts much faster than RocksDB.
_SMALL_TABLE_BYTES = 64 << 20
_HEAP_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    ),
    "spark.sql.streaming.join.stateFormatVersion": "2",
}


class LandingFolder(NamedTuple):
    """A landing folder's path and the number of files to read per micro-batch."""

    path: str
    files_per_batch: int


def prepare_landing_folder(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> LandingFolder:
    """Prepare a Parquet table to be read in approximately ``num_batches`` micro-batches.

    A table with enough files is read in place. Otherwise, its rows are copied into more files.
    """
    df = spark.read.schema(schema).parquet(str(path))
    if len(df.inputFiles()) < num_batches:
        path = f"{create_scratch_dir(spark, 'landing')}/rows"
        num_tasks = max(_MIN_FILES_PER_BATCH, df.rdd.getNumPartitions())
        df.write.option(
            "maxRecordsPerFile", ceil(df.count() / (num_batches * num_tasks))
        ).parquet(path)
        df = spark.read.schema(schema).parquet(path)
    return LandingFolder(str(path), ceil(len(df.inputFiles()) / num_batches))


def replay(
    spark: SparkSession,
    path: str,
    schema: StructType,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Read a Parquet table as a stream of approximately ``num_batches`` micro-batches."""
    landing = prepare_landing_folder(spark, path, schema, num_batches)
    return (
        create_stream_reader(spark, landing.files_per_batch)
        .schema(schema)
        .parquet(landing.path)
    )


class OrderedReplay:
    """Replay a table in ``num_batches`` batches of similar size, ordered by the ``time`` column.

    ``stream`` reads the landing folder. Each iteration writes one batch for a job to process and
    yields whether it is the last. Batches are written one at a time because modification times are
    too coarse on some file systems to order the files.
    """

    def __init__(self, rows: DataFrame, time: str, num_batches: int = REPLAY_BATCHES):
        self._rows, self._batches = rows, num_batches
        self._folder = create_scratch_dir(rows.sparkSession, "landing")
        size_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        state_store_settings = (
            _HEAP_STATE_STORE_SETTINGS if size_bytes <= _SMALL_TABLE_BYTES else {}
        )
        self._session = clone_session(
            rows.sparkSession, _TEMP_CHECKPOINT_SETTINGS | state_store_settings
        )
        self.stream = (
            create_stream_reader(self._session)
            .schema(rows.schema)
            .parquet(self._folder)
        )
        quantiles = [
            (batch_index + 1) / num_batches for batch_index in range(num_batches)
        ]
        boundaries, self.newest = rows.agg(
            F.percentile_approx(time, quantiles), F.max(time)
        ).first()
        past_boundary_flags = (
            (F.col(time) > timestamp_ntz_literal(boundary)).cast("int")
            for boundary in (boundaries or [])[:-1]
        )
        self._part = F.zeroifnull(sum(past_boundary_flags, F.lit(0)))

    def __iter__(self) -> Iterator[bool]:
        for batch_index in range(self._batches):
            self._rows.filter(self._part == batch_index).write.parquet(
                self._folder, mode="append"
            )
            # No-data micro-batches can wait until the end: each new batch applies the watermark.
            is_last = batch_index == self._batches - 1
            self._session.conf.set(
                "spark.sql.streaming.noDataMicroBatches.enabled", is_last
            )
            yield is_last
