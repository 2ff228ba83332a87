"""Sink helpers for writing streams to tables."""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators.keyed import append_rows, top_row_per_key
from kerbside.sources.periods import Span
from kerbside.sources.table import Table


def start(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame], object],
    checkpoint: str,
    trigger_interval: timedelta | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``write_batch`` on each micro-batch of ``stream_df``."""
    trigger = {"availableNow": True}
    if trigger_interval is not None:
        trigger = {"processingTime": f"{trigger_interval.total_seconds()} seconds"}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .foreachBatch(lambda batch_df, _: write_batch(batch_df))
        .option("checkpointLocation", str(checkpoint))
        .trigger(**trigger)
        .start()
    )


def initialize_schema(table: Table) -> None:
    """Write the schema of a table that has no rows yet, so that readers see an empty table."""
    if not table.segments:
        table.rewrite([], None)


def upsert_into(table: Table, df: DataFrame, key: Sequence[str]) -> None:
    """Upsert ``df`` into a current-state table by ``key``, reading ``df`` only once."""
    if table.segments:
        combined_df = append_rows(
            table.read().withColumn("is_new", F.lit(False)),
            df.withColumn("is_new", F.lit(True)),
        )
        df = top_row_per_key(combined_df, key, by=["is_new"]).drop("is_new")
    table.replace(df)


def revise(
    table: Table,
    spans: Sequence[Span],
    keep: Callable[[DataFrame], DataFrame],
    fresh: DataFrame,
) -> None:
    """Rewrite the segments overlapping ``spans``: filter with ``keep``, then append ``fresh``."""
    affected_segments = table.overlapping(spans)
    table.rewrite(
        affected_segments, append_rows(keep(table.read(affected_segments)), fresh)
    )
