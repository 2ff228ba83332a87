"""Feed streaming jobs: the capture pipeline, its individual stages, and raw response ingestion."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside import schemas
from kerbside.functions.clock import HOUR, floor_time
from kerbside.operators.activity import (
    RETENTION_HOURS,
    WINDOW_HOURS,
    operator_report,
    apply_retention,
    window_activity,
)
from kerbside.operators.decode import decode_positions, decode_records
from kerbside.operators.keyed import append_rows
from kerbside.operators.metrics import fleet_metrics
from kerbside.operators.responses import STATUS_OK, classify_responses
from kerbside.plans.capture import taking_in, update_stores
from kerbside.scratch import staging
from kerbside.session import run_concurrently
from kerbside.sources.counts import OperatorCounts
from kerbside.sources.feed import read_feed_stream
from kerbside.sources.periods import collect_time_spans
from kerbside.sources.stores import (
    append_new_rows,
    open_history_store,
    open_position_store,
    read_latest,
    write_metrics,
    write_positions,
)
from kerbside.sources.table import Table
from kerbside.streaming.sinks import start, upsert_into


def stream_capture_run(
    spark: SparkSession,
    landing_path: str,
    positions_path: str,
    history_path: str,
    report_path: str,
    checkpoint: str,
    layout: str = "captures",
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    retention_hours: float = RETENTION_HOURS,
) -> StreamingQuery:
    """Run the capture job as a single stream that updates both stores and the operator report.

    To build the report, each batch reads only its own output, the last hour and the latest
    snapshot. Row counts for the remaining data are cached in the checkpoint directory.
    """
    store = open_position_store(spark, positions_path)
    history = open_history_store(spark, history_path)
    position_counts = OperatorCounts(store, f"{checkpoint}/position_counts")
    history_counts = OperatorCounts(history, f"{checkpoint}/history_counts")
    report = Table(spark, report_path)

    def write_batch(batch: DataFrame) -> None:
        with taking_in(batch) as (captures, _):
            accepted, _ = update_stores(
                decode_records(captures), store, history, retention_hours
            )
        if accepted or not report.segments:
            counts = run_concurrently(
                spark, position_counts.current, history_counts.current
            )
            latest = read_latest(store, WINDOW_HOURS), read_latest(history, hours=0)
            report.replace(operator_report(*latest, counts))

    return start(
        read_feed_stream(spark, landing_path, layout, files_per_batch),
        write_batch,
        checkpoint,
        every,
    )


def stream_positions(
    captures: DataFrame,
    positions_path: str,
    checkpoint: str,
    every: timedelta | None = None,
    retention_hours: float = RETENTION_HOURS,
) -> StreamingQuery:
    """Decode captures into the rolling position store."""
    store = open_position_store(captures.sparkSession, positions_path)

    def write_batch(batch: DataFrame) -> None:
        with staging(batch) as positions:
            write_positions(positions, store, retention_hours)

    return start(decode_positions(captures), write_batch, checkpoint, every)


def stream_metrics(
    captures: DataFrame,
    history_path: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Aggregate captures into the history. Each is one row, so no aggregate spans two batches."""
    history = open_history_store(captures.sparkSession, history_path)

    def write_batch(positions: DataFrame) -> None:
        write_metrics(fleet_metrics(positions), history)

    return start(decode_positions(captures), write_batch, checkpoint, every)


def stream_window_activity(
    captures: DataFrame,
    summary_path: str,
    checkpoint: str,
    every: timedelta | None = None,
    hours: float = WINDOW_HOURS,
) -> StreamingQuery:
    """Maintain counts of seen and active buses per operator over the trailing ``hours``.

    The window only moves forward, so it is enough to store the last-seen timestamp per bus and
    state within it. That table is stored in the checkpoint directory.
    """
    spark = captures.sparkSession
    group_key = ["operator_id", "plate", "state"]
    stream = decode_positions(captures).select(*group_key, "snapshot_ts")
    last_seen = Table(spark, f"{checkpoint}/sightings", stream.schema)
    summary = Table(spark, summary_path)

    def write_batch(batch: DataFrame) -> None:
        combined = append_rows(apply_retention(last_seen.read(), hours), batch)
        last_seen.replace(
            combined.groupBy(*group_key).agg(F.max("snapshot_ts").alias("snapshot_ts"))
        )
        summary.replace(window_activity(last_seen.read(), hours))

    return start(stream, write_batch, checkpoint, every)


def stream_file_intake(
    responses: DataFrame,
    output_path: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Validate raw responses and ingest them into three tables under ``output_path``.

    Valid responses are parsed into ``captures``; invalid ones go to ``quarantine`` with their
    status. ``counts`` holds file and record counts per landing hour and status. It is recomputed
    from the other two tables for the hours in each batch, so a redelivered file is counted once.
    """
    spark = responses.sparkSession
    stream = classify_responses(responses)
    is_valid = F.col("status") == STATUS_OK

    def open_table(name: str, *columns: str) -> Table:
        return Table(
            spark, f"{output_path}/{name}", stream.select(*columns).schema, "landed_ts"
        )

    captures = open_table("captures", *schemas.CAPTURES.names, "status", "records")
    quarantine = open_table("quarantine", *responses.columns, "status")
    counts = Table(spark, f"{output_path}/counts")

    def write_quarantine(invalid: DataFrame) -> None:
        id_is_null = F.col("capture_id").isNull()
        append_new_rows(invalid.filter(~id_is_null), quarantine, ["capture_id"])
        if (
            "file_name" in invalid.columns
            and not (misnamed := invalid.filter(id_is_null)).isEmpty()
        ):
            quarantine.append(
                misnamed.join(quarantine.read().filter(id_is_null), "file_name", "anti")
            )

    def write_batch(classified: DataFrame) -> None:
        hour = floor_time(F.col("landed_ts"), HOUR).alias("hour_ts")
        with staging(classified) as batch:
            run_concurrently(
                spark,
                lambda: append_new_rows(
                    batch.filter(is_valid), captures, ["capture_id"]
                ),
                lambda: write_quarantine(batch.filter(~is_valid)),
            )
            spans = [
                span.widened(HOUR) for span in collect_time_spans(batch, "landed_ts")
            ]
            hourly_counts = (
                captures.read(captures.overlapping(spans))
                .unionByName(quarantine.read(quarantine.overlapping(spans)), True)
                .groupBy(hour, "status")
                .agg(
                    F.count("*").alias("files"),
                    F.sum(F.zeroifnull("records")).alias("records"),
                )
                .join(batch.select(hour).distinct(), "hour_ts", "left_semi")
            )
            upsert_into(counts, hourly_counts, ["hour_ts", "status"])

    without_valid_bodies = stream.withColumn("body", F.when(~is_valid, F.col("body")))
    return start(without_valid_bodies, write_batch, checkpoint, every)
