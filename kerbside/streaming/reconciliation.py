"""Streaming reconciliation of the position store against the metrics history."""

import json
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kerbside.files import Location
from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.operators.keyed import top_row_per_key
from kerbside.operators.positions import is_moving
from kerbside.schemas import OPERATOR_LEVEL
from kerbside.scratch import cached
from kerbside.sources.periods import collect_time_spans
from kerbside.sources.stores import consolidate
from kerbside.sources.table import Table
from kerbside.streaming.sinks import initialize_schema, revise, start
from kerbside.streaming.watermarks import (
    EVENT_TIME,
    WATERMARK_MARGIN,
    require_slowest_watermark,
    with_watermark,
)

_JOIN_KEY = ["snapshot_ts", "operator_id"]

FINDINGS_SCHEMA = (
    "snapshot_ts timestamp_ntz, operator_id long, problem string,"
    " position_total long, position_moving long, history_total long, history_moving long"
)


def stream_store_reconciliation(
    positions: DataFrame,
    history: DataFrame,
    findings_path: str,
    checkpoint: str,
    every: timedelta | None = None,
    disorder: timedelta = timedelta(0),
) -> StreamingQuery:
    """Append a finding for each operator snapshot missing from a store or with mismatched counts.

    The ``problem`` is ``no_metrics``, ``no_positions`` or ``count_mismatch``. Positions are
    deduplicated and counted from the operator's latest capture of the snapshot. History older than
    the first position is ignored, since positions expire.

    Each stream must arrive in event-time order, at most ``disorder`` late, and either may run ahead
    of the other. A snapshot is reconciled and evicted from state once both watermarks have passed
    it. Call ``mark_complete`` to flush the latest snapshots, or when one stream is idle.
    """
    spark = positions.sparkSession
    require_slowest_watermark(spark)
    findings = Table(
        spark, findings_path, StructType.fromDDL(FINDINGS_SCHEMA), "snapshot_ts"
    )
    # Snapshots are finalized in order, so only the first one with positions needs to be stored.
    first_position = Table(
        spark, f"{checkpoint}/first_position", time_column="snapshot_ts"
    )

    def write_batch(batch_df: DataFrame) -> None:
        with cached(_get_latest_captures(batch_df)) as counts_df:
            if (
                not first_position.span
                and (with_positions_df := counts_df.dropna(subset="capture_id")).count()
            ):
                first_position.append(
                    with_positions_df.agg(F.min("snapshot_ts").alias("snapshot_ts"))
                )
            discrepancies_df = _find_discrepancies(
                counts_df,
                since=(
                    first_position.span.first if first_position.span else datetime.max
                ),
            )
            if spans := collect_time_spans(discrepancies_df, "snapshot_ts"):
                revise(
                    findings,
                    spans,
                    lambda df: df.join(discrepancies_df, _JOIN_KEY, "anti"),
                    discrepancies_df,
                )
                consolidate(findings)
        initialize_schema(findings)

    def apply_watermark(df: DataFrame) -> DataFrame:
        (marker_dir := _completion_marker_location(spark, checkpoint)).make_folder()
        markers_df = spark.readStream.schema("through timestamp_ntz").json(
            str(marker_dir)
        )
        heartbeats_df = markers_df.select(
            (F.col("through") + (disorder + WATERMARK_MARGIN)).alias("snapshot_ts")
        )
        return with_watermark(
            df.unionByName(heartbeats_df, True), F.col("snapshot_ts"), disorder
        )

    history_counts_df = apply_watermark(
        history.filter(F.col("level") == OPERATOR_LEVEL)
    ).selectExpr(
        EVENT_TIME,
        *_JOIN_KEY,
        "total_buses AS history_total",
        "moving_buses AS history_moving",
    )
    joined_df = _build_record_bitmasks(apply_watermark(positions)).join(
        history_counts_df, [EVENT_TIME, *_JOIN_KEY], "full"
    )
    return start(joined_df.drop(EVENT_TIME), write_batch, checkpoint, every)


def mark_complete(spark: SparkSession, checkpoint: str, through: datetime) -> None:
    """Mark both stores as complete up to ``through`` for the job that uses this checkpoint."""
    rounded_up = through + (datetime.min - through) % WATERMARK_MARGIN
    with (
        _completion_marker_location(spark, checkpoint) / f"{uuid4().hex}.json"
    ).publish() as output:
        output.write(json.dumps({"through": rounded_up.isoformat()}).encode())


def _completion_marker_location(spark: SparkSession, checkpoint: str) -> Location:
    return Location(spark, f"{checkpoint}/complete")


def _build_record_bitmasks(positions: DataFrame) -> DataFrame:
    """Aggregate each capture's records into bitmasks to deduplicate them and keep state small."""
    record_bit = F.expr("shiftleft(1L, record_pos & 63)")
    return positions.groupBy(
        EVENT_TIME, *_JOIN_KEY, "capture_id", F.shiftright("record_pos", 6)
    ).agg(
        F.bit_or(record_bit).alias("total"),
        F.bit_or(record_bit * is_moving().cast("long")).alias("moving"),
    )


def _get_latest_captures(batch_df: DataFrame) -> DataFrame:
    count_exprs = (
        F.sum(F.bit_count(name)).alias(f"position_{name}")
        for name in ("total", "moving")
    )
    captures_df = (
        batch_df.dropna(subset="operator_id")
        .groupBy(*_JOIN_KEY, "capture_id", "history_total", "history_moving")
        .agg(*count_exprs)
    )
    return top_row_per_key(captures_df, _JOIN_KEY, by=["capture_id"])


def _find_discrepancies(counts_df: DataFrame, since: datetime) -> DataFrame:
    counts_differ = F.expr(
        "position_total <> history_total OR position_moving <> history_moving"
    )
    problem = (
        F.when(F.isnull("history_total"), "no_metrics")
        .when(F.isnull("position_total"), "no_positions")
        .when(counts_differ, "count_mismatch")
    )
    classified_df = counts_df.filter(
        F.col("snapshot_ts") >= timestamp_ntz_literal(since)
    ).withColumn("problem", problem)
    return classified_df.dropna(subset="problem").select(
        *StructType.fromDDL(FINDINGS_SCHEMA).names
    )
