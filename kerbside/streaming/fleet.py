"""Streaming jobs that maintain live tables and alerts from positions and metrics."""

from datetime import timedelta
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.clock import HOUR, time_bucket_index
from kerbside.operators.activity import (
    count_windows,
    explode_windows,
    merge_masks,
    window_masks,
)
from kerbside.operators.keyed import append_rows, top_row_per_key
from kerbside.operators.naming import label_operators
from kerbside.operators.panels import latest_by_operator
from kerbside.operators.sequences import MAX_GAP
from kerbside.operators.skew import Lookup
from kerbside.operators.tracks import (
    LONG_STANDSTILL,
    ROUTE,
    stall_alerts,
    get_latest_vehicle_state,
)
from kerbside.schemas import RECORD_KEY
from kerbside.scratch import staging
from kerbside.sources.periods import collect_time_spans, within_spans
from kerbside.sources.stores import consolidate
from kerbside.sources.table import Table
from kerbside.streaming.sinks import initialize_schema, revise, start, upsert_into


def stream_vehicle_state(
    positions: DataFrame,
    vehicles_path: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the latest row per bus. The state store holds each row, so it grows with the fleet."""
    vehicles = Table(positions.sparkSession, vehicles_path)

    def write_batch(updates: DataFrame) -> None:
        upsert_into(vehicles, updates, ["plate"])

    return start(
        get_latest_vehicle_state(positions), write_batch, checkpoint, every, "update"
    )


def stream_operator_board(
    metrics: DataFrame,
    names: DataFrame,
    board_path: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain the latest metrics per operator, labelled from the static ``names`` lookup."""
    board = Table(metrics.sparkSession, board_path)

    def write_batch(updates: DataFrame) -> None:
        columns = [
            "operator_id",
            "operator_label",
            *updates.drop("operator_id").columns,
        ]
        upsert_into(
            board, label_operators(updates, names).select(*columns), ["operator_id"]
        )

    return start(latest_by_operator(metrics), write_batch, checkpoint, every, "update")


def stream_sliding_activity(
    positions: DataFrame,
    windows_path: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain exact seen and active bus counts per operator in one-hour sliding windows.

    Windows slide every ten minutes, and late rows are always included. The state for this is one
    pair of bitmasks per bus and eight-hour block, stored in the checkpoint directory. Each batch
    recomputes only the windows that contain its rows.
    """
    spark = positions.sparkSession
    mask_template = window_masks(positions)
    mask_table = Table(
        spark, f"{checkpoint}/masks", mask_template.schema, "first_window"
    )
    windows = Table(
        spark, windows_path, count_windows(mask_template).schema, "window_end"
    )
    block_key = ["operator_id", "first_window"]
    window_key = ["window_end", "operator_id"]

    def write_batch(batch: DataFrame) -> None:
        with staging(window_masks(batch)) as incoming:
            if not (block_spans := collect_time_spans(incoming, "first_window")):
                initialize_schema(windows)
                return
            existing = mask_table.overlapping(block_spans)
            merged = mask_table.rewrite(
                existing, merge_masks(append_rows(mask_table.read(existing), incoming))
            )
            affected = incoming.groupBy(*block_key).agg(F.bit_or("seen").alias("seen"))
            affected_lookup = Lookup(
                affected.withColumnRenamed("seen", "touched"), block_key
            )
            masks = affected_lookup.join(mask_table.read(merged))
            new_counts = count_windows(
                masks.withColumn("seen", F.expr("seen & touched"))
            )
            stale_windows = explode_windows(affected)
            spans = collect_time_spans(stale_windows, "window_end")
            revise(
                windows,
                spans,
                lambda df: df.join(stale_windows, window_key, "anti"),
                new_counts,
            )

    stream = positions.select("snapshot_ts", "operator_id", "plate", "state")
    return start(stream, write_batch, checkpoint, every)


def stream_stall_alerts(
    positions: DataFrame,
    alerts_path: str,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Maintain one alert per stall. A late row can shift an alert, or retract it if the bus moved.

    Late rows are always included, so a log in the checkpoint directory stores one row per bus and
    poll. Each batch recomputes only its own buses, for the hours where it can affect a stall start.
    """
    spark = positions.sparkSession
    snapshot_ts = F.col("snapshot_ts")
    with_plate = positions.filter(F.col("plate") != "")
    stream = with_plate.select(*RECORD_KEY, snapshot_ts, "plate", *ROUTE, "state")
    position_log = Table(spark, f"{checkpoint}/positions", stream.schema, "snapshot_ts")
    alerts = Table(
        spark, alerts_path, stall_alerts(position_log.read([])).schema, "start_ts"
    )
    lookback = MAX_GAP
    lookahead = LONG_STANDSTILL + MAX_GAP
    join_key = ["plate", "block"]

    def build_hour_masks(incoming: DataFrame) -> Lookup:
        """Mask the hours with ``affected`` stall starts and those ``needed`` to recompute them."""
        first = F.col("first")
        last = F.col("last")
        hour = F.col("hour")
        needed_hours = F.sequence(
            first - ceil(lookback / HOUR), last + ceil(lookahead / HOUR)
        )
        affected = F.when(hour.between(first, last), _hour_bitmask(hour)).otherwise(0)
        masks = (
            incoming.withColumn(
                "first", time_bucket_index(snapshot_ts - lookahead, HOUR)
            )
            .withColumn("last", time_bucket_index(snapshot_ts + lookback, HOUR))
            .withColumn("hour", F.explode(needed_hours))
            .groupBy("plate", _hour_block_index(hour).alias("block"))
            .agg(
                F.bit_or(_hour_bitmask(hour)).alias("needed"),
                F.bit_or(affected).alias("affected"),
            )
        )
        return Lookup(masks, join_key)

    def filter_by_mask(
        masks: Lookup, df: DataFrame, time_column: str, mask: Column
    ) -> DataFrame:
        hour = time_bucket_index(F.col(time_column), HOUR)
        joined = masks.join(df.withColumn("block", _hour_block_index(hour)), "left")
        return joined.filter(mask.bitwiseAND(_hour_bitmask(hour)) != 0).select(
            *df.columns
        )

    def write_batch(batch: DataFrame) -> None:
        new_segments = position_log.append(
            top_row_per_key(batch, ["plate", "snapshot_ts"], by=RECORD_KEY)
        )
        if not (
            spans := [
                segment.span.widened(lookback + lookahead + HOUR)
                for segment in new_segments
            ]
        ):
            initialize_schema(alerts)
            return
        masks = build_hour_masks(position_log.read(new_segments))

        def filter_unaffected(df: DataFrame) -> DataFrame:
            return filter_by_mask(
                masks, df, "start_ts", F.bitwise_not(F.zeroifnull("affected"))
            )

        candidates = position_log.read(position_log.overlapping(spans)).filter(
            within_spans(spans, "snapshot_ts")
        )
        # Extra rows do not change the result, so filter them out only if that needs no shuffle.
        if masks.is_small:
            candidates = filter_by_mask(
                masks, candidates, "snapshot_ts", F.col("needed")
            )
        with staging(stall_alerts(candidates)) as detected:
            revise(
                alerts,
                spans,
                filter_unaffected,
                filter_by_mask(masks, detected, "start_ts", F.col("affected")),
            )
        consolidate(position_log)

    return start(stream, write_batch, checkpoint, every)


def _hour_block_index(hour: Column) -> Column:
    """Return the index of the 64-hour bitmask block that contains ``hour``."""
    return F.shiftright(hour, 6)


def _hour_bitmask(hour: Column) -> Column:
    return F.call_function(
        "shiftleft", F.lit(1).cast("long"), hour.bitwiseAND(63).cast("int")
    )
