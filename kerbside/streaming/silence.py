"""Alerts for buses that stop reporting, triggered by event-time timeouts."""

import json
import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kerbside.functions.clock import (
    MICROSECOND,
    UNIX_EPOCH,
    as_utc_timestamp,
    timestamp_ntz_literal,
)
from kerbside.operators.positions import is_in_service
from kerbside.operators.sequences import MAX_GAP
from kerbside.schemas import RECORD_KEY
from kerbside.scratch import cached
from kerbside.sources.periods import collect_time_spans
from kerbside.sources.stores import consolidate
from kerbside.sources.table import Table
from kerbside.streaming.sinks import initialize_schema, revise, start
from kerbside.streaming.watermarks import WATERMARK_MARGIN, with_watermark

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ALERT_KEY = ["plate", "last_seen_ts"]
_DETAIL_COLUMNS = ["operator_id", "service_id", "lat", "lon"]


class _ActivitySession(NamedTuple):
    """A period of continuous reporting by one bus: its last row and its start time (``since``).

    Times are in microseconds. Sessions compare by their last row's time, then by its record key.
    """

    time: int
    capture_id: int
    record_pos: int
    in_service: bool
    details: str
    since: int


def stream_silence_alerts(
    positions: DataFrame,
    alerts_path: str,
    checkpoint: str,
    every: timedelta | None = None,
    limit: timedelta = MAX_GAP,
    disorder: timedelta = timedelta(0),
) -> StreamingQuery:
    """Upsert one alert each time an in-service bus stops reporting for longer than ``limit``.

    The alert is written as soon as the stream's latest snapshot is that far past the bus's last
    row, with millisecond precision, and ``resumed_ts`` is set when the bus reports again. Only
    event time is used, and a snapshot may span micro-batches.

    Positions must arrive in event-time order; rows more than ``disorder`` late are dropped. Alerts
    are delayed by the same amount so that they never need to be retracted. The state holds each
    bus's last row, plus one row for each gap that late data could still shorten.
    """
    alerts_df = _detect_silences(positions, limit, disorder)
    alerts_table = Table(
        positions.sparkSession, alerts_path, alerts_df.schema, "last_seen_ts"
    )

    def write_batch(updates_df: DataFrame) -> None:
        with cached(updates_df) as batch_df:
            if spans := collect_time_spans(batch_df, "last_seen_ts"):
                revise(
                    alerts_table,
                    spans,
                    lambda df: df.join(batch_df, _ALERT_KEY, "anti"),
                    batch_df,
                )
                consolidate(alerts_table)
        initialize_schema(alerts_table)

    return start(alerts_df, write_batch, checkpoint, every, "update")


def _detect_silences(
    positions: DataFrame, limit: timedelta, disorder: timedelta
) -> DataFrame:
    """Emit a row for each alert when it is raised, and again when it is resolved."""
    event_time_us = F.unix_micros(as_utc_timestamp(F.col("snapshot_ts")))
    time_columns = {
        "snapshot_ts": F.col("snapshot_ts"),
        "since": event_time_us,
        "time": event_time_us,
    }
    # Rows without a plate never raise an alert, but they still advance the watermark.
    in_service = is_in_service() & (F.col("plate") != "")
    events_df = (
        positions.withColumns(time_columns)
        .withColumn("in_service", F.coalesce(in_service, F.lit(False)))
        .select(
            "plate",
            *time_columns,
            *RECORD_KEY,
            "in_service",
            F.struct(*_DETAIL_COLUMNS).alias("details"),
        )
    )
    sessions_df = events_df.mapInArrow(
        partial(_runs, limit=limit // MICROSECOND), events_df.schema
    )
    # Serialize details as JSON to preserve nulls and 64-bit IDs through pandas and the state store.
    updates_df = (
        with_watermark(sessions_df, F.col("snapshot_ts"), disorder)
        .withColumn("details", F.to_json("details"))
        .groupBy("plate")
        .applyInPandasWithState(
            partial(
                _update_silence_state,
                limit=limit // MICROSECOND,
                disorder=disorder // MICROSECOND,
            ),
            "plate string, last_seen long, details string, resumed long",
            "runs string",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    details = F.from_json("details", events_df.schema["details"].dataType)
    last_seen_ts, resumed_ts = (
        (timestamp_ntz_literal(UNIX_EPOCH) + F.col(name) * MICROSECOND).alias(
            f"{name}_ts"
        )
        for name in ("last_seen", "resumed")
    )
    return updates_df.withColumn("details", details).select(
        "plate", last_seen_ts, "details.*", resumed_ts
    )


def _runs(batches: Iterable[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    """Sessionize rows by plate, keeping each session's last row with its start time as ``since``.

    This pre-aggregates before the shuffle, so a hot plate sends only a few rows to its task.
    """
    for batch in filter(len, batches):
        batch = batch.sort_by(
            [(name, "ascending") for name in ("plate", "time", *RECORD_KEY)]
        )
        plate_codes = batch["plate"].dictionary_encode("encode").indices
        times = batch["time"]
        end_indices = np.flatnonzero(
            (np.diff(plate_codes) != 0) | (np.diff(times) > limit)
        )
        start_times = times.take(np.append(0, end_indices + 1))
        sessions = batch.take(np.append(end_indices, len(batch) - 1))
        yield sessions.set_column(
            sessions.schema.get_field_index("since"), "since", start_times
        )


def _update_silence_state(
    key: tuple[str],
    frames: Iterable[pd.DataFrame],
    state: GroupState,
    limit: int,
    disorder: int,
) -> Iterator[pd.DataFrame]:
    """Update a bus's state on new sessions or a timeout, and emit alerts for confirmed gaps."""
    margin_us = WATERMARK_MARGIN // MICROSECOND
    # No more rows are expected before this event time.
    cutoff_us = (state.getCurrentWatermarkMs() + 1) * margin_us
    sessions = (
        [_ActivitySession(*fields) for fields in json.loads(*state.get)]
        if state.exists
        else []
    )
    for pdf in () if state.hasTimedOut else frames:
        new_sessions = map(
            _ActivitySession, *(pdf[name].tolist() for name in _ActivitySession._fields)
        )
        sessions = _merge_sessions(
            [
                *sessions,
                *(session for session in new_sessions if session.time >= cutoff_us),
            ],
            limit,
        )
    cutoff_us = max([cutoff_us, *(session.time - disorder for session in sessions)])

    alerts, pending = [], []
    for session, next_session in pairwise([*sessions, None]):
        is_closed = session.time + limit < cutoff_us
        resumed_us = next_session and next_session.since
        if is_closed and session.in_service:
            alerts.append((*key, session.time, session.details, resumed_us))
        if not is_closed or (
            session.in_service and (resumed_us is None or resumed_us > cutoff_us)
        ):
            pending.append(session)
    if pending:
        state.update((json.dumps(pending),))
    elif state.exists:
        state.remove()
    if deadlines := [
        session.time + limit for session in pending if session.time + limit >= cutoff_us
    ]:
        state.setTimeoutTimestamp(deadlines[0] // margin_us - 1)
    if alerts:
        columns = ["plate", "last_seen", "details", "resumed"]
        yield pd.DataFrame(alerts, columns=columns, dtype=object)


def _merge_sessions(
    sessions: list[_ActivitySession], limit: int
) -> list[_ActivitySession]:
    """Sort sessions by start time and merge those that overlap or are at most ``limit`` apart."""
    merged = []
    for session in sorted(sessions, key=lambda session: session.since):
        if merged and session.since <= merged[-1].time + limit:
            merged[-1] = max(merged[-1], session)._replace(since=merged[-1].since)
        else:
            merged.append(session)
    return merged
