"""Scheduled update of the metrics history, with a plain Parquet copy for external readers."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame

from kerbside import schemas
from kerbside.operators.decode import decode_positions
from kerbside.operators.metrics import fleet_metrics
from kerbside.sources.plain import PlainCopy, update_plain_copy
from kerbside.sources.stores import open_history_store, upsert_metrics
from kerbside.sources.table import Table

log = logging.getLogger(__name__)


class HistoryRunResult(NamedTuple):
    """The ``folder`` containing the full history as plain Parquet, and the run's row counts.

    ``written_rows`` counts the rows in the files written to the store, plus those copied to
    ``folder``.
    """

    folder: str
    added_rows: int
    changed_rows: int
    written_rows: int


def update_history(captures: DataFrame, history_path: str) -> HistoryRunResult:
    """Upsert the metrics from ``captures`` into the history.

    Pass either all landed captures or only those since the last run. A run writes the new rows and
    any segments containing updated rows, once to the store and once to the plain Parquet copy.
    Captures that only duplicate stored data cause no writes.
    """
    history = open_history_store(captures.sparkSession, history_path)
    changes = upsert_metrics(
        fleet_metrics(decode_positions(captures)), history, in_order=True
    )
    folder, copied_rows = publish_history(history)
    result = HistoryRunResult(
        folder, changes.added, changes.changed, changes.written + copied_rows
    )
    log.info("%s", result)
    return result


def publish_history(history: Table) -> PlainCopy:
    """Update the plain Parquet copy stored alongside the history's own files."""
    if not history.segments:
        history.rewrite([], None)
    return update_plain_copy(history, f"{history.path}/plain", schemas.METRICS.names)
