"""Time ranges and helpers for partitioning stored rows by day or hour."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import timestamp_ntz_literal

# Pass as ``hourly_until`` to partition all rows by hour.
ALWAYS_HOURLY = datetime.max


class Span(NamedTuple):
    """A time range with inclusive bounds."""

    first: datetime
    last: datetime

    def overlaps(self, other: "Span") -> bool:
        """Return whether the two spans overlap, including at an endpoint."""
        return self.first <= other.last and other.first <= self.last

    def widened(self, margin: timedelta) -> "Span":
        """Return the span extended by ``margin`` at each end, clamped to the ``datetime`` range."""
        return Span(
            max(self.first, datetime.min + margin) - margin,
            min(self.last, datetime.max - margin) + margin,
        )

    def trailing(self, hours: float) -> "Span":
        """Return the trailing window of ``hours`` that ends at this span's end."""
        return (
            Span(self.last, self.last)
            .widened(timedelta(hours=hours))
            ._replace(last=self.last)
        )


def period_column(time_column: str, hourly_until: datetime | None = None) -> Column:
    """Return each row's partition value.

    Rows up to and including ``hourly_until`` use the hour (``2026-06-16T09``); all others use the
    day (``2026-06-16``).
    """
    day = F.to_date(time_column).cast("string")
    if hourly_until is None:
        return day
    hour = F.concat(day, F.lit("T"), F.lpad(F.hour(time_column).cast("string"), 2, "0"))
    return F.when(
        F.col(time_column) <= timestamp_ntz_literal(hourly_until), hour
    ).otherwise(day)


def rebalance_by_period(
    df: DataFrame,
    hourly_until: datetime | None = None,
    time_column: str = "snapshot_ts",
) -> DataFrame:
    """Rebalance rows by period to avoid small files when a write spans many periods.

    Each task writes one file per period it holds. Rebalancing splits large periods across tasks.
    """
    with_period_df = df.withColumn("period", period_column(time_column, hourly_until))
    return with_period_df.hint("rebalance", "period").drop("period")


def span_aggregates(time_column: str) -> tuple[Column, Column]:
    """Return the min and max aggregate expressions that define a ``Span``."""
    return F.min(time_column), F.max(time_column)


def collect_time_spans(df: DataFrame, time_column: str) -> list[Span]:
    """Collect the time ranges covered by ``df``, as one span per day."""
    daily_bounds_df = df.groupBy(F.to_date(time_column)).agg(
        *span_aggregates(time_column)
    )
    return sorted(Span(first, last) for _, first, last in daily_bounds_df.collect())


def within_spans(spans: Sequence[Span], time_column: str) -> Column:
    """Build a predicate for timestamps in any of ``spans`` that can be pushed down to Parquet."""
    predicates = (
        f"{time_column} BETWEEN TIMESTAMP_NTZ '{first}' AND TIMESTAMP_NTZ '{last}'"
        for first, last in spans
    )
    return F.expr(" OR ".join(predicates))
