"""Next-row lookups and run detection for time series with at most one row per key and timestamp.

The base functions sort each key's series in a single task. That suits the position store, whose
retention limits a series to about a thousand polls. The history is retained indefinitely, so it
uses the ``_by_day`` variants, which compare only day-boundary rows across days.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kerbside.functions.barrier import evaluate_once
from kerbside.operators.keyed import top_row_per_key
from kerbside.operators.shares import in_shares
from kerbside.operators.skew import build_hot_key_filter

# Maximum gap between consecutive rows of a run. A longer gap means several polls are missing.
MAX_GAP = timedelta(minutes=30)

# Maps each output column to a re-aggregatable function (min, max or sum) and its input.
Measures = Mapping[str, tuple[Callable[[Column | str], Column], Column]]


def to_time_series(
    rows: DataFrame, key: Sequence[str], by: Sequence[str] = (), row_count: int = 0
) -> DataFrame:
    """Deduplicate on key and ``snapshot_ts``, keeping the row with the highest ``by`` values.

    The result is partitioned by key and sorted, so downstream per-key windows and aggregations
    reuse the deduplication shuffle. A hot key, such as a factory-default plate shared by many
    buses, is first pre-aggregated across all tasks to one row per poll.
    ``row_count`` is an upper estimate used to limit partition size; see ``in_shares``.
    """
    time = F.col("snapshot_ts")
    if (is_hot := build_hot_key_filter(rows, key)) is not None:
        deduplicated_hot_rows = top_row_per_key(
            rows.filter(is_hot), ["snapshot_ts", *key], by
        )
        rows = rows.filter(~is_hot).unionByName(deduplicated_hot_rows)
    window = Window.partitionBy(*key).orderBy(time, *by)
    return (
        in_shares(rows, key, row_count)
        .withColumn("superseded", F.lead(time).over(window).eqNullSafe(time))
        .filter("NOT superseded")
        .drop("superseded")
    )


def with_next(
    rows: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] = (),
    max_gap: timedelta | None = None,
    time: str = "snapshot_ts",
) -> DataFrame:
    """Add a ``next`` struct with the time and ``columns`` of the next row for the same key.

    It is null for the last row, or when the gap to the next row exceeds ``max_gap``.
    """
    window = Window.partitionBy(*key).orderBy(time)
    next_row = F.lead(F.struct(time, *columns)).over(window)
    if max_gap is None:
        return rows.withColumn("next", next_row)
    next_within_gap = F.when(
        F.col("following")[time] <= F.col(time) + max_gap, F.col("following")
    )
    return rows.withColumn("following", next_row).select(
        *rows.columns, evaluate_once(next=next_within_gap)
    )


def with_next_by_day(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Add ``next`` as ``with_next`` does, partitioning by day to support series of any length."""
    day = F.to_date("snapshot_ts")
    day_window = Window.partitionBy(*key, day).orderBy("snapshot_ts")
    paired = rows.withColumns(
        {
            "next_today": F.lead(F.struct("snapshot_ts")).over(day_window),
            "opens_day": F.lag("snapshot_ts").over(day_window).isNull(),
        }
    )
    is_day_boundary = F.col("opens_day") | F.isnull("next_today")
    return (
        with_next(paired.filter(is_day_boundary), key)
        .unionByName(paired.filter(~is_day_boundary), allowMissingColumns=True)
        .withColumn("next", F.coalesce("next_today", "next"))
        .drop("next_today", "opens_day")
    )


def with_run_start(
    rows: DataFrame,
    key: Sequence[str],
    run_columns: Sequence[str] = (),
    max_gap: timedelta | None = MAX_GAP,
) -> DataFrame:
    """Add ``start_ts``, the start time of the run containing each row.

    A run is a maximal sequence of a key's consecutive rows with equal values in ``run_columns``
    and no gap longer than ``max_gap``.
    """
    time = F.col("snapshot_ts")
    window = Window.partitionBy(*key).orderBy(time)
    is_same_run = _continues_run(
        time, F.lag(time).over(window), run_columns, max_gap, window
    )
    return with_start(rows, is_same_run, time, window, "start_ts")


def collapse_runs(
    rows: DataFrame,
    key: Sequence[str],
    run_columns: Sequence[str] = (),
    max_gap: timedelta | None = MAX_GAP,
    measures: Measures | None = None,
) -> DataFrame:
    """Return one row per run, with its ``start_ts``, ``end_ts``, ``snapshots`` and ``measures``."""
    if not measures:
        return _compute_run_bounds(rows, key, run_columns, max_gap)
    return (
        with_run_start(rows, key, run_columns, max_gap)
        .groupBy(*key, *run_columns, "start_ts")
        .agg(
            F.max("snapshot_ts").alias("end_ts"),
            F.count("*").alias("snapshots"),
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in measures.items()
            ),
        )
    )


def collapse_runs_by_day(
    rows: DataFrame, key: Sequence[str], run_columns: Sequence[str], measures: Measures
) -> DataFrame:
    """Apply ``collapse_runs`` per day, then merge across midnight, for series of any length."""
    day, start = F.col("day"), F.col("start_ts")
    dated_rows = rows.withColumn("day", F.to_date("snapshot_ts"))
    daily_runs = collapse_runs(
        dated_rows, [*key, "day"], run_columns, measures=measures
    )
    # A run far from midnight needs no merging, so it gets its own window partition.
    is_complete = (F.to_date(start - MAX_GAP) == day) & (
        F.to_date(F.col("end_ts") + MAX_GAP) == day
    )
    window = Window.partitionBy(*key, "alone").orderBy(start)
    is_same_run = (F.lag(day).over(window) < day) & _continues_run(
        start, F.lag("end_ts").over(window), run_columns, MAX_GAP, window
    )
    return (
        daily_runs.withColumn("alone", F.when(is_complete, start))
        .transform(with_start, is_same_run, start, window, "run")
        .groupBy(*key, "alone", *run_columns, F.col("run").alias("start_ts"))
        .agg(
            F.max("end_ts").alias("end_ts"),
            F.sum("snapshots").alias("snapshots"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in measures.items()),
        )
        .drop("alone")
    )


def with_start(
    rows: DataFrame, goes_on: Column, time: Column, in_order: WindowSpec, name: str
) -> DataFrame:
    """Add column ``name``, forward-filling ``time`` from rows where ``goes_on`` is false or null."""
    cumulative_window = in_order.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    marked = rows.withColumn(name, F.when(goes_on, None).otherwise(time))
    return marked.withColumn(name, F.max(name).over(cumulative_window))


def _compute_run_bounds(
    rows: DataFrame,
    key: Sequence[str],
    run_columns: Sequence[str],
    max_gap: timedelta | None,
) -> DataFrame:
    """Collapse runs without measures, avoiding an aggregation that holds all runs in memory.

    A run ends at the row before the next run starts, or at the last row of the series.
    """
    time = F.col("snapshot_ts")
    rows_left = F.col("rows_left")
    window = Window.partitionBy(*key).orderBy(time)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    annotated = rows.withColumns(
        {
            "rows_left": F.count("*").over(full_window)
            - F.row_number().over(window)
            + 1,
            "previous_ts": F.lag(time).over(window),
            "final_ts": F.max(time).over(full_window),
        }
    )
    run_starts = with_run_start(annotated, key, run_columns, max_gap).filter(
        F.col("start_ts").eqNullSafe(time)
    )
    rows_after = F.lead(rows_left, default=0).over(window)
    end = F.when(rows_after > 0, F.lead("previous_ts").over(window)).otherwise(
        F.col("final_ts")
    )
    return run_starts.select(
        *key,
        *run_columns,
        "start_ts",
        end.alias("end_ts"),
        (rows_left - rows_after).alias("snapshots"),
    )


def _continues_run(
    time: Column,
    prev_time: Column,
    run_columns: Sequence[str],
    max_gap: timedelta | None,
    in_order: WindowSpec,
) -> Column:
    is_same_run = (
        prev_time.isNotNull() if max_gap is None else time <= prev_time + max_gap
    )
    for column in run_columns:
        is_same_run &= F.lag(column).over(in_order).eqNullSafe(F.col(column))
    return is_same_run
