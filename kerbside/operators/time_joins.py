"""As-of and interval joins, which Spark lacks, implemented as equi-joins on time buckets."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import (
    DAY,
    HOUR,
    UNIX_EPOCH,
    time_bucket_index,
    timestamp_ntz_literal,
)
from kerbside.operators.skew import Lookup
from kerbside.scratch import staged

# The names of an interval's start and end columns. Both bounds are inclusive.
Bounds = tuple[str, str]

# A forward search is implemented as a backward search on negated times.
_TIME_SIGNS = {"backward": [1], "forward": [-1], "nearest": [1, -1]}

# The buckets of each level are 2 ** _LEVEL_BITS times as long as those of the level below.
_LEVEL_BITS = 5


def as_of_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    time_col: str,
    lookup_time_col: str,
    bucket: timedelta = DAY,
    direction: str = "backward",
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Left-join each row to the ``lookup_df`` row with the same ``key`` that is closest in time.

    ``direction`` is ``backward`` (at or before the row), ``forward`` (at or after it) or
    ``nearest`` (either, preferring the earlier on a tie). ``tolerance`` is the maximum time
    difference, unlimited by default. The lookup columns are null for rows with no match or with a
    null key or time. If lookup rows share a key and time, the one with the greatest values is used.

    Only the distinct keys and times of ``rows`` are matched, and the result is joined back. They
    are merged with the lookup rows per time ``bucket``, each seeded with the match carried forward
    from preceding buckets. Even for a skewed key, no task sorts more than one bucket of its
    timestamps, or one row for each of its buckets.
    """
    if direction not in _TIME_SIGNS:
        raise ValueError(
            f"direction must be one of {list(_TIME_SIGNS)}, not {direction!r}"
        )
    _require_disjoint_columns(rows, lookup_df, key)
    key_aliases = [f"key_{i}" for i in range(len(key))]
    values = F.struct(lookup_time_col, *lookup_df.drop(*key, lookup_time_col).columns)
    probes = staged(
        rows.select(*key, time_col).toDF(*key_aliases, "time").dropna().distinct()
    )
    candidates = lookup_df.select(*key, lookup_time_col, values).toDF(
        *key_aliases, "time", "values"
    )
    candidates = candidates.dropna(subset=[*key_aliases, "time"])
    match_dfs = [
        _find_last_match(probes, candidates, key_aliases, bucket, sign)
        for sign in _TIME_SIGNS[direction]
    ]
    matches = reduce(DataFrame.union, match_dfs)
    if tolerance is not None:
        matches = matches.filter(F.col("distance") <= tolerance)
    if len(match_dfs) > 1:
        nearest_values = F.min(F.struct("distance", "values"))["values"]
        matches = matches.groupBy(*key_aliases, "time").agg(
            nearest_values.alias("values")
        )
    join_cols = (
        F.col(alias).alias(name)
        for alias, name in zip([*key_aliases, "time"], [*key, time_col])
    )
    joined = Lookup(matches.select(*join_cols, "values.*"), [*key, time_col]).join(
        rows, "left"
    )
    return joined.select(*rows.columns, *lookup_df.drop(*key).columns)


def _find_last_match(
    probes: DataFrame,
    candidates: DataFrame,
    key: Sequence[str],
    bucket: timedelta,
    sign: int,
) -> DataFrame:
    """Return the last ``values`` at or before each probe ``time``, and their ``distance``.

    A ``sign`` of -1 reverses the time order.
    """
    time_exprs = {
        "moment": (F.col("time") - timestamp_ntz_literal(UNIX_EPOCH)) * sign,
        "bucket": time_bucket_index(F.col("time"), bucket) * sign,
    }
    probes = probes.withColumns(time_exprs)
    min_bucket, max_bucket = (
        bound or 0 for bound in probes.agg(F.min("bucket"), F.max("bucket")).first()
    )
    # Clamp all earlier candidates into one bucket, so a long history is reduced before the shuffle.
    clamped_bucket = F.greatest("bucket", F.lit(min_bucket - 1)).alias("bucket")
    candidates = (
        candidates.withColumns(time_exprs)
        .filter(F.col("bucket") <= max_bucket)
        .select(*key, clamped_bucket, F.struct("moment", "values").alias("match"))
    )
    seeded = candidates.filter(F.col("bucket") >= min_bucket).unionByName(
        _carry_forward_matches(probes, candidates, key)
    )
    running_window = Window.partitionBy(*key, "bucket").orderBy(
        F.coalesce("moment", "match.moment")
    )
    return (
        probes.unionByName(seeded, allowMissingColumns=True)
        .withColumn("match", F.max("match").over(running_window))
        .filter(F.isnotnull("time") & F.isnotnull("match"))
        .select(
            *key, "time", F.expr("moment - match.moment AS distance"), "match.values"
        )
    )


def _carry_forward_matches(
    probes: DataFrame, candidates: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the last ``match`` from earlier buckets for each key and bucket in ``probes``."""
    preceding_window = (
        Window.partitionBy(*key)
        .orderBy("bucket")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        candidates.unionByName(probes.select(*key, "bucket"), allowMissingColumns=True)
        .groupBy(*key, "bucket")
        .agg(
            F.max("match").alias("match"),
            F.bool_or(F.isnull("match")).alias("is_asked"),
        )
        .withColumn("match", F.max("match").over(preceding_window))
        .filter("is_asked AND match IS NOT NULL")
        .drop("is_asked")
    )


def interval_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_bounds: Bounds,
    right_bounds: Bounds,
    how: str = "inner",
    bucket: timedelta = HOUR,
) -> DataFrame:
    """Join rows with the same ``key`` and overlapping intervals, returning each pair exactly once.

    With ``how="left"``, unmatched left rows are kept with nulls in the right columns. An interval
    with a null key or bound, or that ends before it starts, never matches. Use ``datetime.max`` as
    the end of an open-ended interval.

    Time is divided into ``bucket``s, with progressively coarser levels above them. An interval is
    assigned to the lowest level on which it spans at most 33 buckets. A pair is matched on the
    higher of its two levels, in the bucket where the overlap starts, so an interval spanning
    centuries costs no more than one spanning a day.

    Set ``bucket`` to roughly the length of a short interval, and put the side with fewer rows per
    key and bucket on the left: it is counted, and broadcast if small. The bounds of ``right`` are
    scanned an extra time to determine its levels, so stage it if it is expensive to compute.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    _require_disjoint_columns(left, right, key)
    left, grid = staged(left), _BucketGrid(bucket)
    left_side = _Intervals(left, left_bounds, grid, 1)
    right_side = _Intervals(right, right_bounds, grid, 0)
    start_cols, end_cols = zip(left_bounds, right_bounds)
    overlap_start = F.greatest(*start_cols)
    overlap_end = F.least(*end_cols)
    matched = (
        Lookup(left_side.listed_for(right_side), [*key, grid.lane, grid.place])
        .join(right_side.listed_for(left_side))
        .filter(
            (overlap_start <= overlap_end)
            & (grid.place_of(overlap_start) == F.col(grid.place))
        )
        .select(*left.columns, *right.drop(*key).columns)
    )
    if how == "inner":
        return matched
    matched = staged(matched)
    interval_key = [*key, *left_bounds]
    unmatched = left.join(matched.select(interval_key).distinct(), interval_key, "anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


class _BucketGrid:
    """Hierarchical time buckets, identified by the ``lane`` and ``place`` columns.

    ``lane`` encodes the level and join side as ``2 * level + side``; ``place`` is the bucket index.
    Separating the sides prevents two short intervals from being joined just because both were
    replicated to a higher level to match long ones.
    """

    def __init__(self, bucket: timedelta):
        self.bucket = bucket
        self.lane, self.place = (f"{name}_{uuid4().hex}" for name in ("lane", "place"))

    def place_of(self, timestamp: Column) -> Column:
        """Return the bucket index of ``timestamp`` at the level encoded in the row's ``lane``."""
        shift_bits = F.shiftright(self.lane, 1) * _LEVEL_BITS
        return F.call_function(
            "shiftright", time_bucket_index(timestamp, self.bucket), shift_bits
        )


class _Intervals:
    """The valid intervals (start <= end) on one ``side`` of a join, 0 or 1."""

    def __init__(self, rows: DataFrame, bounds: Bounds, grid: _BucketGrid, side: int):
        start, end = self._bounds = tuple(map(F.col, bounds))
        self._rows = rows.filter(start <= end)
        self._grid = grid
        span_bits = F.length(
            F.bin(
                time_bucket_index(end, grid.bucket)
                - time_bucket_index(start, grid.bucket)
            )
        )
        self._lane = 2 * ((span_bits - 1) / _LEVEL_BITS).cast("int") + side

    def listed_for(self, other: "_Intervals") -> DataFrame:
        """Explode each row into every bucket where it could match an interval in ``other``."""
        # Safe to collect: there is one lane per order of magnitude of length, a dozen at most.
        other_lanes = [
            lane for [lane] in other._rows.select(other._lane).distinct().collect()
        ]
        lanes = F.array(
            *(F.greatest(self._lane, F.lit(lane)) for lane in other_lanes or [0])
        )
        bucket_indices = F.sequence(*map(self._grid.place_of, self._bounds))
        replicated = self._rows.withColumn(
            self._grid.lane, F.explode(F.array_distinct(lanes))
        )
        return replicated.withColumn(self._grid.place, F.explode(bucket_indices))


def _require_disjoint_columns(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> None:
    left_cols, right_cols = (
        {name.lower() for name in df.drop(*key).columns} for df in (left, right)
    )
    if shared := sorted(left_cols & right_cols):
        raise ValueError(f"both sides have the columns {shared}; rename those of one")
