"""Ranking and median operators that avoid shuffling a large group into a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.operators.skew import build_hot_key_filter, with_group_totals
from kerbside.scratch import checkpoint_dataframe

# monotonically_increasing_id() stores the partition id above this many bits of row number.
_ROW_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a global 1-based row number, ordered by ``order_by``, as the column ``name``.

    ``row_number`` would sort all rows in one task. This uses a range-partitioned sort and offsets
    each partition by the row count of those before it. The checkpoint fixes the range bounds,
    which are sampled and might otherwise differ between the count and the numbering.
    """
    sorted_df = checkpoint_dataframe(
        df.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    counts = (
        partition_sizes.get(index, 0)
        for index in range(max(partition_sizes, default=0))
    )
    offsets = F.lit(list(accumulate(counts, initial=1)))
    return sorted_df.withColumn(
        name, F.get(offsets, partition_id) + F.col(name) % 2**_ROW_BITS
    )


def number_rows_within(
    df: DataFrame, group: Sequence[str], order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Number rows from 1 within each non-null ``group`` and add its size as ``group_rows``.

    Hot keys use the range-partitioned sort in ``number_rows``. All other groups use a window.
    """
    group_window = Window.partitionBy(*group)
    window_columns = {
        name: F.row_number().over(group_window.orderBy(*order_by)).cast("long"),
        "group_rows": F.count("*").over(group_window),
    }
    if (is_hot := build_hot_key_filter(df, group)) is None:
        return df.withColumns(window_columns)
    numbered = number_rows(df.filter(is_hot), [*group, *order_by], name)
    aggregates = F.min(name).alias("group_start"), F.count("*").alias("group_rows")
    hot_rows = (
        with_group_totals(numbered, group, *aggregates)
        .withColumn(name, F.col(name) - F.col("group_start") + 1)
        .drop("group_start")
    )
    return df.filter(~is_hot).withColumns(window_columns).unionByName(hot_rows)


def top_rows(
    df: DataFrame, order_by: Sequence[str | Column], count: int, per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``count`` rows by ``order_by``, overall or ``per`` group, with ``rank_no``.

    Each task emits only its local top ``count`` per group, so the window never sorts a full group.
    """
    candidates = df if per else df.orderBy(*order_by).limit(count)
    rank = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return candidates.withColumn("rank_no", rank).filter(F.col("rank_no") <= count)


def with_median(
    histogram: DataFrame, group: Sequence[str], value: Column, name: str
) -> DataFrame:
    """Add the exact median of ``value`` in each group, given each value's ``count``.

    With an even number of values it is the mean of the middle two. A task sorts a group's distinct
    values rather than its rows and, unlike ``median``, can spill to disk.
    """
    group_window = Window.partitionBy(*group)
    count = F.col("count")
    cumulative = F.col("count_through")
    total = F.col("count_total")
    # Select the value spanning the group's midpoint, or both values if it falls between two.
    middle_value = F.when(
        (2 * (cumulative - count) <= total) & (total <= 2 * cumulative),
        value.cast("double"),
    )
    running_window = group_window.orderBy(value).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        histogram.withColumns(
            {
                "count_through": F.sum(count).over(running_window),
                "count_total": F.sum(count).over(group_window),
            }
        )
        .withColumn(name, F.avg(middle_value).over(group_window))
        .drop("count_through", "count_total")
    )
