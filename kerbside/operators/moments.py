"""Counts, means and variances that can be merged without rescanning the source rows.

The moments of a group are its count ``n``, its ``mean``, and ``m2``, the sum of squared deviations
from that mean. Merging adds only non-negative terms (Chan, Golub and LeVeque, 1979), so unlike a
naive sum of squares it stays numerically stable when the mean is much larger than the spread.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def compute_moments(
    df: DataFrame, key: Sequence[str | Column], value_col: str
) -> DataFrame:
    """Compute the moments of ``value_col`` per ``key``, ignoring nulls."""
    n = F.count(value_col)
    m2 = F.var_pop(value_col) * n
    return df.groupBy(*key).agg(
        n.alias("n"), F.avg(value_col).alias("mean"), m2.alias("m2")
    )


def pooled_mean(window: WindowSpec) -> Column:
    """Return the count-weighted mean of the group means over ``window``."""
    return F.try_divide(
        F.sum(F.col("n") * F.col("mean")).over(window), F.sum("n").over(window)
    )


def merge_moments(moments: DataFrame, key: Sequence[str]) -> DataFrame:
    """Roll up moments to a coarser ``key``. Assumes a moderate number of input rows per key."""
    m2 = F.sum(F.col("m2") + F.col("n") * (F.col("mean") - F.col("pooled")) ** 2)
    return (
        moments.withColumn("pooled", pooled_mean(Window.partitionBy(*key)))
        .groupBy(*key)
        .agg(F.sum("n").alias("n"), F.max("pooled").alias("mean"), m2.alias("m2"))
    )


def with_running_moments(
    moments: DataFrame, in_order: WindowSpec, name: str
) -> DataFrame:
    """Add a struct column ``name`` with cumulative moments up to and including the current row."""
    preceding, cumulative = (
        in_order.rowsBetween(Window.unboundedPreceding, end) for end in (-1, 0)
    )
    weight = F.try_divide(
        F.col("n") * F.sum("n").over(preceding), F.sum("n").over(cumulative)
    )
    m2_increment = F.col("m2") + F.zeroifnull(
        weight * (F.col("mean") - pooled_mean(preceding)) ** 2
    )
    running_moments = F.struct(
        F.sum("n").over(cumulative).alias("n"),
        pooled_mean(cumulative).alias("mean"),
        F.sum(name).over(cumulative).alias("m2"),
    )
    return moments.withColumn(name, m2_increment).withColumn(name, running_moments)
