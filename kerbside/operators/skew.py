"""Data skew handling: spread a hot key, which may hold a third of all rows, across tasks."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.scratch import checkpoint_dataframe

# A key with more rows than this would cause a straggler task.
HOT_KEY_ROWS = 50_000

# Broadcast threshold for a narrow table of keys and numbers, equivalent to tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# Broadcast threshold for a stored table, based on its file size.
MAX_BROADCAST_BYTES = 8 << 20

# Bytes of string, binary or array data that count as one extra row toward the broadcast threshold.
_ROW_BYTES = 128

_PROBE_FRACTION = 0.001
_MAX_HOT_KEYS = 1000


def build_hot_key_filter(rows: DataFrame, key: Sequence[str]) -> Column | None:
    """Return a predicate matching the most frequent hot keys, or ``None`` if there are none.

    Hot keys are estimated from a sample of the key columns. The predicate only routes rows between
    two exact plans, so a missed key affects performance but not correctness.
    """
    key_hash = F.xxhash64(*key)
    hot_keys = (
        rows.select(*key)
        .sample(_PROBE_FRACTION, seed=0)
        .groupBy(key_hash.alias("digest"))
        .count()
        .filter(F.col("count") > HOT_KEY_ROWS * _PROBE_FRACTION)
        .orderBy(F.desc("count"))
        .take(_MAX_HOT_KEYS)
    )
    return key_hash.isin([row.digest for row in hot_keys]) if hot_keys else None


def skew_join(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    how: str = "inner",
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join two large inputs, where ``rows`` may be skewed and ``table`` has fewer rows per key.

    The ``table`` rows matching hot keys are broadcast if small enough, which avoids shuffling the
    skewed rows. Otherwise hot keys use a salted join, replicating those ``table`` rows for each
    salt value. The remaining keys use a regular sort-merge join. If ``rows`` is expensive to
    compute, pass a ``probe`` with the same keys to sample instead.
    """
    if (is_hot := build_hot_key_filter(rows if probe is None else probe, key)) is None:
        return rows.join(table.hint("merge"), key, how)
    hot_table = checkpoint_dataframe(table.filter(is_hot))
    if (
        hot_table.agg(F.sum(_relative_row_size(hot_table))).first()[0] or 0
    ) <= MAX_BROADCAST_ROWS:
        hot_joined = rows.filter(is_hot).join(F.broadcast(hot_table), key, how)
    else:
        hot_joined = _salted_join(rows.filter(is_hot), hot_table, key, how)
    return (
        rows.filter(~is_hot).join(table.hint("merge"), key, how).unionByName(hot_joined)
    )


def join_with_size_stats(
    rows: DataFrame, table: DataFrame, key: list[str], how: str
) -> DataFrame:
    """Join a ``table`` whose size is known from plan statistics, broadcasting it only if small."""
    if (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= MAX_BROADCAST_BYTES
    ):
        return rows.join(F.broadcast(table), key, how)
    return Lookup(table, key).join(rows, how)


def _relative_row_size(table: DataFrame) -> Column:
    """Estimate each row's size as a multiple of a narrow row of keys and numbers."""
    sizes = [
        F.octet_length(name)
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    sizes += [
        8 * F.array_size(name)
        for name, dtype in table.dtypes
        if dtype.startswith("array")
    ]
    return sum((F.floor(F.zeroifnull(size) / _ROW_BYTES) for size in sizes), F.lit(1))


def _salted_join(
    rows: DataFrame, table: DataFrame, key: list[str], how: str
) -> DataFrame:
    num_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = f"salt_{uuid4().hex}"
    # Salt by row ID so that identical rows spread out too. Checkpoint to keep it stable on retries.
    salted = checkpoint_dataframe(
        rows.withColumn(salt, F.monotonically_increasing_id() % num_salts)
    )
    replicated = table.withColumn(
        salt, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_salts - 1)))
    )
    return salted.join(replicated.hint("merge"), [*key, salt], how).drop(salt)


class Lookup:
    """A checkpointed lookup table with a few rows per ``key``, for joining to large inputs.

    Spark cannot estimate a derived table's size in advance, so it would shuffle the large side even
    for a handful of rows. Nor can it split a hot key in a join fed directly by an aggregation.
    This class counts the table first and broadcasts it in full only if it is small. For rows
    containing arrays, ``entries`` gives the element count to use as each row's size.
    """

    def __init__(
        self, table: DataFrame, key: Sequence[str], entries: Column | None = None
    ):
        self._table = checkpoint_dataframe(table)
        self._key = list(key)
        size = F.count("*") if entries is None else F.sum(entries)
        self.is_small = (self._table.agg(size).first()[0] or 0) <= MAX_BROADCAST_ROWS

    def join(self, rows: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to the table using an ``inner``, ``left``, ``semi`` or ``anti`` join."""
        if self.is_small:
            return rows.join(F.broadcast(self._table), self._key, how)
        return skew_join(rows, self._table, self._key, how)


def with_group_totals(
    rows: DataFrame, key: Sequence[str], *totals: Column
) -> DataFrame:
    """Add aggregates per non-null ``key`` with a join, avoiding a window's single task per key."""
    return Lookup(rows.groupBy(*key).agg(*totals), key).join(rows)
