"""Key-based deduplication, upserts and anti joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_row_per_key(df: DataFrame, key: Sequence[str], by: Sequence[str]) -> DataFrame:
    """Return the row with the highest ``by`` values for each ``key``. Nulls sort lowest.

    Partial aggregation means each task shuffles only one candidate per key, so hot keys do not
    cause skew.
    """
    other_cols = [column for column in df.columns if column not in (*key, *by)]
    top_rows = df.groupBy(*key).agg(F.max(F.struct(*by, *other_cols)).alias("best"))
    return top_rows.select(*key, "best.*").select(*df.columns)


def append_rows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Union both DataFrames by column name, keeping duplicates."""
    return existing.unionByName(incoming)


def upsert(
    existing: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    updates: DataFrame | None = None,
) -> DataFrame:
    """Upsert ``incoming`` into ``existing``, replacing rows with a matching ``key``.

    If the incoming rows that replace existing ones are given as ``updates``, only those are joined.
    """
    replacements = incoming if updates is None else updates
    return append_rows(anti_join_null_safe(existing, replacements, key), incoming)


def anti_join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the ``left`` rows with no matching key in ``right``, using null-safe equality."""
    right_keys = right.select(*(F.col(name).alias(f"other_{name}") for name in key))
    join_condition = [F.col(name).eqNullSafe(F.col(f"other_{name}")) for name in key]
    return left.join(right_keys, join_condition, "anti")
