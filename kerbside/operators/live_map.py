"""Select and sample the positions shown on the live map."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.clock import timestamp_ntz_literal
from kerbside.operators.naming import label_operators
from kerbside.schemas import AT_STOP, MOVING, RECORD_KEY, STOPPED

# Lookback window, maximum number of points on the map, and point colour by state.
LIVE_MINUTES = 15
MAP_POINTS = 1000
STATE_COLORS = {MOVING: "#2ecc71", AT_STOP: "#f39c12", STOPPED: "#e74c3c"}


def live_positions(
    positions: DataFrame,
    names: DataFrame,
    as_of: datetime,
    minutes: float = LIVE_MINUTES,
) -> DataFrame:
    """Return positions at or after ``as_of`` minus ``minutes``, with operator name and colour."""
    recent = positions.filter(
        F.col("snapshot_ts")
        >= timestamp_ntz_literal(as_of - timedelta(minutes=minutes))
    )
    color_map = F.map_from_arrays(
        F.lit(list(STATE_COLORS)), F.lit(list(STATE_COLORS.values()))
    )
    return label_operators(recent, names, style="long").select(
        *RECORD_KEY,
        "snapshot_ts",
        "plate",
        "service_id",
        "operator_name",
        "lat",
        "lon",
        "speed_now",
        "state",
        F.try_element_at(color_map, "state").alias("color"),
    )


def sample_positions(
    positions: DataFrame, count: int = MAP_POINTS, seed: int = 0
) -> DataFrame:
    """Sample exactly ``count`` rows uniformly without replacement, or all rows if there are fewer.

    Each row gets an exponentially distributed arrival time, and the earliest rows are selected.
    The times are hash-based, so the sample does not depend on row order or task retries.
    Duplicates of a record hash to the same value but must be sampled independently, so they are
    counted and their order statistics are generated directly: the gap before the j-th of n
    arrivals is exponential with rate n - j + 1 (Renyi representation).

    Sampling runs on the record keys only. The selected keys, at most ``count``, are then joined
    back to the full rows.
    """
    copy_index = F.col("copy")
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *RECORD_KEY, copy_index), 12) + 0.5
    ) / 2**52
    arrival_gap = -F.log(uniform) / (F.col("count") - copy_index + 1)
    # Prune early: a record's later duplicates can only be sampled if its first one is.
    candidate_keys = (
        positions.groupBy(*RECORD_KEY)
        .count()
        .withColumn("copy", F.lit(1).cast("long"))
        .orderBy(arrival_gap, *RECORD_KEY)
        .limit(count)
    )
    sampled_keys = (
        candidate_keys.withColumn(
            "copy", F.explode(F.sequence(copy_index, F.least("count", F.lit(count))))
        )
        .withColumn(
            "drawn_at",
            F.sum(arrival_gap).over(
                Window.partitionBy(*RECORD_KEY).orderBy(copy_index)
            ),
        )
        .orderBy("drawn_at", *RECORD_KEY)
        .limit(count)
        .groupBy(*RECORD_KEY)
        .agg(F.count("*").cast("int").alias("wins"))
    )
    sampled_rows = positions.join(F.broadcast(sampled_keys), RECORD_KEY).dropDuplicates(
        RECORD_KEY
    )
    return sampled_rows.select(
        F.inline(F.array_repeat(F.struct(*positions.columns), "wins"))
    )
