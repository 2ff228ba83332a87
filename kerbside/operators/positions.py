"""Predicates on stored positions, and deduplication of retried writes and superseded captures."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.skew import Lookup
from kerbside.schemas import MOVING, RECORD_KEY
from kerbside.scratch import checkpoint_dataframe

# Maximum plausible bus speed; a higher reported or implied speed is a data error.
TOP_SPEED_KMH = 120

# Maximum number of capture ids to broadcast (about 32 MB).
MAX_BROADCAST_CAPTURES = 2_000_000


def is_moving() -> Column:
    """Return whether a position is in the moving state. Slow movement at a stop does not count."""
    return F.col("state") == MOVING


def is_in_service() -> Column:
    """Return whether a bus reports both a route and a direction."""
    return (F.col("service_id") != "") & (F.col("direction") != "")


def is_plausible_speed(column: str) -> Column:
    """Return whether a speed is in the valid range, which excludes the error codes -1 and 255."""
    return F.col(column).between(0, TOP_SPEED_KMH)


def deduplicate_records(positions: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the record key and ``columns``, dropping duplicates left by retried writes.

    Duplicates are rare, so the affected captures are identified first: they have a block of 64
    record positions whose row count exceeds the bits set in its bitmask. If the list is small
    enough to broadcast, only those captures are shuffled. Otherwise all rows are.
    """
    df = positions.select(*RECORD_KEY, *columns)
    record_bit = F.expr("shiftleft(1L, record_pos & 63)")
    affected_captures = checkpoint_dataframe(
        df.groupBy("capture_id", F.shiftright("record_pos", 6))
        .agg((F.count("*") > F.bit_count(F.bit_or(record_bit))).alias("has_copies"))
        .filter("has_copies")
        .select("capture_id")
    )
    if affected_captures.count() > MAX_BROADCAST_CAPTURES:
        return df.dropDuplicates(RECORD_KEY)
    clean_rows, affected_rows = (
        df.join(F.broadcast(affected_captures), "capture_id", how)
        for how in ("anti", "semi")
    )
    return clean_rows.unionByName(affected_rows.dropDuplicates(RECORD_KEY))


def find_superseded_captures(positions: DataFrame) -> Lookup:
    """Return a lookup of captures superseded by a later one for the same snapshot and operator."""
    snapshot_key = ["snapshot_ts", "operator_id"]
    captures = positions.select("capture_id", *snapshot_key).distinct()
    recaptured = (
        captures.groupBy(*snapshot_key)
        .agg(F.max("capture_id").alias("last"), F.count("*").alias("captures"))
        .filter(F.col("captures") > 1)
    )
    superseded = captures.join(recaptured, snapshot_key).filter(
        F.col("capture_id") < F.col("last")
    )
    return Lookup(superseded.select(*captures.columns), captures.columns)


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Drop superseded captures and duplicate records."""
    current = find_superseded_captures(positions).join(positions, "anti")
    return deduplicate_records(current, *positions.drop(*RECORD_KEY).columns)


def plate_conflicts(positions: DataFrame) -> DataFrame:
    """Return plates that appear more than once in a snapshot, with the operators reporting them."""
    plate_key = ["snapshot_ts", "plate"]
    with_plate = positions.filter(F.col("plate") != "").select(
        *plate_key, *RECORD_KEY, "operator_id"
    )
    # A cheap count filters out nearly all rows before the more expensive steps.
    duplicate_keys = Lookup(
        with_plate.groupBy(*plate_key).count().filter(F.col("count") > 1), plate_key
    )
    return (
        find_superseded_captures(positions)
        .join(duplicate_keys.join(with_plate, "semi"), "anti")
        .distinct()
        .groupBy(*plate_key)
        .agg(
            F.count("*").alias("records"),
            F.sort_array(F.collect_set("operator_id")).alias("operator_ids"),
        )
        .filter(F.col("records") > 1)
    )
