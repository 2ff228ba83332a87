"""Decode raw feed records into typed bus positions.

A record holds up to four transmissions of twelve ``;``-delimited fields, newest first. The position
comes from the newest transmission; all four speeds determine whether the bus is moving.
"""

from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside import schemas
from kerbside.functions.barrier import evaluate_once
from kerbside.functions.clock import whole_seconds_between
from kerbside.functions.parsing import (
    parse_gps_time,
    parse_id,
    parse_number,
    parse_snapshot_time,
)
from kerbside.functions.rounding import round_to_tenth

TRANSMISSIONS = 4
TRANSMISSION_FIELDS = 12

# The maximum age of an accepted GPS fix, and the speed above which a bus is moving.
MAX_AGE_MIN = 10
MOVING_KMH = 5

# Captures with more records than this are repartitioned in slices to avoid straggler tasks.
LARGE_CAPTURE_THRESHOLD = 8192
_RECORDS_PER_SLICE = 512


class TransmissionField(IntEnum):
    """Field offsets within a transmission. The other fields are not used."""

    GPS_TIME = 0
    PLATE = 1
    LAT = 2
    LON = 3
    SPEED = 4
    OPERATOR = 6
    SERVICE = 7
    DIRECTION = 8


def decode_positions(
    captures: DataFrame,
    max_age_min: float = MAX_AGE_MIN,
    moving_kmh: float = MOVING_KMH,
) -> DataFrame:
    """Decode each well-formed, non-stale record into a position. Duplicates are preserved."""
    return (
        parse_records(captures)
        .transform(drop_malformed)
        .transform(drop_stale, max_age_min)
        .transform(speed_stats)
        .transform(classify_motion, moving_kmh)
        .select(*schemas.POSITIONS.names)
    )


def decode_records(
    captures: DataFrame,
    max_age_min: float = MAX_AGE_MIN,
    moving_kmh: float = MOVING_KMH,
) -> DataFrame:
    """Decode like ``decode_positions``, but keep rejected records with a non-null ``reason``."""
    return (
        parse_records(captures)
        .transform(speed_stats)
        .transform(classify_motion, moving_kmh)
        .select(*schemas.POSITIONS.names, rejection_reason(max_age_min).alias("reason"))
    )


def parse_records(captures: DataFrame) -> DataFrame:
    """Parse captures into one row per record. Missing or unparseable fields are null."""
    parsed = (
        captures.transform(explode_records)
        .transform(extract_speeds)
        .transform(type_fields)
    )
    age_min = whole_seconds_between(F.col("gps_ts"), F.col("snapshot_ts")) / 60
    return parsed.withColumn("age_min", age_min)


def explode_records(captures: DataFrame, *columns: str) -> DataFrame:
    """Explode captures into records with their index, raw text, ``fields`` and ``columns``.

    Regular captures stay in the task that read them, in both batch and streaming. Only records of
    large captures are shuffled. Finding those takes a second scan, which decodes nothing else.
    """
    timestamped = captures.withColumn(
        "snapshot_ts", parse_snapshot_time(F.col("fecha_consulta"))
    )
    record_cols = F.posexplode("posiciones").alias("record_pos", "record")
    is_large = F.array_size("posiciones") > LARGE_CAPTURE_THRESHOLD
    regular_df, large_df = (
        timestamped.filter(condition).select(
            "capture_id", *columns, "snapshot_ts", record_cols
        )
        for condition in (~is_large, is_large)
    )
    num_partitions = captures.sparkSession.sparkContext.defaultParallelism
    slice_id = F.floor(F.col("record_pos") / _RECORDS_PER_SLICE)
    records = regular_df.union(
        large_df.repartition(num_partitions, "capture_id", slice_id)
    )
    # A plain projection would be pushed below the union, which copies every field of every record.
    return records.select("*", evaluate_once(fields=F.split("record", ";")))


def extract_speeds(records: DataFrame) -> DataFrame:
    """Add ``speeds``: one per transmission, newest first, null where missing or unparseable."""
    speeds = [
        parse_number(
            F.get("fields", index * TRANSMISSION_FIELDS + TransmissionField.SPEED)
        )
        for index in range(TRANSMISSIONS)
    ]
    return records.select("*", evaluate_once(speeds=F.array(*speeds)))


def type_fields(records: DataFrame) -> DataFrame:
    """Add typed columns for the first transmission in ``fields``. Strings are left unchanged."""
    raw_fields = {field: F.get("fields", field.value) for field in TransmissionField}
    return records.select(
        "*",
        evaluate_once(
            complete=F.coalesce(F.array_size("fields"), F.lit(0))
            >= TRANSMISSION_FIELDS,
            gps_ts=parse_gps_time(raw_fields[TransmissionField.GPS_TIME]),
            plate=raw_fields[TransmissionField.PLATE],
            operator_id=parse_id(raw_fields[TransmissionField.OPERATOR]),
            service_id=raw_fields[TransmissionField.SERVICE],
            direction=raw_fields[TransmissionField.DIRECTION],
            lat=parse_number(raw_fields[TransmissionField.LAT]),
            lon=parse_number(raw_fields[TransmissionField.LON]),
        ),
    )


def rejection_reason(max_age_min: float = MAX_AGE_MIN) -> Column:
    """Return the first validation failure of a parsed record, or null if it is valid."""
    return (
        F.when(F.isnull("snapshot_ts"), "bad_capture_time")
        .when(~F.col("complete"), "too_short")
        .when(F.isnull(F.array_max("speeds")), "no_speed")
        .when(F.isnull("gps_ts"), "bad_gps_time")
        .when(F.col("age_min") > max_age_min, "stale")
        .when(F.isnull("operator_id"), "bad_operator")
        .when(F.isnull("lat") | F.isnull("lon"), "bad_coordinate")
    )


def drop_malformed(parsed: DataFrame) -> DataFrame:
    """Keep only well-formed records, regardless of age."""
    return parsed.filter(rejection_reason(max_age_min=float("inf")).isNull())


def drop_stale(parsed: DataFrame, max_age_min: float = MAX_AGE_MIN) -> DataFrame:
    """Keep GPS fixes at most ``max_age_min`` old, including those with future timestamps."""
    return parsed.filter(F.col("age_min") <= max_age_min)


def speed_stats(parsed: DataFrame) -> DataFrame:
    """Add the first, maximum, minimum and mean of each record's non-null speeds."""
    # Unrolled per transmission because higher-order functions disable whole-stage code generation.
    speeds = [F.get("speeds", index) for index in range(TRANSMISSIONS)]
    speed_sum = sum(F.coalesce(speed, F.lit(0.0)) for speed in speeds)
    speed_count = sum(F.isnotnull(speed).cast("int") for speed in speeds)
    return parsed.withColumns(
        {
            "speed_now": F.coalesce(*speeds),
            "speed_max": F.array_max("speeds"),
            "speed_min": F.array_min("speeds"),
            "speed_avg": F.try_divide(speed_sum, speed_count),
        }
    ).withColumn("speed_avg", round_to_tenth(F.col("speed_avg")))


def classify_motion(positions: DataFrame, moving_kmh: float = MOVING_KMH) -> DataFrame:
    """Add ``state`` based on maximum speed, so a bus at a traffic light still counts as moving."""
    max_speed = F.col("speed_max")
    state = (
        F.when(max_speed > moving_kmh, schemas.MOVING)
        .when(max_speed > 0, schemas.AT_STOP)
        .otherwise(schemas.STOPPED)
    )
    return positions.withColumn("state", state)
