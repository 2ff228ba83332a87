"""Feed data quality: rejected records, faulty GPS units and transmissions that decoding skips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.clock import whole_seconds_between
from kerbside.functions.parsing import parse_number, parse_snapshot_time
from kerbside.operators import decode
from kerbside.operators.decode import (
    MAX_AGE_MIN,
    TRANSMISSION_FIELDS,
    TRANSMISSIONS,
    TransmissionField,
)
from kerbside.schemas import RECORD_KEY

GPS_FIX_COLUMNS = ["operator_id", "service_id", "direction", "lat", "lon", "speed"]


def rejected_records(
    captures: DataFrame, max_age_min: float = MAX_AGE_MIN
) -> DataFrame:
    """Return the raw records that decoding drops, with their rejection reasons."""
    return (
        decode.parse_records(captures)
        .select(
            *RECORD_KEY, decode.rejection_reason(max_age_min).alias("reason"), "record"
        )
        .filter(F.col("reason").isNotNull())
    )


def capture_quality(captures: DataFrame, max_age_min: float = MAX_AGE_MIN) -> DataFrame:
    """Compute each capture's ingestion delay and record counts by validation outcome."""
    is_accepted = F.col("reason").isNull()
    outcome_counts = (
        decode.parse_records(captures)
        .withColumn("reason", decode.rejection_reason(max_age_min))
        .groupBy("capture_id")
        .agg(
            F.count_if(is_accepted).alias("accepted"),
            F.count_if(F.col("reason") == "stale").alias("stale"),
            F.count_distinct(F.when(is_accepted, F.col("plate"))).alias("plates"),
            F.count("*").alias("records"),
        )
    )
    capture_times = captures.select(
        "capture_id",
        "landed_ts",
        parse_snapshot_time(F.col("fecha_consulta")).alias("snapshot_ts"),
    )
    return (
        capture_times.join(outcome_counts, "capture_id", "left")
        .fillna(0, ["records", "accepted", "stale", "plates"])
        .select(
            "capture_id",
            "snapshot_ts",
            whole_seconds_between(F.col("snapshot_ts"), F.col("landed_ts")).alias(
                "delay_s"
            ),
            "records",
            "accepted",
            "stale",
            (F.col("records") - F.col("accepted") - F.col("stale")).alias("malformed"),
            (F.col("accepted") - F.col("plates")).alias("repeated_plates"),
        )
    )


def gps_unit_health(captures: DataFrame, max_age_min: float = MAX_AGE_MIN) -> DataFrame:
    """Count stale and future-dated GPS fixes per bus. Few distinct fixes indicate a frozen unit."""
    age_min = F.col("age_min")
    return (
        decode.drop_malformed(decode.parse_records(captures))
        .filter(F.col("plate") != "")
        .groupBy("operator_id", "plate")
        .agg(
            F.count("*").alias("records"),
            F.count_if(age_min > max_age_min).alias("stale"),
            F.count_if(age_min < 0).alias("ahead"),
            F.count_distinct("gps_ts").alias("distinct_fixes"),
            F.max(age_min).alias("max_age_min"),
            F.max("gps_ts").alias("last_gps_ts"),
        )
    )


def usable_transmissions(captures: DataFrame, *columns: str) -> DataFrame:
    """Return the transmissions with a plate and a parseable timestamp, location and operator.

    ``transmission`` is a zero-based index. Extra ``columns`` are passed through from the capture.
    """
    transmissions = F.array(
        *(
            F.slice("fields", index * TRANSMISSION_FIELDS + 1, TRANSMISSION_FIELDS)
            for index in range(TRANSMISSIONS)
        )
    )
    return (
        decode.explode_records(captures, *columns)
        .select(
            *RECORD_KEY,
            *columns,
            F.posexplode(transmissions).alias("transmission", "fields"),
        )
        .transform(decode.type_fields)
        .filter(F.col("complete") & (F.col("plate") != ""))
        .dropna(subset=["gps_ts", "operator_id", "lat", "lon"])
        .withColumn(
            "speed", parse_number(F.get("fields", TransmissionField.SPEED.value))
        )
    )


def gps_trace(captures: DataFrame) -> DataFrame:
    """Deduplicate all four transmissions of every record to one point per bus and GPS time.

    Successive polls repeat transmissions. Values come from the last duplicate to arrive, and
    ``copies`` is the number of occurrences.
    """
    latest_fix = F.max(F.struct(*RECORD_KEY, -F.col("transmission"), *GPS_FIX_COLUMNS))
    return (
        usable_transmissions(captures)
        .groupBy("gps_ts", "plate")
        .agg(latest_fix.alias("last"), F.count("*").alias("copies"))
        .select(
            "plate", "gps_ts", *(f"last.{name}" for name in GPS_FIX_COLUMNS), "copies"
        )
    )
