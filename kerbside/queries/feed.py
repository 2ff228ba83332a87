"""Queries on the raw feed: decoding and its individual steps, fleet metrics and feed health."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators import decode, feed_health, metrics
from kerbside.operators.responses import classify_responses
from kerbside.plans import capture
from kerbside.schemas import RECORD_KEY
from kerbside.scratch import create_scratch_dir
from kerbside.sources import feed
from kerbside.sources.dataset import load, get_table_path


def scan_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed response's validation status: ``ok`` or the failure reason."""
    responses = feed.scan_responses(spark, get_table_path(data_dir, "feed_files"))
    return classify_responses(responses).select(
        "capture_id", "status", "snapshot_ts", "records"
    )


def scan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid landed responses as captures, ready for decoding."""
    return feed.scan_snapshots(
        spark, get_table_path(data_dir, "feed_files"), "responses"
    )


def decode_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode typed positions with speeds and motion state, dropping malformed and stale records."""
    return decode.decode_positions(_load_captures(spark, data_dir))


def explode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode captures into one row per feed record, with its field count."""
    return decode.explode_records(_load_captures(spark, data_dir)).select(
        *RECORD_KEY,
        "snapshot_ts",
        "record",
        F.array_size("fields").alias("field_count")
    )


def extract_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the parseable speeds from each feed record, newest first."""
    records = decode.extract_speeds(
        decode.explode_records(_load_captures(spark, data_dir))
    )
    return records.select(*RECORD_KEY, F.array_compact("speeds").alias("speeds"))


def drop_malformed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest GPS fix of each well-formed record, including stale records."""
    return _load_well_formed_records(spark, data_dir).select(
        *RECORD_KEY,
        "gps_ts",
        "plate",
        "operator_id",
        "service_id",
        "direction",
        "lat",
        "lon"
    )


def drop_stale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamps and age of records whose GPS fix is at most ten minutes old."""
    fresh_records = decode.drop_stale(
        decode.parse_records(_load_captures(spark, data_dir))
    )
    return fresh_records.select(*RECORD_KEY, "snapshot_ts", "gps_ts", "age_min")


def speed_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute current, max, min and mean speed per well-formed record, including stale records."""
    return decode.speed_stats(_load_well_formed_records(spark, data_dir)).select(
        *RECORD_KEY, "speed_now", "speed_max", "speed_min", "speed_avg"
    )


def classify_motion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the motion state of each well-formed record, including stale records."""
    classified = decode.classify_motion(
        decode.speed_stats(_load_well_formed_records(spark, data_dir))
    )
    return classified.select(*RECORD_KEY, "plate", "speed_max", "state")


def fleet_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bus counts and moving percentage per capture at operator and service level."""
    return metrics.fleet_metrics(decode_positions(spark, data_dir))


def operator_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and moving buses per capture and operator."""
    return metrics.operator_metrics(decode_positions(spark, data_dir))


def service_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and moving buses per capture, operator and service."""
    return metrics.service_metrics(decode_positions(spark, data_dir))


def union_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the operator-level and service-level bus counts for the pending captures."""
    positions = decode_positions(spark, data_dir)
    return metrics.union_levels(
        metrics.operator_metrics(positions), metrics.service_metrics(positions)
    )


def derive_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the history's idle counts and moving percentages from its bus counts."""
    return metrics.derive_rates(load(spark, data_dir, "metrics_history"))


def quarantine_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write records rejected by decoding to a quarantine table, with reasons, and read it back."""
    quarantine_path = create_scratch_dir(spark, "quarantine")
    feed_path = get_table_path(data_dir, "feed_snapshots")
    return capture.quarantine_records(spark, feed_path, quarantine_path).read()


def capture_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each capture's delay and its accepted, stale, malformed and duplicate counts."""
    return feed_health.capture_quality(_load_captures(spark, data_dir))


def gps_unit_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each bus's GPS unit sent stale, frozen or future-dated fixes."""
    return feed_health.gps_unit_health(_load_captures(spark, data_dir))


def decode_gps_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each bus's trace from all four transmissions per record, deduplicated by GPS time."""
    return feed_health.gps_trace(_load_captures(spark, data_dir))


def _load_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "feed_snapshots")


def _load_well_formed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.drop_malformed(decode.parse_records(_load_captures(spark, data_dir)))
