"""Strict parsers for the feed's text fields. Invalid input yields null and never raises."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The feed's formats: a plain decimal, yyyyMMddHHmmss, and d-M-yyyy H:m:s.
_NUMBER_PATTERN = r"\A *+[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"
_SNAPSHOT_TIME_PATTERN = r"\A(?!0000)(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)\z"
_GPS_TIME_PATTERN = r"\A(\d\d?)-(\d\d?)-(?!0000)(\d{4}) (\d\d?:\d\d?:\d\d?)\z"

_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_number(text: Column) -> Column:
    """Parse a finite double. A plain cast also accepts ``5d``, ``0x1p3``, ``nan`` and ``inf``."""
    value = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    # Modulo infinity preserves finite values and turns an overflow such as 1e999 into NaN.
    return F.nanvl(value % float("inf"), F.lit(None))


def parse_id(text: Column) -> Column:
    """Parse an id, truncating toward zero because the feed writes ids like ``1001.0``."""
    truncated = parse_number(text).try_cast("long")
    # No double equals the largest bigint, so that value only arises from clamping 2**63.
    return F.nullif(truncated, F.lit(2**63 - 1))


def parse_snapshot_time(text: Column) -> Column:
    """Parse a snapshot timestamp of exactly 14 digits."""
    return _parse_time(text, _SNAPSHOT_TIME_PATTERN, "$1-$2-$3 $4:$5:$6")


def parse_gps_time(text: Column) -> Column:
    """Parse a day-first GPS fix timestamp with optional leading zeros."""
    return _parse_time(text, _GPS_TIME_PATTERN, "$3-$2-$1 $4")


def _parse_time(text: Column, pattern: str, iso_replacement: str) -> Column:
    iso = F.when(text.rlike(pattern), F.regexp_replace(text, pattern, iso_replacement))
    return iso.try_cast("timestamp_ntz")


def strip_space(text: Column) -> Column:
    """Strip surrounding Unicode whitespace. ``trim`` leaves tabs and non-breaking spaces."""
    return F.regexp_replace(text, _TRIM_PATTERN, "")


def is_json_object(body: Column) -> Column:
    """Return whether ``body`` is exactly one well-formed JSON object.

    A successful ``from_json`` is not sufficient: it ignores content after the first value and
    recovers from errors inside the fields it extracts. Instead, the body is wrapped in an array,
    where the parser skips its fields, followed by a sentinel holding the body's hash. The sentinel
    is parsed as the second element only if everything before it is well-formed.
    """
    body_hash = F.xxhash64(body).cast("string")
    wrapped_json = F.concat(
        F.lit("["), body, F.lit(',{"body_hash":"'), body_hash, F.lit('"}]')
    )
    elements = F.from_json(
        wrapped_json, "array<struct<body_hash: string>>", _STRICT_JSON_OPTIONS
    )
    return body.rlike(r"\A\s*\{") & (F.get(elements, 1)["body_hash"] == body_hash)
