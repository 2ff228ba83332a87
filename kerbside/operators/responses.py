"""Parsing and validation of feed responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside import schemas
from kerbside.functions.barrier import evaluate_once
from kerbside.functions.parsing import is_json_object, parse_snapshot_time

STATUS_OK = "ok"

# A variant preserves the JSON type, which distinguishes numeric timestamps from strings.
_CONTENT_SCHEMA = "fecha_consulta variant, posiciones array<string>"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Parse each response and add its ``status``, which is the first of these that applies.

    ``fetch_failed``
        There is no body, no HTTP status, or an error status.
    ``bad_json``
        The body is not a single well-formed JSON object.
    ``bad_time``
        The snapshot time is missing or is not a valid timestamp string.
    ``no_list``
        The records are missing or are not an array.
    ``empty``
        The array has no elements.
    ``bad_name``
        The file name contains no capture id, so its arrival order is unknown.
    ``ok``
        The response is a usable capture.

    ``snapshot_ts``, ``posiciones`` and its length ``records`` are null if an earlier check failed.
    """
    is_fetched = F.coalesce(
        (F.col("http_status") < 400) & F.col("body").isNotNull(), F.lit(False)
    )
    content = F.when(
        is_fetched & is_json_object(F.col("body")), F.from_json("body", _CONTENT_SCHEMA)
    )
    raw_time = F.col("content.fecha_consulta")
    time_string = F.when(
        F.schema_of_variant(raw_time) == "STRING", raw_time.try_cast("string")
    )
    has_time = F.col("snapshot_ts").isNotNull()
    status = (
        F.when(~is_fetched, "fetch_failed")
        .when(F.col("content").isNull(), "bad_json")
        .when(~has_time, "bad_time")
        .when(F.col("records").isNull(), "no_list")
        .when(F.col("records") == 0, "empty")
        .when(F.col("capture_id").isNull(), "bad_name")
        .otherwise(STATUS_OK)
    )
    return (
        responses.select("*", evaluate_once(content=content))
        .withColumn("fecha_consulta", time_string)
        .withColumn("snapshot_ts", parse_snapshot_time(F.col("fecha_consulta")))
        .withColumn("posiciones", F.when(has_time, F.col("content.posiciones")))
        .withColumn("records", F.array_size("posiciones").cast("long"))
        .withColumn("status", status)
        .drop("content")
    )


def extract_usable_captures(classified: DataFrame) -> DataFrame:
    """Return the responses with status ``ok``, projected to the captures schema.

    Array elements that are not JSON strings are kept as JSON text, which decoding always rejects.
    """
    return classified.filter(F.col("status") == STATUS_OK).select(
        *schemas.CAPTURES.names
    )
