"""Readers for legacy single-file stores from pandas-based monitoring, which use Spanish names.

These are read only for import. pandas writes nanosecond timestamps, which Spark can only read with
``spark.sql.legacy.parquet.nanosAsLong``; ``get_session`` enables it.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from kerbside import schemas
from kerbside.files import Location
from kerbside.functions.clock import MICROSECOND, timestamp_ntz_literal
from kerbside.operators.ranking import number_rows_within
from kerbside.sources.table import create_empty_dataframe

# Mappings from legacy column names and coded values to their current equivalents.
COLUMNS = {
    "timestamp": "snapshot_ts",
    "patente": "plate",
    "operador": "operator_id",
    "servicio": "service_id",
    "sentido": "direction",
    "latitud": "lat",
    "longitud": "lon",
    "velocidad_actual": "speed_now",
    "velocidad_max": "speed_max",
    "velocidad_min": "speed_min",
    "velocidad_promedio": "speed_avg",
    "estado": "state",
    "edad_datos_min": "age_min",
    "nivel": "level",
    "buses_en_movimiento": "moving_buses",
    "buses_detenidos": "idle_buses",
    "pct_en_movimiento": "moving_pct",
}
STATES = {"en_movimiento": "moving", "en_parada": "at_stop", "detenido": "stopped"}
LEVELS = {"operador": "operator", "servicio": "service"}


def scan_legacy_positions(spark: SparkSession, path: str) -> DataFrame:
    """Read positions from a legacy file or directory. Returns no rows if ``path`` is missing.

    Legacy rows have no record keys. Each snapshot becomes one capture, with a negative id derived
    from its timestamp that sorts before every landed capture. ``record_pos`` preserves file order.
    """
    fields = [
        field for field in schemas.POSITIONS if field.name not in schemas.RECORD_KEY
    ]
    if not Location(spark, path).exists():
        return create_empty_dataframe(spark, schemas.POSITIONS)
    positions_df = _read_legacy_table(spark, path, fields).replace(
        STATES, subset=["state"]
    )
    offset_seconds = (F.col("snapshot_ts") - timestamp_ntz_literal(datetime.max)).cast(
        "decimal(18, 6)"
    )
    key_columns = {
        "capture_id": (offset_seconds * 1_000_000).cast("long"),
        "record_pos": (F.col("number") - 1).cast("int"),
    }
    numbered_df = number_rows_within(
        positions_df, ["snapshot_ts"], ["file_path", "row_index"], "number"
    )
    return numbered_df.withColumns(key_columns).select(*schemas.POSITIONS.names)


def scan_legacy_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Read metrics from a legacy file or directory. Returns no rows if ``path`` is missing."""
    if not Location(spark, path).exists():
        return create_empty_dataframe(spark, schemas.METRICS)
    metrics_df = _read_legacy_table(spark, path, schemas.METRICS.fields)
    return metrics_df.replace(LEVELS, subset=["level"]).select(*schemas.METRICS.names)


def _read_legacy_table(
    spark: SparkSession, path: str, fields: list[StructField]
) -> DataFrame:
    """Read legacy columns into the declared ``fields``, adding ``file_path`` and ``row_index``."""
    legacy_names = {new: old for old, new in COLUMNS.items()}
    column_types = {
        legacy_names.get(field.name, field.name): field.dataType for field in fields
    }
    timestamp_col = F.col("timestamp")
    if spark.read.parquet(str(path)).schema["timestamp"].dataType == LongType():
        column_types["timestamp"] = LongType()
        timestamp_col = (
            timestamp_ntz_literal(datetime(1970, 1, 1))
            + F.expr("timestamp DIV 1000") * MICROSECOND
        )
    schema = StructType([StructField(*column) for column in column_types.items()])
    legacy_df = spark.read.schema(schema).parquet(str(path))
    with_metadata_df = legacy_df.select(
        "*", "_metadata.file_path", "_metadata.row_index"
    )
    return with_metadata_df.withColumn("timestamp", timestamp_col).withColumnsRenamed(
        COLUMNS
    )
