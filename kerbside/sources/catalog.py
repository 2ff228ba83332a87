"""Reader for the official catalog of routes and their operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import schemas
from kerbside.files import Location

# Spreadsheet export format: a header row, quotes escaped by doubling, and multiline quoted fields.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True}

# Maps the official spreadsheet's headers to internal column names.
SHEET_COLUMNS = {"SERVICIO_DECO": "service_id", "CLI_DSC": "operator_name"}


def scan_service_catalog(
    spark: SparkSession, path: str, fmt: str = "parquet"
) -> DataFrame | None:
    """Read the catalog from ``parquet`` or ``csv``, or return ``None`` if ``path`` does not exist.

    Codes are read as strings to preserve leading zeros. A CSV export may use the official headers
    and have extra columns. Without ``row_no``, it must be a single file, numbered in row order.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"the catalog is 'parquet' or 'csv', not {fmt!r}")
    if not Location(spark, path).exists():
        return None
    if fmt == "parquet":
        return spark.read.schema(schemas.SERVICE_CATALOG).parquet(str(path))
    catalog_df = spark.read.csv(str(path), **CSV_OPTIONS).withColumnsRenamed(
        SHEET_COLUMNS
    )
    if "row_no" not in catalog_df.columns:
        if len(catalog_df.inputFiles()) > 1:
            raise ValueError("a catalog in several files needs a row_no column")
        catalog_df = catalog_df.withColumn(
            "row_no", F.monotonically_increasing_id() + 1
        )
    return catalog_df.select(
        F.col("row_no").cast("long"), "service_id", "operator_name"
    )
