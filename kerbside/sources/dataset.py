"""Reader for a dataset directory with one Parquet table for each of the seven inputs."""

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas

TABLES = {
    "feed_files": schemas.RESPONSES,
    "feed_snapshots": schemas.CAPTURES,
    "stored_positions": schemas.POSITIONS,
    "metrics_history": schemas.METRICS,
    "operator_names": schemas.OPERATOR_NAMES,
    "service_catalog": schemas.SERVICE_CATALOG,
    "dashboard_views": schemas.DASHBOARD_VIEWS,
}


def get_table_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in the dataset."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(get_table_path(data_dir, table))
