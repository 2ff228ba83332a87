"""Schemas and loader for the Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.dataset import get_table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``table`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(data_dir, table))
