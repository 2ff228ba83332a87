"""Read and write the names file, a UTF-8 JSON object mapping operator ids to names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside import schemas
from kerbside.files import Location
from kerbside.functions.parsing import is_json_object
from kerbside.operators.keyed import top_row_per_key
from kerbside.scratch import create_scratch_dir, staged
from kerbside.sources.table import create_empty_dataframe, read_rows


def write_operator_names(names_df: DataFrame, path: str) -> None:
    """Overwrite the names file with one entry per line, sorted by operator id.

    Executors serialise and sort the lines. The part files are then streamed into a single file, so
    the full mapping is never collected in memory.
    """
    spark = names_df.sparkSession
    pair_json = F.to_json(
        F.create_map(F.col("operator_id").cast("string"), "operator_name")
    )
    is_last = F.col("operator_id") == names_df.agg(F.max("operator_id")).scalar()
    entry = F.substr(pair_json, F.lit(2), F.length(pair_json) - 2)
    line = F.concat(F.lit("  "), entry, F.when(is_last, "").otherwise(","))
    parts_dir = Location(spark, f"{create_scratch_dir(spark, 'names')}/lines")
    names_df.orderBy("operator_id").select(line).write.text(
        str(parts_dir), compression="none"
    )
    with Location(spark, path).publish(replace=True) as output:
        output.write(b"{\n")
        for part_file in parts_dir.names("part-*"):
            (parts_dir / part_file).copy_into(output)
        output.write(b"}\n")


def scan_operator_names(spark: SparkSession, path: str) -> DataFrame:
    """Read names from a JSON file or ``.parquet`` table. Returns no rows if ``path`` is missing.

    The file must be a single JSON object, in any formatting. Duplicate ids keep their last value.
    Malformed input, such as a truncated file, fails the read instead of silently dropping names.
    """
    if str(path).endswith(".parquet"):
        return read_rows(spark, path, schemas.OPERATOR_NAMES)
    if not Location(spark, path).exists():
        return create_empty_dataframe(spark, schemas.OPERATOR_NAMES)
    raw_df = spark.read.text(str(path), wholetext=True).agg(
        F.max("value").alias("value")
    )
    name_map = F.when(
        is_json_object(F.col("value")),
        F.from_json("value", "map<string, string>", {"mode": "FAILFAST"}),
    ).otherwise(F.raise_error(f"{path} is not one whole JSON object"))
    entries_df = raw_df.select(
        F.posexplode(name_map).alias("place", "operator_id", "operator_name")
    )
    typed_df = entries_df.withColumn("operator_id", F.col("operator_id").cast("long"))
    return staged(
        top_row_per_key(typed_df, ["operator_id"], by=["place"]).drop("place")
    )
