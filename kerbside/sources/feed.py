"""Batch and streaming readers for the feed's landing directory.

A landing directory uses one of three layouts:

``captures``
    Parquet rows of parsed responses (``schemas.CAPTURES``).
``responses``
    Parquet rows of raw responses with their HTTP status (``schemas.RESPONSES``).
``json``
    One file per raw response, named ``<capture_id>.json``. Rows include ``file_name`` and have a
    null id if it cannot be parsed from the name. Other extensions are skipped as incomplete writes.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from kerbside import schemas
from kerbside.files import Location
from kerbside.operators.responses import classify_responses, extract_usable_captures
from kerbside.sources.table import file_url_to_path, read_rows

LAYOUTS = ("captures", "responses", "json")


def scan_snapshots(
    spark: SparkSession, path: str, layout: str = "captures"
) -> DataFrame:
    """Read captures from a landing directory. Use ``scan_feed`` to include unusable responses."""
    return extract_captures(scan_feed(spark, path, layout))


def scan_feed(spark: SparkSession, path: str, layout: str = "captures") -> DataFrame:
    """Read all landed data, as captures or as parsed responses with their ``status``."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"no landing folder at {path}")
    if layout == "captures":
        return read_rows(spark, path, schemas.CAPTURES)
    return classify_responses(scan_responses(spark, path, layout)).drop("body")


def extract_captures(feed_df: DataFrame) -> DataFrame:
    """Extract captures from the output of ``scan_feed`` or ``read_feed_stream``."""
    return extract_usable_captures(feed_df) if "status" in feed_df.columns else feed_df


def scan_responses(
    spark: SparkSession, path: str, layout: str = "responses"
) -> DataFrame:
    """Read raw responses from a landing directory, one row per landed file."""
    responses_df = _read_responses(spark.read, path, layout)
    return (
        responses_df.unionByName(_scan_empty_files(spark, path))
        if layout == "json"
        else responses_df
    )


def read_snapshot_stream(
    spark: SparkSession,
    path: str,
    layout: str = "captures",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of ``scan_snapshots``."""
    return extract_captures(read_feed_stream(spark, path, layout, files_per_batch))


def read_feed_stream(
    spark: SparkSession,
    path: str,
    layout: str = "captures",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of ``scan_feed``. Spark skips zero-byte files."""
    if layout == "captures":
        return (
            create_stream_reader(spark, files_per_batch)
            .schema(schemas.CAPTURES)
            .parquet(str(path))
        )
    return classify_responses(
        read_response_stream(spark, path, layout, files_per_batch)
    ).drop("body")


def read_response_stream(
    spark: SparkSession,
    path: str,
    layout: str = "responses",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Streaming version of ``scan_responses``."""
    return _read_responses(create_stream_reader(spark, files_per_batch), path, layout)


def create_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a stream reader, optionally limited to ``files_per_batch`` files per micro-batch."""
    if files_per_batch is None:
        return spark.readStream
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def _read_responses(
    reader: DataFrameReader | DataStreamReader, path: str, layout: str
) -> DataFrame:
    if layout == "responses":
        return reader.schema(schemas.RESPONSES).parquet(str(path))
    if layout != "json":
        raise ValueError(
            f"raw responses are laid out as 'responses' or 'json', not {layout!r}"
        )
    files_df = reader.schema("body string").text(
        str(path), wholetext=True, pathGlobFilter="*.json"
    )
    return _files_to_responses(files_df.select("body", "_metadata.*"))


def _scan_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return rows for zero-byte files, which Spark lists but never reads. ``landed_ts`` is null."""
    files_df = spark.read.format("binaryFile").load(str(path), pathGlobFilter="*.json")
    listing = pa.table({"file_path": pa.array(files_df.inputFiles(), pa.string())})

    def select_file_names(df: DataFrame) -> DataFrame:
        return df.select(F.substring_index("file_path", "/", -1).alias("file_name"))

    empty_files_df = select_file_names(spark.createDataFrame(listing)).exceptAll(
        select_file_names(files_df.select("_metadata.*"))
    )
    default_columns = {"body": F.lit(""), "file_modification_time": F.lit(None)}
    return _files_to_responses(empty_files_df.withColumns(default_columns))


def _files_to_responses(files_df: DataFrame) -> DataFrame:
    return files_df.select(
        F.regexp_extract("file_name", r"\A(\d+)\.json\z", 1)
        .try_cast("long")
        .alias("capture_id"),
        F.col("file_modification_time").cast("timestamp_ntz").alias("landed_ts"),
        # The poller only writes files for successful requests.
        F.lit(200).alias("http_status"),
        "body",
        file_url_to_path("file_name").alias("file_name"),
    )
