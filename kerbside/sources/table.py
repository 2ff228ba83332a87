"""Parquet tables with atomic commits.

Spark's overwrite modes delete the old files before the new ones are in place, so a job that fails
mid-write loses rows, and a concurrent reader sees a partial table. Here every write goes to a new
directory and is committed by a small versioned manifest that lists the table's directories. A
write is not visible until its manifest is published.

    <path>/manifests/0000000007.json
    <path>/data/write-<id>/period=2026-06-16/part-*.parquet
"""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from time import monotonic
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    LongType,
    NullType,
    StructField,
    StructType,
    TimestampNTZType,
)

from kerbside.files import Location, RunOwnedDirectory
from kerbside.functions.clock import MICROSECOND, UNIX_EPOCH
from kerbside.session import clone_session
from kerbside.sources.periods import Span, period_column, span_aggregates

# How long a writer retains its own superseded files for in-flight queries.
READER_GRACE = timedelta(hours=1)

# Commits between updates of the latest-version pointer, which avoids listing manifests on open.
_POINTER_INTERVAL = 16

# Enable aggregate pushdown, so count, min and max come from Parquet footers without a row scan.
_FROM_FOOTERS = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}


class Segment(NamedTuple):
    """One daily or hourly partition of a write, or the whole write if there is no time column.

    ``folder`` is relative to the table's ``data`` directory, or a full URI for adopted files.
    """

    folder: str
    rows: int
    span: Span | None
    last_capture: int | None = None

    @property
    def is_adopted(self) -> bool:
        """Whether the segment refers to external files registered with ``Table.adopt``."""
        return ":" in self.folder


class Table:
    """A snapshot of a table at open time, plus the changes committed through this instance.

    A missing table is treated as empty. With a ``time_column``, rows are partitioned by day and
    changes touch only the segments in the affected time range. Only one writer is supported at a
    time; a concurrent writer fails with ``FileExistsError`` instead of overwriting a commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        time_column: str | None = None,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.time_column = time_column
        self.segments: list[Segment] = []
        root = Location(spark, path)
        self._manifests = root / "manifests"
        self._version = 0
        self._own: dict[str, tuple[RunOwnedDirectory, float]] = {}
        if latest_version := self._newest_version():
            self._load(latest_version)
        elif not self._manifests.exists() and (root.is_file() or root.names()):
            raise ValueError(
                f"{path} holds other files; import them into a new location"
            )

    @property
    def row_count(self) -> int:
        """The number of rows, as counted from the files after each write."""
        return sum(segment.rows for segment in self.segments)

    @property
    def span(self) -> Span | None:
        """The table's time range, or ``None`` if it is empty or has no time column."""
        spans = [segment.span for segment in self.segments if segment.span]
        return (
            Span(min(spans).first, max(span.last for span in spans)) if spans else None
        )

    def overlapping(self, spans: Sequence[Span]) -> list[Segment]:
        """Return the segments whose time range overlaps any of ``spans``."""
        return [
            segment
            for segment in self.segments
            if any(map(segment.span.overlaps, spans))
        ]

    def location(self, segment: Segment) -> str:
        """Return the path to a segment's plain Parquet files, which contain only its rows."""
        return (
            segment.folder
            if segment.is_adopted
            else f"{self.path}/data/{segment.folder}"
        )

    def read(self, segments: Iterable[Segment] | None = None) -> DataFrame:
        """Read the given ``segments``, or the whole table by default."""
        if self.schema is None:
            raise FileNotFoundError(f"no table at {self.path}")
        paths = list(
            map(self.location, self.segments if segments is None else segments)
        )
        if not paths:
            return create_empty_dataframe(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def adopt(self, path: str) -> None:
        """Register existing Parquet files without copying them, one segment per file.

        The files are never modified and must remain in place until a rewrite replaces them.
        """
        df = self.read([Segment(Location(self.spark, path).address(), 0, None)])
        if adopted := self._measure(
            df, "_metadata.file_path", file_url_to_path("file_path")
        ):
            self._commit(self.segments + adopted)

    def append(
        self,
        rows: DataFrame,
        hourly_until: datetime | None = None,
        from_footers: bool = False,
    ) -> list[Segment]:
        """Append ``rows`` and return the new segments. See ``rewrite`` for ``from_footers``."""
        return self.rewrite([], rows, hourly_until, from_footers)

    def replace(
        self, rows: DataFrame, hourly_until: datetime | None = None
    ) -> list[Segment]:
        """Overwrite the table with ``rows`` and return the new segments."""
        return self.rewrite(self.segments, rows, hourly_until)

    def rewrite(
        self,
        old: Iterable[Segment],
        rows: DataFrame | None,
        hourly_until: datetime | None = None,
        from_footers: bool = False,
    ) -> list[Segment]:
        """Atomically replace the ``old`` segments with ``rows`` and return the new segments.

        ``rows`` may be derived from ``old``. ``from_footers`` collects segment statistics from
        Parquet footers instead of scanning the new files. Use it when ``capture_id`` is non-null
        or ``lit(None)``. Other nulls can leave a footer without min/max statistics, in which case
        it falls back to a scan.
        """
        removed = set(old)
        self._manifests.make_folder()
        new_segments = (
            [] if rows is None else self._write(rows, hourly_until, from_footers)
        )
        self._commit(
            [segment for segment in self.segments if segment not in removed]
            + new_segments
        )
        return new_segments

    def free_space(self, grace: timedelta = timedelta(0)) -> None:
        """Delete segments written by this instance that have been unreferenced for ``grace``."""
        referenced = {segment.folder for segment in self.segments}
        for folder, (write_dir, last_referenced) in list(self._own.items()):
            if (
                folder not in referenced
                and monotonic() - last_referenced >= grace.total_seconds()
            ):
                del self._own[folder]
                is_last = all(
                    other_dir is not write_dir for other_dir, _ in self._own.values()
                )
                write_dir.remove("." if is_last else folder.partition("/")[2])

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories. Only delete them while no job is writing."""
        data_dir = Location(self.spark, f"{self.path}/data")
        referenced = {segment.folder for segment in self.segments}
        write_dirs = set(data_dir.names())
        unreferenced = list(
            write_dirs - {folder.partition("/")[0] for folder in referenced}
        )
        for write_dir in write_dirs - {*unreferenced, *referenced}:
            partitions = (
                f"{write_dir}/{name}" for name in (data_dir / write_dir).names("*=*")
            )
            unreferenced += [
                partition for partition in partitions if partition not in referenced
            ]
        return [f"{self.path}/data/{folder}" for folder in sorted(unreferenced)]

    def _write(
        self, rows: DataFrame, hourly_until: datetime | None, from_footers: bool
    ) -> list[Segment]:
        self.schema = self.schema or rows.schema
        null_columns = [
            field.name for field in rows.schema if field.dataType == NullType()
        ]
        rows = rows.select(
            *(F.col(field.name).cast(field.dataType) for field in self.schema)
        )
        write_dir = RunOwnedDirectory(self.spark, f"{self.path}/data", "write")
        if self.time_column is None:
            rows.write.parquet(str(write_dir))
            unpartitioned = Segment(write_dir.name, 0, None)
            new_segments = [
                unpartitioned._replace(rows=self.read([unpartitioned]).count())
            ]
        else:
            rows = rows.withColumn(
                "period", period_column(self.time_column, hourly_until)
            )
            rows.write.partitionBy("period").parquet(str(write_dir))
            folder = F.concat(F.lit(f"{write_dir.name}/period="), "period")
            new_segments = None
            if from_footers:
                new_segments = self._measure_footers(
                    write_dir, rows.schema, null_columns, folder
                )
            if new_segments is None:
                written_df = self.spark.read.schema(rows.schema).parquet(str(write_dir))
                new_segments = self._measure(written_df, "period", folder)
        self._own |= {
            segment.folder: (write_dir, monotonic()) for segment in new_segments
        }
        return new_segments

    def _measure(self, df: DataFrame, key: str, folder: Column) -> list[Segment]:
        last_capture = (
            F.max("capture_id") if "capture_id" in df.columns else F.lit(None)
        )
        stats = df.groupBy(key).agg(
            F.count("*"), *span_aggregates(self.time_column), last_capture
        )
        return sorted(
            Segment(name, row_count, Span(min_ts, max_ts), max_id)
            for name, _, row_count, min_ts, max_ts, max_id in stats.select(
                folder, "*"
            ).collect()
        )

    def _measure_footers(
        self,
        write_dir: Location,
        schema: StructType,
        null_columns: list[str],
        folder: Column,
    ) -> list[Segment] | None:
        """Run ``_measure`` on Parquet footer statistics, or return ``None`` if they are unusable."""
        types = {field.name: field.dataType for field in schema}
        # Spark looks up column statistics by ordinal position, which nested columns shift.
        is_flat = all(isinstance(data_type, AtomicType) for data_type in types.values())
        if not is_flat or types[self.time_column] != TimestampNTZType():
            return None
        # Min/max pushdown supports numbers but not timestamps, so read them as microseconds.
        types[self.time_column] = LongType()
        read_schema = StructType([StructField(*column) for column in types.items()])
        df = (
            clone_session(self.spark, _FROM_FOOTERS)
            .read.schema(read_schema)
            .parquet(str(write_dir))
        )
        try:
            segments = self._measure(df.drop(*null_columns), "period", folder)
        except Py4JJavaError:
            return None
        return [
            segment._replace(
                span=Span(
                    *(UNIX_EPOCH + micros * MICROSECOND for micros in segment.span)
                )
            )
            for segment in segments
        ]

    def _manifest(self, version: int) -> Location:
        return self._manifests / f"{version:010d}.json"

    def _newest_version(self) -> int:
        pointer = self._manifests / "newest"
        if not (
            pointer.exists()
            and self._manifest(version := int(pointer.read_text())).exists()
        ):
            return int(
                (self._manifests.last_name("*.json") or "0").removesuffix(".json")
            )
        while self._manifest(version + 1).exists():
            version += 1
        return version

    def _load(self, version: int) -> None:
        manifest = json.loads(self._manifest(version).read_text())
        self._version = version
        self.schema = self.schema or StructType.fromJson(manifest["schema"])
        self.time_column = manifest["time_column"]
        self.segments = [
            Segment(
                folder,
                row_count,
                span and Span(*map(datetime.fromisoformat, span)),
                *rest,
            )
            for folder, row_count, span, *rest in manifest["segments"]
        ]

    def _commit(self, segments: list[Segment]) -> None:
        manifest = {
            "schema": self.schema.jsonValue(),
            "time_column": self.time_column,
            "segments": segments,
        }
        with self._manifest(self._version + 1).publish() as output:
            output.write(json.dumps(manifest, default=datetime.isoformat).encode())
        for folder in self._own.keys() & {segment.folder for segment in self.segments}:
            self._own[folder] = self._own[folder][0], monotonic()
        self._version += 1
        self.segments = segments
        if self._version % _POINTER_INTERVAL == 0:
            with (self._manifests / "newest").publish(replace=True) as output:
                output.write(str(self._version).encode())
        self.free_space(READER_GRACE)


def read_rows(
    spark: SparkSession, path: str, schema: StructType, needed: Span | None = None
) -> DataFrame:
    """Read a ``Table`` or plain Parquet with an explicit schema. A missing path reads as empty.

    Segments entirely outside the ``needed`` span are pruned before file listing.
    """
    if Location(spark, f"{path}/manifests").exists():
        table = Table(spark, path, schema)
        return table.read(needed and table.overlapping([needed]))
    if Location(spark, path).exists():
        return spark.read.schema(schema).parquet(str(path)).select(*schema.names)
    return create_empty_dataframe(spark, schema)


def file_url_to_path(file_path: str) -> Column:
    """Decode a column of file URLs reported by Spark into readable paths, preserving ``+``."""
    return F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))


def create_empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can eliminate from joins and unions."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*columns).limit(0)
