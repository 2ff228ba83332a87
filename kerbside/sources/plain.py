"""Incrementally export exactly a store's current rows to a plain Parquet directory."""

import json
from collections.abc import Sequence
from hashlib import md5
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from kerbside.files import Location, RunOwnedDirectory
from kerbside.session import clone_session
from kerbside.sources.segments import segment_folder
from kerbside.sources.table import Segment, Table

# A partitioned write sorts each task's rows unless it can keep one writer open per partition.
# With these settings a task reads at most eight files, each from one segment, and skips the sort.
_UNSORTED_WRITE = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "4m",
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


class PlainCopy(NamedTuple):
    """The export directory and the number of rows written, as counted from the store's files."""

    folder: str
    written_rows: int


def update_plain_copy(store: Table, path: str, columns: Sequence[str]) -> PlainCopy:
    """Incrementally update the export of a store's ``columns`` under ``path``.

    An unchanged store is a no-op, and new segments are appended to the current directory. If a
    segment was removed, a new directory is created and the old one is left intact for its readers.
    Files of the remaining segments are reused through hard links. On file systems without hard
    links, such as HDFS or object stores, this case requires a full rewrite.

    The manifest ``<path>/current.json`` points to the current directory. If an update is
    interrupted, the next one starts over.
    """
    spark = store.spark
    manifest_file = _manifest_location(store.spark, path)
    manifest = json.loads(manifest_file.read_text()) if manifest_file.exists() else {}
    previous_dir = Location(spark, f"{path}/{manifest.get('folder')}")
    is_intact = manifest.get("segments") is not None and previous_dir.exists()
    exported_keys = set(manifest["segments"] if is_intact else ())
    current_segments = {
        md5(segment.folder.encode()).hexdigest(): segment for segment in store.segments
    }

    def write_manifest(dir_name: str, segment_keys: list[str] | None) -> None:
        with manifest_file.publish(replace=True) as output:
            output.write(
                json.dumps({"folder": dir_name, "segments": segment_keys}).encode()
            )

    is_append_only = is_intact and exported_keys <= current_segments.keys()
    if is_append_only and len(exported_keys) == len(current_segments):
        return PlainCopy(str(previous_dir), 0)
    dir_name = (
        manifest["folder"]
        if is_append_only
        else RunOwnedDirectory(spark, path, "rows").name
    )
    target_dir = Location(spark, f"{path}/{dir_name}")
    staging_dir = RunOwnedDirectory(spark, path, "draft")
    if is_append_only:
        write_manifest(dir_name, None)
    else:
        store.read([]).select(*columns).write.parquet(str(target_dir))
    try:
        can_link, reused_keys = staging_dir.supports_links(), (
            exported_keys if is_append_only else set()
        )
        if can_link and exported_keys and not is_append_only:
            linked_files = target_dir.link_files(
                previous_dir, lambda file: _parse_segment_key(file) in current_segments
            )
            reused_keys = set(map(_parse_segment_key, linked_files))
        new_segments = {
            key: segment
            for key, segment in current_segments.items()
            if key not in reused_keys
        }
        if new_segments and can_link:
            _export_by_segment(store, new_segments, columns, staging_dir, target_dir)
        elif new_segments:
            store.read(new_segments.values()).select(*columns).write.parquet(
                str(target_dir), mode="append"
            )
    finally:
        staging_dir.remove()
    write_manifest(dir_name, sorted(current_segments))
    return PlainCopy(
        str(target_dir), sum(segment.rows for segment in new_segments.values())
    )


def is_plain_copy(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` contains a manifest written by ``update_plain_copy``."""
    return _manifest_location(spark, path).exists()


def list_superseded_folders(spark: SparkSession, path: str) -> list[str]:
    """List an export's stale directories. Purge them only while no job is writing."""
    current_name = json.loads(_manifest_location(spark, path).read_text())["folder"]
    dir_names = Location(spark, path).names("{rows,draft}-*")
    return [f"{path}/{name}" for name in dir_names if name != current_name]


def _manifest_location(spark: SparkSession, path: str) -> Location:
    return Location(spark, f"{path}/current.json")


def _parse_segment_key(file: str) -> str:
    return file.partition("-")[0]


def _export_by_segment(
    store: Table,
    new_segments: dict[str, Segment],
    columns: Sequence[str],
    staging_dir: RunOwnedDirectory,
    target_dir: Location,
) -> None:
    """Export segments in a single write, prefixing each file name with its segment key."""
    segments = list(new_segments.values())
    session = clone_session(store.spark, _UNSORTED_WRITE)
    stored_df = Table(session, store.path, store.schema).read(segments)
    export_df = stored_df.select(*columns, "_metadata.file_path")
    # Computing the segment key is expensive, so do it once per file instead of once per row.
    segment_key = F.md5(segment_folder("file_path", segments))
    file_keys_df = (
        export_df.select("file_path").distinct().withColumn("key", segment_key)
    )
    keyed_df = export_df.join(F.broadcast(file_keys_df), "file_path").select(
        *columns, "key"
    )
    keyed_df.write.partitionBy("key").parquet(f"{staging_dir}/parts")
    for key in new_segments:
        for file in (staging_dir / f"parts/key={key}").names("*.parquet"):
            staging_dir.hand_over(
                f"parts/key={key}/{file}", target_dir / f"{key}-{file}"
            )
