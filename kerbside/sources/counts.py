"""Per-operator row counts, maintained incrementally to avoid rescanning the store."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbside.sources.segments import segment_folder
from kerbside.sources.table import Table

# Above this many appends, compact the counts table and drop the counts of removed segments.
MAX_APPENDS = 30


class OperatorCounts:
    """Row counts per segment and operator, stored in a table at ``path``.

    Segments are immutable, so each is counted once and its counts are appended.
    """

    def __init__(self, store: Table, path: str):
        self._store = store
        schema = StructType.fromDDL("segment string, operator_id long, count long")
        self._counts = Table(store.spark, path, schema)
        counted_segments_df = self._counts.read().select("segment").distinct()
        self._counted = {segment for [segment] in counted_segments_df.collect()}

    def current(self) -> DataFrame:
        """Count any new segments and return the store's row ``count`` per ``operator_id``."""
        segments = self._store.segments
        if new_segments := [
            segment for segment in segments if segment.folder not in self._counted
        ]:
            file_counts_df = (
                self._store.read(new_segments)
                .groupBy("_metadata.file_path", "operator_id")
                .count()
            )
            by_segment = file_counts_df.groupBy(
                segment_folder("file_path", new_segments), "operator_id"
            )
            self._counts.append(
                by_segment.sum("count").toDF(*self._counts.schema.names)
            )
        current_folders = {segment.folder for segment in segments}
        self._counted |= current_folders
        is_current = ~F.col("segment").isin(self._counted - current_folders)
        if len(self._counts.segments) > MAX_APPENDS:
            self._counts.replace(self._counts.read().filter(is_current))
            self._counted = current_folders
        counts_df = self._counts.read().filter(is_current)
        return counts_df.groupBy("operator_id").agg(F.sum("count").alias("count"))
