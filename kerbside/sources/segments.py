"""Map a table's rows to their source segments."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbside.sources.table import Segment, file_url_to_path


def segment_folder(url_column: str, segments: Sequence[Segment]) -> Column:
    """Map each file URL in ``url_column`` to the ``folder`` of the segment containing the file."""
    path = file_url_to_path(url_column)
    managed_folder = F.regexp_extract(path, r"/data/(write-\w+/[^/]+)/[^/]+\z", 1)
    adopted_paths = [segment.folder for segment in segments if segment.is_adopted]
    return F.when(path.isin(adopted_paths), path).otherwise(managed_folder)
