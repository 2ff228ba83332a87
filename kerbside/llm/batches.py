"""Apply a Python function to a DataFrame's text column in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kerbside.llm.columns import sanitise_text, unique_column_name

# Vectorized code uses tens of bytes of memory per byte of text, so limit the text in each slice.
SLICE_BYTES = 1 << 20


def slice_by_size(sizes: Iterable[int], limit: int) -> Iterator[slice]:
    """Split a sequence into slices whose ``sizes`` sum to at most ``limit`` plus the last item."""
    sizes = np.asarray(sizes, np.int64)
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(sizes)]))


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks of about ``SLICE_BYTES`` of ``text``."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), SLICE_BYTES):
            yield batch[row_slice]


def annotate(
    df: DataFrame,
    annotator: Callable[..., Iterable[tuple]],
    schema: str,
    *extra_columns: Column
) -> DataFrame:
    """Add the columns in ``schema``, replacing any with the same name, without a shuffle.

    ``annotator`` receives an Arrow array of texts, with nulls as empty strings, and one array for
    each of ``extra_columns``. It yields one tuple per text. All other columns stay in the JVM.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(struct_type)

    def annotate_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for row_slice in slice_by_size(pc.binary_length(columns[0]), SLICE_BYTES):
            results.extend(annotator(*(column[row_slice] for column in columns)))
        return pa.array(results, arrow_type)

    # Mark the UDF nondeterministic, or the optimizer re-evaluates it in every filter on its result.
    annotate_udf = F.arrow_udf(annotate_batch, struct_type).asNondeterministic()
    result_col = unique_column_name(df, "annotation")
    return (
        df.withColumn(result_col, annotate_udf(sanitise_text(), *extra_columns))
        .withColumns({name: F.col(result_col)[name] for name in struct_type.names})
        .drop(result_col)
    )
