"""Build small sets of rows from Python literals without starting Python workers."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_rows(rows: Iterable[Sequence], schema: str) -> Column:
    """Return a generator column for ``rows`` of numbers, strings, naive datetimes or nulls."""
    struct_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row)) for row in rows], default=str
    )
    return F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
