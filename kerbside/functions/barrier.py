"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(**columns: Column) -> Column:
    """Project expensive ``columns`` so that downstream filters reuse their values.

    Catalyst's predicate pushdown inlines projected expressions into the filter, which would parse
    a record once per condition. A filter is never pushed through the generator that produces the
    column.
    """
    return F.inline(
        F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
    )
