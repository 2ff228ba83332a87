"""Jobs and analyses exposed as functions that take ``(spark, data_dir)`` and return a DataFrame.

``data_dir`` is a read-only dataset directory (see ``kerbside.sources.dataset``). Queries that write
use copies in a scratch directory, so they act as a dry run of the job on that data.

Where a query can be expressed in SQL, the sibling ``<name>_sql`` module provides an independent
DuckDB reference implementation, and the tests compare the two results.
"""
