"""Column expressions on texts, made of built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of anything but ASCII white space.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def sanitise_text(text: str | Column = "text") -> Column:
    """The text with null as empty, and with bytes that are not UTF-8 replaced."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def word_count(text: str | Column = "text") -> Column:
    """The number of words; 0 for null."""
    return F.regexp_count(sanitise_text(text), F.lit(WORD_PATTERN)).cast("long")


def text_digest(text: str | Column = "text") -> Column:
    """Sixteen bytes that stand for the text in joins and groupings. Null counts as empty."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``rows`` has it."""
    taken = {column.lower() for column in rows.columns}
    while name in taken:
        name += "_"
    return name
