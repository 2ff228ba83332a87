"""Helpers for building small test corpora. All texts are synthetic."""

import re
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tests.support import frame

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    annotation block digest document draw entities epoch id label matches Score sent shard size slot
    target weight first_id range_no redrawn kept above body turn_no dotted.name
    """.split()

SYLLABLES = {
    "north": "sk ul fj or bra ek ström tyg hv ald".split(),
    "south": "ma ri lo ne ta vi co ña zu pe".split(),
    "east": "ка ми ро ва ну ст ль ди по же".split(),
}


def table(spark, rows, schema="doc_id long, text string"):
    """Create a DataFrame from tuples and a DDL schema string."""
    return frame(spark, rows, StructType.fromDDL(schema))


def with_conflicting_columns(df):
    """Add columns set to "extra" whose names may collide with an operator's internal columns."""
    extra_columns = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in df.columns
    ]
    return df.select("*", *(F.lit("extra").alias(name) for name in extra_columns))


def split_words(text) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def generate_words(rng: Random, num_words: int, language: str = "north") -> list[str]:
    """Generate ``num_words`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(rng: Random, num_words: int, language: str = "north") -> str:
    return " ".join(generate_words(rng, num_words, language))


def apply_random_edits(rng: Random, symbols, num_edits: int, alphabet) -> list:
    """Apply random insertions, deletions or substitutions, with new symbols from ``alphabet``."""
    symbols = list(symbols)
    for _ in range(num_edits):
        index = rng.randrange(len(symbols))
        num_deleted, num_inserted = rng.choice([(0, 1), (1, 0), (1, 1)])
        symbols[index : index + num_deleted] = rng.choices(alphabet, k=num_inserted)
    return symbols


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
