"""Detect benchmark contamination using approximate passage matching with a q-gram filter.

A benchmark within the size limit is broadcast, and the corpus is scanned once without a shuffle. A
larger one is joined to the corpus on q-grams, with hits counted per band in the same way. Both
plans verify candidates with ``quotations`` and return the same matches.
"""

import logging
from collections.abc import Iterator
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.batches import annotate, split_text_batches
from kerbside.llm.columns import sanitise_text, unique_column_name, text_digest
from kerbside.llm.quotations import PassageMatcher, MatchTolerance, normalised
from kerbside.operators.skew import Lookup, skew_join
from kerbside.scratch import staged

log = logging.getLogger(__name__)

# Maximum benchmark size to broadcast, in characters. Each task's index uses ten bytes per character.
BROADCAST_CHARS = 16_000_000

_MATCH_SCHEMA = (
    "struct<item_id: long, coverage: double, edits: int, start: int, end: int>"
)


def flag_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    broadcast_chars: int = BROADCAST_CHARS,
) -> DataFrame:
    """Add ``contaminated`` and ``matches`` columns, given a benchmark of ``item_id`` and ``text``.

    Each match holds the ``item_id``, the fraction of its passages found (``coverage``), the edit
    distance of the closest one (``edits``), and their ``start`` and ``end`` offsets in the text,
    accurate to within the edit distance. If a passage occurs more than once, the closest occurrence
    is used, with ties going to the first.

    Each row's result depends only on its full text, so duplicate rows get the same result and ids
    may be null. Null and blank texts match nothing, and benchmark items are deduplicated. The
    number of ``unsearchable_items`` is logged as a warning. Existing output columns are replaced.
    An empty corpus gives an empty result, and an empty benchmark flags nothing.
    """
    annotated = _with_matches(
        documents, benchmark, tolerance, broadcast_chars, "matches"
    )
    return annotated.withColumn("contaminated", F.size("matches") > 0)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance = MatchTolerance(),
    broadcast_chars: int = BROADCAST_CHARS,
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag, keeping the input columns."""
    matches_col = unique_column_name(documents, "matches")
    annotated = _with_matches(
        documents, benchmark, tolerance, broadcast_chars, matches_col
    )
    return annotated.where(F.size(matches_col) == 0).drop(matches_col)


def unsearchable_items(
    benchmark: DataFrame, tolerance: MatchTolerance = MatchTolerance()
) -> DataFrame:
    """Return ``item_id`` and ``text`` for items that are null or too short to show contamination."""
    return _items(benchmark).where(F.length("item") < tolerance.min_chars).drop("item")


def _items(benchmark: DataFrame) -> DataFrame:
    return _with_normalised_text(
        benchmark.select(F.col("item_id").cast("long"), "text"), "item"
    )


def _with_normalised_text(df: DataFrame, output_col: str) -> DataFrame:
    return annotate(
        df,
        lambda texts: zip(map(normalised, texts.to_pylist())),
        f"{output_col} string",
    )


def _with_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    tolerance: MatchTolerance,
    limit: int,
    output_col: str,
) -> DataFrame:
    items = staged(_items(benchmark).drop("text").distinct())
    is_searchable = F.length("item") >= tolerance.min_chars
    total_chars, n_skipped = items.agg(
        F.sum(F.length("item")), F.count_if(~is_searchable)
    ).first()
    if n_skipped:
        log.warning(
            "%d benchmark items are too short to search; see unsearchable_items",
            n_skipped,
        )
    if (total_chars or 0) <= limit:
        search = _BroadcastSearch(items.where(is_searchable), tolerance)
        annotated = annotate(documents, search, f"{output_col} array<{_MATCH_SCHEMA}>")
    else:
        digest_col = unique_column_name(documents, "digest")
        matches = _search_by_join(documents, items.where(is_searchable), tolerance)
        matches_by_digest = (
            matches.groupBy("digest")
            .agg(F.collect_set("match"))
            .toDF(digest_col, output_col)
        )
        annotated = (
            Lookup(matches_by_digest, [digest_col], entries=F.size(output_col))
            .join(
                documents.drop(output_col).withColumn(digest_col, text_digest()), "left"
            )
            .withColumn(output_col, F.coalesce(output_col, F.array()))
            .drop(digest_col)
        )
    return annotated.withColumn(output_col, F.sort_array(F.array_distinct(output_col)))


class _BroadcastSearch:
    """Search texts against broadcast benchmark items, building the index once per task."""

    def __init__(self, items: DataFrame, tolerance: MatchTolerance):
        self._items = items.sparkSession.sparkContext.broadcast(
            list(map(tuple, items.collect()))
        )
        self._tolerance = tolerance

    @cached_property
    def _matcher(self) -> PassageMatcher:
        return PassageMatcher(self._items.value, self._tolerance)

    def __call__(self, texts: pa.Array) -> Iterator[tuple]:
        return zip(self._matcher.match(texts))


def _search_by_join(
    documents: DataFrame, items: DataFrame, tolerance: MatchTolerance
) -> DataFrame:
    """Verify text-item pairs sharing enough q-grams in a band; return ``digest`` and ``match``."""
    texts = documents.select(
        text_digest().alias("digest"), sanitise_text().alias("text")
    )
    texts = staged(_with_normalised_text(texts.dropDuplicates(["digest"]), "letters"))
    items = staged(
        annotate(
            items.withColumnRenamed("item", "text"),
            lambda item_texts: map(tolerance.pattern, item_texts.to_pylist()),
            "letters string, length int, budget int, needed int",
        ).withColumn("item_key", text_digest())
    )

    def explode_qgrams(df: DataFrame, offset_col: str, *keep_cols: str) -> DataFrame:
        qgrams = F.regexp_extract_all("letters", F.lit(f"(?=(.{{{tolerance.q}}}))."))
        return df.select(*keep_cols, F.posexplode(qgrams).alias(offset_col, "gram"))

    padded = texts.withColumn("letters", F.concat(F.lit(" "), "letters", F.lit(" ")))
    hits = skew_join(
        explode_qgrams(padded, "position", "digest"),
        explode_qgrams(items, "place", "item_key", "needed"),
        ["gram"],
    )
    diagonal_bucket = F.floor((F.col("position") - F.col("place")) / tolerance.reach)
    candidates = staged(
        hits.withColumn(
            "band", F.explode(F.array(diagonal_bucket, diagonal_bucket - 1))
        )
        .groupBy("digest", "item_key", "band", "needed")
        .count()
        .where("count >= needed")
        .select("digest", "item_key")
        .distinct()
    )
    item_lookup = items.select("item_key", "item_id", F.col("text").alias("item"))
    pairs = skew_join(candidates, item_lookup, ["item_key"])
    pairs = skew_join(pairs, texts.drop("letters"), ["digest"], probe=candidates)
    schema = StructType.fromDDL(f"digest binary, match {_MATCH_SCHEMA}")
    arrow_schema = to_arrow_schema(schema)

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            columns = batch.to_pydict()
            matcher = PassageMatcher(
                list(set(zip(columns["item_id"], columns["item"]))), tolerance
            )
            text_by_digest = dict(zip(columns["digest"], columns["text"]))
            results = zip(
                text_by_digest, matcher.match(pa.array(text_by_digest.values()))
            )
            rows = [
                {"digest": digest, "match": match}
                for digest, matches in results
                for match in matches
            ]
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return pairs.mapInArrow(verify_candidates, schema)
