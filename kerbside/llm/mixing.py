"""Mix sources to target weights using weighted fair queueing (Demers et al., 1989).

Each source is a queue of its documents in shuffled order. A document's virtual finish time is its
source's cumulative word count divided by the source's share of the mix. Sorting by finish time
interleaves the sources so that every prefix of the mix also has the target proportions, and the
mix is cut off at the budget. Rows are processed with built-in Spark functions only.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.columns import unique_column_name, word_count
from kerbside.operators.ranking import number_rows
from kerbside.operators.skew import Lookup
from kerbside.scratch import staged


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Return a ``SourceMix`` weight expression that assigns ``weights`` to sources round-robin."""
    return F.get(
        F.lit(list(weights)), ((F.col("source_no") - 1) % len(weights)).cast("int")
    )


class SourceMix:
    """A weighted mix of ``documents`` with ``doc_id``, ``source`` and ``text``. Sizes are in words.

    ``weight`` is an expression over ``source``, ``source_size`` and ``source_no``, for example
    ``F.pow("source_size", 0.7)``. ``source_no`` numbers the sources from 1 in code point order,
    nulls last. A total of ``budget`` times the corpus size is allocated in proportion to weight. No
    document is sampled more than ``max_epochs`` times; a source's shortfall is redistributed among
    the others by weight.

    Documents are never truncated, and each source ends within one document of its target. The mix
    is deterministic for the same rows and ``seed``, regardless of partitioning.

    Null is treated as a separate source. Sources with a null or non-positive weight are excluded. A
    document with null or blank text has size 0 and is never sampled. Duplicate rows and rows with a
    null id are ordinary documents. Ties in finish time are broken by source. Empty input gives an
    empty mix. Other columns only break ties between rows with the same id, source and text.
    """

    def __init__(
        self,
        documents: DataFrame,
        weight: Column,
        budget: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ):
        if budget < 0 or max_epochs < 1:
            raise ValueError(
                "budget must not be negative, and max_epochs must be at least 1"
            )
        self._documents = documents
        self._max_epochs = max_epochs
        self._draw = F.xxhash64(F.lit(seed), "doc_id", "source", "text")
        # Together with the seeded hash above, this distinguishes rows that differ in any column.
        self._rest = F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
        derived_cols = (
            self._draw.alias("draw"),
            self._rest.alias("rest"),
            word_count().alias("size"),
        )
        doc_sizes = staged(documents.select("doc_id", "source", *derived_cols))
        sources = number_rows(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
            [F.asc_nulls_last("source")],
            "source_no",
        ).withColumn("weight", F.greatest(weight.cast("double"), F.lit(0.0)))
        self._budget = budget * (sources.agg(F.sum("source_size")).first()[0] or 0)
        self._queues = staged(
            _queues(doc_sizes, _with_targets(sources, self._budget, max_epochs))
        )

    def schedule(self) -> DataFrame:
        """Return one row for each time a document is sampled.

        The columns are ``doc_id``, ``source``, ``size``, zero-based ``epoch``, ``finish_time`` and
        ``mix_offset``, the number of words preceding the document in the mix.
        """
        return self._served().select(
            "doc_id", "source", "size", "epoch", "finish_time", "mix_offset"
        )

    def shares(self) -> DataFrame:
        """Return one row per document, whether sampled or not.

        The columns are ``doc_id``, ``size``, ``source_size``, the source's ``target``, ``taken``
        (words sampled across all epochs) and ``source``.
        """
        join_keys = ["source_no", "sent", "size"]
        sampled_sizes = (
            self._served().groupBy(*join_keys).agg(F.sum("size").alias("taken"))
        )
        return self._queues.join(sampled_sizes, join_keys, "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "source",
        )

    def rows(self) -> DataFrame:
        """Return the documents with all their columns, once for each time they are sampled.

        ``epoch`` and ``mix_offset`` are added or replaced. Sort by ``mix_offset`` for mix order.
        """
        # Using plain columns as the key lets deduplication and the join share one shuffle.
        hash_col, tiebreak_col = join_keys = [
            unique_column_name(self._documents, name) for name in ("draw", "rest")
        ]
        added_cols = ["epoch", "mix_offset"]
        scheduled = (
            self._served()
            .select("draw", "rest", *added_cols)
            .toDF(*join_keys, *added_cols)
        )
        return (
            self._documents.select(
                "*", self._draw.alias(hash_col), self._rest.alias(tiebreak_col)
            )
            .drop(*added_cols)
            .dropDuplicates(join_keys)
            .join(scheduled, join_keys)
            .drop(*join_keys)
        )

    def _served(self) -> DataFrame:
        """Return the queue entries that are scheduled within the budget."""
        size, target = F.col("size"), F.col("target")
        cumulative_size = F.col("epoch") * F.col("source_size") + F.col("sent")
        candidates = (
            self._queues.withColumn(
                "epoch", F.explode(F.lit(list(range(self._max_epochs))))
            )
            .filter((size > 0) & (cumulative_size - size < target))
            .withColumn("finish_time", cumulative_size / (target / self._budget))
        )
        order_cols = ["finish_time", "source_no", "epoch", "sent"]
        return (
            _with_running_total(candidates, order_cols, "size", "mixed")
            .filter(F.col("mixed") <= self._budget)
            .withColumn("mix_offset", F.col("mixed") - size)
        )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` by water-filling until the budget or all sources are exhausted."""
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_exhausted = (weight > 0) & (capacity <= weight * words_per_weight)
        allocated, remaining_weight = sources.agg(
            F.sum(F.when(is_exhausted, capacity).otherwise(0)),
            F.sum(F.when(~is_exhausted, weight)),
        ).first()
        if (
            not remaining_weight
            or (budget - allocated) / remaining_weight <= words_per_weight
        ):
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = (budget - allocated) / remaining_weight


def _queues(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Add source statistics and ``sent``, the inclusive running word count within each source."""
    # Wrap the source in a struct to make the join null-safe.
    source_key = F.struct("source").alias("source_key")
    source_stats = _with_running_total(
        sources, ["source_no"], "source_size", "source_end"
    ).select(source_key, "source_no", "source_size", "source_end", "target")
    queued = (
        Lookup(source_stats, ["source_key"])
        .join(doc_sizes.select("*", source_key))
        .drop("source_key")
    )
    source_offset = F.col("source_end") - F.col("source_size")
    return (
        _with_running_total(queued, ["source_no", "draw", "rest"], "size", "sent")
        .withColumn("sent", F.col("sent") - source_offset)
        .drop("source_end")
    )


def _with_running_total(
    df: DataFrame, order_cols: list[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the inclusive running total of ``value_col`` ordered by ``order_cols``.

    Range partitioning spreads the rows evenly, so a large source spans many tasks. Each partition
    then adds its local running total to the sum of the preceding partitions.
    """
    partitioned = staged(
        df.repartitionByRange(*order_cols).withColumn(
            "range_no", F.spark_partition_id()
        )
    )
    totals = dict(partitioned.groupBy("range_no").agg(F.sum(value_col)).collect())
    offsets = [0, *accumulate(totals.get(i, 0) for i in range(max(totals, default=0)))]
    offset = F.get(F.from_json(F.lit(str(offsets)), "array<bigint>"), "range_no")
    window = (
        Window.partitionBy("range_no")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    repartitioned = partitioned.repartitionById(len(offsets), "range_no")
    return repartitioned.withColumn(
        output_col, offset + F.sum(value_col).over(window)
    ).drop("range_no")
