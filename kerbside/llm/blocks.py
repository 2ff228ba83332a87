"""Partition a corpus into size-bounded blocks and compute corpus-wide n-gram frequencies."""

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.llm.columns import sanitise_text, text_digest
from kerbside.llm.tally import PARCELS, NgramCounter
from kerbside.operators.skew import Lookup
from kerbside.scratch import staged

# A task needs about 30x the block size in memory. Larger blocks store their counts more compactly.
BLOCK_BYTES = 4 << 20

# Sentinel that makes null ids sort last.
LAST_ID = 2**63 - 1

# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 64

# Maps a block's n-gram hashes to the number of distinct texts that contain each n-gram.
FrequencyLookup = Callable[[np.ndarray], np.ndarray]


class TextBlocks:
    """Hash-partition ``documents`` into blocks of about ``block_bytes``, co-locating duplicates.

    ``texts`` has ``block``, ``digest``, ``text``, ``id`` and ``rows``, the number of input rows
    each row represents. A hot text, one whose duplicates would fill a quarter of a block, appears
    only once, with its lowest id. ``members`` has the ``doc_id`` and ``digest`` of every input row.
    All passes over the blocks within one query reuse the same shuffle.
    """

    def __init__(self, documents: DataFrame, block_bytes: int = BLOCK_BYTES):
        doc_id = F.col("doc_id").cast("long")
        digest = text_digest().alias("digest")
        row_bytes = F.zeroifnull(F.octet_length("text")).cast("long") + _ROW_BYTES
        sizes_df = staged(documents.select(doc_id, digest, row_bytes.alias("bytes")))
        self.members = sizes_df.drop("bytes")
        total_bytes = sizes_df.agg(F.sum("bytes")).first()[0] or 0
        num_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        self._count = max(ceil(total_bytes / block_bytes), num_partitions)

        comparable_id = F.coalesce(doc_id, F.lit(LAST_ID)).alias("id")
        hot_digests = Lookup(
            sizes_df.groupBy("digest", comparable_id)
            .agg(F.count("*").alias("rows"), F.sum("bytes").alias("bytes"))
            .groupBy("digest")
            .agg(
                F.min("id").alias("first_id"),
                F.min_by("rows", "id").alias("rows"),
                F.sum("bytes").alias("bytes"),
            )
            .filter(F.col("bytes") > block_bytes / 4)
            .drop("bytes"),
            ["digest"],
        )
        df = documents.select(digest, sanitise_text().alias("text"), comparable_id)
        self._crowded = hot_digests.join(df)
        is_first = F.col("id") == F.col("first_id")
        is_repeated = F.col("rows") > 1
        single_df = hot_digests.join(df, "left").filter(
            F.isnull("rows") | (is_first & ~is_repeated)
        )
        deduped_df = self._crowded.filter(is_first & is_repeated).distinct()
        block = F.pmod(F.xxhash64("digest"), F.lit(self._count)).cast("int")
        self.texts = (
            single_df.fillna(1, ["rows"])
            .union(deduped_df)
            .drop("first_id")
            .withColumn("block", block)
        )

    def left_out(self) -> DataFrame:
        """Return the ``id`` and ``text`` of the hot-text duplicates excluded from the blocks."""
        return self._crowded.filter(F.col("id") > F.col("first_id")).select(
            "id", "text"
        )

    def meet(
        self, df: DataFrame, func: Callable[[pa.Table, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Cogroup the texts with ``df`` by ``block`` and apply ``func`` to each group."""
        return (
            self.texts.groupBy("block")
            .cogroup(df.groupBy("block"))
            .applyInArrow(func, schema)
        )

    def with_frequencies(
        self,
        extract_ngrams: Callable[[pa.ChunkedArray], list[np.ndarray]],
        func: Callable[[pa.Table, FrequencyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count n-grams, then apply ``func`` to each deduplicated block and its frequency lookup.

        ``extract_ngrams`` returns the distinct 64-bit n-gram hashes of each input text.
        """
        counter = NgramCounter(self._count)

        def count_ngrams(block: pa.Table) -> pa.Table:
            hashes = np.concatenate(extract_ngrams(deduplicate_block(block)["text"]))
            return counter.report(block["block"][0].as_py(), hashes)

        def process_block(block: pa.Table, counts: pa.Table) -> pa.Table:
            return func(deduplicate_block(block), partial(counter.frequencies, counts))

        counts_df = counter.answers(
            self.texts.groupBy("block").applyInArrow(count_ngrams, PARCELS)
        )
        return self.meet(
            counts_df.withColumn("block", F.col("sender")), process_block, schema
        )


def deduplicate_block(block: pa.Table) -> pa.Table:
    """Return the lowest-id row for each distinct text in a block, sorted by id and digest."""
    order = pc.sort_indices(
        block, [("id", "ascending"), ("digest", "ascending")]
    ).to_numpy()
    digest_codes = (
        block["digest"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    return block.take(
        order[np.sort(np.unique(digest_codes[order], return_index=True)[1])]
    )
