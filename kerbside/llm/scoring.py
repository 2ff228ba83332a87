"""Score every text in a corpus with language models trained on all or part of it.

A single pass over the corpus packs the texts into size-bounded blocks and counts each block's
events, such as a byte in its context. Counts are aggregated by owner partition. Each owner computes
the probability of every distinct event once and returns it to the blocks that contain the event.
A model is therefore a table that grows with the corpus, and is never collected or broadcast. Its
counts can be persisted, merged with those of other corpora, and used to score new texts.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from itertools import count
from typing import Protocol

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.llm.batches import split_text_batches
from kerbside.llm.columns import sanitise_text
from kerbside.llm.context_tree import ContextTree
from kerbside.llm.relay import FAN_IN, Entries, BlockExchange, Solver
from kerbside.llm.words import TokenisedTexts, distinct, mix64
from kerbside.scratch import staged

# Blocks are decompressed one slice at a time. Larger blocks mean fewer duplicated events.
BLOCK_BYTES = 32 << 20

# Slices share most of their events, so their counts are merged once this limit is exceeded.
_MAX_UNMERGED_SLICES = 4

# Per-row overhead in a block, excluding the text.
_ROW_BYTES = 64

# Each row of a packed block holds either a slice of its texts or the counts for one model.
_PACKED_BLOCK_SCHEMA = pa.schema(
    {"block": pa.int64(), "model": pa.int32()}
    | dict.fromkeys(["texts", "keys", "values"], pa.binary())
)


class Model(Protocol):
    """A model that computes a text's score from one value per event.

    Its ``repr`` identifies it in stored counts, so must include every setting that affects events.
    """

    columns: str

    def events(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit event keys in order and each text's event count (at least one)."""

    def route(self, keys: np.ndarray) -> np.ndarray:
        """Return a routing key per event key. Keys with interdependent values share one."""

    def fit(self, totals: DataFrame) -> Solver:
        """Collect the statistics all owners need from the ``totals`` of a ``BlockExchange``."""

    def describe(self, values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Compute the output ``columns`` from event values and per-text event counts."""


class WordCounts:
    """Baseline unigram model over words and an end-of-text token, with add-one smoothing.

    A token seen c times among N, of which V are distinct, has probability (c + 1) / (N + V + 1).
    ``base_score`` is the log10 probability of a text, and ``train_tokens`` is N. Words are
    identified by 64-bit hashes.
    """

    columns = "n_tokens long, n_known long, train_tokens long, base_score double"

    def __init__(self):
        self._tokens = self._distinct = 0

    def __repr__(self) -> str:
        return "WordCounts()"

    def events(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word hashes, with 0 marking the end of each text, and per-text token counts."""
        words = TokenisedTexts(texts)
        return np.insert(words.hashes, np.cumsum(words.counts), 0), words.counts + 1

    def route(self, keys: np.ndarray) -> np.ndarray:
        """Route each word by its own hash, since words need no co-location."""
        return keys

    def fit(self, totals: DataFrame) -> Solver:
        """Count total and distinct tokens. The solver maps each token to its count."""

        def count_tokens(group: pa.Table) -> pa.Table:
            [(_, counts)] = Entries.unpacked(group)
            return pa.table(
                {"tokens": [int(counts.sum())], "known": [np.count_nonzero(counts)]}
            )

        stats_df = totals.groupBy("owner").applyInArrow(
            count_tokens, "tokens long, known long"
        )
        self._tokens, self._distinct = (
            total or 0 for total in stats_df.groupBy().sum().first()
        )
        return lambda tokens: tokens.values

    def describe(self, values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Compute the output ``columns`` from token frequencies and per-text token counts."""
        starts = np.cumsum(sizes) - sizes
        n_known = np.add.reduceat(values > 0, starts, dtype=np.int64)
        log_probs = np.log10((values + 1) / (self._tokens + self._distinct + 1))
        return [
            sizes,
            n_known,
            np.full(len(sizes), self._tokens),
            np.add.reduceat(log_probs, starts),
        ]


def count_events(
    documents: DataFrame,
    models: Sequence[Model] = (ContextTree(),),
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Return the event counts for ``models`` as a table to persist and pass as ``learnt``.

    Each row holds a ``model`` name and a packed subset of its events and counts. Union these tables
    to combine corpora. Only ``text`` is read, following the same rules as ``score_texts``.
    """
    texts_df = documents.select(F.lit(None).alias("doc_id"), "text")
    blocks_df = _build_blocks(texts_df, True, models, block_bytes, fan_in)
    n_blocks = blocks_df.where("model = 0").count()

    def aggregate_counts(model_index: int, model: Model) -> DataFrame:
        totals_df = BlockExchange(
            _counts(blocks_df, model_index), n_blocks, model.route, fan_in
        ).totals
        return totals_df.select(F.lit(repr(model)).alias("model"), "keys", "values")

    return reduce(DataFrame.union, map(aggregate_counts, count(), models))


def score_texts(
    documents: DataFrame,
    train_filter: Column | bool = True,
    models: Sequence[Model] = (ContextTree(),),
    block_bytes: int = BLOCK_BYTES,
    fan_in: int = FAN_IN,
    learnt: DataFrame | None = None,
) -> DataFrame:
    """Score each row, returning ``doc_id``, ``held_out`` and the columns of all ``models``.

    Models are trained on rows where ``train_filter`` is true, and the rest are held out. Training
    starts from ``learnt``, the output of ``count_events`` for the same models, so one corpus can be
    used to score others without being reread. Texts are processed in full, with A-Z lowercased.

    Null text is treated as empty, and empty text is scored on its end-of-text event. IDs may be
    null. Duplicate rows each count towards training and each get an output row with the same score.
    Other columns are ignored, and empty input returns no rows.
    """
    stored_blocks = (
        {} if learnt is None else dict(learnt.groupBy("model").count().collect())
    )
    if stored_blocks and (missing := set(map(repr, models)) - stored_blocks.keys()):
        raise ValueError(
            f"the learnt counts are for {sorted(stored_blocks)}, not {sorted(missing)}"
        )
    blocks_df = _build_blocks(documents, train_filter, models, block_bytes, fan_in)
    n_blocks = blocks_df.where("model = 0").count()

    def compute_event_values(model_index: int, model: Model) -> DataFrame:
        counts_df = _counts(blocks_df, model_index)
        if stored_blocks:
            # Add stored counts as blocks without texts, using negative IDs to avoid collisions.
            block_id = F.bitwise_not(F.shiftrightunsigned(F.xxhash64("keys"), 1))
            stored_df = learnt.where(F.col("model") == repr(model))
            counts_df = counts_df.union(stored_df.select(block_id, "keys", "values"))
        exchange = BlockExchange(
            counts_df, n_blocks + stored_blocks.get(repr(model), 0), model.route, fan_in
        )
        responses_df = exchange.answers(model.fit(exchange.totals)).where("sender >= 0")
        return responses_df.withColumn("model", F.lit(model_index))

    grouped_responses = reduce(
        DataFrame.union, map(compute_event_values, count(), models)
    ).groupBy("sender")
    schema_ddl = ", ".join(
        ["doc_id long, held_out boolean", *(model.columns for model in models)]
    )
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    grouped_texts = (
        blocks_df.where("model IS NULL").select("block", "texts").groupBy("block")
    )
    return grouped_texts.cogroup(grouped_responses).applyInArrow(
        lambda block, responses: _score_block(block, responses, models, schema),
        schema_ddl,
    )


def _build_blocks(
    documents: DataFrame,
    train_filter: Column | bool,
    models: Sequence[Model],
    block_bytes: int,
    fan_in: int,
) -> DataFrame:
    if block_bytes < 1 or fan_in < 2:
        raise ValueError("block_bytes must be positive, and fan_in at least 2")
    texts_df = documents.select(
        F.col("doc_id").cast("long"),
        (~F.coalesce(F.lit(train_filter), F.lit(False))).alias("held_out"),
        sanitise_text().alias("text"),
    )
    pack = partial(_pack_partition, models=models, block_bytes=block_bytes)
    return staged(texts_df.mapInArrow(pack, from_arrow_schema(_PACKED_BLOCK_SCHEMA)))


def _counts(blocks_df: DataFrame, model_index: int) -> DataFrame:
    return blocks_df.where(F.col("model") == model_index).select(
        "block", "keys", "values"
    )


def _pack_partition(
    batches: Iterable[pa.RecordBatch], models: Sequence[Model], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Stream a partition into size-bounded blocks, so skewed keys or texts cannot inflate one."""
    slices = split_text_batches(batches)
    for block_id in count(TaskContext.get().partitionId() << 32):
        counts_by_model, size = [[] for _ in models], 0
        while size < block_bytes and (batch := next(slices, None)) is not None:
            batch = batch.set_column(2, "text", pc.ascii_lower(batch["text"]))
            for model, counts in zip(models, counts_by_model):
                counts.append(_count(batch, model))
                if len(counts) > _MAX_UNMERGED_SLICES:
                    counts[:] = [Entries.sum_of(counts)]
            size += batch["text"].nbytes + _ROW_BYTES * len(batch)
            yield pa.RecordBatch.from_pylist(
                [{"block": block_id, "texts": _compress(batch)}], _PACKED_BLOCK_SCHEMA
            )
        if not size:
            return
        for model_index, counts in enumerate(counts_by_model):
            row = {"block": block_id, "model": model_index} | Entries.sum_of(
                counts
            ).packed()
            yield pa.RecordBatch.from_pylist([row], _PACKED_BLOCK_SCHEMA)


def _count(batch: pa.RecordBatch, model: Model) -> Entries:
    """Count events in the training rows. Events seen only in held-out rows get a count of 0."""
    keys, sizes = model.events(batch["text"])
    held_out = np.repeat(batch["held_out"].to_numpy(zero_copy_only=False), sizes)
    train_counts = np.unique(keys[~held_out], return_counts=True)
    held_out_keys = distinct(keys[held_out])
    return Entries.sum_of(
        [
            Entries(*train_counts),
            Entries(held_out_keys, np.zeros(len(held_out_keys), int)),
        ]
    )


def _compress(batch: pa.RecordBatch) -> bytes:
    output = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd")
    with pa.ipc.new_stream(output, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return output.getvalue().to_pybytes()


def _score_block(
    block: pa.Table, responses: pa.Table, models: Sequence[Model], schema: pa.Schema
) -> pa.Table:
    lookups = []
    for model_index in range(len(models)):
        entries = Entries.unpacked(
            responses.filter(pc.equal(responses["model"], model_index))
        )
        keys, values = map(np.concatenate, zip(*entries))
        lookups.append((pd.Index(mix64(keys)), values))
    scored_batches = []
    for compressed in block["texts"]:
        batch = pa.ipc.open_stream(compressed.as_buffer()).read_next_batch()
        columns = [batch["doc_id"], batch["held_out"]]
        for model, (index, values) in zip(models, lookups):
            keys, sizes = model.events(batch["text"])
            columns += model.describe(values[index.get_indexer(mix64(keys))], sizes)
        scored_batches.append(pa.record_batch(columns, schema=schema))
    return pa.Table.from_batches(scored_batches)
