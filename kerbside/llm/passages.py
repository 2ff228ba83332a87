"""Cross-document passage deduplication using sharded Aho-Corasick automata.

1. Count cheap fingerprints across the corpus to find candidate duplicate word windows.
2. Group the candidates by full hash to confirm duplicates and find the first document with each.
3. Merge consecutive windows into passages and extract their text from that first document.
4. Treat each block of documents as a shard, which builds automata from its confirmed passages and
   scans all its documents to locate every occurrence.

Each automaton therefore fits in one task, and documents are only scanned by their own shard's
automata. Matching uses the actual words, so a hash collision cannot cause a false removal.
"""

import re
from collections.abc import Iterable
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.batches import slice_by_size
from kerbside.llm.blocks import (
    BLOCK_BYTES,
    LAST_ID,
    FrequencyLookup,
    TextBlocks,
    deduplicate_block,
)
from kerbside.llm.columns import word_count
from kerbside.llm.words import TokenisedTexts, mix64

# Pattern characters per automaton, at about 70 bytes each. Larger shards build several in sequence.
AUTOMATON_CHARS = 1 << 20

# Maximum windows per passage. Longer passages are matched as overlapping chunks.
PASSAGE_WINDOWS = 2048

# A window's fingerprint is the minimum hash of this many shorter n-grams within it. Adjacent windows
# usually share it, so there are only a third as many fingerprints to count as windows.
_WINNOWING = 5

_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_WORD_AND_GAP = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a lower id.

    Words are matched exactly, ignoring the whitespace between them, and always against the original
    input rather than the deduplicated text. Returns one row per input row, with ``doc_id``,
    ``n_words``, ``n_removed``, ``removed_spans`` (0-based word offsets, ``start`` inclusive and
    ``end`` exclusive) and the remaining ``text`` with its formatting preserved.

    Null text is treated as empty. Texts shorter than the window are kept, as are passages repeated
    only within one document or across rows with the same id. Null ids sort last. Texts may be of
    any length, empty input produces no rows, and other columns are not read.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    blocks = TextBlocks(documents, block_bytes)
    cleaned = blocks.meet(
        find_repeated_passages(blocks, window),
        partial(_remove_occurrences, window=window),
        "id long, rows long, n_words long, n_removed long,"
        " removed_spans array<struct<start: long, end: long>>, text string",
    )
    return (
        cleaned.withColumn(
            "id", F.explode(F.array_repeat("id", F.col("rows").cast("int")))
        )
        .drop("rows")
        .unionByName(_clear_duplicate_texts(blocks.left_out(), window))
        .withColumn("id", F.nullif("id", F.lit(LAST_ID)))
        .withColumnRenamed("id", "doc_id")
    )


def find_repeated_passages(blocks: TextBlocks, window: int) -> DataFrame:
    """Return each ``passage`` to search for in a ``block``, with the ``first_id`` containing it."""
    candidates = blocks.with_frequencies(
        partial(_fingerprint_sets, window=window),
        partial(_find_candidate_windows, window=window),
        "hash long, first_id long, last_id long, block int, place int, phrase int",
    )
    # Partitions are bounded: a hash has at most one row per block, and a phrase fits in one document.
    hash_window = Window.partitionBy("hash").orderBy("first_id", "block")
    origin = F.first(F.struct("first_id", "block", "place")).over(hash_window)
    confirmed = (
        candidates.withColumn("origin", origin)
        .filter(F.col("origin.first_id") < F.col("last_id"))
        .select(
            "block",
            "phrase",
            F.col("origin.block").alias("origin"),
            (F.col("origin.place") - F.col("place")).alias("shift"),
            "origin.first_id",
            "origin.place",
        )
    )
    alignment_keys = ["block", "phrase", "origin", "first_id", "shift"]
    run_id = F.col("place") - F.row_number().over(
        Window.partitionBy(*alignment_keys).orderBy("place")
    )
    requests = (
        confirmed.withColumn("run", run_id)
        .groupBy(*alignment_keys, "run", F.floor(F.col("place") / PASSAGE_WINDOWS))
        .agg(F.min("place").alias("start"), (F.max("place") + window).alias("end"))
        .select("block", "origin", "start", "end")
    )
    # Extract each passage once from its source block, however many blocks request it.
    passages = blocks.meet(
        requests.select(F.col("origin").alias("block"), "start", "end").distinct(),
        _extract_passages,
        "origin int, start int, end int, first_id long, passage string",
    )
    # Every request has a match. An inner join would add filters and shuffle ``requests`` twice.
    block_passages = requests.join(passages, ["origin", "start", "end"], "left")
    return block_passages.select("block", "first_id", "passage")


def _clear_duplicate_texts(copies: DataFrame, window: int) -> DataFrame:
    """Build output rows for exact duplicates, clearing texts with at least ``window`` words."""
    n_words = F.col("n_words")
    is_removed = n_words >= window
    full_span = F.struct(F.lit(0).cast("long").alias("start"), n_words.alias("end"))
    return copies.withColumn("n_words", word_count()).withColumns(
        {
            "n_removed": F.when(is_removed, n_words).otherwise(0),
            "removed_spans": F.array_repeat(full_span, is_removed.cast("int")),
            "text": F.when(is_removed, "").otherwise(F.col("text")),
        }
    )


def _window_fingerprints(words: TokenisedTexts, window: int) -> np.ndarray:
    num_ngrams = min(_WINNOWING, (window + 1) // 2)
    ngrams = words.ngrams(window - num_ngrams + 1)
    min_hashes = ngrams.copy()
    for offset in range(1, num_ngrams):
        np.minimum(min_hashes[:-offset], ngrams[offset:], out=min_hashes[:-offset])
    return mix64(min_hashes)


def _fingerprint_sets(texts: pa.ChunkedArray, window: int) -> list[np.ndarray]:
    words = TokenisedTexts(texts)
    return words.sets(_window_fingerprints(words, window), words.has_room(window))


def _find_candidate_windows(
    block: pa.Table, frequencies: FrequencyLookup, window: int
) -> pa.Table:
    """Return a block's distinct candidate windows, each with the offset (``place``) it first occurs at.

    Windows are grouped by ``phrase``, a run of windows that always occur together in this block.
    A passage within a phrase therefore matches wherever any of its windows occurs.
    """
    words = TokenisedTexts(block["text"])
    is_candidate = frequencies(_window_fingerprints(words, window)) > 1
    offsets = np.flatnonzero(is_candidate & words.has_room(window))
    ids = block["id"].to_numpy()[words.owners[offsets]]
    hashes, first_indices, inverse = np.unique(
        words.ngrams(window)[offsets], return_index=True, return_inverse=True
    )
    last_ids = ids[first_indices]
    np.maximum.at(last_ids, inverse, ids)

    # Each run of candidates maps to a run of first occurrences. Split phrases at both of its ends.
    source_offsets = offsets[first_indices][inverse]
    is_run_start = words.positions[offsets] == 0
    is_run_start |= (np.diff(offsets, prepend=-2) != 1) | (
        np.diff(source_offsets, prepend=-2) != 1
    )
    boundaries = np.zeros(len(words) + 1, bool)
    boundaries[source_offsets[is_run_start]] = boundaries[
        source_offsets[np.roll(is_run_start, -1)] + 1
    ] = True
    return pa.table(
        {
            "hash": hashes.view(np.int64),
            "first_id": ids[first_indices],
            "last_id": last_ids,
            "block": np.full(len(first_indices), block["block"][0].as_py(), np.int32),
            "place": offsets[first_indices].astype(np.int32),
            "phrase": np.cumsum(boundaries, dtype=np.int32)[offsets[first_indices]],
        }
    ).sort_by("place")


def _extract_passages(block: pa.Table, requests: pa.Table) -> pa.Table:
    """Extract each requested word range ``[start, end)`` from a block, joined by single spaces."""
    block = deduplicate_block(block)
    words = TokenisedTexts(block["text"])
    starts = requests["start"].to_numpy()
    byte_ranges = zip(words.starts[starts], words.ends[requests["end"].to_numpy() - 1])
    passages = [
        b" ".join(words.content[start:end].split()) for start, end in byte_ranges
    ]
    return pa.table(
        {
            "origin": requests["block"],
            "start": requests["start"],
            "end": requests["end"],
            "first_id": block["id"].take(words.owners[starts]),
            "passage": pa.array(passages, pa.string()),
        }
    )


def _remove_occurrences(block: pa.Table, passages: pa.Table, window: int) -> pa.Table:
    """Find and remove repeated ``passages`` in a block's texts using Aho-Corasick automata.

    A duplicate of an earlier text is treated as a single match spanning the whole text.
    """
    texts = block["text"].cast(pa.large_binary()).to_pylist()
    ids = block["id"].to_pylist()
    # Surround every word with spaces so that matches align with word boundaries.
    padded_texts = [b" ".join([b"", *text.split(), b""]).decode() for text in texts]
    patterns = [f" {passage} " for passage in passages["passage"].to_pylist()]
    first_ids = passages["first_id"].to_pylist()
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(zip(ids, padded_texts), reverse=True)
    }
    matches_per_doc = [
        (
            [(0, len(text) - 1)]
            if min_id_by_text[text] < doc_id and text.count(" ") > window
            else []
        )
        for doc_id, text in zip(ids, padded_texts)
    ]
    for batch in slice_by_size([len(pattern) for pattern in patterns], AUTOMATON_CHARS):
        automaton = ahocorasick.Automaton()
        for pattern, first_id in zip(patterns[batch], first_ids[batch]):
            automaton.add_word(pattern, (first_id, len(pattern) - 1))
        automaton.make_automaton()
        for text, doc_id, matches in zip(padded_texts, ids, matches_per_doc):
            for end, (first_id, length) in automaton.iter(text):
                if first_id < doc_id:
                    matches.append((end - length, end))
    spans = [
        _word_spans(text, matches)
        for text, matches in zip(padded_texts, matches_per_doc)
    ]
    return pa.table(
        {
            "id": block["id"],
            "rows": block["rows"],
            "n_words": [text.count(" ") - 1 for text in padded_texts],
            "n_removed": [
                sum(end - start for start, end in doc_spans) for doc_spans in spans
            ],
            "removed_spans": pa.array(spans, _SPANS),
            "text": pa.array(map(_remove_spans, texts, spans), pa.string()),
        }
    )


def _word_spans(
    padded_text: str, matches: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Merge overlapping space-delimited matches and convert character offsets to word offsets."""
    bounds = []
    for start, end in sorted(matches):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], end)
        else:
            bounds += start, end
    word_offsets = np.cumsum(
        [padded_text.count(" ", a, b) for a, b in zip([0, *bounds], bounds)]
    ).tolist()
    return list(zip(word_offsets[::2], word_offsets[1::2]))


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """Remove the words in ``spans``, along with their trailing whitespace."""
    if not spans:
        return text
    words = _WORD_AND_GAP.findall(text)
    for start, end in reversed(spans):
        del words[start:end]
    return b"".join(words).rstrip()
