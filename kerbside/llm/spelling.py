"""Group spelling variants by mapping rare words to frequent words at edit distance 1.

Neighbouring pairs are the paths through a composition of the vocabulary's minimal acceptor, a
single-edit transducer, and the acceptor again. No task needs to hold the full vocabulary. Two
neighbours match outside the half where they first differ, so the acceptor has one initial state per
*frame* (a length plus the prefix and suffix around a half) and reads only that half. Initial states
are partitioned across tasks, and each task minimises, composes and enumerates the part reachable
from its states. Oversized frames are split into frames around shorter segments.
"""

from collections.abc import Callable
from functools import reduce
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.automata import Acceptor, Composition, Transition
from kerbside.llm.columns import sanitise_text
from kerbside.llm.words import code_points, run_starts
from kerbside.operators.skew import Lookup
from kerbside.scratch import staged

# ASCII letters and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"

# Target number of framed words in a task's acceptor, and the maximum per frame.
WORDS_PER_TASK = 50_000

# Maximum segment length an acceptor reads, regardless of word length.
_MAX_SEGMENT_LENGTH = 32

# Sentinel that terminates each word in an acceptor. Not a code point, so it matches no letter.
_END_OF_WORD = 0x110000

REPLACING, INSERTING, EDITED = range(3)

# The edit is applied at the first mismatch, so each pair has exactly one path. Only one direction
# is defined: a deletion is an insertion in the other word, and replacements are symmetric.
SINGLE_EDIT_TRANSITIONS = (
    Transition(REPLACING, (np.equal,), REPLACING),
    Transition(REPLACING, (np.less,), EDITED),
    Transition(INSERTING, (np.equal,), INSERTING),
    Transition(INSERTING, (np.not_equal, np.equal), EDITED),
    Transition(EDITED, (np.equal,), EDITED),
)


def word_occurrences(
    documents: DataFrame, min_length: int = 7, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for every maximal run of at least ``min_length`` letters.

    Texts are processed in full, with A-Z lowercased. Null and empty texts yield no words. Other
    columns are ignored.
    """
    matches = F.regexp_extract_all(
        sanitise_text(), F.lit(f"{letter_pattern}{{{min_length},}}+"), 0
    )
    words_df = documents.select("doc_id", F.explode(matches).alias("word"))
    return words_df.withColumn(
        "word", F.translate("word", ascii_uppercase, ascii_lowercase)
    )


def count_words(
    occurrences: DataFrame, min_length: int = 7, min_count: int = 2
) -> DataFrame:
    """Return each ``word`` that meets ``min_length`` and ``min_count``, with its count ``n``.

    Duplicate rows are all counted, and null words are dropped.
    """
    counts_df = occurrences.groupBy("word").agg(F.count("*").alias("n"))
    # Use a single predicate, or the optimizer would evaluate each occurrence's word twice.
    return counts_df.filter(
        F.when(F.col("n") >= min_count, F.length("word")) >= min_length
    )


def find_single_edit_pairs(
    vocabulary: DataFrame, task_words: int = WORDS_PER_TASK
) -> DataFrame:
    """Return the unique word pairs that differ by one inserted, deleted or replaced code point.

    ``word`` is the shorter of the two, with ties broken by sort order. ``other`` is its neighbour.
    """

    def to_word_pairs(words: pa.Table, pairs: np.ndarray) -> pa.Table:
        return pa.table(
            [words["word"].take(indices) for indices in pairs], ["word", "other"]
        )

    return _map_partition_pairs(
        _distinct(vocabulary), task_words, to_word_pairs, "word string, other string"
    )


def group_variants(
    vocabulary: DataFrame, ratio: int = 10, task_words: int = WORDS_PER_TASK
) -> DataFrame:
    """Return each ``word`` with its ``form``, ``root``, count ``n``, ``n_near`` and ``form_n``.

    ``n_near`` is the number of neighbours at edit distance 1. ``form`` is the most frequent one,
    with ties broken by code-point order, provided its count ``form_n`` is at least ``ratio`` times
    the word's. Otherwise both are null. ``root`` is the end of the chain of forms, or the word
    itself if it has no form.

    Counts of duplicate words are summed. Null and empty words, and those without a positive count,
    are dropped. Words may be any length. Other columns are ignored. Empty input returns no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be at least 2")
    words_df = _distinct(vocabulary)
    partial_df = _map_partition_pairs(
        words_df,
        task_words,
        lambda words, pairs: _summarise_neighbours(words, pairs, ratio),
        "word string, n long, n_near long, form string, form_n long",
    )
    best_form = F.min(
        F.when(F.isnotnull("form"), F.struct((-F.col("form_n")).alias("rank"), "form"))
    )
    forms_df = staged(
        partial_df.unionByName(
            words_df.withColumn("n_near", F.lit(0)), allowMissingColumns=True
        )
        .groupBy("word", "n")
        .agg(F.sum("n_near").alias("n_near"), best_form.alias("best"))
        .select(
            "word", "n", "n_near", "best.form", (-F.col("best.rank")).alias("form_n")
        )
    )
    resolved_df = forms_df.join(_resolve_roots(forms_df, ratio), "word", "left")
    root = F.coalesce("root", "word").alias("root")
    return resolved_df.select("word", "form", root, "n", "n_near", "form_n")


def _distinct(vocabulary: DataFrame) -> DataFrame:
    counts_df = vocabulary.groupBy(sanitise_text("word").alias("word")).agg(
        F.sum("n").alias("n")
    )
    return staged(counts_df.filter((F.col("word") != "") & (F.col("n") > 0)))


def _resolve_roots(forms_df: DataFrame, ratio: int) -> DataFrame:
    """Resolve the ``root`` of each word that has a form.

    Counts grow at least ``ratio``-fold per link, so chains are short. To avoid skew, the join key
    is always the form, which only its neighbours share, and never the root, which may be a hot key.
    """
    links_df = forms_df.filter(F.isnotnull("form"))
    min_count, max_count = links_df.agg(F.min("form_n"), F.max("form_n")).first()
    roots_df = links_df.select("word", F.col("form").alias("root"))
    while min_count and (min_count := min_count * ratio) <= max_count:
        next_hop_df = links_df.join(
            roots_df.toDF("form", "root").hint("merge"), "form", "left"
        )
        roots_df = next_hop_df.select("word", F.coalesce("root", "form").alias("root"))
    return roots_df.hint("merge")


def _map_partition_pairs(
    words_df: DataFrame,
    task_words: int,
    process_pairs: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``process_pairs`` to each partition's words and the row indices of its pairs."""
    parallelism = words_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(ceil(4 * words_df.count() / task_words), parallelism)
    start = F.col("start")
    segment_length = F.col("end") - F.col("start")
    longer = F.col("longer")
    framed_df = _assign_frames(words_df, task_words).select(
        F.pmod("frame_id", n_partitions).alias("partition"),
        _frame_key().alias("frame"),
        F.substr(_padded_word(), start + 1, segment_length + longer).alias("letters"),
        (F.col("end") + longer > F.length("word")).alias("closes"),
        *["longer", "word", "n"],
    )
    return framed_df.groupBy("partition").applyInArrow(
        lambda group: process_pairs(*_find_pairs_in_frames(group)), schema
    )


def _assign_frames(words_df: DataFrame, task_words: int) -> DataFrame:
    """Explode words into frames from ``start`` to ``end``, as both the shorter and longer side."""
    longer = F.col("longer")
    segment_length = F.col("end") - F.col("start")
    unsplit_df = words_df.withColumn("longer", F.explode(F.lit([0, 1]))).withColumns(
        {"start": F.lit(0), "end": F.length(_padded_word()) - longer}
    )
    framed_df = _split_frames(unsplit_df, 2)
    completed_dfs = []
    while True:
        sizes_df = framed_df.groupBy("frame_id").agg(
            F.count("*").alias("n"), F.min(segment_length).alias("m")
        )
        is_oversized = f"m > 1 AND n > if(m > {_MAX_SEGMENT_LENGTH}, 1, {task_words})"
        if (
            oversized_df := staged(sizes_df.filter(is_oversized).select("frame_id"))
        ).isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, framed_df)
        lookup = Lookup(oversized_df, ["frame_id"])
        completed_dfs.append(lookup.join(framed_df, "anti"))
        framed_df = _split_frames(staged(lookup.join(framed_df, "semi")), 4)


def _split_frames(framed_df: DataFrame, n_segments: int) -> DataFrame:
    start, end = F.col("start"), F.col("end")
    bounds = [
        start + F.floor((end - start) / n_segments * n).cast("int")
        for n in range(n_segments + 1)
    ]
    segments = (
        F.struct(a.alias("start"), b.alias("end")) for a, b in zip(bounds, bounds[1:])
    )
    split_df = framed_df.select(
        "word", "n", "longer", F.inline(F.array(*segments))
    ).filter(start < end)
    return split_df.withColumn("frame_id", F.xxhash64(_frame_key()))


def _padded_word() -> Column:
    """Append an end-of-word placeholder so that every insertion precedes a character."""
    return F.concat("word", F.lit(" "))


def _frame_key() -> Column:
    prefix = F.left(_padded_word(), "start")
    suffix = F.substr(_padded_word(), F.col("end") + F.col("longer") + 1)
    return F.concat_ws(" ", "start", "end", prefix, suffix)


def _find_pairs_in_frames(framed_words: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the words that share a frame and the row indices of their single-edit pairs."""
    frame_ids = (
        framed_words["frame"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    words = framed_words.drop_columns("frame").append_column(
        "frame", pa.array(frame_ids)
    )
    words = words.filter(np.bincount(frame_ids)[frame_ids] > 1)
    if not len(words):
        return words, np.zeros((2, 0), int)
    words = words.sort_by(
        [(name, "ascending") for name in ("frame", "longer", "letters")]
    )
    lengths = pc.utf8_length(words["letters"]).to_numpy()
    letters = np.full((len(words), lengths.max()), -1, np.int32)
    letter_mask = np.arange(lengths.max(), 0, -1) <= lengths[:, None]
    letters[letter_mask] = code_points("".join(words["letters"].to_pylist()))
    letters[words["closes"].to_numpy(), -1] = _END_OF_WORD

    group_ids = 2 * words["frame"].to_numpy() + words["longer"].to_numpy()
    group_starts = run_starts(group_ids)
    shorter_starts = group_starts[group_ids[group_starts] % 2 == 0]
    paired_groups = np.flatnonzero(np.diff(group_ids[group_starts] // 2) == 0)
    initial_states = (
        [shorter_starts, np.full_like(shorter_starts, REPLACING), shorter_starts],
        [
            group_starts[paired_groups],
            np.full_like(paired_groups, INSERTING),
            group_starts[paired_groups + 1],
        ],
    )
    acceptor = Acceptor(letters, np.diff(group_ids, prepend=-1) != 0)
    return (
        words,
        Composition(
            acceptor, SINGLE_EDIT_TRANSITIONS, EDITED, np.hstack(initial_states)
        ).pairs(),
    )


def _summarise_neighbours(words: pa.Table, pairs: np.ndarray, ratio: int) -> pa.Table:
    """Return each paired row's neighbour count, and its top neighbour if that meets ``ratio``."""
    rows = pairs.ravel()
    neighbours = pairs[::-1].ravel()
    by_rank = pc.sort_indices(
        words, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_ranks = np.full(len(words), len(words))
    np.minimum.at(best_ranks, rows, np.argsort(by_rank)[neighbours])
    paired_rows = np.flatnonzero(neighbour_counts := np.bincount(rows))
    form_rows, counts = by_rank[best_ranks[paired_rows]], words["n"].to_numpy()
    form_rows = pa.array(
        form_rows, mask=counts[form_rows] // ratio < counts[paired_rows]
    )
    word, form = (
        words.select(["word", "n"]).take(indices)
        for indices in (paired_rows, form_rows)
    )
    column_names = ["word", "n", "n_near", "form", "form_n"]
    return pa.table(
        [*word.columns, neighbour_counts[paired_rows], *form.columns], column_names
    )
