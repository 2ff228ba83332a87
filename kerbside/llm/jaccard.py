"""An exact Jaccard self-join on word shingles using prefix filtering (PPJoin+, Xiao et al., 2008).

Each text's shingles are sorted in a global order, rarest in the corpus first. Two similar sets must
then share one of their first few shingles, so only those prefixes are joined. Length, positional
and suffix filters prune the candidates, and each remaining pair is verified once.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial, reduce
from itertools import count
from math import ceil, inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.llm.blocks import BLOCK_BYTES, LAST_ID, FrequencyLookup, TextBlocks
from kerbside.llm.words import TokenisedTexts
from kerbside.operators.graphs import connected_components
from kerbside.operators.skew import Lookup, skew_join
from kerbside.scratch import staged, staging

# A shingle's postings are compared in tiles of about this many texts per side.
TILE_TEXTS = 256

# Unconnected texts are compared exhaustively once the cost is at most linear. These limits are the
# pairs to filter per initial posting and the candidates to verify per text.
PAIRS_PER_POSTING, CANDIDATES_PER_TEXT = 256, 4

# Number of segments the suffix filter splits a suffix into.
SUFFIX_PARTS = 16

_PAIR = ["left_id", "right_id"]
_POSTING = ["shingle", "id", "label", "size", "lonely", "largest_partner", "previous"]


class JaccardJoin:
    """Link ``documents`` whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``width`` consecutive words with ASCII letters lowercased; a shorter text is a
    single shingle. Shingles are compared by hashes of at least 56 bits. The threshold comparison is
    exact and inclusive. Texts are never truncated.

    A null or blank text has no shingles and no links. Duplicate rows each get a result, and an id
    with several texts gets the links of all of them. Rows with a null id are never linked. Empty
    input gives empty results, and only the ``doc_id`` and ``text`` columns are read.
    """

    def __init__(
        self,
        documents: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        block_bytes: int = BLOCK_BYTES,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        blocks = TextBlocks(documents, block_bytes)
        self._members = blocks.members
        self._sets = staged(
            blocks.with_frequencies(
                partial(_shingle_sets, width=width),
                partial(
                    _sort_shingles_by_frequency, width=width, threshold=self._threshold
                ),
                "digest binary, id long, size long, lonely long, prefix array<long>, shared binary",
            )
        )
        self._linkable = self._sets.filter(F.col("shared").isNotNull())

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``text_id`` (lowest id with its text)."""
        sizes = self._sets.select("digest", "id", "size")
        is_eligible = (F.col("size") > 0) & F.col("doc_id").isNotNull()
        return skew_join(self._members, sizes, ["digest"]).select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(is_eligible, F.col("id"))
            .otherwise(F.col("doc_id"))
            .alias("text_id"),
        )

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` for all links between distinct texts.

        The ids are ``text_id`` values from ``members``, with the lower on the left. The number of
        links is quadratic in a near-duplicate cluster's size; ``components`` avoids listing them.
        """
        posting_pairs = _pair_minority_postings(
            _filter_active_postings(self._postings(), turn=0)
        )
        return self._verify(staged(self._candidates(posting_pairs).select(*_PAIR)))

    def link_counts(self) -> DataFrame:
        """Return ``members`` plus ``n_links``, counting other rows with an equal or linked text."""
        members = staged(self.members())
        is_eligible = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        row_counts = staged(members.filter(is_eligible).groupBy("text_id").count())
        edges = staged(self.pairs().drop("similarity").distinct()).toDF(
            "text_id", "other"
        )
        symmetric_edges = edges.union(edges.select("other", "text_id"))
        neighbour_counts = skew_join(symmetric_edges, row_counts, ["text_id"]).select(
            "other", "count"
        )
        totals = (
            row_counts.union(neighbour_counts)
            .groupBy("text_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        with_counts = Lookup(totals, ["text_id"]).join(members, "left")
        return with_counts.withColumn(
            "n_links", F.when(is_eligible, F.col("n_links")).otherwise(0)
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (lowest connected id)."""
        members = self.members().withColumnRenamed("text_id", "label")
        labelled = staged(reduce(_apply_label_mapping, self._mergers(), members))
        label_bounds = F.min("label").alias("lowest"), F.max("label").alias("highest")
        multi_label_ids = (
            labelled.groupBy("doc_id").agg(*label_bounds).filter("lowest < highest")
        )
        if not multi_label_ids.isEmpty():
            edges = (
                Lookup(multi_label_ids, ["doc_id"])
                .join(labelled)
                .select("label", "lowest")
            )
            labelled = staged(
                _apply_label_mapping(labelled, _build_component_mapping(edges))
            )
        min_ids = (
            labelled.filter("doc_id < label").groupBy("label").agg(F.min("doc_id"))
        )
        component_id = F.col("label").alias("component_id")
        return _apply_label_mapping(labelled, _build_label_mapping(min_ids)).select(
            "doc_id", "n_shingles", component_id
        )

    def _mergers(self) -> Iterator[Lookup]:
        """Yield label mappings that, applied in order, map text ids to one id per component.

        Texts with the same label need no comparison. Each text is therefore first compared only
        with its best anchor and takes that id on a match, which connects a near-duplicate cluster
        in linear time. More anchors are tried while many pairs remain and their number keeps
        falling fast enough. The remaining pairs are then compared exhaustively.
        """
        postings = _filter_active_postings(self._postings(), turn=0)
        if not (max_pairs := PAIRS_PER_POSTING * postings.count()):
            return
        anchors = self._filtered(_pair_with_anchors(postings)).groupBy("left.id")
        checked_pairs = staged(anchors.agg(F.min("anchor").holder.id).toDF(*_PAIR))
        star_edges = staged(self._verify(checked_pairs).select(*_PAIR))
        yield (label_mapping := _build_label_mapping(star_edges))

        # An anchor may itself have been relabelled with another anchor's id.
        chained_edges = star_edges.join(
            star_edges.select("right_id").distinct().toDF("left_id"), "left_id", "semi"
        )
        max_candidates = CANDIDATES_PER_TEXT * checked_pairs.count()
        prev_n_pairs = inf
        checked_pairs = checked_pairs.select(F.least(*_PAIR), F.greatest(*_PAIR)).toDF(
            *_PAIR
        )

        def get_unchecked_candidates(posting_pairs: DataFrame) -> DataFrame:
            return staged(
                self._candidates(posting_pairs).join(checked_pairs, _PAIR, "anti")
            )

        for iteration in count(1):
            postings = _filter_active_postings(
                _apply_label_mapping(postings.select(*_POSTING), label_mapping),
                iteration,
            )
            n_pairs = (
                postings.agg(F.sum(F.col("outsiders").cast("double"))).first()[0] or 0
            )
            is_last = n_pairs > 0.75 * prev_n_pairs
            if is_last or n_pairs <= max_pairs:
                candidates = get_unchecked_candidates(_pair_minority_postings(postings))
                is_last = is_last or candidates.count() <= max_candidates
            if not is_last:
                candidates = get_unchecked_candidates(_pair_with_anchors(postings))
            new_edges = self._verify(candidates).select("lower_label", "higher_label")
            yield (
                label_mapping := _build_component_mapping(
                    chained_edges.union(new_edges)
                )
            )
            if is_last:
                return
            checked_pairs, chained_edges, prev_n_pairs = (
                checked_pairs.union(candidates[_PAIR]),
                chained_edges.limit(0),
                n_pairs,
            )

    def _postings(self) -> DataFrame:
        """Return one posting per prefix ``shingle`` that may also occur in another text.

        If it is the first shingle two texts share, only the shingles from that position on can
        match. ``largest_partner`` is the largest set size for which they can meet the threshold.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        max_partner_size = F.expr(
            f"{numerator + denominator} * (size - lonely - place) DIV {numerator} - size"
        )
        return (
            self._sets.select("*", F.posexplode("prefix").alias("place", "shingle"))
            .withColumns({"label": F.col("id"), "largest_partner": max_partner_size})
            .withColumn("previous", F.get("prefix", F.col("place") - 1))
            .select(*_POSTING)
        )

    def _filtered(self, posting_pairs: DataFrame) -> DataFrame:
        """Keep the pairs with different labels that pass the length and positional filters.

        A pair is evaluated at its first shared shingle, since no earlier shingle can match.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        left, right = F.col("left"), F.col("right")
        sizes = left.size, right.size
        passes_length = denominator * F.least(*sizes) >= numerator * F.greatest(*sizes)
        passes_position = (left.size <= right.largest_partner) & (
            right.size <= left.largest_partner
        )
        may_be_first = F.coalesce(left.previous != right.previous, F.lit(True))
        return posting_pairs.filter(
            (left.label != right.label) & may_be_first & passes_length & passes_position
        )

    def _candidates(self, posting_pairs: DataFrame) -> DataFrame:
        """Return the distinct pairs that pass the filters, with each pair's ids and labels sorted."""
        ids = ("left.id", "right.id")
        labels = ("left.label", "right.label")
        ordered_cols = (
            func(*cols) for cols in (ids, labels) for func in (F.least, F.greatest)
        )
        pairs = (
            self._filtered(posting_pairs)
            .select(*ordered_cols)
            .toDF(*_PAIR, "lower_label", "higher_label")
        )
        return pairs.dropDuplicates(_PAIR)

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Join both shingle sets to each candidate pair and keep pairs that meet the threshold."""
        joined = candidates
        for side in ("left", "right"):
            sets = self._linkable.select(
                *(
                    F.col(name).alias(f"{side}_{name}")
                    for name in ("id", "size", "shared")
                )
            )
            joined = skew_join(joined, sets, [f"{side}_id"], probe=candidates)
        return joined.mapInArrow(
            partial(
                _filter_similar_pairs,
                columns=candidates.columns,
                threshold=self._threshold,
            ),
            ", ".join(
                [*(f"{name} long" for name in candidates.columns), "similarity double"]
            ),
        )


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep rows with the lowest id in their ``JaccardJoin`` component, and rows with a null id."""
    components = JaccardJoin(documents, width, threshold).components()
    duplicate_ids = (
        components.filter(F.col("doc_id") != F.col("component_id"))
        .select("doc_id")
        .distinct()
    )
    return (
        Lookup(duplicate_ids, ["doc_id"]).join(documents, "anti").to(documents.schema)
    )


def _posting_struct() -> Column:
    return F.struct("id", "label", "size", "largest_partner", "previous")


def _filter_active_postings(postings: DataFrame, turn: int) -> DataFrame:
    """Keep the postings that could still link two labels, and add per-shingle statistics.

    ``holders`` counts a shingle's postings, and ``outsiders`` counts those without its most common
    label, ``main_label``. In the first iteration, the ``anchor`` is the text with the fewest
    shingles unique to it, which is likely the original among edited copies. Later anchors are
    chosen at random so that an outlier cannot stall a cluster.

    The positional filter is applied early here, using the loosest bounds among the shingle's
    postings. This avoids pairing the many pages of one template if each has too much unique text.
    """
    anchor_rank = F.struct(
        (F.col("lonely") if turn == 0 else F.lit(0)).alias("lonely"),
        F.xxhash64(F.lit(turn), "id").alias("draw"),
        _posting_struct().alias("holder"),
    )
    agg_funcs = {"anchor": F.min, "smallest": F.min, "most_room": F.max}
    agg_exprs = [func(name).alias(name) for name, func in agg_funcs.items()]
    agg_inputs = {
        "anchor": anchor_rank,
        "smallest": F.col("size"),
        "most_room": F.col("largest_partner"),
    }
    shingle_stats = (
        postings.withColumns(agg_inputs)
        .groupBy("shingle", "label")
        .agg(F.count("*").alias("texts"), *agg_exprs)
        .groupBy("shingle")
        .agg(
            F.sum("texts").alias("holders"),
            (F.sum("texts") - F.max("texts")).alias("outsiders"),
            F.max_by("label", "texts").alias("main_label"),
            *agg_exprs,
        )
        .filter(F.col("outsiders") > 0)
    )
    with staging(shingle_stats) as shingle_stats:
        joined = skew_join(postings, shingle_stats, ["shingle"])
        return staged(
            joined.filter("smallest <= largest_partner AND size <= most_room")
        )


def _pair_with_anchors(postings: DataFrame) -> DataFrame:
    """Pair each posting (``left``) with its shingle's anchor (``right``)."""
    return postings.withColumns(
        {"left": _posting_struct(), "right": F.col("anchor.holder")}
    )


def _pair_minority_postings(postings: DataFrame) -> DataFrame:
    """Pair each minority-label posting (``left``) with every posting of its shingle (``right``)."""
    tile_counts = {
        "left": F.ceil(F.col("outsiders") / TILE_TEXTS),
        "right": F.ceil(F.col("holders") / TILE_TEXTS),
    }

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        return rows.select(
            "shingle",
            _posting_struct().alias(side),
            F.pmod(F.xxhash64("id"), tile_counts[side]).alias(f"{side}_tile"),
            F.explode(F.sequence(F.lit(0), tile_counts[other_side] - 1)).alias(
                f"{other_side}_tile"
            ),
        )

    left = assign_tiles(
        postings.filter(F.col("label") != F.col("main_label")), "left", "right"
    )
    return left.join(
        assign_tiles(postings, "right", "left"), ["shingle", "left_tile", "right_tile"]
    )


def _build_label_mapping(label_pairs: DataFrame) -> Lookup:
    """Build a lookup from the old label (first column) to the new label (second column)."""
    return Lookup(label_pairs.toDF("label", "new_label"), ["label"])


def _build_component_mapping(edges: DataFrame) -> Lookup:
    """Build a lookup from each label to a representative of its connected component."""
    return _build_label_mapping(connected_components(edges.toDF("source", "target")))


def _apply_label_mapping(rows: DataFrame, merger: Lookup) -> DataFrame:
    joined = merger.join(rows, "left")
    return joined.withColumn("label", F.coalesce("new_label", "label")).drop(
        "new_label"
    )


def _shingle_sets(texts: pa.ChunkedArray, width: int) -> list[np.ndarray]:
    words = TokenisedTexts(pc.ascii_lower(texts))
    return words.sets(
        words.ngrams(width), words.has_room(width) | (words.positions == 0)
    )


def _sort_shingles_by_frequency(
    block: pa.Table, frequencies: FrequencyLookup, width: int, threshold: Fraction
) -> pa.Table:
    """Sort each shingle set by a key with the log frequency in its high bits and the hash below.

    Shingles unique to one text sort first and are only counted, in ``lonely``. For most texts they
    fill the whole prefix, so no link is possible. The other texts keep their ``shared`` shingles
    and the subset of those that falls in the ``prefix``.
    """
    sets = _shingle_sets(block["text"], width)
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    log_frequencies = np.rint(3 * np.log2(frequencies(hashes))).astype(np.int64)
    sort_keys = np.split(
        log_frequencies << 56 | (hashes >> 8).astype(np.int64), np.cumsum(sizes)
    )
    singleton_counts = []
    prefixes = []
    shared_buffers = []
    for text_id, size, keys in zip(block["id"].to_pylist(), sizes.tolist(), sort_keys):
        shared = np.sort(keys[keys >= 1 << 56])
        prefix_length = len(shared) - ceil(threshold * size) + 1
        is_linkable = size > 0 and prefix_length > 0 and text_id != LAST_ID
        singleton_counts.append(size - len(shared))
        prefixes.append(shared[:prefix_length] if is_linkable else None)
        shared_buffers.append(shared.tobytes() if is_linkable else None)
    return pa.table(
        {
            "digest": block["digest"],
            "id": block["id"],
            "size": sizes,
            "lonely": singleton_counts,
            "prefix": pa.array(prefixes, pa.list_(pa.int64())),
            "shared": pa.array(shared_buffers, pa.binary()),
        }
    )


def _filter_similar_pairs(
    batches: Iterator[pa.RecordBatch], columns: list[str], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    min_overlap_ratio = threshold / (1 + threshold)
    for batch in batches:
        total_sizes = pc.add(batch["left_size"], batch["right_size"]).to_pylist()
        similarity = np.zeros(len(batch))
        for i, packed in enumerate(zip(batch["left_shared"], batch["right_shared"])):
            left, right = (np.frombuffer(keys.as_buffer(), np.int64) for keys in packed)
            min_overlap = ceil(min_overlap_ratio * total_sizes[i])
            if suffix_bound(left, right) >= min_overlap:
                overlap = len(np.intersect1d(left, right, assume_unique=True))
                if overlap >= min_overlap:
                    similarity[i] = overlap / (total_sizes[i] - overlap)
        pairs = batch.select(columns)
        yield pairs.append_column("similarity", pa.array(similarity)).filter(
            similarity > 0
        )


def suffix_bound(left: np.ndarray, right: np.ndarray) -> int:
    """Return an upper bound on the overlap of two sorted, non-empty suffixes without merging them.

    Pivots from ``left`` are located in ``right`` by binary search. The overlap between two pivots
    is at most the length of the shorter segment.
    """
    pivot_indices = np.arange(0, len(left), ceil(len(left) / SUFFIX_PARTS))
    left_lengths = np.diff(pivot_indices, append=len(left))
    right_lengths = np.diff(
        np.searchsorted(right, left[pivot_indices]), append=len(right)
    )
    return int(np.minimum(left_lengths, right_lengths).sum())
