"""Hard negative mining: find negatives that score almost as high as an anchor's positives.

Anchors are compared with candidates in tiles of bounded size. Each tile builds minimum spanning
trees over its anchors and scores only the roots against every candidate. By the Cauchy-Schwarz
inequality, a candidate's score changes along an edge by at most the edge length times the
candidate's norm. Every other anchor derives score bounds from its parent and rescores only the
candidates whose bounds overlap one of its score windows. The result is exact, and pruning is more
effective when anchors are close together.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.operators.keyed import top_row_per_key
from kerbside.operators.ranking import number_rows, top_rows
from kerbside.operators.skew import Lookup
from kerbside.scratch import staged

# Anchors and candidates per task. Square tiles minimise vector replication.
TILE_ANCHORS, TILE_CANDIDATES = 16_384, 16_384

# Maximum vector components per tile side (32 MB), so higher dimensions mean fewer rows per tile.
TILE_COMPONENTS = 1 << 22

# Maximum anchors per tree. Construction is quadratic, so large tiles build several trees.
_TREE_ANCHORS = 2048

# Candidates per tree traversal. Each traversal narrows the score windows for the next.
_WALK_CANDIDATES = 4096

# Below this squared norm, all inner products fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**62

_POSITIVES = ["anchor_id", "positive_id", "positive_score"]
_NEGATIVES = [*_POSITIVES, "negative_id", "negative_score"]


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = 5,
    num_negatives: int = 3,
    window: tuple[float, float] = (0.5, 0.95),
    scale: float = 256,
    tile: tuple[int, int] = (TILE_ANCHORS, TILE_CANDIDATES),
) -> DataFrame:
    """Build training triplets from rows of ``vec_id``, ``embedding`` and ``label``.

    Each component x is quantised to floor(``scale`` * x), and the score is the integer inner
    product with the anchor. Rows are ranked by descending score, then ascending id. An anchor's
    positives are the top ``num_positives`` other rows with its label. For each positive, the
    negatives are the top ``num_negatives`` rows with a different label and a score within
    ``window``, an inclusive range given as fractions of the positive's score. Returns
    ``anchor_id``, ``positive_id``, a 1-based ``rank``, ``negative_id`` and both scores. A positive
    that scores below 0 has an empty window and produces no rows.

    Rows are dropped if the id, label or vector is null, a component is null or non-finite, or the
    scaled norm is at least 2**31, which could overflow the scores. Shorter vectors are zero-padded.
    Rows are deduplicated by id, keeping the highest by label and then vector. Other columns are
    ignored, and empty input produces no rows.
    """
    ratios = [Fraction(str(ratio)) for ratio in window]
    if (
        min(num_positives, num_negatives, *tile) < 1
        or not 0 <= ratios[0] < ratios[1] <= 1
    ):
        raise ValueError(
            "counts must be positive, and the window two rising shares from 0 to 1"
        )
    rows = staged(_prepare_embeddings(embeddings, is_anchor, scale))
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_rows, max_dim = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    tile = tuple(min(size, ceil(TILE_COMPONENTS / (max_dim or 1))) for size in tile)
    num_blocks = max(ceil(num_rows / tile[1]), parallelism)

    by_anchor = _select_top_positives(rows, num_positives, num_blocks, tile).groupBy(
        F.col("anchor_id").alias("vec_id")
    )
    positives = by_anchor.agg(F.collect_list(F.struct(*_POSITIVES)).alias("positives"))
    # Anchors with the same label and orthant are close together, which keeps tree edges short.
    sort_keys = ["label", F.transform("vector", lambda x: x >= 0), "vec_id"]
    anchors = number_rows(
        rows.filter("is_anchor").join(positives, "vec_id"), sort_keys, "place"
    )
    grid_columns = {
        "bucket": F.lit(0),
        "anchor_blocks": F.lit(max(ceil(anchors.count() / tile[0]), 1)),
        "candidate_blocks": F.lit(num_blocks),
    }
    tile_negatives = _run_tiled_search(
        anchors.withColumns(
            grid_columns | {"anchor_block": F.floor((F.col("place") - 1) / tile[0])}
        ),
        rows.withColumns(grid_columns),
        lambda left, right: _find_tile_negatives(left, right, num_negatives, *ratios),
        _NEGATIVES,
    )
    top_negatives = top_rows(
        tile_negatives,
        [F.desc("negative_score"), "negative_id"],
        num_negatives,
        _POSITIVES[:2],
    )
    rank = F.col("rank_no").alias("rank")
    return top_negatives.select(
        *_POSITIVES[:2], rank, "negative_id", "positive_score", "negative_score"
    )


def _prepare_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: float
) -> DataFrame:
    scaled = F.transform(F.col("embedding").cast("array<double>"), lambda x: x * scale)
    # Null and non-finite components propagate to the norm, so the filter drops those rows too.
    squared_norm = F.aggregate(scaled, F.lit(0.0), lambda acc, x: acc + x * x)
    rows = embeddings.filter(squared_norm < _MAX_SQUARED_NORM).select(
        F.col("vec_id").cast("long"),
        "label",
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
        is_anchor.alias("is_anchor"),
    )
    return top_row_per_key(
        rows.dropna(subset=["vec_id", "label"]), ["vec_id"], ["label", "vector"]
    )


def _select_top_positives(
    rows: DataFrame, count: int, num_buckets: int, tile: tuple[int, int]
) -> DataFrame:
    """Return the top ``count`` positives for each anchor.

    Rows are hash-bucketed by label. Small labels share a bucket; large buckets span several tiles.
    """
    rows = rows.withColumn("bucket", F.pmod(F.xxhash64("label"), num_buckets))
    block_counts = rows.groupBy("bucket").agg(
        F.ceil(F.count_if("is_anchor") / tile[0]).alias("anchor_blocks"),
        F.ceil(F.count("*") / tile[1]).alias("candidate_blocks"),
    )
    bucketed = Lookup(block_counts.filter("anchor_blocks > 0"), ["bucket"]).join(rows)
    anchor_block = F.pmod(F.xxhash64("vec_id"), F.col("anchor_blocks"))
    tile_positives = _run_tiled_search(
        bucketed.filter("is_anchor").withColumn("anchor_block", anchor_block),
        bucketed,
        lambda left, right: _find_tile_positives(left, right, count),
        _POSITIVES,
    )
    return top_rows(
        tile_positives, [F.desc("positive_score"), "positive_id"], count, ["anchor_id"]
    )


def _run_tiled_search(
    anchors: DataFrame,
    candidates: DataFrame,
    search_fn: Callable[[pa.Table, pa.Table], Iterator[tuple]],
    names: list[str],
) -> DataFrame:
    """Apply ``search_fn`` to every pair of anchor and candidate blocks within a ``bucket``.

    Candidates are passed in ascending id order.
    """

    def explode_block_ids(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(count_col) - 1))

    def search_tile(tile_anchors: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        results = (
            search_fn(tile_anchors, tile_candidates.sort_by("vec_id"))
            if len(tile_anchors) and len(tile_candidates)
            else ()
        )
        return pa.table(
            list(np.array(list(results), np.int64).reshape(-1, len(names)).T), names
        )

    tile_key = "bucket", "anchor_block", "candidate_block"
    candidate_block = F.pmod(F.xxhash64("vec_id"), F.col("candidate_blocks"))
    left = anchors.withColumn("candidate_block", explode_block_ids("candidate_blocks"))
    right = candidates.withColumn("candidate_block", candidate_block)
    right = right.withColumn("anchor_block", explode_block_ids("anchor_blocks"))
    tiles = left.groupBy(*tile_key).cogroup(
        right.toDF(*right.columns).groupBy(*tile_key)
    )
    return tiles.applyInArrow(search_tile, ", ".join(f"{name} long" for name in names))


def _find_tile_positives(
    anchors: pa.Table, candidates: pa.Table, count: int
) -> Iterator[tuple]:
    (anchor_vectors, vectors), (anchor_labels, labels) = _as_arrays(anchors, candidates)
    anchor_ids = anchors["vec_id"].to_numpy()
    ids = candidates["vec_id"].to_numpy()
    for label in np.unique(anchor_labels):
        class_ids = ids[labels == label]
        class_vectors = vectors[labels == label]
        for anchor in np.flatnonzero(anchor_labels == label):
            other_indices = np.flatnonzero(class_ids != anchor_ids[anchor])
            scores = class_vectors @ anchor_vectors[anchor]
            for i in other_indices[_top_k_indices(scores[other_indices], count)]:
                yield anchor_ids[anchor], class_ids[i], int(scores[i])


def _find_tile_negatives(
    anchors: pa.Table,
    candidates: pa.Table,
    count: int,
    min_ratio: Fraction,
    max_ratio: Fraction,
) -> Iterator[tuple]:
    anchors, ids = anchors.sort_by("place"), candidates["vec_id"].to_numpy()
    (anchor_vectors, vectors), (anchor_labels, labels) = _as_arrays(anchors, candidates)
    for offset in range(0, len(anchors), _TREE_ANCHORS):
        tree = AnchorTree(anchor_vectors[offset : offset + _TREE_ANCHORS])
        collectors = [
            [
                _TopNegatives(tuple(pair.values()), min_ratio, max_ratio, count)
                for pair in pairs
            ]
            for pairs in anchors["positives"].slice(offset, _TREE_ANCHORS).to_pylist()
        ]
        for start in range(0, len(ids), _WALK_CANDIDATES):
            batch = slice(start, start + _WALK_CANDIDATES)
            windows = [[(c.lowest, c.highest) for c in group] for group in collectors]
            for anchor, rescored, scores in tree.search(vectors[batch], windows):
                is_negative = labels[batch][rescored] != anchor_labels[offset + anchor]
                negatives = scores[is_negative], ids[batch][rescored[is_negative]]
                for collector in collectors[anchor]:
                    collector.offer(*negatives)
        for group in collectors:
            yield from (
                (*c.pair, *negative) for c in group for negative in zip(c.ids, c.scores)
            )


class AnchorTree:
    """A Euclidean minimum spanning tree over anchor vectors, built with Prim's algorithm."""

    def __init__(self, anchors: np.ndarray):
        self._anchors = anchors
        points = anchors.astype(float)
        squared_norms = np.einsum("ij,ij->i", points, points)
        self.parents = np.zeros(len(points), int)
        self._children = [[] for _ in points]
        min_distances = np.full(len(points), np.inf)
        unvisited = np.ones(len(points), bool)
        current = 0
        for _ in points[1:]:
            unvisited[current], min_distances[current] = False, np.inf
            distances = (
                squared_norms + squared_norms[current] - 2 * (points @ points[current])
            )
            is_closer = unvisited & (distances < min_distances)
            min_distances[is_closer], self.parents[is_closer] = (
                distances[is_closer],
                current,
            )
            current = int(min_distances.argmin())
            self._children[self.parents[current]].append(current)
        # The margin far exceeds any rounding error, so the bounds are never too tight.
        margin = 1e-9 * np.sqrt(squared_norms + squared_norms[self.parents])
        self._lengths = np.linalg.norm(points - points[self.parents], axis=1) + margin

    def search(
        self, candidates: np.ndarray, windows: list[list[tuple[int, int]]]
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each anchor with the indices and scores of candidates that may be in its ``windows``."""
        norms = np.linalg.norm(candidates.astype(float), axis=1)
        root_scores = (candidates @ self._anchors[0]).astype(np.int64)
        yield 0, np.arange(len(candidates)), root_scores
        stack = [(child, root_scores, root_scores) for child in self._children[0]]
        while stack:
            anchor, lower, upper = stack.pop()
            slack = self._lengths[anchor] * norms
            lower, upper = lower - slack, upper + slack
            overlaps = np.zeros(len(candidates), bool)
            for min_score, max_score in windows[anchor]:
                if min_score <= max_score:
                    overlaps |= (upper >= min_score) & (lower <= max_score)
            rescored = np.flatnonzero(overlaps)
            scores = (candidates.take(rescored, axis=0) @ self._anchors[anchor]).astype(
                np.int64
            )
            lower[rescored] = upper[rescored] = scores
            yield anchor, rescored, scores
            stack += [(child, lower, upper) for child in self._children[anchor]]


class _TopNegatives:
    """Running top-k negatives for a ``pair`` of (anchor id, positive id, positive score)."""

    def __init__(
        self,
        pair: tuple[int, int, int],
        min_ratio: Fraction,
        max_ratio: Fraction,
        count: int,
    ):
        self.pair, self._count = pair, count
        self.lowest = ceil(min_ratio * pair[2])
        self.highest = floor(max_ratio * pair[2])
        self.scores = self.ids = np.zeros(0, np.int64)

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge candidates into the top k. They must arrive in ascending id order.

        Once k are held, a candidate must score strictly higher than the current minimum.
        """
        in_window = (scores >= self.lowest) & (scores <= self.highest)
        if in_window.any():
            scores = np.append(self.scores, scores[in_window])
            ids = np.append(self.ids, ids[in_window])
            top_indices = _top_k_indices(scores, self._count)
            self.scores, self.ids = scores[top_indices], ids[top_indices]
            if len(top_indices) == self._count:
                self.lowest = int(self.scores[-1]) + 1


def _top_k_indices(scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest scores, breaking ties by lowest index."""
    threshold = np.partition(scores, -count)[-count] if len(scores) > count else -np.inf
    indices = np.flatnonzero(scores >= threshold)
    return indices[np.argsort(-scores[indices], kind="stable")[:count]]


def _as_arrays(anchors: pa.Table, candidates: pa.Table) -> list[list[np.ndarray]]:
    """Return the vectors and dictionary-encoded labels of both tables as NumPy arrays.

    Vectors use the fastest dtype that keeps scores exact.
    """
    vectors, labels = (
        pa.concat_arrays(anchors[name].chunks + candidates[name].chunks)
        for name in ("vector", "label")
    )
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max()))
    matrix[np.arange(lengths.max()) < lengths[:, None]] = vectors.flatten().to_numpy()
    max_squared_norm = np.einsum("ij,ij->i", matrix, matrix).max()
    dtype = (
        np.float32
        if max_squared_norm < 2**24
        else np.float64 if max_squared_norm < 2**52 else np.int64
    )
    label_codes = labels.dictionary_encode().indices.to_numpy()
    return [
        np.split(array, [len(anchors)]) for array in (matrix.astype(dtype), label_codes)
    ]
