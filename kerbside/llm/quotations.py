"""Approximate substring matching of item passages against a batch of texts.

If a passage of m characters occurs with at most k edits, then at least m + 1 - q(k + 1) of its
q-grams are preserved, on k + 1 adjacent diagonals (Jokinen and Ukkonen, 1991). Shared q-grams are
counted in overlapping diagonal bands (Rasmussen et al., 2006). Adjacent passages that meet the
threshold in one band form a candidate region, whose characters are compared once. Each passage is
then verified by bit-parallel alignment within that band (Hyyrö, 2003). There are no false
negatives.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from kerbside.llm.words import code_points, run_starts, window_hashes

# Per-chunk limits on the characters a task searches and the q-gram hits it holds in memory.
_STRETCH_CHARS, _STRETCH_HITS = 1 << 18, 1 << 19

# Separator between texts in a batch. It is outside the Unicode range, so it never matches.
_GAP = 0x110000

_PLACE = 0xFFFFFFFF


@dataclass(frozen=True)
class MatchTolerance:
    """Contamination thresholds. Matching ignores case and collapses non-alphanumerics to one space.

    A passage is any ``span`` consecutive characters of an item, or the whole item if it is shorter.
    It matches a text if at most ``error_rate`` edits per character make it a substring. The
    defaults therefore find any quotation of 80 characters, about 13 words, with up to 8 edits.

    Items shorter than ``exact_below`` characters must match exactly, on word boundaries. Items
    shorter than ``min_chars``, such as "yes", cannot indicate contamination; they are reported
    instead of searched for.
    """

    span: int = 80
    error_rate: float = 0.1
    exact_below: int = 24
    min_chars: int = 8

    def __post_init__(self):
        if not 1 <= self.min_chars <= self.exact_below <= self.span <= 10_000:
            raise ValueError(
                "min_chars, exact_below and span must rise from 1 to at most 10000"
            )
        if not 0 <= self.error_rate <= 0.25 or self.budget(self.span) > 32:
            raise ValueError(
                "error_rate must be from 0 to 0.25, and allow at most 32 edits"
            )

    def budget(self, length: int) -> int:
        """Return the maximum edits allowed per passage for an item of the given length."""
        return int(min(length, self.span) * self.error_rate + 1e-9) * (
            length >= self.exact_below
        )

    @cached_property
    def q(self) -> int:
        """The largest q, up to 16, that guarantees every matching passage an intact q-gram."""
        lengths = range(self.exact_below, self.span + 1)
        return min(
            16, self.min_chars + 2, *(n // (self.budget(n) + 1) for n in lengths)
        )

    @property
    def reach(self) -> int:
        """The number of diagonals per cell. Each band spans two and overlaps the next by one."""
        return max(self.budget(self.span), 1)

    def pattern(self, item: str) -> tuple[str, int, int, int]:
        """Return (pattern, passage length, max edits, min shared q-grams) for a normalised item."""
        max_edits = self.budget(len(item))
        is_short = len(item) < self.exact_below
        length = len(item) + 2 if is_short else min(len(item), self.span)
        return (
            f" {item} " if is_short else item,
            length,
            max_edits,
            length + 1 - self.q * (max_edits + 1),
        )


class PassageMatcher:
    """Searches texts for passages from items given as (id, normalised text) pairs.

    The item patterns are concatenated. A pattern offset indexes into them, and a position indexes
    into the concatenated texts. A passage is identified by its starting pattern offset, and a
    diagonal is a position minus a pattern offset.
    """

    def __init__(
        self, items: Sequence[tuple[int | None, str]], tolerance: MatchTolerance
    ):
        patterns = [tolerance.pattern(text) for _, text in items]
        self._item_ids = [item_id for item_id, _ in items]
        self._q = tolerance.q
        self._reach = tolerance.reach
        self._characters = code_points("".join(pattern[0] for pattern in patterns))
        params = np.array(
            [(len(text), *rest) for text, *rest in patterns], int
        ).reshape(-1, 4)
        sizes, self._lengths, self._budgets, min_hits = params.T
        self._longest = int(self._lengths.max(initial=1))
        self._first_passages = np.cumsum(sizes) - sizes
        self._last_passages = np.cumsum(sizes) - self._lengths
        # For each q-gram offset, the minimum number of q-grams a matching passage must share.
        self._needed = np.repeat(min_hits.astype(np.int16), sizes)
        self._needed[np.cumsum(sizes)[:, None] - np.arange(1, self._q)] = 0
        self._shift = len(self._characters) + self._reach

        self._slot_bits = min(len(self._characters).bit_length() + 5, 23)
        offsets = np.flatnonzero(self._needed).astype(np.int32)
        slots = self._slots(self._characters)[offsets]
        slot_sizes = np.bincount(slots + 1, minlength=2**self._slot_bits + 1)
        self._index = (
            slot_sizes[1:] > 0,
            slot_sizes.cumsum(dtype=np.int32),
            offsets[np.argsort(slots)],
        )

    def match(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's matches as (item id, coverage, minimum edits, start, end) tuples."""
        chars, text_ids, text_offsets = _concat_normalised_texts(
            texts.to_pylist(), gap=self._reach + 1
        )
        regions = self._regions(chars, 0, len(chars))
        passages, edits, ends = np.hstack(
            [self._align(chars, *chunk) for chunk in regions]
        )
        items = self._items_at(passages)
        pair_keys = (
            text_ids[ends - 1 - self._lengths[items] // 2].astype(np.int64) << 32
            | items
        )
        order = np.lexsort((ends, edits, passages, pair_keys))
        matches = [[] for _ in range(len(texts))]
        for hits in np.split(order, run_starts(pair_keys[order]))[1:]:
            text_id, item = divmod(pair_keys[hits[0]], 1 << 32)
            best = hits[run_starts(passages[hits])]
            span = slice(
                max(ends[best].min() - self._lengths[item], 0), ends[best].max()
            )
            start, last = text_offsets[span][text_ids[span] == text_id][
                [0, -1]
            ].tolist()
            coverage = len(best) / (
                self._last_passages[item] - self._first_passages[item] + 1
            )
            min_edits = int(edits[best].min())
            matches[text_id].append(
                (self._item_ids[item], float(coverage), min_edits, start, last + 1)
            )
        return matches

    def _items_at(self, offsets: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._first_passages, offsets, "right") - 1

    def _slots(self, chars: np.ndarray) -> np.ndarray:
        """Hash each q-gram to an index slot. Collisions only add hits, so no match is missed."""
        hashes = window_hashes(chars.astype(np.uint64), self._q)
        return (hashes >> (64 - self._slot_bits)).view(np.int64)

    def _regions(self, chars: np.ndarray, start: int, end: int) -> Iterator[tuple]:
        """Yield candidate regions per text chunk. Chunks overlap by more than any match length."""
        overlap = self._longest + self._reach
        can_split = end - start > 4 * overlap
        if end - start <= _STRETCH_CHARS or not can_split:
            occupied, slot_starts, postings = self._index
            slots = self._slots(chars[start:end])
            positions = np.flatnonzero(occupied[slots])
            hit_starts = slot_starts[slots[positions]]
            n_hits = slot_starts[slots[positions] + 1] - hit_starts
            if n_hits.sum() <= _STRETCH_HITS or not can_split:
                yield self._count(
                    np.repeat(positions + start, n_hits),
                    postings[_runs(hit_starts, n_hits)],
                )
                return
        middle = (start + end) // 2
        yield from self._regions(chars, start, middle + overlap)
        yield from self._regions(chars, middle, end)

    def _count(
        self, positions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the lowest diagonal, first passage and passage count of each candidate region.

        The arguments are the text positions and pattern offsets of the shared q-grams. Every
        match's alignment lies entirely within at least one band.
        """
        cell_keys = (positions - offsets + self._shift) // self._reach << 32 | offsets
        hits = np.sort(np.concatenate([cell_keys, cell_keys - (1 << 32)]))
        # A band's hits are sorted by offset. A passage qualifies if it spans enough consecutive hits.
        last_indices = np.arange(len(hits)) + self._needed[hits & _PLACE] - 1
        extents = (
            np.append(hits, 1 << 62).take(last_indices, mode="clip") + self._q - hits
        )
        candidates = np.flatnonzero(extents <= self._longest)
        bands = hits[candidates] & ~_PLACE
        offsets = hits[candidates] & _PLACE
        items = self._items_at(offsets)
        lows = (offsets + extents[candidates] - self._lengths[items]).clip(
            self._first_passages[items]
        )
        highs = np.minimum(offsets, self._last_passages[items])
        lows, highs = ((bands | bound)[lows <= highs] for bound in (lows, highs))
        region_starts = np.flatnonzero(lows > np.append(-2, highs[:-1]) + 1)
        lows, highs = lows[region_starts], np.maximum.reduceat(highs, region_starts)
        return (lows >> 32) * self._reach - self._shift, lows & _PLACE, highs - lows + 1

    def _align(
        self,
        chars: np.ndarray,
        diagonals: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Return the passage, edit count and end of each best alignment within the edit budget."""
        longest_first = np.argsort(-self._lengths[self._items_at(starts)])
        diagonals, starts, counts = (
            array[longest_first] for array in (diagonals, starts, counts)
        )
        items = self._items_at(starts)
        n_rows = counts + self._lengths[items] - 1
        offsets = _runs(starts, n_rows)
        pattern_chars = self._characters[offsets]
        positions = offsets + np.repeat(diagonals, n_rows)
        match_masks = np.zeros(len(offsets), np.min_scalar_type(4**self._reach - 1))
        for shift in range(2 * self._reach):
            is_match = chars.take(positions + shift, mode="clip") == pattern_chars
            match_masks |= is_match.astype(match_masks.dtype) << shift
        rows = _runs(np.cumsum(n_rows) - n_rows, counts)
        items = np.repeat(items, counts)
        edits, shifts = _banded_distances(
            match_masks, rows, self._lengths[items], 2 * self._reach
        )
        alignments = np.stack(
            [offsets[rows], edits, positions[rows] + self._lengths[items] + shifts]
        )
        return alignments[:, edits <= self._budgets[items]]


def _banded_distances(
    match_masks: np.ndarray, rows: np.ndarray, lengths: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's minimum edit distance and the lowest band diagonal that attains it.

    ``match_masks`` has a bit set for each diagonal where the text matches a row's character.
    Passages start at ``rows`` and must be sorted by descending ``lengths``. Each row's costs are
    stored as the cost on the lowest diagonal plus bit vectors of positive and negative deltas.
    """
    pos_deltas, neg_deltas = np.zeros((2, len(rows)), match_masks.dtype)
    costs = lengths.astype(np.int16)
    for row, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        eq = match_masks[row:][rows[:n_active]]
        vp = pos_deltas[:n_active]
        vn = neg_deltas[:n_active]
        d0 = ((eq & vp) + vp) ^ vp | eq | vn
        hp, hn = vn | ~(d0 | vp), d0 & vp
        costs[:n_active] -= (d0 & 1).astype(np.int16)
        vp[:], vn[:] = hn | ~(d0 >> 1 | hp), d0 >> 1 & hp
    min_costs = costs.copy()
    best_shifts = np.zeros_like(costs)
    for shift in range(1, width):
        costs += (pos_deltas >> shift - 1 & 1).astype(np.int16) - (
            neg_deltas >> shift - 1 & 1
        ).astype(np.int16)
        best_shifts[costs < min_costs] = shift
        np.minimum(min_costs, costs, out=min_costs)
    return min_costs, best_shifts


def normalised(text: str) -> str:
    """Normalise text for matching: case-fold it and join its alphanumeric runs with spaces."""
    return " ".join(
        _normalise_chars(code_points(text)).tobytes().decode("utf-32-le").split()
    )


def _runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _normalise_chars(chars: np.ndarray) -> np.ndarray:
    """Case-fold alphanumeric code points and replace all others with spaces."""
    lookup = np.zeros(chars.max(initial=0) + 1, np.uint32)
    lookup[chars] = 1
    distinct = np.flatnonzero(lookup)
    lookup[distinct] = [
        ord(c.casefold()[0] if c.isalnum() else " ") for c in map(chr, distinct)
    ]
    return lookup[chars]


def _concat_normalised_texts(
    texts: list[str], gap: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Normalise and concatenate texts, padding each with spaces and ``gap`` separators.

    Return the code points, with each one's text index (-1 for padding) and offset in that text.
    """
    padding = " " * (gap + 2)
    chars = _normalise_chars(code_points(padding.join(["", *texts, ""])))
    sizes = np.full(2 * len(texts) + 1, len(padding))
    sizes[1::2] = [len(text) for text in texts]
    segment_text_ids = np.full(len(sizes), -1, np.int32)
    segment_text_ids[1::2] = np.arange(len(texts))
    starts = np.cumsum(sizes)[::2]
    chars[starts[:, None] - 2 - np.arange(gap)] = _GAP
    is_space = chars == ord(" ")
    keep_indices = np.flatnonzero(~(is_space & np.roll(is_space, 1))[:-1])
    text_ids = np.repeat(segment_text_ids, sizes)[keep_indices]
    return chars[keep_indices], text_ids, keep_indices - starts[text_ids]
