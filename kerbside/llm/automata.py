"""Vectorized minimal acceptors for word lists, and their composition with a transducer."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The acceptor's only accepting state.
FINAL_STATE = 0

# A code point fits in this many bits.
_CODE_POINT_BITS = 21


class Transition(NamedTuple):
    """A set of transducer arcs that read any letter and write one letter per entry in ``writes``.

    Each entry is a comparison that must hold between the input letter and the output letter.
    """

    source: int
    writes: tuple[np.ufunc, ...]
    target: int


class Acceptor:
    """The minimal deterministic acceptor for several word lists, each with its own initial state.

    ``letters`` has one row of code points per word, left-padded with -1. The words in a list must
    be sorted, distinct and of equal length, and ``is_list_start`` marks the first of each list.
    States are merged from the last letter to the first (Revuz, 1992). Each arc stores the number of
    words accepted through earlier arcs of its source state, so summing these offsets along a path
    gives the word's row (Lucchesi and Kowaltowski, 1993). ``initial`` holds each list's initial
    state at the row of its first word.
    """

    def __init__(self, letters: np.ndarray, is_list_start: np.ndarray):
        differs_from_prev = np.column_stack(
            [is_list_start, letters != np.roll(letters, 1, axis=0)]
        )
        is_new_prefix = np.logical_or.accumulate(differs_from_prev, axis=1)
        self.initial = np.full(len(letters), FINAL_STATE)
        self.states = 1
        arcs = []
        for column in reversed(range(letters.shape[1])):
            rows = np.flatnonzero(
                is_new_prefix[:, column + 1] & (letters[:, column] >= 0)
            )
            arcs.append(
                self._merge(rows, letters[rows, column], is_new_prefix[rows, column])
            )
        sources, self.letters, self.targets, self.skipped = map(
            np.concatenate, zip(*arcs)
        )
        self._keys = sources << _CODE_POINT_BITS | self.letters
        self._firsts = np.searchsorted(sources, np.arange(self.states + 1))

    def arcs_from(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return all outgoing arcs of ``states`` as (indices into ``states``, arc indices)."""
        return _members(self._firsts, states)

    def arcs_with(
        self, states: np.ndarray, letters: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like ``arcs_from``, but return only the arc labelled with each state's given letter."""
        lookup_keys = states << _CODE_POINT_BITS | letters
        arcs = np.searchsorted(self._keys[:-1], lookup_keys)
        matches = np.flatnonzero(self._keys[arcs] == lookup_keys)
        return matches, arcs[matches]

    def _merge(
        self, rows: np.ndarray, letters: np.ndarray, is_node_start: np.ndarray
    ) -> tuple:
        """Merge trie nodes with identical arcs into one state and return the new states' arcs."""
        targets = self.initial[rows]
        starts = np.flatnonzero(is_node_start)
        nodes = np.cumsum(is_node_start) - 1
        buffers = (
            8 * np.append(starts, len(rows)),
            targets << _CODE_POINT_BITS | letters,
        )
        signatures = pa.Array.from_buffers(
            pa.large_binary(), len(starts), [None, *map(pa.py_buffer, buffers)]
        )
        classes = signatures.dictionary_encode().indices.to_numpy().astype(np.int64)
        is_first = np.diff(np.maximum.accumulate(classes), prepend=-1) > 0
        self.initial[rows[starts]] = states = self.states + classes
        self.states += int(is_first.sum())
        arcs = states[nodes], letters, targets, rows - rows[starts][nodes]
        return tuple(values[is_first[nodes]] for values in arcs)


class Composition:
    """The composition of the acceptor, a transducer of ``transitions``, and the acceptor again.

    A state is a triple of input acceptor state, transducer state and output acceptor state.
    ``starts`` has one column per initial state, with acceptor states identified by the first row of
    their word list. Only reachable states are built, each once per input position, and those that
    cannot reach ``final_state`` are trimmed.
    """

    def __init__(
        self,
        acceptor: Acceptor,
        transitions: Sequence[Transition],
        final_state: int,
        starts: np.ndarray,
    ):
        self._acceptor, self._starts = acceptor, starts
        shape = (
            acceptor.states,
            1 + max(transition.target for transition in transitions),
            acceptor.states,
        )
        states = acceptor.initial[starts[0]], starts[1], acceptor.initial[starts[2]]
        layers = []
        while len(states[0]):
            is_final = (
                (states[0] == FINAL_STATE)
                & (states[1] == final_state)
                & (states[2] == FINAL_STATE)
            )
            arcs = np.hstack(
                [self._follow(transition, *states) for transition in transitions]
            )
            reached, targets = np.unique(
                np.ravel_multi_index(arcs[3:], shape), return_inverse=True
            )
            layers.append((is_final, np.vstack([arcs[:3], targets])))
            states = np.unravel_index(reached, shape)
        self._layers = []
        reaches_final = np.zeros(0, bool)
        for is_final, arcs in reversed(layers):
            arcs = arcs[:, reaches_final[arcs[3]]]
            reaches_final = is_final.copy()
            reaches_final[arcs[0]] = True
            self._layers.insert(
                0, (is_final, arcs[:, np.argsort(arcs[0], kind="stable")])
            )

    def pairs(self) -> np.ndarray:
        """Return the row indices of the input and output words, one column per accepting path."""
        states = np.arange(self._starts.shape[1])
        word_rows = self._starts[::2]
        accepted_pairs = [word_rows[:, :0]]
        for is_final, arcs in self._layers:
            accepted_pairs.append(word_rows[:, is_final[states]])
            paths, arc_indices = _members(
                np.searchsorted(arcs[0], np.arange(len(is_final) + 1)), states
            )
            states = arcs[3, arc_indices]
            word_rows = word_rows[:, paths] + arcs[1:3, arc_indices]
        return np.hstack(accepted_pairs)

    def _follow(
        self,
        transition: Transition,
        input_states: np.ndarray,
        transducer_states: np.ndarray,
        output_states: np.ndarray,
    ) -> np.ndarray:
        """Return one column per composed arc: source, input and output word offsets, and target."""
        acceptor = self._acceptor
        sources = np.flatnonzero(transducer_states == transition.source)
        indices, input_arcs = acceptor.arcs_from(input_states[sources])
        sources = sources[indices]
        output_targets = output_states[sources]
        output_offsets = np.zeros_like(sources)
        for predicate in transition.writes:
            if predicate is np.equal:
                indices, arcs = acceptor.arcs_with(
                    output_targets, acceptor.letters[input_arcs]
                )
            else:
                indices, arcs = acceptor.arcs_from(output_targets)
                allowed = predicate(
                    acceptor.letters[input_arcs[indices]], acceptor.letters[arcs]
                )
                indices, arcs = indices[allowed], arcs[allowed]
            sources = sources[indices]
            input_arcs = input_arcs[indices]
            output_targets = acceptor.targets[arcs]
            output_offsets = output_offsets[indices] + acceptor.skipped[arcs]
        target = (
            acceptor.targets[input_arcs],
            np.full_like(input_arcs, transition.target),
            output_targets,
        )
        return np.stack(
            [sources, acceptor.skipped[input_arcs], output_offsets, *target]
        )


def _members(offsets: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``groups`` using CSR-style ``offsets`` to (indices into ``groups``, member indices)."""
    sizes = offsets[groups + 1] - offsets[groups]
    indices = np.repeat(np.arange(len(groups)), sizes)
    return (
        indices,
        np.arange(len(indices)) + (offsets[groups] - np.cumsum(sizes) + sizes)[indices],
    )
