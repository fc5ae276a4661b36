"""Segmentation lattices over a piece vocabulary, stored as arrays for dynamic programming."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hearthline.llm.batches import lengths_to_offsets

CODE_POINT_BITS = 21
# Input bytes per lattice. The lattice arrays use a few hundred times as much memory.
LATTICE_BYTES = 128 * 1024


class RelaxationStep(NamedTuple):
    """Arcs that can be relaxed at once: ``arcs[firsts[i]:firsts[i + 1]]`` lead to ``nodes[i]``."""

    arcs: np.ndarray
    origins: np.ndarray
    firsts: np.ndarray
    nodes: np.ndarray


class Lattice(NamedTuple):
    """A lattice over concatenated words. Node ``i`` precedes character ``i``; each arc is a piece.

    ``cuts`` are the nodes that no arc spans, including all word boundaries. The segments between
    them are independent, so a forward or backward pass processes all segments at once.
    """

    characters: np.ndarray
    word_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    pieces: np.ndarray
    cuts: np.ndarray

    @property
    def outside(self) -> int:
        """Index of the virtual source node shared by all segments. It follows all other nodes."""
        return len(self.characters) + 1

    def forward_steps(self) -> Iterator[RelaxationStep]:
        """Return the steps from left to right. Arcs into a node are ordered shortest first."""
        segment_starts = np.repeat(self.cuts[:-1], np.diff(self.cuts))[self.starts]
        return self._steps(self.starts, self.ends, segment_starts)

    def backward_steps(self) -> Iterator[RelaxationStep]:
        """Return the steps from right to left, with the arcs reversed."""
        return self._steps(self.ends, self.starts, self.stretch_ends())

    def stretch_ends(self) -> np.ndarray:
        """Return the end node of the segment that contains each arc."""
        return np.repeat(self.cuts[1:], np.diff(self.cuts))[self.starts]

    def _steps(
        self, origins: np.ndarray, targets: np.ndarray, entry_nodes: np.ndarray
    ) -> Iterator[RelaxationStep]:
        depths = np.abs(targets - entry_nodes)
        order = np.argsort(targets, kind="stable")
        downcast_depths = depths.astype(np.min_scalar_type(depths.max(initial=0)))
        order = order[np.argsort(downcast_depths[order], kind="stable")]
        origins = np.where(origins == entry_nodes, self.outside, origins)[order]
        targets = targets[order]
        is_group_start = np.diff(targets, prepend=-1) != 0
        for start, stop in pairwise(
            lengths_to_offsets(np.bincount(depths)[1:]).tolist()
        ):
            group_starts = is_group_start[start:stop].nonzero()[0]
            yield RelaxationStep(
                order[start:stop],
                origins[start:stop],
                group_starts,
                targets[start:stop][group_starts],
            )


class PieceTrie:
    """A transducer from characters to piece ids.

    A character that is not itself a piece gets an arc with the ``fallback`` id, so every word has
    a path.
    """

    def __init__(self, pieces: Mapping[str, int], fallback: int):
        transitions: dict[int, int] = {}
        accepting_states = {}
        for piece, piece_id in pieces.items():
            state = 0
            for character in piece:
                key = state << CODE_POINT_BITS | ord(character)
                state = transitions.setdefault(key, len(transitions) + 1)
            accepting_states[state] = piece_id
        # Transition ``i`` leads to state ``i + 1``.
        self.transitions = pa.array(list(transitions), pa.int64())
        self.outputs = np.full(len(transitions) + 1, -1, np.int32)
        self.outputs[list(accepting_states)] = list(accepting_states.values())
        self.fallback = fallback

    def compose(self, words: pa.Array) -> Lattice:
        """Build a lattice by running the transducer from each position. Words must be non-empty."""
        lengths = pc.utf8_length(words).to_numpy()
        word_offsets = lengths_to_offsets(lengths)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        characters = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        remaining_chars = np.repeat(word_offsets[1:], lengths) - np.arange(
            len(characters)
        )

        starts = np.arange(len(characters))
        states = np.zeros(len(characters), np.int64)
        max_ends = starts + 1
        arcs, length = [], 0
        while len(starts):
            keys = states << CODE_POINT_BITS | characters[starts + length]
            transition_ids = pc.index_in(pa.array(keys), self.transitions).fill_null(-1)
            states = transition_ids.to_numpy().astype(np.int64) + 1
            length = length + 1
            piece_ids = self.outputs[states]
            if length == 1:
                piece_ids[piece_ids < 0] = self.fallback
            matched = np.flatnonzero(piece_ids >= 0)
            origins = starts[matched]
            arcs.append((origins, origins + length, piece_ids[matched]))
            max_ends[origins] = origins + length
            active = np.flatnonzero((states > 0) & (remaining_chars[starts] > length))
            starts, states = starts[active], states[active]

        running_max_ends = np.concatenate([[0], np.maximum.accumulate(max_ends)])
        cuts = np.flatnonzero(running_max_ends == np.arange(len(running_max_ends)))
        return Lattice(characters, word_offsets, *map(np.concatenate, zip(*arcs)), cuts)
