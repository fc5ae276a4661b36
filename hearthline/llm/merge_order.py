"""The merge order of a BPE model as a weighted acceptor of piece sequences.

BPE scores rank merges and are not additive along a path. However, a sequence of pieces is the BPE
encoding of its text if and only if each piece and each adjacent pair is the encoding of its own
text (Berglund and van der Merwe, 2023). An acceptor whose state is the previous piece therefore
suffices: a transition has weight 0 if the next piece may follow, and infinity otherwise.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from itertools import pairwise

import numpy as np

NO_MERGE_RANK = np.iinfo(np.int32).max
# A prime, so that pairs are distributed evenly across the cache slots.
PAIR_CACHE_SIZE = 1_048_573


class MergeOrder:
    """A BPE acceptor. Transitions are computed lazily, as a vocabulary has about a billion."""

    def __init__(self, pieces: Mapping[str, int], scores: Sequence[float]):
        self.size = len(scores)
        ranks = np.unique(-np.asarray(scores), return_inverse=True)[1].tolist()
        rank_by_piece = {piece: ranks[piece_id] for piece, piece_id in pieces.items()}

        # Merge history of each piece: for each step, the rank of the next merge and the leftmost
        # and rightmost parts before that merge is applied.
        shape = (self.size, max(map(len, pieces)))
        self.next_rank = np.full(shape, NO_MERGE_RANK, np.int32)
        self.left_edge = np.tile(
            np.arange(self.size, dtype=np.int32)[:, None], shape[1]
        )
        self.right_edge = self.left_edge.copy()
        self.unreachable = []
        for piece, piece_id in pieces.items():
            history = _merge_history(piece, rank_by_piece)
            self.next_rank[piece_id, : len(history)] = [rank for rank, _, _ in history]
            self.left_edge[piece_id, : len(history)] = [
                pieces[left] for _, left, _ in history
            ]
            self.right_edge[piece_id, : len(history)] = [
                pieces[right] for _, _, right in history
            ]
            if len(history) < len(piece):
                self.unreachable.append(piece_id)

        merges = sorted(
            (pieces[piece[:i]] * self.size + pieces[piece[i:]], rank)
            for piece, rank in rank_by_piece.items()
            for i in range(1, len(piece))
            if piece[:i] in pieces and piece[i:] in pieces
        )
        self.merge_pairs, self.merge_ranks = np.array(
            [*merges, (self.size**2, NO_MERGE_RANK)]
        ).T.copy()

    def weights(self, prev_ids: np.ndarray, next_ids: np.ndarray) -> np.ndarray:
        """Return the weight of each transition. Non-text ids may be adjacent to any piece."""
        cached_pairs, cached_weights = self._remembered
        pairs = prev_ids.astype(np.int64) * self.size + next_ids
        slots = pairs % PAIR_CACHE_SIZE
        weights = cached_weights[slots]
        misses = (cached_pairs[slots] != pairs).nonzero()[0]
        if len(misses):
            new_pairs, inverse = np.unique(pairs[misses], return_inverse=True)
            weights[misses] = self._replay(*np.divmod(new_pairs, self.size))[inverse]
            cached_pairs[slots[misses]] = pairs[misses]
            stored = misses[cached_pairs[slots[misses]] == pairs[misses]]
            cached_weights[slots[stored]] = weights[stored]
        return weights

    @cached_property
    def _remembered(self) -> tuple[np.ndarray, np.ndarray]:
        return np.full(PAIR_CACHE_SIZE, -1, np.int64), np.zeros(
            PAIR_CACHE_SIZE, np.float32
        )

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges. Return infinity if one crosses their boundary, else 0."""
        weights = np.zeros(len(left), np.float32)
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while True:
            left_rank = self.next_rank[left, left_step]
            right_rank = self.next_rank[right, right_step]
            boundary_pair = (
                self.right_edge[left, left_step].astype(np.int64) * self.size
            )
            boundary_pair += self.left_edge[right, right_step]
            idx = np.searchsorted(self.merge_pairs, boundary_pair)
            boundary_rank = np.where(
                self.merge_pairs[idx] == boundary_pair,
                self.merge_ranks[idx],
                NO_MERGE_RANK,
            )
            # On equal rank, the leftmost merge is applied first.
            weights[(boundary_rank < left_rank) & (boundary_rank <= right_rank)] = (
                np.inf
            )
            active = (weights == 0) & (
                np.minimum(left_rank, right_rank) < NO_MERGE_RANK
            )
            if not active.any():
                return weights
            left_step += active & (left_rank <= right_rank)
            right_step += active & (left_rank > right_rank)


def _merge_history(
    piece: str, rank_by_piece: Mapping[str, int]
) -> list[tuple[int, str, str]]:
    parts, history = list(piece), []
    while True:
        ranks = [
            rank_by_piece.get(left + right, NO_MERGE_RANK)
            for left, right in pairwise(parts)
        ]
        best_rank = min(ranks, default=NO_MERGE_RANK)
        history.append((best_rank, parts[0], parts[-1]))
        if best_rank == NO_MERGE_RANK:
            return history
        idx = ranks.index(best_rank)
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
