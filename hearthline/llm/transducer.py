"""Compile a SentencePiece model into a cascade of weighted finite-state transducers.

The stages are the normaliser, pieces, merge order and byte fallback. The cascade is composed with
the input on the fly, and the encoding is the shortest path in the tropical semiring. In a unigram
model, a piece's weight is its negative log probability. In a BPE model, the merge order leaves only
one path with finite weight. In both cases the ids match those from the SentencePiece library.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from hearthline.llm.batches import iter_chunks, lengths_to_offsets
from hearthline.llm.lattice import LATTICE_BYTES, Lattice, PieceTrie
from hearthline.llm.merge_order import MergeOrder
from hearthline.llm.normaliser import NormalisationRules, Normaliser
from hearthline.llm.piece_model import decode_normalisation_rules, get_piece_ids
from hearthline.llm.words import split_before_spaces

# Cost of an out-of-vocabulary character in a unigram model, on top of the rarest piece's weight.
FALLBACK_PENALTY = 10.0
# The first code points that take two, three and four bytes in UTF-8.
UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)


class PieceTransducer(NamedTuple):
    """Compiled transducer tables, whose size depends only on the model file."""

    normaliser: Normaliser
    trie: PieceTrie
    weights: np.ndarray
    merge_order: MergeOrder | None
    byte_ids: np.ndarray | None
    surfaces: pa.Array

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode texts as token ids. No arc spans two words, so each distinct word is encoded once."""
        words = split_before_spaces(self.normaliser.apply(texts.cast(pa.string())))
        counts = [np.zeros(0, np.int64)]
        ids = [np.zeros(0, np.int32)]
        apply_fallback = (
            self._with_unknown_runs
            if self.byte_ids is None
            else self._with_byte_fallback
        )
        for rows in iter_chunks(words.spellings, LATTICE_BYTES):
            lattice = self.trie.compose(words.spellings[rows])
            ends, pieces = apply_fallback(lattice, *self._shortest_path(lattice))
            counts.append(np.diff(np.searchsorted(ends, lattice.word_offsets, "right")))
            ids.append(pieces)
        offsets, values = words.substitute(
            lengths_to_offsets(np.concatenate(counts)), np.concatenate(ids)
        )
        return pa.ListArray.from_arrays(offsets, values)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text by applying the cascade in reverse."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        is_known = (flat_ids >= 0) & (flat_ids < len(self.surfaces))
        token_bytes = self.surfaces.take(
            np.where(is_known, flat_ids, self.trie.fallback)
        )
        offsets = lengths_to_offsets(
            ids.value_lengths().fill_null(0).to_numpy()
        ).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, token_bytes), b"")
        return pa.array(map(self.normaliser.invert, joined.to_pylist()), pa.string())

    def _shortest_path(self, lattice: Lattice) -> tuple[np.ndarray, np.ndarray]:
        """Return the end node and piece id of each arc on the shortest path, from left to right.

        States of the composed transducer are (node, last piece). A prefix has only one BPE encoding,
        so at most one state per node is reachable, and keeping only the best one per node is exact.
        """
        distance = np.zeros(lattice.outside + 1)
        last_piece = np.full(lattice.outside + 1, self.trie.fallback, np.int32)
        backpointers = np.zeros(lattice.outside + 1, np.int64)
        for step in lattice.forward_steps():
            pieces = lattice.pieces[step.arcs]
            ends = lattice.ends[step.arcs]
            costs = distance[step.origins] + self.weights[pieces]
            if self.merge_order:
                costs += self.merge_order.weights(last_piece[step.origins], pieces)
            distance[step.nodes] = np.minimum.reduceat(costs, step.firsts)
            best = (costs == distance[ends]).nonzero()[0]
            last_piece[ends[best]], backpointers[ends[best]] = (
                pieces[best],
                step.origins[best],
            )

        on_path = np.zeros(lattice.outside, bool)
        nodes = lattice.cuts[1:]
        while len(nodes):
            on_path[nodes] = True
            nodes = backpointers[nodes]
            nodes = nodes[nodes != lattice.outside]
        ends = np.flatnonzero(on_path)
        return ends, last_piece[ends]

    def _with_byte_fallback(
        self, lattice: Lattice, ends: np.ndarray, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each fallback arc with the UTF-8 byte pieces of its character."""
        is_fallback = pieces == self.trie.fallback
        characters = lattice.characters[ends[is_fallback] - 1]
        repeats = np.ones(len(pieces), np.int64)
        repeats[is_fallback] += np.searchsorted(
            UTF8_LENGTH_BOUNDARIES, characters, "right"
        )
        ids = np.repeat(pieces, repeats)
        encoded = characters.tobytes().decode("utf-32-le").encode()
        ids[ids == self.trie.fallback] = self.byte_ids[np.frombuffer(encoded, np.uint8)]
        return np.repeat(ends, repeats), ids

    def _with_unknown_runs(
        self, lattice: Lattice, ends: np.ndarray, pieces: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge consecutive fallback arcs in a word into one unknown piece, for models without byte pieces."""
        is_fallback = pieces == self.trie.fallback
        merges_with_next = (
            is_fallback
            & np.roll(is_fallback, -1)
            & ~np.isin(ends, lattice.word_offsets)
        )
        return ends[~merges_with_next], pieces[~merges_with_next]


def compile_transducer(model: ModelProto) -> PieceTransducer:
    """Compile a BPE or unigram model. Raise ``ValueError`` if the cascade would encode it incorrectly."""
    pieces = get_piece_ids(model)
    rules = decode_normalisation_rules(model)
    _require_supported(model, pieces, rules)
    trainer = model.trainer_spec
    spec = model.normalizer_spec
    scores = np.array([entry.score for entry in model.pieces])
    if trainer.model_type == trainer.BPE:
        merge_order = MergeOrder(pieces, scores)
        weights = np.ones(len(scores))
        weights[merge_order.unreachable] = np.inf
    else:
        merge_order, weights = None, -scores
        weights[trainer.unk_id] = (
            weights[list(pieces.values())].max() + FALLBACK_PENALTY
        )

    byte_ids = np.zeros(256, np.int32) if trainer.byte_fallback else None
    surfaces = [b""] * len(scores)
    surfaces[trainer.unk_id] = trainer.unk_surface.encode()
    for piece, piece_id in pieces.items():
        surfaces[piece_id] = piece.encode()
    for piece_id, entry in enumerate(model.pieces):
        if entry.type == entry.BYTE:
            byte = int(entry.piece.strip("<>"), 16)
            surfaces[piece_id], byte_ids[byte] = bytes([byte]), piece_id

    compiled_rules = NormalisationRules(rules) if rules else None
    normaliser = Normaliser(
        compiled_rules, spec.add_dummy_prefix, spec.remove_extra_whitespaces
    )
    trie = PieceTrie(pieces, trainer.unk_id)
    return PieceTransducer(
        normaliser, trie, weights, merge_order, byte_ids, pa.array(surfaces)
    )


def _require_supported(
    model: ModelProto, pieces: dict[str, int], rules: dict[str, str]
) -> None:
    trainer = model.trainer_spec
    spec = model.normalizer_spec
    checks = {
        "is neither BPE nor unigram": trainer.model_type
        not in (trainer.BPE, trainer.UNIGRAM),
        "has rewriting rules that span words": any(" " in source for source in rules),
        "has rewriting rules for decoding": bool(
            model.denormalizer_spec.precompiled_charsmap
        ),
        "does not mark spaces": not spec.escape_whitespaces
        or trainer.treat_whitespace_as_suffix,
        "has pieces that span words": any(" " in piece.lstrip(" ") for piece in pieces),
        "lacks characters of its own pieces": not set(" ".join(pieces))
        <= pieces.keys(),
        "has user-defined or unused pieces": any(
            entry.type in (entry.USER_DEFINED, entry.UNUSED) for entry in model.pieces
        ),
    }
    if violations := [reason for reason, failed in checks.items() if failed]:
        raise ValueError(f"can't compile a model that {' and '.join(violations)}")
