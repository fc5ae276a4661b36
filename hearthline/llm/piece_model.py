"""Read a published SentencePiece model file."""

from __future__ import annotations

import os
from pathlib import Path

from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_SYMBOL = "▁"


def read_model(path: str | None = None) -> ModelProto:
    """Read the model at ``path``, defaulting to the 32,000-piece model in ``$TOKENIZER_DIR``.

    Only the driver needs the file. Executors receive the tables compiled from it.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"give the path of a SentencePiece model, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    model_path = (
        Path(path) if path else Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL)
    )
    return ModelProto.FromString(model_path.read_bytes())


def get_piece_ids(model: ModelProto) -> dict[str, int]:
    """Map each ``NORMAL`` piece to its id, replacing ``SPACE_SYMBOL`` with a plain space."""
    return {
        entry.piece.replace(SPACE_SYMBOL, " "): piece_id
        for piece_id, entry in enumerate(model.pieces)
        if entry.type == entry.NORMAL
    }


def decode_normalisation_rules(model: ModelProto) -> dict[str, str]:
    """Decode the model's precompiled character map into a source-to-replacement mapping."""
    if not model.normalizer_spec.precompiled_charsmap:
        return {}
    return dict(
        SentencePieceNormalizer(model_proto=model.SerializeToString()).decompile()
    )
