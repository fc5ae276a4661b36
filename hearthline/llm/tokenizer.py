"""SentencePiece encoding and decoding as column expressions.

Each text is encoded in full, without BOS or EOS tokens, and no shuffle is needed. Null text is
treated as empty and has no tokens. If the model uses byte fallback and no normalisation, decoding
is lossless, except that the SentencePiece whitespace marker (U+2581) decodes to a space. Other
models return the normalised text.

A null id array decodes to an empty string, and control tokens are skipped. Null or out-of-range ids
decode to the model's unknown-token string, and invalid UTF-8 bytes decode to U+FFFD. Duplicate
rows, extra columns and empty DataFrames need no special handling.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import size

from hearthline.functions.columns import quoted_col
from hearthline.llm.batches import chunked_udf, sanitize_text
from hearthline.llm.piece_model import read_model
from hearthline.llm.transducer import compile_transducer

TOKEN_IDS_TYPE = pa.list_(pa.int32())
ROUND_TRIP_RESULT_TYPE = pa.struct(
    [("token_ids", TOKEN_IDS_TYPE), ("round_trip", pa.bool_())]
)


class PieceTokenizer:
    """SentencePiece tokenizer that compiles its model once. See ``read_model`` for the default path."""

    def __init__(self, model_path: str | None = None):
        self.transducer = compile_transducer(read_model(model_path))

    def encode(self, text: Column | str) -> Column:
        """Encode text into an array of token ids."""
        return chunked_udf(self.transducer.encode, TOKEN_IDS_TYPE)(sanitize_text(text))

    def decode(self, ids: Column) -> Column:
        """Decode an array of token ids into text."""
        return chunked_udf(self.transducer.decode, pa.string())(ids)

    def tokenize(
        self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``token_ids``, ``n_tokens`` and ``round_trip`` for each row.

        The ids are decoded in the same task, and ``round_trip`` is true if they match the input text.
        """
        transducer = self.transducer

        def encode_and_check(texts: pa.Array) -> pa.Array:
            ids = transducer.encode(texts)
            is_lossless = pc.equal(transducer.decode(ids), texts)
            return pa.StructArray.from_arrays(
                [ids, is_lossless], fields=list(ROUND_TRIP_RESULT_TYPE)
            )

        encoded = chunked_udf(encode_and_check, ROUND_TRIP_RESULT_TYPE)(
            sanitize_text(text_col)
        )
        return docs.select(
            quoted_col(id_col).alias("doc_id"), encoded.alias("encoded")
        ).select(
            "doc_id",
            "encoded.token_ids",
            size("encoded.token_ids").cast("long").alias("n_tokens"),
            "encoded.round_trip",
        )
