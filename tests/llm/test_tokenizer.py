from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, struct
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from hearthline.llm.piece_model import (
    decode_normalisation_rules,
    read_model,
    get_piece_ids,
)
from hearthline.llm.queries import token_report
from hearthline.llm.tokenizer import PieceTokenizer
from hearthline.llm.transducer import compile_transducer
from hearthline.sources.datasets import load
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_texts_df,
    values,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer():
    return PieceTokenizer()


def make_reference_processor(model):
    return SentencePieceProcessor(model_proto=model.SerializeToString())


def generate_edge_case_texts():
    """Generate synthetic texts: random piece concatenations and runs that cause BPE merge ties."""
    rng = random.Random(0)
    pieces = list(get_piece_ids(read_model()))
    special_strings = [
        " ",
        "  ",
        "\n",
        "\t",
        "▁",
        "🧬",
        "\x00",
        "\U0010ffff",
        "<s>",
        "<0x41>",
        "ߐ",
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 8))) for _ in range(4000)]
    texts += [
        "".join(rng.choices(pieces[:600] + special_strings * 20, k=30))
        for _ in range(2000)
    ]
    texts += [
        char * n + suffix for char in " -=a." for n in range(40) for suffix in ("", "x")
    ]
    return [*pieces, *texts, *EDGE_CASE_TEXTS[1:]]


@pytest.mark.parametrize(
    ("adds_prefix", "squeezes"), [(True, False), (False, False), (True, True)]
)
def test_shortest_path_matches_bpe_encoding(adds_prefix, squeezes):
    model = read_model()
    model.normalizer_spec.add_dummy_prefix = adds_prefix
    model.normalizer_spec.remove_extra_whitespaces = squeezes
    texts = generate_edge_case_texts()
    encoded = compile_transducer(model).encode(pa.array(texts)).to_pylist()
    for text, ids, expected in zip(
        texts, encoded, make_reference_processor(model).encode(texts), strict=True
    ):
        assert ids == expected, text


def test_shortest_path_score_matches_unigram_encoding():
    model, rng = read_model(), random.Random(1)
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for piece_id in get_piece_ids(model).values():
        # Use synthetic scores that sum without floating-point rounding error.
        model.pieces[piece_id].score = -rng.randint(256, 1024) / 64
    texts = generate_edge_case_texts()
    encoded = compile_transducer(model).encode(pa.array(texts)).to_pylist()
    processor = make_reference_processor(model)
    for ids, expected in zip(encoded, processor.encode(texts), strict=True):
        assert sum(map(processor.get_score, ids)) == sum(
            map(processor.get_score, expected)
        )
        assert processor.decode(ids) == processor.decode(expected)


def make_model_with_normalization(rule_name):
    model = read_model()
    spec = SentencePieceNormalizer(rule_name=rule_name).serialized_normalizer_spec()
    charsmap = type(model.normalizer_spec).FromString(spec).precompiled_charsmap
    model.normalizer_spec.precompiled_charsmap = charsmap
    return model


def assert_matches_sentencepiece(model, texts):
    transducer = compile_transducer(model)
    processor = make_reference_processor(model)
    encoded = transducer.encode(pa.array(texts))
    for text, ids, expected in zip(
        texts, encoded.to_pylist(), processor.encode(texts), strict=True
    ):
        assert ids == expected, text
    assert transducer.decode(encoded).to_pylist() == list(
        map(processor.decode, encoded.to_pylist())
    )


@pytest.mark.parametrize(
    ("name", "squeezes"), [("nmt_nfkc", True), ("nmt_nfkc_cf", False)]
)
def test_normalization_rules_match_sentencepiece(name, squeezes):
    model = make_model_with_normalization(name)
    rng = random.Random(2)
    model.normalizer_spec.remove_extra_whitespaces = squeezes
    rule_sources = list(decode_normalisation_rules(model))
    single_chars = [source for source in rule_sources if len(source) == 1]
    fragments = (
        rng.sample(rule_sources, 3000) + single_chars + [*" \t\x01ae\u0301\u0323"] * 500
    )
    concatenated_texts = [
        "".join(rng.choices(fragments, k=rng.randint(2, 9))) for _ in range(4000)
    ]
    assert_matches_sentencepiece(
        model, [*single_chars, *concatenated_texts, *EDGE_CASE_TEXTS[1:]]
    )


@pytest.mark.parametrize("adds_prefix", [True, False])
def test_consecutive_oov_characters_become_one_unk_without_byte_fallback(adds_prefix):
    model = read_model()
    model.trainer_spec.byte_fallback = False
    model.normalizer_spec.add_dummy_prefix = adds_prefix
    for piece in model.pieces:
        piece.type = piece.CONTROL if piece.type == piece.BYTE else piece.type
    assert_matches_sentencepiece(
        model, ["🧬🧬", "🧬", "🧬a🧬ߐ 🧬", *generate_edge_case_texts()[-3000:]]
    )


def test_model_file_with_normalization_rules_decodes_to_normalized_text(
    spark, tmp_path
):
    (tmp_path / "folding.model").write_bytes(
        make_model_with_normalization("nmt_nfkc_cf").SerializeToString()
    )
    casefold_tokenizer = PieceTokenizer(str(tmp_path / "folding.model"))
    docs = create_texts_df(spark, ["Ｆｕｌｌ\twidth ①", "Cafe\u0301", "", None])
    assert values(
        docs, casefold_tokenizer.decode(casefold_tokenizer.encode("text"))
    ) == ["full width 1", "café", "", ""]


def test_rejects_unsupported_models():
    model = read_model()
    model.trainer_spec.treat_whitespace_as_suffix = True
    model.pieces.add(piece="<turn>", type="USER_DEFINED")
    with pytest.raises(ValueError, match="does not mark spaces and has user-defined"):
        compile_transducer(model)


def test_edge_case_texts_round_trip(spark, tokenizer):
    docs = with_conflicting_columns(create_texts_df(spark, [*EDGE_CASE_TEXTS, "a▁b"]))
    decoded = values(docs, tokenizer.decode(tokenizer.encode("text")))
    assert decoded == [*(text or "" for text in EDGE_CASE_TEXTS), "a b"]
    assert values(tokenizer.tokenize(docs), "round_trip") == [True] * len(
        EDGE_CASE_TEXTS
    ) + [False]
    assert tokenizer.tokenize(docs.limit(0)).count() == 0


def test_decode_handles_null_control_and_invalid_ids(spark, tokenizer):
    hello_ids = make_reference_processor(read_model()).encode("Hello")
    id_lists = [
        None,
        [],
        [1, *hello_ids, 2],
        [*hello_ids, None, 10**6, -1],
        [*hello_ids, 3 + 0xFF],
    ]
    ids_df = spark.createDataFrame(
        list(enumerate(id_lists)), "doc_id long, ids array<long>"
    )
    decoded = values(ids_df, tokenizer.decode(col("ids")))
    assert decoded == ["", "", "Hello", "Hello" + " ⁇ " * 3, "Hello�"]


def test_report_token_ids_match_sentencepiece(spark, small_dir):
    texts = values(load(spark, small_dir, "documents"), "text")
    actual = values(
        token_report(spark, small_dir), struct("token_ids", "n_tokens", "round_trip")
    )
    assert list(map(tuple, actual)) == [
        (ids, len(ids), True)
        for ids in make_reference_processor(read_model()).encode(texts)
    ]
