"""Tests for column expressions, using hand-picked and generated values."""

import re
from datetime import date
from itertools import product

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType

from hearthline.functions import columns, distributions, packed, parsing, scalars, text
from tests.data_folders import EDGE_CASE_DATES, EDGE_CASE_PRICES
from tests.support import apply, two_sided_t_p_value


def test_parse_money_requires_decimal_after_stripping_symbols_and_outer_spaces(spark):
    texts = [
        *filter(None, EDGE_CASE_PRICES),
        *map("".join, product("$, -.1\n", repeat=4)),
    ]

    def reference_parse(raw):
        cleaned = raw.replace("$", "").replace(",", "").strip(" ")
        return float(cleaned) if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", cleaned) else None

    assert apply(spark, parsing.parse_money, texts) == list(map(reference_parse, texts))


def test_parse_percent_returns_fraction(spark):
    assert apply(spark, parsing.parse_percent, ["96%", " 80", "N/A", "1,0%", None]) == [
        0.96,
        0.8,
        None,
        None,
        None,
    ]


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    valid_date = "2024-11-12"
    single_edits = [
        valid_date[:i] + c + valid_date[i + 1 :] for i in range(10) for c in " T-+0\t٣"
    ]
    double_edits = [
        raw[:i] + c + raw[i + 1 :]
        for raw in single_edits
        for i in range(10)
        for c in " T-1"
    ]
    texts = [*EDGE_CASE_DATES, *single_edits, *double_edits]

    def reference_parse(raw):
        try:
            return (
                date.fromisoformat(raw)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", raw)
                else None
            )
        except ValueError:
            return None

    assert apply(spark, parsing.parse_date, texts) == list(map(reference_parse, texts))


def test_strict_cast_error_includes_invalid_value(spark):
    assert apply(spark, lambda v: parsing.cast_text(v, "int"), ["7", "8.0", None]) == [
        7,
        8,
        None,
    ]
    assert apply(
        spark, lambda v: parsing.cast_text(v, "int", strict=False), ["8.5"]
    ) == [None]
    with pytest.raises(SparkRuntimeException, match="bad count: 'x'"):
        spark.range(1).select(
            parsing.cast_text(lit("x"), "int", what="count")
        ).collect()


def test_round_half_even_rounds_ties_to_even(spark):
    values = [0.125, 0.375, 1.015, -2.5]
    assert apply(spark, lambda v: scalars.round_half_even(v, 2), values, "double") == [
        0.12,
        0.38,
        1.01,
        -2.5,
    ]


def test_ratios_handle_zero_denominator(spark):
    assert apply(spark, lambda v: scalars.share_of_total(v, 3 * v), [1, 0], "int") == [
        0.25,
        None,
    ]
    assert apply(spark, lambda v: scalars.ratio_or_zero(v, 2 * v), [1, 0], "int") == [
        0.5,
        0,
    ]


def test_recode_applies_mapping_once_and_preserves_unmapped_values(spark):
    swapped = apply(
        spark, lambda v: scalars.recode(v, {"t": "f", "f": "t"}), ["t", "f", "T", None]
    )
    assert swapped == ["f", "t", "T", None]


def test_scalar_udf_skips_null_inputs(spark):
    assert apply(
        spark, scalars.make_scalar_udf(len, IntegerType()), ["ab", "", None]
    ) == [2, 0, None]


def test_deduplicate_names_resolves_case_insensitive_collisions():
    assert columns.deduplicate_names(
        ["House", "house", "house_2", "ID"], taken=["id"]
    ) == [
        "House",
        "house_2",
        "house_2_2",
        "ID_2",
    ]


def test_tokens_are_words_or_single_symbols(spark):
    texts = ["The dogs, the Cats!", "don't_go", "café 🌊🌊", " \t\u0085", None]
    expected = [
        ["The", "dogs", ",", "the", "Cats", "!"],
        ["don", "'", "t", "_", "go"],
        ["café", "🌊", "🌊"],
        [],
        None,
    ]
    assert apply(spark, text.tokens, texts) == expected
    assert apply(spark, text.token_count, texts) == [6, 5, 3, 0, None]


def test_ngrams_skip_single_characters_and_handle_short_texts(spark):
    terms = apply(
        spark, lambda v: text.ngrams(text.words(v), 3), ["", "Éa", "aa, x b_b\ncc"]
    )
    assert terms == [[], ["éa"], ["aa", "b_b", "cc", "aa b_b", "b_b cc", "aa b_b cc"]]


def test_packed_labels_are_parsed_by_position_and_last_character(spark):
    texts = ["a-b-1;c-0", "a-b-2;c-10;d-1", "a-x", ";c-1", None]
    assert apply(spark, lambda v: packed.digits(v, 2), texts) == [
        "10",
        "20",
        "??",
        "?1",
        "??",
    ]
    assert apply(spark, packed.item_names, texts[:1]) == [["a-b", "c"]]
    assert apply(spark, lambda v: packed.digit_at(v, 1), ["2?0", "?7?"]) == [None, 7]
    assert apply(spark, packed.digit_list, ["210"]) == [[2, 1, 0]]


@pytest.mark.parametrize("degrees", [1, 4, 250, 10**6])
def test_t_distribution_p_values_and_critical_values(spark, degrees):
    t_values = [0.0, -0.3, 1.549193, 4.0]
    p_values = apply(
        spark,
        lambda t: distributions.t_test_p_value(t, lit(degrees)),
        t_values,
        "double",
    )
    assert p_values == pytest.approx(
        [two_sided_t_p_value(t, degrees) for t in t_values], abs=1e-8
    )
    (critical_value,) = apply(
        spark, lambda d: distributions.t_critical(0.95, d), [degrees], "int"
    )
    assert two_sided_t_p_value(critical_value, degrees) == pytest.approx(0.05, abs=1e-8)


def test_t_distribution_converges_to_normal_for_large_degrees_of_freedom(spark):
    degrees = [10**12, 0, None]
    p_values = apply(
        spark, lambda d: distributions.t_test_p_value(lit(1.959964), d), degrees, "long"
    )
    assert p_values == [pytest.approx(0.05, abs=1e-7), None, None]


def test_f_test_p_value_matches_closed_form_for_two_numerator_degrees_of_freedom(spark):
    (p_value,) = apply(
        spark, lambda f: distributions.f_test_p_value(f, 2, lit(9)), [3.0], "double"
    )
    assert p_value == pytest.approx((1 + 2 * 3.0 / 9) ** -4.5)
