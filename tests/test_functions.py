import random
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, parse_json

from filmlake.functions.documents import (
    Document,
    json_integer,
    json_number,
    parse_document,
)
from filmlake.functions.numbers import (
    age_in_year,
    exact_mean,
    plain_decimal,
    typed_number,
)
from filmlake.functions.text import DEFAULT_TOKENIZER, Tokenizer, is_single_word
from filmlake.rules import require_keywords
from tests.building import make_df


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    input_df = make_df(spark, f"value {input_type}", [(value,) for value in expected])
    assert dict(input_df.select("value", column_fn(col("value"))).collect()) == expected


def test_document_must_be_exactly_one_json_object(spark):
    # The malformed inputs are synthetic.
    invalid_documents = [
        None,
        "",
        "null",
        "[]",
        '"text"',
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a": 1},{"a": 2}',
    ]
    nonstandard_json = [
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "line\nbreak"}',
    ]
    expected = dict.fromkeys(invalid_documents + nonstandard_json, False) | {
        "{}": True,
        ' {\n"a": "\\u00e9"}\r\n': True,
    }
    assert_maps(
        spark, lambda text: Document(parse_document(text)).is_object(), expected
    )


def test_json_number_returns_null_for_non_numeric_types(spark):
    expected = {
        "7": 7.0,
        "6.5": 6.5,
        "65e-1": 6.5,
        '"7"': None,
        "true": None,
        "null": None,
        "[7]": None,
    }
    assert_maps(spark, lambda text: json_number(parse_json(text)), expected)


def test_json_integer_accepts_digit_strings(spark):
    invalid_inputs = [
        "2017.0",
        "2e3",
        '"-5"',
        '"95 min"',
        '" 95"',
        '""',
        "2147483648",
        '"2147483648"',
        "true",
        "null",
    ]
    expected = {"2017": 2017, '"2017"': 2017, '"007"': 7, "-5": -5} | dict.fromkeys(
        invalid_inputs
    )
    assert_maps(spark, lambda text: json_integer(parse_json(text)), expected)


def test_age_uses_only_birth_year(spark):
    expected = {"1992-12-31": 30, "1990": 32, "19": 2003, "0000-00-00": 2022}
    expected |= dict.fromkeys([None, "", "-", "7", "19xx-01-01", "-199"])
    assert_maps(spark, lambda birth_date: age_in_year(birth_date, 2022), expected)


def test_typed_number_parses_only_unsigned_decimals(spark):
    expected = {"30": 30.0, " 30.5 ": 30.5} | dict.fromkeys(
        ["30.", ".5", "-5", "1e1", "nan", "30\n", "", None]
    )
    assert_maps(spark, typed_number, expected)


def test_plain_decimal_never_uses_scientific_notation(spark):
    numbers = [
        7.0,
        6.25,
        0.0,
        0.1 + 0.2,
        1e7,
        -1.25e10,
        12345678.9,
        1e-4,
        -1.05e-7,
        1e22,
    ]
    formatted = {number: format(Decimal(repr(number)), "f") for number in numbers}
    expected = {
        number: text if "." in text else f"{text}.0"
        for number, text in formatted.items()
    }
    assert_maps(spark, plain_decimal, expected | {None: None}, "double")


def test_exact_mean_does_not_depend_on_row_order(spark):
    rng = random.Random(0)
    ratings = [rng.randrange(61, 100) / 10 for _ in range(50)]
    rows = [
        (group, rating)
        for group in range(20)
        for rating in rng.sample(ratings, len(ratings))
    ]
    means_df = (
        make_df(spark, "batch int, rating double", rows)
        .groupBy("batch")
        .agg(exact_mean(col("rating")))
    )
    assert len({mean for _, mean in means_df.collect()}) == 1


def test_default_tokenizer_returns_distinct_normalized_terms(spark):
    expected = {
        "The CAFÉ's café, a Straße": ["cafe", "strasse"],
        "sci-fi unit_9 1987 AI": ["sci", "unit_9", "1987"],
        "Sørvel МИРЕЛЬ 星の森": ["sørvel", "мирель", "星の森"],
        f"{'a' * 84} {'b' * 85}": ["a" * 84],
        "": [],
        None: None,
    }
    assert_maps(spark, DEFAULT_TOKENIZER.terms, expected)


def test_tokenizer_settings(spark):
    assert_maps(
        spark,
        Tokenizer(min_length=2, stopwords=()).occurrences,
        {"the AI the": ["the", "ai", "the"]},
    )


def test_keyword_validation_is_consistent_for_columns_and_arguments(spark):
    valid_keywords = ["love", "love-war", "-", "unit_9", "星の森"]
    invalid_keywords = ["two words", "war!", "war\n", "", None]
    assert_maps(
        spark,
        is_single_word,
        dict.fromkeys(valid_keywords, True) | dict.fromkeys(invalid_keywords, False),
    )
    require_keywords(valid_keywords)
    for keyword in invalid_keywords:
        with pytest.raises(ValueError):
            require_keywords([keyword])
