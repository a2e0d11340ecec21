"""Tests for parsing timestamps, numbers and probabilities."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from math import inf, nan

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tests.support import plain_lines
from tests.support.compare import assert_rows_equal, collect_column
from tests.support.inputs import make_df
from tillcast.functions.numbers import to_price, to_quantity
from tillcast.functions.probability import format_probability, parse_probability
from tillcast.functions.times import EXTENDED_FORMATS, to_instant

STANDARD_TIMES = {
    "01/29/2024 09:15:07": datetime(2024, 1, 29, 9, 15, 7),
    "02/29/2024 00:00": datetime(2024, 2, 29),
    "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    "1969-12-31T23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    "1000-11-03t01:30:00": datetime(1000, 11, 3, 1, 30),
}


@pytest.fixture(
    params=[("UTC", "true"), ("America/New_York", "false")], ids=["usual", "other"]
)
def any_session(request, configure):
    configure("spark.sql.session.timeZone", request.param[0])
    configure("spark.sql.ansi.enabled", request.param[1])


def read(spark, parser, values, data_type="string", *args):
    """Map each value to its ``parser`` result, evaluated through Spark codegen."""
    input_df = make_df(
        spark, enumerate(values), f"place int, `odd.name` {data_type}"
    ).repartition(1)
    result_df = input_df.orderBy("place").select(
        parser(input_df.schema[1], *args).alias("result")
    )
    return dict(zip(values, collect_column(result_df)))


def test_parses_standard_timestamp_formats(spark, any_session):
    assert read(spark, to_instant, STANDARD_TIMES) == STANDARD_TIMES


def mutate_text(text, chars):
    """Return all variants with up to two adjacent characters replaced by one of ``chars`` or nothing."""
    edits = product(range(len(text) + 1), ["", *chars], range(3))
    return {
        text[:pos] + char + text[pos + num_deleted :]
        for pos, char, num_deleted in edits
    }


def test_mutated_timestamps_match_reference_parser(spark, any_session):
    texts = {
        None,
        "",
        "0000-00-00 00:00:00",
        "2024-01-05",
        "2024-01-05 08:26",
        "1/5/2024 8:26",
    }
    texts |= {"2024-1-1 1:1:1+1:00", "2024-1-1 1:1:1.1234", "01/05/2024 1:1:1"}
    for text in STANDARD_TIMES:
        texts |= mutate_text(text, "0123469/-: Tt.Z+\t\né３")
        for shortened in mutate_text(text, ""):
            texts |= {
                variant
                for variant in mutate_text(shortened, "1 .Z+")
                if len(variant) in (16, 19)
            }
    expected = {text: plain_lines.timestamp(text) for text in texts}
    assert read(spark, to_instant, expected) == expected


def test_parses_extended_timestamp_formats(spark, any_session):
    expected = STANDARD_TIMES | {
        "1/5/2024 8:26": datetime(2024, 1, 5, 8, 26),
        "12/5/2024": datetime(2024, 12, 5),
        "2024-01-05": datetime(2024, 1, 5),
        "2024-01-05 08:26:00.5": datetime(2024, 1, 5, 8, 26, 0, 500_000),
        "2024-01-05 08:26:00.123456": datetime(2024, 1, 5, 8, 26, 0, 123_456),
    }
    expected |= dict.fromkeys(
        ["29/01/2024 09:15", "2/30/2024", "001/5/2024", "1/5/2024 24:00", None]
    )
    expected |= dict.fromkeys(
        f"2024-01-05 08:26{suffix}" for suffix in ("", ":00Z", ":00 ", ":00.")
    )
    assert read(spark, to_instant, expected, "string", EXTENDED_FORMATS) == expected


def test_custom_formats_support_month_names_and_zone_offsets(spark):
    expected = {
        "5 Jan 2024": datetime(2024, 1, 5),
        "2024-01-05T10+02:00": datetime(2024, 1, 5, 8),
    }
    assert (
        read(
            spark, to_instant, expected, "string", ["d MMM yyyy", "yyyy-MM-dd'T'HHXXX"]
        )
        == expected
    )


@pytest.mark.parametrize(
    ("stored_as", "value"),
    [
        ("date", date(2024, 3, 10)),
        ("timestamp", datetime(2024, 3, 10, 2, 30, 0, 250)),
        ("timestamp_ntz", datetime(2024, 3, 10, 2, 30, 0, 250)),
        ("timestamp_ntz", datetime(1969, 12, 31, 23, 59, 59, 999_999)),
    ],
)
def test_date_and_timestamp_types_are_interpreted_as_utc(
    spark, any_session, stored_as, value
):
    expected = {value: plain_lines.timestamp(value), None: None}
    assert read(spark, to_instant, expected, stored_as) == expected


def test_parses_quantity_strings(spark, any_session):
    expected = {
        "7": 7,
        "007": 7,
        " 3 ": 3,
        "+2": 2,
        "2.7": 2,
        "-1.9": -1,
        "1.2E1": 12,
        "5.": 5,
    }
    expected |= {str(limit): limit for limit in (2**63 - 1, -(2**63), 2**53 + 1)}
    expected |= {"2." + "9" * 40: 2, f"{2**63 - 1}.9": 2**63 - 1, "0" * 50 + "4": 4}
    expected |= dict.fromkeys(
        [None, "", "0.4", "many", "1,200", "３", "\t3", "NaN", "3d"], 0
    )
    expected |= dict.fromkeys([str(2**63), "9" * 60, "1e999999999", "1e-999999999"], 0)
    assert read(spark, to_quantity, expected) == expected


def test_parses_price_strings(spark, any_session):
    expected = {
        "4.95": "4.95",
        ".75": "0.75",
        " 2.50 ": "2.5",
        "1.2E1": "12",
        "3.33335": "3.3334",
    }
    expected |= {"-3.33335": "-3.3334", "0.00004" + "9" * 40: "0", "9" * 14: "9" * 14}
    expected |= dict.fromkeys(
        [None, "", "4,95", "$4.95", "NaN", "Infinity", "1e30", "1e14"], "0"
    )
    assert read(spark, to_price, expected) == {
        text: Decimal(n) for text, n in expected.items()
    }


@pytest.mark.parametrize(
    ("function", "rule"),
    [(to_quantity, plain_lines.quantity), (to_price, plain_lines.price)],
)
def test_short_strings_match_reference_number_parsers(spark, function, rule):
    texts = ["".join(chars) for n in range(6) for chars in product("09.e- ", repeat=n)]
    assert read(spark, function, texts) == {text: rule(text) for text in texts}


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(st.floats(-1e9, 1e9), min_size=50))
def test_doubles_match_reference_number_parsers(spark, doubles):
    doubles = [
        *doubles,
        None,
        nan,
        inf,
        -inf,
        1e300,
        2.0**63,
        -(2.0**63),
        1.00005,
        2.00025,
    ]
    for parser, reference in [
        (to_quantity, plain_lines.quantity),
        (to_price, plain_lines.price),
    ]:
        assert read(spark, parser, doubles, "double") == {
            n: reference(n) for n in doubles
        }


def test_converts_float_bigint_and_decimal_inputs(spark, any_session):
    assert read(spark, to_price, [1.00005], "float") == {1.00005: Decimal("1.0001")}
    assert read(spark, to_price, [7, 10**14], "bigint") == {7: 7, 10**14: 0}
    expected = {Decimal("-2.9"): -2, Decimal(10**20): 0}
    assert read(spark, to_quantity, expected, "decimal(30,1)") == expected


def test_parses_probability_strings(spark, any_session):
    expected = {
        "[0.7,0.3]": 0.3,
        "[0.7, 0.3]": 0.3,
        "[0.1,0.2,0.7]": 0.7,
        "[0.9,1.0E-4]": 0.0001,
    }
    expected |= {
        "[[0.7,0.3]]": 0.3,
        " [0.7,0.3": 0.3,
        "\t0.42\n": 0.42,
        "57": 57.0,
        "1e999": inf,
    }
    expected |= {"nan": nan, "-NaN": nan, "+inf": inf, "-Infinity": -inf}
    expected |= dict.fromkeys(
        ["[0.3]", "0.7,0.3", "[0.7,0.3] ", "[0.7,]", "(2,[1],[1.0])", "1d", ""]
    )
    text_df = make_df(spark, [(text,) for text in [*expected, None]], "text string")
    parsed_df = text_df.select("text", parse_probability(text_df.text))
    assert_rows_equal(parsed_df, [*expected.items(), (None, None)])


def test_formatted_probability_round_trips_exactly(spark):
    probabilities = [0.0, 1.0, 0.25, 1 / 3, 1e-300, 1 - 1e-16, None]
    text_df = make_df(spark, zip(probabilities), "p double").select(
        format_probability(col("p")).alias("p")
    )
    assert collect_column(text_df)[:3] == ["[1.0,0.0]", "[0.0,1.0]", "[0.75,0.25]"]
    assert collect_column(text_df.select(parse_probability(text_df.p))) == probabilities
