"""Test scalar value conversions."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from placeloom.errors import SpecError
from placeloom.functions import values
from placeloom.functions.columns import exact_sum
from placeloom.functions.dates import strftime
from placeloom.functions.text import fold, spaced_words
from tests.helpers import assert_rows, frame, collect_rows


def assert_conversions(spark, convert, cases):
    input_df = frame(spark, [(text,) for text in [*cases, None]], "text string")
    assert dict(collect_rows(input_df.select("text", convert(col("text"))))) == {
        **cases,
        None: None,
    }


INVALID_NUMBERS = [
    "",
    " ",
    ".",
    "-",
    "1,500",
    "1_000",
    "NaN",
    "inf",
    "1d",
    "0x1",
    "1e999",
    "1\n",
    "٣",
]


def test_to_number_parses_only_finite_decimals(spark):
    valid = {
        "+12": 12.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
        " 7 ": 7.0,
        "-2.5E-1": -0.25,
    }
    assert_conversions(spark, values.to_number, valid | dict.fromkeys(INVALID_NUMBERS))


def test_to_integer_truncates_toward_zero_and_returns_null_on_overflow(spark):
    valid = {"12.9": 12, "-12.9": -12, "1e3": 1000, "9007199254740993": 2**53}
    edge_cases = {
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "-1e19": None,
        "1e30": None,
    }
    assert_conversions(
        spark, values.to_integer, valid | edge_cases | dict.fromkeys(INVALID_NUMBERS)
    )


def test_to_year_is_unsigned_by_default(spark):
    texts = ["0885-01-01T00:00:00Z", "-0500-01-01", "-12000-01-01", "c. 1348", "885"]
    assert_conversions(
        spark,
        values.to_year,
        dict(zip(texts, [885, 500, 1200, 1348, None], strict=True)),
    )
    signed_cases = dict(zip(texts, [885, -500, -12000, None, None], strict=True))
    assert_conversions(
        spark, lambda text: values.to_year(text, signed=True), signed_cases
    )


def test_to_point_parses_longitude_first(spark):
    valid = {
        "Point(14.4167 50.0833)": {"latitude": 50.0833, "longitude": 14.4167},
        "Point(4e2 -.5)": {"latitude": -0.5, "longitude": 400.0},
    }
    invalid = ["Point(1)", "Point(1  2)", "Point( 1 2)", "POINT(1 2)"]
    invalid += ["Point(1 2)\n", "Point(1e999 2)"]
    assert_conversions(spark, values.to_point, valid | dict.fromkeys(invalid))


def test_to_url_requires_scheme_and_authority(spark):
    valid = [
        "ftp://x/y",
        "https://plzeň.example",
        "http://a_b.example/",
        "http://x.example/a b",
    ]
    invalid = [
        "www.a.example",
        "mailto:a@b.example",
        "http://",
        "//x",
        "file:///a",
        " http://x",
    ]
    assert_conversions(
        spark, values.to_url, {url: url for url in valid} | dict.fromkeys(invalid)
    )


def test_short_id(spark):
    cases = {
        "http://kg.example/entity/Q1085": "Q1085",
        "FAQ12": "Q12",
        "abc": "abc",
        "": "",
    }
    assert_conversions(spark, values.short_id, cases)


def test_within_bounds_enforces_zero_bound(spark):
    cases = {"-1": False, "0": True, "1000": True, "1000.5": False, "x": None}
    assert_conversions(
        spark, lambda text: values.within_bounds(values.to_number(text), 0, 1000), cases
    )


def test_folding_ignores_case_accents_and_unicode_form(spark):
    cases = {
        "HŮRVÉ": "hurve",
        "Hu\u030arve\u0301": "hurve",
        "Łódź": "łodz",
        "ЙОД": "иод",
        "A": "a",
    }
    assert_conversions(spark, fold, cases)
    assert_conversions(
        spark, spaced_words, {"Dorná-nad  Labem 2": " dorna nad labem 2 ", "?": " "}
    )


def test_strftime_matches_python_formatting(spark):
    day = date(2025, 3, 9)
    date_format = "%d.%m.%Y o'clock %y %j %b %A 100%%"
    dates_df = frame(spark, [(day,)], "day date")
    assert_rows(
        dates_df.select(strftime(col("day"), date_format)),
        [(day.strftime(date_format),)],
    )
    with pytest.raises(SpecError, match="%Q"):
        strftime(col("day"), "%Q")


def test_exact_sum_tolerates_intermediate_overflow_and_returns_null_on_final_overflow(
    spark,
):
    max_long = 2**63 - 1
    numbers_df = frame(
        spark,
        [(1, max_long), (1, max_long), (1, -max_long), (2, max_long), (2, 1)],
        "key int, n bigint",
    )
    assert_rows(
        numbers_df.groupBy("key").agg(exact_sum(col("n"))), [(1, max_long), (2, None)]
    )
