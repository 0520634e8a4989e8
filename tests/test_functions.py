"""Tests for the column functions, focusing on edge cases where parsers tend to differ."""

import math
import sys
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, transform

from tallygrove.functions import (
    catalog,
    clock,
    districts,
    geo,
    numbers,
    scores,
    strings,
)
from tallygrove.functions.csv_fields import csv_fields, unquote


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of a dict to its value."""

    def assert_cases(func, cases, dtype="string"):
        df = spark.createDataFrame([(value,) for value in cases], f"value {dtype}")
        assert dict(df.select("value", func(col("value"))).collect()) == cases

    return assert_cases


def test_strip_matches_python_strip(check):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    assert list(strings.WHITESPACE) == spaces
    unchanged = "\N{ZERO WIDTH SPACE}a"
    cases = {f"{space}a{space}b{space * 2}": f"a{space}b" for space in spaces}
    check(strings.strip, {**cases, unchanged: unchanged, " ": "", None: None})


def test_only_single_spaces_separate_tokens(check):
    check(strings.tokens, {"": [""], " A  b.\tc ": ["", "A", "", "b.\tc", ""]})
    check(
        lambda text: strings.tokens(text, multiline=True),
        {"a\r\nb\n\nc d": [*"ab", "", *"cd"]},
    )
    check(strings.words, {"": [], " a  b ": ["a", "b"]})


@pytest.mark.parametrize("separator", ["|", ".", "\\", "\t", "::"])
def test_split_treats_separator_as_literal(check, separator):
    parts = ["", "a", "", "b", ""]
    check(
        lambda text: strings.split_literal(text, separator),
        {separator.join(parts): parts},
    )


def test_case_insensitive_sort_preserves_case_variants(check):
    def sort_and_join(text):
        return strings.join_list(strings.sort_ignoring_case(strings.words(text)))

    check(sort_and_join, {"b é a B A z": "A, a, B, b, z, é"})


def test_codes_are_padded_without_truncation(check):
    check(strings.pad_code, {7: "07", 20: "20", 116: "116", None: None}, "int")


def test_decimals(check):
    accepted = {"1e3": 1000, "+5": 5, ".5": 0.5, "5.": 5, "008": 8, "-1.20E+01": -12}
    rejected = [
        "",
        ".",
        "12,5",
        "1d",
        "1f",
        "0x1p3",
        "nan",
        "Infinity",
        "1_0",
        "٣",
        "1e999",
        "1\n",
    ]
    check(numbers.to_double, accepted | dict.fromkeys(rejected))


def test_integers(check):
    accepted = {"+7": 7, "-0": 0, "0" * 40 + "1": 1, str(-(2**63)): -(2**63)}
    check(
        numbers.to_long,
        accepted | dict.fromkeys(["", "+", "7.0", "1e3", " 7", str(2**63)]),
    )


def test_dates(check):
    rejected = ["2023-02-29", "2023-1-5", "2023", "0000-01-01", "2023-01-05 10:00", ""]
    check(numbers.to_date, {"2024-02-29": date(2024, 2, 29)} | dict.fromkeys(rejected))


def test_weighted_sum_truncates_to_shorter_input_and_returns_null_on_overflow(check):
    def compute_seconds(hours):
        return numbers.weighted_sum([hours, lit(19)], clock.SECONDS_PER_UNIT)

    check(compute_seconds, {8: 29_940, 2**62: None, None: None}, "bigint")


def test_districts(check):
    by_ordinal = {"VALMORNE 16E ARRDT": 16, "1ER ARRDT": 1, "116E": 16, "3\xa0e": 3}
    by_number = {"Valmorne 7": 7, "21E 5": 5}
    unknown = dict.fromkeys(["21 E 5", "99016", "12ème", "BOIS", "0", ""])
    check(districts.district, by_ordinal | by_number | unknown)
    for rule, cases in (
        ("ordinal", by_ordinal),
        ("number", by_number),
        ("none", unknown),
    ):
        check(districts.district_rule, dict.fromkeys(cases, rule))
    check(lambda text: districts.district(text, last=9), {"9E": 9, "10E": None})


def test_positions(check):
    accepted = {"46.5, 3.25": (46.5, 3.25), "-90 ,180": (-90, 180), "0,0": (0, 0)}
    rejected = ["", "46.5", "46,5, 3,25", "91, 0", "0, -181", "NaN, 0"]
    check(geo.parse_position, accepted | dict.fromkeys(rejected))


def test_to_cartesian_preserves_distance_across_antimeridian(spark):
    positions_df = spark.createDataFrame(
        [(0.0, 179.9999), (0.0, -179.9999)], "lat double, lon double"
    )
    west, east = positions_df.select(geo.to_cartesian("lat", "lon")).collect()
    arc = math.radians(0.0002) * geo.EARTH_RADIUS_M
    assert math.dist(west, east) == pytest.approx(geo.chord_length(arc), abs=1e-7)


def test_csv_fields(check):
    long_title = 'a "b", ' * 20_000
    accepted = {
        "": [""],
        "a, b ,": ["a", " b ", ""],
        '10,"Say ""Hi"", Bob",\\': ["10", 'Say "Hi", Bob', "\\"],
        '"",""""': ["", '"'],
        '"' + long_title.replace('"', '""') + '"': [long_title],
    }
    rejected = ['a"b', '"a', '"a"b', ' "a"', '"a\\"b"']
    check(
        lambda line: transform(csv_fields(line), unquote),
        accepted | dict.fromkeys(rejected),
    )


def test_catalog_attributes(check):
    check(
        catalog.release_year,
        {"A (1900) II (1983) ": 1983, "A (2018-)": None, None: None},
    )
    check(catalog.genre_list, {"A||A| a": ["A", "", "A", " a"], None: None})
    check(catalog.genre_set, {"A||A| a": ["A", "", " a"]})


def test_balance_peaks_at_an_even_split(check):
    check(scores.balance, {0.0: 0, 0.25: 0.5, 0.5: 1, 1.0: 0}, "double")


def test_format_duration_supports_any_number_of_hours(check):
    longest = f"{(2**63 - 1) // 3600}:30:07"
    check(
        clock.format_duration,
        {0: "0:00:00", 471_909: "131:05:09", 2**63 - 1: longest},
        "bigint",
    )
