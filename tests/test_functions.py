"""Edge case tests for the cell, time, salary and text column functions."""

import math
import random
from datetime import date, datetime
from fractions import Fraction

import pytest

from jobtide.functions import cells, salary, text, times
from jobtide.plans.cleanse import cleanse
from tests.support import (
    evaluate_column_function,
    make_df,
    reference_normalize_text,
    collect_sorted_rows,
)

NOW = datetime(2024, 1, 31)
NOW_MS = 1_706_659_200_000


def assert_maps_to_expected(
    spark, function, cases: dict, data_type: str = "string"
) -> None:
    assert (
        dict(
            zip(
                cases, evaluate_column_function(spark, function, list(cases), data_type)
            )
        )
        == cases
    )


def test_only_exact_tokens_count_as_missing(spark):
    missing = dict.fromkeys([None, "", "NA", "N/A", "NaN", "null", "None"])
    assert_maps_to_expected(
        spark,
        cells.missing_to_null,
        missing | {t: t for t in ("na", " ", "NULL", "NA ")},
    )


def test_strips_single_float_suffix_from_codes(spark):
    cases = {
        "12.0": "12",
        "12.00": "12.00",
        "1.0.0": "1.0",
        "120": "120",
        "ầ.0": "ầ",
        None: None,
    }
    assert_maps_to_expected(spark, cells.strip_float_suffix, cases)


def test_parse_number_accepts_only_finite_decimal_literals(spark):
    rejected = dict.fromkeys(
        ["1,000", "5 triệu", "inf", "NaN", "1e999", " 5", "5\n", "5d", "0x1p3"]
    )
    accepted = {"12000000.0": 12e6, "-.5": -0.5, "+7.": 7.0, "1.2E7": 12e6}
    assert_maps_to_expected(spark, cells.parse_number, rejected | accepted)


def test_float_codes_are_repaired_without_precision_loss(spark):
    rng = random.Random(3)

    def random_digits(max_length: int) -> str:
        return "".join(rng.choices("0000019", k=rng.randint(1, max_length)))

    codes = [f"{random_digits(20)}.{random_digits(3)}" for _ in range(500)]
    codes += [
        f"{random_digits(2)}.{random_digits(45)}E{random_digits(2)}"
        for _ in range(1500)
    ]
    integer_codes = {c: Fraction(c) for c in codes if Fraction(c).denominator == 1}
    unchanged_codes = [None, "007", "-1.0", "1.0e3", "1.0\n", "1.", "1.0E" + "9" * 400]
    cases = {c: c for c in codes + unchanged_codes}
    cases |= {c: str(number) for c, number in integer_codes.items() if number < 10**18}
    cases |= {
        "2.0001234E8": "200012340",
        "0.0E" + "9" * 400: "0",
        "9" * 18 + ".0": "9" * 18,
    }
    assert_maps_to_expected(spark, cells.repair_code, cases)


def test_converts_epoch_ms_to_iso(spark):
    cases = {
        1705307400999: "2024-01-15T08:30:00",
        999: "1970-01-01T00:00:00",
        -1500: "1969-12-31T23:59:58",
        -62135596800000: "0001-01-01T00:00:00",
        253402300799999: "9999-12-31T23:59:59",
        1710037800000: "2024-03-10T02:30:00",
    }
    fallback_cases = dict.fromkeys(
        [0, None, 253402300800000, -(2**63)], "2024-01-31T00:00:00"
    )
    assert_maps_to_expected(
        spark,
        lambda ms: times.epoch_ms_to_iso(ms, now=NOW),
        cases | fallback_cases,
        "bigint",
    )


def test_converts_iso_to_epoch_ms(spark):
    cases = {
        "2024-01-15T08:30:00": 1705307400000,
        "2024-01-15 08:30:00Z": 1705307400000,
        "2024-01-15T08:30": 1705307400000,
        "2024-01-15T08": 1705305600000,
        "2024-01-15T08:30:00.123999999": 1705307400123,
        "2024-01-15T08:30:00,5": 1705307400500,
        "2024-01-15T08:30:00+07:00": 1705282200000,
        "2024-01-15T08:30+07": 1705282200000,
        "2024-01-15T08:30:00-0030": 1705309200000,
        "2024-01-15T23:59:00+23:59": 1705276800000,
        "2024-01-15": 1705276800000,
        "1969-12-31T23:59:59.9995": -1,
    }
    invalid = [
        None,
        "",
        "junk",
        "08:30:00",
        "2024-02-30",
        "2024-01",
        "2024-1-5",
        "0000-01-01",
    ]
    invalid += [
        "2024-01-15T25:00:00",
        "2024-01-15T08:30:00+25:00",
        " 2024-01-15",
        "2024-01-15Z",
    ]
    cases |= dict.fromkeys(invalid, NOW_MS)
    assert_maps_to_expected(
        spark, lambda iso: times.iso_to_epoch_ms(iso, now=NOW), cases
    )


@pytest.mark.parametrize("zone", ["UTC", "Asia/Ho_Chi_Minh"])
def test_iso_round_trip_floors_to_seconds(spark, zone):
    timestamps = random.Random(4).sample(range(10**12, 2 * 10**12), 300)
    cases = {ms: ms - ms % 1000 for ms in timestamps}

    def round_trip(ms):
        return times.parse_iso(times.epoch_ms_to_iso(ms, zone), zone)

    assert_maps_to_expected(spark, round_trip, cases, "long")


def test_iso_formatting_uses_given_time_zone(spark):
    cases = {1705307400999: "2024-01-15T15:30:00"}
    assert_maps_to_expected(
        spark, lambda ms: times.epoch_ms_to_iso(ms, "Asia/Ho_Chi_Minh"), cases, "long"
    )


def test_weeks_start_on_monday(spark):
    cases = {
        0: date(1969, 12, 29),
        1705276800000: date(2024, 1, 15),
        -1: None,
        2**63 - 1: None,
    }
    assert_maps_to_expected(
        spark, times.week_start, cases | {1705276799999: date(2024, 1, 8)}, "long"
    )


def test_salaries_are_zero_filled_and_averaged_in_float32(spark):
    cases = [
        (8e6, 11e6, 9.5e6, "Entry"),
        (8e6, 12e6, 10e6, "Mid-level"),
        (20e6, 30e6, 25e6, "Senior"),
        (18e6, None, 9e6, "Entry"),
        (None, 30e6, 15e6, "Mid-level"),
        (math.nan, None, 0, "Entry"),
        (9_999_999, 10_000_000, 10e6, "Mid-level"),
        (24_999_999, 24_999_999, 25e6, "Senior"),
        (30e6, 10e6, 20e6, "Mid-level"),
        (-4e6, 0, -2e6, "Entry"),
    ]
    rows = [(index, *case[:2]) for index, case in enumerate(cases)]
    cleansed_df = cleanse(
        make_df(spark, rows, "number INT, min_salary DOUBLE, max_salary DOUBLE")
    )
    results = collect_sorted_rows(
        cleansed_df, "number", "average_salary", "salary_tier"
    )
    assert [row[1:] for row in results] == [case[2:] for case in cases]


def test_salary_tier_thresholds_are_configurable(spark):
    cases = {
        None: "Undefined",
        math.nan: "Senior",
        4.9: "Entry",
        5.0: "Mid-level",
        9.0: "Senior",
    }
    assert_maps_to_expected(
        spark,
        lambda pay: salary.salary_tier(pay, salary.SalaryTiers(5, 9)),
        cases,
        "double",
    )
    with pytest.raises(ValueError):
        salary.SalaryTiers(9, 5)


def test_text_normalization_matches_unicode_decomposition(spark):
    blocks = [
        range(0x800),
        range(0x1E00, 0x3000),
        range(0xFE00, 0xFF60),
        range(0x1F600, 0x1F610),
    ]
    texts = [f"a{chr(code_point)}B" for block in blocks for code_point in block]
    texts += ["  Kế-toán  (ĐÊM) ", "Ke\u0302\u0301 toa\u0301n", "🔥!!!", "", "a\n\tb"]
    assert_maps_to_expected(
        spark, text.fold, {t: reference_normalize_text(t) for t in texts} | {None: None}
    )


def test_ngrams_consist_of_consecutive_words(spark):
    cases = {"ab c ab c": ["ab c", "c ab", "ab c"], "abc": [], "": [], None: None}
    assert_maps_to_expected(
        spark,
        lambda normalized: text.ngrams(normalized, 2),
        cases | {"x" * 500_000: []},
    )


def test_utc_whole_second_parsing_matches_general_parser(spark):
    days = [
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "1969-12-31",
        "2023-02-29",
        "9999-12-31",
    ]
    texts = [
        f"{day}T{time}" for day in days for time in ("00:00:00", "23:59:59", "24:00:60")
    ]
    expected = evaluate_column_function(
        spark, lambda iso: times.parse_iso(iso, "+00:00"), texts
    )
    assert evaluate_column_function(spark, times.parse_iso, texts) == expected
