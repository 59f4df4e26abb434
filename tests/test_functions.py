import math
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from tests.building import columns
from tests.comparing import assert_rows_equal
from tillstream.functions.clock import (
    DAY,
    HOUR,
    period_index,
    shift_timestamp,
    utc_day,
    utc_monday,
)
from tillstream.functions.numbers import is_finite, equal_to_the_cent
from tillstream.functions.text import (
    decode_utf8,
    iso_text,
    money_text,
    read_number,
    read_time,
)


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


@pytest.fixture(params=["own settings", "foreign settings"])
def maps(request, spark):
    """Return a helper that asserts a column expression maps each dictionary key to its value."""
    if request.param == "foreign settings":
        request.getfixturevalue("foreign_session")

    def assert_mapping(expression, cases):
        input_df = columns(spark, given=list(cases))
        assert_rows_equal(
            input_df.select("given", expression(col("given")).alias("result")),
            list(cases.items()),
        )

    return assert_mapping


def test_read_number_parses_numeric_strings(maps):
    common_cases = {
        "19.99": 19.99,
        " 19.99\t\n": 19.99,
        "-4.5": -4.5,
        "+5": 5.0,
        ".5": 0.5,
        "5.": 5.0,
        "1e3": 1000.0,
    }
    edge_cases = {
        "2d": 2.0,
        "2.5f": 2.5,
        "nAn": math.nan,
        "-INF": -math.inf,
        "+Infinity": math.inf,
        "1e999": math.inf,
    }
    maps(read_number, {**common_cases, **edge_cases})


def test_read_number_returns_null_for_invalid_input(maps):
    common_cases = [None, "", " ", "abc", "true", "1,249.00", "1_000", "$5", "5 €"]
    edge_cases = ["0x10", "0x1p3", "-NaN", "1e", ".", "١", "\x011"]
    maps(read_number, dict.fromkeys(common_cases + edge_cases))


def test_read_time_assumes_utc_unless_offset_is_given(maps):
    cases = {
        "2025-03-09T02:30:00": utc(2025, 3, 9, 2, 30),
        " 2025-03-09 02:30:00.25\n": utc(2025, 3, 9, 2, 30, 0, 250000),
        "2025-03-09T02:30:00.123456789Z": utc(2025, 3, 9, 2, 30, 0, 123456),
        "2025-03-09T02:30:00+05:30": utc(2025, 3, 8, 21),
        "1969-12-31T23:59:59-01:00": utc(1970, 1, 1, 0, 59, 59),
    }
    maps(read_time, cases)


def test_read_time_returns_null_for_invalid_input(maps):
    out_of_range = [
        "2025-02-30T00:00:00",
        "2025-03-03T24:00:00",
        "2025-03-03T10:00:00+25:00",
    ]
    maps(
        read_time,
        dict.fromkeys(
            [
                None,
                "",
                "now",
                "1741000000000",
                "03/04/2025 10:00",
                "10:00:00",
                *out_of_range,
            ]
        ),
    )


def test_iso_text_includes_fractional_seconds_only_when_nonzero(maps):
    cases = {
        utc(2025, 3, 9, 2, 30): "2025-03-09T02:30:00",
        utc(2025, 3, 9, 2, 30, 0, 41000): "2025-03-09T02:30:00.041000",
        utc(1969, 12, 31, 23, 59, 59, 5): "1969-12-31T23:59:59.000005",
        None: None,
    }
    maps(iso_text, cases)


def test_money_text_has_two_decimals_and_no_exponent(maps):
    maps(
        money_text,
        {
            0.0: "$0.00",
            99.47999999999999: "$99.48",
            1.5e12: "$1500000000000.00",
            -5.0: "$-5.00",
        },
    )


def test_invalid_utf8_becomes_replacement_characters(maps):
    # The invalid byte sequences are synthetic test data.
    payloads = [
        b"",
        "é\n€".encode(),
        b"a\xffb\xfe",
        b"cut \xe2\x82",
        b"\xc0\xaf",
        b"\xf0\x9f\x9bx",
    ]
    maps(
        decode_utf8,
        {
            None: None,
            **{payload: payload.decode(errors="replace") for payload in payloads},
        },
    )


def test_date_functions_use_utc_and_handle_pre_epoch_timestamps(maps):
    end_of_1969 = utc(1969, 12, 31, 23, 59, 59, 999999)
    sunday_night = utc(2025, 3, 9, 23, 59)
    maps(
        lambda timestamp: period_index(timestamp, HOUR),
        {end_of_1969: -1, utc(1970, 1, 1, 1): 1},
    )
    maps(
        utc_day, {end_of_1969: date(1969, 12, 31), utc(2025, 3, 10): date(2025, 3, 10)}
    )
    maps(
        utc_monday,
        {sunday_night: date(2025, 3, 3), utc(2025, 3, 10): date(2025, 3, 10)},
    )
    maps(
        lambda timestamp: shift_timestamp(timestamp, DAY),
        {utc(2025, 3, 9): utc(2025, 3, 10)},
    )


def test_finite_numbers(maps):
    maps(
        is_finite,
        {
            0.0: True,
            -1e308: True,
            math.nan: False,
            math.inf: False,
            -math.inf: False,
            None: False,
        },
    )


def test_amounts_are_compared_in_cents_with_half_even_rounding(maps):
    cases = {
        0.12: True,
        0.1200000001: True,
        0.125: True,
        0.13: False,
        math.nan: False,
        None: False,
    }
    maps(lambda amount: equal_to_the_cent(amount, lit(0.12)), cases)
