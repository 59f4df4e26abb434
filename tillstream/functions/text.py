"""Parse and format numbers and timestamps. Malformed input returns null and never fails a job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    concat,
    format_string,
    lit,
    make_valid_utf8,
    pmod,
    replace,
    timestamp_add,
    unix_micros,
    when,
)

from tillstream.functions.clock import SECOND, to_micros

ASCII_SPACE = " \t\n\x0b\f\r"

# Spark's casts accept formats that producers aren't allowed to send (hexadecimal floats, bare years, zone names),
# so the valid formats are matched explicitly.
_DECIMAL_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?[dDfF]?"
_NUMBER_PATTERN = (
    rf"\A\s*+(?:[+-]?(?:{_DECIMAL_PATTERN}|(?i:infinity|inf))|(?i:nan))\s*+\z"
)
_LOCAL_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_ZONE_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"


def read_number(text: Column) -> Column:
    """Parse a decimal number, NaN or infinity, ignoring surrounding whitespace."""
    return when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))


def read_time(text: Column) -> Column:
    """Parse an ISO timestamp with optional fractional seconds and offset. Assume UTC if there is no offset."""
    trimmed = btrim(text, lit(ASCII_SPACE))
    with_zone = when(
        trimmed.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), concat(trimmed, lit("Z"))
    )
    return with_zone.when(
        trimmed.rlike(rf"{_LOCAL_TIME_PATTERN}{_ZONE_PATTERN}\z"), trimmed
    ).try_cast("timestamp")


def iso_text(instant: Column | str) -> Column:
    """Format a timestamp as UTC `YYYY-MM-DDTHH:MM:SS`, appending six-digit microseconds only if nonzero."""
    epoch_micros = unix_micros(instant)
    fraction = pmod(epoch_micros, lit(to_micros(SECOND)))
    epoch = lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    whole_second = timestamp_add("MICROSECOND", epoch_micros - fraction, epoch).cast(
        "string"
    )
    fraction_suffix = when(fraction > 0, format_string(".%06d", fraction)).otherwise("")
    return concat(replace(whole_second, lit(" "), lit("T")), fraction_suffix)


def money_text(amount: Column) -> Column:
    return format_string("$%.2f", amount)


def decode_utf8(data: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(data.cast("string"))


# DuckDB equivalents of read_number and read_time, as templates with a {text} placeholder.
NUMBER_SQL = r"""
CASE WHEN regexp_full_match({text}, '(?i)[\s\v]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?[df]?|infinity|inf)|nan)[\s\v]*')
     THEN CAST(regexp_replace(regexp_replace({text}, '[\s\v]', '', 'g'), '([\d.])[dDfF]$', '\1') AS DOUBLE) END
"""

TIME_SQL = r"""
CASE WHEN regexp_full_match({text},
        '[\s\v]*\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?[\s\v]*')
     THEN make_timestamp(epoch_us(TRY_CAST(
        regexp_extract({text}, '\d{{4}}.{{15}}(\.\d{{1,6}})?')
        || coalesce(nullif(regexp_extract({text}, '[+-]\d\d:\d\d'), ''), '+00:00') AS TIMESTAMPTZ))) END
"""
