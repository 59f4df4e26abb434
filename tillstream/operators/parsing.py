"""Parse message payloads into events, for both batch and streaming DataFrames.

A parsed event keeps its seven fields as raw strings, while `price_value` and `event_instant` hold the typed
values. Validation needs both forms: a price must be numeric, but a time only has to be present.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    from_json,
    inline,
    map_keys,
    struct,
    to_json,
    when,
)

from tillstream.functions.clock import HOUR, is_within
from tillstream.functions.text import NUMBER_SQL, TIME_SQL, read_number, read_time
from tillstream.schema import EVENT_FIELDS

CLOCK_SKEW_TOLERANCE = HOUR

_CORRUPT_RECORD_COLUMN = "_unparsed"
_JSON_OPTIONS = {
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def _body() -> Column:
    return col("payload").cast("string")


def parse_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Add `body_kind` (object, missing, blank or malformed) and the requested fields as strings.

    Fields are null unless the payload is a JSON object. Parsing happens inside a generator, because the
    optimizer would otherwise repeat it for every filter on a field. This also prevents pruning of
    unused fields, so request only those that are needed.
    """
    schema = ", ".join(f"{name} string" for name in (*fields, _CORRUPT_RECORD_COLUMN))
    parsed = messages.select(
        "*", inline(array(from_json(_body(), schema, _JSON_OPTIONS)))
    )
    is_well_formed = col(_CORRUPT_RECORD_COLUMN).isNull()
    body_kind = (
        when(col("payload").isNull(), "missing")
        .when(_body().rlike(r"\A\s*+\z"), "blank")
        .when(is_well_formed, "object")
        .otherwise("malformed")
    )
    field_cols = (when(is_well_formed, col(name)).alias(name) for name in fields)
    return parsed.select(*messages.columns, body_kind.alias("body_kind"), *field_cols)


def body_keys() -> Column:
    """Return the payload's distinct top-level keys, or null if it is not a JSON object."""
    return array_distinct(
        map_keys(from_json(_body(), "map<string, string>", _JSON_OPTIONS))
    )


def _evaluate_once(value: Column) -> Column:
    return explode(array(value))


def with_price_value(events: DataFrame) -> DataFrame:
    """Add `price_value`, the price parsed as a number, or null if unparseable."""
    return events.withColumn("price_value", _evaluate_once(read_number(col("price"))))


def with_event_timestamp(events: DataFrame) -> DataFrame:
    """Add `event_instant`, the event time parsed as a timestamp, or null if unparseable."""
    return events.withColumn(
        "event_instant", _evaluate_once(read_time(col("event_time")))
    )


def parse_events(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Parse messages into events ready for validation. `fields` must include `price`."""
    return with_price_value(parse_messages(messages, fields))


def filter_on_time_events(events: DataFrame) -> DataFrame:
    """Add `event_instant` and keep events whose time parses and is within CLOCK_SKEW_TOLERANCE of arrival.

    Late or clock-skewed events would keep time-based results from ever being finalized.
    """
    return with_event_timestamp(events).where(
        is_within("event_instant", "arrived_at", CLOCK_SKEW_TOLERANCE)
    )


def select_typed_fields(events: DataFrame, *leading_cols: str) -> DataFrame:
    """Select `leading_cols` and the seven fields in their storage types: numeric price and timestamp event time."""
    typed = events.withColumns(
        {"price": col("price_value"), "event_time": read_time(col("event_time"))}
    )
    return typed.select(*leading_cols, *EVENT_FIELDS)


def to_payload() -> Column:
    """Serialize the seven string fields as a binary JSON payload."""
    return to_json(struct(*EVENT_FIELDS)).cast("binary")


# DuckDB rejects single quotes and trailing text and accepts trailing commas, so this query can't verify such payloads.
PARSED_MESSAGES_SQL = rf"""
WITH decoded AS (
    SELECT partition_no, log_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, msg_key, payload,
           try(decode(payload)) AS body
    FROM topic_messages
), objects AS (
    SELECT *, CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{{') THEN body END AS object FROM decoded
), fields AS (
    SELECT *, {", ".join(f"json_extract_string(object, '$.{name}') AS {name}" for name in EVENT_FIELDS)}
    FROM objects
)
SELECT *, {NUMBER_SQL.format(text="price")} AS price_value, {TIME_SQL.format(text="event_time")} AS event_instant
FROM fields
"""
