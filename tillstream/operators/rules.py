"""The raw and metric validation rules.

The raw rule applies to the events table. The metric rule applies to the running totals and is less strict: an event
without a user or a time still counts towards its source's revenue. Both require the `price_value` column.
Empty strings count as present, nothing is trimmed, and neither a price's sign nor a time's content is checked.
"""

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, when

from tillstream.functions.text import NUMBER_SQL, TIME_SQL
from tillstream.operators.parsing import PARSED_MESSAGES_SQL, parse_events
from tillstream.schema import EVENT_TYPES

VALID = "valid"
INVALID = "invalid"
UNDECIDED = "undecided"
VERDICTS = (VALID, INVALID, UNDECIDED)


@dataclass(frozen=True)
class ValidationRule:
    """A set of field checks that must all pass.

    An event that fails only because `event_type` is null is undecided: it is neither kept nor reported as invalid.
    With `reject_undecided` it counts as invalid.
    """

    name: str
    fields: tuple[str, ...]
    event_types: tuple[str, ...] = EVENT_TYPES
    reject_undecided: bool = False

    def read(self, messages: DataFrame, *extra_fields: str) -> DataFrame:
        """Parse messages into events with the fields this rule checks, plus any `extra_fields`."""
        return parse_events(
            messages, list(dict.fromkeys([*self.fields, *extra_fields]))
        )

    def read_valid(self, messages: DataFrame, *extra_fields: str) -> DataFrame:
        """Parse messages like `read`, keeping only valid events."""
        return self.valid(self.read(messages, *extra_fields))

    def is_sound(self, field: str) -> Column:
        """Return whether a field passes its check; never null."""
        if field == "event_type":
            return col(field).isNotNull() & col(field).isin(*self.event_types)
        return col("price_value" if field == "price" else field).isNotNull()

    def passes(self, *, apart_from: str | None = None) -> Column:
        """Return whether all checks pass, skipping the `apart_from` field if given; never null."""
        checks = (self.is_sound(field) for field in self.fields if field != apart_from)
        return reduce(operator.and_, checks, lit(True))

    def verdict(self) -> Column:
        """Return the validation status, one of VERDICTS."""
        status = when(self.passes(), VALID)
        if not self.reject_undecided:
            status = status.when(
                col("event_type").isNull() & self.passes(apart_from="event_type"),
                UNDECIDED,
            )
        return status.otherwise(INVALID)

    def faults(self) -> list[Column]:
        """Return one expression per checked field: the field's name if it fails validation, otherwise null."""
        return [when(~self.is_sound(field), field) for field in self.fields]

    def count(self, status: str) -> Column:
        """Return an aggregate expression that counts events with the given validation status."""
        return count_if(self.verdict() == status)

    def valid(self, events: DataFrame) -> DataFrame:
        return events.where(self.passes())

    def invalid(self, events: DataFrame) -> DataFrame:
        return events.where(self.verdict() == INVALID)

    def refused(self, events: DataFrame) -> DataFrame:
        """Return both invalid and undecided events."""
        return events.where(~self.passes())


RAW_RULE = ValidationRule(
    "raw", ("event_id", "user_id", "event_type", "price", "event_time", "source")
)
METRIC_RULE = ValidationRule("metric", ("event_id", "event_type", "price", "source"))


_VERDICTS_SQL = """
event_id IS NOT NULL AND source IS NOT NULL AND price_value IS NOT NULL
    AND event_type IN ('view', 'add_to_cart', 'purchase') AS metric_holds,
metric_holds AND user_id IS NOT NULL AND event_time IS NOT NULL AS raw_holds,
CASE metric_holds WHEN true THEN 'valid' WHEN false THEN 'invalid' ELSE 'undecided' END AS metric_verdict,
CASE raw_holds WHEN true THEN 'valid' WHEN false THEN 'invalid' ELSE 'undecided' END AS raw_verdict
"""

VALIDATED_MESSAGES_SQL = f"""
SELECT *, {_VERDICTS_SQL},
       concat_ws(',', if(event_id IS NULL, 'event_id', NULL), if(user_id IS NULL, 'user_id', NULL),
                 if(event_type IN ('view', 'add_to_cart', 'purchase'), NULL, 'event_type'),
                 if(price_value IS NULL, 'price', NULL), if(event_time IS NULL, 'event_time', NULL),
                 if(source IS NULL, 'source', NULL)) AS faults
FROM ({PARSED_MESSAGES_SQL})
"""

ON_TIME_MESSAGES_SQL = f"""
SELECT * FROM ({VALIDATED_MESSAGES_SQL})
WHERE event_instant BETWEEN arrived_at - INTERVAL 1 HOUR AND arrived_at + INTERVAL 1 HOUR
"""

VALIDATED_REPLAY_SQL = f"""
SELECT *, {_VERDICTS_SQL}
FROM (SELECT *, {NUMBER_SQL.format(text="price")} AS price_value,
                {TIME_SQL.format(text="event_time")} AS event_instant
      FROM replay_events)
"""
