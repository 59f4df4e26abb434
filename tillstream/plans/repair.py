"""Repair events that were rejected only because of formatting errors.

No values are imputed: missing fields stay missing, and a price stays rejected if it is ambiguous, such as `1,249`,
or is not in the shop's currency.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower, regexp_replace, translate, trim, when

from tillstream.functions.text import NUMBER_SQL
from tillstream.operators.ordered import SUM, annotate, agg_cumulative
from tillstream.operators.parsing import parse_events, with_price_value
from tillstream.operators.ranking import get_latest_per_key
from tillstream.operators.rules import VALIDATED_MESSAGES_SQL, RAW_RULE, ValidationRule
from tillstream.schema import ARRIVAL_ORDER, EVENT_FIELDS, EVENT_VALUE_FIELDS
from tillstream.sources.datasets import load_messages
from tillstream.sources.scratch import materialize

DOLLAR_SIGN = "$"

_DECIMAL_COMMA = r"\A-?\d+,\d\d?\z"
_GROUPED_THOUSANDS = r"\A-?\d{1,3}(,\d{3})+\.\d+\z"


def normalize_event_type(text: Column) -> Column:
    """Normalize event types such as `Purchase`, `view ` and `add-to-cart` to their canonical spelling."""
    return translate(lower(trim(text)), "- ", "__")


def normalize_price(text: Column, currency: str = DOLLAR_SIGN) -> Column:
    """Normalize `$14.50`, `14,50 $` and `1,249.00` to numeric strings. Only the `currency` symbol is stripped."""
    symbol_pattern = re.escape(currency)
    amount = trim(
        regexp_replace(trim(text), rf"\A{symbol_pattern}|{symbol_pattern}\z", "")
    )
    return (
        when(amount.rlike(_DECIMAL_COMMA), translate(amount, ",", "."))
        .when(amount.rlike(_GROUPED_THOUSANDS), translate(amount, ",", ""))
        .otherwise(amount)
    )


def repair_rejected_events(
    messages: DataFrame, rule: ValidationRule = RAW_RULE, currency: str = DOLLAR_SIGN
) -> DataFrame:
    """Build replay rows, in arrival order, from the latest repairable message of each ID that was never valid.

    Event IDs already corrected by their producer are excluded to avoid double counting in the totals. As a result,
    rerunning after the output has been replayed returns no rows.
    """
    was_valid = col("was_valid")
    validated = parse_events(messages).withColumn("was_valid", rule.passes())
    normalized = validated.withColumns(
        {
            "event_type": when(~was_valid, normalize_event_type(col("event_type"))),
            "price": when(~was_valid, normalize_price(col("price"), currency)),
        }
    )
    # Valid messages are needed only to outrank repaired ones with the same ID, so null their values before the shuffle.
    candidates = with_price_value(normalized).where(was_valid | rule.passes())
    projected = candidates.select(
        "event_id",
        was_valid,
        *(
            when(~was_valid, col(name)).alias(name)
            for name in ARRIVAL_ORDER + EVENT_VALUE_FIELDS
        ),
    )
    repaired = materialize(
        get_latest_per_key(
            projected, ["event_id"], ["was_valid", *ARRIVAL_ORDER]
        ).where(~was_valid)
    )
    return annotate(
        repaired, [], ARRIVAL_ORDER, line_no=agg_cumulative(SUM, lit(1))
    ).select("line_no", *EVENT_FIELDS)


def mended_rejects(
    spark: SparkSession, data_dir: str, currency: str = DOLLAR_SIGN
) -> DataFrame:
    """Repair events lost to a malformed event type or price and return them ready for replay."""
    return repair_rejected_events(load_messages(spark, data_dir), currency=currency)


REPAIRED_EVENTS_SQL = rf"""
WITH judged AS (
    SELECT *, trim(regexp_replace(trim(price, ' '), '^\$|\$$', '', 'g'), ' ') AS bare FROM ({VALIDATED_MESSAGES_SQL})
), mended AS (
    SELECT * REPLACE (
        regexp_replace(lower(trim(event_type, ' ')), '[- ]', '_', 'g') AS event_type,
        CASE WHEN regexp_matches(bare, '{_DECIMAL_COMMA}') THEN replace(bare, ',', '.')
             WHEN regexp_matches(bare, '{_GROUPED_THOUSANDS}') THEN replace(bare, ',', '') ELSE bare END AS price)
    FROM judged ANTI JOIN (SELECT event_id FROM judged WHERE raw_holds) USING (event_id)
), passing AS (
    SELECT * FROM mended
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND event_time IS NOT NULL AND source IS NOT NULL
      AND event_type IN ('view', 'add_to_cart', 'purchase') AND {NUMBER_SQL.format(text="price")} IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC, partition_no DESC, log_offset DESC) = 1
)
SELECT row_number() OVER (ORDER BY arrived_at, partition_no, log_offset) AS line_no,
       event_id, user_id, event_type, product_id, price, event_time, source
FROM passing
"""
