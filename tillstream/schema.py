"""Field names, event types and shared constants for the event stream."""

from datetime import timedelta

# Event fields in the order producers send them. All arrive as strings.
EVENT_FIELDS = (
    "event_id",
    "user_id",
    "event_type",
    "product_id",
    "price",
    "event_time",
    "source",
)
EVENT_VALUE_FIELDS = EVENT_FIELDS[1:]

VIEW = "view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
EVENT_TYPES = (VIEW, ADD_TO_CART, PURCHASE)

TOTALS_FIELDS = ("source", "event_count", "total_revenue")

MESSAGE_ID = ("partition_no", "log_offset")
ARRIVAL_ORDER = ("arrived_at", *MESSAGE_ID)
EVENT_ORDER = ("event_time", "event_id")

# Inactivity timeout: a longer gap between a user's consecutive events ends the session.
SESSION_GAP = timedelta(minutes=30)
