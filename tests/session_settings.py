"""Spark session configurations that must not affect query results."""

from tillstream.operators.skew import SLICE_ROWS_SETTING

# Use tiny slices and disable automatic broadcast joins so small inputs exercise the code paths for large ones.
SMALL_SLICE_CONF = {
    SLICE_ROWS_SETTING: "10",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Use a time zone with DST and a half-hour offset, and disable ANSI mode for lenient casts.
NON_DEFAULT_CONF = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
}
