"""Forecast hourly message volume as an hour-of-day baseline multiplied by a day-of-week factor."""

from datetime import UTC, datetime
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    median,
    pmod,
    sqrt,
    try_divide,
    when,
)

from tillstream.functions.clock import (
    DAY,
    HOUR,
    WEEK,
    period_index,
    period_start,
    shift_timestamp,
)
from tillstream.functions.numbers import null_to_zero
from tillstream.operators.spans import Sessionizer
from tillstream.sources.datasets import TOPIC_MESSAGES, load

FORECAST_FROM = datetime(2025, 3, 24, tzinfo=UTC)

# An hour is an incident if it deviates from the expected volume by both this factor and this many standard deviations.
INCIDENT_FACTOR = 3
INCIDENT_DEVIATIONS = 4
# When hours are excluded, the daily and weekly seasonality estimates bias each other, so they are fitted alternately.
FIT_ITERATIONS = 6

# Converts the median squared error, which is robust to incidents, into a variance estimate.
_MEDIAN_SQUARED_NORMAL = NormalDist().inv_cdf(0.75) ** 2


def to_epoch_hour(timestamp: datetime) -> int:
    return (timestamp - datetime.fromtimestamp(0, UTC)) // HOUR


def count_messages_by_hour(messages: DataFrame, hours: range) -> DataFrame:
    """Return the message count for each epoch hour in `hours`, including hours with no messages."""
    start, end = (period_start(lit(hour), HOUR) for hour in (hours.start, hours.stop))
    arrived_at = col("arrived_at")
    by_hour = messages.where((arrived_at >= start) & (arrived_at < end)).groupBy(
        period_index(arrived_at, HOUR).alias("hour")
    )
    calendar = messages.sparkSession.range(hours.start, hours.stop).toDF("hour")
    return calendar.join(by_hour.count(), "hour", "left").select(
        "hour", null_to_zero("count").alias("messages")
    )


def _is_incident(
    observed: Column, expected: Column, dispersion: Column | float = 1.0
) -> Column:
    exceeds_factor = (observed > expected * INCIDENT_FACTOR) | (
        observed < expected / INCIDENT_FACTOR
    )
    return exceeds_factor & (
        F.abs(observed - expected) > INCIDENT_DEVIATIONS * sqrt(expected * dispersion)
    )


def fit_hourly_forecast(
    messages: DataFrame, all_hours: range, training_hours: range
) -> DataFrame:
    """Return the message count and forecast for each epoch hour in `all_hours`.

    The model is fitted only on `training_hours`, excluding incidents. `dispersion` is the variance of the counts
    relative to a Poisson process. Counts are overdispersed because messages are clustered in sessions.
    """
    hour, observed = col("hour"), col("seen")
    hour_of_day_window = Window.partitionBy(pmod(hour, DAY // HOUR))
    weekday_window = Window.partitionBy(pmod(floor(hour / (DAY // HOUR)), WEEK // DAY))

    def fit_multiplier(window: WindowSpec, fixed_col: str) -> Column:
        """Return the multiplier that scales `fixed_col` to the total count of the window's usable training hours."""
        fixed_component = when(col("learned").isNotNull(), col(fixed_col))
        return try_divide(
            F.sum("learned").over(window), F.sum(fixed_component).over(window)
        )

    # There is one row per hour regardless of message volume, so use one partition to avoid shuffles while iterating.
    hourly_df = (
        count_messages_by_hour(messages, all_hours)
        .repartition(1)
        .withColumn("hour_start", period_start(hour, HOUR))
        .withColumn(
            "seen",
            when(
                hour.between(training_hours.start, training_hours.stop - 1),
                col("messages"),
            ),
        )
        .withColumn(
            "median",
            null_to_zero(median(when(observed > 0, observed)).over(hour_of_day_window)),
        )
        .withColumn("learned", when(~_is_incident(observed, col("median")), observed))
        .withColumn("factor", lit(1.0))
    )
    for _ in range(FIT_ITERATIONS):
        hourly_df = hourly_df.withColumn(
            "usual",
            null_to_zero(fit_multiplier(hour_of_day_window, fixed_col="factor")),
        )
        hourly_df = hourly_df.withColumn(
            "factor",
            coalesce(fit_multiplier(weekday_window, fixed_col="usual"), lit(1.0)),
        )
    forecast = col("usual") * col("factor")
    raw_dispersion = (
        median(try_divide((observed - forecast) ** 2, forecast)).over(weekday_window)
        / _MEDIAN_SQUARED_NORMAL
    )
    dispersion = greatest(raw_dispersion, lit(1.0))
    return hourly_df.select(
        "hour_start",
        "messages",
        forecast.alias("forecast"),
        dispersion.alias("dispersion"),
    )


def find_incidents(forecast: DataFrame) -> DataFrame:
    """Group consecutive anomalous hours into incidents: outages (far below forecast) and floods (far above)."""
    observed = col("messages")
    expected = col("forecast")
    anomalous_hours = forecast.where(
        _is_incident(observed, expected, col("dispersion"))
    ).withColumn("kind", when(observed < expected, "outage").otherwise("flood"))
    incidents = Sessionizer(
        ["kind"], HOUR, {"messages": F.sum, "forecast": F.sum}
    ).find(anomalous_hours, "hour_start")
    return incidents.select(
        col("span_start").alias("began_at"),
        shift_timestamp("span_end", HOUR).alias("ended_at"),
        "kind",
        observed,
        expected,
    )


def hourly_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    week_start: datetime = FORECAST_FROM,
    training_weeks: int = 3,
) -> DataFrame:
    """Return the forecast and actual count for each hour of a week, training on the preceding weeks."""
    training_hours = range(
        to_epoch_hour(week_start - training_weeks * WEEK), to_epoch_hour(week_start)
    )
    all_hours = range(training_hours.start, to_epoch_hour(week_start + WEEK))
    hourly_df = fit_hourly_forecast(
        load(spark, data_dir, TOPIC_MESSAGES), all_hours, training_hours
    )
    return hourly_df.where(col("hour_start") >= week_start).drop("dispersion")


def volume_incidents(
    spark: SparkSession, data_dir: str, as_of: datetime | None = None
) -> DataFrame:
    """Return the topic's outages and floods with their actual and expected message counts.

    Checks every hour from the first arrival to the last, plus any empty hours up to `as_of` if given. The first and
    last hours may be incomplete, so they are excluded from training and can be flagged as floods but not as outages.
    """
    messages = load(spark, data_dir, TOPIC_MESSAGES)
    first_hour, last_hour = messages.agg(
        *(
            null_to_zero(period_index(agg_fn("arrived_at"), HOUR))
            for agg_fn in (F.min, F.max)
        )
    ).first()
    end_hour = (
        max(last_hour, to_epoch_hour(as_of))
        if as_of and not messages.isEmpty()
        else last_hour
    )
    hourly_df = fit_hourly_forecast(
        messages, range(first_hour, end_hour + 1), range(first_hour + 1, last_hour)
    )
    is_complete = ~period_index("hour_start", HOUR).isin(first_hour, end_hour)
    # The forecast is zero for an hour of day with no history, which is too little evidence to flag an incomplete hour.
    return find_incidents(
        hourly_df.where(
            is_complete | ((col("messages") > col("forecast")) & (col("forecast") > 0))
        )
    )
