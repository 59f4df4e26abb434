"""Predict cart-to-purchase conversion with logistic regression on price, source and user history."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    least,
    lit,
    log1p,
    when,
    xxhash64,
)

from tillstream.functions.clock import DAY, shift_timestamp
from tillstream.functions.numbers import is_finite, null_to_zero
from tillstream.logs import get_job_logger
from tillstream.operators.ordered import SUM, OrderedGroups, agg_preceding
from tillstream.operators.skew import lookup_join
from tillstream.plans.journeys import JOURNEY_KEYS, get_cart_additions
from tillstream.schema import ADD_TO_CART, PURCHASE
from tillstream.sources.datasets import STORED_EVENTS, load
from tillstream.sources.scratch import materialize

OUTCOME_WINDOW = DAY
SCORE_FROM = datetime(2025, 2, 24, tzinfo=UTC)
SCORE_UNTIL = datetime(2025, 3, 2, tzinfo=UTC)

# Pseudo-counts of cart additions that smooth per-source and per-user conversion rates towards the overall rate.
SOURCE_PRIOR_WEIGHT = 30
USER_PRIOR_WEIGHT = 5
FEATURES = ["log_price", "lacks_price", "source_rate", "user_rate"]

log = get_job_logger("propensity")


class EvaluationMetrics(NamedTuple):
    """Prediction quality metrics. A well-calibrated model has `mean_probability` close to `bought_share`."""

    additions: int
    bought_share: float | None
    mean_probability: float | None
    area_under_roc: float | None


def label_cart_additions(events: DataFrame) -> DataFrame:
    """Label each cart addition with its outcome and count the user's strictly earlier additions and purchases."""
    funnel_events = events.where(col("event_type").isin(ADD_TO_CART, PURCHASE)).dropna(
        subset=[*JOURNEY_KEYS, "event_time"]
    )
    bought = coalesce(
        col("bought_at") <= shift_timestamp("event_time", OUTCOME_WINDOW), lit(False)
    ).alias("bought")
    labelled = get_cart_additions(funnel_events).select(
        "event_id", "user_id", "event_time", "price", "source", bought
    )
    # Labelled rows have a null event type, so they sort before all history rows with the same timestamp.
    history = funnel_events.select("event_id", "user_id", "event_time", "event_type")
    timeline = OrderedGroups.of(
        labelled.unionByName(history, allowMissingColumns=True),
        ["user_id"],
        ["event_time", "event_type", "event_id"],
        like=history,
    )
    with_counts = timeline.annotate(
        past_additions=agg_preceding(SUM, when(col("event_type") == ADD_TO_CART, 1)),
        past_purchases=agg_preceding(SUM, when(col("event_type") == PURCHASE, 1)),
    )
    return with_counts.rows.where(col("event_type").isNull()).drop(
        "event_type", "user_id"
    )


def _smoothed_rate(
    successes: Column, trials: Column, prior: float, prior_weight: int
) -> Column:
    return (
        least(null_to_zero(successes), null_to_zero(trials)) + prior * prior_weight
    ) / (null_to_zero(trials) + prior_weight)


def _with_features(
    additions: DataFrame, training_df: DataFrame, base_rate: float
) -> DataFrame:
    source_key = xxhash64("source")
    source_rates = training_df.groupBy(source_key.alias("source_key")).agg(
        _smoothed_rate(
            count_if("bought"), count("*"), base_rate, SOURCE_PRIOR_WEIGHT
        ).alias("source_rate")
    )
    has_price = is_finite("price") & (col("price") > 0)
    return lookup_join(
        additions.withColumn("source_key", source_key),
        source_rates,
        ["source_key"],
        "left",
    ).withColumns(
        {
            "log_price": when(has_price, log1p("price")).otherwise(0.0),
            "lacks_price": (~has_price).cast("double"),
            "source_rate": coalesce("source_rate", lit(base_rate)),
            "user_rate": _smoothed_rate(
                col("past_purchases"),
                col("past_additions"),
                base_rate,
                USER_PRIOR_WEIGHT,
            ),
        }
    )


def _fit_model(training_df: DataFrame) -> Column:
    """Fit the model and return it as a column expression, so that scoring needs no feature vectors."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        training_df
    )
    labelled = assembled.select("features", col("bought").cast("double").alias("label"))
    model = LogisticRegression(regParam=0.001, maxIter=50, tol=1e-4).fit(labelled)
    terms = (
        float(weight) * col(name)
        for weight, name in zip(model.coefficients, FEATURES, strict=True)
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))


def score_cart_additions(
    events: DataFrame, score_from: datetime, score_until: datetime
) -> DataFrame:
    """Train on additions whose outcome window closed before `score_from`; score those in `[score_from, score_until)`."""
    event_time = col("event_time")
    additions = materialize(
        label_cart_additions(events).where(event_time < score_until)
    )
    is_training = event_time < score_from - OUTCOME_WINDOW
    n_examples, n_positives = (
        additions.where(is_training).agg(count("*"), count_if("bought")).first()
    )
    base_rate = (n_positives + 1) / (n_examples + 2)
    features_df = _with_features(additions, additions.where(is_training), base_rate)
    probability = (
        _fit_model(features_df.where(is_training))
        if 0 < n_positives < n_examples
        else lit(base_rate)
    )
    return features_df.where(event_time >= score_from).select(
        "event_id", "bought", probability.alias("probability")
    )


def evaluate_predictions(predictions: DataFrame) -> EvaluationMetrics:
    """Evaluate predicted probabilities against outcomes. ROC AUC is None unless both classes are present."""
    labelled = predictions.withColumn("label", col("bought").cast("double"))
    n_additions, conversion_rate, mean_probability = labelled.agg(
        count("*"), avg("label"), avg("probability")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    auc = (
        evaluator.evaluate(labelled)
        if n_additions and 0 < conversion_rate < 1
        else None
    )
    return EvaluationMetrics(n_additions, conversion_rate, mean_probability, auc)


def purchase_propensity(
    spark: SparkSession,
    data_dir: str,
    score_from: datetime = SCORE_FROM,
    score_until: datetime = SCORE_UNTIL,
) -> DataFrame:
    """Return the probability of purchase within a day, and the outcome, for each cart addition in the scoring period."""
    predictions = materialize(
        score_cart_additions(
            load(spark, data_dir, STORED_EVENTS), score_from, score_until
        )
    )
    log.info("quality on the scored period: %s", evaluate_predictions(predictions))
    return predictions
