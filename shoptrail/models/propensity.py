"""Predict a session's purchase probability from its first event."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    floor,
    lit,
    log,
    log1p,
    stack,
    struct,
    when,
)

from shoptrail.functions.events import is_type
from shoptrail.operators.dimensions import Dimensions, enrich_with_dimensions
from shoptrail.schemas import PURCHASE
from shoptrail.sources.storage import materialize

_FIRST_EVENT_COLUMNS = (
    "event_date",
    "event_type",
    "user_id",
    "product_id",
    "device_type",
    "results_count",
)
_NUM_HASHED_FEATURES = 4096
_REGULARIZATION = 0.01
# Each user's conversion rate is smoothed with a prior of one purchase in this many sessions.
_PRIOR_SESSIONS = 6


def purchase_propensity(
    events: DataFrame, dimensions: Dimensions, cutoff: date
) -> DataFrame:
    """Train on events before ``cutoff`` and score every session that starts on or after it.

    The model is a logistic regression on the first event, its user and product attributes, and the user's history
    through the previous day. Sessions that start with a purchase are excluded because their outcome is already known.
    """
    features = _feature_columns()
    examples = materialize(
        enrich_with_dimensions(_first_events_with_history(events), dimensions).select(
            "session_id",
            col("event_timestamp").alias("start_time"),
            col("purchase_date").isNotNull().alias("purchased"),
            (col("event_date") < lit(cutoff)).alias("is_training"),
            (col("purchase_date") < lit(cutoff))
            .eqNullSafe(True)
            .cast("double")
            .alias("label"),
            *(value.alias(name) for name, value in features.items()),
        )
    )
    training_df = examples.filter("is_training")
    scoring_df = examples.filter("NOT is_training")
    num_sessions, num_converted = training_df.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    if 0 < num_converted < num_sessions:
        hasher = FeatureHasher(
            inputCols=list(features),
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        model = LogisticRegression(regParam=_REGULARIZATION, tol=1e-5).fit(
            hasher.transform(training_df)
        )
        scoring_df = model.transform(hasher.transform(scoring_df))
        probability = vector_to_array("probability")[1]
    else:
        probability = lit((num_converted + 1) / (num_sessions + 2))
    return scoring_df.select(
        "session_id", "start_time", "purchased", probability.alias("probability")
    )


def _first_events_with_history(events: DataFrame) -> DataFrame:
    """Return each session's first event and first ``purchase_date``, with the user's prior session and purchase counts."""
    sessions = materialize(
        events.filter(col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.min(struct("event_timestamp", "event_id", *_FIRST_EVENT_COLUMNS)).alias(
                "first"
            ),
            F.min(when(is_type(PURCHASE), col("event_date"))).alias("purchase_date"),
        )
        .select("session_id", "first.*", "purchase_date")
    )
    # Count each purchase on its own date, which can be later than the session's start date, to avoid data leakage.
    increments = stack(
        lit(2), "event_date", lit(1), lit(0), "purchase_date", lit(0), lit(1)
    )
    prior_days_window = (
        Window.partitionBy("user_id")
        .orderBy("event_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    user_history = (
        sessions.select("user_id", increments.alias("event_date", "opened", "bought"))
        .dropna()
        .groupBy("user_id", "event_date")
        .agg(
            F.sum(F.sum("opened")).over(prior_days_window).alias("past_sessions"),
            F.sum(F.sum("bought")).over(prior_days_window).alias("past_purchases"),
        )
    )
    first_events = sessions.filter(~is_type(PURCHASE)).join(
        user_history, ["user_id", "event_date"], "left"
    )
    return first_events.fillna(0, ["past_sessions", "past_purchases"])


def _feature_columns() -> dict[str, Column]:
    """Return feature expressions by name. The hasher treats strings and booleans as categorical and ignores nulls."""
    return {
        "opening": col("event_type"),
        "device": col("device_type"),
        "channel": col("user_signup_channel"),
        "stock": col("product_inventory_status"),
        "found_nothing": col("results_count") == 0,
        "price_band": floor(log1p("product_price")).cast("string"),
        "buying_record": log(
            (col("past_purchases") + 1) / (col("past_sessions") + _PRIOR_SESSIONS)
        ),
    }
