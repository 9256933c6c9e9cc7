"""Active user and cohort retention metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    concat,
    count,
    date_add,
    datediff,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from shoptrail.functions.events import is_type, revenue
from shoptrail.functions.numbers import sum_money_or_zero
from shoptrail.functions.times import utc_date
from shoptrail.schemas import PURCHASE

_DAYS_PER_WEEK = 7
_DAYS_PER_MONTH = 30


def signup_cohort_retention(events: DataFrame, users: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for each cohort, defined by signup week and channel."""
    cohort_keys = ("cohort_week", "signup_channel")
    members = users.select(
        "user_id",
        trunc(utc_date("created_at"), "week").alias("cohort_week"),
        "signup_channel",
    )
    cohort_sizes = members.groupBy(*cohort_keys).agg(count("*").alias("cohort_users"))
    weekly_activity = (
        events.groupBy("user_id", trunc("event_date", "week").alias("week"))
        .agg(revenue().alias("spent"))
        .join(members, "user_id")
        .filter(col("week") >= col("cohort_week"))
        .groupBy(
            *cohort_keys,
            (datediff("week", "cohort_week") / _DAYS_PER_WEEK)
            .cast("int")
            .alias("week_number")
        )
        .agg(
            count("*").alias("active_users"),
            sum_money_or_zero("spent").alias("revenue"),
        )
    )
    retention = (col("active_users") / col("cohort_users")).alias("retention")
    return weekly_activity.join(cohort_sizes, list(cohort_keys)).select(
        *cohort_keys,
        "week_number",
        "cohort_users",
        "active_users",
        retention,
        "revenue"
    )


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Count exact distinct users over trailing 1-, 7- and 30-day windows, and distinct buyers over 30 days.

    Each window counts a user once, on their latest active date in it, so an active date covers the days
    until the user's next one. Rows with the same date and coverage are aggregated before being exploded
    over the following days, so user-level rows are never multiplied by the window length.
    """
    day = col("event_date")
    user_days = events.groupBy("user_id", "event_date").agg(
        bool_or(is_type(PURCHASE)).alias("bought")
    )
    lookahead_window = (
        Window.partitionBy("user_id")
        .orderBy(day.desc())
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def days_covered(condition: Column) -> Column:
        gap_days = datediff(F.min(when(condition, day)).over(lookahead_window), day)
        return when(
            condition & col("user_id").isNotNull(),
            least(gap_days, lit(_DAYS_PER_MONTH)),
        ).otherwise(0)

    def count_active_users(days: int, coverage_column: str) -> Column:
        return F.sum(
            when(
                col("age") < least(lit(days), coverage_column), col("count")
            ).otherwise(0)
        )

    return (
        user_days.select(
            day,
            days_covered(lit(True)).alias("as_user"),
            days_covered(col("bought")).alias("as_buyer"),
        )
        .groupBy("event_date", "as_user", "as_buyer")
        .count()
        .withColumn("age", explode(sequence(lit(0), lit(_DAYS_PER_MONTH - 1))))
        .groupBy(date_add(day, col("age")).alias("event_date"))
        .agg(
            F.min("age").alias("days_since_event"),
            count_active_users(1, "as_user").alias("daily_users"),
            count_active_users(_DAYS_PER_WEEK, "as_user").alias("users_7d"),
            count_active_users(_DAYS_PER_MONTH, "as_user").alias("users_30d"),
            count_active_users(_DAYS_PER_MONTH, "as_buyer").alias("buyers_30d"),
        )
        .filter(col("days_since_event") == 0)
        .drop("days_since_event")
        .withColumn("stickiness", try_divide("daily_users", "users_30d"))
    )


def build_audience_sketches(facts: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build mergeable HyperLogLog sketches of users and sessions per date and signup channel.

    A sketch takes at most ``2 ** lg_config_k`` bytes; the default has a standard error under 1%.
    """
    return facts.groupBy("event_date", "user_signup_channel").agg(
        # Prefix every id because the sketch ignores empty strings, which are valid ids here.
        hll_sketch_agg(concat(lit("#"), "user_id"), lg_config_k).alias("users"),
        hll_sketch_agg(concat(lit("#"), "session_id"), lg_config_k).alias("sessions"),
    )


def roll_up_audience(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct users and sessions per channel by day, week and month."""
    starts = {
        "day": col("event_date"),
        **{grain: trunc("event_date", grain) for grain in ("week", "month")},
    }
    periods = array(
        *(
            struct(lit(g).alias("grain"), start.alias("period_start"))
            for g, start in starts.items()
        )
    )
    return (
        sketches.select(inline(periods), "user_signup_channel", "users", "sessions")
        .groupBy("grain", "period_start", "user_signup_channel")
        .agg(
            hll_sketch_estimate(hll_union_agg("users")).alias("unique_users"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("unique_sessions"),
        )
    )
