"""Conversion funnel, purchase attribution and cart abandonment analyses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    struct,
    when,
)

from shoptrail.functions.events import is_type
from shoptrail.functions.times import micros_between, utc_date
from shoptrail.operators.dimensions import enrich_with_products
from shoptrail.operators.sequences import flag_followed_within, running_max, time_block
from shoptrail.schemas import CART_ADD, PURCHASE, VIEW
from shoptrail.sources.storage import materialize


def ordered_session_funnel(events: DataFrame) -> DataFrame:
    """Count sessions reaching each funnel step (view, cart add, purchase), by the date of their first view.

    Each step is the earliest event of its type at or after the previous step.
    """
    session_window = Window.partitionBy("session_id")
    steps = (
        _select_step_candidates(events)
        .withColumn("viewed_at", _earliest_event_time(VIEW, session_window))
        .withColumn(
            "carted_at", _earliest_event_time(CART_ADD, session_window, "viewed_at")
        )
        .withColumn(
            "purchased_at", _earliest_event_time(PURCHASE, session_window, "carted_at")
        )
        .filter(is_type(VIEW) & (col("event_timestamp") == col("viewed_at")))
    )
    return steps.groupBy(utc_date("viewed_at").alias("entry_date")).agg(
        count("*").alias("viewed"),
        count("carted_at").alias("carted"),
        count("purchased_at").alias("purchased"),
        avg(micros_between("viewed_at", "carted_at") / 1e6).alias(
            "avg_seconds_to_cart"
        ),
        avg(micros_between("viewed_at", "purchased_at") / 1e6).alias(
            "avg_seconds_to_purchase"
        ),
    )


def purchase_product_attribution(events: DataFrame, products: DataFrame) -> DataFrame:
    """Attribute each purchase to its own product id, falling back to the session's latest cart add, then to null."""
    product_id = col("product_id")
    session_id = col("session_id")
    is_cart_add = is_type(CART_ADD) & product_id.isNotNull() & session_id.isNotNull()
    needs_fallback = is_type(PURCHASE) & product_id.isNull() & session_id.isNotNull()
    columns = (
        "session_id",
        "event_timestamp",
        "event_id",
        "event_type",
        "product_id",
        "amount",
    )
    funnel_events = materialize(
        events.filter(is_cart_add | is_type(PURCHASE)).select(*columns)
    )
    cart_add = when(is_cart_add, struct("event_timestamp", "event_id", "product_id"))
    with_cart = running_max(
        funnel_events,
        ["session_id"],
        time_block(),
        ["event_timestamp"],
        {"latest_add": cart_add},
    )
    fallback_id = when(needs_fallback, col("latest_add.product_id"))
    attributed = with_cart.filter(is_type(PURCHASE)).select(
        "event_id",
        "amount",
        coalesce(product_id, fallback_id).alias("product_id"),
        when(product_id.isNotNull(), "own")
        .when(fallback_id.isNotNull(), "cart")
        .otherwise("none")
        .alias("basis"),
    )
    return enrich_with_products(attributed, products).selectExpr(
        "event_id AS purchase_event_id",
        "product_id AS attributed_product_id",
        "basis",
        "product_category",
        "amount AS purchase_amount",
    )


def abandoned_cart_products(
    events: DataFrame, products: DataFrame, wait: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count cart adds with no purchase by the same user within ``wait``, per product, and value them at list price."""
    columns = ("user_id", "event_timestamp", "event_type", "product_id", "quantity")
    user_events = materialize(
        events.filter(col("user_id").isNotNull() & is_type(CART_ADD, PURCHASE)).select(
            *columns
        )
    )
    cart_adds = user_events.filter(is_type(CART_ADD) & col("product_id").isNotNull())
    is_abandoned = ~col("converted")
    quantity = col("quantity")
    totals = (
        flag_followed_within(
            cart_adds,
            user_events.filter(is_type(PURCHASE)),
            "user_id",
            wait,
            "converted",
        )
        .groupBy("product_id")
        .agg(
            count("*").alias("cart_adds"),
            count_if(is_abandoned).alias("abandoned_adds"),
            count_distinct(when(is_abandoned, col("user_id"))).alias(
                "abandoning_users"
            ),
            F.sum(when(is_abandoned & (quantity > 0), quantity).otherwise(0)).alias(
                "abandoned_units"
            ),
        )
    )
    abandoned_value = (col("abandoned_units") * col("product_price")).cast(
        "decimal(31,2)"
    )
    return enrich_with_products(totals, products).select(
        *totals.columns, abandoned_value.alias("abandoned_value")
    )


def _select_step_candidates(events: DataFrame) -> DataFrame:
    """Reduce each time block of a session to at most six candidate funnel events.

    A step either follows a step in an earlier block, in which case it is this block's first event of its
    type, or follows another candidate in the same block.
    """
    window = Window.partitionBy("session_id", "block")
    with_step_times = (
        events.filter(col("session_id").isNotNull() & is_type(VIEW, CART_ADD, PURCHASE))
        .select(
            "session_id", time_block().alias("block"), "event_type", "event_timestamp"
        )
        .withColumns(
            {
                "view": _earliest_event_time(VIEW, window),
                "cart": _earliest_event_time(CART_ADD, window),
                "buy": _earliest_event_time(PURCHASE, window),
            }
        )
        .withColumns(
            {
                "view_cart": _earliest_event_time(CART_ADD, window, "view"),
                "cart_buy": _earliest_event_time(PURCHASE, window, "cart"),
            }
        )
        .withColumn(
            "view_cart_buy", _earliest_event_time(PURCHASE, window, "view_cart")
        )
    )
    step_columns = {
        VIEW: ["view"],
        CART_ADD: ["cart", "view_cart"],
        PURCHASE: ["buy", "cart_buy", "view_cart_buy"],
    }
    event_time = col("event_timestamp")
    is_candidate = coalesce(
        *(
            when(is_type(step), event_time.isin(*map(col, names)))
            for step, names in step_columns.items()
        )
    )
    return (
        with_step_times.filter(is_candidate)
        .select("session_id", "block", "event_type", "event_timestamp")
        .distinct()
    )


def _earliest_event_time(
    event_type: str, window: WindowSpec, not_before: str | None = None
) -> Column:
    event_time = col("event_timestamp")
    condition = (
        is_type(event_type)
        if not_before is None
        else is_type(event_type) & (event_time >= col(not_before))
    )
    return F.min(when(condition, event_time)).over(window)
