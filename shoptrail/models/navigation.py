"""PageRank over the product-to-product navigation graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, stack, when

from shoptrail.functions.events import is_type
from shoptrail.operators.graphs import page_rank
from shoptrail.operators.sequences import time_block, with_next_value
from shoptrail.schemas import VIEW
from shoptrail.sources.storage import materialize


def product_navigation_rank(
    events: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Return each viewed product with its incoming and outgoing transition counts and its PageRank score.

    A transition is a pair of consecutive views of different products in the same session.
    """
    order_cols = ["event_timestamp", "event_id"]
    views = (
        events.filter(is_type(VIEW))
        .select("session_id", *order_cols, "product_id")
        .dropna()
    )
    view_pairs = with_next_value(
        views, "session_id", time_block(), order_cols, "product_id", "next_id"
    )
    # Views not followed by a different product get a null target, so that every viewed product is retained.
    edges = materialize(
        view_pairs.groupBy(
            col("product_id").alias("source"),
            nullif("next_id", "product_id").alias("target"),
        ).agg(count("*").alias("weight"))
    )
    weight = when(col("target").isNotNull(), col("weight")).otherwise(0)
    zero = lit(0).cast("bigint")
    endpoints = stack(lit(2), "source", zero, weight, "target", weight, zero).alias(
        "vertex", "moves_in", "moves_out"
    )
    vertices = materialize(
        edges.select(endpoints)
        .dropna()
        .groupBy("vertex")
        .agg(F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out"))
    )
    scores = page_rank(vertices.select("vertex"), edges.dropna(), damping, tolerance)
    return vertices.join(scores, "vertex").withColumnRenamed("vertex", "product_id")
