"""Search term performance and frequency metrics."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    inline,
    when,
)

from shoptrail.functions.events import is_type, normalize_search_term
from shoptrail.operators.sequences import time_block, with_next_value
from shoptrail.schemas import SEARCH, VIEW


def search_term_performance(events: DataFrame) -> DataFrame:
    """Count searches, zero-result searches and searches immediately followed by a product view for each term."""
    term = when(is_type(SEARCH), normalize_search_term("search_term")).alias("term")
    with_term = events.select(
        "session_id",
        "event_timestamp",
        "event_id",
        "event_type",
        "user_id",
        "results_count",
        term,
    )
    return (
        with_next_value(
            with_term,
            "session_id",
            time_block(),
            ["event_timestamp", "event_id"],
            "event_type",
            "next_type",
        )
        .filter(col("term").isNotNull())
        .groupBy("term")
        .agg(
            count("*").alias("searches"),
            count_distinct("user_id").alias("searchers"),
            count_if(col("results_count") == 0).alias("zero_result_searches"),
            avg("results_count").alias("avg_results"),
            count_if(col("next_type") == VIEW).alias("followed_by_view"),
        )
    )


def frequent_search_terms(
    events: DataFrame, share: float = 0.002, error: float = 0.001
) -> DataFrame:
    """Find terms that make up at least ``share`` of all searches, using a fixed-size frequent-items sketch.

    Counts are off by at most ``error`` times the total searches, and no term below ``share - error`` is returned.
    The sketch's error bound is ``3.5 / sketch_size``, and it is sized to keep that within ``error / 2``.
    """
    if not 0 < error < share:
        raise ValueError("error must be positive and smaller than share")
    sketch_size = math.ceil(3.5 / (error / 2))
    terms = (
        events.filter(is_type(SEARCH))
        .select(normalize_search_term("search_term").alias("term"))
        .dropna()
    )
    summary = terms.agg(
        expr(f"approx_top_k(term, {sketch_size}, {sketch_size})").alias("top"),
        count("*").alias("total_searches"),
    )
    return (
        summary.select(
            inline("top").alias("term", "estimated_searches"), "total_searches"
        )
        .filter(
            col("estimated_searches") >= col("total_searches") * (share - error / 2)
        )
        .orderBy(desc("estimated_searches"), "term")
    )
