"""Compare skew-safe operators with brute-force results and check the physical plans that scalability depends on."""

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import permutations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from shoptrail.behavior import queries as behavior
from shoptrail.behavior.affinity import products_viewed_together
from shoptrail.operators import queries as operators
from shoptrail.operators.deduplication import deduplicate_silver
from shoptrail.operators.joins import lookup
from shoptrail.operators.sequences import (
    flag_followed_within,
    running_max,
    running_sum,
    time_block,
    with_next_value,
)
from shoptrail.periods import Period
from shoptrail.quality import queries as quality
from shoptrail.reports import queries as reports
from shoptrail.streaming.deduplication import deduplicate_locally
from tests.helpers import (
    SHUFFLE_JOIN_CONF,
    utc_timestamp,
    get_executed_plan,
    make_df,
    rows,
    settings,
    count_shuffled_rows,
)

STEP_SCHEMA = {
    "key": "string",
    "event_id": "int",
    "event_timestamp": "timestamp",
    "value": "int",
}


@pytest.fixture(scope="module")
def steps(spark):
    rng = random.Random(1)
    offsets = [
        timedelta(seconds=450 * rng.randrange(90) + rng.choice([0, 0, -0.5]))
        for _ in range(400)
    ]
    records = [
        {
            "key": rng.choice(["hot", "hot", None, "", f"k{rng.randrange(30)}"]),
            "event_id": event_id,
            "event_timestamp": utc_timestamp("1969-12-31 20:00") + offset,
            "value": rng.choice([None, *range(5)]),
        }
        for event_id, offset in enumerate(offsets)
    ]
    return make_df(spark, records, STEP_SCHEMA)


def test_with_next_value_matches_lead_over_per_key_window(steps):
    order_by = ["event_timestamp", "event_id"]
    lead = when(
        col("key").isNotNull(),
        F.lead("value").over(Window.partitionBy("key").orderBy(*order_by)),
    )
    assert rows(
        with_next_value(steps, "key", time_block(), order_by, "value", "next")
    ) == rows(steps.withColumn("next", lead))


def test_running_aggregates_match_per_key_window(steps):
    keyed_df = steps.dropna(subset=["key"])
    window = Window.partitionBy("key").orderBy("event_timestamp")
    args = (
        keyed_df,
        ["key"],
        time_block(),
        ["event_timestamp"],
        {"result": col("value")},
    )
    assert rows(running_max(*args)) == rows(
        keyed_df.withColumn("result", F.max("value").over(window))
    )
    expected_sum = coalesce(F.sum("value").over(window), lit(0))
    assert rows(running_sum(*args)) == rows(keyed_df.withColumn("result", expected_sum))


def test_flag_followed_within_matches_range_join(steps):
    max_gap = timedelta(minutes=15)
    follow_ups_df = steps.filter("value = 0")
    follow_ups = rows(follow_ups_df.dropna(), "key", "event_timestamp")
    expected = [
        (
            event_id,
            any(
                key == other_key and ts <= other_ts <= ts + max_gap
                for other_key, other_ts in follow_ups
            ),
        )
        for event_id, key, ts in rows(steps, "event_id", "key", "event_timestamp")
    ]
    assert (
        rows(
            flag_followed_within(steps, follow_ups_df, "key", max_gap, "followed"),
            "event_id",
            "followed",
        )
        == expected
    )


@pytest.mark.parametrize("groups", [1, 4, 12, 40])
def test_related_products_match_brute_force_for_any_group_count(spark, groups):
    rng = random.Random(groups)
    catalog = [f"p{i}" for i in range(60)]
    session_lengths = [
        60,
        55,
        50,
        20,
        15,
        15,
        10,
        8,
        *(rng.randrange(1, 5) for _ in range(40)),
    ]
    sessions = {
        f"s{i}": rng.sample(catalog, length) for i, length in enumerate(session_lengths)
    }
    candidates_by_product = defaultdict(list)
    for (product, other), count in Counter(
        p for viewed in sessions.values() for p in permutations(viewed, 2)
    ).items():
        if count >= 2:
            candidates_by_product[product].append((-count, other))
    expected = [
        (product, rank, other, -negated_count)
        for product, candidates in candidates_by_product.items()
        for rank, (negated_count, other) in enumerate(sorted(candidates)[:5], start=1)
    ]
    views = [
        {"event_type": "product_view", "session_id": session, "product_id": product}
        for session, viewed in sessions.items()
        for product in viewed
    ]
    related_df = products_viewed_together(
        make_df(spark, views, dict.fromkeys(views[0], "string")), 5, groups
    )
    assert rows(
        related_df, "product_id", "list_rank", "other_product_id", "shared_sessions"
    ) == sorted(expected)


def test_full_catalog_sessions_are_not_exploded_into_pairs(spark):
    """Exploding these three sessions would produce 30 billion product pairs."""
    views_df = spark.range(300_000).selectExpr(
        "'product_view' AS event_type",
        "string(id % 3) AS session_id",
        "lpad(id div 3, 6, '0') AS product_id",
    )
    related_df = products_viewed_together(views_df)
    assert rows(
        related_df.agg(
            F.count("*"), F.min("shared_sessions"), F.max("other_product_id")
        )
    ) == [(500_000, 3, "000005")]


def test_distinct_long_sessions_shuffle_far_fewer_rows_than_pair_count(spark):
    """Sixteen sessions of about 1,200 products each contain 23 million product pairs."""
    views_df = (
        spark.range(16 * 2400)
        .filter("pmod(xxhash64(id), 2) = 0")
        .selectExpr(
            "'product_view' AS event_type",
            "string(id % 16) AS session_id",
            "string(id div 16) AS product_id",
        )
    )
    related = []
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: related.extend(products_viewed_together(views_df).collect())
        )
        < 400_000
    )
    assert len(related) > 11_900


def test_crawler_session_cost_is_linear_in_session_length(spark):
    """The crawler session has 3.6 billion product pairs, and no two products share the same set of sessions."""
    session_expr = "explode(array('crawler', concat('a', id div 2), concat('b', id))) AS session_id"
    views_df = spark.range(60_000).selectExpr(
        "'product_view' AS event_type", session_expr, "string(id) AS product_id"
    )
    assert rows(
        products_viewed_together(views_df)
        .groupBy("list_rank", "shared_sessions")
        .count()
    ) == [(1, 2, 60_000)]


def test_flag_followed_within_uses_skew_join_for_hot_key(spark):
    columns = (
        "if(id % 3 = 0, 'hot', string(id)) AS key",
        "timestamp_micros(id * 997) AS event_timestamp",
    )
    events_df = spark.range(90_000).selectExpr(*columns)
    with settings(spark, SHUFFLE_JOIN_CONF):
        assert "skew=true" in get_executed_plan(
            flag_followed_within(
                events_df, events_df, "key", timedelta(days=1), "followed"
            )
        )


def test_lookup_uses_skew_join_between_aggregations_on_join_key(spark):
    facts_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "sha2(string(id), 256) AS load"
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = lookup(facts_df, facts_df.groupBy("key").count(), "key")
        assert "skew=true" in get_executed_plan(
            joined_df.groupBy("key").agg(F.max("load"), F.max("count"))
        )


@pytest.mark.parametrize(
    "query",
    [operators.event_facts, operators.clean_events, quality.revenue_double_counting],
)
def test_duplicates_are_dropped_before_shuffle(spark, sample_dir, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [operators.event_facts, reports.top_customers, behavior.signup_cohort_retention],
)
def test_joins_respect_broadcast_threshold(spark, sample_dir, query):
    expected = rows(query(spark, sample_dir))
    with settings(spark, SHUFFLE_JOIN_CONF):
        result_df = query(spark, sample_dir)
        assert not re.search("Broadcast|Cartesian|Python", get_executed_plan(result_df))
        assert rows(result_df) == expected


def test_report_prunes_unused_columns(spark, sample_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        read_schemas = re.findall(
            r"ReadSchema: struct<(.*)>",
            get_executed_plan(reports.cart_abandonment(spark, sample_dir)),
        )
    read_columns = {
        field.partition(":")[0]
        for schema in read_schemas
        for field in schema.split(",")
    }
    assert read_columns == {
        "event_id",
        "event_type",
        "user_id",
        "session_id",
        "event_time_ts",
        "ingest_time_ts",
    }


def test_local_deduplication_reduces_hot_key_duplicates_before_shuffle(spark):
    skewed_df = spark.range(90_000, numPartitions=3).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS key", "id"
    )
    key_counts = dict(
        deduplicate_locally(skewed_df, ["key"]).groupBy("key").count().collect()
    )
    assert (
        key_counts.pop("hot") <= 9
        and len(key_counts) == 60_000
        and set(key_counts.values()) == {1}
    )


def test_purchase_filter_is_pushed_down_despite_conflicting_duplicates(
    spark, awkward_dir
):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(reports.daily_revenue(spark, awkward_dir))
    assert "EqualTo(event_type,purchase), GreaterThanOrEqual(event_time_ts," in plan


@pytest.mark.parametrize(
    "query",
    [
        reports.top_products,
        reports.channel_funnel,
        reports.channel_efficiency,
        reports.channel_daily,
        reports.session_conversion,
        reports.session_quality,
        reports.cart_abandonment,
    ],
)
def test_report_is_lazy_and_pushes_down_date_filter(spark, awkward_dir, query):
    get_job_count = spark.sparkContext._jsc.sc().dagScheduler().numTotalJobs
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        initial_job_count = get_job_count()
        report_df = query(spark, awkward_dir)
        assert get_job_count() == initial_job_count
        assert "GreaterThanOrEqual(event_time_ts," in get_executed_plan(report_df)


def test_extract_period_filter_is_pushed_down(spark, awkward):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThan(ingest_time," in get_executed_plan(
            awkward.bronze(Period.days("2025-04-12"))
        )
        assert "LessThan(event_time_ts," in get_executed_plan(
            awkward.silver(Period.days("2025-03-28"))
        )


def test_later_duplicate_does_not_replace_filtered_out_original(awkward):
    silver_df = awkward.silver()
    predicate = col("device_type") == "ios"
    key = ("event_id", "ingest_time_ts")
    expected = rows(deduplicate_silver(silver_df).filter(predicate), *key)
    assert (
        rows(deduplicate_silver(silver_df, predicate), *key)
        == expected
        != rows(deduplicate_silver(silver_df.filter(predicate)), *key)
    )


def test_top_n_queries_avoid_global_sort(spark, sample_dir):
    for query in (
        reports.top_products,
        reports.top_customers,
        reports.product_dashboard,
        operators.active_keys,
    ):
        assert "TakeOrderedAndProject" in get_executed_plan(query(spark, sample_dir))
