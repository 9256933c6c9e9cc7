"""Tests for graph algorithms against brute-force references and ML models against held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import islice, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from shoptrail.behavior.sql import BUYER_PROFILES
from shoptrail.models import queries
from shoptrail.models.automation import classify_sessions
from shoptrail.models.clusters import cluster_customers
from shoptrail.models.forecast import category_revenue_forecast
from shoptrail.models.propensity import purchase_propensity
from shoptrail.models.recommendations import recommend_products
from shoptrail.operators.facts import get_distinct_events
from shoptrail.operators.graphs import connected_components, page_rank
from shoptrail.operators.sql import EVENTS_CTE, FACTS_CTE
from shoptrail.sources.extract import Extract
from tests.helpers import (
    assert_matches_sql,
    utc_timestamp,
    column,
    connect_duckdb,
    make_event,
    make_events_df,
    get_executed_plan,
    make_df,
    rows,
)


@pytest.fixture(params=["large_dir", "sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    connection = connect_duckdb(data_dir)
    return connection.sql(f"WITH {EVENTS_CTE}, {FACTS_CTE} {sql}").fetchall()


def reference_pagerank(
    vertices: list[str], weights: dict[tuple[str, str], int]
) -> dict[str, float]:
    index = {vertex: i for i, vertex in enumerate(vertices)}
    adjacency = np.zeros((len(vertices), len(vertices)))
    for (source, target), weight in weights.items():
        adjacency[index[target], index[source]] = weight
    scores = np.linalg.solve(
        np.eye(len(index)) - 0.85 * adjacency / np.maximum(adjacency.sum(axis=0), 1),
        np.ones(len(index)),
    )
    return dict(zip(vertices, scores / scores.sum()))


class TestGraphs:
    def test_linked_accounts_match_breadth_first_search(self, spark, data_dir):
        neighbours = defaultdict(set)
        for user, *values in fetch_rows(
            data_dir,
            "SELECT user_id, session_id, ip FROM silver WHERE user_id IS NOT NULL",
        ):
            identifiers = {
                (id_type, value) for id_type, value in enumerate(values) if value
            }
            neighbours[user] |= identifiers
            for identifier in identifiers:
                neighbours[identifier].add(user)
        unvisited, expected = set(neighbours), []
        while unvisited:
            component = [unvisited.pop()]
            for vertex in component:
                component.extend(neighbours[vertex] & unvisited)
                unvisited -= neighbours[vertex]
            users = [vertex for vertex in component if isinstance(vertex, str)]
            group = (min(users), len(users))
            expected += [(user, *group) for user in users]
        assert rows(queries.linked_accounts(spark, data_dir)) == sorted(expected)

    def test_long_chain_and_large_star_each_form_one_component(self, spark):
        chain_df = spark.range(20_000).selectExpr(
            "concat('c', id) AS a", "concat('c', id + 1) AS b"
        )
        star_df = spark.range(30_000).selectExpr("'hub' AS a", "concat('s', id) AS b")
        assert column(
            connected_components(chain_df.union(star_df)).groupBy("component").count(),
            "count",
        ) == [20_001, 30_001]

    def test_navigation_rank_matches_reference_pagerank(self, spark, data_dir):
        paths = fetch_rows(
            data_dir,
            """SELECT list(product_id ORDER BY event_time_ts, event_id) FROM events
            WHERE event_type = 'product_view' AND session_id IS NOT NULL AND product_id IS NOT NULL
            GROUP BY session_id""",
        )
        transitions = [
            (source, target)
            for (path,) in paths
            for source, target in pairwise(path)
            if source != target
        ]
        products = sorted({product for (path,) in paths for product in path})
        out_degree = Counter(source for source, _ in transitions)
        in_degree = Counter(target for _, target in transitions)
        ranked = rows(queries.product_navigation_rank(spark, data_dir))
        assert [row[:3] for row in ranked] == [
            (product, in_degree[product], out_degree[product]) for product in products
        ]
        expected = reference_pagerank(products, Counter(transitions))
        assert {row[0]: row[3] for row in ranked} == pytest.approx(
            expected, rel=1e-8, abs=0
        )

    def test_pagerank_converges_with_closed_cycles_and_dangling_nodes(self, spark):
        weights = {
            ("a", "b"): 1,
            ("b", "a"): 1,
            ("c", "a"): 3,
            ("c", "d"): 1,
            ("e", "c"): 2,
        }
        vertices = list("abcdef")
        edges = [
            {"source": source, "target": target, "weight": n}
            for (source, target), n in weights.items()
        ]
        scores_df = page_rank(
            make_df(
                spark, ({"vertex": vertex} for vertex in vertices), {"vertex": "string"}
            ),
            make_df(
                spark,
                edges,
                {"source": "string", "target": "string", "weight": "bigint"},
            ),
        )
        assert dict(rows(scores_df)) == pytest.approx(
            reference_pagerank(vertices, weights), rel=1e-8, abs=0
        )


class TestPropensity:
    def test_scores_all_holdout_sessions_and_meets_auc_threshold(self, spark, data_dir):
        scored_df = queries.purchase_propensity(spark, data_dir)
        reference_sql = f"""WITH {EVENTS_CTE}
            SELECT session_id, min(event_time_ts) AS start_time, bool_or(event_type = 'purchase') AS purchased
            FROM events WHERE session_id IS NOT NULL GROUP BY session_id
            HAVING start_time >= '2025-03-11' AND first(event_type ORDER BY event_time_ts, event_id) <> 'purchase'"""
        assert_matches_sql(scored_df.drop("probability"), reference_sql, data_dir)
        outcomes = pd.DataFrame(
            rows(scored_df, "purchased", "probability"),
            columns=["purchased", "probability"],
        )
        assert outcomes.probability.between(0, 1).all()
        if len(outcomes) >= 1000:
            num_positives = outcomes.purchased.sum()
            u_statistic = (
                outcomes.probability.rank()[outcomes.purchased].sum()
                - num_positives * (num_positives + 1) / 2
            )
            auc = u_statistic / (num_positives * (len(outcomes) - num_positives))
            print(f"area under the ROC curve: {auc:.3f}")
            assert auc >= (0.6 if len(outcomes) >= 10_000 else 0.55)

    def test_future_events_do_not_leak_into_scores(self, spark, sample_dir):
        reader = Extract(spark, sample_dir)
        cutoff = date(2025, 3, 11)
        events_df = get_distinct_events(reader.silver())
        as_of_df = events_df.where(
            col("event_timestamp") < lit(utc_timestamp("2025-03-28 09:30"))
        )
        as_of_scores, full_scores = (
            dict(
                rows(
                    purchase_propensity(df, reader.dimensions(), cutoff),
                    "session_id",
                    "probability",
                )
            )
            for df in (as_of_df, events_df)
        )
        assert as_of_scores and as_of_scores == pytest.approx(
            {session: full_scores[session] for session in as_of_scores}, rel=1e-6
        )


def test_recommendations_are_complete_and_beat_popularity_baseline(spark, data_dir):
    train = defaultdict(set)
    holdout = defaultdict(set)
    interactions_sql = "SELECT user_id, product_id, event_date < '2025-03-28' FROM events WHERE user_id || product_id NOTNULL"
    for user, product, is_training in fetch_rows(data_dir, interactions_sql):
        (train if is_training else holdout)[user].add(product)
    user_counts = Counter(
        product for products in train.values() for product in products
    )
    candidates = {
        key
        for (key,) in fetch_rows(
            data_dir, "SELECT product_id FROM app_products WHERE is_active"
        )
    } & set(user_counts)
    popular = sorted(candidates, key=lambda product: (-user_counts[product], product))

    recommendations = defaultdict(list)
    for user, *entry in rows(queries.product_recommendations(spark, data_dir)):
        recommendations[user].append(entry)
    assert set(recommendations) <= set(train)
    hits = baseline_hits = 0
    for user, seen in train.items():
        ranks, products, scores = (
            [entry[i] for entry in recommendations[user]] for i in range(3)
        )
        assert ranks == list(
            range(1, min(10, len(candidates) - len(candidates & seen)) + 1)
        )
        assert (
            len(set(products)) == len(products)
            and candidates.issuperset(products)
            and seen.isdisjoint(products)
        )
        assert all(map(math.isfinite, scores)) and scores == sorted(
            scores, reverse=True
        )
        relevant = holdout.get(user, set())
        hits += not relevant.isdisjoint(products)
        baseline_hits += not relevant.isdisjoint(
            islice((product for product in popular if product not in seen), 10)
        )
    if len(set(train) & set(holdout)) >= 1000:
        print(f"users with a hit: {hits}, against {baseline_hits} by popularity")
        assert hits > baseline_hits


def test_recommendations_score_single_transition_and_avoid_single_partition(
    spark, awkward
):
    first, second, *popular = [
        key for (key,) in rows(awkward.products().where("is_active"), "product_id")
    ][:4]
    products_by_user = {
        "pioneer": [first, second],
        "follower": [first],
        "a": popular,
        "b": popular,
        "c": popular,
    }
    views = [
        make_event(
            f"{user}{step}",
            "product_view",
            f"09:0{step}",
            user_id=user,
            product_id=product,
        )
        for user, products in products_by_user.items()
        for step, product in enumerate(products)
    ]
    recommendations_df = recommend_products(
        make_events_df(spark, *views), awkward.products()
    )
    assert "SinglePartition" not in get_executed_plan(recommendations_df)
    scores = dict(
        rows(recommendations_df.where("user_id = 'follower'"), "product_id", "score")
    )
    assert scores[second] == pytest.approx(1 / 11 + 1 / len(views))


class TestClusters:
    def test_clusters_are_compact_and_converged(self, spark, data_dir):
        clustered_df = queries.customer_clusters(spark, data_dir)
        assert_matches_sql(clustered_df.drop("cluster_id"), BUYER_PROFILES, data_dir)
        buyers = np.array(rows(clustered_df.drop("user_id")), dtype=float)
        if len(buyers) < 100:
            return
        features = np.column_stack(
            [buyers[:, 0], np.log1p(np.maximum(buyers[:, 1:3], 0))]
        )
        features, labels = (features - features.mean(axis=0)) / features.std(
            axis=0
        ), buyers[:, 3].astype(int)
        assert set(labels) == {0, 1, 2, 3}
        distances = np.column_stack(
            [
                ((features - features[labels == c].mean(axis=0)) ** 2).sum(axis=1)
                for c in range(4)
            ]
        )
        unexplained_variance = (
            distances[np.arange(len(labels)), labels].sum() / (features**2).sum()
        )
        print(f"unexplained variance: {unexplained_variance:.3f}")
        assert (
            distances.argmin(axis=1) == labels
        ).mean() >= 0.95 and unexplained_variance <= 0.5

    @pytest.mark.parametrize("recencies", [[5], [5, 5, 9], [0] * 300 + [1, 2, 5000]])
    def test_cluster_count_matches_distinct_point_count(self, spark, recencies):
        profiles_df = make_df(
            spark,
            ({"recency_days": days} for days in recencies),
            {"recency_days": "int"},
        )
        clustered_df = cluster_customers(
            profiles_df.selectExpr("*", "1 AS total_purchases", "-3.0 AS total_spent")
        )
        assert len(set(column(clustered_df, "cluster_id"))) == len(set(recencies))


class TestForecast:
    def test_actuals_and_baseline_match_sql_and_forecast_error_is_bounded(
        self, spark, data_dir
    ):
        forecast_df = queries.forecast_category_revenue(spark, data_dir)
        reference_sql = f"""WITH {EVENTS_CTE}, {FACTS_CTE}
            SELECT product_category, DATE '2025-04-04' + ahead::INT AS forecast_date,
                   coalesce(sum(amount) FILTER (event_date = DATE '2025-04-04' + ahead::INT), 0)::DECIMAL(22,2)
                       AS actual_revenue,
                   coalesce(sum(amount) FILTER (is_training), 0)::DOUBLE / 93 AS baseline_revenue
            FROM (SELECT *, unnest(range(7)) AS ahead, event_date BETWEEN '2025-01-01' AND '2025-04-03' AS is_training
                  FROM facts WHERE event_type = 'purchase' AND product_category IS NOT NULL)
            GROUP BY product_category, ahead HAVING bool_or(is_training)"""
        assert_matches_sql(
            forecast_df.drop("forecast_revenue"), reference_sql, data_dir
        )
        daily_revenue = np.array(
            rows(forecast_df, "actual_revenue", "baseline_revenue", "forecast_revenue"),
            dtype=float,
        )
        actual, baseline, predicted = daily_revenue.reshape(-1, 3).T
        assert np.isfinite(predicted).all() and (predicted >= 0).all()
        ((num_purchases,),) = fetch_rows(
            data_dir,
            "SELECT count(product_category) FROM facts WHERE event_type = 'purchase'",
        )
        if num_purchases >= 3000:
            relative_mae = abs(predicted - actual).sum() / abs(baseline - actual).sum()
            print(f"error relative to the baseline's: {relative_mae:.3f}")
            assert relative_mae <= 1.5

    def test_recovers_trend_and_weekly_seasonality_despite_outlier(self, spark):
        start_date = date(2025, 1, 1)
        days = [start_date + timedelta(days=i) for i in range(98)]
        revenue = [
            (1000 + 5 * i) * (2 if day.weekday() == 5 else 1)
            for i, day in enumerate(days)
        ]
        revenue[85] *= 6
        purchases_df = make_df(
            spark,
            (
                {"event_date": day, "purchase_amount": Decimal(amount)}
                for day, amount in zip(days, revenue)
            ),
            {"event_date": "date", "purchase_amount": "decimal(10,2)"},
        )
        forecast_df = category_revenue_forecast(
            purchases_df.withColumn("product_category", lit("toys")),
            start_date,
            days[90],
        )
        predicted = [
            value for _, value in rows(forecast_df, "forecast_date", "forecast_revenue")
        ]
        assert predicted == pytest.approx(revenue[91:], rel=0.1)

    def test_forecast_stays_positive_for_intermittent_and_declining_demand(self, spark):
        start_date = date(2025, 1, 1)
        selling_days = {
            "rare": range(0, 93, 10),
            "fading": range(3),
            "daily": range(93),
        }
        sales = (
            {
                "product_category": category,
                "event_date": start_date + timedelta(days=day),
                "purchase_amount": Decimal(100),
            }
            for category, days in selling_days.items()
            for day in days
        )
        schema = {
            "product_category": "string",
            "event_date": "date",
            "purchase_amount": "decimal(10,2)",
        }
        forecast_df = category_revenue_forecast(
            make_df(spark, sales, schema), start_date, date(2025, 4, 3)
        )
        min_forecast = dict(
            rows(forecast_df.groupBy("product_category").min("forecast_revenue"))
        )
        assert (
            min_forecast["rare"] == pytest.approx(10, rel=0.25)
            and 0 < min_forecast["fading"] < 3
        )


class TestAutomatedSessions:
    def test_flags_only_crawler_and_kiosk_sessions(self, spark, awkward):
        def make_view_events(
            session: str, start: str, num_views: int, interval_seconds: int
        ) -> list[dict]:
            times = (
                utc_timestamp(start) + timedelta(seconds=interval_seconds * i)
                for i in range(num_views)
            )
            return [
                make_event(
                    f"{session}{time}", "product_view", f"{time:%X}", session_id=session
                )
                for time in times
            ]

        def make_multi_ip_events(
            user: str, num_ips: int, num_cities: int
        ) -> list[dict]:
            return [
                make_event(
                    f"{user}{n}",
                    "search",
                    "12:00",
                    session_id=user,
                    user_id=user,
                    ip=str(n),
                    city=str(n % num_cities),
                )
                for n in range(num_ips)
            ]

        events_df = make_events_df(
            spark,
            *make_view_events("crawler", "01:00", 20, 1),
            *make_view_events("crawler", "20:00", 20, 1),
            *make_view_events("thorough", "09:00", 60, 30),
            *make_view_events("hasty", "09:00", 4, 1),
            *make_multi_ip_events("kiosk", 20, 8),
            *make_multi_ip_events("commuter", 20, 2),
            make_event("no session", "search", "09:00"),
        )
        session_kinds = dict(
            rows(
                classify_sessions(events_df, awkward.users()),
                "session_id",
                "session_kind",
            )
        )
        shoppers = dict.fromkeys(["thorough", "hasty", "commuter"], "shopper")
        assert session_kinds == {
            "crawler": "crawler",
            "kiosk": "shared_kiosk",
            **shoppers,
        }

    def test_flags_most_active_account_and_high_view_count_sessions(
        self, spark, large_dir
    ):
        sessions = queries.detect_automated_sessions(spark, large_dir).collect()
        ((top_user_id, num_sessions),) = fetch_rows(
            large_dir, "SELECT mode(user_id), count(DISTINCT session_id) FROM events"
        )
        assert len(sessions) == num_sessions
        top_user_sessions = fetch_rows(
            large_dir, f"SELECT session_id FROM events WHERE user_id = '{top_user_id}'"
        )
        assert {(row.session_id,) for row in sessions if row.on_shared_account} == set(
            top_user_sessions
        ) - {(None,)}
        assert all(
            (row.session_kind == "crawler") == (row.product_views > 50)
            for row in sessions
        )
