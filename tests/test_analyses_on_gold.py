"""Tests that analyses return the same results on gold fact tables as on events derived from silver."""

import pytest

from shoptrail.behavior import (
    affinity,
    audience,
    buyers,
    funnels,
    searches,
    sql,
    visits,
)
from shoptrail.operators.facts import get_distinct_events
from shoptrail.plans.gold import publish_gold
from shoptrail.reports.queries import AS_OF
from shoptrail.sources.extract import Extract
from shoptrail.sources.lake import Gold, Lake
from tests.helpers import assert_matches_sql

# Maps each analysis to its reference SQL and the readers for the dimensions it requires.
EVENT_FACT_ANALYSES = {
    funnels.ordered_session_funnel: (sql.ORDERED_SESSION_FUNNEL,),
    funnels.purchase_product_attribution: (
        sql.PURCHASE_PRODUCT_ATTRIBUTION,
        Extract.products,
    ),
    funnels.abandoned_cart_products: (sql.ABANDONED_CART_PRODUCTS, Extract.products),
    visits.inactivity_sessions: (sql.INACTIVITY_SESSIONS,),
    audience.signup_cohort_retention: (sql.SIGNUP_COHORT_RETENTION, Extract.users),
    audience.rolling_active_users: (sql.ROLLING_ACTIVE_USERS,),
    searches.search_term_performance: (sql.SEARCH_TERM_PERFORMANCE,),
    affinity.products_viewed_together: (sql.PRODUCTS_VIEWED_TOGETHER,),
}


@pytest.fixture(scope="module")
def gold(spark, sample_dir, tmp_path_factory) -> Gold:
    extract = Extract(spark, sample_dir)
    lake = Lake(spark, str(tmp_path_factory.mktemp("gold")), gold_by_hour=False)
    publish_gold(get_distinct_events(extract.silver()), lake.gold, extract.dimensions())
    return lake.gold


@pytest.mark.parametrize(
    "analysis", EVENT_FACT_ANALYSES, ids=lambda analysis: analysis.__name__
)
def test_analysis_on_event_facts_matches_sql(spark, sample_dir, gold, analysis):
    reference_sql, *readers = EVENT_FACT_ANALYSES[analysis]
    dimensions = (read(Extract(spark, sample_dir)) for read in readers)
    assert_matches_sql(
        analysis(gold.facts_events.read(), *dimensions), reference_sql, sample_dir
    )


def test_rfm_scores_from_purchase_facts_match_sql(sample_dir, gold):
    scores = buyers.compute_rfm_scores(
        buyers.build_buyer_profiles(gold.facts_purchases.read(), AS_OF)
    )
    assert_matches_sql(scores, sql.CUSTOMER_RFM_SCORES, sample_dir)
