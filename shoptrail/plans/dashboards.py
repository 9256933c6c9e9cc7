"""Refresh the materialized views and reports used by dashboards."""

from collections.abc import Callable, Mapping
from datetime import UTC, date, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from shoptrail.reports import (
    channels,
    customers,
    products,
    revenue,
    sessions,
    traffic,
    views,
)
from shoptrail.session import run_together
from shoptrail.sources.lake import Gold
from shoptrail.sources.versions import VersionedStore


class OutputSpec(NamedTuple):
    """A view or report definition: its source fact table or view, its function, and whether it takes ``as_of``."""

    source: str
    function: Callable[..., DataFrame]
    dated: bool = False

    def compute(self, df: DataFrame, as_of: date | None) -> DataFrame:
        return self.function(df, as_of) if self.dated else self.function(df)


VIEWS = {
    "user_purchase_history": OutputSpec("facts_purchases", views.user_purchase_history),
    "product_performance": OutputSpec("facts_events", views.product_performance),
    "channel_performance": OutputSpec("facts_events", views.channel_performance),
}
REPORTS = {
    "revenue_by_category_brand": OutputSpec(
        "facts_purchases", revenue.revenue_by_category_brand, dated=True
    ),
    "daily_revenue": OutputSpec("facts_purchases", revenue.daily_revenue, dated=True),
    "top_products": OutputSpec("facts_purchases", revenue.top_products, dated=True),
    "customer_segments": OutputSpec(
        "user_purchase_history", customers.customer_segments
    ),
    "channel_lifetime_value": OutputSpec(
        "user_purchase_history", customers.channel_lifetime_value
    ),
    "top_customers": OutputSpec("user_purchase_history", customers.top_customers),
    "product_dashboard": OutputSpec("product_performance", products.product_dashboard),
    "category_performance": OutputSpec(
        "product_performance", products.category_performance
    ),
    "channel_daily": OutputSpec(
        "channel_performance", channels.channel_daily, dated=True
    ),
    "channel_funnel": OutputSpec("facts_events", channels.channel_funnel, dated=True),
    "channel_efficiency": OutputSpec(
        "facts_events", channels.channel_efficiency, dated=True
    ),
    "device_performance": OutputSpec("facts_events", traffic.device_performance),
    "geographic_performance": OutputSpec(
        "facts_events", traffic.geographic_performance
    ),
    "session_conversion": OutputSpec(
        "facts_user_sessions", sessions.session_conversion, dated=True
    ),
    "session_quality": OutputSpec(
        "facts_user_sessions", sessions.session_quality, dated=True
    ),
    "cart_abandonment": OutputSpec(
        "facts_user_sessions", sessions.cart_abandonment, dated=True
    ),
}
OUTPUTS = VIEWS | REPORTS


def run_report(gold: Gold, name: str, as_of: date | None = None) -> DataFrame:
    """Compute a single view or report directly from the gold fact tables."""
    spec = OUTPUTS[name]
    source_df = (
        run_report(gold, spec.source)
        if spec.source in VIEWS
        else getattr(gold, spec.source).read()
    )
    return spec.compute(source_df, as_of)


def publish_dashboards(
    gold: Gold, store: VersionedStore, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Publish a new version of all views and reports, and return its tables by name.

    Gold files are listed once, so every table reflects the same snapshot. If gold is rebuilt concurrently,
    the run fails instead of mixing snapshots. Each view is computed once and read back by its reports.
    Readers switch to the new version only after it is fully written.
    """
    as_of = as_of or datetime.now(UTC).date()
    tables = {name: table.read() for name, table in gold._asdict().items()}

    def write_output(version_dir: str, name: str, spec: OutputSpec) -> None:
        result_df = spec.compute(tables[spec.source], as_of)
        result_df.write.parquet(f"{version_dir}/{name}")
        tables[name] = store.spark.read.schema(result_df.schema).parquet(
            f"{version_dir}/{name}"
        )

    def write_outputs(version_dir: str, specs: Mapping[str, OutputSpec]) -> None:
        run_together(
            store.spark,
            *(
                partial(write_output, version_dir, name, spec)
                for name, spec in specs.items()
            ),
        )

    with store.create() as version_dir:
        write_outputs(
            version_dir,
            {name: spec for name, spec in OUTPUTS.items() if spec.source not in VIEWS},
        )
        write_outputs(
            version_dir,
            {name: spec for name, spec in OUTPUTS.items() if spec.source in VIEWS},
        )
    return {name: tables[name] for name in OUTPUTS}


def read_dashboard(store: VersionedStore, name: str) -> DataFrame:
    """Read a view or report from the latest complete version."""
    version_dir = store.latest()
    if version_dir is None:
        raise FileNotFoundError(f"no dashboards have been published in {store.path}")
    return store.spark.read.parquet(f"{version_dir}/{name}")
