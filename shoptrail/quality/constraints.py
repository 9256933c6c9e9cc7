"""Key and not-null constraint checks. Parquet enforces neither, so these checks count the violations."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    struct,
    when,
)

from shoptrail.functions.events import revenue
from shoptrail.functions.times import utc_text
from shoptrail.operators.dimensions import (
    PRODUCT_SPEC,
    USER_SPEC,
    Dimensions,
    DimensionSpec,
)
from shoptrail.operators.facts import build_purchase_facts
from shoptrail.operators.joins import lookup
from shoptrail.operators.sessions import build_session_facts


def check_constraints(
    df: DataFrame,
    table_name: str,
    key: str | None = None,
    required: Sequence[str] = (),
    custom_rules: Mapping[tuple[str, str], Column] | None = None,
) -> DataFrame:
    """Return one row per rule with its ``violations`` count, computed in a single pass over the table.

    ``unique`` counts the rows beyond the first for each non-null key; ``not_null`` counts nulls in a required column.
    ``custom_rules`` maps ``(rule name, column)`` to a condition that is true for violating rows.
    """
    counts = {("not_null", name): count_if(col(name).isNull()) for name in required}
    if key:
        counts["unique", key] = F.count(key) - count_distinct(key)
    counts |= {
        rule: count_if(is_violation)
        for rule, is_violation in (custom_rules or {}).items()
    }
    rule_results = (
        struct(
            lit(rule).alias("rule"),
            lit(column).alias("column_name"),
            count.alias("violations"),
        )
        for (rule, column), count in counts.items()
    )
    totals = df.agg(
        array(*rule_results).alias("findings"), F.count("*").alias("rows_checked")
    )
    return totals.select(
        lit(table_name).alias("table_name"), inline("findings"), "rows_checked"
    )


def check_gold_constraints(events: DataFrame) -> DataFrame:
    """Count the constraint violations that publishing ``events`` as is would cause in the three gold tables."""
    checks = [
        check_constraints(events, "facts_events", key="event_id"),
        check_constraints(
            build_purchase_facts(events),
            "facts_purchases",
            key="purchase_event_id",
            required=("order_id", "user_id", "purchase_amount", "currency"),
        ),
        check_constraints(
            build_session_facts(events),
            "facts_user_sessions",
            required=("session_id", "user_id"),
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


def check_batch_constraints(
    incoming: DataFrame, current: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Validate a batch before loading. ``new_key`` counts rows whose key already exists in the dimension."""
    flagged = lookup(
        incoming, current.select(spec.key, lit(True).alias("_loaded")), spec.key
    )
    rules = {("new_key", spec.key): col("_loaded").isNotNull()}
    return check_constraints(
        flagged, f"incoming_{spec.name}s", spec.key, list(spec.schema), rules
    )


def find_ignored_changes(
    incoming: DataFrame, current: DataFrame, spec: DimensionSpec
) -> DataFrame:
    """Find incoming values that a load would silently discard because their key already exists with other values.

    ``stored_value`` and ``offered_value`` are returned as strings, with timestamps in UTC.
    """
    attribute_columns = [name for name in spec.schema if name != spec.key]

    def diff_column(name: str) -> Column:
        old_value = col(f"stored.{name}")
        new_value = col(name)
        to_string = (
            utc_text
            if spec.schema[name] == "timestamp"
            else lambda value: value.cast("string")
        )
        values = to_string(old_value).alias("stored_value"), to_string(new_value).alias(
            "offered_value"
        )
        return when(
            old_value != new_value, struct(lit(name).alias("column_name"), *values)
        )

    existing = current.select(spec.key, struct(*attribute_columns).alias("stored"))
    return lookup(
        incoming.dropna(subset=list(spec.schema)), existing, spec.key, "inner"
    ).select(
        lit(spec.name).alias("dimension"),
        col(spec.key).alias("existing_key"),
        "load_seq",
        inline(array_compact(array(*map(diff_column, attribute_columns)))),
    )


def find_orphan_keys(events: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Find user and product ids in events that are missing from the dimensions, with event counts and revenue."""
    ids = create_map(
        lit(USER_SPEC.name),
        col(USER_SPEC.key),
        lit(PRODUCT_SPEC.name),
        col(PRODUCT_SPEC.key),
    )
    referenced_keys = (
        events.select(
            explode(ids).alias("dimension", "missing_key"),
            "event_type",
            "amount",
            "event_timestamp",
        )
        .filter(col("missing_key").isNotNull())
        .groupBy("dimension", "missing_key")
        .agg(
            F.count("*").alias("event_count"),
            revenue().alias("revenue"),
            F.min("event_timestamp").alias("first_seen"),
            F.max("event_timestamp").alias("last_seen"),
        )
    )
    user_keys, product_keys = (
        dimension.select(
            lit(spec.name).alias("dimension"), col(spec.key).alias("missing_key")
        )
        for spec, dimension in zip((USER_SPEC, PRODUCT_SPEC), dimensions, strict=True)
    )
    return referenced_keys.join(
        user_keys.unionByName(product_keys), ["dimension", "missing_key"], "left_anti"
    )
