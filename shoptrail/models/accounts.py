"""Account linking by shared identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import lookup
from shoptrail.sources.storage import materialize

LINKING_COLUMNS = ("session_id", "ip")


def linked_accounts(events: DataFrame) -> DataFrame:
    """Group users who are linked, directly or transitively, by a shared session or IP address.

    A group's id is its minimum ``user_id``. Users sharing an identifier are each linked to the minimum user among
    them, which gives the same connectivity as linking all pairs, with one edge per user.
    """
    identifiers = (
        when(col(name) != "", concat(lit(f"{name}:"), name)) for name in LINKING_COLUMNS
    )
    user_identifiers = materialize(
        events.filter(col("user_id").isNotNull())
        .select("user_id", explode(array(*identifiers)).alias("trace"))
        .distinct()
    )
    identifier_stats = user_identifiers.groupBy("trace").agg(
        F.min("user_id").alias("anchor"), count("*").alias("users")
    )
    shared_identifiers = lookup(
        user_identifiers, identifier_stats.filter(col("users") > 1), "trace", "inner"
    )
    edges = shared_identifiers.filter(col("user_id") != col("anchor")).selectExpr(
        "user_id AS a", "anchor AS b"
    )
    components = connected_components(materialize(edges)).toDF("user_id", "component")

    users = (
        user_identifiers.select("user_id")
        .distinct()
        .join(components, "user_id", "left")
    )
    members = materialize(
        users.select("user_id", coalesce("component", "user_id").alias("component"))
    )
    groups = members.groupBy("component").agg(
        F.min("user_id").alias("group_id"), count("*").alias("group_size")
    )
    return lookup(members, groups, "component").drop("component")
