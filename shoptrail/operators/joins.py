"""A many-to-one join that handles skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per ``join_key``. Null keys never match.

    No broadcast hint is set, so Spark broadcasts the lookup table only if it is below the session's broadcast
    threshold. Otherwise both sides are shuffled, and adaptive query execution (AQE) splits partitions skewed by
    a hot or null key across tasks. AQE only does this if the join does not share its partitioning with an upstream
    or downstream aggregation; the null-safe comparison gives the join its own partitioning.
    """
    right_key = f"_{join_key}_in_table"
    right_df = lookup_df.filter(col(join_key).isNotNull()).withColumnRenamed(
        join_key, right_key
    )
    return df.join(right_df, col(join_key).eqNullSafe(col(right_key)), how).drop(
        right_key
    )
