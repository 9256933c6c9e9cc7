"""Skew-resistant window operations that avoid sending all rows for a key to one task.

A plain window partitioned by user or session sorts all rows for a key in one task, and a kiosk account or
crawler can produce a third of the traffic. These operators split each key's rows into consecutive
*blocks*, usually short time buckets. They process each block independently, then combine only one or two
rows per block across the whole key.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from shoptrail.functions.times import to_micros, micros_between, time_bucket
from shoptrail.operators.joins import lookup

BLOCK_WIDTH = timedelta(minutes=15)


def time_block(timestamp_col: str = "event_timestamp") -> Column:
    """Return the default block expression for time-ordered rows: a time bucket of ``BLOCK_WIDTH``."""
    return time_bucket(timestamp_col, BLOCK_WIDTH)


def with_next_value(
    df: DataFrame,
    key: str,
    block: Column,
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the next value (lead) of ``input_col`` per key. Rows with a null key get null.

    ``order_by`` must be unique within a key, and ``block`` must be non-decreasing in that order.
    """
    value = struct(col(input_col).alias("value"))
    block_window = Window.partitionBy(key, "_block").orderBy(*order_by)
    is_interior = col("_inside").isNotNull() & (col("_position") > 1)
    # The first and last rows of a key's blocks share one window partition; interior rows stay partitioned by block.
    boundary_window = Window.partitionBy(key, when(is_interior, col("_block"))).orderBy(
        *order_by
    )
    next_value = coalesce("_inside", lead(value).over(boundary_window))["value"]
    return (
        df.withColumn("_block", block)
        .withColumns(
            {
                "_inside": lead(value).over(block_window),
                "_position": row_number().over(block_window),
            }
        )
        .select(*df.columns, when(col(key).isNotNull(), next_value).alias(output_col))
    )


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum per key for each entry in ``values``, including rows that tie on ``order_by``.

    ``block`` must be non-decreasing in that order. Rows with a null key are only summed within their own block.
    """
    zero = lit(0)
    return _running_aggregate(
        df,
        keys,
        block,
        order_by,
        values,
        F.sum,
        lambda a, b: coalesce(a, zero) + coalesce(b, zero),
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
) -> DataFrame:
    """Add running maxima per key (see `running_sum`). On a struct whose first field is a timestamp, this is an as-of join."""
    return _running_aggregate(df, keys, block, order_by, values, F.max, greatest)


def flag_followed_within(
    df: DataFrame,
    follow_up_events: DataFrame,
    key: str,
    max_delay: timedelta,
    output_col: str,
) -> DataFrame:
    """Flag rows whose key has a follow-up event between ``event_timestamp`` and ``max_delay`` later, inclusive.

    With time buckets of width ``max_delay``, each row only needs two follow-up events: the last in its
    own bucket and the first in the next. This turns a range join into an equi-join with at most one match,
    which `lookup` distributes across tasks for hot keys.
    """
    timestamp = col("event_timestamp")
    bucket = time_bucket("event_timestamp", max_delay)
    is_same_bucket = col("_interval") == bucket
    bucket_bounds = (
        follow_up_events.filter(col(key).isNotNull())
        .select(key, timestamp, explode(array(bucket, bucket - 1)).alias("_interval"))
        .groupBy(struct(key, "_interval").alias("_slot"))
        .agg(
            F.max(when(is_same_bucket, timestamp)).alias("_last"),
            F.min(when(~is_same_bucket, timestamp)).alias("_next"),
        )
    )
    has_follow_up = (col("_last") >= timestamp) | (
        micros_between(timestamp, "_next") <= to_micros(max_delay)
    )
    joined_df = lookup(
        df.withColumn("_slot", struct(key, bucket.alias("_interval"))),
        bucket_bounds,
        "_slot",
    )
    return joined_df.select(
        *df.columns, has_follow_up.eqNullSafe(True).alias(output_col)
    )


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order_by: Sequence[Column | str],
    values: Mapping[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    with_block_df = df.withColumn("_block", block)
    prior_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_aggregates = (
        with_block_df.groupBy(*keys, "_block")
        .agg(*(aggregate(value).alias(name) for name, value in values.items()))
        .select(
            *keys,
            "_block",
            *(
                aggregate(col(name)).over(prior_blocks_window).alias(f"_{name}")
                for name in values
            ),
        )
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order_by)
    block_aggregates = with_block_df.withColumns(
        {name: aggregate(value).over(block_window) for name, value in values.items()}
    )
    return block_aggregates.join(prior_aggregates, [*keys, "_block"], "left").select(
        *df.columns,
        *(combine(col(name), col(f"_{name}")).alias(name) for name in values),
    )
