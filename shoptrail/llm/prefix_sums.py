"""Distributed prefix sums (running totals) over groups too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit


def exclusive_prefix_sum(
    weight_col: Column | str,
    partition_cols: Sequence[str],
    order_by: Sequence[Column | str],
) -> Column:
    """Sum ``weight_col`` over the preceding rows of each window partition, which must fit in a single task."""
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(weight_col).over(window), lit(0))


def with_prefix_sum(
    df: DataFrame,
    group_col: str,
    block_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``weight_col`` within each group.

    Rows are ordered by ``block_cols``, then ``order_by``. ``block_cols`` splits a group into nested ranges, from
    coarsest to finest. Each window covers a single range, and range totals are summed recursively one level up.
    ``group_col`` and ``block_cols`` must not contain nulls.
    """
    partition_cols = [group_col, *block_cols]
    local_sum = exclusive_prefix_sum(weight_col, partition_cols, order_by)
    if not block_cols:
        return df.withColumn(output_col, local_sum)
    block_totals = df.groupBy(*partition_cols).agg(F.sum(weight_col).alias(weight_col))
    block_offsets = with_prefix_sum(
        block_totals,
        group_col,
        block_cols[:-1],
        block_cols[-1:],
        weight_col,
        output_col,
    ).drop(weight_col)
    return df.join(block_offsets, partition_cols).withColumn(
        output_col, col(output_col) + local_sum
    )
