"""A Bloom filter implemented as a broadcast table, so rows that cannot match can skip a join's shuffle."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from shoptrail.llm.columns import unused_column_names

_BITS_PER_KEY = 4


def with_possible_match(
    df: DataFrame, key: Column, keys_df: DataFrame, flag_col: str, num_words: int
) -> DataFrame:
    """Add a boolean ``flag_col`` that is false only if the long ``key`` is absent from the single-column ``keys_df``.

    The filter has at most ``num_words`` 64-bit rows, regardless of the number of keys. Above about ten keys per word,
    false positives become increasingly common, but there are never false negatives.
    """
    word_col, bits_col = unused_column_names(df, "word", "bits")
    build_key = col(keys_df.columns[0])
    bloom_df = keys_df.groupBy(_word_index(build_key, num_words).alias(word_col)).agg(
        bit_or(_bit_mask(build_key)).alias(bits_col)
    )
    joined_df = df.join(
        broadcast(bloom_df), _word_index(key, num_words) == col(word_col), "left"
    )
    return joined_df.withColumn(
        flag_col, col(bits_col).bitwiseAND(_bit_mask(key)).eqNullSafe(_bit_mask(key))
    ).drop(word_col, bits_col)


def _word_index(key: Column, num_words: int) -> Column:
    return pmod(shiftright(key, 6 * _BITS_PER_KEY), lit(num_words))


def _bit_mask(key: Column) -> Column:
    bit_positions = (
        shiftright(key, 6 * i).bitwiseAND(63).cast("int") for i in range(_BITS_PER_KEY)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), masks)
