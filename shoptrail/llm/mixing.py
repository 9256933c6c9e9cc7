"""Source mixing to target weights using systematic sampling.

Each document has an expected copy count of ``target / source_size``. The cumulative sum of these counts, shifted by
one random offset per source, assigns each document an interval, and it is sampled once per integer in that interval.
Documents are ordered by size, so a source deviates from its target by less than the size of its largest document.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    shiftright,
    struct,
    try_divide,
    when,
)

from shoptrail.llm.columns import (
    get_shuffle_partitions,
    deterministic_uniform,
    unused_column_names,
    word_count,
)
from shoptrail.llm.prefix_sums import exclusive_prefix_sum, with_prefix_sum
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import with_global_row_number
from shoptrail.sources.storage import materialize, temporary_steps

# Expected copies are summed in fixed point with this many fractional bits, so sums do not depend on partitioning.
_DECIMAL_PLACES = 24


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mix.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a sequence that is cycled
    over the sources in code point order, nulls last. The total target is ``budget`` times the corpus size. Each source
    is capped at ``max_epochs`` times its own size, and any excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_epochs) < 0:
            raise ValueError(
                "a recipe needs weights, and none of its numbers may be negative"
            )


def mix_sources(
    docs: DataFrame, recipe: Recipe, size: Column | None = None
) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated by the number of copies that `plan_mix` assigns to it."""
    planned, plan_col = _with_mix_plan(docs, recipe, size)
    return planned.withColumn(
        plan_col, explode(array_repeat(lit(0), col(plan_col)["copies"]))
    ).drop(plan_col)


def plan_mix(docs: DataFrame, recipe: Recipe, size: Column | None = None) -> DataFrame:
    """Add each document's ``size`` and ``copies``, and the ``source_size`` and ``target`` of its ``source``.

    ``size`` defaults to the word count of the full ``text``; a null text or size counts as 0. Null is treated as a
    regular source, and a source of size 0 gets no copies. Ties on size are broken by a hash of ``doc_id``.
    Duplicate rows and rows with a null id each count as a document. Empty input yields empty output. Existing
    columns with the same name as an added column are overwritten.
    """
    planned, plan_col = _with_mix_plan(docs, recipe, size)
    new_columns = {
        name: col(plan_col)[name]
        for name in ("size", "source_size", "target", "copies")
    }
    return planned.withColumns(new_columns).drop(plan_col)


def with_source_targets(sources: DataFrame, recipe: Recipe) -> DataFrame:
    """Add a ``target`` column to a DataFrame with one row per ``source`` and its ``source_size``.

    Excess budget from capped sources is redistributed until no further source reaches its cap. Each iteration is a
    single aggregation, so this scales to any number of sources.
    """
    weighted = materialize(_with_weights(sources, recipe.weights))
    weight = col("weight")
    size = col("source_size")
    cap, scale = size * float(recipe.max_epochs), 0.0
    while True:
        is_capped = weight * scale >= cap
        remaining = F.sum(size) * float(recipe.budget) - F.sum(
            size * is_capped.cast("int")
        ) * float(recipe.max_epochs)
        (next_scale,) = weighted.agg(
            try_divide(remaining, F.sum(when(~is_capped, weight)))
        ).first()
        if next_scale is None or next_scale <= scale:
            return weighted.withColumn("target", least(cap, weight * scale)).drop(
                "weight"
            )
        scale = next_scale


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    cyclic_weight = lit([float(weight) for weight in weights])[
        ((col("position") - 1) % len(weights)).cast("int")
    ]
    return (
        with_global_row_number(sources, [asc_nulls_last("source")], "position")
        .withColumn("weight", cyclic_weight)
        .drop("position")
    )


def _with_mix_plan(
    docs: DataFrame, recipe: Recipe, size: Column | None
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added plan column, and that column's name. The documents are shuffled once.

    A block groups documents by source, size and a salt that buckets their random value. This avoids skew from a
    dominant source or from many duplicates with different ids. The number of salt buckets does not affect the result.
    """
    block_col, rand_col, plan_col = unused_column_names(docs, "block", "draw", "plan")
    doc_size = greatest(
        (word_count("text") if size is None else size).cast("long"), lit(0)
    )
    salt = floor(col(rand_col) * get_shuffle_partitions(docs))
    # Cast the key to its exact stored type; otherwise the join would cast it and the window would shuffle again.
    join_key = struct("source", doc_size, salt).cast(
        "struct<source: string, size: long, range: long>"
    )
    keyed = docs.withColumn(
        rand_col, deterministic_uniform(lit(recipe.seed), "doc_id")
    ).withColumn(block_col, join_key)
    with temporary_steps(docs.sparkSession) as keep:
        blocks = materialize(
            keyed.groupBy(col(block_col).alias("block")).agg(
                count("*").alias("documents")
            )
        )
        joined = keyed.join(
            keep(_plan_blocks(blocks, recipe)).toDF(block_col, plan_col), block_col
        )

    expected = col(plan_col)["expected"]
    start = col(plan_col)["begin"] + exclusive_prefix_sum(
        expected, [block_col], [rand_col, "doc_id"]
    )
    copies = shiftright(start + expected, _DECIMAL_PLACES) - shiftright(
        start, _DECIMAL_PLACES
    )
    doc_plan = (
        col(plan_col)
        .withField("size", col(block_col)["size"])
        .withField("copies", copies.cast("int"))
    )
    return joined.withColumn(plan_col, doc_plan).drop(block_col, rand_col), plan_col


def _plan_blocks(blocks: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each block's interval start, expected copies per document, and its source's size and target."""
    blocks = blocks.select("*", "block.*")
    sources = blocks.groupBy("source").agg(
        F.sum(col("size") * col("documents")).alias("source_size")
    )
    # Wrap the source in a struct to make the join null-safe.
    join_key = struct("source").alias("group")
    sampling_rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    source_rates = with_source_targets(sources, recipe).select(
        join_key,
        "source_size",
        "target",
        F.round(sampling_rate * (1 << _DECIMAL_PLACES)).cast("long").alias("expected"),
        floor(
            deterministic_uniform(lit(recipe.seed), "source") * (1 << _DECIMAL_PLACES)
        ).alias("offset"),
    )
    block_rates = lookup(blocks.select("*", join_key), source_rates, "group", "inner")
    intervals = block_rates.withColumn("stretch", col("documents") * col("expected"))
    cumulative = with_prefix_sum(
        intervals, "group", ["size"], ["range"], "stretch", "before"
    )
    start = (col("offset") + col("before")).alias("begin")
    return cumulative.select(
        "block", struct(start, "expected", "source_size", "target").alias("plan")
    )
