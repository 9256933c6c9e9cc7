"""Item-to-item product recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnull,
    least,
    lit,
    log2,
    sequence,
    sort_array,
    stack,
    struct,
)

from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import top_n_per_key, with_global_row_number
from shoptrail.operators.sequences import time_block, with_next_value
from shoptrail.sources.storage import materialize

# Added to each product's transition count to down-weight the neighbours of products with few interactions.
_SHRINKAGE = 10

_VOTE_UNITS = 10**10
_PAGE = 4096

# Users with more distinct products than this have their votes salted across partitions to avoid skew.
_BUSY_USER_PRODUCTS = 1000

# Approximate maximum number of votes per task, so that the aggregation fits in memory.
_TASK_VOTES = 2_000_000


def recommend_products(
    events: DataFrame, products: DataFrame, n: int = 10, num_neighbours: int = 50
) -> DataFrame:
    """Recommend up to ``n`` active products per user, excluding products the user has already interacted with.

    A product's neighbours are the products that users most often interact with immediately before or after it. Each
    product in a user's history contributes a vote (a partial score) to its neighbours, weighted by the user's
    log-scaled interaction count. Popular unseen products also get a small vote, as a fallback to fill short lists.

    ``num_neighbours`` is the k of this k-nearest-neighbour model; all transitions are counted when selecting the top k.
    It limits the cost to k votes per user-product pair. Without it, a product seen by every user would fan out to the
    whole catalogue for each of them. Votes are shuffled by user as arrays of integer product codes and are only
    exploded after the shuffle.
    """
    interactions = materialize(
        events.select("user_id", "event_timestamp", "event_id", "product_id").dropna()
    )
    history = materialize(
        interactions.groupBy("user_id", "product_id").agg(
            log2(count("*") + 1).alias("interest")
        )
    )
    active_products = products.filter("is_active").select("product_id")
    popularity = (
        history.groupBy("product_id")
        .agg(count("*").alias("users"))
        .join(active_products, "product_id")
    )
    # Codes are assigned in product ID order, so breaking ties by code is equivalent to breaking them by ID.
    candidates = with_global_row_number(popularity, ["product_id"], "code").withColumn(
        "code", col("code").cast("int")
    )
    history_sizes = materialize(history.groupBy("user_id").count())
    num_pairs = history.count()

    candidate_lists = _build_candidate_lists(
        history,
        history_sizes,
        _find_nearest_neighbours(interactions, candidates, num_neighbours),
        _get_popular_candidates(history_sizes, candidates, num_pairs, n),
    )
    num_partitions = max(
        events.sparkSession.sparkContext.defaultParallelism,
        num_pairs * (num_neighbours + n) // _TASK_VOTES,
    )
    votes = candidate_lists.repartition(num_partitions, "user_id", "spread").select(
        "user_id", "spread", "interest", _entries()
    )
    # Sum fixed-point integers rather than floats so that scores and ties do not depend on partitioning.
    score = (
        F.sum((col("interest") * col("weight") * _VOTE_UNITS).cast("bigint"))
        / _VOTE_UNITS
    )
    scored = (
        votes.groupBy("user_id", "spread", "code")
        .agg(score.alias("score"), count_if(isnull("weight")).alias("met"))
        .filter(col("met") == 0)
    )
    recommendations = top_n_per_key(scored, ["user_id"], [desc("score"), "code"], n)
    return lookup(recommendations, candidates, "code").select(
        "user_id", "list_rank", "product_id", "score"
    )


def _build_candidate_lists(
    history: DataFrame,
    history_sizes: DataFrame,
    neighbours: DataFrame,
    popular: DataFrame,
) -> DataFrame:
    """Build each user's candidate ``codes`` and ``weights`` arrays.

    Heavy users get single-product arrays, with the product code in ``spread`` as a partitioning salt.
    """
    heavy_users = materialize(
        history_sizes.filter(_is_heavy_user()).select(
            "user_id", lit(True).alias("busy")
        )
    )
    related = lookup(
        lookup(history, heavy_users, "user_id"),
        materialize(neighbours),
        "product_id",
        "inner",
    )
    exploded = (
        related.filter("busy")
        .select("user_id", "busy", "interest", _entries())
        .unionByName(popular)
    )
    singleton_lists = exploded.selectExpr(
        "user_id",
        "interest",
        "array(code) AS codes",
        "array(weight) AS weights",
        "if(busy, code, NULL) AS spread",
    )
    full_lists = related.filter(isnull("busy")).select(
        "user_id", "interest", "codes", "weights"
    )
    return full_lists.unionByName(singleton_lists, allowMissingColumns=True)


def _is_heavy_user() -> Column:
    return col("count") > _BUSY_USER_PRODUCTS


def _entries() -> Column:
    return inline(arrays_zip("codes", "weights")).alias("code", "weight")


def _find_nearest_neighbours(
    interactions: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the ``codes`` and ``weights`` of each product's ``k`` nearest candidates.

    Each candidate also lists itself with a null weight, which marks it as already seen during scoring.
    Only consecutive events are paired, so the cost is linear in the number of interactions.
    """
    transitions = with_next_value(
        interactions,
        "user_id",
        time_block(),
        ["event_timestamp", "event_id"],
        "product_id",
        "next_id",
    )
    symmetric_pairs = stack(
        lit(2), "product_id", "next_id", "next_id", "product_id"
    ).alias("origin", "product_id")
    pair_counts = materialize(
        transitions.filter(col("product_id") != col("next_id"))
        .select(symmetric_pairs)
        .groupBy("origin", "product_id")
        .count()
    )
    totals = pair_counts.groupBy("origin").agg(
        (F.sum("count") + _SHRINKAGE).alias("total")
    )
    eligible = lookup(
        pair_counts, candidates.select("product_id", "code"), "product_id", "inner"
    )
    nearest = top_n_per_key(eligible, ["origin"], [desc("count"), "code"], k).join(
        totals, "origin"
    )
    weighted = nearest.selectExpr(
        "origin AS product_id", "code", "count / total AS weight"
    )
    return (
        weighted.unionByName(
            candidates.select("product_id", "code"), allowMissingColumns=True
        )
        .groupBy("product_id")
        .agg(sort_array(collect_list(struct("weight", "code"))).alias("entries"))
        .selectExpr("product_id", "entries.code AS codes", "entries.weight AS weights")
    )


def _get_popular_candidates(
    history_sizes: DataFrame, candidates: DataFrame, num_pairs: int, n: int
) -> DataFrame:
    """Return enough of the most popular products per user to include ``n`` that the user has not seen."""
    user_count = col("users")
    popularity_ranks = with_global_row_number(
        candidates.select("code", user_count), [user_count.desc(), "code"], "position"
    )

    # Generate positions in pages to keep array sizes bounded regardless of catalogue size.
    max_position = col("count") + n
    position = explode(
        sequence("page", least(col("page") + _PAGE - 1, max_position))
    ).alias("position")
    pages = history_sizes.withColumn(
        "page", explode(sequence(lit(1), max_position, lit(_PAGE)))
    )
    positions = pages.select("user_id", _is_heavy_user().alias("busy"), position)
    vote_cols = (
        lit(1.0).alias("interest"),
        "code",
        (user_count / num_pairs).alias("weight"),
    )
    return lookup(positions, popularity_ranks, "position", "inner").select(
        "user_id", "busy", *vote_cols
    )
