"""Product affinity based on co-occurrence of views within a session.

Counts are exact for sessions of any length, without building or shuffling an all-pairs table. Products viewed in only
one session cannot reach the minimum of two shared sessions and are dropped. Products viewed in exactly the same
sessions form an *equivalence class* and are counted once. Classes are hashed into groups, and each pair of groups forms
a *tile* that receives only those groups' views from each session, spreading a popular product across a row of tiles.
Each tile counts co-occurrences locally and returns the top neighbors of each class.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    count_distinct,
    desc,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from shoptrail.functions.events import is_type
from shoptrail.functions.runs import (
    balanced_ranges,
    run_offsets,
    run_ids,
    positions_in_run,
)
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.schemas import VIEW
from shoptrail.session import add_library_to_worker_path
from shoptrail.sources.storage import materialize

# A single shared session is treated as noise. Skipping the scan of a class's longest session requires this to be >= 2.
_MIN_SHARED_SESSIONS = 2
_VIEWS_PER_TILE = 1_000_000
_COUNT_BATCH_SIZE = 1_000_000


def products_viewed_together(
    events: DataFrame, n: int = 5, groups: int | None = None
) -> DataFrame:
    """Return each product's top ``n`` co-viewed products by shared sessions, with confidence and lift.

    ``groups`` controls the number of tiles and does not affect the result. By default a tile holds up to about a
    million views.
    """
    views = materialize(
        events.filter(is_type(VIEW))
        .select("session_id", "product_id")
        .dropna()
        .distinct()
    )
    products = materialize(_assign_equivalence_classes(views))
    representatives = products.filter(col("product_id") == col("class"))
    class_views = lookup(
        views, representatives.select("product_id", "class"), "product_id", "inner"
    ).drop("product_id")

    def compute_top_pairs(tile: pa.Table) -> pa.Table:
        return _top_pairs_in_tile(tile, n)

    add_library_to_worker_path(events.sparkSession)
    class_pairs = (
        _build_tiles(class_views, groups or _choose_group_count(class_views))
        .groupBy("group", "other_group")
        .applyInArrow(
            compute_top_pairs, "class string, other_class string, shared_sessions long"
        )
        .unionByName(
            representatives.selectExpr(
                "class", "class AS other_class", "sessions AS shared_sessions"
            )
        )
    )
    candidates = lookup(
        products,
        _top_products_per_class(class_pairs, products, n + 1),
        "class",
        "inner",
    )
    top_neighbors = F.slice(
        F.filter("best", lambda x: x["other_product_id"] != col("product_id")), 1, n
    )
    product_pairs = candidates.select(
        "product_id", "sessions", posexplode(top_neighbors)
    ).select("*", "col.*")
    confidence = col("shared_sessions") / col("sessions")
    total_sessions = views.select(count_distinct("session_id")).scalar()
    return product_pairs.select(
        "product_id",
        "other_product_id",
        (col("pos") + 1).alias("list_rank"),
        "shared_sessions",
        confidence.alias("confidence"),
        (confidence * total_sessions / col("other_sessions")).alias("lift"),
    )


def _assign_equivalence_classes(views: DataFrame) -> DataFrame:
    """Assign each product with enough ``sessions`` to a ``class``, identified by its lowest product id.

    Session sets are compared by a 128-bit digest that can be computed without collecting the set.
    """
    digest = concat_ws(
        "/", *(bit_xor(xxhash64(lit(seed), "session_id")) for seed in (1, 2))
    )
    product_stats = views.groupBy("product_id").agg(
        digest.alias("digest"), count("*").alias("sessions")
    )
    products = product_stats.filter(col("sessions") >= _MIN_SHARED_SESSIONS)
    class_ids = products.groupBy("digest").agg(F.min("product_id").alias("class"))
    return lookup(products, class_ids, "digest").drop("digest")


def _choose_group_count(class_views: DataFrame) -> int:
    """Choose the number of hash groups from the target tile size and the default parallelism.

    A view is replicated to one tile per group in its session, so fan-out is bounded by session length and group count.
    """
    length = col("count").cast("double")
    num_views, sum_squares = (
        class_views.groupBy("session_id")
        .count()
        .agg(F.sum(length), F.sum(length * length))
        .first()
    )
    min_groups = (
        min(
            2 * num_views / _VIEWS_PER_TILE,
            math.sqrt(2 * sum_squares / _VIEWS_PER_TILE),
        )
        if num_views
        else 1
    )
    return math.ceil(
        max(
            min_groups,
            math.sqrt(2 * class_views.sparkSession.sparkContext.defaultParallelism),
        )
    )


def _build_tiles(class_views: DataFrame, groups: int) -> DataFrame:
    """For each pair of groups, count ``sessions`` per distinct combination of ``classes`` and ``other_classes``."""
    group = pmod(xxhash64("class"), lit(groups)).alias("group")
    baskets = class_views.groupBy("session_id", group).agg(
        sort_array(collect_list("class")).alias("classes")
    )
    basket_pairs = baskets.join(
        baskets.toDF("session_id", "other_group", "other_classes"), "session_id"
    )
    group_diff = col("other_group") - col("group")
    valid_pairs = basket_pairs.filter(
        (group_diff > 0) | (group_diff == 0) & (size("classes") > 1)
    )
    return valid_pairs.groupBy("group", "other_group", "classes", "other_classes").agg(
        count("*").alias("sessions")
    )


def _top_products_per_class(
    class_pairs: DataFrame, products: DataFrame, n: int
) -> DataFrame:
    """Collect each class's top ``n`` co-viewed products into the ranked array ``best``.

    Ties are broken by product id, so only the first ``n`` members of each neighboring class are candidates.
    """
    members = products.toDF(*(f"other_{name}" for name in products.columns))
    shared_desc = desc("shared_sessions")
    top_members = top_n_per_key(members, ["other_class"], ["other_product_id"], n).drop(
        "list_rank"
    )
    top_pairs = top_n_per_key(
        class_pairs, ["class"], [shared_desc, "other_class"], n
    ).drop("list_rank")
    ranked = top_n_per_key(
        top_pairs.join(top_members, "other_class"),
        ["class"],
        [shared_desc, "other_product_id"],
        n,
    )
    candidate = struct(
        "list_rank", "other_product_id", "shared_sessions", "other_sessions"
    )
    return ranked.groupBy("class").agg(
        sort_array(collect_list(candidate)).alias("best")
    )


def _top_pairs_in_tile(tile: pa.Table, n: int) -> pa.Table:
    class_lists = [tile[name].combine_chunks() for name in ("classes", "other_classes")]
    labels = pc.unique(
        pa.chunked_array([side.flatten() for side in class_lists])
    ).sort()
    sides = [
        (
            pc.index_in(side.flatten(), labels).to_numpy(),
            side.value_lengths().to_numpy(),
        )
        for side in class_lists
    ]
    directions = (
        [sides] if tile["group"][0] == tile["other_group"][0] else [sides, sides[::-1]]
    )
    left, right, counts = np.hstack(
        [
            _top_cooccurring_classes(*pair, tile["sessions"].to_numpy(), n)
            for pair in directions
        ]
    )
    return pa.table(
        {
            "class": labels.take(left),
            "other_class": labels.take(right),
            "shared_sessions": counts,
        }
    )


def _top_cooccurring_classes(
    left: tuple[np.ndarray, np.ndarray],
    right: tuple[np.ndarray, np.ndarray],
    weights: np.ndarray,
    n: int,
) -> np.ndarray:
    """Return each class's top ``n`` neighbors as three array rows: class, neighbor and shared session count.

    ``left`` and ``right`` each hold the flattened class indices of all baskets and the basket sizes.

    A qualifying neighbor must also occur outside the class's longest session, so that session is only probed for
    membership, never scanned. This avoids a quadratic cost when a crawler views the whole catalog.
    """
    (classes, left_sizes), (neighbors, right_sizes) = left, right
    stride = int(neighbors.max()) + 1
    right_offsets = run_offsets(right_sizes)
    membership_keys = run_ids(right_sizes) * stride + neighbors
    basket_ids = run_ids(left_sizes)
    basket_ids = basket_ids[np.lexsort((-right_sizes[basket_ids], classes))]
    classes, basket_counts = np.unique(classes, return_counts=True)
    class_offsets = run_offsets(basket_counts)
    longest_baskets = basket_ids[class_offsets[:-1]]
    scan_weights = weights[basket_ids]
    scan_weights[class_offsets[:-1]] -= 1
    scan_sizes = right_sizes[basket_ids] * (scan_weights > 0)

    top_pairs = []
    for batch in balanced_ranges(
        np.add.reduceat(scan_sizes, class_offsets[:-1]), _COUNT_BATCH_SIZE
    ):
        entries = slice(class_offsets[batch.start], class_offsets[batch.stop])
        sizes = scan_sizes[entries]
        candidates = neighbors[
            np.repeat(right_offsets[basket_ids[entries]], sizes)
            + positions_in_run(sizes)
        ]
        pair_keys, pair_idx = np.unique(
            np.repeat(run_ids(basket_counts[batch]), sizes) * stride + candidates,
            return_inverse=True,
        )
        class_idx, neighbor_idx = np.divmod(pair_keys, stride)
        probe_keys = longest_baskets[batch][class_idx] * stride + neighbor_idx
        in_longest = (
            membership_keys.take(
                np.searchsorted(membership_keys, probe_keys), mode="clip"
            )
            == probe_keys
        )
        pair_counts = (
            np.bincount(pair_idx, np.repeat(scan_weights[entries], sizes)).astype(
                np.int64
            )
            + in_longest
        )
        pairs = np.stack([classes[batch][class_idx], neighbor_idx, pair_counts])
        eligible = (pair_counts >= _MIN_SHARED_SESSIONS) & (pairs[0] != neighbor_idx)
        ranked = pairs[:, eligible][
            :, np.lexsort((-pair_counts[eligible], class_idx[eligible]))
        ]
        top_pairs.append(
            ranked[:, positions_in_run(np.bincount(class_idx[eligible])) < n]
        )
    return np.hstack(top_pairs)
