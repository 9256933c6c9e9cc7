"""Iterative graph algorithms implemented with joins and aggregations.

Neighbours are aggregated rather than collected, so high-degree vertices are safe. Intermediate
results are materialized to shared storage, which truncates lineage and tolerates executor loss.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    stack,
    struct,
    when,
    xxhash64,
)

from shoptrail.operators.joins import lookup
from shoptrail.sources.storage import materialize, temporary_steps

_STEPS_PER_PASS = 6
_MAX_PASSES = 200


def connected_components(edges: DataFrame, ranked_passes: int = 0) -> DataFrame:
    """Label each ``vertex`` of the undirected edges ``(a, b)`` with its ``component``, identified by a member vertex.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). In each pass, every vertex merges into the vertex
    with the lowest hash among itself and its neighbours. This shrinks the graph by a constant factor on average, so
    both long chains and stars take a logarithmic number of passes. If the graph's hubs have the highest IDs, set
    ``ranked_passes`` to merge into the highest ID for that many initial passes, which contracts a star in one pass.
    """
    mappings = []
    for seed in count():
        neighbours = edges.select(
            stack(lit(2), "a", "b", "b", "a").alias("vertex", "neighbour")
        )
        src_key, dst_key = (
            struct(xxhash64(lit(seed), name), col(name).alias("id"))
            for name in neighbours.columns
        )
        target = (
            F.max(greatest(*neighbours.columns))
            if seed < ranked_passes
            else F.min(least(src_key, dst_key))["id"]
        )
        mapping = materialize(
            neighbours.groupBy("vertex").agg(target.alias("component"))
        )
        mappings.append(mapping)
        relabelled_edges = lookup(
            lookup(edges, mapping.toDF("a", "new_a"), "a"),
            mapping.toDF("b", "new_b"),
            "b",
        )
        cross_edges = relabelled_edges.filter(col("new_a") != col("new_b"))
        edges = materialize(
            cross_edges.select(
                least("new_a", "new_b").alias("a"),
                greatest("new_a", "new_b").alias("b"),
            ).distinct()
        )
        if edges.isEmpty():
            break

    components = mappings.pop()
    for mapping in reversed(mappings):
        resolved = lookup(mapping, components.toDF("component", "final"), "component")
        components = resolved.select(
            "vertex", coalesce("final", "component").alias("component")
        )
    return components


def page_rank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``vertex`` from directed edges ``(source, target, weight)``. Scores sum to 1.

    Power iteration runs in passes of several steps until the maximum relative score change in a pass is below
    ``tolerance``. Vertices get temporary integer IDs, which are faster to join and shuffle than strings.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    out_weights = edges.groupBy(col("source").alias("vertex")).agg(
        F.sum("weight").alias("exits")
    )
    transition_weight = (damping * col("weight") / col("exits")).alias("share")
    with temporary_steps(edges.sparkSession) as persist_result:
        weighted_vertices = vertices.join(out_weights, "vertex", "left")
        indexed = materialize(
            weighted_vertices.withColumn("id", monotonically_increasing_id())
        )
        sources = indexed.selectExpr("vertex AS source", "id", "exits")
        targets = indexed.selectExpr("vertex AS target", "id AS target_id")
        indexed_edges = lookup(lookup(edges, sources, "source"), targets, "target")
        links = materialize(indexed_edges.select("id", "target_id", transition_weight))
        scores = _iterate_until_converged(
            links,
            indexed.select("id", "exits", lit(1.0).alias("score")),
            damping,
            tolerance,
        )
        return persist_result(indexed.join(scores, "id").select("vertex", "score"))


def _iterate_until_converged(
    links: DataFrame, base_scores: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run power iteration passes until the scores converge.

    Teleportation and dangling vertices contribute equally to every vertex, and scores are scaled so that this base
    contribution is exactly 1. Each pass can then run as a single job, with rescaling between passes. Every other pass
    extrapolates its starting scores from the latest convergence rate (based on Haveliwala et al., 2003), which removes
    the slowest-decaying error component.
    """
    score = col("score")
    prev_score = col("before")
    teleport_prob = when(col("exits").isNull(), 1.0).otherwise(1 - damping)
    state = base_scores
    start_score = score
    prev_delta = None
    for pass_index in range(_MAX_PASSES):
        (scale,) = state.agg(avg(teleport_prob * start_score)).first()
        if scale is None:
            return base_scores.select("id", "score")
        state = materialize(
            _run_power_iterations(
                state.select("id", (start_score / scale).alias("score")),
                links,
                base_scores,
            )
        )
        total, delta = state.agg(
            F.sum(score), F.max(F.abs(score / prev_score - 1))
        ).first()
        if delta < tolerance:
            return state.select("id", (score / total).alias("score"))
        rate = (
            min(delta / prev_delta, damping**_STEPS_PER_PASS)
            if pass_index and pass_index % 2 == 0
            else 0.0
        )
        start_score = greatest((score - rate * prev_score) / (1 - rate), lit(1.0))
        prev_delta = delta
    raise RuntimeError(f"the scores did not converge to within {tolerance}")


def _run_power_iterations(
    start_scores: DataFrame, links: DataFrame, base_scores: DataFrame
) -> DataFrame:
    """Run one pass and return each vertex's new ``score``, outgoing weight (``exits``) and starting score (``before``)."""

    def propagate_scores(scores: DataFrame) -> DataFrame:
        # A shuffle hash join avoids sorting the links, whose shuffle is reused by every step in the pass.
        joined = lookup(links, scores.hint("shuffle_hash"), "id", "inner")
        contributions = joined.selectExpr("target_id AS id", "score * share AS score")
        return contributions.unionByName(base_scores, allowMissingColumns=True)

    scores = start_scores
    for _ in range(_STEPS_PER_PASS - 1):
        scores = (
            propagate_scores(scores).groupBy("id").agg(F.sum("score").alias("score"))
        )
    final_step = propagate_scores(scores).unionByName(
        start_scores.withColumnRenamed("score", "before"), allowMissingColumns=True
    )
    return final_step.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in ("score", "exits", "before"))
    )
