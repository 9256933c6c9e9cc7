"""Exact top-k inner-product search by distributed histogram selection.

A block of queries is broadcast and every task scores its rows against it. Scores are never stored or sorted:
tasks return histograms, which are summed to find the bin containing each query's kth score, and the next pass
refines only that bin. A final pass selects the rows that reach the resulting threshold.

Pairs with a *wide* vector, one whose norm could overflow 64-bit arithmetic, are scored in a separate pass using
arbitrary-precision integers. All other vectors are *narrow*.
"""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count_if,
    desc,
    floor,
    format_string,
    lit,
    pmod,
    raise_error,
    sqrt,
    transform,
    when,
    xxhash64,
)

from shoptrail.functions.runs import run_ids, positions_in_run
from shoptrail.llm.batches import map_batches
from shoptrail.operators.ranking import top_n_per_key
from shoptrail.sources.storage import materialize, new_scratch_path

_NUM_BINS = 256
_SCORES_PER_TILE = 1 << 20

# No score exceeds the larger squared norm of its two vectors. Under this limit, score differences fit in a long.
_MAX_NARROW_NORM = 2.0**30.5
_LONG_RANGE = range(-(2**63), 2**63)
_MAX_EXACT_DOUBLE_INT = 2**53

# Stop refining once a bin has at most this many rows, as ranking them is cheaper than another pass.
_MAX_EXTRA_ROWS = 16

_MATCH_SCHEMA = "query int, query_id long, vec_id long, score long"
_OVERFLOW_MESSAGE = "the score of query %d and vector %d does not fit a long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``, or null if not finite. Uses doubles to cover the full range."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return when(F.abs(scaled) < _MAX_EXACT_DOUBLE_INT, floor(scaled)).when(
            F.abs(x) < float("inf"), scaled
        )

    return transform(vector, quantize_component)


def top_k_search(
    queries: DataFrame, candidates: DataFrame, k: int, block_queries: int = 4096
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need an integer ``vec_id`` and an integer-valued ``vector`` of any magnitude; other columns are ignored.
    Ties go to the smaller id, and a query never matches its own id. Shorter or empty vectors are zero-padded.
    Rows with a null id, vector or component are dropped. Scores are exact, and an error is raised if a score in
    the result overflows a long.
    Queries are deduplicated, while duplicate candidates can occupy several ranks. Empty input gives empty output.

    Only one block of about ``block_queries`` queries is collected and broadcast at a time.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = queries.sparkSession
    queries = materialize(_filter_valid_vectors(queries).distinct())
    candidates = materialize(_filter_valid_vectors(candidates))
    is_narrow = col("norm") <= _MAX_NARROW_NORM
    max_candidate_norm, num_wide_candidates = candidates.agg(
        F.max(when(is_narrow, col("norm"))), count_if(~is_narrow)
    ).first()
    narrow_candidates = candidates.filter(is_narrow)
    num_blocks = max(1, -(-queries.count() // block_queries))
    matches_path = new_scratch_path(spark, "matches")
    for block_id in range(num_blocks):
        block = queries.filter(
            pmod(xxhash64("vec_id", "vector"), lit(num_blocks)) == block_id
        ).toArrow()
        block = block.sort_by("norm")
        num_narrow_queries = int(
            np.count_nonzero(block["norm"].to_numpy() <= _MAX_NARROW_NORM)
        )
        block_bc = spark.sparkContext.broadcast(
            _QueryBlock.of(
                block.slice(0, num_narrow_queries), max_candidate_norm or 0.0
            )
        )
        matches = _matches_reaching_threshold(
            narrow_candidates,
            block_bc,
            _find_score_thresholds(narrow_candidates, block_bc, k),
            k,
        )
        matches.withColumn("block", lit(block_id)).write.mode("append").parquet(
            matches_path
        )
        block_bc.destroy()
        if num_wide_candidates or num_narrow_queries < len(block):
            block_bc = spark.sparkContext.broadcast(block)
            matches = _wide_matches(candidates, block_bc, num_narrow_queries, k)
            matches.withColumn("block", lit(block_id)).write.mode("append").parquet(
                matches_path
            )
            block_bc.destroy()
    matches = spark.read.schema(f"{_MATCH_SCHEMA}, block int").parquet(matches_path)
    ranked = top_n_per_key(
        matches, ["block", "query"], [desc("score"), "vec_id"], k, "rank"
    )
    overflow_error = raise_error(format_string(_OVERFLOW_MESSAGE, "query_id", "vec_id"))
    return ranked.select(
        "query_id", "rank", "vec_id", coalesce("score", overflow_error).alias("score")
    )


class _ScoreRanges(NamedTuple):
    """Inclusive score ranges for a subset of a block's queries. ``rank`` is the kth score's rank within its range."""

    queries: np.ndarray
    low: np.ndarray
    high: np.ndarray
    rank: np.ndarray

    def bin_width(self) -> np.ndarray:
        return (self.high - self.low) // _NUM_BINS + 1


@dataclass(frozen=True)
class _QueryBlock:
    """A block of query vectors. ``reach`` is an upper bound on each query's absolute score."""

    ids: np.ndarray
    vectors: np.ndarray
    reach: np.ndarray

    @classmethod
    def of(cls, queries: pa.Table, max_candidate_norm: float) -> "_QueryBlock":
        vectors = queries["vector"].combine_chunks()
        dim = int(vectors.value_lengths().to_numpy().max(initial=0))
        score_bounds = np.ceil(
            queries["norm"].to_numpy() * max_candidate_norm * (1 + 1e-9)
        ).astype(np.int64)
        return cls(
            queries["vec_id"].to_numpy(), _to_dense_matrix(vectors, dim), score_bounds
        )

    def scores_within(
        self, batches: Iterator[pa.RecordBatch], ranges: _ScoreRanges
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """For each tile, yield the range indices, candidate ids and scores of the pairs within their query's range."""
        exact_dtype = (
            np.float64
            if self.reach.max(initial=0) < _MAX_EXACT_DOUBLE_INT
            else np.int64
        )
        query_ids = self.ids[ranges.queries]
        queries = self.vectors[ranges.queries].astype(exact_dtype)
        tile_size = max(1, _SCORES_PER_TILE // max(1, *queries.shape))
        for tile in (
            batch[start : start + tile_size]
            for batch in batches
            for start in range(0, len(batch), tile_size)
        ):
            vec_ids = tile["vec_id"].to_numpy()
            scores = (
                queries
                @ _to_dense_matrix(tile["vector"], queries.shape[1])
                .astype(exact_dtype)
                .T
            ).astype(np.int64)
            mask = (
                (scores >= ranges.low[:, None])
                & (scores <= ranges.high[:, None])
                & (query_ids[:, None] != vec_ids)
            )
            range_idx, candidate_idx = np.nonzero(mask)
            yield range_idx, vec_ids[candidate_idx], scores[mask]


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    element_type = (
        "double"
        if df.schema["vector"].dataType.elementType.typeName() in ("float", "double")
        else "long"
    )
    vectors = df.select(
        col("vec_id").cast("long"), col("vector").cast(f"array<{element_type}>")
    )
    with_norm = vectors.withColumn("norm", sqrt(squared_norm))
    return with_norm.filter(col("vec_id").isNotNull() & col("norm").isNotNull())


def _to_dense_matrix(vectors: pa.ListArray, dim: int) -> np.ndarray:
    """Stack vectors as rows, zero-padded or truncated to ``dim``. Dropped components would only multiply zeros."""
    lengths = vectors.value_lengths().to_numpy()
    values = vectors.flatten().to_numpy()
    if (lengths == dim).all():
        return values.reshape(len(lengths), dim)
    matrix = np.zeros((len(lengths), dim), values.dtype)
    col_idx = positions_in_run(lengths)
    in_bounds = col_idx < dim
    matrix[run_ids(lengths)[in_bounds], col_idx[in_bounds]] = values[in_bounds]
    return matrix


def _find_score_thresholds(
    candidates: DataFrame, block_bc: Broadcast, k: int
) -> np.ndarray:
    """Find a score threshold per query that admits its top ``k``, plus only ties or a few extra rows."""
    score_bounds = block_bc.value.reach
    thresholds = -score_bounds
    ranges = _ScoreRanges(
        np.arange(len(score_bounds)),
        -score_bounds,
        score_bounds,
        np.full(len(score_bounds), k),
    )
    while len(ranges.queries):
        counts = _compute_histograms(candidates, block_bc, ranges)
        bin_width = ranges.bin_width()
        kth_bin = _bin_of_rank(counts, ranges.rank)
        low = thresholds[ranges.queries] = ranges.low + kth_bin * bin_width
        count_above = np.sum(
            counts, axis=1, where=np.arange(_NUM_BINS) > kth_bin[:, None]
        )
        refined = _ScoreRanges(
            ranges.queries,
            low,
            np.minimum(ranges.high, low + bin_width - 1),
            ranges.rank - count_above,
        )
        needs_refinement = (
            counts[np.arange(len(counts)), kth_bin] > _MAX_EXTRA_ROWS
        ) & (bin_width > 1)
        ranges = _ScoreRanges._make(field[needs_refinement] for field in refined)
    return thresholds


def _bin_of_rank(counts: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Return the bin of each histogram's ``rank``-th highest score, or the lowest bin if there are too few scores."""
    cumulative_counts = counts[:, ::-1].cumsum(axis=1)
    return np.maximum((cumulative_counts >= rank[:, None]).sum(axis=1) - 1, 0)


def _compute_histograms(
    candidates: DataFrame, block_bc: Broadcast, ranges: _ScoreRanges
) -> np.ndarray:
    """Compute each range's score histogram over all candidates. Counts are exact from the target rank's bin upwards.

    The global bin for that rank is never below a task's local one, so each task emits only a few bins.
    """
    shape = (len(ranges.queries), _NUM_BINS)
    bin_width = ranges.bin_width()

    def compute_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int64)
        for range_idx, _, score in block_bc.value.scores_within(batches, ranges):
            np.add.at(
                counts.reshape(-1),
                range_idx * _NUM_BINS
                + (score - ranges.low[range_idx]) // bin_width[range_idx],
                1,
            )
        cells = np.flatnonzero(
            counts
            * (np.arange(_NUM_BINS) >= _bin_of_rank(counts, ranges.rank)[:, None])
        )
        yield pa.record_batch({"cell": cells, "scores": counts.flat[cells]})

    partial_counts = map_batches(
        candidates.select("vec_id", "vector"),
        compute_partial_histograms,
        "cell long, scores long",
    )
    total_counts = (
        partial_counts.groupBy("cell").agg(F.sum("scores").alias("scores")).toArrow()
    )
    histograms = np.zeros(shape, np.int64)
    histograms.flat[total_counts["cell"].to_numpy()] = total_counts["scores"].to_numpy()
    return histograms


def _matches_reaching_threshold(
    candidates: DataFrame, block_bc: Broadcast, thresholds: np.ndarray, k: int
) -> DataFrame:
    """Return matches at or above their query's threshold. Each task keeps its top ``k`` per query to limit ties."""

    def select_local_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries = block_bc.value
        ranges = _ScoreRanges(
            np.arange(len(thresholds)),
            thresholds,
            queries.reach,
            np.full(len(thresholds), k),
        )
        top_matches = np.zeros((3, 0), np.int64)
        for tile_matches in queries.scores_within(batches, ranges):
            query_idx, vec_id, score = top_matches = np.hstack(
                [top_matches, tile_matches]
            )
            top_matches = top_matches[
                :,
                np.lexsort((vec_id, -score, query_idx))[
                    positions_in_run(np.bincount(query_idx)) < k
                ],
            ]
        query_idx, vec_id, score = top_matches
        yield pa.record_batch(
            {
                "query": query_idx.astype(np.int32),
                "query_id": queries.ids[query_idx],
                "vec_id": vec_id,
                "score": score,
            }
        )

    return map_batches(
        candidates.select("vec_id", "vector"), select_local_top_k, _MATCH_SCHEMA
    )


def _wide_matches(
    candidates: DataFrame, block_bc: Broadcast, num_narrow_queries: int, k: int
) -> DataFrame:
    """Return each task's top ``k`` per query among pairs with a wide vector. The block must list narrow queries first.

    A score below the minimum long becomes null, which ranks last and so matters only if there are too few other matches.
    """

    def select_local_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        query_ids = block_bc.value["vec_id"].to_pylist()
        vectors = block_bc.value["vector"].combine_chunks()
        dim = int(vectors.value_lengths().to_numpy().max(initial=0))
        to_python_int = np.frompyfunc(int, 1, 1)
        queries = to_python_int(_to_dense_matrix(vectors, dim))
        top_matches = [[] for _ in query_ids]
        tile_size = max(1, _SCORES_PER_TILE // max(1, *queries.shape))
        for tile in (
            batch[start : start + tile_size]
            for batch in batches
            for start in range(0, len(batch), tile_size)
        ):
            is_wide = tile["norm"].to_numpy() > _MAX_NARROW_NORM
            for query_start, subset in (
                (0, tile.filter(is_wide)),
                (num_narrow_queries, tile.filter(~is_wide)),
            ):
                if query_start == len(queries) or not len(subset):
                    continue
                vec_ids, scores = (
                    subset["vec_id"].to_pylist(),
                    queries[query_start:]
                    @ to_python_int(_to_dense_matrix(subset["vector"], dim)).T,
                )
                for query_idx, query_scores in enumerate(scores, start=query_start):
                    new_matches = [
                        (-score, vec_id)
                        for score, vec_id in zip(query_scores, vec_ids)
                        if vec_id != query_ids[query_idx]
                    ]
                    top_matches[query_idx] = heapq.nsmallest(
                        k, top_matches[query_idx] + new_matches
                    )
        matches = []
        for query_idx, query_matches in enumerate(top_matches):
            for neg_score, vec_id in query_matches:
                if -neg_score >= _LONG_RANGE.stop:
                    raise OverflowError(
                        _OVERFLOW_MESSAGE % (query_ids[query_idx], vec_id)
                    )
                matches.append(
                    (
                        query_idx,
                        query_ids[query_idx],
                        vec_id,
                        -neg_score if -neg_score >= _LONG_RANGE.start else None,
                    )
                )
        fields = {
            "query": pa.int32(),
            "query_id": pa.int64(),
            "vec_id": pa.int64(),
            "score": pa.int64(),
        }
        yield pa.RecordBatch.from_struct_array(pa.array(matches, pa.struct(fields)))

    return map_batches(candidates, select_local_top_k, _MATCH_SCHEMA)
