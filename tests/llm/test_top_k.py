"""Tests for histogram-based top-k search against a brute-force sort of all scores."""

import random

import pytest

from shoptrail.llm import queries, sql
from shoptrail.llm.top_k import quantize, top_k_search
from tests.helpers import assert_matches_sql, rows
from tests.llm.samples import with_conflicting_columns

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(
    query_vectors: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    results = []
    for query_id, query in query_vectors:
        scores = (
            (-sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        ]
    return sorted(results)


def test_nearest_vectors_matches_sql(spark, sample_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, sample_dir), sql.NEAREST_VECTORS, sample_dir
    )


@pytest.mark.parametrize(
    ("spread", "k"),
    [(1, 5), (1000, 40), (500_000_000, 3)],
    ids=["ties", "outlier", "huge"],
)
def test_matches_brute_force_across_blocks_and_passes(spark, spread, k):
    rng = random.Random(spread)
    vectors = [
        (vec_id, [rng.randint(-spread, spread) for _ in range(3)])
        for vec_id in range(-100, 300)
    ]
    vectors.append((999, [10**8, 0, 0]))
    vectors_df = spark.createDataFrame(vectors, VECTOR_SCHEMA).coalesce(3)
    result_df = top_k_search(
        vectors_df.filter("vec_id % 40 = 0"), vectors_df, k, block_queries=6
    )
    assert rows(result_df) == brute_force_top_k(
        [entry for entry in vectors if entry[0] % 40 == 0], vectors, k
    )


def test_handles_edge_case_vectors_and_empty_inputs(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [2.0]),
        (1, [2.0]),
        (2, []),
        (3, [1.0, 1.0, 9.0]),
    ]
    invalid_rows = [
        (4, None),
        (5, [None, 1.0]),
        (6, [float("nan")]),
        (7, [float("-inf")]),
        (None, [1.0]),
    ]
    embeddings = spark.createDataFrame(
        valid_rows + invalid_rows, "vec_id long, embedding array<float>"
    )
    vectors_df = with_conflicting_columns(
        embeddings.select("vec_id", quantize("embedding", 4).alias("vector"))
    )
    quantized = [(0, [4, -1]), (1, [8]), (2, []), (3, [4, 4, 36])]
    assert rows(top_k_search(vectors_df, vectors_df, 9)) == brute_force_top_k(
        quantized, [*quantized, (1, [8])], 9
    )
    assert (
        top_k_search(vectors_df.limit(0), vectors_df, 5).isEmpty()
        and top_k_search(vectors_df, vectors_df.limit(0), 5).isEmpty()
    )


def test_large_magnitude_vectors_are_scored_exactly(spark):
    large_value = 2.0**100
    query_vectors = [(0, [1.0, 1.0]), (1, [1e7, 1e7])]
    records = [
        *query_vectors,
        (2, [1e7]),
        (3, [0.5, 2.0]),
        (4, [large_value, -large_value]),
        (5, [-large_value]),
        (6, []),
    ]
    embeddings = spark.createDataFrame(
        records, "vec_id long, embedding array<float>"
    ).coalesce(2)
    vectors_df = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    quantized = [(vec_id, [int(256 * x) for x in vector]) for vec_id, vector in records]
    assert rows(
        top_k_search(vectors_df.filter("vec_id < 2"), vectors_df, 5)
    ) == brute_force_top_k(quantized[:2], quantized, 5)


@pytest.mark.parametrize("component", [1e38, -1e38])
def test_raises_when_ranked_score_overflows_long(spark, component):
    embeddings = spark.createDataFrame(
        [(0, [1.0]), (8, [component])], "vec_id long, embedding array<float>"
    )
    vectors_df = embeddings.coalesce(1).select(
        "vec_id", quantize("embedding", 4).alias("vector")
    )
    with pytest.raises(Exception, match="query 0 and vector 8 does not fit a long"):
        top_k_search(vectors_df.filter("vec_id = 0"), vectors_df, 1).collect()
