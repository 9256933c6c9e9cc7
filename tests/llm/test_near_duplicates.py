"""Tests for signatures, exact similarity, prefix filtering and duplicate clusters against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from shoptrail.llm import probminhash, queries
from shoptrail.llm.bloom import with_possible_match
from shoptrail.llm.hashing import GOLDEN_GAMMA, mix64
from shoptrail.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from shoptrail.llm.prefix_filter import find_candidate_pairs
from shoptrail.llm.probminhash import Shingles, probability_jaccard, compute_signatures
from tests.helpers import rows, count_shuffled_rows
from tests.llm.samples import make_numbered_documents, prose


def shingle_counts(text: str) -> Counter:
    words = text.lower().split()
    return Counter(
        " ".join(words[start : start + 5]) for start in range(max(1, len(words) - 4))
    )


def reference_probability_jaccard(x: Counter, y: Counter) -> float:
    count_pairs = Counter((x[shingle], y[shingle]) for shingle in x | y)
    shared = [
        (x_count, y_count, frequency)
        for (x_count, y_count), frequency in count_pairs.items()
        if x_count and y_count
    ]
    return sum(
        frequency
        / sum(n * max(a / x_count, b / y_count) for (a, b), n in count_pairs.items())
        for x_count, y_count, frequency in shared
    )


def reference_duplicate_pairs(texts: list[str]) -> set[tuple[int, int]]:
    counts = list(map(shingle_counts, texts))
    overlapping_pairs = (
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if not counts[a].keys().isdisjoint(counts[b])
    )
    return {
        (a, b)
        for a, b in overlapping_pairs
        if reference_probability_jaccard(counts[a], counts[b]) >= 0.8 - 1e-9
    }


def reference_duplicate_clusters(texts: list[str]) -> list[tuple[int, int, int]]:
    labels = list(range(len(texts)))
    for pair in reference_duplicate_pairs(texts):
        min_label, max_label = sorted(labels[node] for node in pair)
        labels = [min_label if label == max_label else label for label in labels]
    return [(doc_id, label, labels.count(label)) for doc_id, label in enumerate(labels)]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def tangle() -> list[str]:
    """Chains of edited copies, some truncated or with a repeated passage, so many pairs are near the threshold."""
    rng = random.Random(3)
    texts = [prose(1, 90), prose(2, 70), f"{prose(3, 20)} " * 4]
    for _ in range(220):
        words = apply_random_edits(rng.choice(texts), rng.randrange(4), rng).split()
        texts.append(
            " ".join(rng.choice([words, words, words[:-5], words + words[:9]]))
        )
    return texts + [f"{prose(4, 60)} {prose(100 + i, i % 25)}" for i in range(60)]


def test_probability_jaccard_and_signature_estimate_match_reference(tangle):
    texts = tangle[:30]
    shingles = Shingles.of(pa.array(texts), 5)
    signatures = compute_signatures(shingles, 2000)
    for a, b in combinations(range(len(texts)), 2):
        expected = reference_probability_jaccard(
            shingle_counts(texts[a]), shingle_counts(texts[b])
        )
        assert probability_jaccard(shingles[a], shingles[b]) == pytest.approx(expected)
        assert np.mean(signatures[a] == signatures[b]) == pytest.approx(
            expected, abs=0.045
        )


def test_early_stopping_does_not_change_signatures():
    shingles = Shingles.of(
        pa.array(["", prose(1, 8), prose(2, 400), "a b c " * 50 + prose(3, 9)]), 5
    )
    for text_index, signature in enumerate(compute_signatures(shingles, 32)):
        hashes, weights = shingles[text_index]
        draws = mix64(
            hashes.view(np.uint64)
            + np.arange(1, 1000, dtype=np.uint64)[:, None] * GOLDEN_GAMMA
        )
        arrival_times, register_indices = probminhash._to_exponential(draws).cumsum(
            axis=0
        ) / weights, probminhash._to_register_index(draws, 32)
        min_indices = [
            np.where(register_indices == register, arrival_times, np.inf)
            .min(axis=0)
            .argmin()
            for register in range(32)
        ]
        assert signature.tolist() == hashes[min_indices].tolist()


def test_prefix_filter_has_no_false_negatives_and_few_false_positives(spark, tangle):
    texts_df = make_numbered_documents(spark, tangle).selectExpr(
        "doc_id AS node", "doc_id div 3 AS component", "text"
    )
    duplicate_pairs = {
        (a, b) for a, b in reference_duplicate_pairs(tangle) if a // 3 != b // 3
    }
    candidate_pairs = {
        tuple(sorted(pair))
        for pair in rows(find_candidate_pairs(texts_df, 0.8 - 1e-9, 5), "a", "b")
    }
    assert duplicate_pairs <= candidate_pairs and len(candidate_pairs) < 5 * len(
        duplicate_pairs
    )


def test_clusters_match_connected_components_of_duplicate_pairs(spark, tangle):
    assert rows(
        find_duplicate_classes(
            make_numbered_documents(spark, tangle), SimilarityConfig(filter_words=2)
        )
    ) == reference_duplicate_clusters(tangle)


def test_near_duplicate_query_matches_reference_clusters(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = [
        text
        for _, text in rows(
            spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
        )
    ]
    assert rows(
        queries.near_duplicate_classes(spark, data_dir)
    ) == reference_duplicate_clusters(texts)


def test_avoids_quadratic_shuffle_for_many_similar_documents(spark):
    """The 4,000 texts form 8 million pairs, most of which share an LSH band."""
    rng = random.Random(0)
    base_text = prose(0, 100)
    cluster_rows = []
    docs_df = make_numbered_documents(
        spark, (apply_random_edits(base_text, i % 4, rng) for i in range(4000))
    )
    assert (
        count_shuffled_rows(
            spark,
            lambda: cluster_rows.extend(find_duplicate_classes(docs_df).collect()),
        )
        < 2_000_000
    )
    assert all(row.class_id == 0 for row in cluster_rows if row.doc_id % 4 < 3)
    assert sum(row.class_size == 1 for row in cluster_rows) > 500


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(2000).select(xxhash64("id").alias("key"))
    matched_df = with_possible_match(
        spark.range(20_000), xxhash64("id"), keys_df, "passes", 1024
    ).filter("passes")
    assert matched_df.filter("id < 2000").count() == 2000 and matched_df.count() < 2100


def test_deduplicates_edge_case_rows(odd_docs, no_docs):
    singletons = [(doc_id, doc_id, 1) for doc_id in (None, 4, 6, 6, 7, 8, 9)]
    expected = [
        *singletons,
        *((doc_id, 1, 4) for doc_id in (None, 1, 2, 3)),
        (5, 5, 2),
        (5, 5, 2),
    ]
    assert Counter(rows(find_duplicate_classes(odd_docs))) == Counter(expected)
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    assert rows(deduplicated_df) == rows(
        odd_docs.filter("doc_id = 1 OR text RLIKE '[a-z]'").distinct()
    )
    assert drop_near_duplicates(no_docs).isEmpty()
