"""Tests for source mixing against directly computed reference targets and samples."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from shoptrail.llm import queries
from shoptrail.llm.mixing import Recipe, mix_sources, plan_mix, with_source_targets
from tests.helpers import rows, settings
from tests.llm.samples import EDGE_CASE_DOCUMENTS, documents


def compute_redistributed_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    capped_targets = {}
    while uncapped_sources := [
        source for source in sizes if source not in capped_targets
    ]:
        share = (budget * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            map(weights.get, uncapped_sources)
        )
        sources_over_cap = [
            source
            for source in uncapped_sources
            if share * weights[source] > max_epochs * sizes[source]
        ]
        if not sources_over_cap:
            return capped_targets | {
                source: share * weights[source] for source in uncapped_sources
            }
        capped_targets |= {
            source: max_epochs * sizes[source] for source in sources_over_cap
        }
    return capped_targets


@pytest.mark.parametrize("budget", [0.3, 1.5, 1.99, 5])
def test_targets_match_iterative_redistribution(spark, budget):
    names = ["", "B", "a", "a10", "a2", "é", "\N{REPLACEMENT CHARACTER}", "😀", None]
    sizes = dict(zip(names, [5, 0, 900, 40, 3, 77, 1000, 250, 60]))
    weights = {name: (3, 1, 2)[position % 3] for position, name in enumerate(names)}
    sources_df = spark.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    targets = dict(
        rows(
            with_source_targets(sources_df, Recipe((3, 1, 2), budget, 2)),
            "source",
            "target",
        )
    )
    assert targets == pytest.approx(
        compute_redistributed_targets(sizes, weights, budget, 2)
    )


def test_cumulative_copies_per_source_stay_within_one_of_expected(spark):
    docs_df = documents(
        spark, ((doc_id, "w " * doc_id, "ab"[doc_id % 2]) for doc_id in range(1, 300))
    )
    plan_df = plan_mix(docs_df, Recipe({"a": 1, "b": 4}, budget=0.8, max_epochs=2))
    cumulative_error = Counter()
    for source, _, copies, target, source_size in rows(
        plan_df, "source", "size", "copies", "target", "source_size"
    ):
        cumulative_error[source] += target / source_size - copies
        assert abs(cumulative_error[source]) < 1


def test_target_error_per_source_is_less_than_largest_document(spark, sample_dir):
    docs_by_source = defaultdict(list)
    for row in queries.source_mix(spark, sample_dir).collect():
        docs_by_source[row.source].append(row)
        assert row.taken <= 2 * row.size
    for docs in docs_by_source.values():
        assert sum(doc.size for doc in docs) == docs[0].source_size
        assert abs(sum(doc.taken for doc in docs) - docs[0].target) < max(
            doc.size for doc in docs
        )
    first_docs = [docs[0] for docs in docs_by_source.values()]
    assert sum(doc.target for doc in first_docs) == pytest.approx(
        1.5 * sum(doc.source_size for doc in first_docs)
    )


def test_sample_depends_on_seed_but_not_partitioning(spark):
    rng = random.Random(0)
    docs_df = documents(
        spark,
        ((doc_id, "w " * rng.randrange(3), rng.choice("aab")) for doc_id in range(500)),
    )

    def sample_doc_ids(df, seed):
        return rows(mix_sources(df, Recipe([1], budget=0.41, seed=seed)), "doc_id")

    baseline = sample_doc_ids(docs_df, 0)
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sample_doc_ids(docs_df.repartition(5), 0)
            == baseline
            != sample_doc_ids(docs_df, 1)
        )


def test_excludes_sources_missing_from_weights(spark):
    docs_df = documents(spark, [(1, "w", "named"), (2, "w", "other"), (3, "w", None)])
    assert rows(
        mix_sources(docs_df, Recipe({"named": 2, None: 1}, max_epochs=9)), "doc_id"
    ) == [(1,), (1,), (3,)]


def test_treats_each_edge_case_row_as_a_document(odd_docs, no_docs):
    plan_df = plan_mix(odd_docs, queries.RECIPE)
    assert Counter(row.doc_id for row in plan_df.collect()) == Counter(
        record[0] for record in EDGE_CASE_DOCUMENTS
    )
    assert rows(plan_df.filter(col("doc_id").isin(1, 2, 3, 8)), "size") == [
        (0,),
        (0,),
        (0,),
        (250_000,),
    ]
    doubled_df = mix_sources(odd_docs, Recipe([1], budget=2, max_epochs=2))
    assert doubled_df.columns == odd_docs.columns and rows(doubled_df) == rows(
        odd_docs.union(odd_docs)
    )
    assert plan_mix(no_docs, queries.RECIPE).isEmpty()
    assert mix_sources(odd_docs.filter("doc_id < 3"), queries.RECIPE).isEmpty()
