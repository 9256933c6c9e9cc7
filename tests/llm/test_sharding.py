"""Tests for hash-tree sharding: weighted distribution, rebalancing, slot assignment and file output."""

from collections import Counter, defaultdict

import pytest

from shoptrail.llm import queries
from shoptrail.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    locate_shard,
    write_shards,
)
from tests.helpers import rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS

NUM_KEYS = 40_000


def get_shard_reassignments(
    spark, old_tree: list[Shard], new_tree: list[Shard]
) -> list[tuple]:
    locations_df = spark.range(NUM_KEYS).select(
        locate_shard("id", old_tree).alias("old"),
        locate_shard("id", new_tree).alias("new"),
    )
    return locations_df.filter("old != new").collect()


def assert_contiguous_slots(assigned_df) -> None:
    slots_by_shard = defaultdict(list)
    for shard, slot in rows(assigned_df, "shard", "slot"):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


def test_distributes_rows_in_proportion_to_shard_weights(spark):
    tree = [
        Shard(0, 0, 0, 1),
        Shard(0, 0, 1, 3),
        Shard(0, 1, 2, 2),
        Shard(1, 0, 3, 4),
        Shard(1, 0, 4, 0),
    ]
    counts = dict(
        spark.range(NUM_KEYS)
        .groupBy(locate_shard("id", tree)["shard"])
        .count()
        .collect()
    )
    assert counts == pytest.approx(
        {leaf.shard: NUM_KEYS * leaf.weight / 10 for leaf in tree[:-1]}, rel=0.05
    )


def test_increasing_shard_weight_moves_rows_only_into_subtrees_containing_it(spark):
    tree = build_uniform_tree(20)
    reassignments = get_shard_reassignments(
        spark, tree, [tree[0]._replace(weight=3), *tree[1:]]
    )
    assert reassignments
    for old, new in reassignments:
        assert (
            next(
                new_node for old_node, new_node in zip(old, new) if old_node != new_node
            )
            == 0
        )


def test_reweighting_within_rack_does_not_affect_other_racks(spark):
    tree = build_uniform_tree(20)
    reassignments = get_shard_reassignments(
        spark,
        tree,
        [tree[0]._replace(weight=1.5), tree[1]._replace(weight=0.5), *tree[2:]],
    )
    assert {
        location[:2] for reassignment in reassignments for location in reassignment
    } == {(0, 0)}


def test_adding_shard_moves_only_its_share_of_rows(spark):
    reassignments = get_shard_reassignments(
        spark,
        build_uniform_tree(queries.SHARDS),
        build_uniform_tree(queries.SHARDS + 1),
    )
    assert Counter(new.shard for _, new in reassignments) == pytest.approx(
        {40: NUM_KEYS / 41}, rel=0.1
    )


def test_manifest_lists_every_document_in_contiguous_slots(spark, sample_dir):
    manifest_df = queries.shard_manifest(spark, sample_dir)
    assert_contiguous_slots(manifest_df)
    assert set(rows(manifest_df, "shard")) == {(shard,) for shard in range(40)}
    docs = rows(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    assert rows(manifest_df, "doc_id", "size") == [
        (doc_id, len(text.encode()) + 16) for doc_id, text in docs
    ]


def test_edge_case_rows_get_slots_and_round_trip_through_parquet(
    spark, odd_docs, no_docs, tmp_path
):
    assigned_df = assign_shards(odd_docs, build_uniform_tree(3, 1, 2), ties=["text"])
    assert_contiguous_slots(assigned_df)
    assert len(set(rows(assigned_df, "doc_id", "shard"))) == len(
        {record[0] for record in EDGE_CASE_DOCUMENTS}
    )
    write_shards(assigned_df, str(tmp_path / "shards"))
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")), *assigned_df.columns
    ) == rows(assigned_df)
    assert (
        assigned_df.count() == len(EDGE_CASE_DOCUMENTS)
        and assign_shards(no_docs, build_uniform_tree(3)).isEmpty()
    )


@pytest.mark.parametrize(
    "tree", [[], [Shard(0, 0, 0, 0)], [Shard(0, 0, 1), Shard(1, 0, 1)]]
)
def test_rejects_invalid_tree(tree):
    with pytest.raises(ValueError):
        locate_shard("id", tree)
