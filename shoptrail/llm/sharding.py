"""Sharding by weighted rendezvous hashing over a tree of regions, racks and shards.

At each level, every child gets an exponentially distributed score from a hash of the key and the child's name, with
its total weight as the rate. The lowest score is selected (based on CRUSH, Weil et al., 2006), so shards receive
rows in proportion to their weight. Scores are independent of siblings, so a row can only move into or out of a
subtree whose weight changed.
"""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, col, floor, lit, log, struct, transform

from shoptrail.llm.columns import (
    nested_literal,
    get_shuffle_partitions,
    deterministic_uniform,
    unused_column_names,
)
from shoptrail.llm.prefix_sums import with_prefix_sum

_LEVELS = ("region", "rack", "shard")


class Shard(NamedTuple):
    """A leaf of the shard tree. Shard ids are globally unique; rack ids are unique within a region."""

    region: int
    rack: int
    shard: int
    weight: float = 1.0


def build_uniform_tree(
    num_shards: int, shards_per_rack: int = 5, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions in order.

    If the last region is full, adding a shard creates a new region and rows move only to the new shard. Otherwise,
    reassigned rows may move to any shard in the last region.
    """
    return [
        Shard(*divmod(shard_id // shards_per_rack, racks_per_region), shard_id)
        for shard_id in range(num_shards)
    ]


def locate_shard(key: Column | str, tree: Sequence[Shard], seed: int = 0) -> Column:
    """Return the ``region``, ``rack`` and ``shard`` for a key, computing one hash per child along its path."""
    leaves = [leaf for leaf in tree if leaf.weight > 0]
    if not leaves or len({leaf.shard for leaf in tree}) < len(tree):
        raise ValueError("a tree needs unique shard numbers and some positive weight")

    def score_child(child: Column) -> Column:
        score = (
            -log(deterministic_uniform(lit(seed), key, child["name"])) / child["weight"]
        )
        return struct(score.alias("wait"), child["node"].alias("node"))

    node, parents = lit(0), [()]
    for depth in range(1, len(_LEVELS) + 1):
        weights = defaultdict(float)
        for leaf in leaves:
            weights[leaf[:depth]] += leaf.weight
        children = {parent: [] for parent in parents}
        for node_index, (path, weight) in enumerate(weights.items()):
            children[path[:-1]].append(
                {"node": node_index, "name": "/".join(map(str, path)), "weight": weight}
            )
        children_lookup = nested_literal(
            list(children.values()),
            "array<array<struct<node: int, name: string, weight: double>>>",
        )
        node, parents = array_min(transform(children_lookup[node], score_child))[
            "node"
        ], list(weights)
    paths = [dict(zip(_LEVELS, path)) for path in parents]
    return nested_literal(paths, "array<struct<region: int, rack: int, shard: int>>")[
        node
    ]


def assign_shards(
    df: DataFrame,
    tree: Sequence[Shard],
    key: str = "doc_id",
    ties: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add ``region``, ``rack``, ``shard`` and ``slot``, a consecutive zero-based index within the shard.

    The shard depends only on the key and the tree, so texts may be null, empty or any length. Rows with equal or
    null keys share a shard but get distinct slots. Slots are ordered by a hash of the key and the ``ties`` columns,
    and are computed per hash range so that no task holds a whole shard. For skewed keys, pass tiebreaker columns
    in ``ties``. Empty input produces empty output. Existing columns with the same names as the added ones are
    overwritten.
    """
    location_col, shard_col, hash_col, bucket_col, weight_col, slot_col = (
        unused_column_names(df, "spot", "shard", "draw", "draws", "one", "slot")
    )
    located = df.withColumns(
        {
            location_col: locate_shard(key, tree, seed),
            hash_col: deterministic_uniform(lit(seed), key, *ties),
            weight_col: lit(1),
        }
    )
    bucketed = located.withColumns(
        {
            shard_col: col(location_col)["shard"],
            bucket_col: floor(col(hash_col) * get_shuffle_partitions(df)),
        }
    )
    numbered = with_prefix_sum(
        bucketed, shard_col, [bucket_col], [hash_col, key, *ties], weight_col, slot_col
    )
    output_cols = {
        **{level: col(location_col)[level] for level in _LEVELS},
        "slot": col(slot_col),
    }
    return numbered.withColumns(output_cols).drop(
        location_col, shard_col, hash_col, bucket_col, weight_col, slot_col
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange(*_LEVELS, "slot").sortWithinPartitions(
        *_LEVELS, "slot"
    )
    ordered.write.partitionBy(*_LEVELS).parquet(output_dir)
