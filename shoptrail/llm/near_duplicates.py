"""Near-duplicate detection using ProbMinHash, LSH banding and exact verification.

Exact duplicates are merged first. Distinct texts whose signatures match in a band share a bucket, and two texts in
a bucket get an edge if their exact similarity meets the threshold. A duplicate class is a connected component.

Buckets are neither expanded into all pairs nor capped in size. Each member is verified against the bucket's most
central text (its hub), which resolves nearly all buckets. If the other members still span multiple components, an
exact prefix filter generates every candidate pair among them, and those pairs are verified too.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    isnull,
    least,
    length,
    lit,
    log,
    monotonically_increasing_id,
    nvl2,
    sha2,
    shiftleft,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from shoptrail.llm.batches import (
    make_arrow_udf,
    map_texts,
    text_batch_slices,
    sanitize_text,
)
from shoptrail.llm.bloom import with_possible_match
from shoptrail.llm.columns import null_to_empty, unused_column_names
from shoptrail.llm.prefix_filter import find_candidate_pairs
from shoptrail.llm.probminhash import (
    Shingles,
    band_keys,
    probability_jaccard,
    compute_signatures,
)
from shoptrail.operators.graphs import connected_components
from shoptrail.operators.joins import lookup
from shoptrail.operators.ranking import first_per_key
from shoptrail.sources.storage import materialize, temporary_steps

# Similarities are floating-point sums, so a value exactly at the threshold may round to slightly below it.
_ROUNDING_TOLERANCE = 1e-9

# A node id packs centrality into the high bits and the text id into the low bits, so the max id of a set is its hub.
_TEXT_ID_BITS = 53
_MAX_CENTRALITY = (1 << 63 - _TEXT_ID_BITS) - 1
_RANKED_PASSES = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s matches in no band with probability ``(1 - s ** band_registers) ** bands``. With the
    defaults, that is 5e-5 at the threshold and 2e-10 at 0.9. ``filter_words`` caps the size of the Bloom filters
    that keep unique documents out of shuffles. It never affects the result; allow one word per ten duplicates.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_registers: int = 5
    filter_words: int = 1 << 20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_registers) < 1
        ):
            raise ValueError(
                "the threshold must lie between 0 and 1, and all sizes must be positive"
            )


def find_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``class_id`` (the minimum id in its class) and ``class_size`` (a row count).

    Texts are compared in full regardless of length, ignoring case and collapsing whitespace. A text shorter than a
    shingle only matches texts with the same words, so null, empty and blank texts form one class. Repeated rows
    count as duplicates. Rows with a null id are counted normally, and ``class_id`` is null if all ids in the class
    are null. Empty input produces empty output, and other columns are ignored.
    """
    joined = lookup(
        docs.select("doc_id", _text_digest().alias("digest")),
        _find_duplicated_texts(docs, config),
        "digest",
    )
    class_id = nvl2("class_size", "class_id", "doc_id").alias("class_id")
    return joined.select(
        "doc_id", class_id, coalesce("class_size", lit(1)).alias("class_size")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate documents, keeping one unmodified row per class (see `find_duplicate_classes`).

    The row with the lowest id is kept, with nulls last. Ties are broken by row content for deterministic results.
    """
    digest_col, is_candidate_col, is_canonical_col = unused_column_names(
        docs, "digest", "suspect", "leads"
    )
    duplicates = _find_duplicated_texts(docs, config)
    keys = duplicates.select(xxhash64("digest").alias("key"))
    hashed = docs.withColumn(digest_col, _text_digest())
    flagged = with_possible_match(
        hashed, xxhash64(digest_col), keys, is_candidate_col, config.filter_words
    )
    candidates = lookup(
        flagged.filter(is_candidate_col),
        duplicates.select("digest", "leads").toDF(digest_col, is_canonical_col),
        digest_col,
    )
    row_json = to_json(struct("*").dropFields("text"))
    canonical = candidates.filter(coalesce(is_canonical_col, lit(True)))
    deduplicated = first_per_key(
        canonical, [digest_col], [asc_nulls_last("doc_id"), row_json, isnull("text")]
    ).drop(is_canonical_col)
    return (
        flagged.filter(~col(is_candidate_col))
        .unionByName(deduplicated)
        .drop(digest_col, is_candidate_col)
    )


def _find_duplicated_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``digest``, ``class_id``, ``class_size`` and ``leads`` (is canonical) for texts in multi-row classes."""
    with temporary_steps(docs.sparkSession) as keep_result:
        texts = materialize(_sketch_distinct_texts(docs, config))
        candidates = materialize(_find_candidates(docs, texts, config.filter_words))
        return keep_result(_assign_classes(texts, _find_components(candidates, config)))


def _assign_classes(texts: DataFrame, components: DataFrame) -> DataFrame:
    members = texts.drop("bands").join(
        components.select(_text_id("node"), "component"), "number", "left"
    )
    members = members.filter(col("component").isNotNull() | (col("copies") > 1))
    members = members.withColumn("component", coalesce("component", "number"))
    canonical = F.min(struct(isnull("first_id"), "first_id", "digest")).alias("leader")
    classes = (
        members.groupBy("component")
        .agg(canonical, F.sum("copies").alias("class_size"))
        .filter("class_size > 1")
    )
    is_canonical = (col("digest") == col("leader.digest")).alias("leads")
    joined = lookup(members, classes, "component", "inner")
    return joined.select(
        "digest", col("leader.first_id").alias("class_id"), "class_size", is_canonical
    )


def _sketch_distinct_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute band keys and an id (``number``) per distinct text, sketching before grouping to avoid shuffling text."""

    def compute_band_keys(texts: pa.Array) -> pa.Array:
        num_registers = config.bands * config.band_registers
        keys = band_keys(
            compute_signatures(Shingles.of(texts, config.shingle_words), num_registers),
            config.bands,
        )
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * config.bands, keys.ravel()
        )

    sketches = docs.select(
        "doc_id",
        _text_digest().alias("digest"),
        map_texts("text", compute_band_keys, "array<long>").alias("bands"),
    )
    distinct_texts = sketches.groupBy("digest", "bands").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("copies")
    )
    return distinct_texts.withColumn("number", monotonically_increasing_id())


def _find_candidates(docs: DataFrame, texts: DataFrame, filter_words: int) -> DataFrame:
    """Return each ``node`` in a shared bucket with its ``text`` and ``spokes`` (buckets where it is not the hub)."""
    bucket_entries = texts.select("number", explode("bands").alias("bucket"))
    shared_buckets = bucket_entries.groupBy("bucket").count().filter(col("count") > 1)
    centrality = floor(F.sum(log("count")).over(Window.partitionBy("number")))
    node_id = shiftleft(least(centrality, lit(_MAX_CENTRALITY)), _TEXT_ID_BITS) + col(
        "number"
    )
    members = materialize(
        lookup(bucket_entries, shared_buckets, "bucket", "inner").select(
            "bucket", node_id.alias("node")
        )
    )
    hubs = members.groupBy("bucket").agg(F.max("node").alias("hub"))
    spokes = collect_list(
        when(col("hub") != col("node"), struct("bucket", "hub"))
    ).alias("spokes")
    nodes = (
        lookup(members, hubs, "bucket", "inner")
        .groupBy(_text_id("node"))
        .agg(F.max("node").alias("node"), spokes)
    )
    return _with_texts(
        materialize(nodes.join(texts.drop("bands"), "number")), docs, filter_words
    )


def _with_texts(nodes: DataFrame, docs: DataFrame, filter_words: int) -> DataFrame:
    """Join nodes to their text, pruning documents with a Bloom filter on ``first_id`` before the shuffle."""
    keys = nodes.select(xxhash64("first_id").alias("key"))
    flagged = with_possible_match(
        docs.select("doc_id", "text"), xxhash64("doc_id"), keys, "likely", filter_words
    )
    candidate_texts = flagged.filter("likely").select(
        _text_digest().alias("digest"), sanitize_text("text").alias("text")
    )
    return (
        first_per_key(candidate_texts, ["digest"], [length("text")])
        .join(nodes, "digest")
        .select("node", "text", "spokes")
    )


def _find_components(candidates: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the connected ``component`` of each candidate ``node``."""
    texts = candidates.select("node", "text")
    hub_pairs = candidates.selectExpr(
        "node AS a", "text AS text_a", "explode(array_distinct(spokes.hub)) AS b"
    )
    singletons = candidates.selectExpr(
        "node", "node AS component", "spokes.bucket AS buckets"
    )
    hub_components = materialize(
        _merge_components(singletons, _verify_pairs(hub_pairs, texts, config))
    )

    spokes = hub_components.select(
        "node", "component", explode("buckets").alias("bucket")
    )
    is_unresolved = (F.min("component") != F.max("component")).alias("is_open")
    unresolved_buckets = spokes.groupBy("bucket").agg(is_unresolved).filter("is_open")
    unresolved_spokes = lookup(spokes, unresolved_buckets, "bucket", "inner")
    unresolved_nodes = unresolved_spokes.groupBy("node").agg(
        F.max("component").alias("component")
    )
    pairs = find_candidate_pairs(
        texts.join(unresolved_nodes, "node"),
        config.threshold - _ROUNDING_TOLERANCE,
        config.shingle_words,
    )
    edges = _verify_pairs(
        lookup(pairs, texts.toDF("a", "text_a"), "a", "inner"), texts, config
    )
    return _merge_components(
        hub_components.drop("buckets"),
        edges.selectExpr("component_a AS a", "component_b AS b"),
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep pairs where the exact similarity between ``text_a`` and the text of node ``b`` meets the threshold."""

    def compute_similarities(left: pa.Array, right: pa.Array) -> pa.Array:
        scores = []
        for outer_slice in text_batch_slices(left):
            for inner_slice in text_batch_slices(right[outer_slice]):
                left_shingles, right_shingles = (
                    Shingles.of(side[outer_slice][inner_slice], config.shingle_words)
                    for side in (left, right)
                )
                scores += [
                    probability_jaccard(left_shingles[i], right_shingles[i])
                    for i in range(inner_slice.stop - inner_slice.start)
                ]
        return pa.array(scores, pa.float64())

    similarity = make_arrow_udf(compute_similarities, "double")("text_a", "text_b")
    text_pairs = lookup(pairs, texts.toDF("b", "text_b"), "b", "inner")
    return materialize(
        text_pairs.filter(similarity >= config.threshold - _ROUNDING_TOLERANCE).drop(
            "text_a", "text_b"
        )
    )


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components connected by ``edges`` and update each node's ``component``."""
    merged = lookup(
        nodes,
        connected_components(edges, _RANKED_PASSES).toDF("component", "merged"),
        "component",
    )
    return merged.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )


def _text_id(node_col: str) -> Column:
    return col(node_col).bitwiseAND((1 << _TEXT_ID_BITS) - 1).alias("number")


def _text_digest() -> Column:
    """Return the SHA-256 of ``text`` truncated to 128 bits, enough to make accidental collisions negligible."""
    return unhex(F.left(sha2(null_to_empty("text"), 256), lit(32)))
