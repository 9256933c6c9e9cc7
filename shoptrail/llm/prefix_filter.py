"""Exact prefix filtering for similarity joins on sets of texts too large for all-pairs comparison.

With shingles sorted by ascending frequency, two similar texts must share one in their prefixes (Bayardo, Ma and
Srikant, 2007), and its position bounds their similarity (Xiao et al., 2008). Boilerplate shared by many texts sorts
last, so it generates no candidate pairs unless it makes up nearly all of their content.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    nullif,
    row_number,
    struct,
)

from shoptrail.llm.batches import rebatch_by_text_size, map_batches
from shoptrail.llm.probminhash import Shingles
from shoptrail.operators.joins import lookup
from shoptrail.sources.storage import materialize


def find_candidate_pairs(
    texts: DataFrame, threshold: float, shingle_words: int
) -> DataFrame:
    """Return candidate ``node`` pairs (``a``, ``b``) from different components (``component_a``, ``component_b``).

    Includes every such pair whose ``text`` values have a probability Jaccard similarity of at least ``threshold``.
    Texts in a shingle's highest-id ``component`` are never joined to each other, even in intermediate results, so
    the largest component should have the highest id.
    """
    prefixes = materialize(
        _select_prefixes(_build_postings(texts, shingle_words), threshold)
    )
    posting = struct("node", "component", "total", "remaining", "repeats")
    left = col("own")
    right = col("other")
    probe_postings = prefixes.filter("is_outsider").select(
        "shingle", posting.alias("own")
    )
    joined = probe_postings.join(
        prefixes.select("shingle", posting.alias("other")), "shingle"
    )
    max_overlap = least(left["remaining"], right["remaining"])
    pairs = joined.filter(
        (left["component"] < right["component"])
        & _may_reach_threshold(left, right, max_overlap, threshold)
    )
    pair_ids = pairs.select(
        "own.node", "other.node", "own.component", "other.component"
    )
    return pair_ids.toDF("a", "b", "component_a", "component_b").distinct()


def _build_postings(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each text's ``shingle`` and ``weight`` rows, with its ``total`` weight and distinct count (``size``)."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches):
            shingles = Shingles.of(batch["text"], shingle_words)
            text_metadata = {name: batch[name] for name in ("node", "component")}
            text_metadata = pa.record_batch(
                text_metadata
                | {"total": shingles.totals(), "size": np.diff(shingles.offsets)}
            )
            postings = text_metadata.take(shingles.owners).append_column(
                "shingle", pa.array(shingles.hashes)
            )
            yield postings.append_column("weight", pa.array(shingles.weights))

    return map_batches(
        texts,
        explode_shingles,
        "node long, component long, total long, size long, shingle long, weight long",
    )


def _select_prefixes(postings: DataFrame, threshold: float) -> DataFrame:
    """Keep postings that could be a similar pair's first shared shingle, assuming the best-case match (``best``).

    From each shingle to the end of the sort order, ``remaining`` counts distinct shingles and ``repeats`` counts
    their extra occurrences. Shingles found in only one component cannot yield cross-component pairs and are dropped.
    """
    shingle_stats = postings.groupBy("shingle").agg(
        count("*").alias("frequency"),
        nullif(F.max("component"), F.min("component")).alias("greatest"),
        struct(
            F.min("total").alias("total"),
            F.max(col("total") - col("size")).alias("repeats"),
        ).alias("best"),
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("frequency"), "shingle")
    ranked = lookup(
        postings, shingle_stats.dropna(subset=["greatest"]), "shingle", "inner"
    ).withColumns(
        {
            "remaining": row_number().over(frequency_window),
            "repeats": F.sum(col("weight") - 1).over(frequency_window),
        }
    )
    prefixes = ranked.filter(
        _may_reach_threshold(
            struct("total", "repeats"), col("best"), col("remaining"), threshold
        )
    )
    is_probe = (col("component") != col("greatest")).alias("is_outsider")
    return prefixes.select(
        "shingle", "node", "component", "total", "remaining", "repeats", is_probe
    )


def _may_reach_threshold(
    left: Column, right: Column, max_overlap: Column, threshold: float
) -> Column:
    """Check whether the upper bound on a pair's similarity meets the threshold.

    If shared shingles make up fractions p and q of the two texts' weights, the bound is 1 / (1/p + 1/q - 1).
    """
    inverse_fractions = (
        greatest(side["total"] / (max_overlap + side["repeats"]), lit(1.0))
        for side in (left, right)
    )
    return sum(inverse_fractions) - 1 <= 1 / threshold
