"""Document scoring with a hashed maximum-entropy language model trained on the corpus itself.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with an end token. Every token seen in training
has its own word id in `maxent`, both as context and as a target. Suffixes only determine which of the less frequent
words share classes. An out-of-vocabulary (OOV) word counts as one occurrence among the words with the same suffix.

The whole model is broadcast, so the Spark driver and each task hold about 22 bytes per distinct token, in addition to
the weight table.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log10, pmod, xxhash64

from shoptrail.functions.runs import run_offsets, run_ids, positions_in_run
from shoptrail.llm.batches import (
    rebatch_by_text_size,
    map_batches,
    map_texts,
    sanitize_text,
)
from shoptrail.llm.hashing import Words, mix64
from shoptrail.llm.maxent import MaxEnt, Scorer
from shoptrail.llm.packed_weights import PackedModel, get_block, pack, unpack

_END_TOKEN = 0
_SUFFIX_BYTES = 2

# A power of two, so a bit mask can replace a slow modulo.
_NUM_SUFFIXES = 512
_SUFFIX_MASK = _NUM_SUFFIXES - 1

# Pre-aggregate token counts over this many batches, so Spark has fewer partial counts to merge.
_COUNTING_BATCHES = 24

_BLOCK_SCHEMA = "number long, block binary"


@dataclass(frozen=True)
class Lexicon:
    """The sorted training ``tokens`` and their ``counts``. ``head`` is a faster index over the most frequent tokens."""

    tokens: np.ndarray
    counts: np.ndarray
    head: pd.Index
    head_words: np.ndarray

    def find(self, tokens: np.ndarray) -> np.ndarray:
        """Map tokens to word ids: the lexicon index or, for OOV tokens, the lexicon size plus the suffix bucket."""
        ranks = self.head.get_indexer(tokens)
        word_ids = (
            self.head_words.take(ranks) if len(self.head) else np.empty_like(ranks)
        )
        misses = np.flatnonzero(ranks < 0)
        word_ids[misses] = len(self.tokens) + (tokens[misses] & _SUFFIX_MASK)
        if len(self.head) < len(self.tokens):
            # Sort the keys to improve cache locality in the binary search.
            misses = misses[np.argsort(tokens[misses])]
            indices = np.searchsorted(self.tokens, tokens[misses])
            is_known = self.tokens.take(indices, mode="clip") == tokens[misses]
            word_ids[misses[is_known]] = indices[is_known]
        return word_ids


@dataclass(frozen=True)
class LanguageModel:
    """A trained model and its training token counts."""

    train_tokens: int
    distinct_tokens: int
    lexicon: Lexicon
    packed: PackedModel

    @cached_property
    def scorer(self) -> Scorer:
        """The scorer for this model, with weights unpacked once per process."""
        return self.packed.scorer()


def train_language_model(
    docs: DataFrame,
    turns: int = 3,
    replica_tokens: int = 7_000_000,
    table_bits: int | None = None,
    head_tokens: int = 1 << 18,
    rate: float = 1.2,
) -> LanguageModel:
    """Count all tokens in ``text`` and train on them for one epoch of gradient descent.

    Documents are split by hash into ``turns`` training rounds. In each round, model replicas train on about
    ``replica_tokens`` tokens each and their weight deltas are averaged (McDonald, Hall and Mann, 2010). The weights
    therefore depend slightly on the input partitioning. The weight table has ``2 ** table_bits`` rows and by default
    is sized from the vocabulary. ``head_tokens`` only affects speed. Empty input yields an empty vocabulary.
    """
    sc = docs.sparkSession.sparkContext
    round_col = pmod(xxhash64("doc_id", "text"), lit(turns)).alias("turn")
    texts = docs.select(sanitize_text("text").alias("text"), round_col)
    lexicon = _build_lexicon(_count_tokens(texts.select("text")), head_tokens)
    total_tokens = int(lexicon.counts.sum())
    model = PackedModel.of(_build_unigram_model(lexicon, table_bits))
    static_bc = sc.broadcast((lexicon, replace(model, blocks=[])))
    num_replicas = 1 + total_tokens // (turns * replica_tokens)
    for round_id in range(turns):
        blocks_bc = sc.broadcast(model.blocks)
        shard = (
            texts.where(col("turn") == round_id).select("text").coalesce(num_replicas)
        )
        updated = dict(
            _apply_averaged_deltas(
                blocks_bc, _compute_replica_deltas(shard, static_bc, blocks_bc, rate)
            ).collect()
        )
        model = replace(
            model,
            blocks=[
                updated.get(block_id, block)
                for block_id, block in enumerate(model.blocks)
            ],
        )
        blocks_bc.destroy()
    static_bc.destroy()
    return LanguageModel(total_tokens, len(lexicon.tokens), lexicon, model)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10 probabilities for each row.

    ``score`` comes from the model and ``base_score`` from a unigram baseline with add-one smoothing. Texts are never
    truncated, and a null or empty text is scored as just the end token. Duplicate rows and rows with a null id each
    produce an output row. Empty input yields empty output, and other columns are ignored.
    """
    model_bc = docs.sparkSession.sparkContext.broadcast(model)
    schema = "struct<n_tokens: long, n_known: long, base: double, score: double>"
    sums = map_texts(
        "text", lambda texts: _score_texts(texts, model_bc.value), schema
    ).alias("sums")
    scored = docs.select("doc_id", sums).select("doc_id", "sums.*")
    log_normalizer = col("n_tokens") * log10(
        lit(model.train_tokens + model.distinct_tokens + 1)
    )
    return scored.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (col("base") - log_normalizer).alias("base_score"),
        "score",
    )


def tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return all tokens as 64-bit hashes with the suffix bucket in the low bits, and the token count of each text."""
    words = Words.of(texts)
    tokens = words.hashes() * np.uint64(_NUM_SUFFIXES) + (
        mix64(words.endings(_SUFFIX_BYTES)) & np.uint64(_SUFFIX_MASK)
    )
    return (
        np.insert(tokens.view(np.int64), run_offsets(words.counts)[1:], _END_TOKEN),
        words.counts + 1,
    )


def _count_tokens(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in batched(
            (tokenize(batch["text"])[0] for batch in rebatch_by_text_size(batches)),
            _COUNTING_BATCHES,
        ):
            yield pa.record_batch(
                list(np.unique(np.concatenate(tokens), return_counts=True)),
                ["token", "count"],
            )

    return (
        map_batches(texts, count_partition, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def _build_lexicon(vocabulary: DataFrame, head_tokens: int) -> Lexicon:
    tokens, counts = (column.to_numpy() for column in vocabulary.toArrow().columns)
    order = np.argsort(tokens)
    tokens = tokens[order]
    counts = counts.astype(np.min_scalar_type(counts.max(initial=0)))[order]
    pa.default_memory_pool().release_unused()
    head_ids = _most_frequent_indices(counts, head_tokens)
    return Lexicon(tokens, counts, pd.Index(tokens[head_ids]), head_ids)


def _most_frequent_indices(counts: np.ndarray, top_k: int) -> np.ndarray:
    return np.argsort(counts, kind="stable")[::-1][:top_k].copy()


def _build_unigram_model(lexicon: Lexicon, table_bits: int | None) -> MaxEnt:
    """Build the initial model with one kind per suffix bucket and one for each of the top sqrt(vocab size) words."""
    top_ids = _most_frequent_indices(lexicon.counts, math.isqrt(len(lexicon.tokens)))
    kinds = np.append(lexicon.tokens % _NUM_SUFFIXES, np.arange(_NUM_SUFFIXES)).astype(
        np.min_scalar_type(_NUM_SUFFIXES + len(top_ids))
    )
    kinds[top_ids] = _NUM_SUFFIXES + np.arange(len(top_ids))
    return MaxEnt.from_counts(
        np.concatenate([lexicon.counts, [1] * _NUM_SUFFIXES], dtype=np.int64),
        table_bits,
        kinds,
    )


def _compute_replica_deltas(
    texts: DataFrame, static_bc: Broadcast, blocks_bc: Broadcast, rate: float
) -> DataFrame:
    """Train one model replica per partition and return its delta for each weight ``block`` it changed."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (lexicon, model), replica = static_bc.value, None
        for batch in rebatch_by_text_size(batches):
            replica = replica or replace(model, blocks=blocks_bc.value).unpacked()
            tokens, counts = tokenize(batch["text"])
            replica.learn(lexicon.find(tokens), positions_in_run(counts), rate)
        for block_id, initial_block in enumerate(blocks_bc.value if replica else []):
            if (delta := get_block(replica, block_id) - unpack(initial_block)).any():
                yield pa.record_batch({"number": [block_id], "block": [pack(delta)]})

    return map_batches(texts, train_partition, _BLOCK_SCHEMA)


def _apply_averaged_deltas(blocks_bc: Broadcast, deltas: DataFrame) -> DataFrame:
    """Return the blocks after applying each row's mean delta, weighted by each replica's update count for that row."""

    def average_deltas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block_id, group in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("number"),
        ):
            block = unpack(blocks_bc.value[block_id])
            weighted_sum = 0
            update_counts = 0
            for delta in (unpack(row["block"]) for row in group):
                weighted_sum = weighted_sum + delta[:, :-1] * delta[:, -1:]
                update_counts = update_counts + delta[:, -1:]
            block += np.hstack(
                [
                    np.rint(weighted_sum / np.maximum(update_counts, 1)).astype(
                        np.int64
                    ),
                    update_counts,
                ]
            )
            yield pa.record_batch({"number": [block_id], "block": [pack(block)]})

    return map_batches(
        deltas.repartition("number").sortWithinPartitions("number"),
        average_deltas,
        _BLOCK_SCHEMA,
    )


def _score_texts(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Sum token counts and scores for each text. The unigram ``base`` score is not yet normalized."""
    (tokens, lengths), lexicon = tokenize(texts), model.lexicon
    word_ids = lexicon.find(tokens)
    text_ids = run_ids(lengths)
    known_indices = np.flatnonzero(word_ids < len(lexicon.tokens))
    counts = np.zeros(len(word_ids))
    counts[known_indices] = lexicon.counts[word_ids[known_indices]]
    fields = {
        "n_tokens": lengths,
        "n_known": np.bincount(text_ids[known_indices], minlength=len(lengths)),
        "base": np.bincount(text_ids, np.log10(counts + 1)),
        "score": np.bincount(
            text_ids,
            model.scorer.log10_probabilities(word_ids, positions_in_run(lengths)),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
