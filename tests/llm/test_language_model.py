"""Tests for the language model: exact counts, normalized probabilities and held-out performance."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shoptrail.llm import queries, sql
from shoptrail.llm.hashing import Words
from shoptrail.llm.language_model import score_documents, train_language_model
from shoptrail.llm.maxent import BRANCHING_FACTOR, MaxEnt
from shoptrail.llm.packed_weights import PackedModel, pack, unpack
from tests.helpers import assert_matches_sql, assert_same_rows, column, rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_numbered_documents, prose


def test_splits_words_and_hashes_all_their_bytes():
    texts = [
        "",
        "Ab ab\tAB\x0bÉ é",
        "x",
        "y ",
        " a\x00 a",
        f"{'long' * 9}1 {'long' * 9}2 1{'long' * 9}",
        prose(0, 500),
    ]
    expected = [text.encode().lower().split() for text in texts]
    words = Words.of(pa.array(texts))
    all_words = [word for text_words in expected for word in text_words]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_words, words.hashes())))
        == len(set(all_words))
        == len(set(words.hashes()))
    )


@pytest.mark.parametrize(("words", "kinds"), [(1024, 1), (40, 40), (5003, 70)])
def test_probabilities_sum_to_one_in_any_context(words, kinds):
    rng = np.random.default_rng(0)
    model = MaxEnt.from_counts(
        rng.integers(0, 50, words), table_bits=10, kinds=np.arange(words) % kinds
    )
    model.learn(rng.integers(0, 40, 9000), np.arange(9000), rate=1.0)
    sequences = np.column_stack([np.tile([3, 1, 4], (words, 1)), np.arange(words)])
    last_word_log_probs = model.log10_probabilities(
        sequences.ravel(), np.tile(np.arange(4), words)
    )[3::4]
    assert np.sum(10**last_word_log_probs) == pytest.approx(1, abs=1e-5)


def test_class_count_and_weight_table_grow_with_vocabulary():
    small_model, large_model = (
        MaxEnt.from_counts(np.ones(vocab_size, np.int64))
        for vocab_size in (1000, 300_000)
    )
    assert len(small_model.classes.biases) < len(large_model.classes.biases) and len(
        small_model.weights
    ) < len(large_model.weights)


@pytest.mark.parametrize("reach", [1, 128, 2**40])
def test_block_packing_is_lossless(reach):
    block = np.random.default_rng(0).integers(-reach, reach, (50, BRANCHING_FACTOR + 1))
    assert np.array_equal(unpack(pack(block)), block)


def test_distinguishes_rare_words_with_same_suffix_as_context_and_target(spark):
    common_text = " ".join(f"common{i}" for i in range(1500))
    phrases = ["lemon melon", "iron wagon"]
    model = train_language_model(
        make_numbered_documents(spark, [common_text] * 30 + phrases * 20),
        turns=1,
        head_tokens=600,
    )
    scores_df = score_documents(
        make_numbered_documents(spark, [*phrases, "lemon wagon", "iron melon"]), model
    )
    first_score, second_score, *swapped_scores = (
        score for _, score in rows(scores_df, "doc_id", "score")
    )
    assert min(first_score, second_score) > max(swapped_scores) + 0.3


def test_counts_are_exact_and_model_beats_unigram_baseline_on_held_out_text(
    spark, sample_dir
):
    scores_df = queries.language_model_scores(spark, sample_dir)
    held_out_ids = [
        doc_id
        for doc_id in column(scores_df, "doc_id")
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    reference_sql = f"WITH held_out_ids AS (SELECT unnest({held_out_ids})) FROM ({sql.UNIGRAM_SCORES})"
    assert_matches_sql(scores_df.drop("score"), reference_sql, sample_dir)
    (gain_per_token,) = (
        scores_df.filter("held_out")
        .agg(F.sum(col("score") - col("base_score")) / F.sum("n_tokens"))
        .first()
    )
    assert gain_per_token > math.log10(2)


def test_replicas_learn_pattern_requiring_skip_gram_feature(spark):
    rng = random.Random(0)

    def generate_triples(shift: int) -> str:
        keys = rng.choices(range(8), k=30)
        return " ".join(
            f"open{key} filler{rng.randrange(300)} close{(key + shift) % 8}"
            for key in keys
        )

    model = train_language_model(
        make_numbered_documents(spark, [generate_triples(0) for _ in range(300)]),
        turns=2,
        replica_tokens=5000,
    )
    (_, matching_score), (_, mismatched_score) = rows(
        score_documents(
            make_numbered_documents(spark, [generate_triples(0), generate_triples(1)]),
            model,
        ),
        "doc_id",
        "score",
    )
    assert matching_score - mismatched_score > 30


def test_scores_do_not_depend_on_vocabulary_head_size(spark):
    docs_df = make_numbered_documents(
        spark, (prose(i % 30, 100 + i) for i in range(60))
    )
    models = (
        train_language_model(docs_df.filter("doc_id < 50"), turns=1, head_tokens=size)
        for size in (600, 10**6)
    )
    assert_same_rows(*(score_documents(docs_df, model).collect() for model in models))


def test_edge_case_rows_get_finite_scores(odd_docs, no_docs):
    scores = score_documents(
        odd_docs, train_language_model(odd_docs, turns=2)
    ).collect()
    expected_lengths = [
        len((text or "").encode().split()) + 1 for _, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert (
        sorted(row.n_tokens for row in scores)
        == sorted(row.n_known for row in scores)
        == sorted(expected_lengths)
    )
    assert all(-math.inf < row.score < 0 for row in scores)

    untrained_model = train_language_model(no_docs, turns=1)
    assert score_documents(no_docs, untrained_model).isEmpty()
    assert set(
        rows(score_documents(odd_docs, untrained_model), "n_known", "base_score")
    ) == {(0, 0.0)}


def test_weight_rows_are_cache_aligned_and_accumulate_repeated_updates():
    initial_model = MaxEnt.from_counts(np.ones(20, np.int64))
    for model in (PackedModel.of(initial_model).unpacked(), initial_model):
        assert model.weights.ctypes.data % model.weights[0].nbytes == 0
        model.learn(np.zeros(4, np.int64), np.zeros(4, np.int64), rate=1.0)
        assert model.updates[model.updates > 0].tolist() == [4] * 5
        assert model.weights.max() == pytest.approx(
            4 * (1 - 1 / 20) / math.sqrt(4 + BRANCHING_FACTOR), rel=1e-5
        )


@pytest.mark.parametrize(("weight", "size"), [(3, 2), (30, 4), (200, 4)])
def test_scorer_uses_narrowest_weight_dtype_that_avoids_overflow(weight, size):
    rng = np.random.default_rng(0)
    model = MaxEnt.from_counts(rng.integers(1, 50, 2000), table_bits=12)
    word_ids = rng.integers(0, 2000, 5000)
    positions = np.arange(5000) % 70
    model.learn(word_ids, positions, rate=1.0)
    model.weights[:, -1] = weight
    packed_model = PackedModel.of(model)
    scorer = packed_model.scorer()
    expected = packed_model.unpacked().log10_probabilities(word_ids, positions)
    assert scorer.weights.itemsize == size
    assert np.array_equal(scorer.log10_probabilities(word_ids, positions), expected)
