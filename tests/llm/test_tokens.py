"""Test encoding and token counts against the reference tokenizer libraries."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.batches import text_batch_slices
from shoptrail.llm.token_counts import with_token_counts
from shoptrail.llm.tokenizing import (
    Encoder,
    split_at_safe_boundaries,
    resolve_tokenizer_path,
)
from tests.helpers import rows
from tests.llm.samples import prose

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
WHITESPACE_CHARS = " \n\t\r\x0b\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}"
FRAGMENTS = [
    *WHITESPACE_CHARS,
    *"\N{COMBINING ACUTE ACCENT}aAΣé1.,'東😀\x00",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
    "<|",
]


@cache
def whole_encoder(name: str):
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def span_encoder(name: str) -> Encoder:
    return Encoder(resolve_tokenizer_path(name))


def assert_encodes_exactly(encoder: Encoder, name: str, texts: list[str]) -> None:
    expected = list(map(whole_encoder(name), texts))
    text_array = pa.array(["sliced off", *texts])[1:]
    token_ids, offsets = encoder.encode(text_array)
    assert [
        row_tokens.tolist() for row_tokens in np.split(token_ids, offsets[1:-1])
    ] == expected
    assert encoder.count(text_array).tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=200, deadline=None, database=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_span_encoding_matches_full_text_encoding(name, texts):
    assert_encodes_exactly(span_encoder(name), name, texts)


def test_small_batches_and_full_cache_do_not_affect_encoding(monkeypatch):
    for setting, size in {
        "LOOKUP_BYTES": 700,
        "_ENCODE_BYTES": 50,
        "_REMEMBERED_BYTES": 2000,
    }.items():
        monkeypatch.setattr(f"shoptrail.llm.tokenizing.{setting}", size)
    texts = [prose(1, 3000), "", "y" * 5000, prose(1, 100)]
    assert_encodes_exactly(
        Encoder(resolve_tokenizer_path(TOKENIZER_FILES[0])), TOKENIZER_FILES[0], texts
    )


def test_texts_are_split_only_at_word_boundaries():
    spans, span_offsets = split_at_safe_boundaries(
        pa.array(["a  é\nb\xa0 c", "", " d.. "])
    )
    assert (spans.to_pylist(), span_offsets.tolist()) == (
        ["a", "  é", "\nb\xa0 c", " d", "..", " "],
        [0, 3, 3, 6],
    )


def test_batches_are_balanced_by_bytes():
    texts = pa.array(["x" * size for size in (4000, 3000, 50_000, 0, 0, 6000)])
    assert [
        (batch.start, batch.stop) for batch in text_batch_slices(texts, 10_000)
    ] == [(0, 2), (2, 3), (3, 6)]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_token_counts_match_reference_for_edge_cases(odd_docs, no_docs, name):
    actual = rows(
        with_token_counts(odd_docs, resolve_tokenizer_path(name)), "text", "n_tokens"
    )
    assert actual == [
        (text, len(whole_encoder(name)(text or "")))
        for (text,) in rows(odd_docs, "text")
    ]
    assert with_token_counts(no_docs, resolve_tokenizer_path(name)).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark):
    invalid_utf8_df = spark.range(1).select(
        unhex(lit("61FF62")).cast("string").alias("text")
    )
    counts_df = with_token_counts(
        invalid_utf8_df, resolve_tokenizer_path(TOKENIZER_FILES[0])
    )
    assert rows(counts_df, "n_tokens") == [
        (len(whole_encoder(TOKENIZER_FILES[0])("a\N{REPLACEMENT CHARACTER}b")),)
    ]


def test_token_counts_query_matches_reference_for_full_corpus(spark, sample_dir):
    docs = rows(spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text")
    lengths = [
        (doc_id, len(text.encode()), len(whole_encoder(TOKENIZER_FILES[0])(text)))
        for doc_id, text in docs
    ]
    assert rows(queries.token_counts(spark, sample_dir)) == [
        (*row, row[2] > 1024) for row in lengths
    ]
