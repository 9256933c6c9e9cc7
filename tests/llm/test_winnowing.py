"""Tests for winnowing against a pure-Python reference implementation that uses a rolling hash."""

import random
import re
import zlib

import pytest
from pyspark.sql.functions import col

from shoptrail.llm.winnowing import (
    format_fingerprint,
    jaccard_similarity,
    winnow,
    with_fingerprints,
)
from tests.helpers import get_executed_plan, rows
from tests.llm.samples import EDGE_CASE_DOCUMENTS, make_numbered_documents, prose


def rotate_right_32(value: int, shift: int) -> int:
    return (value << 32 | value) >> shift % 32 & 0xFFFFFFFF


def reference_winnow(text: str, k: int, window: int) -> list[tuple[int, int]]:
    word_hashes = [zlib.crc32(word.encode()) for word in text.lower().split()]
    if not word_hashes:
        return []
    kgram_hashes = [0]
    for offset, word in enumerate(word_hashes[:k]):
        kgram_hashes[0] ^= rotate_right_32(word, offset)
    for outgoing_hash, incoming_hash in zip(word_hashes, word_hashes[k:]):
        kgram_hashes.append(
            rotate_right_32(kgram_hashes[-1] ^ outgoing_hash, -1)
            ^ rotate_right_32(incoming_hash, k - 1)
        )
    windows = (
        range(start, min(start + window, len(kgram_hashes)))
        for start in range(max(1, len(kgram_hashes) - window + 1))
    )
    selected_positions = {
        min(reversed(positions), key=kgram_hashes.__getitem__) for positions in windows
    }
    return [
        (position, kgram_hashes[position]) for position in sorted(selected_positions)
    ]


@pytest.mark.parametrize(("k", "window"), [(5, 6), (1, 1), (2, 9)])
def test_fingerprints_match_reference_with_rightmost_tie_breaking(spark, k, window):
    rng = random.Random(k)
    repetitive_texts = [
        " ".join(rng.choices(["a", "B", "é"], [8, 1, 1], k=length))
        for length in range(40)
    ]
    texts = [*repetitive_texts, prose(1, 500), "same " * 30]
    actual = rows(
        with_fingerprints(make_numbered_documents(spark, texts), k, window),
        "doc_id",
        "fingerprint",
    )
    assert [list(map(tuple, entries)) for _, entries in actual] == [
        reference_winnow(text, k, window) for text in texts
    ]


def test_shared_span_at_guarantee_threshold_is_detected_at_correct_positions(spark):
    spans = [prose(500 + seed, 10) for seed in range(60)]
    pairs = [
        (f"{prose(seed, 20)} {span} x", f"{prose(100 + seed, 7)} {span}")
        for seed, span in enumerate(spans)
    ]
    for left, right in (
        spark.createDataFrame(pairs, "a string, b string")
        .select(winnow("a"), winnow("b"))
        .collect()
    ):
        assert {(position - 20, value) for position, value in left} & {
            (position - 7, value) for position, value in right
        }


def test_jaccard_similarity_tracks_text_overlap(spark):
    base_text = prose(1, 900)
    cjk_text = "".join(map(chr, range(0x4E00, 0x4F00)))
    pairs = [
        (base_text, base_text.upper()),
        (base_text, f"{base_text} {prose(2, 900)}"),
        (base_text, prose(3, 900)),
        (None, " "),
        ("", "word"),
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (cjk_text, cjk_text[:128])], "a string, b string"
    )
    similarities = [
        value
        for (value,) in pairs_df.select(
            jaccard_similarity(winnow("a"), winnow("b"))
        ).collect()
    ]
    assert similarities == pytest.approx([1, 0.5, 0, 1, 0, 0.5], abs=0.07)


def test_edge_case_rows_are_fully_fingerprinted_without_python_udf_or_shuffle(
    odd_docs, no_docs
):
    fingerprints_df = with_fingerprints(odd_docs).select(
        "doc_id", "fingerprint", format_fingerprint(col("fingerprint")).alias("text")
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(fingerprints_df))
    assert fingerprints_df.count() == len(EDGE_CASE_DOCUMENTS)
    assert rows(fingerprints_df.filter("doc_id < 5"), "text") == [("",)] * 3 + [
        (f"0:{zlib.crc32(b'word'):X}",)
    ]
    assert fingerprints_df.filter("doc_id = 5").distinct().count() == 1
    assert (
        fingerprints_df.filter("doc_id = 8").first().fingerprint[-1].position
        >= 250_000 - 10
    )
    assert with_fingerprints(no_docs).isEmpty()
