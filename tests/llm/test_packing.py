"""Tests for sequence packing: multiway differencing and lossless round trips from sequences back to documents."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from shoptrail.llm import queries
from shoptrail.llm.differencing import partition_by_differencing, pack_windows
from shoptrail.llm.packing import TOKEN_ID_DTYPE, assemble_sequences, pack_documents
from shoptrail.llm.tokenizing import resolve_tokenizer_path
from tests.helpers import rows
from tests.llm.samples import documents, make_numbered_documents, prose


@pytest.fixture(scope="module")
def path() -> str:
    return resolve_tokenizer_path(queries.PACKING_TOKENIZER)


def expected_pieces(docs_df, tokenizer_path: str, max_length: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for doc_id, text in rows(docs_df, "doc_id", "text"):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2],
            TOKEN_ID_DTYPE,
        )
        pieces.update(
            (doc_id, start, len(ids), zlib.crc32(ids[start : start + max_length]))
            for start in range(0, len(ids), max_length)
        )
    return pieces


def get_sequence_lengths(pieces: list, capacity: int) -> list[int]:
    """Return each sequence's length, asserting that its pieces are contiguous and fit within ``capacity``."""
    pieces_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        pieces_by_sequence[piece.sequence_id].append(piece)
    lengths = []
    for sequence_pieces in pieces_by_sequence.values():
        *offsets, total = accumulate(
            (piece.length for piece in sequence_pieces), initial=0
        )
        assert [
            piece.offset for piece in sequence_pieces
        ] == offsets and total <= capacity
        lengths.append(total)
    return lengths


def test_differencing_matches_known_partitions():
    lengths = dict(enumerate([8, 7, 6, 5, 4]))
    assert [load for load, _ in partition_by_differencing(lengths, 2)] == [14, 16]
    assert [load for load, _ in partition_by_differencing(lengths, 3)] == [8, 11, 11]


def test_adds_windows_until_none_exceeds_capacity():
    assert len(pack_windows([8, 7, 6, 5, 4], 16)) == 2
    assert len(pack_windows([8, 7, 6, 5, 4], 15)) == 3
    assert pack_windows([], 15) == []
    rng = random.Random(0)
    for low, high in [(1, 100), (34, 36), (51, 60), (100, 100)]:
        lengths = [rng.randint(low, high) for _ in range(300)]
        windows = pack_windows(lengths, 100)
        assert sorted(item for window in windows for item in window) == list(range(300))
        assert max(sum(lengths[item] for item in window) for window in windows) <= 100


def test_packs_entire_corpus_with_little_padding(spark, sample_dir, path):
    pieces = queries.packing_manifest(spark, sample_dir).collect()
    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, piece.ids_crc32)
        for piece in pieces
    )
    assert actual == expected_pieces(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), path, 4096
    )
    lengths = get_sequence_lengths(pieces, 4096)
    assert sum(lengths) / (4096 * len(lengths)) > 0.99


def test_packs_every_edge_case_row(odd_docs, no_docs, path):
    pieces = pack_documents(
        odd_docs, path, 2, capacity=512, longest_piece=300, group_pieces=1000
    ).collect()
    actual = Counter(
        (piece.doc_id, piece.start, piece.doc_tokens, zlib.crc32(piece.ids))
        for piece in pieces
    )
    assert actual == expected_pieces(odd_docs, path, 300) and get_sequence_lengths(
        pieces, 512
    )
    assert pack_documents(no_docs, path, 2).collect() == []


def test_sequences_contain_their_pieces_and_do_not_depend_on_partitioning(spark, path):
    docs_df = make_numbered_documents(spark, (prose(i, i % 37) for i in range(200)))
    pieces_df = pack_documents(docs_df, path, 2, capacity=64, group_pieces=100)
    assert rows(
        pack_documents(docs_df.repartition(2), path, 2, capacity=64, group_pieces=100)
    ) == rows(pieces_df)
    expected = defaultdict(lambda: np.full(64, 7, TOKEN_ID_DTYPE))
    for piece in pieces_df.collect():
        expected[piece.sequence_id][piece.offset : piece.offset + piece.length] = (
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE)
        )
    sequences = dict(rows(assemble_sequences(pieces_df, 7, 64), "sequence_id", "ids"))
    assert sequences == {
        sequence_id: ids.tobytes() for sequence_id, ids in expected.items()
    }
    (unpadded,) = assemble_sequences(
        pack_documents(make_numbered_documents(spark, ["a"]), path, 2), 7
    ).collect()
    assert (unpadded.lengths, len(unpadded.ids)) == ([2], 2 * TOKEN_ID_DTYPE.itemsize)


def test_duplicate_rows_do_not_skew_packing_groups(spark, path):
    pieces = pack_documents(
        documents(spark, [(1, "same", None)] * 2000), path, 2, group_pieces=200
    ).collect()
    assert max(Counter(piece.sequence_id for piece in pieces).values()) < 300
