"""Pack tokenized documents into training sequences with little padding.

By default, documents are split only if they exceed the sequence length. The pieces are hash-partitioned into groups
of bounded size, and each group is packed into sequences of near-equal length by multiway differencing.
"""

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    collect_list,
    expr,
    floor,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shoptrail.functions.runs import run_offsets, run_ids, positions_in_run
from shoptrail.llm.batches import rebatch_by_text_size, map_batches, sanitize_text
from shoptrail.llm.columns import null_to_empty
from shoptrail.llm.differencing import pack_windows
from shoptrail.llm.tokenizing import LOOKUP_BYTES, Encoder

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "start long, length long, doc_tokens long, ids binary"
_WINDOW_BITS = 24
_OUTPUT_BATCH_PIECES = 128
_MAX_TRACKED_PIECES = 200_000


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 4096,
    longest_piece: int | None = None,
    group_pieces: int = 2048,
) -> DataFrame:
    """Tokenize each ``text``, split it into pieces and assign them to sequences of at most ``capacity`` tokens.

    Returns one row per piece with its ``doc_id``, ``start`` and ``length`` within the document, ``ids`` as
    `TOKEN_ID_DTYPE` bytes, ``sequence_id`` and ``offset``. ``doc_tokens`` is the document's token count, including
    the appended ``eos_id``. Sequence ids are not consecutive; offsets are contiguous. Lowering ``longest_piece``
    splits more documents but reduces padding. A task holds one group at a time, and the average group has at most
    ``group_pieces`` pieces.

    A null or empty text yields only the EOS token, and a very long text fills whole sequences first. Duplicate rows
    and rows with a null id are packed as separate documents. Length ties are broken by id, start and content for
    deterministic results. Empty input produces empty output, and other columns are ignored.
    """
    longest_piece = longest_piece or capacity
    if not 0 < longest_piece <= capacity:
        raise ValueError("a piece must hold at least one token and fit into a sequence")
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(tokenizer_path))

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        seen_counts = Counter()
        for batch in rebatch_by_text_size(batches, LOOKUP_BYTES):
            pieces = _add_checksum_and_salt(
                _split_into_pieces(batch, encoder.value, eos_id, longest_piece),
                seen_counts,
            )
            yield from pa.table(pieces).to_batches(_OUTPUT_BATCH_PIECES)

    def pack_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _assign_sequences(group, capacity).to_batches(_OUTPUT_BATCH_PIECES)
        )

    def build_schema(extra_fields: str) -> StructType:
        return StructType(
            [
                docs.schema["doc_id"],
                *StructType.fromDDL(f"{_PIECE_SCHEMA}, {extra_fields}"),
            ]
        ).toNullable()

    # Each token is at least one byte, so byte length gives an upper bound on the piece count without tokenizing twice.
    (max_pieces,) = docs.agg(
        F.sum(floor(octet_length(null_to_empty("text")) / longest_piece) + 1)
    ).first()
    num_groups = -(-(max_pieces or 1) // group_pieces)
    pieces = map_batches(
        docs.select("doc_id", sanitize_text("text").alias("text")),
        tokenize_and_split,
        build_schema("crc long, salt long"),
    )
    bucketed = pieces.withColumn(
        "group", pmod(xxhash64("doc_id", "start", "crc", "salt"), lit(num_groups))
    )
    return (
        bucketed.drop("salt")
        .groupBy("group")
        .applyInArrow(pack_group, build_schema("sequence_id long, offset long"))
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 4096
) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``lengths`` for attention masks.

    Sequences are padded to ``capacity``, except those with a power-of-two length, which can be batched as is.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length")))
    sequences = pieces.groupBy("sequence_id").agg(
        expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
        sorted_pieces["length"].alias("lengths"),
        F.sum("length").alias("n_tokens"),
    )
    padded = rpad(
        "ids",
        capacity * TOKEN_ID_DTYPE.itemsize,
        lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.withColumn(
        "ids", when(bit_count("n_tokens") == 1, col("ids")).otherwise(padded)
    )


def _split_into_pieces(
    docs: pa.RecordBatch, encoder: Encoder, eos_id: int, longest_piece: int
) -> pa.RecordBatch:
    token_ids, doc_offsets = encoder.encode(docs["text"])
    token_ids = np.insert(token_ids, doc_offsets[1:], eos_id).astype(
        TOKEN_ID_DTYPE, copy=False
    )
    doc_tokens = np.diff(doc_offsets).astype(np.int64) + 1
    piece_counts = -(-doc_tokens // longest_piece)
    doc_indices = run_ids(piece_counts)
    starts = positions_in_run(piece_counts) * longest_piece
    lengths = np.minimum(doc_tokens[doc_indices] - starts, longest_piece)
    buffers = [
        None,
        pa.py_buffer(run_offsets(lengths) * TOKEN_ID_DTYPE.itemsize),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_tokens[doc_indices],
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
                pa.binary()
            ),
        }
    )


def _add_checksum_and_salt(
    pieces: pa.RecordBatch, seen_counts: Counter
) -> pa.RecordBatch:
    """Add a checksum, and a salt to avoid skew from duplicate rows. A piece's first occurrence in a task has salt 0."""
    checksums = [zlib.crc32(token_ids.as_buffer()) for token_ids in pieces["ids"]]
    if len(seen_counts) > _MAX_TRACKED_PIECES:
        seen_counts.clear()
    partition_id = TaskContext.get().partitionId()
    salts = []
    for piece_key in zip(
        pieces["doc_id"].to_pylist(), pieces["start"].to_pylist(), checksums
    ):
        salts.append(
            (partition_id << 32) + seen_counts[piece_key]
            if piece_key in seen_counts
            else 0
        )
        seen_counts[piece_key] += 1
    return pieces.append_column("crc", pa.array(checksums)).append_column(
        "salt", pa.array(salts)
    )


def _assign_sequences(group: pa.Table, capacity: int) -> pa.Table:
    pieces = group.sort_by(
        [(name, "ascending") for name in ("length", "doc_id", "start", "crc")]
    )
    lengths = pieces["length"].to_numpy()
    num_partial = int(np.searchsorted(lengths, capacity))
    windows = pack_windows(lengths[:num_partial].tolist(), capacity) + [
        [i] for i in range(num_partial, len(lengths))
    ]
    sequence_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    for sequence_id, piece_indices in enumerate(
        windows, start=group["group"][0].as_py() << _WINDOW_BITS
    ):
        sequence_ids[piece_indices], offsets[piece_indices] = (
            sequence_id,
            run_offsets(lengths[piece_indices])[:-1],
        )
    result = pieces.drop_columns(["crc", "group"])
    return result.append_column("sequence_id", [sequence_ids]).append_column(
        "offset", [offsets]
    )
