"""Quantized, block-compressed `MaxEnt` weights, kept small because broadcast and shuffle data is written to disk."""

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoptrail.llm.maxent import (
    BRANCHING_FACTOR,
    Classes,
    MaxEnt,
    Scorer,
    min_signed_dtype,
    aligned_zero_rows,
)

# Weights are serialized as integer multiples of this step. Integers compress well and their sums are order-independent.
_QUANTIZATION_STEP = 1 / 256
_BLOCK_ROWS = 1 << 11

# Block header: bytes per weight, bytes per update count, number of rows.
_HEADER = struct.Struct("<BBQ")


@dataclass(frozen=True)
class PackedModel:
    """A model whose table is stored in compressed ``blocks``. Each row holds its weights, then its update count."""

    classes: Classes
    rows: int
    blocks: list[bytes]

    @classmethod
    def of(cls, model: MaxEnt) -> "PackedModel":
        """Quantize the model's weights and compress its table."""
        block_indices = range(-(-len(model.weights) // _BLOCK_ROWS))
        return cls(
            model.classes,
            len(model.weights),
            [pack(get_block(model, block_index)) for block_index in block_indices],
        )

    def unpacked(self) -> MaxEnt:
        """Decompress and dequantize into a model with a newly allocated table."""
        model = MaxEnt(
            self.classes, aligned_zero_rows(self.rows), np.empty(self.rows, np.int64)
        )
        for block_index, (quantized_weights, update_counts) in enumerate(
            map(_unpack_columns, self.blocks)
        ):
            np.multiply(
                quantized_weights,
                _QUANTIZATION_STEP,
                out=model.weights[_rows(block_index)],
                dtype=np.float32,
            )
            model.updates[_rows(block_index)] = update_counts
        return model

    def scorer(self) -> Scorer:
        """Build an inference-only model. Weights stay quantized, which usually halves memory use."""
        table = aligned_zero_rows(self.rows, np.int16)
        for block_index, (quantized_weights, _) in enumerate(
            map(_unpack_columns, self.blocks)
        ):
            table = table.astype(np.result_type(table, quantized_weights), copy=False)
            table[_rows(block_index)] = quantized_weights
        return Scorer.of_integers(self.classes, table, _QUANTIZATION_STEP)


def get_block(model: MaxEnt, block_index: int) -> np.ndarray:
    """Return one block of the model's quantized weights and update counts."""
    return _assemble_block(
        np.rint(model.weights[_rows(block_index)] / _QUANTIZATION_STEP),
        model.updates[_rows(block_index)],
    )


def pack(block: np.ndarray) -> bytes:
    """Losslessly compress a block. Weights need far fewer bytes than update counts, so they are encoded separately."""
    weight_planes = _encode_byte_planes(block[:, :-1].ravel())
    update_planes = _encode_byte_planes(block[:, -1])
    compressed = pa.compress(
        weight_planes.tobytes() + update_planes.tobytes(), "zstd", asbytes=True
    )
    return _HEADER.pack(len(weight_planes), len(update_planes), len(block)) + compressed


def unpack(data: bytes) -> np.ndarray:
    """Decompress a block serialized by `pack`."""
    return _assemble_block(*_unpack_columns(data))


def _unpack_columns(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    weight_bytes, update_bytes, num_rows = _HEADER.unpack_from(data)
    updates_offset = weight_bytes * num_rows * BRANCHING_FACTOR
    decompressed = pa.decompress(
        data[_HEADER.size :],
        updates_offset + update_bytes * num_rows,
        "zstd",
        asbytes=True,
    )
    weight_planes, update_planes = np.split(
        np.frombuffer(decompressed, np.uint8), [updates_offset]
    )
    return _decode_byte_planes(
        weight_planes.reshape(weight_bytes, num_rows, BRANCHING_FACTOR)
    ), _decode_byte_planes(update_planes.reshape(update_bytes, num_rows))


def _assemble_block(
    quantized_weights: np.ndarray, update_counts: np.ndarray
) -> np.ndarray:
    block = np.empty((len(quantized_weights), BRANCHING_FACTOR + 1), np.int64)
    block[:, :-1], block[:, -1] = quantized_weights, update_counts
    return block


def _encode_byte_planes(values: np.ndarray) -> np.ndarray:
    """Zigzag-encode values in the narrowest dtype that fits and split into byte planes, least significant first."""
    downcast = values.astype(
        min_signed_dtype(max(int(values.max()), ~int(values.min())))
    )
    zigzag = (downcast << 1 ^ downcast >> 8 * downcast.itemsize - 1).astype(
        f"<i{downcast.itemsize}", copy=False
    )
    return zigzag.view(np.uint8).reshape(-1, downcast.itemsize).T.copy()


def _decode_byte_planes(planes: np.ndarray) -> np.ndarray:
    zigzag = planes[-1].astype(f"u{len(planes)}")
    for plane in planes[-2::-1]:
        zigzag *= 256
        zigzag += plane
    return (zigzag // 2 ^ -(zigzag & 1)).view(f"i{len(planes)}")


def _rows(block_index: int) -> slice:
    return slice(block_index * _BLOCK_ROWS, (block_index + 1) * _BLOCK_ROWS)
