"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shoptrail.functions.runs import positions_in_run
from shoptrail.llm.batches import utf8_buffer

WHITE_SPACE = b" \t\n\v\f\r"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_TEXT_BITS = np.uint64(12)
_HASH_BITS = np.uint64(64) - _TEXT_BITS

_LOW_BYTE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def count_per_text(
    text_ids: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text id, hash) pairs and their counts.

    Hashes are truncated to 52 bits so that each pair sorts as a single integer, which limits a batch to 4,096 texts.
    """
    if text_ids.max(initial=0) >> int(_TEXT_BITS):
        raise ValueError("too many texts in one batch")
    pairs, counts = np.unique(
        text_ids.astype(np.uint64) << _HASH_BITS | hashes >> _TEXT_BITS,
        return_counts=True,
    )
    return (
        (pairs >> _HASH_BITS).view(np.int64),
        (pairs << _TEXT_BITS >> _TEXT_BITS).view(np.int64),
        counts,
    )


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, in order and ASCII-lowercased. ``counts`` holds the word count of each text."""

    counts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    eight_bytes_at: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, separators: bytes = WHITE_SPACE) -> "Words":
        """Split non-null texts on runs of the ASCII ``separators``, which must include the space."""
        data, offsets = utf8_buffer(texts)
        normalized = (
            data.tobytes().translate(
                bytes.maketrans(separators, b" " * len(separators)).lower()
            )
            + b" " * 8
        )
        in_word = np.frombuffer(normalized, np.uint8, len(data) + 1) != ord(" ")
        continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1]])
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word)
        lengths = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1 - starts
        sliding_windows = np.ndarray(len(data) + 1, "<u8", normalized, strides=(1,))
        return cls(
            np.diff(np.searchsorted(starts, offsets)), starts, lengths, sliding_windows
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, covering all of its bytes."""
        acc = mix64(self.prefixes(8))
        long_words = np.flatnonzero(self.lengths > 8)
        extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_chunks)
        byte_offsets = 8 * (positions_in_run(extra_chunks) + 1)
        chunks = self._read(
            self.starts[word_indices] + byte_offsets,
            np.minimum(self.lengths[word_indices] - byte_offsets, 8),
        )
        np.add.at(
            acc,
            word_indices,
            mix64(chunks + byte_offsets.view(np.uint64) * GOLDEN_GAMMA),
        )
        return mix64(acc + self.lengths.view(np.uint64))

    def prefixes(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most 8) of each word as an integer."""
        return self._read(self.starts, np.minimum(self.lengths, size))

    def endings(self, size: int) -> np.ndarray:
        """Return the last ``size`` bytes (at most 8) of each word as an integer."""
        sizes = np.minimum(self.lengths, size)
        return self._read(self.starts + self.lengths - sizes, sizes)

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        return self.eight_bytes_at[starts] & _LOW_BYTE_MASKS[sizes]
