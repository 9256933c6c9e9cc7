"""A hashed maximum-entropy model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

The model predicts a word from the preceding words: first a class, then any nested classes, and finally the word itself.
Each context feature is hashed to a row of a single weight table, and a row holds one weight per outcome of a softmax,
so a batch needs only a few row lookups per token. The class tree and the table are sized from the vocabulary.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
from numpy.typing import DTypeLike

from shoptrail.llm.hashing import GOLDEN_GAMMA, mix64

BRANCHING_FACTOR = 32

# Lookback distances for each feature: a bigram, a trigram and two skip-grams.
_FEATURE_TEMPLATES = ((1,), (1, 2), (2,), (3,))
_START_PADDING = -1

# One table segment per feature template, plus one for the previous word's kind.
_NUM_TABLE_SEGMENTS = len(_FEATURE_TEMPLATES) + 1

# The table has _ROWS_FACTOR * sqrt(vocabulary size) rows, rounded up to a power of two.
_ROWS_FACTOR, _FEWEST_TABLE_BITS = 512, 17

_BATCH_TOKENS = 2048
_PAIRS_PER_ROW = BRANCHING_FACTOR // 2
_ROW_DTYPE = np.dtype((np.void, BRANCHING_FACTOR * np.float32().itemsize))


def aligned_zero_rows(num_rows: int, dtype: DTypeLike = np.float32) -> np.ndarray:
    """Allocate zeroed, cache-aligned weight rows, so a lookup touches as few cache lines as possible."""
    row_bytes = BRANCHING_FACTOR * np.dtype(dtype).itemsize
    buffer = np.zeros((num_rows + 1) * row_bytes, np.uint8)
    start = -buffer.ctypes.data % row_bytes
    return (
        buffer[start : start + num_rows * row_bytes]
        .view(dtype)
        .reshape(num_rows, BRANCHING_FACTOR)
    )


class _ScratchBuffers:
    """Scratch rows reused across batches, since allocating memory costs more than the arithmetic done in it."""

    def __init__(self, dtype: DTypeLike = np.float32) -> None:
        self._rows = aligned_zero_rows(0, dtype)

    def planes(self, num_planes: int, num_rows: int) -> np.ndarray:
        if len(self._rows) < num_planes * num_rows:
            self._rows = aligned_zero_rows(
                num_planes * num_rows * 5 // 4, self._rows.dtype
            )
        return self._rows[: num_planes * num_rows].reshape(
            num_planes, num_rows, BRANCHING_FACTOR
        )


@dataclass(frozen=True)
class Classes:
    """A class tree with one leaf per word: a Huffman tree over word groups (``kinds``), and another within each group.

    ``places`` holds ``class * BRANCHING_FACTOR + branch`` for each word, then for each class but the last (the root).
    ``biases`` holds the log unigram probabilities of each class's branches.
    """

    kinds: np.ndarray
    places: np.ndarray
    biases: np.ndarray

    @classmethod
    def of(cls, word_counts: np.ndarray, kinds: np.ndarray) -> "Classes":
        """Build a Huffman tree for each kind, then one over their roots. Requires at least two words."""
        num_words, kind_sizes = (
            len(word_counts),
            np.unique(kinds, return_counts=True)[1],
        )
        num_classes = (
            (np.append(kind_sizes, len(kind_sizes)) + BRANCHING_FACTOR - 3)
            // (BRANCHING_FACTOR - 1)
        ).sum()
        parent_links = np.zeros(
            num_words + num_classes - 1,
            np.min_scalar_type(num_classes * BRANCHING_FACTOR),
        )
        branch_counts = np.full((num_classes, BRANCHING_FACTOR), 1e-9, np.float32)
        next_class = 0

        def merge_nodes(nodes: np.ndarray, counts: np.ndarray) -> tuple[int, int]:
            nonlocal next_class
            padding, order = (1 - len(nodes)) % (BRANCHING_FACTOR - 1), np.argsort(
                counts, kind="stable"
            )
            nodes, counts = np.pad(nodes[order], (padding, 0)), np.pad(
                counts[order], (padding, 0)
            )
            while len(nodes) > 1:
                # Nodes no more frequent than the next class are merged before it, so classes can be created in bulk.
                num_new = (
                    np.searchsorted(counts, counts[:BRANCHING_FACTOR].sum(), "right")
                    // BRANCHING_FACTOR
                )
                num_merged = num_new * BRANCHING_FACTOR
                parent_links[nodes[padding:num_merged]] = (
                    next_class * BRANCHING_FACTOR + np.arange(padding, num_merged)
                )
                child_counts = counts[:num_merged].reshape(num_new, BRANCHING_FACTOR)
                branch_counts[next_class : next_class + num_new] += child_counts
                insert_at = np.searchsorted(
                    counts[num_merged:], totals := child_counts.sum(axis=1), "right"
                )
                counts = np.insert(counts[num_merged:], insert_at, totals)
                nodes = np.insert(
                    nodes[num_merged:],
                    insert_at,
                    num_words + next_class + np.arange(num_new),
                )
                next_class, padding = next_class + num_new, 0
            return nodes[0], counts[0]

        words_by_kind = np.split(
            np.argsort(kinds, kind="stable"), np.cumsum(kind_sizes)[:-1]
        )
        merge_nodes(
            *np.transpose(
                [merge_nodes(nodes, word_counts[nodes]) for nodes in words_by_kind]
            )
        )
        return cls(
            kinds,
            parent_links,
            np.log(branch_counts / branch_counts.sum(axis=1, keepdims=True)),
        )

    def choices(
        self, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token index, class and branch for every edge on the paths from the root to the given words."""
        root = len(self.biases) - 1
        token_indices = np.arange(len(word_ids))
        nodes = word_ids
        levels = []
        while len(nodes):
            parent_links = self.places.take(nodes)
            levels.append((token_indices, parent_links))
            (non_root,) = (parent_links < root * BRANCHING_FACTOR).nonzero()
            token_indices = token_indices.take(non_root)
            nodes = np.add(
                parent_links.take(non_root) // BRANCHING_FACTOR,
                len(self.places) - root,
                dtype=np.int64,
            )
        token_indices, parent_links = map(np.concatenate, zip(*levels))
        parents = parent_links // BRANCHING_FACTOR
        return (
            token_indices,
            parents.astype(np.int64),
            (parent_links - parents * BRANCHING_FACTOR).astype(np.int64),
        )


@dataclass(frozen=True)
class Scorer:
    """An inference-only model: its ``classes``, and its ``weights`` as multiples of the scale factor ``unit``."""

    classes: Classes
    weights: np.ndarray
    unit: float = 1.0

    @classmethod
    def of_integers(
        cls, classes: Classes, weights: np.ndarray, scale: float
    ) -> "Scorer":
        """Build a quantized scorer. Narrow dtypes are fastest to fetch and sum, so widen only if a sum may overflow."""
        segments = weights[
            : len(weights) // _NUM_TABLE_SEGMENTS * _NUM_TABLE_SEGMENTS
        ].reshape(_NUM_TABLE_SEGMENTS, -1)
        max_abs = sum(
            max(int(segment.max(initial=0)), -int(segment.min(initial=0)))
            for segment in segments
        )
        return cls(
            classes,
            weights.astype(
                np.promote_types(weights.dtype, min_signed_dtype(max_abs)), copy=False
            ),
            scale,
        )

    def log10_probabilities(
        self, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each word's log10 probability given its context. ``positions`` are offsets within each text."""
        log_probs = np.zeros(len(word_ids))
        features = _hash_features(
            word_ids, self.classes.kinds.take(word_ids), positions
        )
        weight_scratch = _ScratchBuffers(self.weights.dtype)
        score_scratch = _ScratchBuffers()
        for batch in _batch_slices(len(word_ids)):
            token_indices, parents, branches = self.classes.choices(word_ids[batch])
            first_rows, *other_rows = _active_rows(
                features[:, batch].take(token_indices, axis=1),
                parents,
                len(self.weights),
            )
            (sums, gathered), (scores, biases) = weight_scratch.planes(
                2, len(parents)
            ), score_scratch.planes(2, len(parents))
            _gather_rows(self.weights, first_rows, sums)
            for rows in other_rows:
                sums += _gather_rows(self.weights, rows, gathered)
            np.multiply(sums, self.unit, out=scores, dtype=np.float32)
            scores += _gather_rows(self.classes.biases, parents, biases)
            normalizers = _exponentiate(scores)
            log_probs[batch] = np.bincount(
                token_indices,
                np.log10(scores.take(_flat_indices(branches)) / normalizers),
            )
        return log_probs


@dataclass
class MaxEnt:
    """A trainable model: the fixed ``classes``, the ``weights`` and the number of ``updates`` per weight row."""

    classes: Classes
    weights: np.ndarray
    updates: np.ndarray

    @classmethod
    def from_counts(
        cls,
        word_counts: np.ndarray,
        table_bits: int | None = None,
        kinds: np.ndarray | None = None,
    ) -> "MaxEnt":
        """Initialize a unigram model from word counts.

        Words with the same group id in ``kinds`` share classes, and the previous word's kind is an additional feature.
        The table has ``2 ** table_bits`` rows; by default it grows with the vocabulary.
        """
        if table_bits is None:
            table_bits = max(
                _FEWEST_TABLE_BITS,
                (_ROWS_FACTOR * math.isqrt(len(word_counts)) - 1).bit_length(),
            )
        classes = Classes.of(
            word_counts,
            np.zeros(len(word_counts), np.uint8) if kinds is None else kinds,
        )
        return cls(
            classes,
            aligned_zero_rows(1 << table_bits),
            np.zeros(1 << table_bits, np.int64),
        )

    def log10_probabilities(
        self, word_ids: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return each word's log10 probability given its context. ``positions`` are offsets within each text."""
        return Scorer(self.classes, self.weights).log10_probabilities(
            word_ids, positions
        )

    def learn(self, word_ids: np.ndarray, positions: np.ndarray, rate: float) -> None:
        """Run SGD over the words in shuffled mini-batches. Each row's learning rate decays with its update count."""
        order = np.random.default_rng(len(word_ids)).permutation(len(word_ids))
        scratch = _ScratchBuffers()
        features = _hash_features(
            word_ids, self.classes.kinds.take(word_ids), positions
        ).take(order, axis=1)
        word_ids = word_ids.take(order)
        for batch in _batch_slices(len(word_ids)):
            token_indices, parents, branches = self.classes.choices(word_ids[batch])
            rows = _active_rows(
                features[:, batch].take(token_indices, axis=1),
                parents,
                len(self.weights),
            )
            gradient, buffer, *gathered = scratch.planes(2 + len(rows), len(parents))
            _gather_rows(self.classes.biases, parents, gradient)
            for feature_rows, weights in zip(rows, gathered):
                gradient += _gather_rows(self.weights, feature_rows, weights)
            gradient /= _exponentiate(gradient)[:, None]
            gradient.reshape(-1)[_flat_indices(branches)] -= 1
            # Update in reverse order: the most recently gathered rows are the most likely to still be cached.
            for feature_rows, weights in zip(rows[::-1], gathered[::-1]):
                self._step(feature_rows, weights, gradient, rate, buffer)

    def _step(
        self,
        rows: np.ndarray,
        gathered: np.ndarray,
        gradient: np.ndarray,
        rate: float,
        buffer: np.ndarray,
    ) -> None:
        """Apply a gradient step. Unrepeated rows are written whole from ``gathered``, much faster than scatter-add."""
        prev_updates = self.updates.take(rows)
        np.add.at(self.updates, rows, 1)
        updates = self.updates.take(rows)
        steps = -rate / np.sqrt(updates + BRANCHING_FACTOR, dtype=np.float32)
        duplicates = np.flatnonzero(updates - prev_updates > 1)
        # View the weights as complex numbers to add two at a time.
        pairs = np.einsum(
            "ij,i->ij", gradient.take(duplicates, axis=0), steps[duplicates]
        ).view(np.complex64)
        scatter_indices = (rows[duplicates] * _PAIRS_PER_ROW).repeat(_PAIRS_PER_ROW)
        scatter_indices += _pair_indices(len(duplicates).bit_length())[
            : len(scatter_indices)
        ]
        steps[duplicates] = 0
        np.einsum("ij,i->ij", gradient, steps, out=buffer)
        buffer += gathered
        self.weights.view(_ROW_DTYPE).reshape(-1)[rows] = buffer.view(
            _ROW_DTYPE
        ).reshape(-1)
        np.add.at(
            self.weights.view(np.complex64).reshape(-1), scatter_indices, pairs.ravel()
        )


def min_signed_dtype(max_abs: int) -> np.dtype:
    """Return the smallest signed integer dtype that covers ``-max_abs`` to ``max_abs``."""
    return np.min_scalar_type(-1 - max_abs)


def _active_rows(
    features: np.ndarray, parents: np.ndarray, table_rows: int
) -> np.ndarray:
    """Hash each (feature, parent class) pair to a weight table row, overwriting ``features`` in place.

    Each feature has its own table segment, so the many rare trigrams do not collide with other features.
    """
    segment_size = table_rows // _NUM_TABLE_SEGMENTS
    shift = np.uint64(32)
    rows = features
    rows ^= parents.view(np.uint64) * GOLDEN_GAMMA
    for factor in (GOLDEN_GAMMA, np.uint64(segment_size)):
        rows *= factor
        rows >>= shift
    rows += segment_size * np.arange(_NUM_TABLE_SEGMENTS, dtype=np.uint64)[:, None]
    return rows.view(np.int64)


def _gather_rows(table: np.ndarray, rows: np.ndarray, out: np.ndarray) -> np.ndarray:
    # In its default mode, `take` would write to an intermediate buffer first.
    return table.take(rows, axis=0, out=out, mode="clip")


def _exponentiate(logits: np.ndarray) -> np.ndarray:
    """Clip and exponentiate the logits in place, and return the softmax normalizer of each row."""
    np.exp(logits.clip(-40, 40, out=logits), out=logits)
    return logits @ np.ones(BRANCHING_FACTOR, np.float32)


@cache
def _pair_indices(row_bits: int) -> np.ndarray:
    """Return the within-row index of each weight pair for ``2 ** row_bits`` rows."""
    return np.tile(np.arange(_PAIRS_PER_ROW), 1 << row_bits)


def _flat_indices(branches: np.ndarray) -> np.ndarray:
    return np.arange(0, len(branches) * BRANCHING_FACTOR, BRANCHING_FACTOR) + branches


def _hash_features(
    word_ids: np.ndarray, kinds: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of the context words, or of the previous word's kind, for each feature and token."""
    (leading_indices,) = (positions < max(map(max, _FEATURE_TEMPLATES))).nonzero()

    def lag(values: np.ndarray, offset: int) -> np.ndarray:
        lagged = np.roll(values, offset).astype(np.int64, copy=False)
        lagged[leading_indices[positions[leading_indices] < offset]] = _START_PADDING
        return lagged.view(np.uint64)

    hashes = np.empty((_NUM_TABLE_SEGMENTS, len(word_ids)), np.uint64)
    prefix_hashes = {(): np.ones(1, np.uint64)}
    for i, template in enumerate(_FEATURE_TEMPLATES):
        # A longer template extends its prefix, which must be listed before it.
        hashes[i] = prefix_hashes[template] = mix64(
            prefix_hashes[template[:-1]] * GOLDEN_GAMMA + lag(word_ids, template[-1])
        )
    hashes[-1] = mix64(GOLDEN_GAMMA + lag(kinds, 1))
    return hashes


def _batch_slices(num_tokens: int) -> Iterator[slice]:
    return (
        slice(start, start + _BATCH_TOKENS)
        for start in range(0, num_tokens, _BATCH_TOKENS)
    )
