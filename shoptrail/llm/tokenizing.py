"""Fast, exact batch encoding with a public tokenizer.

Word-level tokenizers never merge tokens across the start of whitespace or punctuation. Texts are split into spans at
these boundaries, and only spans missing from the worker's cache are tokenized, in batches balanced by byte size.
"""

import os
import sys
from collections.abc import Callable, Iterator
from functools import cache, cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoptrail.functions.runs import balanced_ranges, run_offsets
from shoptrail.llm.batches import utf8_buffer

LOOKUP_BYTES = 5 << 20

_ENCODE_BYTES = 64 << 10
_REMEMBERED_BYTES = 32 << 20
_TOKEN_IDS_TYPE = pa.list_(pa.uint32())

# Synthetic text covering the contexts in which some tokenizers look across word boundaries.
_PROBE_TEXT = "One of the words, it's  two.\n\n  Thrée 12 345 (x):\n\tif y: \n z\xa0 e 東京 Σ ΟΣ 's ;\r\n a.b etc... end "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encoder for a ``tokenizers`` .json or ``sentencepiece`` .model file, without added special tokens or truncation.

    The instance holds the file's contents, so executors do not need the file. Broadcast it so that each worker reuses
    one instance, and its bounded span cache, across tasks. If splitting changes how the tokenizer encodes a probe
    text, texts are encoded whole instead.
    """

    def __init__(self, path: str) -> None:
        self._is_sentencepiece = path.endswith(".model")
        self._definition = Path(path).read_bytes()
        self._spans = pa.array([], pa.string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text without assembling its token ids."""
        spans, span_offsets = self._split(texts)
        lengths = [
            np.diff(ids.offsets)[cache_indices]
            for ids, cache_indices in self._look_up(spans)
        ]
        return np.diff(
            run_offsets(np.concatenate([np.zeros(0, np.int32), *lengths]))[span_offsets]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        spans, span_offsets = self._split(texts)
        encoded = pa.chunked_array(
            [ids.take(cache_indices) for ids, cache_indices in self._look_up(spans)],
            _TOKEN_IDS_TYPE,
        ).combine_chunks()
        return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()[span_offsets]

    def _split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        return (
            split_at_safe_boundaries(texts)
            if self._may_split
            else (texts, np.arange(len(texts) + 1))
        )

    def _look_up(self, spans: pa.Array) -> Iterator[tuple[pa.ListArray, np.ndarray]]:
        """For each batch, yield the cached token ids and each span's index into them."""
        for batch in balanced_ranges(np.diff(utf8_buffer(spans)[1]), LOOKUP_BYTES):
            dict_encoded = spans[batch].cast(pa.string()).dictionary_encode()
            cache_indices = self._entries(dict_encoded.dictionary)
            yield self._ids, cache_indices[dict_encoded.indices.to_numpy()]
            self._forget()

    def _entries(self, distinct_spans: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct span, encoding and caching any misses."""
        matches = pc.index_in(self._spans, distinct_spans).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_spans), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        misses = distinct_spans.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._spans) + np.arange(len(misses))
        batches = balanced_ranges(np.diff(utf8_buffer(misses)[1]), _ENCODE_BYTES)
        encoded = (
            _to_list_array(self._encode_batch(misses[batch].to_pylist()))
            for batch in batches
        )
        self._spans, self._ids = pa.concat_arrays(
            [self._spans, misses]
        ), pa.concat_arrays([self._ids, *encoded])
        return cache_indices

    def _forget(self) -> None:
        """Evict the newest spans until the cache fits its limit, since frequent spans tend to be cached first."""
        while self._spans.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            num_retained = len(self._spans) * 9 // 10
            self._spans, self._ids = (
                self._spans[:num_retained],
                self._ids[:num_retained],
            )
        pa.default_memory_pool().release_unused()

    @cached_property
    def _encode_batch(self) -> Callable[[list[str]], list[list[int]]]:
        # Spark gives a task one core, so the libraries' own threads would only compete with other tasks.
        if self._is_sentencepiece:
            model = SentencePieceProcessor(model_proto=self._definition)
            return lambda texts: model.encode(texts, num_threads=1)
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_buffer(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    @cached_property
    def _may_split(self) -> bool:
        spans, _ = split_at_safe_boundaries(pa.array([_PROBE_TEXT]))
        unsplit_ids, *ids_per_span = self._encode_batch(
            [_PROBE_TEXT, *spans.to_pylist()]
        )
        return unsplit_ids == [token_id for ids in ids_per_span for token_id in ids]


def split_at_safe_boundaries(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts (zero-copy) at the start of whitespace and between a letter and a comma or period.

    Returns the spans and their offsets: the index of each text's first span, followed by the total span count.
    """
    data, offsets = utf8_buffer(texts)
    prev_byte, next_byte = data[:-1], data[1:]
    starts_whitespace = ((next_byte == ord(" ")) | (next_byte == ord("\n"))) & (
        prev_byte > ord(" ")
    )
    ends_word = (
        ((next_byte == ord(",")) | (next_byte == ord(".")))
        & (prev_byte >= ord("a"))
        & (prev_byte <= ord("z"))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = starts_whitespace | ends_word
    non_ascii_indices = np.flatnonzero(starts_whitespace & (prev_byte >= 0x80))
    is_boundary[non_ascii_indices + 1] = ~_unicode_space_suffixes()[
        data[non_ascii_indices - 1], data[non_ascii_indices]
    ]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    spans = pa.StringArray.from_buffers(
        len(boundaries) - 1,
        pa.py_buffer(boundaries.astype(np.int32)),
        pa.py_buffer(data),
    )
    return spans, np.searchsorted(boundaries, offsets)


def _to_list_array(encoded: list[list[int]]) -> pa.Array:
    offsets = run_offsets(np.fromiter(map(len, encoded), np.int32))
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(encoded), np.uint32)
    )


@cache
def _unicode_space_suffixes() -> np.ndarray:
    """Return a boolean lookup table of the byte pairs that can end a non-ASCII whitespace character."""
    is_suffix = np.zeros((256, 256), bool)
    for space in filter(str.isspace, map(chr, range(0x80, sys.maxunicode + 1))):
        is_suffix[tuple(space.encode()[-2:])] = True
    return is_suffix
