"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003), using only Spark SQL functions.

Every k-gram of words gets a rolling hash. Each window of ``window`` consecutive hashes selects its minimum, the
rightmost on ties, and the fingerprint lists the selected hashes with their positions. Two texts that
share ``window + k - 1`` consecutive words are guaranteed to share a hash.
"""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_repeat,
    array_union,
    coalesce,
    concat_ws,
    crc32,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    try_divide,
)

from shoptrail.llm.columns import null_to_empty

# Thai, kana and ideographs are written without spaces, so each character is treated as a word.
_UNSPACED_SCRIPT_RANGES = r"\x{0E00}-\x{0E7F}\x{3040}-\x{9FFF}"
_WORD_PATTERN = rf"[^\s{_UNSPACED_SCRIPT_RANGES}]+|\S"

_HASH_BITS = 32
_POSITION_BITS = 31
_MAX_POSITION = (1 << _POSITION_BITS) - 1


def with_fingerprints(docs: DataFrame, k: int = 5, window: int = 6) -> DataFrame:
    """Add or replace the ``fingerprint`` column by applying `winnow` to each full ``text``.

    Rows are processed independently, without a shuffle: duplicate rows get equal fingerprints, nulls in other columns
    have no effect, and empty input gives empty output.
    """
    return docs.withColumn("fingerprint", winnow("text", k, window))


def winnow(text: Column | str, k: int = 5, window: int = 6) -> Column:
    """Compute a text's fingerprint: an array of ``(position, hash)`` ordered by zero-based word position.

    Case and the amount of whitespace are ignored. A text of fewer than ``k`` words gets one hash covering all of them,
    and a null or blank text gets none. The cost is linear in the length of the text.
    """
    if not (0 < k <= _HASH_BITS and window > 0):
        raise ValueError(
            f"k must lie between 1 and {_HASH_BITS}, and the window must be positive"
        )
    words = regexp_extract_all(lower(null_to_empty(text)), lit(_WORD_PATTERN), 0)
    kgram_keys = _let(
        transform(words, _doubled_hash), lambda hashes: _kgram_keys(hashes, k)
    )
    minima = _let(
        kgram_keys,
        lambda keys: _map_sliding_windows(
            keys, window, lambda start: array_min(F.slice(keys, start + 1, window))
        ),
    )
    return transform(array_distinct(minima), _unpack_key)


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection = array_intersect(left["hash"], right["hash"])
    union = array_union(left["hash"], right["hash"])
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated ``position:hash`` entries, with the hashes in hexadecimal."""
    entries = transform(
        fingerprint,
        lambda entry: concat_ws(":", entry["position"], F.hex(entry["hash"])),
    )
    return array_join(entries, " ")


def _doubled_hash(word: Column) -> Column:
    """Pack a word's 32-bit hash into both halves of a long, so that a plain right shift rotates the lower half."""
    checksum = crc32(word.cast("binary"))
    return shiftleft(checksum, _HASH_BITS).bitwiseOR(checksum)


def _kgram_keys(hashes: Column, k: int) -> Column:
    """Pack each k-gram's hash (high bits) and inverted position (low bits), so the smallest key is the rightmost minimum.

    The hash is a cyclic polynomial: the XOR of the word hashes, each rotated by its offset in the k-gram. Spark SQL has
    no linear scan over an array, so the rolling hash is computed directly at each position.
    """

    def pack_key(start: Column) -> Column:
        rotated = (
            shiftright(coalesce(get(hashes, start + offset), lit(0)), offset)
            for offset in range(k)
        )
        kgram_hash = reduce(lambda acc, x: acc.bitwiseXOR(x), rotated).bitwiseAND(
            (1 << _HASH_BITS) - 1
        )
        return shiftleft(kgram_hash, _POSITION_BITS).bitwiseOR(_MAX_POSITION - start)

    return _map_sliding_windows(hashes, k, pack_key)


def _map_sliding_windows(
    items: Column, window_size: int, func: Callable[[Column], Column]
) -> Column:
    """Apply ``func`` to each sliding window's start index. An array shorter than a window has one, or none if empty."""
    num_windows = least(size(items), greatest(size(items) - window_size + 1, lit(1)))
    return transform(array_repeat(lit(0), num_windows), lambda _, start: func(start))


def _unpack_key(key: Column) -> Column:
    position = (_MAX_POSITION - key.bitwiseAND(_MAX_POSITION)).cast("int")
    return struct(
        position.alias("position"), shiftright(key, _POSITION_BITS).alias("hash")
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inlined in a lambda, it would be re-evaluated per element."""
    return transform(array(value), body)[0]
