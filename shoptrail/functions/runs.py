"""Index arithmetic for consecutive runs of items, such as the lists of an Arrow column, given their sizes."""

from collections.abc import Iterator

import numpy as np


def run_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each run, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the index of the run that each item belongs to."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_run(sizes: np.ndarray) -> np.ndarray:
    """Return each item's zero-based position within its run."""
    offsets = run_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def balanced_ranges(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Greedily split items into contiguous slices of total size up to ``limit``. An oversized item gets its own slice."""
    offsets = run_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
