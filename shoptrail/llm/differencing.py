"""Multiway number partitioning by the largest differencing method of Karmarkar and Karp (1982)."""

import heapq
from bisect import insort
from collections.abc import Mapping, Sequence
from operator import itemgetter

# A window's load (total length) and item indices. A partial partition lists its non-empty windows by ascending load.
type _Window = tuple[int, list[int]]


def pack_windows(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items into balanced windows of at most ``capacity`` and return the item indices of each window.

    Start from a lower bound on the window count. Rebalance each over-capacity window with another, trying the least
    loaded first, and add a new window whenever no pairing reduces its load.
    """
    if not lengths:
        return []
    if max(lengths) > capacity:
        raise ValueError("an item is longer than a window")
    min_windows = max(
        1,
        -(-sum(lengths) // capacity),
        sum(2 * length > capacity for length in lengths),
    )
    windows = partition_by_differencing(dict(enumerate(lengths)), min_windows)
    while windows[-1][0] > capacity:
        if not _rebalance_heaviest(windows, lengths):
            windows.insert(0, (0, []))
    return [items for _, items in windows]


def partition_by_differencing(
    lengths: Mapping[int, int], num_windows: int
) -> list[_Window]:
    """Partition the items into at most ``num_windows`` windows of near-equal load.

    Each item starts as its own partition. The two partitions with the largest load spread are merged, pairing
    their windows in opposite load order, until only one partition remains.
    """
    heap = [(-length, item, [(length, [item])]) for item, length in lengths.items()]
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, tiebreaker, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(
            heap
        )
        merged = _merge_partitions(first, second, num_windows)
        min_load = merged[0][0] if len(merged) == num_windows else 0
        heapq.heappush(heap, (min_load - merged[-1][0], tiebreaker, merged))
    return heap[0][2]


def _rebalance_heaviest(windows: list[_Window], lengths: Sequence[int]) -> bool:
    """Try to reduce the largest load by rebalancing with another window, preserving sort order. Return True on success."""
    max_load, items = windows[-1]
    for index, (_, other_items) in enumerate(windows[:-1]):
        rebalanced = partition_by_differencing(
            {item: lengths[item] for item in items + other_items}, 2
        )
        if rebalanced[-1][0] < max_load:
            del windows[-1], windows[index]
            for window in rebalanced:
                insort(windows, window, key=itemgetter(0))
            return True
    return False


def _merge_partitions(
    first: list[_Window], second: list[_Window], num_windows: int
) -> list[_Window]:
    """Merge two partitions. Only the least loaded windows are combined, since the rest pair with empty windows."""
    overlap = max(0, len(first) + len(second) - num_windows)
    pairs = zip(first[:overlap], reversed(second[:overlap]))
    combined = [
        (load + other_load, items + other_items)
        for (load, items), (other_load, other_items) in pairs
    ]
    return sorted(first[overlap:] + second[overlap:] + combined, key=itemgetter(0))
