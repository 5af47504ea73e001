"""Multiway number partitioning using the Karmarkar-Karp largest differencing method."""

import heapq
from collections.abc import Sequence

# Non-empty parts of a partial partition as (load, highest member index), by descending load.
Parts = list[tuple[float, int]]


def largest_differencing(
    sizes: Sequence[int], initial_loads: Sequence[float]
) -> list[int]:
    """Return a part index for each item, approximately balancing the parts given ``initial_loads``.

    Each item starts as its own partial partition, and the initial loads form one more. The two
    partitions with the largest spread (maximum minus minimum load) are repeatedly merged, pairing
    the heaviest parts with the lightest, until one remains.
    """
    n_items, n_parts = len(sizes), len(initial_loads)

    def to_heap_entry(parts: Parts) -> tuple[float, Parts]:
        parts.sort(reverse=True)
        min_load = parts[-1][0] if len(parts) == n_parts else 0
        return min_load - parts[0][0], parts

    # Indices from ``n_items`` onwards represent the output parts.
    parent = list(range(n_items + n_parts))
    heap = [to_heap_entry([(size, item)]) for item, size in enumerate(sizes)]
    heap.append(
        to_heap_entry(
            [(load, n_items + part) for part, load in enumerate(initial_loads)]
        )
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        n_empty_a = n_parts - len(a)
        n_empty_b = n_parts - len(b)
        merged = a[:n_empty_b] + b[:n_empty_a]
        for (load_a, root_a), (load_b, root_b) in zip(
            a[n_empty_b:], reversed(b[n_empty_a:])
        ):
            parent[min(root_a, root_b)] = max(root_a, root_b)
            merged.append((load_a + load_b, max(root_a, root_b)))
        heapq.heappush(heap, to_heap_entry(merged))

    for item in reversed(range(n_items)):
        parent[item] = parent[parent[item]]
    return [root - n_items for root in parent[:n_items]]
