"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008), over the sets of one tile.

Two sets meet the similarity threshold if and only if one occurs in at least T of the other's inverted lists. Sets
that cannot reach T are first pruned with vectorized size and bitmap filters (Sandes, Teodoro and Melo, 2020).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush

import numpy as np

from firmbell.llm.batches import lengths_to_offsets

# Cost of probing a long list relative to one heap operation. It is small because probes are vectorized.
_PROBE_COST = 0.001


def merge_skip(
    entries: Sequence[int],
    starts: list[int],
    ends: list[int],
    threshold: int,
    next_candidate: Sequence[int],
) -> Iterator[tuple[int, int]]:
    """Heap-merge the ascending, non-empty lists ``entries[start:end]``, and yield each candidate entry that occurs in
    at least ``threshold`` of them, with its count. ``next_candidate[n]`` is the first candidate at or after n.

    If an entry occurs in too few lists, nothing before the head of the threshold-th list can qualify, so the
    preceding lists skip to that value by binary search.
    """
    heap = [(entries[start], start, end) for start, end in zip(starts, ends)]
    heapify(heap)
    while len(heap) >= threshold:
        entry, popped = heap[0][0], []
        while heap and heap[0][0] == entry:
            popped.append(heappop(heap))
        if len(popped) >= threshold:
            if next_candidate[entry] == entry:
                yield entry, len(popped)
            target = next_candidate[entry + 1]
        else:
            popped += [heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = next_candidate[heap[0][0]]
        for _, position, end in popped:
            if (position := bisect_left(entries, target, position, end)) < end:
                heappush(heap, (entries[position], position, end))


class InvertedLists:
    """Inverted index over non-empty sets, mapping each element to the sorted indices of the sets that contain it."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._sizes = np.array([len(elements) for elements in sets])
        self._bounds = lengths_to_offsets(self._sizes)
        _, self._lists, lengths = np.unique(
            np.concatenate(sets), return_inverse=True, return_counts=True
        )
        self._starts = lengths_to_offsets(lengths)
        # Concatenate all lists, prefixing each entry with its list id, so that one search can probe many lists.
        self._keyed = np.sort(
            self._lists << 32 | np.repeat(np.arange(len(sets)), self._sizes)
        )
        self._entries = memoryview(self._keyed.astype(np.int32))
        is_shared = lengths[self._lists] > 1
        self._shared = np.add.reduceat(is_shared, self._bounds[:-1], dtype=np.int64)

        # Each shared list flips one bit in its sets' bitmaps. An average set gets at least two bits per shared list.
        self._bitmaps = np.zeros(
            (len(sets), int(self._shared.mean()) // 32 + 1), np.uint64
        )
        words, bits = np.divmod(np.cumsum(lengths > 1)[self._lists[is_shared]], 64)
        flat_indices = (
            np.repeat(np.arange(len(sets)), self._shared) * self._bitmaps.shape[1]
            + words % self._bitmaps.shape[1]
        )
        np.bitwise_xor.at(
            self._bitmaps.ravel(), flat_indices, np.uint64(1) << bits.view(np.uint64)
        )

    def possible_partners(
        self, query: int, is_eligible: np.ndarray, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Filter the first ``len(is_eligible)`` sets by size and bitmap; return a candidate mask and minimum overlaps.

        Each bit that differs between two bitmaps implies a list that contains only one of the two sets.
        """
        min_overlap = -(
            -percent
            * (self._sizes[: len(is_eligible)] + self._sizes[query])
            // (100 + percent)
        )
        is_candidate = is_eligible & (
            min_overlap
            <= np.minimum(self._shared[: len(is_eligible)], self._shared[query])
        )
        candidates = np.flatnonzero(is_candidate)
        hamming_distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[query]
        ).sum(axis=1, dtype=np.int64)
        is_candidate[candidates] = (
            self._shared[candidates] + self._shared[query] - hamming_distances
            >= 2 * min_overlap[candidates]
        )
        return is_candidate, min_overlap

    def reaching(
        self, query: int, is_candidate: np.ndarray, min_overlap: np.ndarray
    ) -> Iterator[int]:
        """Yield, in ascending order, the candidates that share at least ``min_overlap`` elements with the query set."""
        lists = self._lists[self._bounds[query] : self._bounds[query + 1]]
        starts = self._starts[lists]
        ends = np.searchsorted(self._keyed, lists << 32 | len(is_candidate))
        non_empty = np.flatnonzero(ends > starts)
        candidates = np.flatnonzero(is_candidate & (min_overlap <= len(non_empty)))
        if not len(candidates):
            return
        lengths = (ends - starts)[non_empty]
        threshold = int(min_overlap[candidates].min())
        num_long = min(
            int(threshold / (_PROBE_COST * math.log2(lengths.max()) + 1)), threshold - 1
        )
        short, long = np.split(
            non_empty[np.argsort(lengths)], [len(non_empty) - num_long]
        )

        next_candidate = np.append(candidates, len(is_candidate))[
            np.searchsorted(candidates, np.arange(len(is_candidate) + 1))
        ]
        bounds = (starts[short].tolist(), ends[short].tolist())
        long_lists = np.sort(lists[long]) << 32
        for candidate, count in merge_skip(
            self._entries, *bounds, threshold - num_long, memoryview(next_candidate)
        ):
            # The query set appears later in each of these lists, so no probe goes out of bounds.
            probes = long_lists | candidate
            if (
                count
                + np.count_nonzero(
                    self._keyed[self._keyed.searchsorted(probes)] == probes
                )
                >= min_overlap[candidate]
            ):
                yield candidate


def spanning_links(
    sets: Sequence[np.ndarray],
    percent: int,
    components: np.ndarray,
    first_query: int | None = None,
) -> Iterator[tuple[int, int]]:
    """Yield the edges of a spanning forest over the pairs of sets with a Jaccard similarity of at least ``percent``.

    Sets with the same label in ``components`` are already connected, and connected sets are not compared, so n
    near-duplicates need n - 1 edges. Each set is queried against those before it; with ``first_query``, only sets
    at or after that index are queried, and only against sets before that index.
    """
    index = InvertedLists(sets)
    components = components.copy()
    for query in range(first_query or 0, len(sets)):
        is_eligible = (
            components[: query if first_query is None else first_query]
            != components[query]
        )
        is_candidate, min_overlap = index.possible_partners(query, is_eligible, percent)
        while (
            is_candidate := is_candidate
            & (components[: len(is_candidate)] != components[query])
        ).any():
            if (
                match := next(index.reaching(query, is_candidate, min_overlap), None)
            ) is None:
                break
            yield match, query
            components[components == components[query]] = components[match]
            is_candidate[:match] = False


def link_counts(
    sets: Sequence[np.ndarray],
    percent: int,
    copy_counts: np.ndarray,
    first_query: int | None = None,
) -> np.ndarray:
    """For each set, sum the ``copy_counts`` of all other sets with a Jaccard similarity of at least ``percent``.

    With ``first_query``, count only pairs that have one set before that index and the other at or after it.
    """
    index = InvertedLists(sets)
    counts = np.zeros(len(sets), np.int64)
    for query in range(first_query or 0, len(sets)):
        is_eligible = np.ones(query if first_query is None else first_query, bool)
        is_candidate, min_overlap = index.possible_partners(query, is_eligible, percent)
        matches = np.fromiter(
            index.reaching(query, is_candidate, min_overlap), np.int64
        )
        counts[matches] += copy_counts[query]
        counts[query] += copy_counts[matches].sum()
    return counts
